"""Generic DataFrame operators, independent of the account schemas."""

from scrubjay.operators.removal import REMOVED_BY, live, mark, removed, survivors
from scrubjay.operators.dedupe import keep_oldest, mark_later_than_oldest
from scrubjay.operators.references import drop_dangling, mark_dangling, mark_orphans

__all__ = [
    "REMOVED_BY", "live", "mark", "removed", "survivors", "keep_oldest",
    "mark_later_than_oldest", "drop_dangling", "mark_dangling", "mark_orphans",
]
