"""The ordered cleaning of the five account tables.

Column rewrites keep every row; removal steps mark rows with the first rule
that removes them (see ``scrubjay.operators.removal``).  The order of the
steps is part of their meaning and is fixed:

    auth            normalise email -> drop invalid email -> keep oldest per email
    users           strip phone -> null short phones -> normalise username
                    -> collapse full name -> null bad birth dates -> clean bios
                    -> drop orphans (against auth before its email dedupe)
                    -> keep oldest per username -> drop incomplete users
    user_roles      drop blank or dangling (against clean users) -> normalise
                    -> keep oldest per (user_id, role)
    user_divisions  same, with white space collapsed in division_name
    user_logs       drop blank or dangling -> normalise action; never deduped

One pass is not a fixed point: a tab-only division becomes the empty string
and only a second pass removes it (see ``clean_to_fixed_point``).

The user decisions (orphan, duplicate, incomplete) are taken on a narrow
projection of ``users`` and joined back to the full rows once, by id, so
the wide text columns (``long_bio`` runs to ~20k characters) cross the
network a single time.
"""

from __future__ import annotations

import datetime as dt
import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubjay.functions.rules import (
    EMAIL_PATTERN,
    bad_birth_date,
    blank,
    collapse_whitespace,
    digits_and_plus,
    digits_only,
    lower_trim,
    trim_to_null,
)
from scrubjay.operators.dedupe import mark_against_oldest, mark_later_than_oldest, oldest_per_key
from scrubjay.operators.references import mark_dangling, mark_orphans
from scrubjay.operators.removal import REMOVED_BY, live, mark, removed, start, survivors
from scrubjay.schemas import SCHEMAS, TABLE_NAMES, Tables
from scrubjay.session import materialize

# Names of the removal rules, as recorded in the quarantine.
INVALID_EMAIL = "invalid_email"
DUPLICATE_EMAIL = "duplicate_email"
ORPHAN_USER = "orphan_user"
DUPLICATE_USERNAME = "duplicate_username"
INCOMPLETE_USER = "incomplete_user"
BAD_REFERENCE_OR_BLANK = "bad_reference_or_blank"
DUPLICATE_ASSIGNMENT = "duplicate_assignment"

DateLike = dt.date | str | None


# --------------------------------------------------------------------------
# Column rewrites: every row stays, only the named column changes.
# --------------------------------------------------------------------------

def email_normalized(c) -> Column:
    return lower_trim(c)


def phone_stripped(c) -> Column:
    return digits_and_plus(c)


def phone_long_enough(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.length(digits_only(c)) >= 10, c)


def birth_date_possible(c, as_of: DateLike = None) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~bad_birth_date(c, as_of), c)


def normalize_email(auth: DataFrame) -> DataFrame:
    """Trims and lower-cases ``email``."""
    return auth.withColumn("email", email_normalized("email"))


def strip_phone(users: DataFrame) -> DataFrame:
    """Keeps only the ASCII digits and '+' signs of ``phone_number``."""
    return users.withColumn("phone_number", phone_stripped("phone_number"))


def null_short_phones(users: DataFrame) -> DataFrame:
    """Sets ``phone_number`` to NULL when it holds fewer than ten digits."""
    return users.withColumn("phone_number", phone_long_enough("phone_number"))


def normalize_username(users: DataFrame) -> DataFrame:
    """Trims and lower-cases ``username``; inner spaces stay."""
    return users.withColumn("username", lower_trim("username"))


def normalize_full_name(users: DataFrame) -> DataFrame:
    """Collapses white-space runs in ``full_name`` and trims it; case stays."""
    return users.withColumn("full_name", collapse_whitespace("full_name"))


def null_invalid_birth_dates(users: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Sets ``birth_date`` to NULL when after ``as_of`` or before 1900."""
    return users.withColumn("birth_date", birth_date_possible("birth_date", as_of))


def clean_bios(users: DataFrame) -> DataFrame:
    """Trims ``bio`` and ``long_bio``; a value left empty becomes NULL."""
    return users.withColumns({"bio": trim_to_null("bio"), "long_bio": trim_to_null("long_bio")})


def normalize_roles(user_roles: DataFrame) -> DataFrame:
    """Trims and lower-cases ``role``."""
    return user_roles.withColumn("role", lower_trim("role"))


def normalize_divisions(user_divisions: DataFrame) -> DataFrame:
    """Collapses white-space runs in ``division_name`` and trims it."""
    return user_divisions.withColumn("division_name", collapse_whitespace("division_name"))


def normalize_actions(user_logs: DataFrame) -> DataFrame:
    """Trims and lower-cases ``action``."""
    return user_logs.withColumn("action", lower_trim("action"))


def rewrite_users(users: DataFrame, as_of: DateLike = None) -> DataFrame:
    """All user column rewrites, in their order, as one projection.

    Phone: strip to digits and '+', then NULL under ten digits; username:
    trim and lower-case; full name: collapse white space; birth date: NULL
    when impossible; bios: trim, empty to NULL.
    """
    return users.withColumns({
        "phone_number": phone_long_enough(phone_stripped("phone_number")),
        "username": lower_trim("username"),
        "full_name": collapse_whitespace("full_name"),
        "birth_date": birth_date_possible("birth_date", as_of),
        "bio": trim_to_null("bio"),
        "long_bio": trim_to_null("long_bio"),
    })


# --------------------------------------------------------------------------
# Removal steps, as marks.
# --------------------------------------------------------------------------

def mark_invalid_emails(auth: DataFrame) -> DataFrame:
    """Marks accounts whose email is NULL, empty or malformed as stored."""
    email = F.col("email")
    return mark(auth, INVALID_EMAIL, email.isNull() | ~email.rlike(EMAIL_PATTERN))


def mark_incomplete_users(users: DataFrame) -> DataFrame:
    """Marks users with a blank ``full_name`` or ``username``."""
    return mark(users, INCOMPLETE_USER, blank("full_name") | blank("username"))


def _ids(df: DataFrame, column: str = "id") -> DataFrame:
    return df.select(F.col(column).alias("id"))


def mark_orphan_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Marks users whose ``auth_id`` is NULL or names no live account."""
    accounts = _ids(start(auth).filter(live()))
    return mark_orphans(users, "auth_id", accounts, ORPHAN_USER)


def mark_bad_children(child: DataFrame, users: DataFrame, value: str) -> DataFrame:
    """Marks child rows with a blank ``value`` or a ``user_id NOT IN`` users."""
    user_ids = _ids(start(users).filter(live()))
    return mark_dangling(child, "user_id", user_ids, BAD_REFERENCE_OR_BLANK, extra=blank(value))


# --------------------------------------------------------------------------
# Removal steps as plain filters.
# --------------------------------------------------------------------------

def drop_invalid_emails(auth: DataFrame) -> DataFrame:
    """Removes accounts whose email is NULL, empty or malformed as stored."""
    return survivors(mark_invalid_emails(auth))


def drop_incomplete_users(users: DataFrame) -> DataFrame:
    """Removes users without a usable ``full_name`` or ``username``."""
    return survivors(mark_incomplete_users(users))


def drop_orphan_users(users: DataFrame, auth: DataFrame) -> DataFrame:
    """Removes users whose ``auth_id`` is NULL or names no account."""
    return survivors(mark_orphan_users(users, auth))


def drop_bad_roles(user_roles: DataFrame, users: DataFrame) -> DataFrame:
    """Removes role rows with a blank role or a dangling ``user_id``."""
    return survivors(mark_bad_children(user_roles, users, "role"))


def drop_bad_divisions(user_divisions: DataFrame, users: DataFrame) -> DataFrame:
    """Removes division rows with a blank name or a dangling ``user_id``."""
    return survivors(mark_bad_children(user_divisions, users, "division_name"))


def drop_bad_logs(user_logs: DataFrame, users: DataFrame) -> DataFrame:
    """Removes log rows with a blank action or a dangling ``user_id``."""
    return survivors(mark_bad_children(user_logs, users, "action"))


def dedupe_usernames(users: DataFrame) -> DataFrame:
    """Keeps the oldest users per exact ``username``."""
    return survivors(mark_later_than_oldest(users, ["username"], DUPLICATE_USERNAME))


def dedupe_emails(auth: DataFrame) -> DataFrame:
    """Keeps the oldest accounts per exact ``email``."""
    return survivors(mark_later_than_oldest(auth, ["email"], DUPLICATE_EMAIL))


def dedupe_roles(user_roles: DataFrame) -> DataFrame:
    """Keeps the oldest row per ``(user_id, role)``."""
    return survivors(mark_later_than_oldest(user_roles, ["user_id", "role"], DUPLICATE_ASSIGNMENT))


def dedupe_divisions(user_divisions: DataFrame) -> DataFrame:
    """Keeps the oldest row per ``(user_id, division_name)``."""
    return survivors(
        mark_later_than_oldest(user_divisions, ["user_id", "division_name"], DUPLICATE_ASSIGNMENT))


# --------------------------------------------------------------------------
# Whole-table cleaning with marks.
# --------------------------------------------------------------------------

def marked_auth(auth: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Marked accounts after each step: (after invalid-email step, final)."""
    step2 = mark_invalid_emails(normalize_email(start(auth)))
    return step2, mark_later_than_oldest(step2, ["email"], DUPLICATE_EMAIL)


_USER_DECISION_COLUMNS = ("id", "auth_id", "username", "full_name", "created_at")


def user_marks(users: DataFrame, auth_after_invalid: DataFrame,
               as_of: DateLike = None) -> DataFrame:
    """``id`` and mark of every user, decided on the few columns that matter and stored."""
    decisions = start(rewrite_users(users, as_of).select(*_USER_DECISION_COLUMNS))
    decisions = mark_orphan_users(decisions, auth_after_invalid)
    decisions = mark_later_than_oldest(decisions, ["username"], DUPLICATE_USERNAME)
    return materialize(mark_incomplete_users(decisions).select("id", REMOVED_BY))


def marked_users(users: DataFrame, marks: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Rewritten users with the mark of the first rule that removes them."""
    return rewrite_users(users, as_of).join(marks, "id").select(*users.columns, REMOVED_BY)


def clean_user_ids(users: DataFrame, auth: DataFrame, as_of: DateLike = None) -> DataFrame:
    """Ids of the users that the clean keeps."""
    return user_marks(users, marked_auth(auth)[0], as_of).filter(live()).select("id")


def marked_child(child: DataFrame, users_marked: DataFrame, value: str,
                 normalize, dedupe_keys: list[str] | None) -> DataFrame:
    """A child table marked against the clean users.

    Rows removed by the first step keep their value as it was: the
    normalisation only applies to the rows that reach it.
    """
    marked = mark_bad_children(start(child), users_marked, value)
    out = (marked.withColumn("__before", F.col(value)).transform(normalize)
           .withColumn(value, F.when(live(), F.col(value)).otherwise(F.col("__before")))
           .drop("__before"))
    if dedupe_keys:
        # The reference check keeps or removes all rows of a user id, so the
        # earliest date per key is taken from the child rows that pass the
        # blank check (pre-aggregated before any shuffle), and the small
        # aggregate is then limited to the clean users.
        if dedupe_keys[0] != "user_id":
            raise ValueError("child keys start with user_id")
        candidates = child.where(~blank(value)).transform(normalize)
        groups = oldest_per_key(candidates, dedupe_keys)
        user_ids = _ids(start(users_marked).filter(live()))
        groups = groups.join(user_ids, groups["__key0"] == user_ids["id"], "left_semi")
        out = mark_against_oldest(out, groups, dedupe_keys, DUPLICATE_ASSIGNMENT)
    return out


def marked_tables(tables: Tables, as_of: DateLike = None) -> Tables:
    """All five tables, rewritten, with a ``removed_by`` mark column.

    What happens to each user is decided and stored once; the users and the
    three child tables are marked by it.
    """
    auth_step2, auth_final = marked_auth(tables.auth)
    marks = user_marks(tables.users, auth_step2, as_of)
    users = marked_users(tables.users, marks, as_of)
    clean_user_ids = marks.filter(live()).select("id")
    return Tables(
        auth=auth_final,
        users=users,
        user_roles=marked_child(tables.user_roles, clean_user_ids, "role",
                                normalize_roles, ["user_id", "role"]),
        user_divisions=marked_child(tables.user_divisions, clean_user_ids, "division_name",
                                    normalize_divisions, ["user_id", "division_name"]),
        user_logs=marked_child(tables.user_logs, clean_user_ids, "action",
                               normalize_actions, None),
    )


def _ordered(name: str, df: DataFrame) -> DataFrame:
    return df.select(*SCHEMAS[name].fieldNames())


def clean_tables(tables: Tables, as_of: DateLike = None) -> Tables:
    """The five cleaned tables, with all their columns."""
    marked = marked_tables(tables, as_of)
    return Tables.from_dict({n: _ordered(n, survivors(df)) for n, df in marked.items()})


def quarantine_tables(tables: Tables, as_of: DateLike = None) -> dict[str, DataFrame]:
    """Per table, every removed row as it was given, with the rule that removed it."""
    marked = marked_tables(tables, as_of)
    return {n: tables.get(n).join(removed(df).select("id", REMOVED_BY), "id")
            .select(*SCHEMAS[n].fieldNames(), REMOVED_BY) for n, df in marked.items()}


def clean_auth(auth: DataFrame) -> DataFrame:
    return _ordered("auth", survivors(marked_auth(auth)[1]))


def clean_users(users: DataFrame, auth: DataFrame, as_of: DateLike = None) -> DataFrame:
    marks = user_marks(users, marked_auth(auth)[0], as_of)
    return _ordered("users", survivors(marked_users(users, marks, as_of)))


def clean_roles_of(user_roles: DataFrame, user_ids: DataFrame) -> DataFrame:
    """The cleaned roles, given the ids of the clean users."""
    return _ordered("user_roles", survivors(
        marked_child(user_roles, user_ids, "role", normalize_roles, ["user_id", "role"])))


def clean_divisions_of(user_divisions: DataFrame, user_ids: DataFrame) -> DataFrame:
    """The cleaned divisions, given the ids of the clean users."""
    return _ordered("user_divisions", survivors(marked_child(
        user_divisions, user_ids, "division_name", normalize_divisions,
        ["user_id", "division_name"])))


def clean_logs_of(user_logs: DataFrame, user_ids: DataFrame) -> DataFrame:
    """The cleaned logs, given the ids of the clean users."""
    return _ordered("user_logs", survivors(
        marked_child(user_logs, user_ids, "action", normalize_actions, None)))


def clean_user_roles(user_roles: DataFrame, users: DataFrame, auth: DataFrame,
                     as_of: DateLike = None) -> DataFrame:
    return clean_roles_of(user_roles, clean_user_ids(users, auth, as_of))


def clean_user_divisions(user_divisions: DataFrame, users: DataFrame, auth: DataFrame,
                         as_of: DateLike = None) -> DataFrame:
    return clean_divisions_of(user_divisions, clean_user_ids(users, auth, as_of))


def clean_user_logs(user_logs: DataFrame, users: DataFrame, auth: DataFrame,
                    as_of: DateLike = None) -> DataFrame:
    return clean_logs_of(user_logs, clean_user_ids(users, auth, as_of))


def surviving_ids(tables: Tables) -> DataFrame:
    """``(table_name, id)`` of every row of the five tables."""
    parts = [df.select(F.lit(n).alias("table_name"), F.col("id")) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_quarantine(store, tables: Tables, as_of: DateLike = None):
    """Writes the removed rows of each table, in full with their rule, as one
    committed version of five ``quarantine_<table>`` tables in ``store``."""
    from scrubjay.sources.store import Entry, new_attempt

    removed_rows = quarantine_tables(tables, as_of)
    previous = store.latest("quarantine")
    version = 1 if previous is None else previous.number + 1
    attempt = new_attempt()
    with ThreadPoolExecutor(max_workers=len(TABLE_NAMES)) as pool:
        entries = list(pool.map(
            lambda n: store.write(removed_rows[n], f"quarantine/{n}", version, attempt),
            TABLE_NAMES))
    return store.commit("quarantine", version, attempt,
                        [Entry(n, e.paths, e.rows) for n, e in zip(TABLE_NAMES, entries)])


def read_quarantine(store) -> dict[str, DataFrame]:
    """The quarantine tables of the latest committed version."""
    version = store.latest("quarantine")
    return {n: store.read(version.entries[n]) for n in TABLE_NAMES}


def quarantine_ids(tables: Tables, as_of: DateLike = None) -> DataFrame:
    """``(table_name, id, removed_by)`` of every row the clean removes."""
    marked = marked_tables(tables, as_of)
    parts = [removed(df).select(F.lit(n).alias("table_name"), "id", REMOVED_BY)
             for n, df in marked.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Cleaning until nothing changes.
# --------------------------------------------------------------------------

@dataclass
class FixedPoint:
    """The stable tables and the number of cleaning rounds it took."""

    tables: Tables
    rounds: int


def _unchanged(before: Tables, after: Tables, compare_values: bool) -> bool:
    """True when no table lost a row and, if asked, no value changed."""
    counts = [(before.get(n).count(), after.get(n).count()) for n in TABLE_NAMES]
    if any(b != a for b, a in counts):
        return False
    if not compare_values:
        return True
    diffs = None
    for n in TABLE_NAMES:
        d = before.get(n).exceptAll(after.get(n)).select(F.lit(1).alias("d")).limit(1)
        diffs = d if diffs is None else diffs.unionByName(d)
    return diffs.isEmpty()


def clean_to_fixed_point(tables: Tables, as_of: DateLike = None,
                         checkpoint_input: bool = False) -> FixedPoint:
    """Cleans the output of the clean again until a round changes nothing.

    Each round's tables are checkpointed to the shared checkpoint folder, so
    the lineage stays short and a lost executor recomputes one round only.
    Rounds only remove rows and the rewrites are idempotent, so the loop
    ends, and after the first round a round that removes no row changes no
    value either: values are compared in the first round only, later rounds
    compare row counts.

    The input is read as it is (table files need no copy); set
    ``checkpoint_input`` when the input tables are themselves long plans.
    """
    current = tables
    if checkpoint_input:
        current = Tables.from_dict({n: materialize(df) for n, df in tables.items()})
    for rounds in itertools.count(1):
        cleaned = clean_tables(current, as_of)
        cleaned = Tables.from_dict({n: materialize(df) for n, df in cleaned.items()})
        if _unchanged(current, cleaned, compare_values=rounds == 1):
            return FixedPoint(cleaned, rounds)
        current = cleaned
