"""Unclosed logins against brute force, whatever the order and the batches. All rows are made up."""

import datetime as dt
import random
import tempfile

from scrubjay.schemas import SCHEMAS
from scrubjay.streaming import logins
from scrubjay.streaming.sources import stream_table
from tests.helpers import frame


def test_unclosed_logins_whatever_the_order_and_the_batches(spark):
    rng, start = random.Random(6), dt.datetime(2024, 1, 1)
    rows = [dict(id=i, user_id=rng.choice([7, 7, 1, 2, None]), action=rng.choice([" LOGIN ", "login", "logout", "Logout", "view", None]),
                 created_at=start + dt.timedelta(hours=12 * rng.randrange(40)) if rng.random() < 0.9 else None) for i in range(150)]
    kind = lambda r: (r["action"] or "").strip(" ").lower()
    day = dt.timedelta(hours=24)
    expected = sorted((r["id"], r["user_id"], r["created_at"]) for r in rows if kind(r) == "login" and r["user_id"] and r["created_at"]
                      and not any(kind(o) == "logout" and o["user_id"] == r["user_id"] and o["created_at"]
                                  and r["created_at"] <= o["created_at"] <= r["created_at"] + day for o in rows))
    source, work = (tempfile.mkdtemp(prefix="scrubjay-logins-") for _ in range(2))
    rng.shuffle(rows)
    for part in (rows[:50], rows[50:100], rows[100:]):  # each run goes on where the one before it stopped
        frame(spark, "user_logs", part).repartition(2).write.mode("append").parquet(f"{source}/logs")
        logs = stream_table(spark, f"{source}/logs", SCHEMAS["user_logs"], max_files_per_trigger=1)
        logins.start_unclosed_logins(logs, work, f"{work}/checkpoint").awaitTermination()
    assert sorted(tuple(r) for r in logins.unclosed_logins(spark, work).collect()) == expected and 0 < len(expected) < 40
