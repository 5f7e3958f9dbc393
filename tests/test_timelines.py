"""Roles, sessions, active users and similar names against brute force over small made-up rows."""

import datetime as dt
import random

from scrubjay.operators import timeline
from scrubjay.plans import people, timelines
from tests.helpers import frame

START = dt.datetime(2024, 1, 1)


def made_up_logs(rng, n, days=40):
    """User 7 has a third of the rows; some have no user or time, and times repeat."""
    rows = []
    for i in range(n):
        user = 7 if rng.random() < 0.33 else rng.choice([1, 2, 3, None])
        at = START + dt.timedelta(minutes=rng.choice([rng.randrange(days * 1440), 30 * rng.randrange(200)]))
        rows.append(dict(id=i, user_id=user, action=rng.choice(["login", None, " x "]), created_at=at if rng.random() < 0.95 else None))
    return rows


def test_role_at_action_equals_brute_force(spark):
    rng = random.Random(1)
    logs = made_up_logs(rng, 600)
    roles = [dict(r, role=rng.choice([" Admin ", "user", "EDITOR", "  ", None, "\t"])) for r in made_up_logs(rng, 60)]
    expected = {}
    for log in logs:
        given = [r for r in roles if r["user_id"] == log["user_id"] is not None and r["created_at"] and log["created_at"]
                 and r["created_at"] <= log["created_at"] and (r["role"] or "").strip(" ")]
        best = max(given, key=lambda r: (r["created_at"], r["id"]), default=None)
        expected[log["id"]] = (log["user_id"], log["action"], log["created_at"],
                               best and best["role"].strip(" ").lower(), best and best["created_at"])
    found = timelines.role_at_action(frame(spark, "user_logs", logs), frame(spark, "user_roles", roles))
    assert found.columns == ["id", "user_id", "action", "created_at", "role", "assigned_at"]
    rows = found.collect()
    assert len(rows) == len(logs) and {r["id"]: tuple(r)[1:] for r in rows} == expected


def test_sessions_equal_brute_force_however_time_is_cut(spark):
    logs = made_up_logs(random.Random(2), 900, days=4)
    expected = []
    for user in (1, 2, 3, 7):
        times = sorted(r["created_at"] for r in logs if r["user_id"] == user and r["created_at"])
        for t in times:
            if expected and expected[-1][0] == user and t - expected[-1][2] <= dt.timedelta(minutes=30):
                expected[-1][2:] = [t, expected[-1][3] + 1]
            else:
                expected.append([user, t, t, 1])
    rows = frame(spark, "user_logs", logs)
    found = timelines.user_sessions(rows).orderBy("user_id", "session_start").collect()
    assert [list(r) for r in found] == expected
    for hours in (1, 7, 1000):
        cut = timeline.sessions(rows, "user_id", "created_at", "30 minutes", hours).orderBy("user_id", "start").collect()
        assert [list(r) for r in cut] == expected


def test_sessions_hold_no_table_of_rows_in_memory(spark, capsys):
    timelines.user_sessions(frame(spark, "user_logs", made_up_logs(random.Random(5), 20))).explain()
    plan = capsys.readouterr().out
    assert "Window" in plan and "Aggregate" not in plan


def test_active_users_equal_brute_force(spark):
    logs = made_up_logs(random.Random(3), 25, days=150) + [dict(id=99, user_id=None, created_at=START)]
    active = {(r["user_id"], r["created_at"].date()) for r in logs if r["user_id"] and r["created_at"]}
    first, last = min(d for _, d in active), max(d for _, d in active)
    expected = []
    for n in range((last - first).days + 1):
        day = first + dt.timedelta(days=n)
        counts = [len({u for u, d in active if 0 <= (day - d).days < period}) for period in (1, 7, 30)]
        if counts[2]:
            expected.append((day, *counts))
    rows = frame(spark, "user_logs", logs)
    assert [tuple(r) for r in timelines.rolling_active_users(rows.union(rows)).orderBy("day").collect()] == expected
    assert timelines.rolling_active_users(rows.limit(0)).count() == 0


def test_similar_names_equal_brute_force(spark):
    rng = random.Random(4)
    names = [None, "", " \t", "a", "B", "aa", "é", "x" * 2000, "X" * 2001, "Ann  Lee", "ann lee", "Ann Leé", "ann lee\n", "Anm Lee", "nan lee"]
    names += ["".join(rng.choice("abÉ ") for _ in range(rng.randrange(1, 7))) for _ in range(120)]
    counts = {}
    for name in names:
        name = " ".join((name or "").split()).lower()
        if name:
            counts[name] = counts.get(name, 0) + 1

    def one_edit(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))

    expected = sorted((a, b, counts[a], counts[b]) for a in counts for b in counts if a < b and one_edit(a, b))
    users = frame(spark, "users", [dict(id=i, full_name=n) for i, n in enumerate(names)])
    assert sorted(tuple(r) for r in people.similar_names(users).collect()) == expected
