"""Undeclared keys and rules, and the paths of free-form documents.  All rows are made up."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Row
from scrubjay.operators import dependencies
from scrubjay.operators.dependencies import column_dependencies
from scrubjay.schemas import SECRET_COLUMNS
from scrubjay.sources.tables import load_tables
from tests.helpers import  tables


def plain_dependencies(rows, columns):
    """The same figures from the definition, group by group."""
    out = set()
    for determinant in [*combinations(sorted(columns), 1), *combinations(sorted(columns), 2)]:
        for dependent in set(columns) - set(determinant):
            groups = defaultdict(Counter)
            for row in rows:
                value = tuple(row[c] for c in determinant)
                if None not in value:
                    groups[value][row[dependent]] += 1
            sizes = {value: sum(group.values()) for value, group in groups.items()}
            out.add((",".join(determinant), dependent, sum(n for n in sizes.values() if n > 1),
                     sum(sizes[value] - max(group.values()) for value, group in groups.items())))
    return out


def test_dependencies_worked_out_by_hand(spark):
    found = column_dependencies(spark.createDataFrame([
        ("Oslo", "NO", 1), ("Oslo", "NO", 2), ("Oslo", None, 2), ("oslo", "NO", 3), (None, "NO", 3)],
        "city string, country string, n int"), ["city", "country", "n"])
    assert {row[:2]: row[2:] for row in found} == {
        ("city", "country"): (3, 1), ("city", "n"): (3, 1), ("country", "city"): (4, 2), ("country", "n"): (4, 2),
        ("n", "city"): (4, 1), ("n", "country"): (4, 1),
        ("city,country", "n"): (2, 1), ("city,n", "country"): (2, 1), ("country,n", "city"): (2, 1)}


@pytest.mark.parametrize("name", ["auth", "users", "user_roles"])
def test_dependencies_equal_the_definition(spark, odd, name):
    df = load_tables(spark, odd).get(name)
    columns = [c for c in df.columns if c != "id" and c not in SECRET_COLUMNS.get(name, ())]
    found = column_dependencies(df, columns)
    assert len(found) == len(set(found)) and set(found) == plain_dependencies(df.collect(), columns)


def test_narrow_tables_are_counted_without_a_stored_copy(spark, monkeypatch):
    monkeypatch.setattr(dependencies, "stage", None)
    texts = ["", "x" * 15, "x" * 16, "é" * 8, None]
    times = [dt.datetime(1969, 12, 31, 23, 59, 59, 999999), dt.datetime(1970, 1, 1), dt.datetime(1970, 1, 1, 0, 0, 0, 1), None]
    rows = [Row(n=n % 3 - 1 or None, text=texts[n % 7 % 5], at=times[n % 11 % 4]) for n in range(60)]
    found = column_dependencies(spark.createDataFrame(rows, "n long, text string, at timestamp_ntz"), ["n", "text", "at"])
    assert set(found) == plain_dependencies(rows, ["n", "text", "at"])
