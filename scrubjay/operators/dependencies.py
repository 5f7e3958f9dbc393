"""Keys and rules that hold in a table, declared or not.

For every determinant, one column or two, and every other column: how many rows
share their determinant with another row, and how few rows would have to go for
each determinant value to have a single dependent value.

Both follow from how often the values of one, two and three columns stand together.
Say that ``n`` rows make ``n - 1`` repeats.  The exceptions to a rule are then the repeats
of its determinant's values, less the repeats of the most frequent dependent of each.  So
one count serves every rule between the same columns, and what stands together only once
need not be looked at again.  What one column determines, it also determines together
with any other, so those rules are not measured.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubjay.session import stage

#: The code of NULL, longer than that of any value.
NO_VALUE = bytes(17)
#: Stands for no dependent: the determinant is the whole set of columns.
NOTHING = -1
#: With more columns than this, values that are on one row only are left out before columns are combined.
FEW_COLUMNS = 3


def _code(df: DataFrame, column: str) -> Column:
    """At most 16 bytes that tell the values of a column apart: numbers and short texts as they are, others by digest."""
    value, kind = F.col(column), df.schema[column].dataType
    if isinstance(kind, T.TimestampNTZType):
        seconds = F.unix_date(value.cast("date")).cast("bigint") * 86_400 + F.hour(value) * 3_600 + F.minute(value) * 60
        value = seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), value) * 1_000_000).cast("bigint")
    elif isinstance(kind, T.DateType):
        value = F.unix_date(value)
    elif not isinstance(kind, T.IntegralType):
        text = value.cast("string")
        return F.coalesce(F.when(F.octet_length(text) < 16, text.cast("binary")).otherwise(F.unhex(F.md5(text))), F.lit(NO_VALUE))
    return F.coalesce(F.unhex(F.hex(value.cast("bigint"))), F.lit(NO_VALUE))


def _coded_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``codes`` of each row's values by place; in wide tables without those that are on no other row."""
    rows = df.select(F.array(*[_code(df, c) for c in columns]).alias("codes"))
    if len(columns) <= FEW_COLUMNS:
        return rows
    cells = rows.withColumn("row", F.monotonically_increasing_id()).select("row", F.posexplode("codes").alias("place", "code"))
    # Stored, so that the join can split the partition of a very common value.
    shared = stage(cells.groupBy("place", "code").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "shared-codes")
    found = cells.join(shared, ["place", "code"]).groupBy("row") \
        .agg(F.map_from_entries(F.collect_list(F.struct("place", "code"))).alias("codes"))
    return stage(found.select(F.array(*[F.col("codes")[place] for place in range(len(columns))]).alias("codes")), "rows-with-repeats")


def _repeats(rows: DataFrame, wanted: dict[tuple[int, ...], list[int]]) -> dict:
    """``(rows, repeats)`` by set of places and dependent, for the dependents wanted of each set; none where nothing repeats.

    A dependent is given by its number in the set, and the rest of the set is its determinant.
    For it, only the most frequent dependent value of each determinant value is counted.
    """
    if not wanted:
        return {}
    sets = list(wanted)
    at = lambda number: F.get("codes", F.get("places", F.lit(number)))
    together = rows.select("codes", F.posexplode(F.lit([list(places) for places in sets])).alias("set", "places")) \
        .select("set", F.size("places").alias("size"), at(0).alias("a"), at(1).alias("b"), at(2).alias("c")) \
        .where("a is not null and (size < 2 or b is not null) and (size < 3 or c is not null)") \
        .groupBy("set", "a", "b", "c").agg(F.count("*").alias("n")).where("n > 1")
    dependent, has_value = F.col("dependent"), lambda c: F.coalesce(F.col(c) != F.lit(NO_VALUE), F.lit(True))
    held = [has_value(c) | (dependent == number) for number, c in enumerate("abc")]
    counts = together.select("*", F.explode(F.get(F.lit([wanted[places] for places in sets]), F.col("set"))).alias("dependent")) \
        .where(held[0] & held[1] & held[2]) \
        .select("set", "dependent", "n", *[F.when((dependent != NOTHING) & (dependent != number), F.col(c)).alias(c) for number, c in enumerate("abc")]) \
        .groupBy("set", "dependent", "a", "b", "c").agg(F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("all"), F.max(F.col("n") - 1).alias("most")) \
        .groupBy("set", "dependent").agg(F.sum("rows").alias("rows"), F.sum(F.when(dependent == NOTHING, F.col("all")).otherwise(F.col("most"))).alias("repeats"))
    return {(sets[r["set"]], r["dependent"]): (r["rows"], r["repeats"]) for r in counts.collect()}


def column_dependencies(df: DataFrame, columns: Sequence[str]) -> list[tuple[str, str, int, int]]:
    """``(determinant, dependent, repeated rows, exceptions)`` of every determinant and other column.

    A determinant of two columns is written with a comma, in alphabetical order.  Rows with
    a NULL in the determinant count nowhere; a NULL dependent is a value of its own.
    Only these counts, whose number depends on the columns alone, reach the driver.
    """
    columns = sorted(columns)
    places = range(len(columns))
    rows = _coded_rows(df, columns)
    found = _repeats(rows, {(place,): [NOTHING] for place in places} | {pair: [NOTHING, 0, 1] for pair in combinations(places, 2)})

    def exceptions(determinant: tuple[int, ...], dependent: int) -> int:
        together = tuple(sorted((*determinant, dependent)))
        return found.get((determinant, NOTHING), (0, 0))[1] - found.get((together, together.index(dependent)), (0, 0))[1]

    def open_rule(determinant: tuple[int, ...], dependent: int) -> bool:
        return (determinant, NOTHING) in found and all(exceptions((place,), dependent) for place in determinant)

    rest = lambda places, number: places[:number] + places[number + 1:]
    asked = {three: [number for number in range(3) if open_rule(rest(three, number), three[number])] for three in combinations(places, 3)}
    found |= _repeats(rows, {three: numbers for three, numbers in asked.items() if numbers})
    return [(",".join(columns[place] for place in determinant), columns[dependent], found.get((determinant, NOTHING), (0, 0))[0],
             exceptions(determinant, dependent) if len(determinant) == 1 or open_rule(determinant, dependent) else 0)
            for size in (1, 2) for determinant in combinations(places, size) for dependent in places if dependent not in determinant]
