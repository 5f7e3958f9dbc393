"""Operators over each key's rows in the order of their times.

Both cut the time of a key into stretches first.  A key with a large share of all rows,
such as a service account, is then spread over many tasks; what has to cross from
one stretch to the next is one row per key and stretch, or one per session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def stretch_of(time: Column | str, hours: int) -> Column:
    """The number of the stretch of ``hours`` that ``time`` (without a zone) lies in."""
    return F.floor((F.unix_date(F.to_date(time)) * 24 + F.hour(time)) / hours)


def latest_before(rows: DataFrame, events: DataFrame, key: str, time: str, values: list[str], tie: str,
                  hours: int = 168) -> DataFrame:
    """``rows`` with the ``values`` of the latest of ``events`` with their key that is no later than they are.

    Of events at one time the one with the greatest ``tie`` counts.  Both sides have
    the columns ``key`` and ``time``.  Rows without a key, a time or such an event get
    NULL; events without a key or a time never count.
    """
    part = stretch_of(time, hours)
    value = F.struct(*values)
    held = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    events = events.where(F.col(key).isNotNull() & F.col(time).isNotNull()) \
        .select(key, time, part.alias("__part"), F.col(tie).alias("__tie"), value.alias("__value"))
    found = held.select(key, time, part.alias("__part"), F.struct(*rows.columns).alias("__row"))

    # The latest event of the stretches before, for each key and stretch that has rows.
    last = events.groupBy(key, "__part").agg(F.max_by("__value", F.struct(time, "__tie")).alias("__value"))
    stretches = found.select(key, "__part").distinct().withColumn("__asked", F.lit(True))
    earlier = Window.partitionBy(key).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = last.join(stretches, [key, "__part"], "full").withColumn("__before", F.last("__value", ignorenulls=True).over(earlier)) \
        .where("__asked").select(key, "__part", "__before")

    # An event comes before the rows of the same time.
    upto = Window.partitionBy(key, "__part").orderBy(time, F.col("__row").isNotNull(), "__tie") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = events.unionByName(found, allowMissingColumns=True).withColumn("__value", F.last("__value", ignorenulls=True).over(upto)) \
        .where("__row is not null").join(before, [key, "__part"], "left") \
        .select("__row", F.coalesce("__value", "__before").alias("__value"))
    rest = rows.where(F.col(key).isNull() | F.col(time).isNull())
    return merged.select("__row.*", "__value.*").unionByName(rest, allowMissingColumns=True)


def sessions(rows: DataFrame, key: str, time: str, pause: str, hours: int = 24) -> DataFrame:
    """Rows of each key that follow one another within ``pause``: ``key``, ``start``, ``end`` and ``rows``.

    ``pause`` is an interval such as ``30 minutes``.  Rows without a key or a time
    belong to no session.  Sessions are found within stretches of time first; then those
    that are near the edge of their stretch are joined.  A task reads its rows in order
    and holds no table of them, so it needs little memory however many there are.
    """
    gap = F.expr(f"interval {pause}")

    def islands(df: DataFrame, within: list[str], end: Column, count: Column) -> DataFrame:
        order = Window.partitionBy(*within).orderBy("start")
        marked = df.select("*", F.coalesce(F.col("start") > F.lag(end).over(order) + gap, F.lit(True)).alias("__opens"),
                           F.coalesce(F.lead("start").over(order) > end + gap, F.lit(True)).alias("__closes"),
                           F.sum(count).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("__upto"))
        # A session is told by its last row: both values below only grow, so the greatest so far is that of its first row.
        opened = lambda value: F.max(F.when(F.col("__opens"), value)).over(order)
        return marked.select(*within, opened(F.col("start")).alias("__start"), end.alias("end"), "__closes",
                             (F.col("__upto") - opened(F.col("__upto") - count)).alias("rows")) \
            .where("__closes").select(*within, F.col("__start").alias("start"), "end", "rows")

    held = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()) \
        .select(key, F.col(time).alias("start"), stretch_of(time, hours).alias("__part"))
    local = islands(held, [key, "__part"], F.col("start"), F.lit(1))
    inside = (stretch_of(F.col("start") - gap, hours) == F.col("__part")) & (stretch_of(F.col("end") + gap, hours) == F.col("__part"))
    edges = local.withColumn("__part", F.when(~inside, F.lit(None)).otherwise(F.col("__part")))
    return islands(edges, [key, "__part"], F.col("end"), F.col("rows")).drop("__part")
