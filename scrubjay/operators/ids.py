"""Contiguous ids for new rows, assigned in parallel.

``monotonically_increasing_id`` puts the partition index in the upper 31
bits and the row's position inside the partition in the lower 33 bits.  The
position plus the number of rows in all earlier partitions is a dense
0-based row index.  Only one count per partition travels to the driver (a
list as long as the number of partitions, not the data), the offsets are
turned into a small lookup table, and every row gets its id in the same
pass, with no sort and no single-partition window.

The input is checkpointed first, so the two passes (count, then assign) see
the same rows in the same partitions even if an executor is lost in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LOW_BITS = 33


def assign_ids(df: DataFrame, first_id: int | F.Column, column: str = "id",
               checkpoint: bool = True) -> DataFrame:
    """Gives the rows of ``df`` the ids ``first_id`` .. ``first_id + n - 1``.

    Which row gets which id is not specified; every id is used once.
    """
    if checkpoint:
        df = df.checkpoint(eager=True)
    spark = df.sparkSession
    tagged = df.withColumn("__mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("__part", F.shiftright("__mid", _LOW_BITS))
    counts = sorted(tuple(r) for r in tagged.groupBy("__part").count().collect())
    offsets, running = [], 0
    for part, n in counts:
        offsets.append((part, running))
        running += n
    if not offsets:
        return df.withColumn(column, F.lit(None).cast("bigint")).limit(0)
    table = spark.createDataFrame(offsets, "__part long, __offset long")
    position = F.col("__mid") - F.shiftleft(F.col("__part"), _LOW_BITS)
    start = first_id if isinstance(first_id, F.Column) else F.lit(first_id)
    # The offsets table has one row per input partition; it is broadcast.
    return (tagged.join(F.broadcast(table), "__part", "inner")
            .withColumn(column, (start + F.col("__offset") + position).cast("bigint"))
            .drop("__mid", "__part", "__offset"))
