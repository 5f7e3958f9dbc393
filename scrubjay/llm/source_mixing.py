"""Mixing sources to target weights by temperature.

The share of tokens of each source is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and normalised.  The exponent is bisected, in
sixteen parts a pass, until the weights reach the wanted entropy; if a source
would then be repeated more often than allowed, it is raised until the limit
holds.  The weights become budgets in tokens, and each budget is realised as
block permutations: whole random orders of the source's documents, then the
beginning of one more.

Only DataFrame functions are used.  The place of a document in a block is a hash
of its id, so the cut of the last block is a single number per source.  It is
found from token sums of hash ranges and an ordering of the one range that holds
it, so no source is ever sorted or gathered as a whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubjay.llm.staging import stage

#: Exponents tried at once in a pass, and passes: 16 ** 6 steps in all.
PARTS, PASSES = 16, 6
#: Documents that a range of hashes holds on average.
RANGE_ROWS = 4096


@dataclass(frozen=True)
class Target:
    """What the mix should look like.

    ``entropy``: entropy of the weights as a share of the largest possible;
    ``repeats``: times that a document may appear at most;
    ``budget``: tokens of the mix, all tokens of the input if None.
    """

    entropy: float = 0.95
    repeats: float = 4.0
    budget: float | None = None
    seed: int = 7


def word_count(text: Column) -> Column:
    """Words of a text as its size in tokens; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def _source_key(source: Column) -> Column:
    """A name that is never NULL, so that documents without a source are one source."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("none"))


def _draw(doc_id: Column, block: Column, seed: int) -> Column:
    """The place of a document in a block, uniform in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, block.cast("bigint"), F.lit(seed)), 11) * F.lit(2.0**-53)


def find_exponent(shares: DataFrame, target: Target, size: float) -> float:
    """The exponent for the ``share`` column of a table of sources.

    ``size`` is the budget over the tokens there are.  Natural shares that are
    even enough keep the exponent 1.
    """
    first = shares.agg(F.count("*").alias("n"), F.min("share").alias("least")).first()
    if first["n"] < 2:
        return 1.0
    wanted, least = target.entropy * math.log(first["n"]), first["least"]

    def fits(exponent: float, total: float, logs: float) -> tuple[bool, bool]:
        entropy = math.log(total) - exponent * logs / total
        repeats = size * least ** (exponent - 1) / total
        return entropy >= wanted - 1e-12, repeats <= max(target.repeats, size) + 1e-9

    def search(good: int) -> float:
        """The border between exponents where ``fits()[good]`` changes."""
        low, high = 0.0, 1.0
        for _ in range(PASSES):
            tried = [low + (high - low) * k / PARTS for k in range(PARTS + 1)]
            sums = shares.agg(
                *[F.sum(F.pow("share", F.lit(a))).alias(f"t{k}") for k, a in enumerate(tried)],
                *[F.sum(F.pow("share", F.lit(a)) * F.log("share")).alias(f"l{k}") for k, a in enumerate(tried)],
            ).first()
            right = [fits(a, sums[f"t{k}"], sums[f"l{k}"])[good] for k, a in enumerate(tried)]
            if good == 0:  # even enough up to the border
                if right[-1]:
                    return high
                k = max([i for i, r in enumerate(right) if r], default=0)
                low, high = tried[k], tried[k + 1]
            else:  # few enough repeats from the border on
                if right[0]:
                    return low
                k = min([i for i, r in enumerate(right) if r], default=PARTS)
                low, high = tried[k - 1], tried[k]
        return low if good == 0 else high

    return max(search(0), search(1))


def plan_mix(sizes: DataFrame, target: Target = Target()) -> DataFrame:
    """The plan of a mix, one row per source.

    ``sizes`` has ``doc_id``, ``source_key`` and ``n_tokens``.  The plan has
    ``source_key``, ``weight``, ``whole_blocks`` and ``cut``: documents whose place
    in the block after the whole ones is at most ``cut`` appear once more.
    Sources without a token have no weight; their documents appear once.
    """
    sources = stage(sizes.groupBy("source_key").agg(
        F.sum("n_tokens").alias("tokens"), F.count("*").alias("n_docs")), "mix-sources")
    total = sources.agg(F.sum("tokens"), F.sum("n_docs")).first()
    tokens, rows = total[0] or 0, total[1] or 0
    if not tokens:
        return sources.select("source_key", F.lit(0.0).alias("weight"), F.lit(1).cast("bigint").alias("whole_blocks"),
                              F.lit(-1.0).alias("cut"))
    budget = float(target.budget if target.budget is not None else tokens)
    shares = sources.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(float(tokens)))
    exponent = find_exponent(shares, target, budget / tokens)
    norm = shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
    quota = shares.withColumn("weight", F.pow("share", F.lit(exponent)) / F.lit(norm)) \
        .withColumn("blocks", F.col("weight") * F.lit(budget) / F.col("tokens")) \
        .withColumn("whole_blocks", F.floor(F.col("blocks") + F.lit(1e-9))) \
        .withColumn("rest", F.greatest(F.lit(0.0), (F.col("blocks") - F.col("whole_blocks")) * F.col("tokens")))

    ranges = max(1, math.ceil(rows / RANGE_ROWS))
    placed = sizes.where("n_tokens > 0").join(quota.select("source_key", "whole_blocks", "rest"), "source_key") \
        .withColumn("draw", _draw(F.col("doc_id"), F.col("whole_blocks"), target.seed)) \
        .withColumn("part", F.floor(F.col("draw") * ranges))
    by_part = Window.partitionBy("source_key").orderBy("part")
    border = placed.groupBy("source_key", "part", "rest").agg(F.sum("n_tokens").alias("tokens")) \
        .withColumn("before", F.sum("tokens").over(by_part) - F.col("tokens")) \
        .where("before <= rest and rest < before + tokens") \
        .select("source_key", "part", "before")
    by_draw = Window.partitionBy("source_key").orderBy("draw").rangeBetween(Window.unboundedPreceding, 0)
    cuts = placed.join(border, ["source_key", "part"]) \
        .withColumn("so_far", F.col("before") + F.sum("n_tokens").over(by_draw)) \
        .groupBy("source_key").agg(F.coalesce(
            F.max(F.when(F.col("so_far") <= F.col("rest"), F.col("draw"))),
            F.min("part") / F.lit(float(ranges)) - F.lit(2.0**-53)).alias("cut"))
    plan = sources.select("source_key").join(quota.select("source_key", "weight", "whole_blocks"), "source_key", "left") \
        .join(cuts, "source_key", "left") \
        .select("source_key", F.coalesce("weight", F.lit(0.0)).alias("weight"),
                F.coalesce("whole_blocks", F.lit(1)).cast("bigint").alias("whole_blocks"),
                F.coalesce("cut", F.lit(-1.0)).alias("cut"))
    return stage(plan, "mix-plan")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source_key``, ``source`` and ``n_tokens`` of every document, staged."""
    return stage(docs.select("doc_id", _source_key(F.col("source")).alias("source_key"), "source",
                             word_count(F.col("text")).alias("n_tokens")), "mix-sizes")


def apply_mix(docs: DataFrame, plan: DataFrame, target: Target = Target()) -> DataFrame:
    """The documents of the mix: the rows of ``docs`` with ``block`` and ``place``.

    A row appears once in each whole block, and in the last one if its place is
    within the cut.  Sorting by ``block`` and ``place`` gives the training order.
    Columns of ``docs`` named ``block`` or ``place`` are replaced.
    """
    kept = [c for c in docs.columns if c not in ("block", "place")]
    rows = docs.select(F.struct(*kept).alias("row"), F.col("doc_id").alias("id"),
                       _source_key(F.col("source")).alias("source_key"))
    last = F.when(_draw(F.col("id"), F.col("whole_blocks"), target.seed) <= F.col("cut"), 1).otherwise(0)
    blocks = rows.join(plan.select("source_key", "whole_blocks", "cut"), "source_key") \
        .withColumn("copies", F.col("whole_blocks") + last).where("copies > 0") \
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1)))
    return blocks.select("row.*", "block", _draw(F.col("id"), F.col("block"), target.seed).alias("place"))


def mix_sources(docs: DataFrame, target: Target = Target()) -> DataFrame:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``) as ids, without texts.

    Returns ``doc_id``, ``source``, ``n_tokens``, ``weight`` of the source, ``block``
    and ``place``.  Repeated rows share their place; an empty table gives an empty mix.
    """
    sizes = document_sizes(docs)
    plan = plan_mix(sizes, target)
    mixed = apply_mix(sizes, plan, target)
    return mixed.join(plan.select("source_key", "weight"), "source_key") \
        .select("doc_id", "source", "n_tokens", "weight", "block", "place")
