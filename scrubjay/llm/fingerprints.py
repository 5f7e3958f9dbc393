"""Document fingerprints that subtract: invertible Bloom lookup tables of passage digests.

A text is cut into passages (lines, sentences and clauses); each distinct passage
gets a digest that carries its own check bits.  All digests are inserted into a
table of cells, each digest into one cell of each third of the table; a cell keeps
the XOR of its digests.  Subtracting the tables of two versions, which is XOR
again, cancels every passage they share.  What is left is peeled: a cell with a
single digest shows by its check bits, and removing it from its other two cells
frees more.

A fingerprint is one table, for texts of any length, and is enough for versions
that differ in few passages.  Where peeling gets stuck, the digests are dealt into
several tables by their leading bits, and only those tables that are still stuck are
dealt again.  So the cells grow with the difference, and the work stays
proportional to the passages.

A digest of the complete text stands in front, so that texts which differ anywhere
have different fingerprints.  Everything is built from DataFrame functions and runs
inside the row, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ends of passages: line breaks, and white space after a mark that closes a clause.
PASSAGE_END = r"[\r\n]+|(?<=[.!?,;:|])\s+"
#: A digest, from its low bits: a check of the others, its cell in each third, and the bits that deal it to tables.
CHECK_BITS, CELL_BITS, DEAL_BITS = 24, 4, 3
CHECK_MASK = 2**CHECK_BITS - 1
CELL_SHIFTS = [CHECK_BITS + CELL_BITS * third for third in range(3)]
DEAL_SHIFTS = list(range(64 - DEAL_BITS, CELL_SHIFTS[-1] + CELL_BITS - 1, -DEAL_BITS))
PEELING_ROUNDS = 24
#: A stuck table with fewer empty cells than this, of 48, is dealt into four instead of two, and from so many digests on into eight.
EMPTY_CELLS, MANY_DIGESTS = 6, 100


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def _none() -> Column:
    return F.array().cast("array<bigint>")


def _long(number: int) -> Column:
    return F.lit(number).cast("bigint")


def _check(high: Column) -> Column:
    return F.xxhash64(high, F.lit(1)).bitwiseAND(F.lit(CHECK_MASK))


def _digest(passage: Column) -> Column:
    """A 64-bit digest whose low bits check the high ones."""
    high = F.shiftrightunsigned(F.xxhash64(passage), CHECK_BITS)
    return _let(high, lambda h: F.shiftleft(h, CHECK_BITS).bitwiseOR(_check(h)))


def _is_digest(cell: Column) -> Column:
    return (cell != 0) & (cell.bitwiseAND(F.lit(CHECK_MASK)) == _check(F.shiftrightunsigned(cell, CHECK_BITS)))


def passage_digests(text: Column) -> Column:
    """The digests of all distinct passages; NULL counts as empty text."""
    passages = F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END),
                        lambda p: F.length(F.trim(p)) > 0)
    return F.array_distinct(F.transform(passages, _digest))


def _deal(digests: Column, shift: int, bits: int) -> Column:
    """Deals digests into ``2**bits`` arrays by their bits from ``shift`` on."""
    values = F.array(*[_long(_signed(value << shift)) for value in range(2**bits)])
    mask = _long(_signed((2**bits - 1) << shift))
    return F.transform(values, lambda value: F.filter(digests, lambda d: d.bitwiseAND(mask) == value))


def _signed(number: int) -> int:
    return number - 2**64 if number >= 2**63 else number


def _places(shift: int, bits: int) -> Column:
    """All values of ``bits`` bits, from ``shift`` on."""
    return F.array(*[_long(at << shift) for at in range(2**bits)])


def _mix(cell: Column, digests: Column, shift: int, bits: int, at: Column) -> Column:
    """``cell`` XOR all digests whose bits from ``shift`` on equal ``at``."""
    mask = _long((2**bits - 1) << shift)
    return F.aggregate(digests, cell, lambda all, d: F.when(d.bitwiseAND(mask) == at, all.bitwiseXOR(d)).otherwise(all))


def lookup_table(digests: Column) -> Column:
    """The table of a set of digests: the cells of its three thirds, one after another."""
    def third(shift: int) -> Column:
        # Dealt by the upper half of the bits first, a digest is looked at 8 times instead of 16.
        half = CELL_BITS // 2
        return F.flatten(F.transform(_deal(digests, shift + half, half), lambda near: F.transform(
            _places(shift, half), lambda at: _mix(_long(0), near, shift, half, at))))

    return F.concat(*map(third, CELL_SHIFTS))


def subtract(one: Column, other: Column) -> Column:
    """The table of the digests that two tables do not share."""
    return F.zip_with(one, other, lambda a, b: a.bitwiseXOR(b))


def _remove(table: Column, digests: Column) -> Column:
    """The table without a few of its digests."""
    def third(number: int, shift: int) -> Column:
        return F.zip_with(F.slice(table, number * 2**CELL_BITS + 1, 2**CELL_BITS), _places(shift, CELL_BITS),
                          lambda cell, at: _mix(cell, digests, shift, CELL_BITS, at))

    return F.concat(*[third(number, shift) for number, shift in enumerate(CELL_SHIFTS)])


def peel(difference: Column) -> Column:
    """Recovers all digests of a subtracted table, or NULL if it holds too many for its cells."""
    def step(state: Column, _: Column) -> Column:
        def without(single: Column) -> Column:
            return F.when(F.size(single) == 0, F.struct(
                state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("ended"))
            ).otherwise(F.struct(
                _remove(state["cells"], single).alias("cells"),
                F.concat(state["found"], single).alias("found"), F.lit(False).alias("ended")))

        return F.when(state["ended"], state).otherwise(
            _let(F.array_distinct(F.filter(state["cells"], _is_digest)), without))

    def result(end: Column) -> Column:
        # A mixed cell that passes for a digest by chance leaves cells filled, or is found twice.
        whole = F.forall(end["cells"], lambda c: c == 0) & (F.size(F.array_distinct(end["found"])) == F.size(end["found"]))
        return F.when(whole, end["found"])

    start = F.struct(difference.alias("cells"), _none().alias("found"), F.lit(False).alias("ended"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, step, result)


def _step(table: Column, digests: Column) -> Column:
    """How far apart the values of the dealing bits are at which a stuck table's parts begin."""
    overfull = F.size(F.filter(table, lambda cell: cell == 0)) < EMPTY_CELLS
    return F.when(~overfull, 2**(DEAL_BITS - 1)).when(F.size(digests) < MANY_DIGESTS, 2).otherwise(1).cast("bigint")


def differing_digests(one: Column, other: Column, one_table: Column, other_table: Column) -> Column:
    """The digests that only one of two sets holds, given the sets and their tables.

    The table of a difference is the same whether two tables are subtracted or both
    sets are put into one table, where shared digests cancel.  The second way is
    taken for the tables that a stuck one is dealt into: two, or four or eight if it
    is overfull.
    """
    def deal(state: Column, shift: Column) -> Column:
        def parts(stuck: Column) -> Column:
            mask = _long(2**DEAL_BITS) - stuck["step"]
            values = F.sequence(_long(0), _long(2**DEAL_BITS - 1), stuck["step"])
            return _let(F.call_function("shiftleft", mask, shift), lambda mask: F.transform(values, lambda value: _let(
                F.call_function("shiftleft", value, shift), lambda value: F.filter(
                    stuck["digests"], lambda d: d.bitwiseAND(mask) == value))))

        def attempt(digests: Column) -> Column:
            return _let(lookup_table(digests), lambda table: F.struct(
                digests.alias("digests"), _step(table, digests).alias("step"), peel(table).alias("found")))

        tried = F.transform(F.flatten(F.transform(state["stuck"], parts)), attempt)
        return F.when(F.size(state["stuck"]) == 0, state).otherwise(_let(tried, lambda tried: F.struct(
            F.transform(F.filter(tried, lambda t: t["found"].isNull()), lambda t: F.struct(
                t["digests"].alias("digests"), t["step"].alias("step"))).alias("stuck"),
            F.concat(state["found"], F.flatten(F.transform(
                F.filter(tried, lambda t: t["found"].isNotNull()), lambda t: t["found"]))).alias("found"))))

    def dealt(table: Column) -> Column:
        both = F.concat(one, other)
        start = F.struct(F.array(F.struct(both.alias("digests"), _step(table, both).alias("step"))).alias("stuck"),
                         _none().alias("found"))
        return F.aggregate(F.array(*map(F.lit, DEAL_SHIFTS)), start, deal,
                           lambda end: F.when(F.size(end["stuck"]) == 0, end["found"]))

    # Digests that agree in all bits that deal them are not told apart by any table.
    directly = F.concat(F.array_except(one, other), F.array_except(other, one))
    return _let(subtract(one_table, other_table), lambda table: F.coalesce(peel(table), dealt(table), directly))


def fingerprint_text(text_hash: Column, table: Column) -> Column:
    """A fingerprint as text: the hash of the whole text, then every cell."""
    return F.concat_ws("-", F.hex(text_hash), F.array_join(F.transform(
        table, lambda c: F.when(c == 0, F.lit("")).otherwise(F.hex(c))), ","))


def compare_versions(versions: DataFrame, old: str = "old_text", new: str = "new_text") -> DataFrame:
    """Adds the fingerprints of two text columns, the digests that differ and the likeness.

    Added: ``old_fingerprint``, ``new_fingerprint`` (string), ``removed``, ``added``
    (passage digests only in the old or new text) and ``likeness`` (double), the
    share of all distinct passages that both texts hold.
    NULL text counts as empty; two texts without passages have likeness 1.
    Every row is compared by itself, so repeated rows give repeated results and an
    empty table an empty one.  Existing columns of those names are replaced.
    """
    row = versions.select(F.struct("*").alias("row"), F.coalesce(old, F.lit("")).alias("a"),
                          F.coalesce(new, F.lit("")).alias("b"))
    row = row.select("row", F.xxhash64("a").alias("hash_a"), F.xxhash64("b").alias("hash_b"),
                     passage_digests(F.col("a")).alias("a"), passage_digests(F.col("b")).alias("b"))
    row = row.select("*", lookup_table(F.col("a")).alias("table_a"), lookup_table(F.col("b")).alias("table_b"))
    row = row.select("*", differing_digests(F.col("a"), F.col("b"), F.col("table_a"),
                                            F.col("table_b")).alias("found"))
    together = (F.size("a") + F.size("b") + F.size("found")) / 2
    new_columns = {
        "old_fingerprint": fingerprint_text(F.col("hash_a"), F.col("table_a")),
        "new_fingerprint": fingerprint_text(F.col("hash_b"), F.col("table_b")),
        "removed": F.array_intersect("a", "found"), "added": F.array_intersect("b", "found"),
        "likeness": F.when(together == 0, F.lit(1.0)).otherwise((together - F.size("found")) / together),
    }
    kept = [F.col("row")[c].alias(c) for c in versions.columns if c not in new_columns]
    return row.select(*kept, *[c.alias(n) for n, c in new_columns.items()])
