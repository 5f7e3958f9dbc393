"""Near-duplicate documents: a join on the Jaccard similarity of word n-grams.

1. Copies (the same words in the same order) are folded into one representative.
2. Every representative gets a MinHash signature for each tree of an LSH forest.
   A tree is a sorted trie of signatures: documents with a common prefix stand
   together.  The prefix that counts as a match is shortened from the full depth
   until pairs at the wanted similarity are found with the target recall.
3. Neighbours in the sorted tries are linked, and linked documents form candidate
   groups.  Any two documents with a common prefix are in one group.
4. Within a group all similarities are computed exactly, block by block as matrix
   products over common n-grams; blocks whose sizes rule out the similarity are
   not paired.  Only each document's number of links and its class leave a block,
   never the pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubjay.llm.staging import ship_package, stage
from scrubjay.operators.components import connected_components

WORDS, SIMILARITY = 5, 0.8
TREES, DEPTH, TARGET_RECALL = 32, 12, 0.995
#: Documents of a block of a large group.
BLOCK = 256

WORD = re.compile(r"\w+")
BASE = np.uint64(0x9E3779B97F4A7C15)


def matched_prefix(similarity: float = SIMILARITY, trees: int = TREES, depth: int = DEPTH,
                   recall: float = TARGET_RECALL) -> int:
    """The longest signature prefix whose matches in ``trees`` tries reach ``recall``."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    return 1


def normal_text(text: str) -> str:
    return " ".join(WORD.findall(text.lower()))


class Shingler:
    """Distinct 64-bit hashes of all runs of ``words`` words, from one pass over the bytes."""

    def __init__(self, words: int = WORDS):
        self.words, self.power, self.inverse = words, np.ones(1, np.uint64), np.ones(1, np.uint64)

    def _reserve(self, size: int) -> None:
        if size > len(self.power):
            size = 1 << size.bit_length()
            step = np.full(size, BASE)
            back = np.full(size, np.uint64(pow(int(BASE), -1, 2**64)))
            step[0] = back[0] = 1
            self.power, self.inverse = np.multiply.accumulate(step), np.multiply.accumulate(back)

    def __call__(self, normal: str) -> np.ndarray:
        """Hashes of a normalised text; one hash of all words if it has fewer; none without words."""
        if not normal:
            return np.empty(0, np.uint64)
        data = np.frombuffer(normal.encode(), np.uint8).astype(np.uint64)
        self._reserve(len(data) + 1)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * self.power[: len(data)])])
        gaps = np.flatnonzero(data == 32)
        starts, ends = np.concatenate([[0], gaps + 1]), np.concatenate([gaps, [len(data)]])
        n = max(1, len(starts) - self.words + 1)
        starts, ends = starts[:n], ends[-n:]
        return np.unique(mix((sums[ends] - sums[starts]) * self.inverse[starts]))


def mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def prefix_keys(shingles: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each tree, one number for the first ``length`` MinHashes of its signature."""
    seeds = mix(np.arange(1, trees * length + 1, dtype=np.uint64) * BASE) | np.uint64(1)
    least = np.full(trees * length, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 512):
        part = shingles[at: at + 512]
        hashed = part[:, None] * seeds[None, :]
        np.minimum(least, (hashed ^ (hashed >> np.uint64(32))).min(axis=0), out=least)
    table = mix(least).reshape(trees, length)
    key = np.arange(trees, dtype=np.uint64)
    for k in range(length):
        key = mix(key * BASE + table[:, k])
    return key.view(np.int64)


def similar(rows: np.ndarray, owner: np.ndarray, sizes: np.ndarray, least: float) -> np.ndarray:
    """Which of the documents have at least that Jaccard similarity, as a matrix.

    ``rows`` holds the n-grams of all documents, ``owner`` the document of each.
    """
    order = np.argsort(rows, kind="stable")
    rows, owner = rows[order], owner[order]
    new = np.concatenate([[True], rows[1:] != rows[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    column, owner = column[shared], owner[shared]
    if len(column):
        column = np.cumsum(np.concatenate([[0], np.diff(column) > 0])).astype(np.int64)
    common = np.zeros((len(sizes), len(sizes)), np.float32)
    width = 4096
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [at, at + width])
        held = np.zeros((len(sizes), min(width, int(column[-1]) + 1 - at)), np.float32)
        held[owner[a:b], column[a:b] - at] = 1
        common += held @ held.T
    together = sizes[:, None] + sizes[None, :] - common
    linked = (common >= least * together - 1e-6) & (common > 0)
    np.fill_diagonal(linked, False)
    return linked


def classes(linked: np.ndarray) -> np.ndarray:
    """The smallest index that each document is linked to, over any number of links."""
    now = np.arange(len(linked))
    while True:
        reach = np.where(linked, now[None, :], len(linked)).min(axis=1, initial=len(linked))
        new = np.minimum(now, reach)
        new = new[new]
        if (new == now).all():
            return now
        now = new


def near_duplicates(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY,
                    recall: float = TARGET_RECALL, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` of every document.

    ``class_id`` is the smallest id among the documents that are connected by
    links, ``n_links`` the number of other documents at least as similar as
    ``similarity``, copies included.  Texts shorter than an n-gram count as one
    n-gram.  NULL texts and texts without words are linked to nothing.  Repeated
    rows are copies of each other.  Other columns are ignored.
    """
    ship_package()
    length = matched_prefix(similarity, recall=recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(words)
        for rows in batches:
            normal = [normal_text(t) for t in rows["text"]]
            hashed = [shingles(t) for t in normal]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"], "size": [len(h) for h in hashed],
                "digest": [hashlib.blake2b(t.encode(), digest_size=16).digest() for t in normal],
                "prefixes": [prefix_keys(h, TREES, length) if len(h) else [] for h in hashed]})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = stage(texts.mapInPandas(sign, "doc_id bigint, size int, digest binary, prefixes array<bigint>"), "signatures")
    first = stage(signed.where("size > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "size", "prefixes")).alias("it"), F.count("*").alias("copies"))
        .select("digest", "it.*", "copies"), "representatives")

    in_trie = Window.partitionBy("tree", "prefix").orderBy("doc_id")
    neighbours = first.select("doc_id", F.posexplode("prefixes").alias("tree", "prefix")) \
        .select(F.col("doc_id").alias("a"), F.lag("doc_id").over(in_trie).alias("b")).where("b is not null")
    groups = connected_components(neighbours)

    place = F.row_number().over(Window.partitionBy("component").orderBy("size", "node")) - 1
    members = stage(groups.join(first.select(F.col("doc_id").alias("node"), "size", "copies"), "node")
                    .select("node", "component", "size", "copies", F.floor(place / block).cast("int").alias("block")), "members")
    spans = members.groupBy("component", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    one, other = (spans.select("component", *[F.col(c).alias(f"{c}{x}") for c in ("block", "least", "most")]) for x in "12")
    pairs = one.join(other, "component").where((F.col("block1") <= F.col("block2"))
                                               & (F.col("most1") >= F.col("least2") * similarity)) \
        .select("component", "block1", "block2")
    sides = pairs.select("*", F.col("block1").alias("block")).union(
        pairs.where("block1 < block2").select("*", F.col("block2").alias("block")))
    dealt = members.join(sides, ["component", "block"]).select(
        F.col("node").alias("doc_id"), "component", "block1", "block2", "block", "copies")

    def shingle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler(words)
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"],
                                "shingles": [shingles(normal_text(t)).view(np.int64) for t in rows["text"]]})

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id").drop_duplicates("doc_id")
        sizes = rows["shingles"].map(len).to_numpy()
        linked = similar(np.concatenate(rows["shingles"].to_list()), np.repeat(np.arange(len(rows)), sizes), sizes, similarity)
        side = (rows["block"] == rows["block1"]).to_numpy()
        if not side.all():  # pairs within a block are counted where it meets itself
            linked &= side[:, None] != side[None, :]
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids, "b": ids[classes(linked)], "links": linked @ rows["copies"].to_numpy()})

    wanted = texts.join(members.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    compared = wanted.mapInPandas(shingle, "doc_id bigint, shingles array<bigint>").join(dealt, "doc_id") \
        .groupBy("component", "block1", "block2").applyInPandas(link, "a bigint, b bigint, links bigint")
    compared = stage(compared, "links")
    found = connected_components(compared.select("a", "b"))
    ranks = found.groupBy("component").agg(F.min("node").alias("class_id"))
    classed = found.join(ranks, "component").select(F.col("node").alias("doc_id"), "class_id")
    links = compared.groupBy(F.col("a").alias("doc_id")).agg(F.sum("links").alias("links"))
    per_text = stage(first.select("digest", "doc_id", "copies").join(classed, "doc_id", "left").join(links, "doc_id", "left")
                     .select("digest", F.coalesce("class_id", "doc_id").alias("class_id"),
                             (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return signed.select("doc_id", "digest").join(per_text, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def keep_one_per_class(docs: DataFrame, **options) -> DataFrame:
    """One row of every class of near-duplicates: of the smallest id and, among rows with that id, any one."""
    found = near_duplicates(docs, **options)
    extra = stage(found.where("class_id <> doc_id").select("doc_id"), "extra")
    repeated = stage(found.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated")
    kept = docs.join(extra, "doc_id", "left_anti")
    # Only rows with a repeated id are moved to find the first of each.
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(once.select(docs.columns))
