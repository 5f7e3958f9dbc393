"""Severity of toxic text by cumulative-link ordinal regression.

A text is described by which words, and which beginnings of words, it has.  One
weighted sum of these features is shared by all ordered thresholds; the distance
to each threshold gives the probability that the severity is above it, and the
probabilities add up to the expected severity.

The model is fitted on a bounded sample of labelled documents.  Labels only say
whether a document is toxic, so toxic documents are graded by how many different
words they have that are common in toxic documents and rare in clean ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.staging import ship_package

#: Labelled documents that the model is fitted on at most, and features that it keeps at most.
SAMPLE_ROWS, MOST_FEATURES = 4000, 500
#: Lengths of word beginnings used as features besides whole words.
BEGINNINGS = (3, 4, 5, 6)
#: Expected severity from which a document is toxic, on a scale from 0 to 2.
TOXIC = 0.5

WORD = re.compile(r"\w+")


def word_features(word: str) -> list[int]:
    """32-bit numbers of a word and of its beginnings."""
    return [zlib.crc32(word.encode()), *(zlib.crc32(f"{word[:k]}*".encode()) for k in BEGINNINGS if len(word) > k)]


@dataclass(frozen=True)
class SeverityModel:
    """Weights of features and ascending thresholds; grades run from 0 to the number of thresholds."""

    weights: dict[int, float]
    thresholds: tuple[float, ...]

    def scorer(self):
        """A function from a text to its expected severity."""
        known: dict[str, tuple[int, ...]] = {}
        ends = np.array(self.thresholds)

        def score(text: str) -> float:
            found: set[int] = set()
            for word in set(WORD.findall(text.lower())):
                useful = known.get(word)
                if useful is None:
                    if len(known) > 300_000:
                        known.clear()
                    useful = known[word] = tuple(f for f in word_features(word) if f in self.weights)
                if useful:
                    found.update(useful)
            total = sum(self.weights[f] for f in sorted(found))
            return float((1 / (1 + np.exp(np.clip(ends - total, -30, 30)))).sum())

        return score


def fit_ordinal(x: np.ndarray, grades: np.ndarray, levels: int, rounds: int = 2000, penalty: float = 1e-5
                ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of greatest likelihood (with an L2 penalty), by Adam.

    ``P(grade <= k) = sigmoid(threshold[k] - x @ weights)``.  Thresholds stay in
    order because the logarithms of their distances are fitted.  Weights are never
    negative: no word makes a text less toxic.
    """
    kinds, count = np.unique(np.column_stack([x, grades]), axis=0, return_counts=True)
    x, grades, share = kinds[:, :-1], kinds[:, -1].astype(np.int64), count / count.sum()
    rows, n = np.arange(len(x)), x.shape[1]
    values = np.concatenate([np.full(n, 0.1), [1.0], np.zeros(levels - 2)])
    m, v = np.zeros(len(values)), np.zeros(len(values))
    for k in range(1, rounds + 1):
        weights, gaps = values[:n], np.concatenate([values[n: n + 1], np.exp(values[n + 1:])])
        ends = np.concatenate([[-np.inf], np.cumsum(gaps), [np.inf]])
        below = 1 / (1 + np.exp(-np.clip(ends[None, :] - (x @ weights)[:, None], -40, 40)))
        slope = below * (1 - below)
        high, low = slope[rows, grades + 1], slope[rows, grades]
        pull = share / np.maximum(below[rows, grades + 1] - below[rows, grades], 1e-12)
        by_end = np.bincount(grades, low * pull, levels + 1) - np.bincount(grades + 1, high * pull, levels + 1)
        by_gap = np.cumsum(by_end[1:-1][::-1])[::-1] * np.concatenate([[1.0], gaps[1:]])
        g = np.concatenate([x.T @ ((high - low) * pull) + penalty * weights, by_gap])
        m, v = 0.9 * m + 0.1 * g, 0.98 * v + 0.02 * g * g
        values = values - 0.02 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.98**k)) + 1e-6)
        values[:n] = np.maximum(0, values[:n])
    return values[:n], np.cumsum(np.concatenate([values[n: n + 1], np.exp(values[n + 1:])]))


def fit_severity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """A model from ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Of more than ``sample_rows`` labelled documents a fixed random sample is used.
    Without labels of both kinds nothing can be told apart: every severity is then 0.
    """
    ship_package()
    chosen = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id") \
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic")) \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [np.unique([f for w in set(WORD.findall(t.lower())) for f in word_features(w)], return_counts=True)
                     if t else (np.empty(0), np.empty(0)) for t in rows["text"]]
            # As bytes, millions of numbers reach the driver without an object for each.
            yield pd.DataFrame({"toxic": rows["toxic"], "features": [f.astype(np.uint32).tobytes() for f, _ in found],
                                "counts": [c.astype(np.uint16).tobytes() for _, c in found]})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(chosen, "doc_id") \
        .select("toxic", "text").mapInPandas(features, "toxic int, features binary, counts binary").toPandas()
    toxic = rows["toxic"].to_numpy(dtype=np.int64) if len(rows) else np.empty(0, np.int64)
    if not 0 < toxic.sum() < len(toxic):
        return SeverityModel({}, (30.0, 31.0))

    owner = np.repeat(np.arange(len(rows), dtype=np.int32), rows["features"].map(len) // 4)
    all_features = np.frombuffer(b"".join(rows["features"]), np.uint32)
    counts = np.frombuffer(b"".join(rows["counts"]), np.uint16)
    names, column = np.unique(all_features, return_inverse=True)
    seen, seen_toxic = np.bincount(column), np.bincount(column, weights=toxic[owner])
    share = toxic.mean()
    # How many standard deviations more often a feature stands in toxic documents than by chance.
    surplus = (seen_toxic - seen * share) / np.sqrt(seen * share * (1 - share))
    useful = np.flatnonzero((seen_toxic >= 5) & (surplus > 6) & (seen_toxic > 0.5 * seen))
    useful = useful[np.argsort(-surplus[useful], kind="stable")[:MOST_FEATURES]]
    at = np.full(len(names), -1)
    at[useful] = np.arange(len(useful))
    x = np.zeros((len(rows), len(useful)))
    kept = at[column] >= 0
    x[owner[kept], at[column[kept]]] = 1

    flagged = np.bincount(owner[kept], counts[kept], len(rows))
    middle = np.median(flagged[toxic == 1])
    grades = toxic + ((toxic == 1) & (flagged > middle))
    weights, thresholds = fit_ordinal(x, grades, 3)
    return SeverityModel({int(f): float(w) for f, w in zip(names[useful], weights)}, tuple(map(float, thresholds)))


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``doc_id``, expected ``severity`` (0 to 2) and ``toxic`` (boolean) of every whole text.

    NULL counts as empty text.  Repeated rows are scored each; other columns are ignored.
    """
    ship_package()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = model.scorer()
        for rows in batches:
            severity = np.array([score(t) for t in rows["text"]])
            yield pd.DataFrame({"doc_id": rows["doc_id"], "severity": severity, "toxic": severity >= TOXIC})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")) \
        .mapInPandas(run, f"doc_id {kind}, severity double, toxic boolean")


def drop_toxic(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """``docs`` without its toxic documents, in one pass; all columns and other rows stay."""
    ship_package()
    score_text = F.pandas_udf(_severities(model), "double")
    return docs.where(score_text(F.coalesce("text", F.lit(""))) < TOXIC)


def _severities(model: SeverityModel):
    def severities(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for texts in batches:
            yield pd.Series([score(t) for t in texts], dtype=float)

    return severities
