"""Spelling variants: words of a corpus that are one edit apart, and the usual form of each.

Letters are hashed to a few symbols, which leaves a small vocabulary of reduced
words.  All reduced words that are one edit away from a reduced word are generated
and joined with the reduced vocabulary; two words one edit apart always meet there.
The words behind the reduced ones are then compared as they are written.

Reduced words travel as 64-bit polynomials of their symbols.  An edit changes such a
number by a term or two, so even words of many thousand letters take little memory,
and a chance collision only adds a pair that the comparison drops.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.staging import ship_package, stage

#: Letters of a word, once A to Z are in lower case.
LETTERS = r"[a-zÀ-ÿ]"
#: Symbols that letters are hashed to; the base of the polynomials and its inverse modulo 2**64.
SYMBOLS = 8
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Different words that a task counts before it hands them on, and edits that leave it together.
WORDS_AT_ONCE, EDITS_AT_ONCE = 300_000, 500_000


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all whole texts; only A to Z are lower-cased.

    NULL texts have no words.  Repeated rows count each.
    """
    ship_package()
    word = re.compile(f"{LETTERS}{{{shortest},}}")

    def table(counts: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for rows in batches:
            for text in rows["text"]:
                counts.update(word.findall(text.encode().lower().decode()))
                if len(counts) >= WORDS_AT_ONCE:
                    yield table(counts)
                    counts = Counter()
        if counts:
            yield table(counts)

    return docs.select("text").where("text is not null").mapInPandas(run, "word string, n bigint") \
        .groupBy("word").agg(F.sum("n").alias("n"))


def reduced(words: list[str]) -> np.ndarray:
    """The symbols, from 1, of words of one length: a row for each."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1).astype(np.uint64)
    return (letters * np.uint64(0x9E3779B1) >> np.uint64(15)) % np.uint64(SYMBOLS) + np.uint64(1)


def _powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length, BASE, np.uint64)))[:length]


def code(symbols: np.ndarray) -> np.ndarray:
    """The polynomial of each row of symbols, modulo 2**64."""
    return (symbols * _powers(symbols.shape[1])).sum(axis=1, dtype=np.uint64)


def edits(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of symbols and the polynomials of their neighbours, each pair of neighbours from one side only.

    These are the row itself, the row with a symbol replaced by a greater one, and
    the row without a symbol.  A smaller symbol or one more make the other word of
    such a pair.  Deleting any of several equal symbols in a row is the same edit.
    """
    rows, length = symbols.shape
    powers, whole = _powers(length), code(symbols)
    upto = np.cumsum(symbols * powers, axis=1, dtype=np.uint64)
    found = [(np.arange(rows), whole)]
    for symbol in range(2, SYMBOLS + 1):
        row, at = np.nonzero(symbols < symbol)
        found.append((row, whole[row] + (np.uint64(symbol) - symbols[row, at]) * powers[at]))
    last = np.ones(symbols.shape, bool)
    last[:, :-1] = symbols[:, :-1] != symbols[:, 1:]
    row, at = np.nonzero(last)
    after = whole[row] - upto[row, at]
    found.append((row, upto[row, at] - symbols[row, at] * powers[at] + after * np.uint64(INVERSE)))
    return tuple(map(np.concatenate, zip(*found)))


def _by_length(words: pd.Series) -> Iterator[np.ndarray]:
    """Places of words of one length, few enough that their edits fit in memory."""
    for length, places in words.groupby(words.str.len().to_numpy()).indices.items():
        step = max(1, EDITS_AT_ONCE // (SYMBOLS * int(length)))
        for at in range(0, len(places), step):
            yield places[at: at + step]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``; no word twice) that are one edit apart, from both sides.

    Returns ``word``, ``near_word`` and its ``near_n``.  An edit inserts, deletes or
    replaces one code point.  NULL and empty words take no part.
    """
    ship_package()

    def reduce_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in _by_length(rows["word"]):
                part = rows.iloc[at]
                yield part.assign(code=code(reduced(part["word"].to_list())).view(np.int64))

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in _by_length(rows["word"]):
                row, near = edits(reduced(rows["word"].iloc[at].to_list()))
                yield pd.DataFrame({"edited": near.view(np.int64), "code": rows["code"].to_numpy()[at][row]})

    coded = stage(words.select("word", F.col("n").cast("bigint").alias("n")).where("word <> ''")
                  .mapInPandas(reduce_words, "word string, n bigint, code bigint"), "reduced-words")
    vocabulary = coded.groupBy("code").agg(F.min("word").alias("word"))
    pairs = vocabulary.mapInPandas(edit, "edited bigint, code bigint") \
        .join(vocabulary.select(F.col("code").alias("edited")), "edited")
    pairs = pairs.select(F.explode(F.when(F.col("code") == F.col("edited"), F.array(F.struct("code", F.col("edited").alias("near_code"))))
                                   .otherwise(F.array(F.struct("code", F.col("edited").alias("near_code")),
                                                      F.struct(F.col("edited").alias("code"), F.col("code").alias("near_code"))))).alias("p")) \
        .select("p.*")
    near = coded.select(F.col("word").alias("near_word"), F.col("n").alias("near_n"), F.col("code").alias("near_code"))
    return pairs.join(coded.select("word", "code"), "code").join(near, "near_code") \
        .where(F.levenshtein("word", "near_word", 1) == 1).select("word", "near_word", "near_n")


def spelling_variants(words: DataFrame, times: int = 10) -> DataFrame:
    """Each of ``words`` (``word``, ``n``) with the form that it is a variant of.

    ``n_near`` counts the words one edit away.  ``form`` is the most frequent of
    them, the first in code-point order among equals, if it is at least ``times``
    as frequent as the word, and ``form_n`` its count; else both are NULL.  ``root`` is
    where the forms of forms end, the word itself if it has none.
    """
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near_word").alias("word"))).alias("form"))
    usual = -F.col("form.n") >= times * F.col("n")
    found = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("form.word")).alias("form"), F.when(usual, -F.col("form.n")).alias("form_n")), "word-forms")

    # Every step doubles how far a root looks ahead; forms grow in number, so there is an end.
    roots = found.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stage(roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"), "word-roots")
        roots = joined.select("word", "root")
        if joined.where("further is not null").isEmpty():
            break
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
