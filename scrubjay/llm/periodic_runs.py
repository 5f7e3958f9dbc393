"""Stretches of text that repeat themselves, found in a grammar of each text.

The words of a text become numbers, and Re-Pair turns them into a grammar: pairs of
neighbours that occur more than once get a symbol of their own, the most frequent
ones first, until no pair repeats.  A periodic run that lies within a symbol but in
neither of its halves crosses the border between them, so it is looked for once for
each symbol, at that border, and holds wherever the symbol is derived.  What is left
of a text after all replacements is halved as a balanced tree.  Runs that meet in
the text are merged to the longest ones.

Many texts share one pass of array operations, but no text shares its grammar.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.staging import ship_package

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A run has at least so many words, and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words of short texts that are looked at together.
WORDS_AT_ONCE = 200_000
#: Words that a longer period must repeat before it is looked at.
GRAM = 4

Nodes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def re_pair(words: np.ndarray, closes: np.ndarray) -> tuple[Nodes, np.ndarray, np.ndarray]:
    """The grammar of texts that stand one after the other and share no word number.

    ``closes`` marks the last word of each text.  Returns every place at which a
    symbol is derived (symbol, start, border of its halves, end), and where the
    symbols left at the top start and which of them close a text.  Pairs that do
    not overlap a more frequent one are replaced together.
    """
    symbols, starts, closes = words.astype(np.int64), np.arange(len(words)), closes.copy()
    fresh, unused, places = ~closes, int(symbols.max(initial=0)) + 1, []
    scramble = np.random.default_rng(0)
    while True:
        at = np.flatnonzero(fresh)
        pairs, pair, times = np.unique(symbols[at] << 32 | symbols[np.minimum(at + 1, len(symbols) - 1)],
                                       return_inverse=True, return_counts=True)
        repeats = times[pair] > 1
        fresh[at[~repeats]] = False
        at, pair = at[repeats], pair[repeats]
        if not len(at):
            break
        own = times[pair] * (len(pairs) + 1) + scramble.permutation(len(pairs))[pair] + 1
        rank = np.zeros(len(symbols) + 1, np.int64)
        rank[at] = own
        same = rank[at - 1] == own  # of a, a, a, a every other pair is replaced
        step = np.arange(len(at))
        taken = (own >= rank[at - 1]) & (own >= rank[at + 1]) & ((step - np.maximum.accumulate(np.where(same, 0, step))) % 2 == 0)
        often = np.bincount(pair[taken], minlength=len(pairs)) > 1
        fresh[at[taken & ~often[pair]]] = False
        taken &= often[pair]
        one = at[taken]
        if not len(one):
            continue
        symbols[one] = (unused + np.cumsum(often) - 1)[pair[taken]]
        unused += int(often.sum())
        places.append((symbols[one], starts[one], starts[one + 1], np.append(starts, len(words))[one + 2]))
        closes[one] = closes[one + 1]
        fresh[one] = True
        fresh[one[one > 0] - 1] = True
        stays = np.ones(len(symbols), bool)
        stays[one + 1] = False
        symbols, starts, closes, fresh = symbols[stays], starts[stays], closes[stays], fresh[stays]
        fresh &= ~closes
    nodes = tuple(map(np.concatenate, zip(*places))) if places else (np.empty(0, np.int64),) * 4
    return nodes, starts, closes


def top_borders(starts: np.ndarray, closes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, border and end of the halvings of each text's top symbols, as a balanced tree."""
    first = np.append(0, np.flatnonzero(closes) + 1)
    size = np.diff(first)
    inside = np.arange(len(starts)) - np.repeat(first[:-1], size)
    stop = np.repeat(first[1:], size)
    at = np.flatnonzero(inside)
    reach = inside[at] & -inside[at]
    return starts[at - reach], starts[at], np.append(starts, end)[np.minimum(at + reach, stop[at])]


class Repeats:
    """Where the same few words follow again, over texts that stand one after the other."""

    def __init__(self, words: np.ndarray):
        self.words = words
        grams = words.astype(np.uint64)
        grams = sum(np.roll(grams, -k) * np.uint64(0x9E3779B97F4A7C15 ** (k + 1) % 2**64 | 1) for k in range(GRAM))
        self.order = np.argsort(grams, kind="stable")
        new = np.append(True, np.diff(grams[self.order]) != 0)
        self.place = np.empty(len(words), np.int64)
        self.place[self.order] = np.arange(len(words))
        group = np.append(np.flatnonzero(new), len(words))
        self.group = np.repeat(group[:-1], np.diff(group)), np.repeat(group[1:], np.diff(group))
        far = np.where(new[1:], 2**60, np.diff(self.order))
        self.after, self.before = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        self.after[self.order], self.before[self.order] = np.append(far, 2**60), np.append(2**60, far)

    def next_distance(self, at: int, beyond: int, forward: bool) -> int:
        """How far away the words at ``at`` stand again, further than ``beyond``."""
        first, last, place = self.group[0][self.place[at]], self.group[1][self.place[at]], self.place[at]
        if forward:
            found = place + int(np.searchsorted(self.order[place:last], at + beyond, "right"))
            return int(self.order[found]) - at if found < last else 2**60
        found = first + int(np.searchsorted(self.order[first:place], at - beyond, "left")) - 1
        return at - int(self.order[found]) if found >= first else 2**60

    def stretch(self, at: int, period: int, start: int, end: int) -> tuple[int, int]:
        """The stretch around ``at`` within ``start`` and ``end`` whose words are those ``period`` later."""
        w, up, size = self.words, at, 16
        while up + period < end:
            differ = np.flatnonzero(w[up: min(up + size, end - period)] != w[up + period: min(up + size + period, end)])
            if len(differ):
                up += int(differ[0])
                break
            up, size = min(up + size, end - period), size * 2
        down, size = at, 16
        while down > start:
            low = max(start, down - size)
            differ = np.flatnonzero(w[low:down] != w[low + period: down + period])
            if len(differ):
                down = low + int(differ[-1]) + 1
                break
            down, size = low, size * 2
        return down, up + period


def crossing_runs(repeats: Repeats, start: int, border: int, end: int) -> list[tuple[int, int, int]]:
    """``(start, end, period)`` of the runs between ``start`` and ``end`` that cross ``border``.

    At least two periods lie on one side of the border, so the words there stand
    again one period further on that side.
    """
    w, found = repeats.words, []
    longest = [min((end - start) // LEAST_PERIODS, side // 2) for side in (end - border, border - start)]
    skip = [0, 0]  # periods that a shorter one explains, to the right and to the left

    def look(at: int, period: int) -> None:
        s, e = repeats.stretch(at, period, start, end)
        skip[0], skip[1] = max(skip[0], e - border + 1 - period), max(skip[1], border + 1 - period - s)
        if e - s >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found.append((s, e, period))

    for period in range(1, GRAM - 1):
        for at, side in ((border - 1, 0), (border - period, 1)):
            if skip[side] < period <= longest[side] and w[at] == w[at + period]:
                look(at, period)
    # The shortest period of both sides comes first: it explains its multiples, but they don't explain it.
    anchors, periods = (border - 1, border - GRAM + 1), [GRAM - 2, GRAM - 2]
    waiting = [side for side in (0, 1) if longest[side] > GRAM - 2]
    for side in waiting:
        periods[side] = repeats.next_distance(anchors[side], max(GRAM - 2, skip[side]), side == 0)
    while waiting := [side for side in waiting if periods[side] <= longest[side]]:
        side = min(waiting, key=periods.__getitem__)
        period, at = periods[side], anchors[side]
        if period > skip[side]:
            look(at if side == 0 else at - period, period)
        periods[side] = repeats.next_distance(at, max(period, skip[side]), side == 0)
    return found


def find_runs(words: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """Rows ``(start, end, period)`` of all periodic runs of texts that stand one after the other."""
    if len(words) < LEAST_WORDS:
        return np.empty((0, 3), np.int64)
    (symbol, start, border, end), *top = re_pair(words, closes)
    _, first = np.unique(symbol, return_index=True)
    tops = top_borders(*top, len(words))
    starts, borders, ends = (np.concatenate([a[first], b]) for a, b in zip((start, border, end), tops))
    symbols = np.concatenate([symbol[first], np.full(len(tops[0]), -1)])

    repeats, longest = Repeats(words), (ends - starts) // LEAST_PERIODS
    near = lambda at, period: words[np.maximum(at, 0)] == words[np.minimum(at + period, len(words) - 1)]
    likely = near(borders - 1, 1) | near(borders - 1, 2) & near(borders, 2) | near(borders - 2, 2) & near(borders - 3, 2)
    likely |= repeats.after[borders - 1] <= np.minimum(longest, (ends - borders) // 2)
    likely |= repeats.before[np.maximum(borders - GRAM + 1, 0)] <= np.minimum(longest, (borders - starts) // 2)
    found, order = [], np.argsort(symbol, kind="stable")
    for i in np.flatnonzero(likely & (ends - starts >= LEAST_WORDS)):
        runs = np.array(crossing_runs(repeats, int(starts[i]), int(borders[i]), int(ends[i])), np.int64).reshape(-1, 3)
        if len(runs) and symbols[i] >= 0:  # wherever the symbol is derived
            low, high = np.searchsorted(symbol, (symbols[i], symbols[i] + 1), sorter=order)
            moved = np.unique(start[order[low:high]] - starts[i])
            runs = (runs[None] + moved[:, None, None] * np.array([1, 1, 0])).reshape(-1, 3)
        found.append(runs)
    return merge_runs(np.concatenate(found)) if found else np.empty((0, 3), np.int64)


def merge_runs(runs: np.ndarray) -> np.ndarray:
    """Joins runs of one period that share at least that many words; by start, then period."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs[:, 0], runs[:, 2]))]
    # Starts are sorted within a period; ends so far are made to grow from one period to the next.
    shift = runs[:, 2] * (int(runs[:, 1].max()) + 1)
    ends = np.maximum.accumulate(runs[:, 1] + shift) - shift
    opens = np.append(True, (runs[1:, 2] != runs[:-1, 2]) | (runs[1:, 0] + runs[1:, 2] > ends[:-1]))
    closing = np.append(np.flatnonzero(opens)[1:] - 1, len(runs) - 1)
    merged = np.stack([runs[opens, 0], ends[closing], runs[opens, 2]], axis=1)
    merged = merged[np.lexsort((merged[:, 2], merged[:, 1], merged[:, 0]))]
    shortest = np.append(True, (merged[1:, :2] != merged[:-1, :2]).any(axis=1))
    merged = merged[shortest]
    return merged[np.lexsort((merged[:, 2], merged[:, 0]))]


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The words without those that a run repeats, joined by spaces."""
    if not len(runs):
        return " ".join(words)
    stays = np.ones(len(words), bool)
    for start, end, period in runs:
        stays[start + period: end] = False
    return " ".join([words[i] for i in np.flatnonzero(stays)])


SCHEMA = "n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, the periodic ``runs`` of every whole text and its ``collapsed`` text.

    A run is a stretch of at least six words that repeats its first ``period`` words
    at least four times over, is as long as it can be and has no shorter period.
    ``start`` counts words from 0.  The collapsed text keeps the first period of each
    run only, with its words joined by single spaces.  NULL counts as empty text,
    which has no words.  Repeated rows are searched each; other columns are ignored.
    """
    ship_package()
    kind = docs.schema["doc_id"].dataType.simpleString()

    def search(ids: list, texts: list[list[str]]) -> pd.DataFrame:
        number = count()
        numbers = [list(map(defaultdict(number.__next__).__getitem__, words)) for words in texts]
        sizes = np.array([len(n) for n in numbers])
        last = np.cumsum(sizes)
        closes = np.zeros(last[-1], bool)
        closes[last[sizes > 0] - 1] = True
        runs = find_runs(np.array([i for n in numbers for i in n], np.int64), closes)
        own = np.split(runs, np.searchsorted(runs[:, 0], last[:-1]))
        own = [r - (end - size) * np.array([1, 1, 0]) for r, end, size in zip(own, last, sizes)]
        return pd.DataFrame({
            "doc_id": pd.Series(ids, dtype=object), "n_words": sizes,
            "runs": [[{"start": s, "length": e - s, "period": p} for s, e, p in r.tolist()] for r in own],
            "collapsed": [collapse(words, r) for words, r in zip(texts, own)]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            ids, texts, waiting = [], [], 0
            for doc_id, text in zip(rows["doc_id"].astype(object), rows["text"]):
                ids.append(doc_id)
                texts.append(WORD.findall(text))
                waiting += len(texts[-1])
                if waiting >= WORDS_AT_ONCE:
                    yield search(ids, texts)
                    ids, texts, waiting = [], [], 0
            if ids:
                yield search(ids, texts)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, f"doc_id {kind}, {SCHEMA}")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most periods, and digests of all runs and the collapsed text.

    Of runs with equally many periods the first counts, then the one of shorter period.
    """
    more = lambda a, b: F.when(a["length"] * b["period"] > b["length"] * a["period"], a).otherwise(b)
    most = F.aggregate("runs", F.element_at("runs", 1), lambda best, x: more(x, best))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), F.when(F.size("runs") > 0, most).alias("most"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select("doc_id", "n_runs", "most.start", "most.length", "most.period",
             F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
             "runs_sha256", "collapsed_sha256")
