"""Token counts of the sections of documents.

A document is encoded once, as a whole.  The spans of its tokens, in characters,
are joined with the spans of its sections by binary search.  A token that crosses
a boundary goes whole to the section that holds most of its characters, and to
the earlier one if they hold as many; so the counts of a document add up to its
number of tokens.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.bpe import Codec, default_ranks
from scrubjay.llm.staging import ship_package

SCHEMA = "section int, start_char bigint, end_char bigint, n_tokens bigint"


def line_sections(text: str) -> list[tuple[int, int]]:
    """One section per line, its line break included; an empty text is one empty section."""
    return [m.span() for m in re.finditer(r"[^\n]*\n|[^\n]+", text)] or [(0, 0)]


def token_spans(text: str, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token, given its bytes; a split character counts for each part."""
    char_of = np.cumsum((np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80) - 1
    ends = np.cumsum(lengths)
    return char_of[ends - lengths], char_of[ends - 1]


def attribute(spans: tuple[np.ndarray, np.ndarray], sections: list[tuple[int, int]]) -> np.ndarray:
    """Tokens of each of the sections, which are in order and cover the text."""
    first, last = spans
    starts = np.array([a for a, _ in sections])
    one = np.searchsorted(starts, first, "right") - 1
    other = np.searchsorted(starts, last, "right") - 1
    for i in np.flatnonzero(one != other):
        held = [min(sections[k][1], last[i] + 1) - max(sections[k][0], first[i]) for k in range(one[i], other[i] + 1)]
        one[i] += int(np.argmax(held))
    return np.bincount(one, minlength=len(sections))


def count_section_tokens(docs: DataFrame, ranks: str | None = None,
                         sections: Callable[[str], list[tuple[int, int]]] = line_sections) -> DataFrame:
    """``doc_id``, ``section`` (from 0), its span in characters and its ``n_tokens``.

    ``sections`` cuts a text into spans that follow each other.  A NULL or empty
    text has one empty section without tokens.  Repeated rows are counted each;
    other columns are ignored.
    """
    ship_package()
    path = ranks or default_ranks()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(path)
        for rows in batches:
            found = []
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                spans = sections(text)
                counts = attribute(token_spans(text, codec.length_of[codec.encode_long(text)]), spans) if text else [0]
                found.append(pd.DataFrame({"doc_id": doc_id, "section": np.arange(len(spans)),
                                           "start_char": [a for a, _ in spans], "end_char": [b for _, b in spans],
                                           "n_tokens": counts}))
                if len(found) >= 2000:
                    yield pd.concat(found)
                    found = []
            if found:
                yield pd.concat(found)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, f"doc_id {kind}, {SCHEMA}")
