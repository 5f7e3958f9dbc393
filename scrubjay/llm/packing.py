"""Packs token sequences of examples into training sequences of one length.

A sequence has limits on its tokens, its segments and its tokens that bear loss.
Every task fills one sequence after the other from the examples that wait: it takes
the one whose needs, as shares of the limits, have the greatest dot product with
the room that is left.  That pairs examples with a lot of loss with room for loss,
and short ones with room for segments.  When none fits as a whole, one is cut so
that the sequence ends full; the rest waits on.  A sequence that can't be filled
ends at the greatest power of two below, so nothing is padded.

A task only ever holds a bounded number of waiting examples, none longer than a
sequence, and no example moves to another task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.bpe import Codec, default_ranks
from scrubjay.llm.staging import ship_package

#: Examples that wait in a task at most, and rows that leave it together.
WAITING, ROWS_AT_ONCE = 256, 4096


@dataclass(frozen=True)
class Limits:
    """What a sequence holds at most."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("a sequence needs room for a token, a segment and a token that bears loss")


SCHEMA = ("start bigint, length bigint, loss_tokens bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


class Packer:
    """Fills the sequences of one task.

    An example is ``(doc_id, ids, start, prompt, total)``: token ids that begin at
    ``start`` of a document of ``total`` tokens, of which the first ``prompt`` bear no loss.
    """

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.sequence = limits, first_sequence
        self.room = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
        places = WAITING + 1  # one is kept for the rest of an example that was cut twice
        self.needs = np.zeros((places, 3))  # all zero: nothing waits here
        self.held: list[tuple | None] = [None] * places
        self.free = list(range(places))
        self.rows: list[tuple] = []

    @staticmethod
    def _loss(start: int, end: int, prompt: int) -> int:
        return max(0, end - max(start, prompt))

    def add(self, doc_id, ids: np.ndarray, prompt: int = 0) -> None:
        """Takes an example in; what fills sequences on its own is packed at once."""
        size, at, total = self.limits.tokens, 0, len(ids)
        if self.limits.loss_tokens >= size:
            while total - at >= size:
                self._write([(doc_id, ids[at: at + size], at, prompt, total)])
                at += size
        while at < total:
            end = min(total, at + size)
            if len(self.free) == 1:
                self._fill()
            self._wait((doc_id, ids[at:end].copy(), at, prompt, total))
            at = end

    def _wait(self, example: tuple) -> None:
        i = self.free.pop()
        _, ids, start, prompt, _ = example
        self.held[i], self.needs[i] = example, (len(ids), 1, self._loss(start, start + len(ids), prompt))

    def _take(self, i: int, most: int | None = None) -> tuple:
        """The example at ``i``, or its first ``most`` tokens while the others wait on."""
        example = self.held[i]
        doc_id, ids, start, prompt, total = example
        if most is None or most >= len(ids):
            self.held[i], self.needs[i] = None, 0
            self.free.append(i)
            return example
        self.held[i] = (doc_id, ids[most:], start + most, prompt, total)
        self.needs[i] = (len(ids) - most, 1, self._loss(start + most, start + len(ids), prompt))
        return doc_id, ids[:most], start, prompt, total

    def _fill(self) -> None:
        """Packs one sequence from what waits."""
        left, parts = self.room.copy(), []
        weights = 1 / np.maximum(self.room, 1) ** 2
        while left[0] >= 1 and left[1] >= 1:
            fits = (self.needs <= left).all(axis=1) & (self.needs[:, 0] > 0)
            if not fits.any():
                break
            i = int(np.argmax(np.where(fits, self.needs @ (left * weights), -1)))
            left -= self.needs[i]
            parts.append(self._take(i))
        if left[0] >= 1 and left[1] >= 1:
            # A prompt comes first, so an example can be cut where its loss would be too much.
            most = np.minimum(left[0], self.needs[:, 0] - np.maximum(0, self.needs[:, 2] - left[2]))
            i = int(np.argmax(most))
            if most[i] >= 1:
                parts.append(self._take(i, int(most[i])))
        self._close(parts)

    def _close(self, parts: list[tuple]) -> None:
        """Ends a sequence at its full length or at a power of two; what is cut off waits on."""
        total = sum(len(p[1]) for p in parts)
        size = total if total == self.limits.tokens else 1 << total.bit_length() - 1
        while total > size:
            doc_id, ids, start, prompt, whole = parts.pop()
            keep = max(0, len(ids) - (total - size))
            total -= len(ids) - keep
            if keep:
                parts.append((doc_id, ids[:keep], start, prompt, whole))
            self._wait((doc_id, ids[keep:], start + keep, prompt, whole))
        self._write(parts)

    def _write(self, parts: list[tuple]) -> None:
        offset = 0
        for doc_id, ids, start, prompt, whole in parts:
            self.rows.append((doc_id, start, len(ids), self._loss(start, start + len(ids), prompt),
                              zlib.crc32(ids.astype("<u4").tobytes()), whole, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Packs all that still waits."""
        while len(self.free) < len(self.held):
            self._fill()


def _pack(examples: Iterable[tuple], limits: Limits, columns: list[str]) -> Iterator[pd.DataFrame]:
    # Numbers of a task's sequences depend on its partition only, so a repeated task gives the same ones.
    packer = Packer(limits, TaskContext.get().partitionId() << 32)
    for example in examples:
        packer.add(*example)
        if len(packer.rows) >= ROWS_AT_ONCE:
            yield pd.DataFrame(packer.rows, columns=columns)
            packer.rows = []
    packer.finish()
    if packer.rows:
        yield pd.DataFrame(packer.rows, columns=columns)


def _columns() -> list[str]:
    return ["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))]


def pack_documents(docs: DataFrame, limits: Limits = Limits(), end_id: int = 1, ranks: str | None = None) -> DataFrame:
    """Packs every whole text, encoded and closed with the token ``end_id``.  All tokens bear loss.

    Returns a row per piece of a document: ``doc_id``; ``start``, its tokens before the
    piece; the piece's ``length``, its ``loss_tokens`` and the ``ids_crc32`` of its ids
    (little-endian, 32 bits); ``doc_tokens``; ``sequence_id`` and ``offset`` there.
    Every token lies in one piece.  A NULL or empty text is the closing token alone.
    Repeated rows are packed each; other columns are ignored.
    """
    ship_package()
    path = ranks or default_ranks()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        codec = Codec(path)
        texts = ((doc_id, np.append(codec.encode_long(text), np.int32(end_id)))
                 for batch in batches for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]))
        return _pack(texts, limits, _columns())

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, f"doc_id {kind}, {SCHEMA}")


def pack_examples(examples: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """Packs encoded examples: ``doc_id``, token ``ids`` and ``n_prompt``, the leading ones that bear no loss.

    Returns what :func:`pack_documents` does.  NULL ids are none, and examples without
    tokens have no piece; a NULL ``n_prompt`` is 0.  Repeated rows are packed each.
    """
    ship_package()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = ((d, np.asarray(ids, np.int32), int(n)) for batch in batches
                for d, ids, n in zip(batch["doc_id"].astype(object), batch["ids"], batch["n_prompt"]))
        return _pack(rows, limits, _columns())

    kind = examples.schema["doc_id"].dataType.simpleString()
    return examples.select("doc_id", F.coalesce("ids", F.array().cast("array<int>")).alias("ids"),
                           F.coalesce("n_prompt", F.lit(0)).alias("n_prompt")).mapInPandas(run, f"doc_id {kind}, {SCHEMA}")
