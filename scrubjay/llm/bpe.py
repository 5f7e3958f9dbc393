"""Byte-pair encoding and decoding of whole texts, long ones as a tree of halves.

Short texts are encoded where they lie.  A long text is cut into pieces that are
dealt out over the cluster and encoded on their own.  The pieces are then joined
two by two, as a tree: around each join a window of text is encoded again, and it
grows until its tokens agree with the left piece on one side and with the right
piece on the other.  From there on the joined tokens are those of the whole text:
any two neighbours were neighbours in one of the three encodings, which is all
that byte-pair merging asks for inside a word, and words are only trusted to
start where they must, or while the window is still inside one run of letters,
digits, signs or white space.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.staging import ship_package

#: How the vocabulary splits text into words before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Characters of a piece of a long text, and of the first window on each side of a join.
PIECE_CHARS, WINDOW_CHARS = 32_768, 48
#: Bytes of text or tokens that a task works on at once, unless a single text has more.
SIZE_AT_ONCE = 4_000_000


def default_ranks() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Codec:
    """A vocabulary of byte-pair ranks, read from ``path``; special tokens are recognised in texts."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=WORD_PATTERN, mergeable_ranks=ranks,
                                           special_tokens=SPECIAL_TOKENS)
        self.bytes_of = [b""] * (max([*ranks.values(), *SPECIAL_TOKENS.values()]) + 1)
        for token, rank in [*ranks.items(), *((s.encode(), i) for s, i in SPECIAL_TOKENS.items())]:
            self.bytes_of[rank] = token
        self.length_of = np.array([len(b) for b in self.bytes_of], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, allowed_special="all").astype(np.int32)

    def decode(self, ids) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")

    def encode_long(self, text: str, piece: int = PIECE_CHARS) -> np.ndarray:
        """The tokens of a text by halves, joined as they return."""
        def part(start: int, end: int) -> np.ndarray:
            if end - start <= piece:
                return self.encode(text[start:end])
            middle = (start + end) // 2
            return self.join(text, start, middle, end, part(start, middle), part(middle, end))

        return part(0, len(text))

    def join_pieces(self, pieces: list[str], ids: list[np.ndarray]) -> np.ndarray:
        """The tokens of the text of all pieces from those of each, joined two by two."""
        text, at = "".join(pieces), [0, *np.cumsum([len(p) for p in pieces]).tolist()]
        while len(ids) > 1:
            joined = [self.join(text, *at[i: i + 3], *ids[i: i + 2]) for i in range(0, len(ids) - 1, 2)]
            ids, at = joined + ids[len(joined) * 2:], [*at[:-1:2], at[-1]]
        return ids[0]

    def join(self, text: str, start: int, seam: int, end: int, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """The tokens of ``text`` from ``start`` to ``end``, given those up to the seam and from there on."""
        reach = WINDOW_CHARS
        while reach < max(seam - start, end - seam):
            before, after = text[max(start, seam - reach): seam], text[seam: min(end, seam + reach)]
            ids = self.encode(before + after)
            ends, window = np.cumsum(self.length_of[ids]), (before + after).encode()
            middle = len(before.encode())
            left_run, right_run = _run_end(window, 0), _run_end(window, middle)
            near, skipped = left_ids[-len(ids) - 8:], max(0, len(left_ids) - len(ids) - 8)
            left_ends = np.cumsum(self.length_of[near][::-1])[::-1]  # bytes from each token's start to the seam
            starts = {middle - int(e): k for k, e in enumerate(left_ends, skipped)}
            a = next(((i, starts[int(ends[i - 1])]) for i in range(1, len(ids)) if ends[i - 1] < middle
                      and (k := starts.get(int(ends[i - 1]))) and left_ids[k - 1] == ids[i - 1]
                      and _certain(window, int(ends[i - 1]), left_run)), None)
            right_ends = {middle + int(e): k for k, e in enumerate(np.cumsum(self.length_of[right_ids[: len(ids) + 8]]), 1)}
            b = next(((i, right_ends[int(ends[i - 1])]) for i in range(1, len(ids)) if ends[i - 1] > middle
                      and (k := right_ends.get(int(ends[i - 1]))) and k < len(right_ids) and right_ids[k] == ids[i]
                      and _certain(window, int(ends[i - 1]), right_run)), None)
            if a and b:
                return np.concatenate([left_ids[: a[1]], ids[a[0]: b[0]], right_ids[b[1]:]])
            reach *= 2
        return self.encode(text[start:end])


def _kind(char: str) -> str:
    return "a" if char.isalpha() else "0" if char.isnumeric() else " " if char.isspace() else "."


def _run_end(text: bytes, start: int) -> int:
    """Where the run of characters of one kind that begins at ``start`` ends."""
    chars = text[start:].decode()
    kind = _kind(chars[0])
    length = next((i for i, c in enumerate(chars) if _kind(c) != kind), len(chars))
    return start if chars[0] == "'" else start + len(chars[:length].encode())


def _certain(text: bytes, at: int, run_end: int) -> bool:
    """Whether an encoding can be trusted from ``at`` on, wherever it began before.

    That is so at a single space between two signs or letters, where a new word
    must begin, and inside the run of one kind that the encoding began with.
    """
    return at < run_end or text[at: at + 1] == b" " and 32 < text[at - 1] < 127 and 32 < text[at + 1: at + 2].ljust(1)[0] < 127


def _small_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of a bounded number of characters or tokens, or of one row."""
    for batch in batches:
        sizes = pc.fill_null((pc.list_value_length if pa.types.is_list(batch.column(column).type) else pc.binary_length)(batch.column(column)), 0)
        at, part = 0, np.cumsum(sizes.to_numpy(zero_copy_only=False)) // SIZE_AT_ONCE
        for end in [*(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)]:
            yield batch.slice(at, end - at)
            at = end


def _encode_batches(path: str, dropped: Sequence[str] = ("text",)):
    """Adds ``ids``, a few texts at a time, so that neither side holds the tokens of a whole batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(path)
        for batch in _small_batches(batches, "text"):
            ids = [codec.encode(t or "") for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c not in dropped), pa.ListArray.from_arrays(ends, values)],
                [*(c for c in batch.schema.names if c not in dropped), "ids"])
    return run


def encode_documents(docs: DataFrame, ranks: str | None = None, piece: int = PIECE_CHARS) -> DataFrame:
    """``doc_id`` and token ``ids`` of every whole text.

    NULL counts as empty text, which has no tokens.  Repeated rows are encoded
    each; other columns are ignored.
    """
    ship_package()
    path = ranks or default_ranks()
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    short = texts.where(F.length("text") <= piece).mapInArrow(_encode_batches(path), f"doc_id {kind}, ids array<int>")

    # Cut before they are dealt out, so that no piece drags its whole text along.
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / piece).cast("int"))
    pieces = texts.where(F.length("text") > piece) \
        .select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(F.transform(
            starts, lambda n: F.substring("text", n * piece + 1, F.lit(piece)))).alias("piece", "text")) \
        .repartition("doc_id", "text_hash", "piece")

    loaded: list[Codec] = []  # once per task, not per document

    def join_pieces(rows: pd.DataFrame) -> pd.DataFrame:
        if not loaded:
            loaded.append(Codec(path))
        codec = loaded[0]
        copies = int((rows["piece"] == 0).sum())  # rows that repeat a document share its pieces
        rows = rows.drop_duplicates("piece").sort_values("piece")
        ids = codec.join_pieces(rows["text"].to_list(), rows["ids"].to_list())
        return pd.DataFrame({"doc_id": [rows["doc_id"].iloc[0]] * copies, "ids": [ids] * copies})

    encoded = pieces.mapInArrow(_encode_batches(path, dropped=()), f"doc_id {kind}, text_hash bigint, piece int, text string, ids array<int>")
    long = encoded.groupBy("doc_id", "text_hash").applyInPandas(join_pieces, f"doc_id {kind}, ids array<int>")
    return short.unionByName(long)


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the ``text`` that the tokens spell.

    Bytes that are no UTF-8 become replacement characters; NULL ids spell an empty text.
    """
    ship_package()
    path = ranks or default_ranks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(path)
        for batch in _small_batches(batches, "ids"):
            # The numbers of one text at a time become Python objects.
            texts = pa.array([codec.decode(x.values.to_numpy(zero_copy_only=False).tolist() if x.is_valid else ())
                              for x in batch.column("ids")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("ids"), texts], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def round_trip_digests(docs: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encodes and decodes every text: token count and digests of the tokens and of the text."""
    decoded = decode_documents(encode_documents(docs, ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
