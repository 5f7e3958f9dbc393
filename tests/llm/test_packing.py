"""Packed sequences hold every token once and keep all limits. Texts are made up for the tests."""

import random
import zlib

import numpy as np
import pytest

from scrubjay.llm import bpe, packing


def check(rows, examples, limits):
    """``examples``: doc_id -> (ids, n_prompt)."""
    sequences, pieces = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append(r)
        pieces.setdefault(r["doc_id"], []).append(r)
    for parts in sequences.values():
        parts.sort(key=lambda r: r["offset"])
        total = sum(r["length"] for r in parts)
        assert [r["offset"] for r in parts] == np.cumsum([0, *(r["length"] for r in parts)])[:-1].tolist()
        assert total == limits.tokens or total < limits.tokens and total & total - 1 == 0
        assert len(parts) <= limits.segments and sum(r["loss_tokens"] for r in parts) <= limits.loss_tokens
    assert set(pieces) == {d for d, (ids, _) in examples.items() if len(ids)}
    for doc_id, own in pieces.items():
        ids, prompt = examples[doc_id]
        own.sort(key=lambda r: r["start"])
        assert [r["start"] for r in own] == np.cumsum([0, *(r["length"] for r in own)])[:-1].tolist()
        assert sum(r["length"] for r in own) == len(ids) == own[0]["doc_tokens"]
        for r in own:
            part = np.array(ids[r["start"]: r["start"] + r["length"]], "<u4")
            assert r["ids_crc32"] == zlib.crc32(part.tobytes()) and r["loss_tokens"] == max(0, r["start"] + r["length"] - max(r["start"], prompt))
    return sequences


@pytest.mark.parametrize("limits", [packing.Limits(64, 5, 20), packing.Limits(100, 200, 100), packing.Limits(2048), packing.Limits(1, 1, 1)])
def test_examples_keep_all_limits(spark, limits):
    rng = random.Random(limits.tokens)
    rows = [(i, [rng.randrange(50_000) for _ in range(rng.choice([0, 1, 3, 10, 60, 64, 300]))], rng.choice([0, 0, 2, 40, 999]), "x") for i in range(700)]
    rows += [(1000, None, 3, "x"), (1001, [5, 6], None, "x")]
    examples = spark.createDataFrame(rows, "doc_id int, ids array<int>, n_prompt int, start string")
    packed = packing.pack_examples(examples).collect() if limits.tokens == 2048 else packing.pack_examples(examples, limits).collect()
    check(packed, {d: (ids or [], n or 0) for d, ids, n, _ in rows}, limits)
    assert packing.pack_examples(examples.limit(0), limits).count() == 0


def test_documents_fill_their_sequences(documents, ranks):
    codec = bpe.Codec(ranks)
    texts = [None, "", "é" * 9000, "word " * 30_000, *(f"text {i} " * (i % 300) for i in range(900))]
    docs = documents(*texts)
    packed = packing.pack_documents(docs.coalesce(1), ranks=ranks).collect()
    sequences = check(packed, {i: ([*codec.encode(t or "").tolist(), 1], 0) for i, t in enumerate(texts)}, packing.Limits())
    assert sum(sum(r["length"] for r in s) < 2048 for s in sequences.values()) <= 11
    assert sum(r["length"] for r in packing.pack_documents(docs.union(docs), ranks=ranks).collect()) == 2 * sum(r["length"] for r in packed)


def test_limits_need_room():
    with pytest.raises(ValueError):
        packing.Limits(segments=0)
