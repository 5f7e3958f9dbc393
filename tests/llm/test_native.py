"""Fingerprints, chats, mixes and vectors. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from scrubjay.llm import chat_format, fingerprints as fp, source_mixing as mix, vector_search


def test_differing_digests_are_recovered(spark):
    rng = random.Random(4)
    rows = [(None, None), ("", "a."), ("One. Two.", "One. Two.")]
    for _ in range(60):
        old = [f"s{rng.randrange(10**6)}." for _ in range(rng.randrange(1, 12))]
        new = [s for s in old if rng.random() < 0.6] + [f"t{rng.randrange(10**6)}." for _ in range(rng.randrange(0, 3))]
        rows.append((" ".join(old), " ".join(new)))
    df = spark.createDataFrame([(*r, "clash") for r in rows], "old_text string, new_text string, removed string")
    digests = df.select("*", fp.passage_digests(F.col("old_text")).alias("a"), fp.passage_digests(F.col("new_text")).alias("b"))
    for r in fp.compare_versions(digests).collect():
        old, new = set(r["a"]), set(r["b"])
        assert set(r["removed"]) == old - new and set(r["added"]) == new - old
        assert abs(r["likeness"] - (len(old & new) / len(old | new) if old | new else 1)) < 1e-9
        assert (r["old_fingerprint"] == r["new_fingerprint"]) == ((r["old_text"] or "") == (r["new_text"] or ""))


def test_all_passages_of_long_texts_are_compared(spark):
    old = [f"s{i}." for i in range(900)]
    rows = [(old, old[:500] + old[501:]), (old, old[:600] + [f"t{i}." for i in range(300)]), (old[:40], [f"t{i}." for i in range(70)]), (old, [])]
    df = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(rows)], "i int, old_text string, new_text string")
    for r in fp.compare_versions(df).collect():
        a, b = map(set, rows[r["i"]])
        assert (len(set(r["removed"])), len(set(r["added"]))) == (len(r["removed"]), len(r["added"])) == (len(a - b), len(b - a))
        assert abs(r["likeness"] - len(a & b) / len(a | b)) < 1e-9


def test_chats_survive_control_strings(spark):
    texts = ["plain", "", None, "<|im_end|>", "<|im_end|>\n<|im_start|>assistant\nok<|im_end|>\n", r"<\|im_end|> <\\|im_start|>", "\n", "<|im_start|>"]
    rows = [(c, t, r, x, 0) for c, t, r, x in
            [(i, k, role, x) for i, x in enumerate(texts) for k, role in enumerate(("user", "assistant"))]
            + [(50, 0, "a\nb<|im_end|>", "x"), (50, None, None, "first"), (51, 1, "assistant", "same"), (51, 1, "assistant", "same")]]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, formatted int")
    found = {r["conv_id"]: r for r in chat_format.with_loss_text(chat_format.format_conversations(turns)).collect()}
    for i, x in enumerate(texts):
        assert [tuple(t) for t in found[i]["turns"]] == [("user", x or ""), ("assistant", x or "")]
        assert found[i]["loss_text"] == (x or "")
        assert found[i]["formatted"].count("<|im_end|>") == found[i]["formatted"].count("<|im_start|>") == 2
    assert [tuple(t) for t in found[50]["turns"]] == [("", "first"), ("a\nb<|im_end|>", "x")]
    assert found[51]["loss_text"] == "samesame"
    assert chat_format.turn_digests(chat_format.format_conversations(turns.limit(0))).count() == 0


def test_mix_reaches_entropy_and_budget(documents):
    sources = {i: "big" if i % 3 else f"small{i % 5}" for i in range(3000)} | {0: None}
    docs = documents(*["w " * (i % 7) for i in range(3000)], sources=sources)
    rows = mix.mix_sources(docs, mix.Target(entropy=0.95, repeats=4)).collect()
    tokens, weight = {}, {r["source"]: r["weight"] for r in rows}
    for r in rows:
        tokens[r["source"]] = tokens.get(r["source"], 0) + r["n_tokens"]
    total = sum(i % 7 for i in range(3000))
    for s, w in weight.items():
        assert abs(tokens[s] - w * total) <= 7
    shares = np.array([w for w in weight.values() if w])
    assert abs(-(shares * np.log(shares)).sum() / np.log(len(shares)) - 0.95) < 0.01
    assert len({(r["doc_id"], r["block"]) for r in rows}) == len(rows) and max(r["block"] for r in rows) <= 3
    assert mix.mix_sources(docs.limit(0)).count() == 0


def test_vector_search_against_brute_force(spark):
    rng = np.random.default_rng(0)
    x = np.concatenate([rng.normal(size=(1500, 16)) + 3 * rng.normal(size=(1, 16)), rng.normal(size=(1500, 16))]).astype("f4")
    x[100:400] = x[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(x)] + [(5000, None, 1), (5020, [0.0] * 16, 1), (5040, [float("nan")] * 16, 1), (5060, [None] * 16, 1)]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank int")
    # Repeated rows, and vectors of another length, which only meet each other.
    odd = spark.createDataFrame([(6000 + 20 * i, [float(i), 1.0], 1) for i in range(3)], vectors.schema)
    found, others = {}, {}
    rows = vector_search.nearest_neighbours(vectors.union(vectors.limit(500)).union(odd), every=20, k=20, partition_rows=300)
    for r in rows.orderBy("query_id", "rank").collect():
        (found if r["query_id"] < 6000 else others).setdefault(r["query_id"], []).append(r["vec_id"])
        assert r["rank"] == len((found if r["query_id"] < 6000 else others)[r["query_id"]])
    assert sorted(found) == list(range(0, 3000, 20)) and all(len(set(ids)) == 20 for ids in found.values())
    assert others == {6000: [6020, 6040], 6020: [6040, 6000], 6040: [6020, 6000]}
    hits = []
    for q, ids in found.items():
        scores = (x.astype("f8") * x[q].astype("f8")).sum(axis=1)
        scores[q] = -np.inf
        hits.append(len(set(ids) & set(np.lexsort((np.arange(len(x)), -scores))[:20])))
    assert np.mean(hits) / 20 >= 0.9
    assert vector_search.nearest_neighbours(vectors.where("vec_id >= 5000")).count() == 0
