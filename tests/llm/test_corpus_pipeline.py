"""Every stage on odd rows, and the whole pipeline. Insults and credentials are made up for the tests."""

import random

import pytest

import corpus_pipeline
from scrubjay.llm import bpe

RUDE = ["grumblefoot", "mudbrain", "snarlface"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, root = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    text = lambda *more: " ".join([f"calm{rng.randrange(500)}x" for _ in range(40)] + list(more))
    texts = {i: text() for i in range(200)} | {i: text(*RUDE, *RUDE) for i in range(200, 260)}
    texts |= {300: None, 301: "", 302: texts[5], 303: texts[5] + " end", 304: text('password = "hunter2hunter2x"')}
    rows = [(i, t, "en", None if i % 50 == 3 else f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    rows += rows[5:8]  # repeated rows
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 200)) for i in range(0, 260, 2)] + [(1, None, None)], "doc_id bigint, quality int, toxic int") \
        .write.parquet(f"{root}/labels.parquet")
    return root


def test_stages_take_effect_and_keep_clean_documents(spark, folder, ranks):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["toxicity", "near duplicates", "secrets", "source mix", "tokens"]
    ids = lambda df: sorted(r["doc_id"] for r in df.select("doc_id").collect())

    calm = stages["toxicity"](spark, docs, folder)
    assert calm.columns == docs.columns and ids(calm) == sorted(i for i in ids(docs) if not 200 <= i < 260)
    single = stages["near duplicates"](spark, calm, folder)
    # Document 5 stands for its copies and its repeated row, 300 and 301 have no words in common.
    assert single.columns == docs.columns and ids(single) == sorted(set(ids(calm)) - {302, 303})
    safe = stages["secrets"](spark, single, folder)
    before, after = ({r["doc_id"]: r["text"] for r in df.collect()} for df in (single, safe))
    assert {i for i in before if before[i] != after[i]} == {304} and "hunter2" not in after[304]
    mixed = stages["source mix"](spark, safe, folder)
    assert mixed.columns == docs.columns and set(ids(mixed)) <= set(ids(safe)) and mixed.count() > 100
    codec = bpe.Codec(ranks)
    for r in stages["tokens"](spark, safe, folder).collect():
        assert list(r["ids"]) == codec.encode(after[r["doc_id"]] or "").tolist()


def test_stages_take_empty_tables(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, apply in corpus_pipeline.STAGES:
        assert apply(spark, docs, folder).count() == 0, name


def test_run_gives_tokens_of_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder)
    assert rows.columns == ["doc_id", "ids"] and rows.count() > 100
