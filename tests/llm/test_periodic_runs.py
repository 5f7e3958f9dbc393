"""Periodic runs against brute force. All texts are made up for the tests."""

import hashlib
import random

import numpy as np

from scrubjay.llm import periodic_runs as pr


def brute_force(words):
    runs, seen = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            start, end = i, j + q
            if j > i and end - start >= max(6, 4 * q) and (start, end) not in seen:
                seen.add((start, end))
                runs.append((start, end, q))
            i = max(j, i) + 1
    return sorted(runs, key=lambda r: (r[0], r[2]))


def made_up_texts(rng, n):
    for k in range(n):
        letters = "ab" if k % 3 == 0 else "abcd" if k % 3 == 1 else [f"w{i}" for i in range(60)]
        words = []
        while len(words) < rng.randrange(1, 150):
            part = [rng.choice(letters) for _ in range(rng.randrange(1, 9))]
            words += part * rng.choice([1, 1, 1, 2, 3, 4, 5, 9])
            if rng.random() < 0.2:
                words += words[-rng.randrange(1, 40):] * rng.randrange(1, 6)
        yield words[: 400]


def test_runs_equal_brute_force():
    rng = random.Random(7)
    texts = [[], ["a"], ["a"] * 5, ["a"] * 6, ["a"] * 1000, ["a", "b"] * 4, ["a", "b"] * 3, *made_up_texts(rng, 400)]
    for at in range(0, len(texts), 60):
        part, number = texts[at: at + 60], {}
        words = np.array([number.setdefault((i, w), len(number)) for i, t in enumerate(part) for w in t], np.int64)
        last = np.cumsum([len(t) for t in part])
        closes = np.zeros(len(words), bool)
        closes[[e - 1 for e, t in zip(last, part) if t]] = True
        expected = [(s + e - len(t), x + e - len(t), q) for t, e in zip(part, last) for s, x, q in brute_force(t)]
        assert [tuple(r) for r in pr.find_runs(words, closes).tolist()] == expected


def test_grammar_spells_the_text():
    words = np.array([1, 2, 1, 2, 3, 3, 3, 3, 3, 1, 2, 3, 9, 8, 8])
    (symbol, start, border, end), starts, closes = pr.re_pair(words, np.arange(len(words)) == len(words) - 1)
    spelt = {}
    for s, a, m, b in zip(symbol, start, border, end):
        assert a < m < b and spelt.setdefault(s, tuple(words[a:b])) == tuple(words[a:b])
    assert len(starts) < len(words) and closes.tolist() == [False] * (len(starts) - 1) + [True]


def test_runs_of_documents(spark, documents):
    texts = [None, "", " \t\n", "a b c " * 5 + "d", "no run here", "x\xa0y " * 7, "a " * 30_000 + "b"]
    docs = documents(*texts)
    rows = {r["doc_id"]: r for r in pr.periodic_runs(docs.union(docs.limit(4))).collect()}
    assert [rows[i]["n_words"] for i in range(7)] == [0, 0, 0, 16, 3, 7, 30_001]
    assert [tuple(r) for r in rows[3]["runs"]] == [(0, 15, 3)] and rows[3]["collapsed"] == "a b c d"
    assert rows[5]["collapsed"] == "x\xa0y" and rows[6]["collapsed"] == "a b" and rows[4]["collapsed"] == "no run here"
    assert pr.periodic_runs(docs.union(docs)).count() == 14 and pr.periodic_runs(docs.limit(0)).count() == 0

    digests = {r["doc_id"]: r for r in pr.run_digests(pr.periodic_runs(documents("a b a b a b a b c c c c c c c c", "none"))).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(digests[0])[1:] == (2, 8, 8, 1, 8000, sha("0,8,2\n8,8,1\n"), sha("a b c"))
    assert tuple(digests[1])[1:] == (0, None, None, None, None, sha(""), sha("none"))
