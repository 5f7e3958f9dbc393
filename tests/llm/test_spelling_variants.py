"""Spelling variants against brute force. All words are made up for the tests."""

import random

import numpy as np

from scrubjay.llm import spelling_variants as sv


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, vs in near.items():
        best = min(vs, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None
    out = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (counts[w], len(near[w]), form[w], counts.get(form[w]), root)
    return out


def test_variants_equal_brute_force(spark):
    rng, counts = random.Random(3), {}
    for _ in range(90):
        word = "".join(rng.choice("abcdeéÿ" if rng.random() < 0.7 else "ab") for _ in range(rng.randrange(1, 11)))
        n = rng.choice([100_000, 5000])
        for _ in range(rng.randrange(1, 6)):
            counts.setdefault(word, n)
            at, n = rng.randrange(len(word) + 1), max(1, n // rng.choice([1, 9, 10, 30]))
            word = word[:at] + rng.choice(["", "a", "b", "é"]) + word[at + rng.randrange(2):] or "a"
    counts |= {"x" * 5000: 50, "x" * 4999: 3, "x" * 5001: 500}
    words = spark.createDataFrame([(w, n, "clash") for w, n in counts.items()], "word string, n bigint, code string").drop("code")
    found = {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in sv.spelling_variants(words).collect()}
    assert found == brute_force(counts) and any(f[2] and f[4] != f[2] for f in found.values())
    assert sv.spelling_variants(words.limit(0)).count() == 0


def test_neighbours_meet_from_one_side():
    rng = random.Random(5)
    for _ in range(300):
        a = "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
        at = rng.randrange(len(a))
        b = a[:at] + rng.choice(["", "a", "c", "g"]) + a[at + 1:]
        rows = {w: sv.reduced([w]) for w in (a, b)}
        reached = [sv.code(rows[y])[0] in sv.edits(rows[x])[1] for x, y in ((a, b), (b, a))]
        assert sum(reached) == 1 or np.array_equal(rows[a], rows[b])
        for row in rows.values():
            assert len(set(sv.edits(row)[1].tolist())) == len(sv.edits(row)[1])


def test_words_of_whole_texts(documents):
    docs = documents(None, "", "Letters letters LETTERS' Ünder1letters É" + "x" * 8, "short words", "tail " * 3000 + "letters")
    found = {r["word"]: r["n"] for r in sv.count_words(docs.union(docs.limit(3))).collect()}
    assert found == {"letters": 9, "É" + "x" * 8: 2}
    assert sv.count_words(docs.limit(0)).count() == 0
