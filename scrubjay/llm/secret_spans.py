"""Secrets in texts: fixed patterns, and a linear-chain conditional random field for the rest.

The patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  The random field reads every text as one chain of all its tokens and tags
each one as beginning of a secret, inside or outside, from its shape, the words
around it and features of the file.  It learns from a bounded sample of stretches,
around strings that could be a secret and anywhere else, in which the patterns'
finds are the secrets, and adds the spans that it finds elsewhere.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.staging import ship_package, stage

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
#: One of these stands in every name of an assigned secret.
NAMED = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Strings that could be a secret, if they have a letter and a digit.
LIKELY = re.compile(r"[A-Za-z0-9+/_.=-]{12,}+")
TOKEN = re.compile(r"[^\W_]+|\S")
#: The same tokens, each with a space before it if there is one.
SPACED = re.compile(r"\s?(?:[^\W_]+|\S)")
#: Tokens tagged at once, different ones that are remembered, and tokens of a chain that the field learns from.
TAGGED_AT_ONCE, REMEMBERED, CHAIN_TOKENS = 200_000, 400_000, 400
#: Characters read before and after such a string, and surroundings that the field learns from.
BEFORE, AFTER, SAMPLE_CHAINS = 48, 24, 4000
OUT, BEGIN, INSIDE = 0, 1, 2
HIDDEN_TEXT = "[secret]"


def pattern_spans(text: str) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, start of the secret itself)`` of the patterns' finds, by start and kind."""
    found, lower = [], text.lower()
    if any(name in lower for name in NAMED):
        found = [("assign", m.start(), m.end(), m.start(1)) for m in ASSIGN.finditer(text) if m.end() - m.start(1) >= 12]
    found += [("access", m.start(), m.end(), m.start()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def surroundings(text: str) -> list[tuple[int, int]]:
    """Stretches of text around strings that could be secrets; overlapping ones are one."""
    found: list[tuple[int, int]] = []
    for m in LIKELY.finditer(text):
        word = m[0]
        if any(c.isdigit() for c in word) and any(c.isalpha() for c in word):
            start, end = max(0, m.start() - BEFORE), min(len(text), m.end() + AFTER)
            if found and found[-1][1] >= start:
                found[-1] = (found[-1][0], end)
            else:
                found.append((start, end))
    return found


def file_features(text: str) -> str:
    """What kind of file a text looks like: with few or many signs of code."""
    signs = sum(map(text.count, "{};=<"))
    return f"file:{min(4, int(200 * signs / max(200, len(text))))}"


def plain_stretch(text: str) -> tuple[int, int]:
    """A stretch from anywhere in a text, so that the field also learns what ordinary text is like."""
    start = zlib.crc32(text.encode("utf-8", "replace")) % max(1, len(text) - BEFORE - AFTER)
    return start, min(len(text), start + BEFORE + AFTER)


def word_of(token: str) -> str:
    return token.lower() if len(token) < 12 and not any(c.isdigit() for c in token) else "#"


def shape_of(t: str) -> tuple[int, str, int, bool]:
    """Size, kinds of characters, changes between them and whether all are hexadecimal digits."""
    if t.isascii() and t.islower() and t.isalpha():
        kinds = mixed = "a"
    else:
        kinds = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"\d+", "0", t)))
        mixed = "".join(sorted(set(kinds) & set("aA0")))
    return min(10, len(t) // 4), mixed, min(6, len(kinds)), not t.strip("0123456789abcdef")


def shape_features(size: int, mixed: str, changes: int, all_hex: bool) -> list[str]:
    """Features of all tokens of one shape."""
    return ["bias", f"size:{size}", f"mixed:{mixed}", f"changes:{changes}", f"size and mixed:{size}{mixed}", f"hex:{all_hex}"]


def chain(part: str, file: str) -> tuple[list[tuple[int, int]], list[list[str]]]:
    """Spans and features of the tokens of a stretch of text."""
    tokens = list(TOKEN.finditer(part))
    words = ["", "", *(word_of(m[0]) for m in tokens), ""]
    return [m.span() for m in tokens], [
        [*shape_features(*shape_of(m[0])), f"word:{word_of(m[0])}", file, f"glued:{m.start() > 0 and not part[m.start() - 1].isspace()}",
         f"before:{words[i - 1]}", f"two before:{words[i - 2]}", f"after:{words[i + 1]}"] for i, m in enumerate(tokens, 2)]


@dataclass(frozen=True)
class SecretTagger:
    """Weights of features for the three tags, and of moves between tags."""

    names: dict[str, int]
    weights: np.ndarray
    moves: np.ndarray

    def score(self, features: list[str]) -> np.ndarray:
        return self.weights[[self.names[f] for f in features if f in self.names]].sum(axis=0)

    def _tag(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The most probable tags of chains that stand one after the other (Viterbi), all chains in step."""
        order = np.argsort(-sizes, kind="stable")
        begins, sizes = (np.cumsum(sizes) - sizes)[order], sizes[order]
        running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), "right")
        best, back = scores[begins] + self.moves[OUT], np.zeros(scores.shape, np.int8)
        for t in range(1, sizes[0]):
            k = running[t]
            at = begins[:k] + t
            reached = best[:k, :, None] + self.moves
            back[at] = reached.argmax(axis=1)
            best[:k] = reached.max(axis=1) + scores[at]
        now, tags = best.argmax(axis=1), np.zeros(len(scores), np.int8)
        for t in range(sizes[0] - 1, -1, -1):
            k = running[t]
            at = begins[:k] + t
            tags[at] = now[:k]
            now[:k] = back[at, now[:k]]
        return tags

    def _doubtful(self, scores: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Tokens that could be part of a secret, whatever the tags around them.

        For all others, being outside beats each other tag by more than any moves
        between tags can make up for, even if a secret that goes on after the token
        has to begin anew there.
        """
        m, tags = self.moves, (OUT, BEGIN, INSIDE)
        after = np.append(scores[1:, INSIDE] - scores[1:, BEGIN], 0)
        doubtful = np.zeros(len(scores), bool)
        for tag in (BEGIN, INSIDE):
            before = max(m[p, tag] - m[p, OUT] for p in (tags if tag == BEGIN else (BEGIN, INSIDE)))
            ends = max(0, *(m[tag, n] - m[OUT, n] for n in (OUT, BEGIN)))
            goes_on = m[tag, INSIDE] - m[OUT, BEGIN] + max(0, *(m[INSIDE, n] - m[BEGIN, n] for n in tags))
            most = before + np.maximum(ends, np.where(last, -np.inf, goes_on + after))
            doubtful |= scores[:, OUT] - scores[:, tag] <= most
        return doubtful

    def tags(self, scores: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The most probable tags of texts that stand one after the other, given each token's scores."""
        last = np.zeros(len(scores), bool)
        last[np.cumsum(sizes) - 1] = True
        doubtful = self._doubtful(scores, last)
        tags = np.full(len(scores), OUT, np.int8)
        at = np.flatnonzero(doubtful)
        if len(at):
            # Chains of doubtful tokens: what stands around them is outside, or the end of the text.
            ends = np.append((np.diff(at) > 1) | last[at[:-1]], True)
            chained = scores[at]
            chained[ends & ~last[at]] += self.moves[:, OUT]
            tags[at] = self._tag(chained, np.diff(np.append(-1, np.flatnonzero(ends))))
        return tags

    def spans(self, texts: list[str], known: list[list[tuple[str, int, int, int]]],
              memory: TokenScores | None = None) -> list[list[tuple[str, int, int, int]]]:
        """For each text, the spans that the field adds to the known ones, none of which it touches.

        ``memory`` keeps what is known of tokens from one call to the next.
        """
        added: list[list[tuple[str, int, int, int]]] = [[] for _ in texts]
        if not self.names:
            return added
        memory = memory if memory is not None else TokenScores(self)
        part: list[tuple[int, list[str]]] = []
        waiting = 0
        for i, text in enumerate(texts):
            tokens = SPACED.findall(text)
            if tokens:
                part.append((i, tokens))
                waiting += len(tokens)
            if part and (waiting >= TAGGED_AT_ONCE or i == len(texts) - 1):
                self._add(part, texts, known, added, memory)
                part, waiting = [], 0
        return added

    def token_scores(self, part: list[tuple[str, list[str]]], memory: TokenScores) -> np.ndarray:
        """Scores of all tokens of texts, each given as its file features and its tokens with the space before them."""
        ids: list[int] = []
        for _, tokens in part:
            first = tokens[0] if tokens[0][0].isspace() else " " + tokens[0]
            ids += [0, 0, memory[first], *map(memory.__getitem__, tokens[1:]), 0]
        own, next_one, second_next, one_before = memory.table()
        sizes, numbers = np.array([len(tokens) for _, tokens in part]), np.array(ids)
        scores = own.take(numbers[2:-1], axis=0)
        scores += next_one.take(numbers[1:-2], axis=0)
        scores += second_next.take(numbers[:-3], axis=0)
        scores += one_before.take(numbers[3:], axis=0)
        inside = np.arange(sizes.sum()) + np.repeat(3 * np.arange(len(part)), sizes)
        return scores[inside] + np.repeat(np.stack([self.score([file]) for file, _ in part]), sizes, axis=0)

    def _add(self, part, texts, known, added, memory) -> None:
        scores = self.token_scores([(file_features(texts[i]), tokens) for i, tokens in part], memory)
        sizes = np.array([len(tokens) for _, tokens in part])
        tags, ends = self.tags(scores, sizes), np.cumsum(sizes)
        for k in np.unique(np.searchsorted(ends, np.flatnonzero(tags), "right")):
            i = part[k][0]
            runs: list[list[int]] = []
            for m, t in zip(TOKEN.finditer(texts[i]), tags[ends[k] - sizes[k]: ends[k]]):
                if t == BEGIN:
                    runs.append([m.start(), m.end()])
                elif t == INSIDE:
                    runs[-1][1] = m.end()
            added[i] += [("tagged", a, b, a) for a, b in runs if not any(a < e and s < b for _, s, e, _ in known[i])]


class TokenScores(dict):
    """Numbers of tokens, by what the field can tell of them: their shape and their word, if it knows that.

    Few rows of scores serve all tokens.  A row holds what a token adds to its own
    score, to those of the next two tokens and to that of the one before.
    """

    def __init__(self, tagger: SecretTagger):
        super().__init__()
        self._tagger, self._numbers, self._rows = tagger, {}, [np.zeros((4, 3))]
        known = {name.split(":", 1)[1] for name in tagger.names if name.split(":")[0] in ("word", "before", "two before", "after")}
        self._words = {word: np.stack([tagger.score([f"{k}:{word}"]) for k in ("word", "before", "two before", "after")]) for word in known}
        # Texts begin and end with two empty words.
        self._rows[0][1:] = self._words.get("", np.zeros((4, 3)))[1:]

    def __missing__(self, spaced: str) -> int:
        t = spaced.lstrip() if len(spaced) > 1 else spaced
        word = word_of(t)
        kind = (shape_of(t), spaced == t, word if word in self._words else None)
        number = self._numbers.get(kind)
        if number is None:
            row = self._words[word].copy() if word in self._words else np.zeros((4, 3))
            row[0] += self._tagger.score([*shape_features(*kind[0]), f"glued:{kind[1]}"])
            number = self._numbers[kind] = len(self._rows)
            self._rows.append(row)
        if len(self) < REMEMBERED:
            self[spaced] = number
        return number

    def table(self) -> np.ndarray:
        return np.ascontiguousarray(np.stack(self._rows, axis=1))


def fit_chains(chains: list[tuple[list[list[str]], list[int]]], rounds: int = 120, penalty: float = 1e-4) -> SecretTagger:
    """A field of greatest likelihood for tagged chains, by forward and backward sums and Adam."""
    counts: dict[str, int] = {}
    for features, _ in chains:
        for fs in features:
            for f in fs:
                counts[f] = counts.get(f, 0) + 1
    names = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n >= 4))}
    n, longest = len(chains), max((len(t) for _, t in chains), default=0)
    blocked = np.zeros((3, 3))
    blocked[OUT, INSIDE] = -1e4
    if not n or not any(t for _, tags in chains for t in tags):
        return SecretTagger({}, np.zeros((0, 3)), blocked)
    row, column, tags, there = [], [], np.zeros((n, longest), np.int64), np.zeros((n, longest), bool)
    for i, (features, ts) in enumerate(chains):
        tags[i, : len(ts)], there[i, : len(ts)] = ts, True
        for t, fs in enumerate(features):
            for f in fs:
                if f in names:
                    row.append(i * longest + t)
                    column.append(names[f])
    row, column = np.array(row), np.array(column)
    w, moves = np.zeros((len(names), 3)), np.zeros((3, 3))
    m, v = np.zeros((len(names) + 3, 3)), np.zeros((len(names) + 3, 3))
    truth = np.eye(3)[tags] * there[:, :, None]
    steps = there[:, 1:]
    true_moves = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])

    def total(x: np.ndarray, axis: int) -> np.ndarray:
        top = x.max(axis=axis, keepdims=True)
        return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)

    for k in range(1, rounds + 1):
        move = moves + blocked
        scores = np.stack([np.bincount(row, w[column, t], n * longest) for t in range(3)], axis=1).reshape(n, longest, 3)
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + move[OUT]
        for t in range(1, longest):
            ahead[:, t] = np.where(there[:, t, None], total(ahead[:, t - 1, :, None] + move, 1) + scores[:, t], ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            behind[:, t] = np.where(there[:, t + 1, None], total(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2), 0)
        whole = total(ahead[:, -1], 1)
        share = np.exp(ahead + behind - whole[:, None, None]) * there[:, :, None]
        pair = np.exp(np.clip(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None], -80, 1))
        error = (share - truth).reshape(-1, 3)
        g = np.concatenate([
            np.stack([np.bincount(column, error[row, t], len(names)) for t in range(3)], axis=1) / n + penalty * w,
            ((pair * steps[:, :, None, None]).sum(axis=(0, 1)) - true_moves) / n])
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        step = 0.1 * (m / (1 - 0.9**k)) / (np.sqrt(v / (1 - 0.999**k)) + 1e-8)
        w, moves = w - step[:-3], moves - step[-3:]
    return SecretTagger(names, w, moves + blocked)


SPANS = "array<struct<kind:string,start:int,end:int,secret:int>>"


def _read(docs: DataFrame) -> DataFrame:
    """``doc_id``, pattern ``spans``, file features and the stretches that the field can learn from."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            around = [[*surroundings(t), plain_stretch(t)] if t else [] for t in rows["text"]]
            yield pd.DataFrame({
                "doc_id": rows["doc_id"],
                "spans": [[dict(zip(("kind", "start", "end", "secret"), s)) for s in pattern_spans(t)] for t in rows["text"]],
                "file": [file_features(t) if a else "" for t, a in zip(rows["text"], around)],
                "stretches": [[{"start": a, "text": t[a:b]} for a, b in found] for t, found in zip(rows["text"], around)]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(
        run, f"doc_id {kind}, spans {SPANS}, file string, stretches array<struct<start:int,text:string>>")


def _learn(read: DataFrame, sample_chains: int) -> SecretTagger:
    sample = read.select("doc_id", "spans", "file", F.explode("stretches").alias("s")) \
        .orderBy(F.xxhash64("doc_id", "s.start"), "s.start", "s.text").limit(sample_chains).collect()
    chains = []
    for r in sample:
        places, features = chain(r["s"]["text"], r["file"])
        tags, last = [], None
        for a, b in places:
            inside = next((x["secret"] for x in r["spans"] if x["secret"] < r["s"]["start"] + b and r["s"]["start"] + a < x["end"]), None)
            tags.append(OUT if inside is None else INSIDE if last is not None else BEGIN)
            last = inside
        chains += [(features[i: i + CHAIN_TOKENS], tags[i: i + CHAIN_TOKENS]) for i in range(0, len(tags), CHAIN_TOKENS)]
    return fit_chains(chains)


def fit_secret_tagger(docs: DataFrame, sample_chains: int = SAMPLE_CHAINS) -> SecretTagger:
    """A tagger learned from at most ``sample_chains`` stretches of ``docs``, chosen by a hash."""
    ship_package()
    return _learn(stage(_read(docs), "secret-stretches"), sample_chains)


def find_secrets(docs: DataFrame, sample_chains: int = SAMPLE_CHAINS) -> DataFrame:
    """``doc_id`` and ``spans`` of every whole text, patterns' and tagger's, by start and kind.

    A span has ``kind``, ``start`` and ``end`` in characters, end exclusive, and
    ``secret``, where the secret itself begins.  NULL counts as empty text.
    Repeated rows are searched each; other columns are ignored.
    """
    ship_package()
    tagger = fit_secret_tagger(docs, sample_chains)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memory = TokenScores(tagger)
        for rows in batches:
            texts = rows["text"].to_list()
            known = [pattern_spans(t) for t in texts]
            yield pd.DataFrame({"doc_id": rows["doc_id"], "spans": [
                [dict(zip(("kind", "start", "end", "secret"), s)) for s in sorted(a + b, key=lambda s: (s[1], KINDS.index(s[0])))]
                for a, b in zip(known, tagger.spans(texts, known, memory))]})

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(run, f"doc_id {kind}, spans {SPANS}")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts of each pattern's finds, a digest of them, and all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
                        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def _hide(tagger: SecretTagger):
    def hide(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        def one(text: str | None, found: list[tuple[str, int, int, int]]) -> str | None:
            spans = sorted((s, e) for _, _, e, s in found)
            if not spans:
                return text
            parts, at = [], 0
            for start, end in spans:
                if start >= at:
                    parts += [text[at:start], HIDDEN_TEXT]
                at = max(at, end)
            return "".join([*parts, text[at:]])

        memory = TokenScores(tagger)
        for texts in batches:
            read = [t or "" for t in texts]
            known = [pattern_spans(t) for t in read]
            yield pd.Series([one(t, a + b) for t, a, b in zip(texts, known, tagger.spans(read, known, memory))], dtype=object)

    return hide


def hide_secrets(docs: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by a mark; all rows and columns stay.

    ``n_chars``, if there, is brought up to date.  Texts without secrets stay as they are.
    """
    ship_package()
    hidden = docs.withColumn("text", F.pandas_udf(_hide(tagger), "string")("text"))
    return hidden.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else hidden
