"""Toxicity scores by weak supervision: many noisy voters, a label model over them, a linear classifier."""

from __future__ import annotations

import re
import sys
import zlib
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

#: The fit uses at most so many labelled documents of each kind, those with the smallest hashes, and no longer texts.
FIT_TOXIC, FIT_CLEAN, FIT_CHARS = 2500, 5000, 200_000
#: Labels are taken to be right this often, as if seen on this share of the texts, before their accuracy is estimated.
LABEL_RIGHT, LABEL_PRIOR = 0.95, 0.2
WORDS = re.compile(r"[^\W\d_]+").findall
#: Lexicons by how many times likelier a word is in toxic text.
TIERS = np.log([8.0, 25.0, 80.0])
LEXICONS = 4
#: Single words that look like shouting: exclamations, runs of symbols, capitals.
PATTERNS = [re.compile(p).search for p in (r"!{2,}", r"[#$%&*@]{3,}", r"^[A-ZÀ-Þ]{4,}$")]
KEPT = 200_000


def terms(word: str) -> list[str]:
    """A word and its beginnings, written with a dash, which stand for all its endings."""
    return [word, *(word[:n] + "-" for n in range(3, min(9, len(word) + 1)))]


def first_of_copies(texts: list[list[str]]) -> list[bool]:
    """False for texts whose word windows largely repeat an earlier text's, so that copies count once."""
    seen, first = set(), []
    for words in texts:
        hashes = np.fromiter((zlib.crc32(" ".join(w).encode()) for w in zip(words, words[1:], words[2:])), "uint64")
        marks = {(k, int((hashes * np.uint64(m) % np.uint64(4294967291)).min())) for k, m in enumerate((1, 48271, 69621, 16807))} if len(hashes) else set()
        first.append(not marks & seen)
        seen |= marks
    return first


def build_lexicon(toxic: list[list[str]], clean: list[list[str]]) -> dict[str, float]:
    """Words and beginnings that are frequent in toxic texts, with the log of how much likelier they are there."""
    counts, documents = (Counter(), Counter()), Counter()
    for side, texts in enumerate((clean, toxic)):
        for words in texts:
            here = Counter(words)
            stems = Counter()
            for w, n in here.items():
                for t in terms(w):
                    stems[t] += n
            counts[side].update(stems)
            if side:
                documents.update(stems.keys())
    totals = [1 + sum(map(len, texts)) for texts in (clean, toxic)]
    lexicon = {}
    for t, found in documents.items():
        if found >= 4:
            ratio = np.log((counts[1][t] + 0.5) / totals[1]) - np.log((counts[0][t] + 0.5) / totals[0]) - 1 / np.sqrt(counts[1][t])
            if ratio >= TIERS[0]:
                lexicon[t] = float(ratio)
    return lexicon


class Measurer(dict):
    """What each word of a text counts for: 0 nothing, else one more than a column of the measures.

    Works out each distinct word once and keeps the answer, for ``KEPT`` words at a time.
    """

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.heads = {t[:3] for t in lexicon}

    def __missing__(self, token: str) -> int:
        plain, lower = token.isalpha(), token.lower()
        words = [w for w in ([lower] if plain else WORDS(lower)) if w[:3] in self.heads]
        weight, word = max(((max(self.lexicon.get(t, 0.0) for t in terms(w)), w) for w in words), default=(0.0, ""))
        if weight:
            code = 1 + (int(np.searchsorted(TIERS, weight, side="right")) - 1) * LEXICONS + zlib.crc32(word.encode()) % LEXICONS
        elif plain and token[1:] == lower[1:]:
            code = 0
        else:
            code = next((1 + len(TIERS) * LEXICONS + k for k, p in enumerate(PATTERNS) if p(token)), 0)
        self[token] = code
        return code

    def measures(self, texts: list[str | None]) -> np.ndarray:
        """Per text, hits of each tier in each lexicon, hits of each pattern, and the number of words."""
        found = np.zeros((len(texts), len(TIERS) * LEXICONS + len(PATTERNS) + 1))
        for row, text in zip(found, texts):
            if len(self) > KEPT:
                self.clear()
            tokens = (text or "").split()
            for code in filter(None, map(self.__getitem__, tokens)):
                row[code - 1] += 1
            row[-1] = len(tokens)
        return found


def _tiers(measured: np.ndarray) -> np.ndarray:
    return measured[:, : len(TIERS) * LEXICONS].reshape(len(measured), len(TIERS), LEXICONS)


def votes(measured: np.ndarray) -> np.ndarray:
    """One column per voter, 1 for toxic: each lexicon in each tier, repeated and dense hits, and each pattern."""
    tiers, words = _tiers(measured), measured[:, -1:] + 10
    strong = np.cumsum(tiers.sum(2)[:, ::-1], axis=1)  # hits of the highest tier, of the two highest, of all
    parts = [tiers.reshape(len(measured), -1) > 0, strong >= 2, strong >= 4, 1000 * strong / words >= 5, measured[:, len(TIERS) * LEXICONS : -1] > 0]
    return np.hstack(parts).astype(float)


def features(measured: np.ndarray) -> np.ndarray:
    """Inputs of the linear classifier: hits, hits per word and lexicons hit, on a log scale."""
    tiers, words = _tiers(measured), measured[:, -1:] + 10
    hits, spread, patterns = tiers.sum(2), (tiers > 0).sum(2), measured[:, len(TIERS) * LEXICONS : -1]
    return np.hstack([np.log1p(hits), np.log1p(1000 * hits / words), spread, np.log1p(patterns), np.log(words), np.ones((len(measured), 1))])


def label_model(cast: np.ndarray, weight: np.ndarray, label: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Each text's probability of being toxic, from binary votes (expectation maximisation).

    A voter's accuracy is how often it votes for each kind of text. Voters that still agree
    within a kind are correlated and say the same thing twice, so each counts by its share:
    one over one plus its correlations with the others. The given label is one more voter, with an
    accuracy estimated in the same way, so voters that agree can overrule it.
    """
    p, prior = label, LABEL_PRIOR * weight.sum() / 2
    for _ in range(rounds):
        share = [weight * (1 - p), weight * p]
        rates = [np.clip((s @ cast + 0.5) / (s.sum() + 1), 1e-4, 1 - 1e-4) for s in share]
        left = cast - np.outer(1 - p, rates[0]) - np.outer(p, rates[1])
        spread = (left * weight[:, None]).T @ left
        scale = np.sqrt(np.diag(spread)) + 1e-9
        say = 1 / np.abs(spread / np.outer(scale, scale)).sum(1).clip(1)
        logit = np.log(share[1].sum() + 1) - np.log(share[0].sum() + 1)
        logit = logit + cast @ (say * np.log(rates[1] / rates[0])) + (1 - cast) @ (say * np.log((1 - rates[1]) / (1 - rates[0])))
        right = [(s @ hit + LABEL_RIGHT * prior) / (s.sum() + prior) for s, hit in zip(share, (1 - label, label))]
        logit = logit + np.where(label == 1, np.log(right[1] / (1 - right[0])), np.log((1 - right[1]) / right[0]))
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
    return p


def fit_linear(x: np.ndarray, target: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic regression on probabilities as targets, by Newton's method with a small penalty."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), x.T @ (weight * (p - target)) + w)
    return w


def fit(texts: list[str], y: np.ndarray, share: float) -> tuple[dict[str, float], np.ndarray]:
    """The lexicon and the linear weights, from texts with labels of both kinds; ``share`` of all texts are toxic."""
    words = [[*map(sys.intern, WORDS(t.lower()))] for t in texts]  # equal words share memory
    first = first_of_copies(words)
    lexicon = build_lexicon(*([w for w, k, label in zip(words, first, y) if k and label == side] for side in (1, 0)))
    measured = Measurer(lexicon).measures(texts)
    weight = np.where(y == 1, share / y.sum(), (1 - share) / (1 - y).sum())
    weight *= len(y) / weight.sum()
    posterior = label_model(votes(measured), weight, y)
    return lexicon, fit_linear(features(measured), posterior, weight)


def train(docs: DataFrame, labels: DataFrame) -> tuple[dict[str, float], np.ndarray]:
    """The lexicon and the linear weights, from ``docs`` and labels (doc_id, toxic).

    Without labelled texts of both kinds every score is the share of toxic labels.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", "toxic")
    counts = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(n) for k, n in ((1, FIT_TOXIC), (0, FIT_CLEAN))]
    sample = F.broadcast(picked[0].union(picked[1]))  # at most FIT_TOXIC + FIT_CLEAN rows
    rows = docs.select("doc_id", "text").join(sample, "doc_id").where(F.length("text") <= FIT_CHARS).select("text", "toxic").collect()
    texts, y = [r.text for r in rows], np.array([r.toxic for r in rows], float)
    if not 0 < y.sum() < len(y):
        share = (counts.get(1, 0) + 0.5) / (sum(counts.values()) + 1)
        return {}, np.append(np.zeros(features(Measurer({}).measures([""])).shape[1] - 1), np.log(share / (1 - share)))
    return fit(texts, y, counts[1] / sum(counts.values()))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) scored for toxicity between 0 and 1, learning from ``labels``.

    Returns doc_id and score. Every whole text is scored, from its words alone. Null and empty
    texts get the score of a text without hits; repeated rows are scored each.
    """
    lexicon, weights = train(docs, labels)
    return docs.select("doc_id", score_column(lexicon, weights)(F.col("text").cast("string")).alias("score"))


_measurers: dict[int, Measurer] = {}


def score_column(lexicon: dict[str, float], weights: np.ndarray):
    """The trained classifier as a function on a text column."""
    key = zlib.crc32(repr(sorted(lexicon.items())).encode())

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if key not in _measurers:
            _measurers.clear()
            _measurers[key] = Measurer(lexicon)
        x = features(_measurers[key].measures(texts.tolist())) @ weights
        return pd.Series(1 / (1 + np.exp(-np.clip(x, -30, 30))))

    return score
