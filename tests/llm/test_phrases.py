"""Collocations against a plain count over made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from sootline.llm import phrases


def plain_collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        for p, a in candidates.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in candidates.items()):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("group_words", [2_000_000, 900])
def test_collocations_equal_a_plain_count(spark, monkeypatch, group_words):
    monkeypatch.setattr(phrases, "GROUP_WORDS", group_words)
    monkeypatch.setattr(phrases, "SHARE_WORDS", group_words // 4)
    monkeypatch.setattr(phrases, "COUNTED_WORDS", group_words)
    pick = random.Random(2)
    stock = ["the", "of", "New", "york", "CITY", "é", "É", "日本", "a-b", "x\x01y", " "] + ["w%d" % i for i in range(25)]
    said = lambda: "".join(pick.choice([*stock, "new york city", "of the"]) + pick.choice([" "] * 9 + ["  ", "\t", ". ", ",", "\n", "\r\n", "!"]) for _ in range(pick.randint(0, 120)))
    rows = [(pick.choice(["en", "en", "de", None]), said(), "x") for _ in range(150)] + [("en", None, None), ("fr", "", None), (None, " . ", None), ("en", "go on " * 3000, None)]
    docs = spark.createDataFrame(rows, "lang string, text string, phrase string").repartition(3)
    got = sorted(map(tuple, phrases.collocations(docs, least=4, top=40).collect()))
    assert got == plain_collocations([r[:2] for r in rows], 4, 40) and len(got) > 60


def test_no_phrases(spark):
    for rows in ([], [(None, None, 1)], [("en", "once only", 1)]):
        assert phrases.collocations(spark.createDataFrame(rows, "lang string, text string, n int")).count() == 0


def test_scores_of_very_large_counts_are_exact(spark):
    a, l, r = 3_000_000_000_001, 7_000_000_000_003, 9_000_000_000_007
    row = spark.createDataFrame([(a, l, r)], "a long, l long, r long").select(phrases._score("a", "l", "r")).first()
    assert row[0] == 10**6 * a * a // (l * r)
