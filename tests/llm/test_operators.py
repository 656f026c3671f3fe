"""Corpus operators against brute-force versions, exact round trips and held-out labels, on made-up rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sootline.llm import components, encoder, mixing, nearest, packing, quality, secret_scan, simhash, token_files, toxicity, url_rules, warc

DOCS = "doc_id long, text string, lang string, source string, score string"
ODD = [None, "", " ", "a", "a  b \n c", "same text " * 30, "same text " * 30, "日本 語 <|endoftext|> x", "word " * 5000, "tab\tand\x0bmore\u3000 end. Next! "]


def texts(n: int, seed: int = 0) -> list[str]:
    pick = random.Random(seed)
    stock = ["".join(pick.choices("abcdefghij", k=pick.randint(2, 8))) for _ in range(400)]
    return [" ".join(pick.choice(stock) + pick.choice(["", "", ".", ","]) for _ in range(pick.randint(5, 300))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd and plain texts; one id is null, one row repeats, and an extra column has an operator's column name."""
    rows = [(i, t, ["en", "de", None][i % 3], f"s{i % 4}", "x") for i, t in enumerate(ODD + texts(60))]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id here", None, None, None)], DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer():
    import os

    return encoder.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_by_word_ids_equal_those_of_whole_texts(tokenizer):
    for batch in (ODD, texts(50) + ODD[::-1], []):
        ids, bounds = tokenizer.encode(pa.array(batch, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tokenizer.whole(t or "") for t in batch]


def test_packing_holds_each_token_once(docs, empty, tokenizer):
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, window=128).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for r in docs.collect():
        ids = np.array([*tokenizer.whole(r.text or ""), 0], "<u4")
        own = Counter((p.start, p.length, p.ids_crc32) for p in pieces[r.doc_id])
        assert sum(p.length for p in pieces[r.doc_id]) % len(ids) == 0 and all(p.doc_tokens == len(ids) for p in pieces[r.doc_id])
        assert all(zlib.crc32(ids[a : a + n].tobytes()) == c for a, n, c in own)
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts)])[:-1].tolist()
        assert sum(p.length for p in parts) <= 128
    assert packing.pack(empty).count() == 0


def test_best_cuts_are_as_cheap_as_the_best_of_all():
    pick = random.Random(1)
    for _ in range(40):
        at = sorted(pick.sample(range(1, 40), 9)) + [40]
        cost = [pick.randint(0, 5) for _ in at]
        padding = lambda n: 0 if n & (n - 1) == 0 else 12 - n  # powers of two stay as they are
        price = lambda cuts: sum(padding(b - a) + cost[at.index(b)] for a, b in zip([0, *cuts], cuts))
        choices = [[x for i, x in enumerate(at) if n >> i & 1 or i == 9] for n in range(1 << 9)]
        best = min((price(c) for c in choices if max(np.diff([0, *c])) <= 12), default=None)
        if best is not None:
            assert price(packing.best_cuts(np.array(at), np.array(cost), 12)) == best


def test_windows_shorter_than_a_sentence_are_filled(docs):
    assert max(p.offset + p.length for p in packing.pack(docs, window=100).collect()) == 100


def test_long_batches_are_encoded_in_slices(tokenizer, monkeypatch):
    monkeypatch.setattr(encoder, "SLICE_BYTES", 500)
    monkeypatch.setattr(encoder, "SLICE_WORDS", 7)
    batch = ODD + texts(20)
    ids, bounds = tokenizer.encode(pa.array(batch, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [tokenizer.whole(t or "") for t in batch]


def test_token_files_give_back_every_document(docs, empty, tokenizer):
    rows = sorted(((r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0))
    before, expected = 0, []
    for i, text in rows:
        ids = np.array([*tokenizer.whole(text), 2], "<u4")
        expected.append((i, before, len(ids), zlib.crc32(ids.tobytes())))
        before += len(ids)
    assert sorted(map(tuple, token_files.token_files_summary(docs).collect()), key=lambda r: r[1]) == expected
    assert token_files.token_files_summary(empty).count() == 0


def test_archives_are_reproducible_and_refer_to_repeated_pages(spark, tmp_path):
    long, schema = "<p>é</p>" * 300, "page_id long, url string, html string, shard string"
    rows = [(1, "http://a/ b", long, "x"), (2, None, long, "x"), (3, "http://a", "short", "x"), (4, "http://a", "short", None), (5, "", None, None), (None, "u", "z", None)]
    pages = spark.createDataFrame(rows, schema)
    folders = [str(tmp_path / x) for x in "ab"]
    warc.write_warc(pages, folders[0], shard_bytes=3000)
    warc.write_warc(pages.repartition(5), folders[1], shard_bytes=3000)
    first, second = ([tuple(r) for r in spark.read.parquet(f"{f}/manifest").orderBy("file").collect()] for f in folders)
    assert first == second and len(first) > 1
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.read_warc(spark, folders[0]).collect()}
    for i, _, html, _ in rows:
        data = (html or "").encode()
        assert got[i] == (len(data), hashlib.sha1(data).hexdigest(), *(("revisit", 2) if i == 1 else ("response", None)))
    assert warc.warc_summary(pages.limit(0)).count() == 0


def test_fingerprint_groups_equal_those_of_all_pairs(docs, empty):
    near = texts(1, 7)[0] + " " + texts(1, 8)[0]
    copies = docs.sparkSession.createDataFrame([(900 + i, near + f" tail{i}", None, None, None) for i in range(12)], DOCS)
    rows = {(r.doc_id, simhash.fingerprint(r.text)) for r in docs.union(copies).collect()}
    group = {x: {x} for x in rows}
    for a in rows:
        for b in rows:
            if bin((a[1] ^ b[1]) & (2**64 - 1)).count("1") <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[a]:
                    group[x] = group[a]
    expected = {(i, format(f & (2**64 - 1), "016x"), min((j for j, _ in group[i, f] if j is not None), default=None)) for i, f in rows}
    assert {tuple(r) for r in simhash.near_duplicates(docs.union(copies)).collect()} == expected
    kept = simhash.keep_one(docs.union(copies))
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter({i for i, _, c in expected if i == c and i is not None} | {None})
    assert simhash.near_duplicates(empty).count() == 0


def test_probe_plans_find_every_close_pair():
    pick = np.random.default_rng(3)
    base = pick.integers(0, 2**63, 300, dtype="uint64")
    for rows in (100, 10**6, 10**10):
        plan = simhash.probe_plan(base, rows, 4)
        for value in base[:50]:
            other = value ^ np.uint64(sum(1 << int(b) for b in pick.choice(64, 4, replace=False)))
            assert any(bin(int((value ^ other) & np.uint64(sum(1 << int(b) for b in bits)))).count("1") <= most for bits, most in plan)


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (None, 3)]
    got = dict(map(tuple, components.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(1, 41)} | {100 + i: 100 for i in range(1, 60)}


def test_text_measures_equal_a_plain_count(docs, empty):
    expected = Counter()
    for r in docs.collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        twice = {k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected[r.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice), len(words) < 50 or 2 * len(twice) > len(words)] += 1
    got = quality.quality_verdicts(docs).collect()
    assert Counter(tuple(r)[:7] for r in got) == expected and not any(r.kept and r.base_failed for r in got)
    assert quality.quality_verdicts(empty).count() == 0


def test_thresholds_follow_each_language(spark):
    """Long words are usual in one language here and odd in the other."""
    plain = texts(500, 4)
    rows = [(i, " ".join(w * (3 if i % 2 else 1) for w in (t + " " + plain[i - 1]).split()), ["en", "de"][i % 2], "s", None) for i, t in enumerate(plain)]
    odd = (9999, " ".join(w * 3 for w in (plain[0] + " " + plain[1] + " " + plain[2]).split()), "en", "s", None)
    kept = {r.doc_id: r.kept for r in quality.quality_verdicts(spark.createDataFrame([*rows, odd], DOCS)).where("not base_failed").collect()}
    assert kept[9999] is False and sum(kept.values()) > 0.9 * len(kept)


def test_url_rules_equal_a_scan_of_all_rules(spark):
    rules = [("org", "/", "allow"), ("example.org", "/a/", "block"), ("example.org", "/a/b", "allow"), ("COM", "/a", "block"), ("x.com", "", "allow"), ("org", "/", "block"), (None, "/", "block")]
    pick = random.Random(5)
    hosts = ["example.org", "www.Example.org", "org", "badexample.org", "a.x.com", "com", "x.com:80", "..", ""]
    urls = [f"http://{pick.choice(hosts)}{pick.choice(['/', '/a/', '/a/b/c', '', '/a?x', '#f', '/é\n/a'])}" for _ in range(300)] + [None, "", "no scheme", "a://b://c/d"]
    pages = spark.createDataFrame([(i, u, "other") for i, u in enumerate(urls)], "page_id long, url string, verdict string").repartition(6)
    usable = {(h.lower(), p): max(v for a, b, v in rules if a and (a.lower(), b) == (h.lower(), p)) for h, p, _ in rules if h}
    for r in url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect():
        found = re.search(r"(?s)^.*?://([^/?#]*)([^?#]*)", urls[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in usable.items() if ("." + host).endswith("." + h) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_nearest_equal_brute_force_with_ties(spark):
    pick = np.random.default_rng(0)
    vectors = [pick.integers(-3, 4, 6).astype(float).tolist() for _ in range(900)] + [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] * 6, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(3, vectors[3])]
    got = nearest.top_inner_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5), F.col("vec_id") % 90 == 0, 7)
    usable = [(i, np.floor(1024 * np.array(v))) for i, v in rows if v and None not in v and np.isfinite(v).all()]
    expected = []
    for q, x in usable:
        if q % 90 == 0:
            best = sorted((-int(v @ x), i) for i, v in usable if i != q and len(v) == len(x))[:7]
            expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_mixture_reaches_its_targets(docs, empty):
    available = np.random.default_rng(0).uniform(50, 100, (2, 3, 4))
    shares = [np.array([0.5, 0.5]), np.array([0.4, 0.3, 0.3]), np.full(4, 0.25)]
    taken = mixing.rake(available, shares, 0.5) * available
    for axis, share in enumerate(shares):
        assert np.allclose(taken.sum(axis=tuple({0, 1, 2} - {axis})) / taken.sum(), share, atol=1e-3)
    assert np.isclose(taken.sum(), available.sum() / 2)
    targets = {"source": {"s0": 0.4}, "lang": {"en": 0.5}}
    assert mixing.mix(docs, targets).count() == docs.count() and mixing.keep_mixed(docs, targets).columns == docs.columns
    assert mixing.mix(empty, targets).count() == 0


def test_topics_follow_the_subject_in_rare_languages_too(spark, monkeypatch):
    """The first centres come from documents without the rare language, whose everyday words are those of one subject."""
    monkeypatch.setattr(mixing, "START_DOCUMENTS", 12)
    pick = random.Random(3)
    own = {k: [f"{k}{i}" for i in range(30)] for k in ("en", "sea", "sky")}
    own["de"] = own["sea"]
    first = {r.doc_id for r in mixing.sample_documents(spark.range(330).toDF("doc_id"), 12).collect()}
    rare = set([i for i in range(330) if i not in first][-30:])
    rows = []
    for i in range(330):
        lang, subject = "de" if i in rare else "en", ("sea", "sky")[i % 2]
        rows.append((i, " ".join(pick.choices(own[lang], k=150) + pick.choices(own[subject], k=60)), lang, "s", None))
    table = spark.createDataFrame(rows, DOCS)
    found = mixing.mix(table, {"source": {}, "lang": {"en": 0.5, "de": 0.5}}, topics=2).collect()
    assert len({(r.doc_id % 2, r.topic) for r in found}) == 2 and len({r.topic for r in found}) == 2


def test_secrets_are_found_and_masked(docs, empty):
    """The keys here are made up from hashes."""
    key = hashlib.sha1(b"made up").hexdigest()
    rows = [(500, f'set token = "{key}" and go', "en", "s", None), (501, f"see commit {key[::-1]} for that", "en", "s", None), (502, None, None, None, None)]
    both = docs.union(docs.sparkSession.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.secret for r in secret_scan.scan_secrets(both).collect()} == {500: True, 501: False}
    masked = secret_scan.redact(both)
    assert masked.columns == both.columns and masked.count() == both.count()
    assert {r.text for r in masked.where("doc_id in (500, 501)").collect()} == {'set token = "[SECRET]" and go', rows[1][1]}
    assert secret_scan.scan_secrets(empty).count() == 0


def test_assigned_secrets_are_masked_whole(docs):
    """The keys and passwords here are made up."""
    key = hashlib.sha1(b"also made up").hexdigest()
    lines = {
        f"API_KEY={key}": "API_KEY=[SECRET]",
        f"AWS_SECRET_ACCESS_KEY={key}": "AWS_SECRET_ACCESS_KEY=[SECRET]",
        f"see https://example.org/a?token={key}&page=2": "see https://example.org/a?token=[SECRET]&page=2",
        'password = "x7Kq&9vTz!"': 'password = "[SECRET]"',
        "log in with pwd=Zk48qPw1, then go": "log in with pwd=[SECRET], then go",
        "author: Kowalczyk": "author: Kowalczyk",
        f"?commit={key[::-1]}": f"?commit={key[::-1]}",
    }
    rows = [(600 + i, t, "en", "s", None) for i, t in enumerate(lines)]
    masked = secret_scan.redact(docs.union(docs.sparkSession.createDataFrame(rows, DOCS))).where("doc_id >= 600")
    assert {r.doc_id: r.text for r in masked.collect()} == {600 + i: t for i, t in enumerate(lines.values())}


def test_very_long_assigned_values_are_masked(spark):
    # The values are made up for this test.
    values = ["q7" * 500_000, "x&" * 3000 + "Zq83hd9", "k9&" + "a1" * 30]
    rows = [(i, f"see token={v}, and more", "mine") for i, v in enumerate(values)] + [(9, "token=ab&x=1 secret=abc...&y=12345", None)]
    masked = {r.doc_id: r for r in secret_scan.redact(spark.createDataFrame(rows, "doc_id long, text string, secrets_found string")).collect()}
    assert [masked[i].text for i in range(3)] == ["see token=[SECRET], and more"] * 3 and masked[0].secrets_found == "mine"
    assert masked[9].text == rows[3][1]


def test_toxicity_on_held_out_texts(spark, empty):
    """Insults are stood in for by made-up words; one label in thirty is wrong."""
    rows = [(i, t + (" vorkil grumpfen" if i % 6 == 0 else "") + " " + t[:20], None, None, None) for i, t in enumerate(texts(600, 9))]
    labels = spark.createDataFrame([(i, int((i % 6 == 0) != (i % 30 == 7))) for i in range(400)], "doc_id long, toxic int")
    table = spark.createDataFrame([*rows, (600, None, None, None, None), (600, "", None, None, None)], DOCS)
    scores = toxicity.toxicity_scores(table, labels).collect()
    assert all((r.score >= 0.3) == (r.doc_id % 6 == 0) for r in scores if 400 <= r.doc_id < 600)
    assert all(0 <= r.score < 0.3 for r in scores if r.doc_id == 600) and len(scores) == 602
    assert toxicity.toxicity_scores(empty, labels.limit(0)).count() == 0


def test_agreeing_voters_overrule_a_wrong_label():
    """Made-up votes: six independent voters are right nine times in ten, one label in twelve is wrong."""
    draw = np.random.default_rng(4)
    truth = (np.arange(3000) % 3 == 0).astype(float)
    cast = np.where(draw.random((3000, 6)) < 0.9, truth[:, None], 1 - truth[:, None])
    label = np.where(np.arange(3000) % 12 == 5, 1 - truth, truth)
    found = toxicity.label_model(cast, np.ones(3000), label)
    assert ((found > 0.5) != truth).mean() < 0.02 < (label != truth).mean()


def test_large_sources_are_held_back_and_small_ones_lifted(spark, monkeypatch):
    """Also where small sources are gathered in groups."""
    rows = [(i, t, "en", "big" if i % 10 < 7 else f"small{i % 10}" if i % 10 < 9 else None, None) for i, t in enumerate(texts(600, 5))]
    table = spark.createDataFrame(rows, DOCS)
    for own in (1000, 1):
        monkeypatch.setattr(mixing, "OWN_SHARE", own)
        found = mixing.mix(table, {"source": {"small7": 0.1}, "lang": {"en": 1.0}}, topics=1, keep=0.3).collect()
        kept = {s: sum(r.words * r.probability for r in found if r.source == s) for s in ("big", "small7", "small8", None)}
        shares = {s: n / sum(kept.values()) for s, n in kept.items()}
        assert abs(shares["small7"] - 0.1) < 0.01 and shares["big"] < 0.55 and abs(shares["small8"] - shares[None]) < 0.03 and shares[None] > 0.15
