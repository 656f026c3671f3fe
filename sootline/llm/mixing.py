"""Mixing documents of many sources, languages and topics to target shares of tokens."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .files import settled
from .shards import sample_documents

#: The search for topics starts from so many documents at most, those with the smallest hashes, and goes on over all.
START_DOCUMENTS, BUCKETS = 4000, 256
#: Passes over all documents end when no centre moves further than this, or after so many.
SETTLED, PASSES = 0.01, 10
#: Profiles are kept as whole numbers up to this, so that their sums don't depend on the order of rows.
SCALE = 65535
REST = ""
#: So many of the largest sources have a share of their own. The smaller ones are gathered by hash in so many groups.
OWN_SHARE, GROUPS = 1000, 256


def word_profile(text: str | None) -> tuple[np.ndarray, int]:
    """How often words of each hash bucket occur, and the number of words."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    hashes = np.fromiter(map(zlib.crc32, words), "int64", len(words))
    return np.bincount(hashes % BUCKETS, minlength=BUCKETS), len(words)


def unit(profiles: np.ndarray) -> np.ndarray:
    """Profiles on a root scale, so that frequent words don't decide alone, with length ``SCALE``."""
    roots = np.sqrt(profiles)
    return np.rint(SCALE * roots / np.maximum(np.linalg.norm(roots, axis=-1, keepdims=True), 1e-9)).astype("uint16")


def nearest_topics(units: np.ndarray, langs: np.ndarray, means: dict[str, np.ndarray], centres: np.ndarray) -> np.ndarray:
    """The centre that is most like each profile's difference from its language's mean."""
    usual = np.array([means[k] @ centres.T for k in langs]).reshape(-1, len(centres))
    return (units / SCALE @ centres.T - usual).argmax(1)


def topic_sums(profiles: DataFrame, means: dict[str, np.ndarray], centres: np.ndarray) -> dict[tuple[str, int], np.ndarray]:
    """For each language and topic, the number of documents and the sum of their profiles, over all ``profiles``."""

    def batch_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
        for batch in batches:
            units = np.frombuffer(b"".join(batch["profile"].to_pylist()), "uint16").reshape(-1, BUCKETS)
            langs = np.array(batch["lang"].to_pylist(), object)
            topics = nearest_topics(units, langs, means, centres) if means else np.zeros(len(langs), int)
            for key in set(zip(langs.tolist(), topics.tolist())):
                own = units[(langs == key[0]) & (topics == key[1])]
                yield key, np.append(len(own), own.sum(0, dtype="int64"))

    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], np.ndarray]]:
        for batch in batches:
            for lang, topic, data in zip(*(batch[c].to_pylist() for c in ("lang", "topic", "sums"))):
                yield (lang, topic), np.frombuffer(data, "int64")

    def added(parts):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[tuple[str, int], np.ndarray] = {}
            for key, part in parts(batches):
                sums[key] = sums.get(key, 0) + part
            if sums:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in sums]), pa.array([t for _, t in sums], pa.int32()), pa.array([s.tobytes() for s in sums.values()])], ["lang", "topic", "sums"])

        return run

    # The sums travel as one value a row: a column for each bucket would make very large generated code.
    schema = "lang string, topic int, sums binary"
    partial = profiles.select("lang", "profile").mapInArrow(added(batch_sums), schema)
    rows = partial.repartition("lang", "topic").mapInArrow(added(task_sums), schema).collect()
    return {(r.lang, r.topic): np.frombuffer(r.sums, "int64").astype(float) for r in rows}


def fit_topics(profiles: DataFrame, n: int) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Each language's mean profile, and centres of ``n`` groups of documents by how they differ from it.

    Without the language's own words in them, topics cut across languages. Means and centres
    come from all rows of ``profiles`` (doc_id, lang, profile): k-means finds its first centres
    on a bounded sample, then moves them by the sums over all documents.
    """
    means = {k: s[1:] / SCALE / s[0] for (k, _), s in topic_sums(profiles, {}, np.zeros((1, BUCKETS))).items()}
    sample = sample_documents(profiles, START_DOCUMENTS).select("lang", "profile").orderBy("lang", "profile").limit(START_DOCUMENTS).collect()
    if not sample:
        return means, np.zeros((1, BUCKETS))
    x = np.array([np.frombuffer(r.profile, "uint16") / SCALE - means[r.lang] for r in sample])

    def moved(centres: np.ndarray, sums: dict[int, np.ndarray]) -> np.ndarray:
        new = np.array([sums.get(k, c) for k, c in enumerate(centres)])
        return new / np.maximum(np.linalg.norm(new, axis=1, keepdims=True), 1e-9)

    centres = moved(x[:: max(1, len(x) // n)][:n], {})
    for _ in range(20):
        nearest = (x @ centres.T).argmax(1)
        centres = moved(centres, {k: x[nearest == k].sum(0) for k in np.unique(nearest).tolist()})
    for _ in range(PASSES):
        sums: dict[int, np.ndarray] = {}
        for (lang, topic), s in sorted(topic_sums(profiles, means, centres).items()):
            sums[topic] = sums.get(topic, 0) + s[1:] / SCALE - s[0] * means[lang]
        before, centres = centres, moved(centres, sums)
        if np.linalg.norm(centres - before, axis=1).max() <= SETTLED:
            break
    return means, centres


def rake(available: np.ndarray, shares: list[np.ndarray], keep: float, rounds: int = 200) -> np.ndarray:
    """How much of each cell to take so that the kept tokens have the given share along every axis.

    Iterative proportional fitting: scale the cells to one axis's shares after the other until
    all agree. No cell gives more than it has, so shares that the data can't fill stay lower.
    """
    total = available.sum() * keep
    taken = available * keep
    for _ in range(rounds):
        for axis, share in enumerate(shares):
            others = tuple(i for i in range(available.ndim) if i != axis)
            now = taken.sum(axis=others)
            scale = np.divide(share * total, now, out=np.zeros_like(now, float), where=now > 0)
            taken = np.minimum(taken * scale.reshape([-1 if i == axis else 1 for i in range(available.ndim)]), available)
    return np.divide(taken, available, out=np.ones_like(taken), where=available > 0)


def mixture(docs: DataFrame, targets: dict[str, dict[str, float]], topics: int = 8, keep: float = 0.5) -> Column:
    """For each row of ``docs`` (doc_id, text, source, lang): its topic, words and probability of being kept.

    ``targets`` maps ``source`` and ``lang`` to shares of the kept tokens per value. Languages
    without a target form one group with the rest of the share. Sources without a target split the
    rest in proportion to the root of their size, which holds back large ones and lifts small ones;
    so do topics, found from the words. ``keep`` is the part of all tokens to keep. Tokens are
    counted over all documents, as words; the table of counts has a bounded number of cells.
    """
    langs = [*targets["lang"], REST]
    lang = F.when(F.col("lang").isin(langs[:-1]), F.col("lang")).otherwise(REST)
    source = F.coalesce(F.col("source").cast("string"), F.lit(REST))

    def profiled(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        found = [word_profile(t) for t in texts]
        return unit(np.array([p for p, _ in found]).reshape(-1, BUCKETS)), np.array([n for _, n in found], "int64")

    @F.pandas_udf("profile binary, words long")
    def profile(texts: pd.Series) -> pd.DataFrame:
        units, words = profiled(texts)
        return pd.DataFrame({"profile": [u.tobytes() for u in units], "words": words})

    rows = docs.select("doc_id", source.alias("source"), lang.alias("lang"), profile(F.col("text").cast("string")).alias("p"))
    profiles = settled(rows.select("doc_id", "source", "lang", "p.profile", "p.words"), "word_profiles")
    means, centres = fit_topics(profiles, topics)

    largest = profiles.groupBy("source").agg(F.sum("words").alias("n")).orderBy(F.desc("n"), "source").limit(OWN_SHARE).collect()
    places = {name: i for i, name in enumerate(dict.fromkeys([*targets["source"], *(r.source for r in largest)]))}

    def cell(sources: pd.Series, spoken: pd.Series, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where each document belongs in the table of counts: by source, language and topic."""
        at = [places[s] if s in places else len(places) + zlib.crc32(s.encode()) % GROUPS for s in sources]
        return np.array(at, "int64"), spoken.map(langs.index).to_numpy("int64"), nearest_topics(units, spoken, means, centres)

    @F.pandas_udf("source int, lang int, topic int")
    def cell_of(sources: pd.Series, spoken: pd.Series, kept: pd.Series) -> pd.DataFrame:
        units = np.frombuffer(b"".join(kept), "uint16").reshape(-1, BUCKETS)
        return pd.DataFrame(dict(zip(("source", "lang", "topic"), cell(sources, spoken, units))))

    counted = profiles.select(cell_of("source", "lang", "profile").alias("at"), "words").groupBy("at").agg(F.sum("words").alias("words")).collect()
    available = np.zeros((len(places) + GROUPS, len(langs), len(centres)))
    for r in counted:
        available[tuple(r["at"])] = r.words

    def by_root(tokens: np.ndarray, given: list[float]) -> np.ndarray:
        """The ``given`` shares for the first values, the rest of the tokens by root of size for the others."""
        roots = np.sqrt(tokens[len(given) :])
        return np.append(given, max(0.0, 1 - sum(given)) * roots / max(roots.sum(), 1e-9))

    spoken_shares = np.array([*targets["lang"].values(), max(0.0, 1 - sum(targets["lang"].values()))])
    source_shares = by_root(available.sum(axis=(1, 2)), [*targets["source"].values()])
    chance = rake(available, [source_shares, spoken_shares, by_root(available.sum(axis=(0, 1)), [])], keep)

    @F.pandas_udf("topic int, words long, probability double")
    def decide(texts: pd.Series, sources: pd.Series, spoken: pd.Series) -> pd.DataFrame:
        units, words = profiled(texts)
        at = cell(sources, spoken, units)
        return pd.DataFrame({"topic": at[2], "words": words, "probability": chance[at]})

    return decide(F.col("text").cast("string"), source, lang)


def drawn(probability: Column, seed: int = 0) -> Column:
    """True with the given probability, by a hash of the document, so that every run draws the same."""
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 30)) < probability * (1 << 30)


def mix(docs: DataFrame, targets: dict[str, dict[str, float]], topics: int = 8, keep: float = 0.5) -> DataFrame:
    """The sampling decision for each document: doc_id, source, lang, topic, words, probability, kept.

    Documents are drawn one by one with their combination's probability (see :func:`mixture`).
    Null sources count as one source, and null languages belong to the rest. Null and empty texts have no words, and rows
    that repeat a document share its fate. An empty table gives no rows.
    """
    decided = docs.select("doc_id", "text", "source", "lang", mixture(docs, targets, topics, keep).alias("m"))
    return decided.select("doc_id", "source", "lang", "m.topic", "m.words", "m.probability", drawn(F.col("m.probability")).alias("kept"))


def keep_mixed(docs: DataFrame, targets: dict[str, dict[str, float]], topics: int = 8, keep: float = 0.5) -> DataFrame:
    """The documents drawn by :func:`mix`, with their columns."""
    return docs.where(drawn(mixture(docs, targets, topics, keep)["probability"]))
