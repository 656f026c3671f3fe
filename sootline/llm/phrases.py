"""Collocations: short phrases that occur together more often than their parts would by chance."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from .encoder import text_slices
from .files import settled

STOPS = r"[.,;:!?\n\x0b\f\r]+"
#: One subtree group holds the suffixes of about so many word occurrences.
GROUP_WORDS = 1_000_000
#: A word with more occurrences than this doesn't keep all its suffixes in one group.
SHARE_WORDS = GROUP_WORDS // 4
#: Suffixes are counted over so many words at most before they are sent to their groups.
COUNTED_WORDS = 1 << 20
#: Size in bits of the filter of frequent words. It never drops one; as it fills up, more rare words pass.
FILTER_BITS = 1 << 26
UNKNOWN = "und"


def lang_of(docs: DataFrame) -> DataFrame:
    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col("text").cast("string"))


def lang_words(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array, np.ndarray, int]]:
    """For bounded slices of the texts, per language: the different words, all words in order as places there, and their number.

    A line break stands before each text and between the pieces of a text. Two words more than
    the number may follow; they begin the next slice.
    """
    for batch in (part for whole in batches for part in text_slices(whole)):
        for lang in pc.unique(batch["lang"]).to_pylist():
            text = pc.ascii_lower(pc.fill_null(batch.filter(pc.equal(batch["lang"], lang))["text"], ""))
            text = pc.replace_substring(pc.replace_substring_regex(text, STOPS, " \n "), "\t", " ")
            words = pc.split_pattern(pc.binary_join_element_wise("\n", text, " "), " ").flatten()
            words = words.filter(pc.not_equal(words, ""))
            for at in range(0, len(words), COUNTED_WORDS):
                own = words.slice(at, COUNTED_WORDS + 2).dictionary_encode()
                yield lang, own.dictionary, own.indices.to_numpy().astype("int64"), min(COUNTED_WORDS, len(words) - at)


def _breaks(names: pa.Array) -> np.ndarray:
    return pc.equal(names, "\n").to_numpy(zero_copy_only=False)


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in each language: lang, phrase, f."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, names, at, own in lang_words(batches):
            counts = np.bincount(at[:own], minlength=len(names))
            counts[_breaks(names)] = 0
            some = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), names.take(pa.array(some)), pa.array(counts[some])], ["lang", "phrase", "f"])

    return lang_of(docs).mapInArrow(run, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def frequent_filter(words: DataFrame) -> np.ndarray:
    """A fixed-size bitmap of the hashes of ``words``."""
    bit = F.crc32(F.concat("lang", F.lit("\n"), "phrase").cast("binary")) % FILTER_BITS
    packed = words.select((bit / 8).cast("int").alias("at"), F.call_function("shiftleft", F.lit(1), (bit % 8).cast("int")).alias("bit")).groupBy("at").agg(F.bit_or("bit").alias("bits"))
    found = packed.toArrow()
    bits = np.zeros(FILTER_BITS // 8, "uint8")
    bits[found["at"].to_numpy()] = found["bits"].to_numpy()
    return bits


PARTS = "part int, lang string, whole boolean, words string, counts binary"


def suffixes(docs: DataFrame, passing: Broadcast, common: Broadcast, groups: int) -> DataFrame:
    """The text from each frequent word on, cut after three words or before a rare word or a break, counted by group.

    A group, ``part``, has all suffixes that begin with one word. Those of the ``common`` words,
    which would fill a group alone, are told apart by their second word, and if that is common
    too, dealt to as many groups as they may need; there, ``whole`` is false. A row holds a group's suffixes from some texts: the different words, one a line, and
    for each suffix the places of its three words there (an empty word if it is shorter) and its count.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, (large, sizes) = passing.value, common.value
        for lang, names, at, words in lang_words(batches):
            start, none = zlib.crc32(f"{lang}\n".encode()), len(names)
            hashes = np.fromiter((zlib.crc32(w.encode("utf-8", "surrogatepass"), start) for w in names.to_pylist()), "int64", none)
            passed = (bits[hashes % FILTER_BITS // 8] >> (hashes % 8).astype("uint8") & 1).astype(bool)
            passed[_breaks(names)] = False
            at = np.append(np.where(passed[at], at, none), [none, none])
            a, b, last = at[:words], at[1 : words + 1], at[2 : words + 2]
            first = (a < none) & (b < none)
            found, n = np.unique((a[first] * none + b[first]) * (none + 1) + last[first], return_counts=True)
            pair, last = np.divmod(found, none + 1)
            a, b = np.divmod(pair, none)
            often = np.where(np.isin(hashes, large), sizes[np.searchsorted(large, hashes).clip(max=len(large) - 1)], 0) if len(large) else np.zeros(none, "int64")
            shares = 1 + np.minimum(often[a], often[b]) // SHARE_WORDS
            whole = shares == 1
            part = np.where(often[a] == 0, hashes[a], hashes[a] * 31 + hashes[b] * 17 + np.append(hashes, 0)[last] % shares) % groups
            order = np.argsort(2 * part + whole)
            rows, part, whole = np.column_stack([a, b, last, n])[order], part[order], whole[order]
            edges = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (whole[1:] != whole[:-1])])) if len(part) else np.zeros(0, int)
            used, counts = [], []
            for own in np.split(rows, edges[1:]) if len(edges) else ():
                different, places = np.unique(own[:, :3], return_inverse=True)
                used.append(different)
                counts.append(np.column_stack([places.reshape(-1, 3), own[:, 3]]).astype("<i4").tobytes())
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, used)]), pa.int32()), pa.concat_arrays([names, pa.array([""])]).take(pa.array(np.concatenate([np.zeros(0, "int64"), *used]))))
            columns = [pa.array(part[edges].astype("int32")), pa.array([lang] * len(edges), pa.string()), pa.array(whole[edges]), pc.binary_join(lists, "\n"), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PARTS.split(", ")])

    return lang_of(docs).mapInArrow(run, PARTS)


def subtree_totals(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The nodes of one group's subtrees: a leaf is a suffix, and an inner node has the total of its leaves.

    Nodes below ``least`` are left out, unless other groups hold leaves of theirs.
    """

    def totals(rows: pa.Table, whole: bool) -> tuple[pa.Array, np.ndarray]:
        lines = pc.split_pattern(rows["words"], "\n")
        sizes = pc.list_value_length(lines).to_numpy()
        words = pc.list_flatten(lines).combine_chunks().dictionary_encode()
        names, code = words.dictionary, words.indices.to_numpy().astype("int64")
        counts = [np.frombuffer(c, "<i4").reshape(-1, 4) for c in rows["counts"].to_pylist()]
        places = np.concatenate([c[:, :3] + at for c, at in zip(counts, np.cumsum(sizes) - sizes)])
        n = np.concatenate([c[:, 3] for c in counts])
        a, b, last = code[places].T
        inner, place = np.unique(a * len(names) + b, return_inverse=True)
        above = np.bincount(place, n).astype("int64")
        empty = names.index("").as_py()
        leaf = last != empty
        leaves, place = np.unique(place[leaf] * len(names) + last[leaf], return_inverse=True)
        below = np.bincount(place, n[leaf], len(leaves)).astype("int64")
        leaves, below = leaves[below >= least], below[below >= least]
        kept = np.flatnonzero(above >= (least if whole else 1))
        word = lambda codes: names.take(pa.array(codes))
        head = inner[leaves // len(names)]
        triples = pc.binary_join_element_wise(word(head // len(names)), word(head % len(names)), word(leaves % len(names)), " ")
        pairs = pc.binary_join_element_wise(word(inner[kept] // len(names)), word(inner[kept] % len(names)), " ")
        return pa.concat_arrays([triples, pairs]), np.concatenate([below, above[kept]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        rows = pa.Table.from_batches(held) if held else None
        for lang in pc.unique(rows["lang"]).to_pylist() if held else ():
            for whole in (True, False):
                own = rows.filter(pc.and_(pc.equal(rows["lang"], lang), pc.equal(rows["whole"], whole)))
                if len(own):
                    phrases, n = totals(own, whole)
                    yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), phrases, pa.array(n)], ["lang", "phrase", "f"])

    return run


def phrase_counts(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """All phrases of two and three words that occur at least ``least`` times: lang, phrase, f.

    The suffixes of the texts are split by their first words into groups that fit into memory,
    and each group's subtrees are built by themselves (vertical partitioning). A phrase can't be
    more frequent than its words (``words`` has their counts), so suffixes end before rare words.
    """
    context = docs.sparkSession.sparkContext
    frequent = words.where(F.col("f") >= least)
    passing = context.broadcast(frequent_filter(frequent))
    groups = int((frequent.agg(F.sum("f")).first()[0] or 0) // GROUP_WORDS + 1)
    hashed = F.crc32(F.concat("lang", F.lit("\n"), "phrase").cast("binary"))
    # At most four times as many words as there are groups; equal hashes count together.
    large = frequent.where(F.col("f") > SHARE_WORDS).groupBy(hashed.alias("h")).agg(F.sum("f").alias("f")).orderBy("h").collect()
    common = context.broadcast((np.array([r.h for r in large], "int64"), np.array([r.f for r in large], "int64")))
    parts = suffixes(docs, passing, common, groups).repartitionById(groups, F.col("part"))
    nodes = parts.mapInArrow(subtree_totals(least), "lang string, phrase string, f long")
    return nodes.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).where(F.col("f") >= least)


def collocations(docs: DataFrame, least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of two or three words in ``docs`` (text, lang) that belong together most, per language.

    Texts are split at stops and line breaks, then at spaces and tabs; A-Z are lower-cased. A
    phrase with ``a`` occurrences, ``least`` or more, is cut in two where its parts, with ``l``
    and ``r`` occurrences, explain it best; its score is a million times a*a / (l*r), rounded
    down. A phrase drops out if a longer one accounts for ``absorbed`` percent of its occurrences.

    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score for the ``top``
    phrases of each language. Null languages count as ``und``; null and empty texts hold no
    words; repeated rows count each time; an empty table gives no rows.
    """
    words = settled(word_counts(docs), "word_counts")
    totals = words.groupBy("lang").agg(F.sum("f").alias("n"))
    phrases = settled(phrase_counts(docs, words, least), "phrase_counts")
    # The parts of a phrase are at least as frequent as itself, so all of them are here.
    known = settled(words.where(F.col("f") >= least).unionByName(phrases), "known_phrases")

    split = F.split("phrase", " ")
    part = lambda first, size: F.array_join(F.slice(split, first, size), " ")
    cuts = F.when(F.size(split) == 2, F.array(F.struct(F.lit(1).alias("k"), part(1, 1).alias("left"), part(2, 1).alias("right")))).otherwise(
        F.array(F.struct(F.lit(1).alias("k"), part(1, 1).alias("left"), part(2, 2).alias("right")), F.struct(F.lit(2).alias("k"), part(1, 2).alias("left"), part(3, 1).alias("right")))
    )
    cut = phrases.select("lang", "phrase", F.col("f").alias("a"), F.inline(cuts))
    left = known.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = known.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    scored = cut.join(left, ["lang", "left"]).join(right, ["lang", "right"]).withColumn("score", _score("a", "l", "r"))
    best = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    longer = phrases.where(F.size(split) == 3).select("lang", F.explode(F.array(part(1, 2), part(2, 2))).alias("phrase"), F.col("f").alias("longer"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = best.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {absorbed} * a")
    rows = free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of many small shares first, so that no task sorts a whole language.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    rows = rows.withColumn("place", F.row_number().over(share)).where(F.col("place") <= top)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(F.broadcast(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _score(a: str, l: str, r: str) -> Column:
    """floor(1000000 * a * a / (l * r)) in exact arithmetic, for counts of up to 14 digits."""
    return F.expr(f"(1000000 * cast({a} as decimal(14,0)) * cast({a} as decimal(14,0))) div (cast({l} as decimal(14,0)) * cast({r} as decimal(14,0)))")
