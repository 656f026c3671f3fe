"""Quality rules whose thresholds adapt to each language and source."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from .files import settled

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Per measure: a distance from the usual values that is always allowed, and whether low values count as odd too.
MEASURES = {"word_length": (1.0, True), "symbol_rate": (0.05, False), "repeated_lines": (0.1, False), "repeated_words": (0.2, False)}
#: A group's own quantiles count as much as its language's if it has so many usable documents, and more if it has more.
#: In the same way, a language's quantiles are blended with those of the whole table.
EVEN_DOCUMENTS = 200


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice, all occurrences included.

    Windows are compared as 64-bit hashes. Sorting brings equal ones together, so the cost of a
    text grows with n log n, whatever it repeats.
    """

    def covered(at: Column) -> Column:  # ``at``: ascending starts of repeated windows
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def starts(s: Column) -> Column:
        twice = F.filter(s, lambda x, i: F.get(s, i - 1)["h"].eqNullSafe(x["h"]) | F.get(s, i + 1)["h"].eqNullSafe(x["h"]))
        return F.array_sort(F.transform(twice, lambda x: x["i"]))

    def among(h: Column) -> Column:
        placed = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(let(let(placed, starts), covered))

    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 4, 0).otherwise(let(F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(1))), among))


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over each whole text: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.translate(x, SPACE, "")) > 0)
    counted = lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"))
    words = let(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), counted)
    return docs.select(
        F.col("doc_id"), F.col("lang"), F.col("source"), words.alias("w"),
        F.length(F.translate(text, SPACE, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("l"),
    ).select(
        "doc_id", "lang", "source", F.col("w.n_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.col("l.dup").cast("long").alias("n_dup_lines"), F.col("w.n_repeat_words").cast("long").alias("n_repeat_words"), F.col("l.n").alias("n_lines"),
    )


def thresholds(measured: DataFrame) -> DataFrame:
    """Lowest and highest accepted value of each measure, per language and source.

    Each group's values go into a quantile sketch. Sketches merge, so a language's and the whole
    table's come from those of the groups, without another look at the documents. A value is odd
    if it lies further beyond the middle half of its group than three times that half's width.
    The fewer documents a group has, the more its quantiles lean on those of its language and
    of the whole table.
    """
    names = list(MEASURES)
    groups = measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names])
    groups = settled(groups, "quantile_sketches")

    def merged(keys: list[str]) -> DataFrame:
        return groups.groupBy(*keys).agg(F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in names])

    def named(df: DataFrame, prefix: str) -> DataFrame:
        return df.select([F.col(c).alias(prefix + c) for c in df.columns])

    wider = groups.join(named(merged(["lang"]), "l_"), F.col("lang").eqNullSafe(F.col("l_lang"))).crossJoin(named(merged([]), "a_"))

    def blended(m: str, q: float) -> Column:
        own, lang, every = (F.kll_sketch_get_quantile_double(prefix + m, F.lit(q)) for prefix in ("", "l_", "a_"))
        wide = (F.col("l_n") * lang + EVEN_DOCUMENTS * every) / (F.col("l_n") + EVEN_DOCUMENTS)
        return (F.col("n") * own + EVEN_DOCUMENTS * wide) / (F.col("n") + EVEN_DOCUMENTS)

    bounds = []
    for m, (slack, low) in MEASURES.items():
        q1, q3 = blended(m, 0.25), blended(m, 0.75)
        margin = F.greatest(3 * (q3 - q1), F.lit(slack))
        bounds += [(q1 - margin if low else F.lit(0.0)).alias(f"{m}_min"), (q3 + margin).alias(f"{m}_max")]
    return wider.select(F.col("lang").alias("t_lang"), F.col("source").alias("t_source"), *bounds)


def quality_verdicts(docs: DataFrame, min_words: int = 50, max_repeated: int = 50) -> DataFrame:
    """Judges each document (doc_id, text, lang, source) against the usual values of its language and source.

    Fixed rules come first: under ``min_words`` words, or over ``max_repeated`` percent of them
    in repeated three-word windows, and a document fails (``base_failed``). The others set the
    thresholds and are kept if all their measures lie within them. A null text has no words; null
    languages and sources are groups like any other; repeated rows are judged each; an empty
    table gives no rows. The measures are computed once, over whole texts, and written.
    """
    counts = settled(text_measures(docs), "text_measures")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    words, lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measured = counts.withColumns({
        "base_failed": failed, "word_length": F.col("word_chars") / words, "symbol_rate": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / lines, "repeated_words": F.col("n_repeat_words") / words,
    })
    limits = settled(thresholds(measured.where("not base_failed")), "thresholds")
    same = F.col("lang").eqNullSafe(F.col("t_lang")) & F.col("source").eqNullSafe(F.col("t_source"))
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m).between(F.col(f"{m}_min"), F.col(f"{m}_max"))
    kept = (~F.col("base_failed") & F.coalesce(usual, F.lit(False))).alias("kept")
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return measured.join(limits, same, "left").select(*columns, kept)
