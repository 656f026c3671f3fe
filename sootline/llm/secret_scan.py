"""Secrets in texts: random-looking strings and assigned passwords, with false positives removed by a random forest."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from .files import settled

#: At least 20 characters that keys and tokens are made of; equals signs belong to it only at its end.
LONG, LONG_SIZE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?", 20
#: What stands between a name and its value. The cheap look at it comes first, as most places in a text fail it.
ASSIGNED = r"""[:=]>?\s{0,3}["']?(?:(?:Bearer|Basic)\s)?"""
SECRET_NAME = r"(?i:token|secret|passw(?:or)?d|passphrase|passwd|pwd|api.?key|access.?key|private.?key|credentials?|auth(?:orization)?(?!or))(?![a-z])"
#: The value of a name with a secret word in it: from 4 characters, any but spaces, to its closing quote or the next URL
#: parameter, without the stops behind it. Plain character classes only, as Java's matcher recurses over repeated groups.
REST = r"""[.,;:)\]}]*+(?:&\w++=|[\s"'<>]|$)"""
VALUE = rf"""(?:(?<=")[^"\s]{{4,}}(?=")|(?<=')[^'\s]{{4,}}(?=')|(?![^\s"'<>]{{0,3}}{REST})[^\s"'<>]{{4,}}?(?<![.,;:)\]}}])(?={REST}))"""
GIVEN = rf"""(?<=[:=>\s"'])(?<={ASSIGNED})(?<={SECRET_NAME}[\w.-]{{0,20}}["']?\s{{0,3}}[:=]?{ASSIGNED})(?!(?:Bearer|Basic)\s){VALUE}"""
CANDIDATE = f"{GIVEN}|{LONG}"
SECRET_WORDS = "token|secret|passw|pwd|api.?key|access.?key|private|credential|auth|bearer"
HARMLESS_WORDS = "commit|sha|md5|checksum|digest|hash|revision|uuid|guid|etag|integrity|version|build|href|src|url|path|file"
#: Made-up lines that the forest learns from unless labelled findings are given. {h}, {b} and {d} stand for
#: random hex digits, base64 and digits, {p} and {n} for short base64 and digits; {w} for a word of the corpus,
#: {W} for one with a capital and {U} for one in capitals.
SECRET_LINES = [
    'token = "{h}"', "api_key: {h}", "secret={b}", "Authorization: Bearer {b}", "password = '{b}'", "export ACCESS_KEY={b}",
    '"private_key": "{b}"', "the {w} {w} token = \"{h}\" {w} {w}", "auth {w}: {h}", "credentials {b} {w}",
    "https://{w}.{w}/{w}?token={h}", "password={p}", 'pwd: "{p}"', "{w}?{w}={w}&token={p}&{w}={w}", "{w} password: {w}{n}", "secret = '{w}{n}{w}'",
]
HARMLESS_LINES = [
    "commit {h}", "sha256: {h}", "checksum {h} {w}", "{w} {w}{w}{w}{w}{w}{w}{w} {w}", "see /{w}/{w}/{w}/{w}/{w}/{w} {w}", "build {d}{d}",
    "{w}_{w}_{w}_{w}_{w}_{w} = {w}", "{w}{W}{W}{W}{W}{W}{W}()", "{w}-{w}-{w}-{w}-{w}-{w} {w}", "token {w}{w}{w}{w}{w}{w}{w} {w}", "{w} -------------------- {w}",
    "export {U}_{U}_{U}_{U}_{U}_{U}={w}", "password: {w}", "token = {w}.{w}_{w}()", "secret={w}{W}", "{w}?{w}={w}&sha={h}", 'auth: "{w}-{w}"',
]
WORD_PARTS = "[A-Z]?[a-z]{3,11}|[A-Z]{4,12}"
FEATURES = ["size", "transitions", "digits", "distinct", "coverage", "slashes", "assigned", "secret_words", "harmless_words"]


def findings(docs: DataFrame, keys: list[str]) -> DataFrame:
    """Every candidate in the whole texts, with the 40 characters on either side."""
    text = F.col("text").cast("string")
    held = docs.where(text.rlike(CANDIDATE)).select(*keys, F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("c"), F.split(text, CANDIDATE).alias("around"))
    joined = lambda cut, *parts: cut(F.concat(*[F.coalesce(cut(p, F.lit(40)), F.lit("")) for p in parts]), F.lit(40))
    each = F.transform("c", lambda c, i: F.struct(
        i.alias("number"), c.alias("candidate"),
        joined(F.right, F.get("around", i - 1), F.get("c", i - 1), F.get("around", i)).alias("before"),
        joined(F.left, F.get("around", i + 1), F.get("c", i + 1), F.get("around", i + 2)).alias("after"),
    ))
    return held.select(*keys, F.inline(each))


def corpus_words(docs: DataFrame, least: int = 3) -> DataFrame:
    """The dictionary: words of 4 to 12 letters that at least ``least`` documents contain."""
    words = F.array_distinct(F.split(F.lower(F.col("text").cast("string")), "[^a-z]+"))
    counted = docs.select(F.explode(words).alias("word")).where("length(word) between 4 and 12").groupBy("word").count()
    return counted.where(F.col("count") >= least)


def with_features(found: DataFrame, dictionary: DataFrame, keys: list[str]) -> DataFrame:
    """Adds what the forest looks at: length, character transitions, dictionary coverage, path and neighbours."""
    parts = found.select(F.explode(F.regexp_extract_all("candidate", F.lit(WORD_PARTS), F.lit(0))).alias("part")).select(F.lower("part").alias("part")).distinct()
    known = settled(parts.join(dictionary, F.col("part") == F.col("word"), "left_semi"), "known_parts")
    split = found.select(*keys, "number", F.explode(F.regexp_extract_all("candidate", F.lit(WORD_PARTS), F.lit(0))).alias("part"))
    covered = split.join(known.withColumnRenamed("part", "known"), F.lower("part") == F.col("known")).groupBy(*keys, "number").agg(F.sum(F.length("part")).alias("covered"))
    covered = covered.select([F.col(c).alias("k_" + c) for c in covered.columns])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col("k_" + c)) for c in [*keys, "number"]])
    size, near = F.length("candidate"), F.concat("before", "after")
    rate = lambda pattern: F.regexp_count("candidate", F.lit(pattern)) / size
    return found.join(covered, same, "left").select(
        *keys, "number", "candidate", size.cast("double").alias("size"),
        rate(r"(?<=[a-z])(?![a-z])|(?<=[A-Z])(?![A-Z])|(?<=[0-9])(?![0-9])").alias("transitions"), rate("[0-9]").alias("digits"),
        (F.size(F.array_distinct(F.split("candidate", ""))) / size).alias("distinct"), (F.coalesce("k_covered", F.lit(0)) / size).alias("coverage"),
        rate("/").alias("slashes"), F.col("before").rlike(f"{ASSIGNED}$").cast("double").alias("assigned"),
        F.regexp_count("before", F.lit(f"(?i){SECRET_WORDS}")).cast("double").alias("secret_words"),
        F.regexp_count(near, F.lit(f"(?i)\\b({HARMLESS_WORDS})")).cast("double").alias("harmless_words"),
    )


def example_lines(spark: SparkSession, words: list[str], each: int = 100) -> DataFrame:
    """Labelled lines (text, secret) written from the templates, with words of the corpus in them."""
    rows = spark.range(each * (len(SECRET_LINES) + len(HARMLESS_LINES)))
    templates = F.array(*[F.lit(t) for t in SECRET_LINES + HARMLESS_LINES])
    kind = (F.col("id") % (len(SECRET_LINES) + len(HARMLESS_LINES))).cast("int")
    stock = F.array(*[F.lit(w) for w in (words or ["lorem", "ipsum", "dolor", "amet"])])
    random = lambda n: F.sha2(F.concat(F.lit(f"{n}:"), F.col("id").cast("string")), 256)
    text = F.get(templates, kind)
    text = F.replace(text, F.lit("{h}"), F.left(random(0), F.lit(32) + 8 * (F.col("id") % 3).cast("int")))
    text = F.replace(text, F.lit("{b}"), F.left(F.base64(F.unhex(random(1))), F.lit(24) + (F.col("id") % 17).cast("int")))
    text = F.replace(text, F.lit("{d}"), F.left(F.regexp_replace(random(2), "[^0-9]", ""), F.lit(16)))
    text = F.replace(text, F.lit("{p}"), F.left(F.base64(F.unhex(random(3))), F.lit(7) + (F.col("id") % 11).cast("int")))
    text = F.replace(text, F.lit("{n}"), F.left(F.regexp_replace(random(4), "[^0-9]", ""), F.lit(1) + (F.col("id") % 4).cast("int")))
    for n in range(10):
        word = F.get(stock, F.pmod(F.xxhash64(F.lit(n), "id"), F.size(stock)).cast("int"))
        for mark, form in (("w", word), ("W", F.initcap(word)), ("U", F.upper(word))):
            text = F.regexp_replace(text, F.lit(rf"^(.*?)\{{{mark}\}}"), F.concat(F.lit("$1"), form))
    return rows.select("id", text.alias("text"), (kind < len(SECRET_LINES)).alias("secret"))


def train_forest(labelled: DataFrame) -> PipelineModel:
    """The forest, from rows with the features and a boolean ``secret``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(labelCol="label", numTrees=30, maxDepth=6, seed=1, minInstancesPerNode=2)
    rows = labelled.withColumn("label", F.col("secret").cast("double"))
    return PipelineModel([assembler, forest.fit(assembler.transform(rows))])


def scan_secrets(docs: DataFrame, labelled: DataFrame | None = None, threshold: float = 0.5) -> DataFrame:
    """Every candidate in ``docs`` (doc_id, text) with the probability that it is a secret.

    Candidates are long key-like strings, and strings of any length from 4 that are assigned to
    a name with a secret word in it, such as passwords.

    ``labelled`` has lines (text, secret) that people have reviewed; without it, the forest
    learns from lines written from templates. The dictionary comes from all documents. Returns
    doc_id, number (the candidate's place among those of its text), candidate, score and secret.
    Null and empty texts have no candidates; rows that repeat a doc_id are scanned each.
    """
    spark = docs.sparkSession
    dictionary = settled(corpus_words(docs), "dictionary")
    if labelled is None:
        common = dictionary.orderBy(F.desc("count"), "word").limit(300).collect()
        labelled = example_lines(spark, [r.word for r in common])
    lines = labelled.select("text", "secret").withColumn("id", F.xxhash64("text"))
    examples = with_features(settled(findings(lines, ["id", "secret"]), "examples"), dictionary, ["id", "secret"])
    model = train_forest(examples)
    found = settled(findings(docs, ["doc_id"]), "findings")
    scored = model.transform(with_features(found, dictionary, ["doc_id"])).withColumn("score", vector_to_array("probability")[1])
    return scored.select("doc_id", "number", "candidate", "score", (F.col("score") >= threshold).alias("secret"))


def redact(docs: DataFrame, mask: str = "[SECRET]", labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with every secret in its text replaced by ``mask``; all rows and columns stay.

    Long secrets are masked wherever they occur in the text. Short ones, which may be parts of
    other words, are masked where they were found. The secrets of one document are gathered in
    a list no longer than its text.
    """
    secrets = scan_secrets(docs.select("doc_id", "text"), labelled).where("secret").groupBy("doc_id").agg(F.collect_set("candidate").alias("s"))
    secrets = settled(secrets, "secrets").select(F.col("doc_id").alias("secret_of"), F.array_sort("s").alias("secrets_found"))
    whole = docs["text"].cast("string")
    shown = lambda c: F.coalesce(F.when(F.array_contains(secrets["secrets_found"], c), F.lit(mask)).otherwise(c), F.lit(""))
    parts = F.zip_with(F.split(whole, CANDIDATE), F.regexp_extract_all(whole, F.lit(CANDIDATE), F.lit(0)), lambda a, c: F.concat(a, shown(c)))
    long = F.filter(secrets["secrets_found"], lambda s: F.length(s) >= LONG_SIZE)
    text: Column = F.aggregate(long, F.array_join(parts, ""), lambda t, s: F.replace(t, s, F.lit(mask)))
    masked = F.when(secrets["secrets_found"].isNull(), docs["text"]).otherwise(text)
    joined = docs.join(secrets, docs["doc_id"].eqNullSafe(secrets["secret_of"]), "left")
    sizes = {"n_chars": F.length(masked)} if "n_chars" in docs.columns else {}
    changed = {"text": masked} | {k: F.when(secrets["secrets_found"].isNull(), docs[k]).otherwise(v.cast(docs.schema[k].dataType)) for k, v in sizes.items()}
    return joined.select([changed.get(c, docs[c]).alias(c) for c in docs.columns])
