"""Find credentials in documents: fixed patterns, and character models of random strings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from retailflow.llm.working import table, unused_name

# Kind, pattern, the group that is measured, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
)
# The same matches reach the least length as soon as this is found, which is quicker to rule out.
_WORTH_A_LOOK = {"assign": r"(?i)(?:passw|secret|token|api_?key)", "access": r"AKIA[A-Z0-9]{16}", "hex": r"[0-9a-f]{24}"}

MODEL_KIND = "random"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}"
# The strings are so much likelier (natural logarithm, a character pair) to be random than to be words.
MIN_EVIDENCE = 0.3
SAMPLE_DOCUMENTS = 2000
SAMPLE_STRINGS = 20000


def find_secrets(documents: DataFrame, evidence: str) -> DataFrame:
    """The documents with `secrets`, an array of (start, rank, end, kind) in order of start, then rank.

    Positions count code points, and `end` is exclusive.  Kinds are assign, access and
    hex from the patterns (ranks 0 to 2) and random from the character models
    (rank 3), which only add spans that touch no other.  A null or empty text has no secrets.
    Repeated rows are scanned each; an existing column named secrets is replaced.
    `evidence` comes from train_character_models.
    """
    text = F.coalesce("text", F.lit(""))
    fixed = F.concat(*(_matches(text, rank, *row) for rank, row in enumerate(PATTERNS)))
    name = unused_name(documents, "fixed")
    scanned = documents.withColumn(name, fixed)
    found = F.when(text.rlike(_CANDIDATE), F.filter(
        _spans(text, _CANDIDATE, 0, len(PATTERNS), MODEL_KIND),
        lambda s: (_evidence(s["value"], evidence) >= MIN_EVIDENCE) & s["value"].rlike("[A-Za-z]"))).otherwise(_none())
    added = F.filter(found, lambda s: ~F.exists(name, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    secrets = F.transform(F.array_sort(F.concat(name, added)), lambda s: s.dropFields("value"))
    return scanned.withColumn("secrets", secrets).drop(name)


def _none() -> Column:
    return F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")


def _matches(text: Column, rank: int, kind: str, pattern: str, group: int, least: int) -> Column:
    spans = F.filter(_spans(text, pattern, group, rank, kind), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(_WORTH_A_LOOK[kind]), spans).otherwise(_none())


def _spans(text: Column, pattern: str, group: int, rank: int, kind: str) -> Column:
    """Every match in order.  Its place follows from the lengths of what stands between the matches."""
    between = F.transform(F.split(text, pattern, -1), F.length)
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(between.alias("gap"), F.transform(whole, F.length).alias("size"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), _none().alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    # What follows the last match has no match of its own and is left out.
    return F.aggregate(F.slice(parts, F.lit(1), F.size(whole)), start, step, lambda s: s["spans"])


def _evidence(value: Column, evidence: str) -> Column:
    """Mean log-likelihood ratio of the string's character pairs."""
    weights = F.split(F.lit(evidence), ",").cast("array<double>")
    first = lambda i: F.instr(F.lit(ALPHABET), F.substring(value, i, 1)) - 1
    total = F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
                        lambda total, i: total + F.get(weights, first(i) * len(ALPHABET) + first(i + 1)))
    return total / (F.length(value) - 1)


def train_character_models(samples: DataFrame) -> str:
    """Train both Markov models on `samples` (value string, is_random boolean).

    Each model is the chance of a character after another, with one added to
    every count.  The result lists log(random / ordinary) for each pair of
    characters of ALPHABET, comma-joined.  Values shorter than two characters,
    nulls and characters outside the alphabet do not count.
    """
    pairs = samples.where("length(value) > 1").select("is_random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring("value", i, 2))).alias("pair"))
    counts = {(r["is_random"], r["pair"]): r["n"]
              for r in pairs.where(F.col("pair").rlike("^[A-Za-z0-9+/_=-]{2}$")).groupBy("is_random", "pair")
              .agg(F.count("*").alias("n")).collect()}
    weights = []
    for a in ALPHABET:
        rows = {kind: [counts.get((kind, a + b), 0) + 1 for b in ALPHABET] for kind in (True, False)}
        weights += [math.log(x / sum(rows[True])) - math.log(y / sum(rows[False]))
                    for x, y in zip(rows[True], rows[False])]
    return ",".join(f"{w:.4f}" for w in weights)


def labelled_strings(documents: DataFrame) -> DataFrame:
    """Training samples: random strings made from checksums, and the ordinary words of some documents.

    Words come from at most 2,000 documents, those with the smallest hashes of
    doc_id.  What the fixed patterns take for a secret is cut out first.
    """
    spark = documents.sparkSession
    digest = F.unhex(F.sha2(F.col("id").cast("string"), 256))
    random = spark.range(SAMPLE_STRINGS).select(
        F.when(F.col("id") % 3 == 0, F.lower(F.hex(digest))).when(F.col("id") % 3 == 1, F.hex(digest))
        .otherwise(F.base64(digest)).alias("value"),
        F.lit(True).alias("is_random"))
    # Only ids are sorted; the texts of the chosen ones are fetched after that.
    chosen = documents.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    plain = F.col("text")
    for _, pattern, _, _ in PATTERNS[:2]:
        plain = F.regexp_replace(plain, pattern, " ")
    plain = F.regexp_replace(plain, r"[0-9a-f]{24,}", " ")
    words = texts.select(F.explode(F.regexp_extract_all(plain, F.lit(r"[A-Za-z0-9+/_=-]{4,}"), F.lit(0))).alias("value"),
                         F.lit(False).alias("is_random"))
    return random.union(words)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every secret in the `documents` table, counted and listed by document."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    scanned = find_secrets(documents, train_character_models(labelled_strings(documents)))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))
    counts = [F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
              for kind, *_ in PATTERNS]
    return scanned.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
