"""Find benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from retailflow.llm.working import stored, table
from retailflow.operators.joins import broadcast_if_small

SHINGLE_WORDS = 5
CONTAINMENT_PERCENT = 75
# Items up to so many shingles keep so many minima, and this many must be found in a document.
# An item that is 75% contained falls short of them with a probability below 0.0001.
# An item that keeps all its shingles needs 75% of them, and is never missed.
SIZE_CLASSES = ((48, 16, 5), (None, 24, 9))


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per benchmark item found in a document: doc_id, item_id, n_shingles, n_found.

    An item is found when 75% or more of its distinct five-word shingles stand in the
    document, whatever the document's length.  Words are lower-cased runs of letters
    and digits.  Items with fewer than five words are too short to tell and are
    never found; null texts have no words.  Rows without an id take no part.  Rows that
    repeat an id count as one text with all their shingles.

    Items are partitioned by size, and each keeps the smallest hashes of its
    shingles (a MinHash sketch).  Documents that hold enough of a sketch are
    candidates, and their whole shingle sets confirm them.
    """
    items = stored(_shingled(benchmark.withColumnRenamed("item_id", "id")).distinct()
                   .withColumnRenamed("id", "item_id"), "item_shingles")
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_shingles"),
                                         F.sort_array(F.collect_list("shingle")).alias("sorted"))
    all_kept = F.col("n_shingles") <= _by_size(1)
    needed = F.when(all_kept, F.ceil(F.col("n_shingles") * CONTAINMENT_PERCENT / 100).cast("int")).otherwise(_by_size(2))
    sketches = stored(sizes.select("item_id", "n_shingles", needed.alias("needed"),
                                   F.explode(F.slice("sorted", F.lit(1), _by_size(1))).alias("shingle")), "sketches")
    docs = documents.select(F.col("doc_id").alias("id"), "text")
    hits = (_shingled(docs).join(broadcast_if_small(sketches), "shingle")
            .groupBy("id", "item_id", "needed").agg(F.count_distinct("shingle").alias("hits"))
            .where(F.col("hits") >= F.col("needed")).select("id", "item_id"))
    candidates = stored(hits, "candidates")
    wanted = stored(candidates.select("id").distinct(), "candidate_ids")
    found = (_shingled(docs.join(broadcast_if_small(wanted), "id", "left_semi")).distinct()
             .join(broadcast_if_small(items), "shingle").join(candidates, ["id", "item_id"], "left_semi")
             .groupBy("id", "item_id").agg(F.count("*").alias("n_found")))
    return (found.join(sizes.select("item_id", "n_shingles"), "item_id")
            .where(100 * F.col("n_found") >= CONTAINMENT_PERCENT * F.col("n_shingles"))
            .select(F.col("id").alias("doc_id"), "item_id", "n_shingles", "n_found"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item; rows without doc_id stay."""
    found = stored(contaminated(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(broadcast_if_small(found), "doc_id", "left_anti").select(documents.columns)


def _by_size(value: int) -> Column:
    chosen = F.lit(SIZE_CLASSES[-1][value])
    for row in reversed(SIZE_CLASSES[:-1]):
        chosen = F.when(F.col("n_shingles") <= row[0], F.lit(row[value])).otherwise(chosen)
    return chosen.cast("int")


def _shingled(texts: DataFrame) -> DataFrame:
    """One row per shingle of each text: id, shingle (its hash)."""
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"[^\p{L}\p{N}]+", " ")), " ")
    split = texts.where("id is not null").select("id", words.alias("words"))
    # Null, and so without shingles, for short texts; a filter on the words would split every text twice.
    starts = F.when(F.size("words") >= SHINGLE_WORDS, F.sequence(F.lit(1), F.size("words") - SHINGLE_WORDS + 1))
    return split.select("id", F.explode(F.transform(
        starts, lambda i: F.xxhash64(F.slice("words", i, SHINGLE_WORDS)))).alias("shingle"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every item of the `benchmark` table found in the `documents` table."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
