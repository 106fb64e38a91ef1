"""Near-duplicate documents by b-bit MinHash.

Each document's shingle set gives 128 minima.  Groups of four minima form 32
band keys; two sets with similarity 0.75 share none of them with a probability
below 0.00001.  Only the two low bits of each minimum are kept as the sketch
(256 bits).  Sketches estimate the similarity of documents that share a band,
and the shingle sets themselves confirm every link.

In large groups of near copies many pairs lie just below the wanted similarity.
A parity sketch of 1,024 bits, each telling whether an odd number of shingles
fell on it, rules most of them out: two sets differ in at least as many shingles as their parities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from retailflow.llm.components import linked_in_buckets
from retailflow.llm.words import WordHashes, mixed, shingle_set
from retailflow.llm.working import stored, table
from retailflow.operators.joins import broadcast_if_small

SIMILARITY_PERCENT = 75
MINIMA, BAND_ROWS, SKETCH_WORDS = 128, 4, 4
PARITY_WORDS = 16
# Five standard errors below the wanted similarity: a true link is not lost to the estimate.
LEAST_ESTIMATE = SIMILARITY_PERCENT / 100 - 0.23

_FEATURES = ("doc_id bigint, n_shingles bigint, set_id binary, bands array<bigint>, "
             "s0 bigint, s1 bigint, s2 bigint, s3 bigint, parity array<bigint>")


def near_duplicates(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when their sets of five-word shingles have a similarity
    of 0.75 or more.  component_id is the smallest doc_id reachable over links,
    and kept marks the document that has it.  Null texts and texts without words
    have no shingles and no links.  A row without doc_id is returned with
    null component_id and kept true.  Rows that repeat a doc_id count as
    one document.  Other columns are ignored.

    Documents with equal sets are represented by one of them, so exact copies
    cost nothing after the first grouping.
    """
    features = stored(documents.select("doc_id", "text").mapInArrow(_features, _FEATURES), "features")
    linkable = features.where("n_shingles > 0 and doc_id is not null")
    classes = stored(linkable.groupBy("set_id").agg(F.min("doc_id").alias("node")), "classes")
    sketches = stored(
        linkable.join(classes.withColumnRenamed("node", "doc_id"), ["set_id", "doc_id"], "left_semi")
        .withColumnRenamed("doc_id", "node").dropDuplicates(["node", "set_id"]), "sketches")
    members = sketches.select(F.explode("bands").alias("bucket"), "node", "s0", "s1", "s2", "s3")
    several = members.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    shared = stored(members.join(several.select("bucket"), "bucket", "left_semi"), "buckets")
    texts = _candidate_texts(documents, shared)
    # A doc_id with several texts has no single set, so nothing is ruled out for it.
    size = F.when(F.count("*") == 1, F.first("n_shingles")).otherwise(F.lit(1 << 50))
    parities = sketches.groupBy("node").agg(size.alias("size"), F.first("parity").alias("parity")).select(
        "node", "size", *(F.col("parity")[i].alias(f"p{i}") for i in range(PARITY_WORDS)))
    labels = linked_in_buckets(shared, _estimate, LEAST_ESTIMATE, lambda pairs: _confirmed(pairs, texts), parities, _may_link)
    return _labelled(features, classes, labels)


def _estimate(left: str, right: str) -> Column:
    """Similarity estimated from two sketches, corrected for low bits that agree by chance."""
    low = F.lit(0x5555555555555555)
    differing = sum(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(low)) for x in (
        F.col(f"{left}s{i}").bitwiseXOR(F.col(f"{right}s{i}")) for i in range(SKETCH_WORDS)))
    return ((1 - differing / F.lit(MINIMA)) - 0.25) / 0.75


def _may_link(left: str, right: str) -> Column:
    """False only for sets that differ in more shingles than similar sets of their sizes can."""
    differing = sum(F.bit_count(F.col(f"{left}p{i}").bitwiseXOR(F.col(f"{right}p{i}"))) for i in range(PARITY_WORDS))
    return (100 + SIMILARITY_PERCENT) * differing <= (100 - SIMILARITY_PERCENT) * (F.col(f"{left}size") + F.col(f"{right}size"))


def _candidate_texts(documents: DataFrame, shared: DataFrame) -> DataFrame:
    nodes = stored(shared.select(F.col("node").alias("doc_id")).distinct(), "candidates")
    return stored(documents.select("doc_id", "text").join(broadcast_if_small(nodes), "doc_id", "left_semi"), "texts")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    two = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return (pairs.join(one, "a").join(two, "b").select("a", "b", "text_a", "text_b")
            .mapInArrow(_similar, "a bigint, b bigint"))


def _labelled(features: DataFrame, classes: DataFrame, labels: DataFrame) -> DataFrame:
    places = classes.join(labels, "node", "left").select("set_id", F.coalesce("component", "node").alias("component"))
    return (features.select("doc_id", "n_shingles", "set_id").join(places, "set_id", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        sizes, ids, bands, sketches, parities = [], [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py(), hashes)
            sizes.append(len(shingles))
            ids.append(xxhash.xxh3_128_digest(shingles.tobytes()))
            parities.append(_parity(shingles))
            if len(shingles):
                minima = _minima(shingles)
                bands.append(_band_keys(minima))
                sketches.append(_sketch(minima))
            else:
                bands.append(np.empty(0, np.int64))
                sketches.append(np.zeros(SKETCH_WORDS, np.int64))
        words = np.array(sketches, np.int64).reshape(-1, SKETCH_WORDS)
        yield pa.record_batch(
            [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), *(pa.array(words[:, i]) for i in range(SKETCH_WORDS)),
             pa.array(parities, pa.list_(pa.int64()))],
            names=["doc_id", "n_shingles", "set_id", "bands", "s0", "s1", "s2", "s3", "parity"])


def _minima(shingles: np.ndarray, block: int = 4096) -> np.ndarray:
    """For each of the hash functions first + j * second, its least value over the set."""
    second = mixed(shingles + np.uint64(1)) | np.uint64(1)
    turns = np.arange(MINIMA, dtype=np.uint64)[:, None]
    least = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), block):
        values = turns * second[None, start:start + block]
        values += shingles[None, start:start + block]
        np.minimum(least, values.min(axis=1), out=least)
    return mixed(least)


def _band_keys(minima: np.ndarray) -> np.ndarray:
    rows = minima.reshape(-1, BAND_ROWS)
    keys = np.arange(len(rows), dtype=np.uint64)
    for i in range(BAND_ROWS):
        keys = mixed(keys * np.uint64(31) + rows[:, i])
    return keys.view(np.int64)


def _sketch(minima: np.ndarray) -> np.ndarray:
    """Two low bits of each minimum, 32 of them in each 64-bit word."""
    low = (minima & np.uint64(3)).reshape(SKETCH_WORDS, 32)
    return (low << (np.arange(32, dtype=np.uint64) * np.uint64(2))).sum(axis=1, dtype=np.uint64).view(np.int64)


def _parity(shingles: np.ndarray) -> np.ndarray:
    bits = 64 * PARITY_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes = WordHashes()
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("text_a"), batch.column("text_b")):
            one, two = shingle_set(a.as_py(), hashes), shingle_set(b.as_py(), hashes)
            common = len(np.intersect1d(one, two, assume_unique=True))
            keep.append(common > 0 and 100 * common >= SIMILARITY_PERCENT * (len(one) + len(two) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document in the `documents` table."""
    return near_duplicates(table(spark, folder, "documents"))


def keep_one_of_each_group(documents: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest doc_id stays.

    Of rows that repeat a doc_id one stays.  Rows without doc_id all stay.
    """
    copies = stored(near_duplicates(documents).where("not kept").select("doc_id").distinct(), "copies")
    repeated = stored(documents.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id"), "repeated_ids")
    left = documents.join(broadcast_if_small(copies), "doc_id", "left_anti")
    again = broadcast_if_small(repeated)
    once = left.join(again, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return left.join(again, "doc_id", "left_anti").union(once).select(documents.columns)
