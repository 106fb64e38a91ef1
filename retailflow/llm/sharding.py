"""Split documents into shards of equal size by a histogram sort."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from retailflow.llm.working import stored, table, unused_name

SHARDS = 24
TOLERANCE = 0.0005
RANGE_BYTES = 256 << 20
_KEY_DIGITS = 32
_PROBES = 32


def shard_by_size(documents: DataFrame, shards: int = SHARDS, tolerance: float = TOLERANCE,
                  range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The documents with size, shard and slot: near-equal bytes per shard, slots gapless from 0.

    A document's size is its text's UTF-8 bytes plus 8 (null text: 8).  Documents
    are ordered by a hash of their text, then doc_id, so equal texts lie side by
    side while a large group of them can still be cut between shards.  Splitters are
    found by counting the exact bytes below candidate keys and probing ever
    closer, until each is within `tolerance` of a shard's size of its target or no
    document lies between two probes.  Then the documents move once.  Rows equal
    in text and doc_id stay together.  A null doc_id sorts as 0.  Existing columns named
    size, shard or slot are replaced; all others are kept.

    A shard beyond `range_bytes` is sorted in several ranges, so that no task
    sorts a whole shard; the counts below the splitters also give each range's first slot.
    """
    key, part = unused_name(documents, "key"), unused_name(documents, "range")
    keyed = documents.withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + 8).withColumn(
        key, F.concat(_digits(F.xxhash64("text")), _digits(F.coalesce("doc_id", F.lit(0)).cast("bigint"))))
    keys = stored(keyed.select(F.col(key).alias("key"), "size"), "shard_keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (shards * range_bytes)))
    cuts = splitters(keys, total, shards * per_shard, tolerance / per_shard)

    bounds = np.array([c.key for c in cuts], f"S{_KEY_DIGITS}")
    firsts = [0, *(c.rows for c in cuts)]
    offsets = [n - firsts[i - i % per_shard] for i, n in enumerate(firsts)]

    @F.pandas_udf("int")
    def range_of(keys):
        import pandas as pd

        return pd.Series(np.searchsorted(bounds, keys.to_numpy().astype(bounds.dtype), side="right").astype("int32"))

    place = Window.partitionBy(part).orderBy(key)
    return (keyed.withColumn(part, range_of(key))
            .withColumn("slot", F.row_number().over(place) - 1 + F.get(F.lit(offsets), F.col(part)))
            .withColumn("shard", F.floor(F.col(part) / per_shard).cast("int")).drop(key, part))


def _digits(number):
    return F.lpad(F.hex(number), 16, "0")


class Cut(NamedTuple):
    """A candidate key, and the exact bytes and rows of the documents below it."""

    key: bytes
    size: int
    rows: int


def splitters(keys: DataFrame, total: int, ranges: int, tolerance: float) -> list[Cut]:
    """The keys that divide `keys` (key, size) into `ranges` ranges of near-equal size."""
    if not total:
        return [Cut(b"0" * _KEY_DIGITS, 0, 0)] * (ranges - 1)
    rows = keys.count()
    targets = [total * i // ranges for i in range(1, ranges)]
    lows = [Cut(b"0" * _KEY_DIGITS, 0, 0)] * len(targets)
    highs = [Cut(b"G", total, rows)] * len(targets)
    slack = tolerance * total / ranges

    def nearest(i: int) -> Cut:
        return min(lows[i], highs[i], key=lambda c: abs(c.size - targets[i]))

    def unsettled(i: int) -> bool:
        return (abs(nearest(i).size - targets[i]) > slack and highs[i].rows - lows[i].rows > 1
                and _number(highs[i].key) - _number(lows[i].key) > 1)

    while todo := [i for i in range(len(targets)) if unsettled(i)]:
        probes = sorted({k for i in todo for k in _between(lows[i].key, highs[i].key)})
        counted = _below(keys, probes)
        at = np.array([c.size for c in counted])
        for i in todo:
            j = int(np.searchsorted(at, targets[i], side="right"))
            if j and counted[j - 1].key > lows[i].key:
                lows[i] = counted[j - 1]
            if j < len(counted) and counted[j].key < highs[i].key:
                highs[i] = counted[j]
    return [nearest(i) for i in range(len(targets))]


def _number(key: bytes) -> int:
    return 16 ** _KEY_DIGITS if key == b"G" else int(key, 16)


def _between(low: bytes, high: bytes) -> list[bytes]:
    """Evenly spaced keys strictly between two keys."""
    a, b = _number(low), _number(high)
    found = {a + (b - a) * i // (_PROBES + 1) for i in range(1, _PROBES + 1)} - {a, b}
    return [b"%032X" % x for x in found]


def _below(keys: DataFrame, probes: list[bytes]) -> list[Cut]:
    """Count the bytes and rows below each probe: a histogram per partition, summed."""
    edges = np.array(probes, f"S{_KEY_DIGITS}")

    def histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(edges, np.array(batch.column("key").to_pylist(), edges.dtype), side="right")
            np.add.at(sizes, at, batch.column("size").to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.record_batch([pa.array(used), pa.array(sizes[used]), pa.array(rows[used])],
                              names=["slice", "size", "rows"])

    found = (keys.mapInArrow(histogram, "slice bigint, size bigint, rows bigint")
             .groupBy("slice").agg(F.sum("size").alias("size"), F.sum("rows").alias("rows")).collect())
    sizes, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
    for r in found:
        sizes[r["slice"]], rows[r["slice"]] = r["size"], r["rows"]
    return [Cut(k, int(s), int(n)) for k, s, n in zip(probes, np.cumsum(sizes), np.cumsum(rows))]


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document in the `documents` table, with a checksum of its text."""
    placed = shard_by_size(table(spark, folder, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                         F.lit("bytes").alias("law"), "shard", F.col("slot").cast("bigint").alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"))
