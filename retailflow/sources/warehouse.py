"""Parquet warehouse: raw tables, load ledger, keyed tables and KPI tables.

Layout under one root folder (local, HDFS or object store):

  raw/<language>/store_id=<id>/_batch_id=<b>/   one raw table per store, one
                                                partition per load batch
  ledger/                                       identities of loaded files
  unified/_month=<yyyy-MM>/                     keyed tables, partitioned by
  fact/_month=<yyyy-MM>/                        sale month (NULL month too)
  kpi/<name>/                                   fully replaced on each run
  state/<name>/                                 fingerprints of inputs used
  rejected_files/run=<time>/                    files not loaded, with the reason
  added/<table>/_month=<yyyy-MM>/_batch=<b>/    small batches beside a keyed table
  _staging/<table>/<run>/                       merged rows before publishing

Loading each file once: a batch's raw rows are written to their own
partition (overwritten, never appended twice) and its ledger entries are
written last.  Readers see only batches present in the ledger, so a run that
stopped between the two writes leaves nothing visible, and its retry
rewrites the same partition.

Upserts rewrite only the sale months the source touches.  The key includes
the sale date, so a row never changes month.  Merged rows go to a staging
folder first and are then published with dynamic partition overwrite, since
Spark cannot overwrite files it is reading.  This is single-writer and not
atomic across months; staging is kept until its rows are published, so a failed
publish can be retried.
Rows that can be computed again from other stored tables are not staged.

A stream's many small batches would rewrite each month again and again.  They are
added beside the table instead, and reading it takes the newest row of each key.
Before anything else rewrites the table, they are moved into it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.errors import AnalysisException

from retailflow.functions import month_bucket
from retailflow.model import FACT_SCHEMA, FEED_COLUMNS, LEDGER_SCHEMA, SALE_KEY, UNIFIED_SCHEMA
from retailflow.operators.kpis import KPI_TABLES
from retailflow.operators.joins import broadcast_if_small, is_small
from retailflow.operators.upsert import (
    change_feed, collapse, differing_months, in_months, merge, newest_rows, replaced_rows, split_null_keys, without_identities,
)

MONTH = "_month"
_BATCH, _ADDED = "_batch", "_added"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
_NAMED_BATCHES = 1000
_PACKED = {"compression": "zstd"}


def _with_field(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


class Warehouse:
    """All stored tables of one environment under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._raw_ready: set[str] = set()
        self._staged: list[str] = []
        self._new_roots: set[str] = set()

    # ---- paths and generic reads --------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _read(self, path: str, schema: T.StructType | str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
                return None
            raise

    def _read_or_empty(self, path: str, schema: T.StructType) -> DataFrame:
        df = self._read(path, schema)
        return df if df is not None else self.spark.createDataFrame([], schema)

    def _staging(self, name: str) -> str:
        """A new name for staged rows, which `_clear_staging` deletes."""
        self._staged.append(f"_staging/{name}/{uuid.uuid4().hex}")
        return self._staged[-1]

    def _clear_staging(self) -> None:
        """Delete what this object has staged, once it is published."""
        while self._staged:
            self._delete(self.path(self._staged.pop()))

    def _delete(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)

    # ---- raw tables and ledger --------------------------------------------------
    def raw_schema(self, language: str) -> T.StructType:
        fields = [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[language]]
        return T.StructType(fields + [
            T.StructField("_ingested_at", T.TimestampType()),
            T.StructField("_source_file", T.StringType()),
            T.StructField("store_id", T.StringType()),
            T.StructField("_batch_id", T.LongType()),
        ])

    def ensure_raw(self, language: str) -> None:
        """Create the raw root of a feed language if missing (empty, real schema).

        Looking for it lists every batch stored so far, so a stream does that once and not for each batch.
        """
        if language in self._raw_ready:
            return
        if self._read(self.path("raw", language), self.raw_schema(language)) is None:
            (self.spark.createDataFrame([], self.raw_schema(language)).write
             .partitionBy("store_id", "_batch_id").mode("append").parquet(self.path("raw", language)))
        self._raw_ready.add(language)

    def create_raw(self, language: str, store_id: str, batch_id: int = 0) -> None:
        """Store an empty batch that holds the raw columns of one store's feed."""
        rows = self.spark.createDataFrame([], self.raw_schema(language)).drop("store_id", "_batch_id")
        rows.write.mode("overwrite").parquet(self.path("raw", language, f"store_id={store_id}", f"_batch_id={batch_id}"))

    def write_raw(self, language: str, rows: DataFrame) -> None:
        """Write raw rows (with store_id and _batch_id) into their batch partitions.

        Dynamic overwrite replaces exactly the batch partitions present, so a
        retried batch is rewritten, never duplicated.
        """
        (rows.select(*self.raw_schema(language).fieldNames()).write.options(**_PACKED)
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("store_id", "_batch_id").parquet(self.path("raw", language)))

    def rewrite_raw(self, language: str, rows: DataFrame, batches: DataFrame) -> None:
        """Replace the raw rows of whole `batches` (store_id, _batch_id) of a feed language."""
        staged = self.overwrite(self._staging(f"raw_{language}"), rows)
        self.write_raw(language, staged)
        raw = self._read_or_empty(self.path("raw", language), self.raw_schema(language))
        batch = ["store_id", "_batch_id"]
        emptied = (raw.join(broadcast_if_small(batches), batch, "left_semi").select(*batch).distinct()
                   .join(staged.select(*batch).distinct(), batch, "left_anti"))
        for row in emptied.collect():  # at most one entry per store and batch
            self.create_raw(language, row["store_id"], row["_batch_id"])
        self._clear_staging()

    def ledger(self) -> DataFrame:
        schema = _with_field(LEDGER_SCHEMA, T.StructField("path", T.StringType()))
        return self._read_or_empty(self.path("ledger"), schema)

    def append_ledger(self, entries: DataFrame) -> None:
        """Record loaded files.  Each batch's entries replace that batch's
        partition, so recording a retried batch again adds nothing."""
        cols = LEDGER_SCHEMA.fieldNames() + ["path"]
        (entries.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path("ledger")))

    def raw(self, language: str, batches: DataFrame | None = None) -> DataFrame:
        """Committed raw rows: only batches recorded in the ledger are visible."""
        rows = self._read_or_empty(self.path("raw", language), self.raw_schema(language))
        committed = (self.ledger().select("store_id", F.col("batch_id").alias("_batch_id")).distinct()
                     if batches is None else batches)
        few = committed.select("_batch_id").distinct().limit(_NAMED_BATCHES + 1).collect()
        if len(few) <= _NAMED_BATCHES:
            # A literal filter keeps the partitions of other batches from being listed and read.
            rows = rows.where(F.col("_batch_id").isin(*(r["_batch_id"] for r in few)))
        return rows.join(broadcast_if_small(committed), ["store_id", "_batch_id"], "left_semi")

    # ---- keyed tables ---------------------------------------------------------------
    rejected_schema = ("store_id string, file_name string, size_bytes bigint, modified_at timestamp_ntz, path string, "
                       "header string, reason string, _ingested_at timestamp, run string")

    @staticmethod
    def _keyed_schema(schema: T.StructType) -> T.StructType:
        return _with_field(schema, T.StructField(MONTH, T.StringType()))

    def keyed(self, name: str, schema: T.StructType) -> DataFrame | None:
        """A keyed table without its month partition column, or None if absent."""
        df = self._read(self.path(name), self._keyed_schema(schema))
        return None if df is None else df.drop(MONTH)

    def unified(self) -> DataFrame | None:
        stored, added = self.keyed("unified", UNIFIED_SCHEMA), self._added_rows("unified", UNIFIED_SCHEMA)
        if added is None or stored is not None and not added.inputFiles():
            return stored
        return newest_rows(self._with_stored("unified", UNIFIED_SCHEMA, added).drop(MONTH, _BATCH), _ADDED)

    def fact(self) -> DataFrame | None:
        return self.keyed("fact", FACT_SCHEMA)

    def upsert(self, name: str, source: DataFrame, schema: T.StructType, rank: list[str],
               keys: list[str] = SALE_KEY, on_duplicate: str = "keep_first",
               changes: tuple[str, int] | None = None, keep_newest: bool = False,
               collapsed: bool = False) -> DataFrame:
        """Merge `source` into keyed table `name`, rewriting only the touched months.

        The source is collapsed, unless it is `collapsed` already, and stored once; a new table is written directly.
        Only the months that the source touches are read, merged, staged and replaced.
        """
        self._settle(name, schema)
        columns = schema.fieldNames()
        source = source.select(*columns)
        if not collapsed:
            source = collapse(source, keys, rank, on_duplicate)
        if self.keyed(name, schema) is None:
            source.withColumn(MONTH, month_bucket("sale_date")).write.options(**_PACKED).partitionBy(MONTH).parquet(self.path(name))
            if changes is not None:
                self._record_changes(self.spark.createDataFrame([], schema), self.keyed(name, schema), changes)
            return self.keyed(name, schema)
        source = self.overwrite(self._staging(f"{name}_source"), source)
        months = self._months(source)
        target = self._stored_months(name, schema, months)
        if not keep_newest and changes is None:
            target = self._without_replaced(target, source, keys)
        merged = self._stage(name, schema, merge(target, source, keys, rank, keep_newest=keep_newest, collapsed=True))
        if changes is not None:
            # Before publishing, the touched target months are still intact:
            # record what the publish will change, once per commit version.
            self._record_changes(target, merged.drop(MONTH), changes)
        return self._publish(name, schema, merged, months)

    def add(self, name: str, source: DataFrame, schema: T.StructType, batch: int,
            changes: tuple[str, int] | None = None) -> list[str | None]:
        """Upsert a small batch into keyed table `name` without rewriting its months; returns the months it touches.

        Newer rows win, by _ingested_at and _source_file.  A `batch` that is added again replaces itself.
        """
        rows = (source.select(*schema.fieldNames()).withColumn(MONTH, month_bucket("sale_date"))
                .withColumn(_ADDED, F.lit(time.time_ns())).withColumn(_BATCH, F.lit(batch).cast("long")))
        (rows.hint("rebalance", MONTH).write.options(**_PACKED).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(MONTH, _BATCH).parquet(self.path("added", name)))
        touched = self._months_of(name, batch)
        if changes is not None and touched:
            rows = self._in_months(name, schema, touched)
            new = rows.where(F.col(_BATCH) == batch).drop(_BATCH)
            earlier = rows.where(~F.col(_BATCH).eqNullSafe(F.lit(batch))).drop(_BATCH)
            old = self.overwrite(self._staging(f"{name}_replaced"), replaced_rows(earlier, new))
            self._record_changes(newest_rows(old, _ADDED), newest_rows(old.unionByName(new), _ADDED), changes)
            self._clear_staging()
        return touched

    def unified_months(self, months: list[str | None]) -> DataFrame:
        """The unified table's rows in `months`, to all of which `add` has brought rows; other months are not read.

        Most sales were sent once.  Only those that may have several rows, found by a hash of the key, are ranked.
        """
        keyed, others = split_null_keys(self._in_months("unified", UNIFIED_SCHEMA, months).drop(_BATCH))
        keyed = keyed.withColumn("_key", F.xxhash64(*SALE_KEY))
        repeated = broadcast_if_small(self.snapshot("repeated_sales", keyed.groupBy("_key").count().where("count > 1").select("_key")))
        several = keyed.join(repeated, "_key", "left_semi").drop("_key")
        once = keyed.join(repeated, "_key", "left_anti").drop("_key", _ADDED)
        return newest_rows(several.unionByName(others), _ADDED).unionByName(once)

    def _months_of(self, name: str, batch: int) -> list[str | None]:
        """The months that hold rows of an added batch, from their folders' names; other batches are not listed."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(self.path("added", name, f"{MONTH}=*", f"{_BATCH}={batch}"))
        found = pattern.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern) or []
        months = [folder.getPath().getParent().getName().split("=", 1)[1] for folder in found]
        return [None if month == _NO_MONTH else month for month in months]

    def _added_schema(self, schema: T.StructType) -> T.StructType:
        return _with_field(schema, T.StructField(_ADDED, T.LongType()), T.StructField(MONTH, T.StringType()),
                           T.StructField(_BATCH, T.LongType()))

    def _added_rows(self, name: str, schema: T.StructType) -> DataFrame | None:
        """The rows that `add` has put beside keyed table `name`, or None if it never did."""
        return self._read(self.path("added", name), self._added_schema(schema))

    def _with_stored(self, name: str, schema: T.StructType, added: DataFrame) -> DataFrame:
        """Added rows and those of the table itself, which count as older."""
        stored = self._read(self.path(name), self._keyed_schema(schema))
        return added if stored is None else added.unionByName(
            stored.withColumn(_ADDED, F.lit(0).cast("long")).withColumn(_BATCH, F.lit(None).cast("long")))

    def _in_months(self, name: str, schema: T.StructType, months: list[str | None]) -> DataFrame:
        base = self.path("added", name)
        added = (self.spark.read.schema(self._added_schema(schema)).option("basePath", base)
                 .parquet(*(f"{base}/{MONTH}={m or _NO_MONTH}" for m in months)))
        wanted = F.coalesce(MONTH, F.lit("")).isin(*(m or "" for m in months))
        return self._with_stored(name, schema, added).where(wanted).drop(MONTH)

    def _settle(self, name: str, schema: T.StructType) -> None:
        """Move the rows that `add` has put beside keyed table `name` into it, before it is rewritten."""
        added = self._added_rows(name, schema)
        months = [r[0] for r in added.select(MONTH).distinct().collect()] if added is not None else []
        if not months:
            return
        rows = self._stage(name, schema, newest_rows(self._in_months(name, schema, months).drop(_BATCH), _ADDED))
        if self.keyed(name, schema) is None:
            rows.write.options(**_PACKED).partitionBy(MONTH).parquet(self.path(name))
            self._clear_staging()
        else:
            self._publish(name, schema, rows, months)
        (self.spark.createDataFrame([], self._added_schema(schema)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(MONTH, _BATCH).parquet(self.path("added", name)))

    def restate(self, name: str, source: DataFrame, schema: T.StructType, keys: list[str] = SALE_KEY) -> DataFrame:
        """Upsert a `source` that other stored tables give again at any time, with one row per key.

        Its rows are written once, straight into their months.  Only the rows of these
        months that they do not replace are staged.  Months in which both sides have the same
        keys keep none, so a table restated as a whole is neither joined nor staged.
        """
        source = source.select(*schema.fieldNames())
        if self.keyed(name, schema) is None:
            return self.upsert(name, source, schema, [], keys, collapsed=True)
        months = self._months(source)
        rows, others = split_null_keys(self._stored_months(name, schema, months), keys)
        new, new_others = split_null_keys(source, keys)
        kept = without_identities(others, new_others)
        differing = differing_months(rows, new, keys)
        if differing:
            rows = self._stored_months(name, schema, [m for m in months if m in differing])
            new = new.where(in_months(differing))
            rows = split_null_keys(self._without_replaced(rows, new, keys), keys)[0]
            kept = kept.unionByName(rows.join(broadcast_if_small(new.select(*keys)), list(keys), "left_anti").select(*kept.columns))
        kept = self._stage(name, schema, kept)
        (kept.unionByName(source.withColumn(MONTH, month_bucket("sale_date"))).write.options(**_PACKED).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(self.path(name)))
        self._clear_staging()
        return self.keyed(name, schema)

    def _without_replaced(self, target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
        """`target` without the rows that a large `source` replaces, if few are left.

        They are found by their keys alone, so a restated table is not shuffled in full width.
        """
        (rows, others), new = split_null_keys(target, keys), split_null_keys(source, keys)[0].select(*keys)
        if is_small(new):
            return target
        left = self.snapshot("keys_left", rows.select(*keys).join(new, list(keys), "left_anti"))
        if not is_small(left):
            return target
        return rows.join(F.broadcast(left), list(keys), "left_semi").select(*target.columns).unionByName(others)

    def replace_keys(self, name: str, schema: T.StructType, gone: DataFrame, rows: DataFrame,
                     null_keyed: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> DataFrame:
        """Take the keys in `gone` out of keyed table `name` and put `rows` in their place.

        Only the sale months of these keys are rewritten.  `null_keyed` chooses which
        rows without a complete key stay in these months and in the month without a date.
        """
        self._settle(name, schema)
        gone, rows = (self.overwrite(self._staging(f"{name}_{part}"), df)
                      for part, df in (("gone", gone.select(*SALE_KEY)), ("rows", rows.select(*schema.fieldNames()))))
        months = sorted({*self._months(gone), *self._months(rows)} - {None}) + [None]
        keyed, others = split_null_keys(self._stored_months(name, schema, months))
        left = keyed.join(gone.distinct(), SALE_KEY, "left_anti").select(*schema.fieldNames())
        return self._publish(name, schema, self._stage(name, schema, left.unionByName(null_keyed(others)).unionByName(rows)), months)

    def replace_keyed(self, name: str, source: DataFrame, schema: T.StructType, rank: list[str],
                      collapsed: bool = False) -> DataFrame:
        """Build keyed table `name` anew from `source`; readers see the old rows until the new ones are ready."""
        self._settle(name, schema)
        if self.keyed(name, schema) is None:
            return self.upsert(name, source, schema, rank, collapsed=collapsed)
        old = self._read(self.path(name), self._keyed_schema(schema)).select(MONTH).distinct()
        source = source.select(*schema.fieldNames())
        rows = self._stage(name, schema, source if collapsed else collapse(source, SALE_KEY, rank))
        return self._publish(name, schema, rows, [r[MONTH] for r in old.collect()])

    @staticmethod
    def _months(rows: DataFrame) -> list[str | None]:
        """The distinct sale months, bounded by the calendar."""
        return [r[0] for r in rows.select(month_bucket("sale_date")).distinct().collect()]

    def same_months(self, name: str, schema: T.StructType, rows: DataFrame) -> DataFrame:
        """The rows of keyed table `name` in the sale months of `rows`; other months are not read."""
        return self._stored_months(name, schema, self._months(rows))

    def _stored_months(self, name: str, schema: T.StructType, months: list[str | None]) -> DataFrame:
        named = [m for m in months if m is not None]
        touched = F.col(MONTH).isin(*named) if named else F.lit(False)
        if None in months:
            touched = touched | F.col(MONTH).isNull()
        return self._read(self.path(name), self._keyed_schema(schema)).where(touched).select(*schema.fieldNames())

    def _stage(self, name: str, schema: T.StructType, rows: DataFrame) -> DataFrame:
        staging = self.path(self._staging(name))
        rows.withColumn(MONTH, month_bucket("sale_date")).write.options(**_PACKED).partitionBy(MONTH).parquet(staging)
        return self.spark.read.schema(self._keyed_schema(schema)).parquet(staging)

    def _publish(self, name: str, schema: T.StructType, staged: DataFrame, months: list[str | None]) -> DataFrame:
        """Put staged rows in the place of the stored `months`.

        Spark replaces only partitions that get rows.  If a month is left without
        any, the whole table is staged and replaced.
        """
        emptied = {*months} - {r[0] for r in staged.select(MONTH).distinct().collect()}
        stored = self._read(self.path(name), self._keyed_schema(schema))
        mode = "dynamic"
        if emptied and {r[0] for r in stored.select(MONTH).distinct().collect()} & emptied:
            others = stored.where(~F.coalesce(MONTH, F.lit("")).isin(*[m or "" for m in months]))
            staged, mode = self._stage(name, schema, others.drop(MONTH).unionByName(staged.drop(MONTH))), "static"
        (staged.write.options(**_PACKED).mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(MONTH).parquet(self.path(name)))
        self._clear_staging()
        return self.keyed(name, schema)

    def _record_changes(self, before: DataFrame, after: DataFrame, changes: tuple[str, int]) -> None:
        table, version = changes
        (change_feed(before, after).withColumn("_commit_version", F.lit(version).cast("long"))
         .write.options(**_PACKED).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_commit_version").parquet(self.path(table)))

    # ---- whole environments -------------------------------------------------------------
    def new_environment(self) -> Warehouse:
        """An empty environment below this one, to be filled and given to `replace_all`."""
        new = Warehouse(self.spark, self.path("_rebuilds", uuid.uuid4().hex))
        self._new_roots.add(new.root)
        return new

    def replace_all(self, new: Warehouse) -> None:
        """Put every table of `new` in the place of this environment's table; nothing old remains in them.

        Tables of a `new_environment` are deleted there one by one as soon as they are copied.
        """
        for warehouse in (self, new):
            warehouse._settle("unified", UNIFIED_SCHEMA)
        partitions = {"ledger": ["batch_id"], "unified": [MONTH], "fact": [MONTH], "rejected_files": ["run"],
                      "state/catalogue": [], "state/unified_batches": []}
        partitions |= {f"raw/{language}": ["store_id", "_batch_id"] for language in FEED_COLUMNS}
        partitions |= {f"kpi/{name}": [] for name in KPI_TABLES}
        schemas = {"ledger": self.ledger().schema, "rejected_files": self.rejected_schema,
                   "unified": self._keyed_schema(UNIFIED_SCHEMA), "fact": self._keyed_schema(FACT_SCHEMA)}
        schemas |= {f"raw/{language}": self.raw_schema(language) for language in FEED_COLUMNS}
        for name, columns in partitions.items():
            reader = self.spark.read.schema(schemas[name]) if name in schemas else self.spark.read
            (reader.parquet(new.path(name)).write.options(**_PACKED).mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(*columns).parquet(self.path(name)))
            if new.root in self._new_roots:
                self._delete(new.path(name))

    # ---- plain tables -------------------------------------------------------------------
    def overwrite(self, name: str, df: DataFrame) -> DataFrame:
        df.write.options(**_PACKED).mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def snapshot(self, name: str, df: DataFrame) -> DataFrame:
        """Materialise `df` under a fresh name so later writes cannot change it."""
        return self.overwrite(f"_snapshots/{name}/{uuid.uuid4().hex}", df)

    def read(self, name: str, schema: T.StructType | str) -> DataFrame | None:
        return self._read(self.path(name), schema)
