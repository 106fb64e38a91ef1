"""Jobs: the three stages with storage, and the runs built from them.

  ingest   pending CSV files -> raw tables (with lineage) -> load ledger
  unify    committed raw rows -> harmonise -> upsert into the unified table
  publish  unified table -> EUR fact rows -> upsert fact table -> four KPI tables

Stages communicate only through stored tables.  Every stage processes all
stores in one distributed job per feed language rather than one job per store.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, functions as F

from retailflow.model import (
    FACT_SCHEMA, FEED_COLUMNS, FILE_IDENTITY, UNIFIED_COLUMNS, UNIFIED_SCHEMA,
)
from retailflow.operators import kpis
from retailflow.operators.facts import fact_rows
from retailflow.operators.harmonize import files_with_stores, harmonize
from retailflow.operators.joins import broadcast_if_small
from retailflow.operators.sequence import with_sequence
from retailflow.operators.upsert import change_feed, differing_months, in_months, replaced_rows
from retailflow.plans.pipeline import UNIFIED_RANK, applied_files, last_sales, numbered_stores
from retailflow.sources.catalogue import catalog_scan
from retailflow.sources.folders import LOCATIONS, folder_inputs
from retailflow.sources.inputs import RetailInputs
from retailflow.sources.listing import pending_files, store_header
from retailflow.sources.rates import rates_table
from retailflow.sources.warehouse import Warehouse

LANGUAGES = ("en", "fr")


def _ts(value: dt.datetime):
    return F.lit(value).cast("timestamp")


# ---- ingest -----------------------------------------------------------------------

def pending_report(inputs: RetailInputs, wh: Warehouse, locations=("landing",),
                   store_ids: list[str] | None = None, use_given_ledger: bool = True) -> DataFrame:
    """Pending CSV files of the configured stores with status and reason.

    A file is pending when its identity is neither in the given ledger of
    earlier runs nor in this warehouse's ledger.  A pending file whose header
    is not exactly its store's feed header is 'rejected' ('header_mismatch').
    """
    known = wh.ledger().select(*FILE_IDENTITY)
    if use_given_ledger:
        known = known.unionByName(inputs.load_ledger.select(*FILE_IDENTITY))
    stores = inputs.boutiques
    if store_ids is not None:
        stores = stores.where(F.col("store_id").isin(*store_ids))
    spec = stores.select("store_id", "feed_language", store_header("feed_language").alias("_expected"))
    pending = pending_files(inputs.landing_files, known, tuple(locations)) \
        .join(broadcast_if_small(spec), "store_id")
    ok = F.coalesce(F.col("header") == F.col("_expected"), F.lit(False))
    return (pending
            .withColumn("status", F.when(ok, "loaded").otherwise("rejected"))
            .withColumn("reason", F.when(ok, F.lit(None).cast("string")).otherwise("header_mismatch"))
            .drop("_expected"))


def batch_ids(loaded: DataFrame) -> DataFrame:
    """One batch id per store, derived from the identities of the files it loads.

    The id is an order-independent hash of the file identities (partial
    aggregation, no sort), so a retried run over the same files gets the same
    id and rewrites the same raw partition.
    """
    ident = F.xxhash64(*FILE_IDENTITY)
    return (loaded.groupBy("store_id")
            .agg(F.bit_xor(ident).alias("_x"), F.count(F.lit(1)).alias("_n"))
            .select("store_id", F.abs(F.xxhash64("_x", "_n")).alias("batch_id")))


def write_pending(inputs: RetailInputs, wh: Warehouse, run_at: dt.datetime, locations=("landing",),
                  store_ids: list[str] | None = None, use_given_ledger: bool = True,
                  in_arrival_order: bool = False) -> tuple[DataFrame, DataFrame]:
    """Write the raw rows of every pending file; return (file report, files to record in the ledger).

    Until the files are recorded nothing is visible, and a retry rewrites the same partitions.
    Rejected files are stored with their reasons in `rejected_files`, one partition a run.
    """
    report = pending_report(inputs, wh, locations, store_ids, use_given_ledger)
    if in_arrival_order:
        report = applied_files(report, run_at)
    else:
        report = report.withColumn("_ingested_at", _ts(run_at))
    report = wh.snapshot("pending", report)
    (report.where(F.col("status") == "rejected")
     .select(*FILE_IDENTITY, "path", "header", "reason", "_ingested_at", F.lit(f"{run_at:%Y%m%dT%H%M%S%f}").alias("run"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run").parquet(wh.path("rejected_files")))
    loaded = report.where(F.col("status") == "loaded")
    loaded = wh.snapshot("loaded", loaded.join(batch_ids(loaded), "store_id"))
    write_files(inputs, wh, loaded)
    return report, loaded


def write_files(inputs: RetailInputs, wh: Warehouse, loaded: DataFrame) -> None:
    """Write the raw rows of `loaded` (path, store_id, feed_language, batch_id, _ingested_at)."""
    for lang in LANGUAGES:
        wh.ensure_raw(lang)
        files = loaded.where(F.col("feed_language") == lang).select("path", "store_id", "batch_id", "_ingested_at")
        if not files.head(1):
            continue
        rows = inputs.feed(lang).join(broadcast_if_small(files), "path")
        wh.write_raw(lang, rows.select(*FEED_COLUMNS[lang], "_ingested_at", F.col("path").alias("_source_file"), "store_id",
                                       F.col("batch_id").alias("_batch_id")))


def record_files(wh: Warehouse, loaded: DataFrame, run_at: dt.datetime) -> None:
    """Enter loaded files in the ledger, which makes their raw rows visible."""
    wh.append_ledger(loaded.select(*FILE_IDENTITY, "batch_id", F.lit(run_at).cast("timestamp_ntz").alias("loaded_at"), "path"))


def ingest(inputs: RetailInputs, wh: Warehouse, run_at: dt.datetime, locations=("landing",),
           store_ids: list[str] | None = None, use_given_ledger: bool = True,
           in_arrival_order: bool = False) -> DataFrame:
    """Load every pending file of the chosen stores once; return the per-file report.

    Report columns: store_id, path, status ('loaded'/'rejected'), lines (raw
    rows written for the file, 0 when rejected), reason.  Raw rows carry the
    six source values as text, _ingested_at, _source_file (the file's path) and
    store_id.  _ingested_at is one time for the run; with `in_arrival_order` it
    grows with each file's arrival, so that later files win sale keys.
    """
    report, loaded = write_pending(inputs, wh, run_at, locations, store_ids, use_given_ledger, in_arrival_order)
    record_files(wh, loaded, run_at)
    written = raw_lines_per_file(wh, loaded.select("store_id", F.col("batch_id").alias("_batch_id")).distinct())
    return (report.join(written, "path", "left")
            .select("store_id", "path", "status",
                    F.when(F.col("status") == "loaded", F.coalesce("lines", F.lit(0)))
                    .otherwise(F.lit(0)).cast("long").alias("lines"),
                    "reason"))


def raw_lines_per_file(wh: Warehouse, batches: DataFrame | None = None) -> DataFrame:
    """path, lines: raw rows stored per source file (committed batches unless given)."""
    frames = []
    for lang in LANGUAGES:
        raw = wh._read_or_empty(wh.path("raw", lang), wh.raw_schema(lang))
        if batches is None:
            raw = wh.raw(lang)
        else:
            raw = raw.join(broadcast_if_small(batches), ["store_id", "_batch_id"], "left_semi")
        frames.append(raw.groupBy(F.col("_source_file").alias("path")).agg(F.count(F.lit(1)).alias("lines")))
    return frames[0].unionByName(frames[1])


def empty_stores(inputs: RetailInputs, wh: Warehouse) -> DataFrame:
    """Stores without pending files, after making sure raw tables exist for unification."""
    for lang in LANGUAGES:
        wh.ensure_raw(lang)
    report = pending_report(inputs, wh)
    pending = report.groupBy("store_id").agg(F.count(F.lit(1)).alias("pending"))
    stores = (inputs.boutiques.join(pending, "store_id", "left_anti")
              .select("store_id", "feed_language", F.lit(0).cast("long").alias("pending")))
    for store in stores.collect():  # a few rows of the store configuration
        wh.create_raw(store["feed_language"], store["store_id"])
    return stores


# ---- unify -------------------------------------------------------------------------

def _fingerprint(df: DataFrame) -> DataFrame:
    """Order-independent digest of a relation's rows (count plus XOR of row hashes)."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.coalesce(F.bit_xor(F.xxhash64(*df.columns)), F.lit(0)).alias("digest"))


def harmonized_raw(inputs: RetailInputs, raw: list[tuple[str, DataFrame]], catalog: DataFrame) -> DataFrame:
    """Stored raw rows of each feed language as rows of the unified table, nothing removed."""
    stores = files_with_stores(inputs.boutiques.select("store_id"), inputs.boutiques)
    frames = [harmonize(rows.join(broadcast_if_small(stores), "store_id", "left"), lang, catalog if lang == "en" else None)
              .select(*UNIFIED_COLUMNS) for lang, rows in raw]
    return reduce(DataFrame.unionByName, frames)


def last_raw_sales(inputs: RetailInputs, raw: list[tuple[str, DataFrame]], catalog: DataFrame) -> DataFrame:
    """One row per sale key of the stored raw rows: the one loaded last, then by the rank of the unified table."""
    file = ["_ingested_at", "_source_file", "store_id"]
    loaded = reduce(DataFrame.unionByName, [rows.select(*file).distinct() for _, rows in raw])
    files = numbered_stores(with_sequence(loaded, file, "arrival"), inputs.boutiques)
    lines = harmonized_raw(inputs, raw, catalog).join(broadcast_if_small(files), file)
    return last_sales(lines, files, inputs.boutiques)


def unify(inputs: RetailInputs, wh: Warehouse, keep_newest: bool = False) -> DataFrame:
    """Upsert newly committed raw batches into the unified table.

    When the catalogue differs from the one used last time (or on the first
    run), every committed raw row is harmonised again, so a catalogue edit
    restates history.  Within the source, rows of one key are ranked by
    _ingested_at, then _source_file, then the other columns, descending.  New
    batches replace stored rows, unless `keep_newest` ranks them together.
    """
    catalog = catalog_scan(inputs.catalogue)
    fp = _fingerprint(catalog).collect()[0]
    state_schema = "rows long, digest long"
    last = wh.read("state/catalogue", _schema(state_schema))
    last_fp = last.collect()[0] if last is not None else None
    current = wh.unified()
    restate = current is None or last_fp is None or tuple(last_fp) != tuple(fp)
    applied = wh.read("state/unified_batches", _schema("store_id string, _batch_id long"))
    committed = wh.ledger().select("store_id", F.col("batch_id").alias("_batch_id")).distinct()
    new_batches = committed if (restate or applied is None) else committed.join(
        applied, ["store_id", "_batch_id"], "left_anti")
    new_batches = wh.snapshot("batches", new_batches)
    if not restate and new_batches.limit(1).count() == 0:
        return current
    source = last_raw_sales(inputs, [(lang, wh.raw(lang, new_batches)) for lang in LANGUAGES], catalog)
    if restate:
        out = wh.replace_keyed("unified", source, UNIFIED_SCHEMA, UNIFIED_RANK, collapsed=True)
    else:
        out = wh.upsert("unified", source, UNIFIED_SCHEMA, UNIFIED_RANK, keep_newest=keep_newest, collapsed=True)
    wh.overwrite("state/unified_batches", committed)
    wh.overwrite("state/catalogue", wh.spark.createDataFrame([tuple(fp)], state_schema))
    return out


def _schema(ddl: str):
    from pyspark.sql.types import _parse_datatype_string
    return _parse_datatype_string(ddl)


# ---- publish ---------------------------------------------------------------------------

def publish(inputs: RetailInputs, wh: Warehouse, run_at: dt.datetime,
            rates: DataFrame | None = None) -> DataFrame:
    """Recompute fact rows from the unified table, upsert them and replace the KPI tables.

    Every run restates all facts at the current rates and restamps them.  The
    KPIs aggregate the stored fact table, so the unified table is scanned and
    joined once per run rather than once per KPI.
    """
    rates = rates if rates is not None else rates_table(inputs.fx_rates)
    unified = wh.unified()
    if unified is None:
        unified = wh.spark.createDataFrame([], UNIFIED_SCHEMA)
    facts = fact_rows(unified, rates, run_at)
    fact = wh.restate("fact", facts, FACT_SCHEMA)
    write_kpis(wh, fact)
    return fact


def write_kpis(wh: Warehouse, fact: DataFrame) -> None:
    """Replace the four KPI tables by sums over the whole fact table."""
    for name in kpis.KPI_TABLES:
        wh.overwrite(f"kpi/{name}", kpis.stored_kpi(name, fact))


def publish_files(inputs: RetailInputs, wh: Warehouse, loaded: DataFrame, run_at: dt.datetime) -> DataFrame:
    """Bring the fact and KPI tables up to date with the unified rows that `loaded` files brought.

    The KPI tables add what the new fact rows have and subtract what the rows had
    that they replace, so history is not summed again.  The fact table is written
    last: a run that stops and is started again finds the same differences, and KPI tables that
    have them already stay as they are.  Rates must be those of the last publish.

    `loaded` holds path, _ingested_at and the files' identity.  Returns the KPI rows that changed.
    """
    since, batch = loaded.agg(F.min("_ingested_at"), F.bit_xor(F.xxhash64(*FILE_IDENTITY))).first()
    before = {name: wh.snapshot(f"kpi_{name}", wh.spark.read.parquet(wh.path("kpi", name))) for name in kpis.KPI_TABLES}
    if since is not None:
        files = broadcast_if_small(loaded.select(F.col("path").alias("_source_file")))
        rows = wh.unified().where(F.col("_ingested_at") >= F.lit(since)).join(files, "_source_file", "left_semi")
        new = wh.snapshot("new_facts", fact_rows(rows, rates_table(inputs.fx_rates), run_at))
        old = wh.snapshot("old_facts", replaced_rows(wh.same_months("fact", FACT_SCHEMA, new), new))
        for name, stored in before.items():
            wh.overwrite(f"kpi/{name}", kpis.updated_kpi(name, stored, old, new, batch))
        wh.upsert("fact", new, FACT_SCHEMA, UNIFIED_RANK)
    return reduce(DataFrame.unionByName, [kpis.kpi_changes(name, stored, kpi(wh, name)) for name, stored in before.items()])


def kpi(wh: Warehouse, name: str) -> DataFrame:
    """A stored KPI table in its report order (stored order is not guaranteed)."""
    df = wh.spark.read.parquet(wh.path("kpi", name)).drop(*kpis.KPI_COUNTS)
    return df.orderBy(*kpis.kpi_order(name))


# ---- whole runs -----------------------------------------------------------------------------

def run_job(inputs: RetailInputs, wh: Warehouse, run_at: dt.datetime, locations=("landing",),
            use_given_ledger: bool = True, in_arrival_order: bool = False) -> DataFrame:
    """ingest -> unify -> publish; returns the ingest report."""
    report = wh.snapshot("ingest_report", ingest(inputs, wh, run_at, locations, use_given_ledger=use_given_ledger,
                                                 in_arrival_order=in_arrival_order))
    unify(inputs, wh)
    publish(inputs, wh, run_at)
    return report


def run_folders(root: str, catalogue: str, stores: DataFrame, fx_rates: DataFrame, wh: Warehouse, run_at: dt.datetime) -> DataFrame:
    """Run all stages on the CSV folders below `root` and the `catalogue` file; returns the ingest report.

    All files that the warehouse's ledger does not know load as one batch.
    """
    inputs = folder_inputs(wh.spark, root, catalogue, stores, fx_rates, wh.ledger())
    return run_job(inputs, wh, run_at, LOCATIONS, use_given_ledger=False)


def end_to_end(inputs: RetailInputs, wh: Warehouse, run_at: dt.datetime) -> DataFrame:
    """Fresh environment, every CSV file of both locations pending: run all stages once.

    Returns the stored monthly revenue table.
    """
    run_job(inputs, wh, run_at, ("landing", "archive"), use_given_ledger=False)
    return kpi(wh, "monthly_revenue")


def rerun_without_new_files(inputs: RetailInputs, wh: Warehouse, run_at: dt.datetime) -> tuple[DataFrame, dict]:
    """Run end_to_end, then the whole job again with the same files.

    Returns the change feed of the unified table between the runs (expected
    empty) and a dict of checks: raw rows appended, ledger entries added and
    whether each KPI table is identical.
    """
    end_to_end(inputs, wh, run_at)
    before = wh.snapshot("unified_before", wh.unified())
    kpis_before = {n: wh.snapshot(f"kpi_{n}", wh.spark.read.parquet(wh.path("kpi", n))) for n in kpis.KPI_TABLES}
    raw_before = sum(wh.raw(lang).count() for lang in LANGUAGES)
    ledger_before = wh.ledger().count()
    run_job(inputs, wh, run_at + dt.timedelta(hours=1), ("landing", "archive"), use_given_ledger=False)
    after = wh.unified()
    checks = {
        "raw_rows_appended": sum(wh.raw(lang).count() for lang in LANGUAGES) - raw_before,
        "ledger_entries_added": wh.ledger().count() - ledger_before,
    }
    for n, old in kpis_before.items():
        new = wh.spark.read.parquet(wh.path("kpi", n))
        checks[f"{n}_identical"] = (old.exceptAll(new).limit(1).count() == 0
                                    and new.exceptAll(old).limit(1).count() == 0)
    changed = in_months(differing_months(before, after, UNIFIED_COLUMNS))
    return change_feed(before.where(changed), after.where(changed)), checks


def resume_after_stop(inputs: RetailInputs, wh: Warehouse, run_at: dt.datetime) -> DataFrame:
    """A load stops after writing raw rows, before the ledger; the retry completes it.

    Returns store_id, path, lines: committed raw rows per loaded file.
    """
    write_pending(inputs, wh, run_at)
    ingest(inputs, wh, run_at + dt.timedelta(minutes=5))
    loaded = wh.ledger().select("store_id", "path").distinct()
    return loaded.join(raw_lines_per_file(wh), "path", "left").select(
        "store_id", "path", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
