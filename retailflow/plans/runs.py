"""Job queries: each runs stages against a fresh warehouse and returns a stored result.

Each takes (spark, folder of input tables).  The warehouse lives under the
cluster's shared folder (see retailflow.session), one new root per call.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from retailflow.model import FEED_COLUMNS, LINE_COLUMNS, SALE_KEY, UNIFIED_COLUMNS, UNIFIED_SCHEMA
from retailflow.operators.approx import audit_sample
from retailflow.operators.facts import fact_rows
from retailflow.operators.upsert import own_number
from retailflow.plans import jobs, pipeline, repairs
from retailflow.plans.queries import _batch, _now, RESTATED_CURRENCY, RESTATED_RATE
from retailflow.session import fresh_root
from retailflow.sources.inputs import RetailInputs, read_inputs
from retailflow.sources.rates import rates_table, with_rate
from retailflow.sources.warehouse import Warehouse

DEFAULT_STORE = "new_york"
BATCH_MONTH = "2026-01"
KPI_CUTOFF = dt.datetime(2026, 1, 1)
EDITED_KEY = ("Essential Cotton Tee White", "Clothing")
EDITED_NAME = "T-shirt essentiel coton blanc"


def _setup(spark: SparkSession, folder: str, name: str) -> tuple[RetailInputs, Warehouse, dt.datetime]:
    return read_inputs(spark, folder), Warehouse(spark, fresh_root(spark, name)), _now()


def ingest_store_job(spark: SparkSession, folder: str, store_id: str = DEFAULT_STORE) -> DataFrame:
    """Load one store's pending files; return the raw rows written for it."""
    inp, wh, run = _setup(spark, folder, "ingest_store")
    jobs.ingest(inp, wh, run, store_ids=[store_id])
    lang = inp.boutiques.where(F.col("store_id") == store_id).select("feed_language").first()[0]
    return (wh.raw(lang).where(F.col("store_id") == store_id)
            .select(*FEED_COLUMNS[lang], "_ingested_at", "_source_file", "store_id"))


def ingest_all_stores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load every store's pending files; report each pending file."""
    inp, wh, run = _setup(spark, folder, "ingest_all")
    return wh.snapshot("report", jobs.ingest(inp, wh, run))


def empty_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stores without pending files, with raw tables ready to be read empty."""
    inp, wh, _ = _setup(spark, folder, "empty_batch")
    return jobs.empty_stores(inp, wh)


def unified_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unified table from every accepted file applied in arrival order."""
    inp, wh, run = _setup(spark, folder, "unified")
    return wh.upsert("unified", pipeline.unified_sales(inp, run), UNIFIED_SCHEMA, pipeline.UNIFIED_RANK, collapsed=True)


def sales_marts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the unified table, then publish the fact table and KPI tables."""
    inp, wh, run = _setup(spark, folder, "sales_marts")
    wh.upsert("unified", pipeline.unified_sales(inp, run), UNIFIED_SCHEMA, pipeline.UNIFIED_RANK, collapsed=True)
    return jobs.publish(inp, wh, run)


def end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh run of all stages over every CSV file; stored monthly revenue."""
    inp, wh, run = _setup(spark, folder, "end_to_end")
    return jobs.end_to_end(inp, wh, run)


def rerun_without_new_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Second run with no new files: the unified change feed (empty when all is well)."""
    inp, wh, run = _setup(spark, folder, "rerun")
    feed, checks = jobs.rerun_without_new_files(inp, wh, run)
    bad = {k: v for k, v in checks.items() if (v is not True and v != 0)}
    if bad:
        raise AssertionError(f"rerun changed stored tables: {bad}")
    return feed


def resume_after_stop_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stop a load between raw write and ledger write, then resume it."""
    inp, wh, run = _setup(spark, folder, "resume")
    return jobs.resume_after_stop(inp, wh, run)


def replay_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the pending files, then rebuild everything from history; landing copies win name clashes."""
    inp, wh, run = _setup(spark, folder, "replay")
    jobs.run_job(inp, wh, run)
    report = repairs.rebuild(inp, wh, run + dt.timedelta(hours=1))
    return (report.join(repairs.replay_files(inp.landing_files).select("path", "file_name", "location"), "path")
            .select("store_id", "file_name", "path", "location", "lines"))


def rebuild_used_environment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the tables of a full environment; monthly store revenue afterwards."""
    inp, wh, run = _setup(spark, folder, "rebuild")
    jobs.end_to_end(inp, wh, run)
    repairs.rebuild(inp, wh, run + dt.timedelta(hours=1))
    return jobs.kpi(wh, "monthly_store_revenue")


def _loaded_in_order(spark: SparkSession, folder: str, name: str) -> tuple[RetailInputs, Warehouse, dt.datetime]:
    """A fresh environment with every accepted file of both locations applied in arrival order."""
    inp, wh, run = _setup(spark, folder, name)
    jobs.run_job(inp, wh, run, ("landing", "archive"), use_given_ledger=False, in_arrival_order=True)
    return inp, wh, run + dt.timedelta(hours=1)


def withdraw_redeliveries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take files that were sent again under an archived name out of all tables; the sales this changes."""
    inp, wh, run = _loaded_in_order(spark, folder, "withdraw")
    return repairs.withdraw(inp, wh, repairs.redelivered_files(inp.landing_files), run)


def moved_sales_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take sales that a correction moved to another date out of all tables; the removed rows."""
    inp, wh, _ = _loaded_in_order(spark, folder, "moved_sales")
    return repairs.remove_moved_sales(inp, wh).select(*SALE_KEY, "product_name", "quantity", "amount_eur", "valid_date")


def kpi_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files delivered since KPI_CUTOFF after all others; the KPI rows this changes."""
    inp, wh, run = _setup(spark, folder, "kpi_updates")
    earlier = inp.with_(landing_files=inp.landing_files.where(F.col("modified_at") < F.lit(KPI_CUTOFF)))
    both = ("landing", "archive")
    jobs.run_job(earlier, wh, run, both, use_given_ledger=False, in_arrival_order=True)
    run += dt.timedelta(hours=1)
    _, loaded = jobs.write_pending(inp, wh, run, both, use_given_ledger=False, in_arrival_order=True)
    jobs.record_files(wh, loaded, run)
    jobs.unify(inp, wh)
    return jobs.publish_files(inp, wh, loaded, run)


def recover_rejected_files_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load files rejected for the form of their header; revenue before and after."""
    inp, wh, run = _loaded_in_order(spark, folder, "recover")
    before = wh.snapshot("fact_before", wh.fact().select("store_name", "year_month", "amount_eur"))
    repairs.recover(inp, wh, run)
    return repairs.revenue_gained(before, wh.fact())


def month_batch_upsert_job(spark: SparkSession, folder: str, month: str = BATCH_MONTH) -> DataFrame:
    """Upsert one arrival month's files as one batch onto the table of everything earlier."""
    inp, wh, run = _setup(spark, folder, "month_batch")
    start = dt.datetime.strptime(month + "-01", "%Y-%m-%d")
    end = (start + dt.timedelta(days=32)).replace(day=1)
    files = pipeline.accepted_listing(inp)
    before = files.where(F.col("modified_at") < F.lit(start))
    batch = files.where((F.col("modified_at") >= F.lit(start)) & (F.col("modified_at") < F.lit(end)))
    wh.upsert("unified", pipeline.unified_sales(inp, run - dt.timedelta(days=1), files=before),
              UNIFIED_SCHEMA, pipeline.UNIFIED_RANK, collapsed=True)
    return wh.upsert("unified", _batch(inp, batch, run), UNIFIED_SCHEMA, ["_source_file"])


def fact_upsert_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table, then restate it after the USD rate becomes 0.95."""
    inp, wh, run = _setup(spark, folder, "fact_upsert")
    unified = wh.upsert("unified", pipeline.unified_sales(inp, run), UNIFIED_SCHEMA, pipeline.UNIFIED_RANK, collapsed=True)
    jobs.publish(inp, wh, run)
    revised = rates_table(with_rate(inp.fx_rates, RESTATED_CURRENCY, RESTATED_RATE))
    return jobs.publish(inp, wh, run + dt.timedelta(hours=1), revised)


def translation_restatement_job(spark: SparkSession, folder: str) -> DataFrame:
    """Edit one catalogue translation, rerun with no new file; product quantities after."""
    inp, wh, run = _loaded_in_order(spark, folder, "translation")
    cat = inp.catalogue
    hit = (F.col("Nom_Produit_Anglais") == EDITED_KEY[0]) & (F.col("Categorie_Anglais") == EDITED_KEY[1])
    edited = cat.withColumn("Nom_Produit_Francais",
                            F.when(hit, F.lit(EDITED_NAME)).otherwise(F.col("Nom_Produit_Francais")))
    jobs.run_job(inp.with_(catalogue=edited), wh, run, ("landing", "archive"),
                 use_given_ledger=False)
    return jobs.kpi(wh, "products_by_quantity")


def audit_sample_job(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible one-percent sample of the stored fact table."""
    fact = sales_marts_job(spark, folder)
    return audit_sample(fact, fraction, seed, SALE_KEY)


def incremental_file_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Per accepted file in arrival order: keys inserted, updated, unchanged.

    Each file is collapsed to one row per key (the first by its columns,
    descending); a key's row is compared with the row the table held before
    the file, i.e. the same key's row in its previous file.  Key groups are a
    handful of files, so the window per key stays small.
    """
    lines, files = pipeline.numbered_lines(read_inputs(spark, folder), _now())
    key = ["sale_id", "store_number", "sale_date"]
    own = ["store_id", *LINE_COLUMNS]
    # A line without a complete key has a number of its own, so nothing comes before it.
    per_file = (lines.select(*key, "arrival", *own).withColumn("_alone", own_number(key)).repartition(*key, "_alone")
                .groupBy(*key, "_alone", "arrival").agg(F.max(F.struct(*own)).alias("_row")))
    prev = F.lag("_row").over(Window.partitionBy(*key, "_alone").orderBy("arrival"))
    status = (F.when(prev.isNull(), "inserted")
              .when(prev.eqNullSafe(F.col("_row")), "unchanged")
              .otherwise("updated"))
    counts = per_file.select("arrival", status.alias("status")).groupBy("arrival").agg(
        F.count(F.when(F.col("status") == "inserted", 1)).alias("inserted"),
        F.count(F.when(F.col("status") == "updated", 1)).alias("updated"),
        F.count(F.when(F.col("status") == "unchanged", 1)).alias("unchanged"))
    zero = F.lit(0).cast("long")
    return (files.select("path", "arrival").join(counts, "arrival", "left")
            .select("path", F.col("arrival").cast("int").alias("arrival"),
                    *[F.coalesce(F.col(c).cast("long"), zero).alias(c) for c in ("inserted", "updated", "unchanged")]))
