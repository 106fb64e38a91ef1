"""Report queries: each takes (spark, folder of input tables) and returns a DataFrame.

These are the entry points a scheduler or notebook calls.  Each reads the
input tables, builds the lazy plan from the operators and returns it
unexecuted, except where a step must validate first (catalogue, rates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from retailflow.model import HARMONIZED_COLUMNS, UNIFIED_COLUMNS
from retailflow.operators import approx, kpis, windows
from retailflow.operators.bridge import revenue_bridge
from retailflow.operators.facts import fx_convert
from retailflow.operators.forecast import demand_forecast
from retailflow.operators.harmonize import (
    feed_lines, files_with_stores, harmonized_frame, lineage, lookup_catalogue,
)
from retailflow.operators.joins import broadcast_if_small
from retailflow.operators.upsert import change_feed, merge
from retailflow.plans import pipeline
from retailflow.session import fresh_root
from retailflow.sources import listing
from retailflow.sources.catalogue import catalog_scan, catalogue_conflicts
from retailflow.sources.inputs import read_inputs
from retailflow.sources.rates import rates_table, with_rate
from retailflow.sources.warehouse import Warehouse

CHANGE_FEED_CUTOFF = dt.datetime(2026, 1, 1)
RESTATED_CURRENCY, RESTATED_RATE = "USD", 0.95


def _now() -> dt.datetime:
    return dt.datetime.now().replace(microsecond=0)


# ---- files -----------------------------------------------------------------

def csv_discover_report(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files of each store folder (extension in any case)."""
    inp = read_inputs(spark, folder)
    return listing.csv_files(inp.landing_files).select(*listing.LISTED)


def ingest_once_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landing CSV files whose identity is not in the load ledger."""
    inp = read_inputs(spark, folder)
    return (listing.pending_files(inp.landing_files, inp.load_ledger)
            .select("store_id", "path", "file_name", "size_bytes", "modified_at"))


def file_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Listed files that cannot be loaded, with the reason."""
    inp = read_inputs(spark, folder)
    return listing.rejected_files(inp.landing_files, inp.boutiques)


def store_feed_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per configured store: files sent, pending, archived, last delivery."""
    inp = read_inputs(spark, folder)
    return listing.store_feed_status(inp.boutiques, inp.landing_files, inp.load_ledger)


def lineage_columns_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line of both feeds stamped with store, source file and one load time."""
    inp = read_inputs(spark, folder)
    run = _now()
    frames = [lineage(inp.feed(lang).select("path"), inp.landing_files, run)
              .select("path", "store_id", "_source_file", "_ingested_at") for lang in ("en", "fr")]
    return frames[0].unionByName(frames[1])


# ---- catalogue, rates, harmonisation -----------------------------------------

def catalog_scan_report(spark: SparkSession, folder: str) -> DataFrame:
    """Validated catalogue, one row per key."""
    return catalog_scan(read_inputs(spark, folder).catalogue)


def catalogue_conflicts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue keys with more than one translation."""
    return catalogue_conflicts(read_inputs(spark, folder).catalogue)


def rates_table_report(spark: SparkSession, folder: str) -> DataFrame:
    """Exact decimal(12,6) rate per currency."""
    return rates_table(read_inputs(spark, folder).fx_rates)


def _english_lines(inp) -> DataFrame:
    files = files_with_stores(listing.accepted_files(inp.landing_files, "en"), inp.boutiques)
    return feed_lines(inp.feed_en, files)


def catalog_lookup_report(spark: SparkSession, folder: str) -> DataFrame:
    """English lines of translating stores with their catalogue translation."""
    inp = read_inputs(spark, folder)
    lines = _english_lines(inp).where(F.coalesce(F.col("translate"), F.lit(False)))
    looked = lookup_catalogue(lines, catalog_scan(inp.catalogue), "en")
    return looked.select("path", "ID_Sale", "Product_Name", "Category", "target_name",
                         "target_category", "matched")


def harmonize_english_report(spark: SparkSession, folder: str) -> DataFrame:
    """English-format lines mapped onto the unified schema, with translation."""
    inp = read_inputs(spark, folder)
    return harmonized_frame(inp, "en", catalog_scan(inp.catalogue)).select(*HARMONIZED_COLUMNS)


def harmonize_french_report(spark: SparkSession, folder: str) -> DataFrame:
    """French-format lines mapped onto the unified schema, untranslated."""
    inp = read_inputs(spark, folder)
    return harmonized_frame(inp, "fr", None).select(*HARMONIZED_COLUMNS)


def harmonized_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    """Both feeds stacked by column name, duplicates kept."""
    return pipeline.harmonized_lines(read_inputs(spark, folder))


def fx_convert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per harmonised line: exact rate and EUR amount."""
    inp = read_inputs(spark, folder)
    return fx_convert(pipeline.harmonized_lines(inp), rates_table(inp.fx_rates))


# ---- unified table, upserts, change feed --------------------------------------

def unified_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Unified sales after applying every accepted file in arrival order."""
    return pipeline.unified_sales(read_inputs(spark, folder), _now())


def _batch(inp, files: DataFrame, stamp: dt.datetime) -> DataFrame:
    lines = pipeline.harmonized_lines(inp, None, files)
    return lines.withColumn("_ingested_at", F.lit(stamp).cast("timestamp")).select(*UNIFIED_COLUMNS)


def sales_upsert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive files form the target table; landing files are one upsert batch."""
    inp = read_inputs(spark, folder)
    files = pipeline.accepted_listing(inp)
    run = _now()
    target = merge(None, _batch(inp, files.where(F.col("location") == "archive"), run - dt.timedelta(days=1)))
    source = _batch(inp, files.where(F.col("location") == "landing"), run)
    return merge(target, source)


def change_feed_report(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the unified table from files delivered before 2026 to all files."""
    inp = read_inputs(spark, folder)
    lines, files = pipeline.numbered_lines(inp, _now(), extra=["modified_at"])
    wh = Warehouse(spark, fresh_root(spark, "change_feed"))
    # Both states keep numbers for files and stores; only changed sales get the texts.
    stores = broadcast_if_small(files.select("arrival", "store_id"))
    before, after = (wh.overwrite(name, pipeline.last_lines(rows).join(stores, "arrival")) for name, rows in (
        ("before", lines.where(F.col("modified_at") < F.lit(CHANGE_FEED_CUTOFF))), ("after", lines)))
    changes = change_feed(before, after, pipeline.NUMBERED_KEY, ignore=["arrival"], file="arrival")
    return pipeline.with_file_columns(changes, files.withColumnRenamed("path", "_source_file"), inp.boutiques, ["_change_type"])


# ---- facts and KPIs -------------------------------------------------------------

def _facts(spark: SparkSession, folder: str) -> DataFrame:
    return pipeline.sales_facts(read_inputs(spark, folder), _now())


def sales_facts_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows: unified sales with exact rate, EUR amount and month."""
    return _facts(spark, folder)


def _stored_kpi(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Overwrite one KPI table from the current sales and read it back in report order."""
    wh = Warehouse(spark, fresh_root(spark, "kpi"))
    return wh.overwrite(f"kpi/{name}", kpis.KPI_TABLES[name](_facts(spark, folder))).orderBy(*kpis.kpi_order(name))


def monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_kpi(spark, folder, "monthly_revenue")


def monthly_store_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_kpi(spark, folder, "monthly_store_revenue")


def products_by_quantity_report(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_kpi(spark, folder, "products_by_quantity")


def products_by_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return _stored_kpi(spark, folder, "products_by_revenue")


def category_monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.category_monthly_revenue(_facts(spark, folder))


def country_monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.country_monthly_revenue(_facts(spark, folder))


def currency_exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.currency_exposure(_facts(spark, folder))


def returns_by_store_month_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.returns_by_store_month(_facts(spark, folder))


def store_month_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.store_month_summary(_facts(spark, folder))


def product_lifecycle_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.product_lifecycle(_facts(spark, folder))


def weekday_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.weekday_revenue(_facts(spark, folder))


def product_price_history_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.product_price_history(_facts(spark, folder))


def revenue_rollup_report(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.revenue_rollup(_facts(spark, folder))


def missing_rate_exposure_report(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return kpis.missing_rate_exposure(pipeline.sales_facts(inp, _now()), rates_table(inp.fx_rates))


def rate_restatement_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue at the configured rates and with USD restated at 0.95."""
    inp = read_inputs(spark, folder)
    revised = rates_table(with_rate(inp.fx_rates, RESTATED_CURRENCY, RESTATED_RATE))
    return kpis.rate_restatement(pipeline.sales_facts(inp, _now()), revised)


def revenue_bridge_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each store's change in revenue from 2024 to 2025 by volume, price and range of products."""
    return revenue_bridge(_facts(spark, folder))


def store_revenue_share_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.store_revenue_share(kpis.monthly_store_revenue(_facts(spark, folder)))


def store_revenue_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.store_revenue_growth(kpis.monthly_store_revenue(_facts(spark, folder)))


def store_cumulative_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.store_cumulative_revenue(kpis.monthly_store_revenue(_facts(spark, folder)))


def rolling_three_month_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.rolling_three_month_revenue(kpis.monthly_store_revenue(_facts(spark, folder)))


def top_products_per_month_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.top_products_per_month(_facts(spark, folder))


def store_top_products_report(spark: SparkSession, folder: str) -> DataFrame:
    return windows.store_top_products(_facts(spark, folder))


def approx_distinct_products_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_products(_facts(spark, folder))


def approx_price_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_price_quantiles(_facts(spark, folder))


def approx_top_products_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_products(_facts(spark, folder))


# ---- data quality ------------------------------------------------------------------

def _accepted_lines(inp) -> dict[str, DataFrame]:
    return {lang: feed_lines(inp.feed(lang), listing.accepted_files(inp.landing_files, lang)
                             .select("path", "store_id"))
            for lang in ("en", "fr")}


def demand_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of 2025-12 units per (store, product) from history up to 2025-11."""
    return demand_forecast(_facts(spark, folder))
