"""Each report query equals its reference SQL, run in DuckDB over the same tables."""

import datetime as dt
from decimal import Decimal

import duckdb
import pytest

from retailflow.plans import queries as Q
from retailflow.plans import runs as R
from retailflow.plans.reference_sql import BY_QUERY
from retailflow.sources.inputs import TABLES

QUERIES = {
    "csv_discover": Q.csv_discover_report,
    "ingest_once": Q.ingest_once_report,
    "file_validation": Q.file_validation_report,
    "store_feed_status": Q.store_feed_status_report,
    "catalog_scan": Q.catalog_scan_report,
    "catalogue_conflicts": Q.catalogue_conflicts_report,
    "rates_table": Q.rates_table_report,
    "catalog_lookup": Q.catalog_lookup_report,
    "harmonize_english": Q.harmonize_english_report,
    "harmonize_french": Q.harmonize_french_report,
    "harmonized_lines": Q.harmonized_lines_report,
    "fx_convert": Q.fx_convert_report,
    "monthly_revenue": Q.monthly_revenue_report,
    "monthly_store_revenue": Q.monthly_store_revenue_report,
    "products_by_quantity": Q.products_by_quantity_report,
    "products_by_revenue": Q.products_by_revenue_report,
    "category_monthly_revenue": Q.category_monthly_revenue_report,
    "country_monthly_revenue": Q.country_monthly_revenue_report,
    "currency_exposure": Q.currency_exposure_report,
    "returns_by_store_month": Q.returns_by_store_month_report,
    "store_month_summary": Q.store_month_summary_report,
    "product_lifecycle": Q.product_lifecycle_report,
    "weekday_revenue": Q.weekday_revenue_report,
    "product_price_history": Q.product_price_history_report,
    "revenue_rollup": Q.revenue_rollup_report,
    "missing_rate_exposure": Q.missing_rate_exposure_report,
    "rate_restatement": Q.rate_restatement_report,
    "top_products_per_month": Q.top_products_per_month_report,
    "store_top_products": Q.store_top_products_report,
    "end_to_end": R.end_to_end_job,
}


def _norm(v):
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01"])
def scale(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, scale, name):
    folder, con = scale
    got = QUERIES[name](spark, folder)
    want = con.execute(BY_QUERY[name])
    want_cols = [d[0] for d in want.description]
    want_rows = want.fetchall()
    assert got.columns == want_cols
    got_rows = [tuple(_norm(v) for v in r) for r in got.collect()]
    want_rows = [tuple(_norm(v) for v in r) for r in want_rows]
    assert len(got_rows) == len(want_rows)
    assert sorted(got_rows, key=_key) == sorted(want_rows, key=_key)
