"""The nine-line fixture from files to KPIs, and multi-run cases on it."""

import datetime as dt
from decimal import Decimal as D

import pytest

from retailflow.operators import kpis
from retailflow.plans import jobs, pipeline
from retailflow.sources.catalogue import CatalogueConflict
from retailflow.sources.rates import InvalidRate, rates_table
from retailflow.sources.warehouse import Warehouse

from tests import fixtures as fx

RUN = dt.datetime(2025, 3, 3, 12, 0, 0)


@pytest.fixture()
def facts(spark):
    return pipeline.sales_facts(fx.golden_inputs(spark), RUN)


def test_amounts_per_row(facts):
    rows = {(r.store_id, r.sale_id): r.amount_eur for r in facts.collect()}
    assert rows == {
        ("new_york", 1): D("47.43"), ("new_york", 2): D("9.30"), ("new_york", 3): D("0.47"),
        ("paris", 1): D("90.00"), ("paris", 2): D("2.02"), ("paris", 3): D("-80.00"),
        ("tokyo", 1): D("27.00"), ("tokyo", 2): D("144.00"), ("tokyo", 3): None,
    }


def test_kpis(facts):
    assert [tuple(r) for r in kpis.monthly_revenue(facts).collect()] == [("2025-01", D("173.73")), ("2025-02", D("66.49"))]
    assert [tuple(r) for r in kpis.monthly_store_revenue(facts).collect()] == [
        ("2025-01", "Boutique New York", D("56.73")), ("2025-01", "Boutique Paris", D("90.00")),
        ("2025-01", "Boutique Tokyo", D("27.00")), ("2025-02", "Boutique New York", D("0.47")),
        ("2025-02", "Boutique Paris", D("-77.98")), ("2025-02", "Boutique Tokyo", D("144.00"))]
    assert [tuple(r) for r in kpis.products_by_quantity(facts).collect()] == [
        ("Chemise", 6), ("Sac", 4), ("Hat", 1), ("Shirt", 1)]
    assert [tuple(r) for r in kpis.products_by_revenue(facts).collect()] == [
        ("Chemise", D("164.43")), ("Sac", D("66.02")), ("Shirt", D("9.30")), ("Hat", D("0.47"))]


def test_labels_fall_back_independently(facts):
    rows = {(r.store_id, r.sale_id): (r.product_name, r.category) for r in facts.collect()}
    assert rows[("new_york", 2)] == ("Shirt", "Sport")
    assert rows[("new_york", 3)] == ("Hat", "Accessoires")


def test_missing_rate_keeps_quantities(spark):
    inp = fx.golden_inputs(spark, rates=[("EUR", 1.0), ("USD", 0.93)])
    f = pipeline.sales_facts(inp, RUN)
    tokyo = [r for r in kpis.monthly_store_revenue(f).collect() if r.store_name == "Boutique Tokyo"]
    assert all(r.revenue_eur is None for r in tokyo)
    assert dict(kpis.products_by_quantity(f).collect())["Sac"] == 4


def test_rate_restatement_rounds_per_row(spark):
    inp = fx.golden_inputs(spark, rates=[("EUR", 1.0), ("USD", 0.95), ("JPY", 0.006)])
    f = pipeline.sales_facts(inp, RUN)
    assert {r.sale_id: r.amount_eur for r in f.collect() if r.store_id == "new_york"}[1] == D("48.45")


def test_conflicting_catalogue_fails(spark):
    cat = fx.CATALOGUE + [("Shirt", "Clothing", "Tee", "Vêtements")]
    with pytest.raises(CatalogueConflict, match="Shirt"):
        pipeline.sales_facts(fx.golden_inputs(spark, catalogue=cat), RUN)


def test_exact_repeat_in_catalogue_is_one_entry(spark):
    cat = fx.CATALOGUE + [fx.CATALOGUE[0]]
    assert pipeline.sales_facts(fx.golden_inputs(spark, catalogue=cat), RUN).count() == 9


def test_rate_with_too_many_decimals_fails(spark):
    with pytest.raises(InvalidRate):
        rates_table(spark.createDataFrame([("USD", 0.1234567)], "currency string, rate_to_eur double"))
    assert rates_table(spark.createDataFrame([("SEK", 0.087)], "currency string, rate_to_eur double")) \
        .first().rate == D("0.087000")


def test_resend_with_new_quantity_updates_one_row(spark):
    corr = "landing/boutique_new_york/sales_2025-02_corr.csv"
    feed = fx.FEED_EN + [(corr, "1", "2025-01-15", "Shirt", "Clothing", "25.50", "3")]
    landing = fx.LANDING + [(corr, "new_york", "landing", "sales_2025-02_corr.csv", 50,
                             fx.T0 + dt.timedelta(days=1), fx.ENGLISH_HEADER)]
    f = pipeline.sales_facts(fx.golden_inputs(spark, feed_en=feed, landing=landing), RUN)
    assert f.count() == 9
    assert {(r.store_id, r.sale_id): r.amount_eur for r in f.collect()}[("new_york", 1)] == D("71.15")


def test_resend_with_new_date_is_a_new_key(spark):
    corr = "landing/boutique_new_york/sales_2025-02_corr.csv"
    feed = fx.FEED_EN + [(corr, "1", "2025-01-16", "Shirt", "Clothing", "25.50", "2")]
    landing = fx.LANDING + [(corr, "new_york", "landing", "sales_2025-02_corr.csv", 50,
                             fx.T0 + dt.timedelta(days=1), fx.ENGLISH_HEADER)]
    assert pipeline.sales_facts(fx.golden_inputs(spark, feed_en=feed, landing=landing), RUN).count() == 10


def test_jobs_rerun_and_null_key_rows(spark, tmp_path):
    feed = fx.FEED_EN + [(fx.NY, None, "2025-02-03", "Hat", "Accessories", "1.00", "1")]
    inp = fx.golden_inputs(spark, feed_en=feed)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    changes, checks = jobs.rerun_without_new_files(inp, wh, RUN)
    assert changes.count() == 0
    assert checks["raw_rows_appended"] == 0 and checks["ledger_entries_added"] == 0
    assert all(v for k, v in checks.items() if k.endswith("_identical"))
    assert wh.unified().count() == 10


def test_store_without_files_does_not_stop_others(spark, tmp_path):
    landing = [r for r in fx.LANDING if r[1] != "tokyo"]
    inp = fx.golden_inputs(spark, landing=landing)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    monthly = jobs.end_to_end(inp, wh, RUN)
    assert monthly.count() == 2
    assert wh.unified().where("store_id = 'tokyo'").count() == 0


def test_resume_after_stop_loads_each_line_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    out = {r.path: r.lines for r in jobs.resume_after_stop(fx.golden_inputs(spark), wh, RUN).collect()}
    assert out == {fx.NY: 3, fx.PA: 3, fx.TK: 3}


def test_swapped_header_is_rejected(spark, tmp_path):
    swapped = "Sale_Date,ID_Sale,Product_Name,Category,Unit_Price,Quantity"
    landing = [fx.LANDING[0][:6] + (swapped,)] + fx.LANDING[1:]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    report = {r.path: (r.status, r.lines, r.reason)
              for r in jobs.ingest(fx.golden_inputs(spark, landing=landing), wh, RUN).collect()}
    assert report[fx.NY] == ("rejected", 0, "header_mismatch")
    assert report[fx.PA] == ("loaded", 3, None)
