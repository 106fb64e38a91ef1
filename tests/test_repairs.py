"""Stored history after repairs, on a few made-up files whose results are worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from retailflow.operators import kpis
from retailflow.plans import jobs
from retailflow.sources.warehouse import Warehouse

from tests import fixtures as fx

RUN = dt.datetime(2025, 6, 1)
BOTH = ("landing", "archive")
SWAPPED = "quantite,id_vente, Date_Vente,NOM_PRODUIT,Categorie,Prix_Unitaire"
DAYS = {"first": 5, "again": 40, "odd": 45, "last": 50}


def file(store, name, location="landing", header=None):
    language = "fr" if store == "paris" else "en"
    return (f"{location}/{store}/{name}.csv", store, location, f"{name}.csv", 10, dt.datetime(2025, 1, 1) + dt.timedelta(days=DAYS[name.split("_")[0]]),
            header or {"en": fx.ENGLISH_HEADER, "fr": fx.FRENCH_HEADER}[language])


# Paris sends sale 1 three times (3, then 5, then 3 pieces), the second time in a file with a swapped header.
LANDING = [file("paris", "first", "archive"), file("paris", "odd", header=SWAPPED), file("paris", "last"),
           file("new_york", "first", "archive"), file("new_york", "again", "archive")]
LANDING += [("landing/new_york/again.csv", *file("new_york", "again")[1:4], 11, dt.datetime(2025, 3, 1), fx.ENGLISH_HEADER)]
FR = [("archive/paris/first.csv", "1", "2025-01-02", "Sac", "A", "10.00", "3"), ("landing/paris/odd.csv", "1", "2025-01-02", "Sac", "A", "10.00", "5"),
      ("landing/paris/odd.csv", "2", "2025-01-03", "Sac", "A", "1.00", "1"), ("landing/paris/last.csv", "1", "2025-01-02", "Sac", "A", "10.00", "3"),
      ("landing/paris/last.csv", None, "2025-01-02", "Sac", "A", "7.00", "1")]
EN = [("archive/new_york/first.csv", "1", "2025-01-02", "Bag", "Accessories", "100.00", "1"),
      ("archive/new_york/again.csv", "2", "2025-01-09", "Bag", "Accessories", "100.00", "1"),
      ("landing/new_york/again.csv", "1", "2025-01-02", "Bag", "Accessories", "100.00", "2"),
      ("landing/new_york/again.csv", "3", "2025-02-02", "Bag", "Accessories", "50.00", "1"),
      ("landing/new_york/again.csv", None, "2025-01-02", "Bag", "Accessories", "5.00", "1")]


@pytest.fixture()
def inputs(spark):
    return fx.golden_inputs(spark, feed_en=EN, feed_fr=FR, landing=LANDING)


@pytest.fixture()
def loaded(spark, inputs, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    jobs.run_job(inputs, wh, RUN, BOTH, use_given_ledger=False, in_arrival_order=True)
    return wh


def facts(wh):
    return sorted((r.store_id, r.sale_id or 0, r.quantity, r.amount_eur) for r in wh.fact().collect())


def stored_kpis(wh):
    return {name: sorted(map(str, jobs.kpi(wh, name).collect())) for name in kpis.KPI_TABLES}


def summed_kpis(wh):
    return {name: sorted(map(str, build(wh.fact()).collect())) for name, build in kpis.KPI_TABLES.items()}


PARIS = [("paris", 0, 1, D("7.00")), ("paris", 1, 3, D("30.00"))]


def test_kpis_follow_new_files(spark, inputs, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    some = inputs.with_(landing_files=inputs.landing_files.where("location = 'archive'"))
    jobs.run_job(some, wh, RUN, BOTH, use_given_ledger=False, in_arrival_order=True)
    later = RUN + dt.timedelta(days=1)
    _, files = jobs.write_pending(inputs, wh, later, BOTH, use_given_ledger=False, in_arrival_order=True)
    jobs.record_files(wh, files, later)
    jobs.unify(inputs, wh)
    changes = {(r.kpi, r.year_month or r.product_name, r.store_name): (r.change, r.value_before, r.value_after)
               for r in jobs.publish_files(inputs, wh, files, later).collect()}
    assert changes["monthly_revenue", "2025-02", None] == ("added", None, D("46.50"))
    assert changes["monthly_store_revenue", "2025-01", "Boutique New York"] == ("changed", D("186.00"), D("283.65"))
    assert changes["products_by_quantity", "Sac", None] == ("changed", 5, 9)
    assert stored_kpis(wh) == summed_kpis(wh)
    assert jobs.publish_files(inputs, wh, files, later).count() == 0 and stored_kpis(wh) == summed_kpis(wh)
