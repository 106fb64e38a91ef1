"""Small batches added beside the unified table: nothing stored is rewritten, and reading gives what upserts give."""

import datetime as dt

from pyspark.sql import functions as F

from retailflow.model import UNIFIED_SCHEMA
from retailflow.operators.upsert import change_feed, newest_rows
from retailflow.plans import pipeline
from retailflow.sources import warehouse
from retailflow.sources.warehouse import Warehouse

import tests.fixtures as fx


def _batches(spark):
    """Nine made-up sales, one of them without a number, then two corrections and a late copy that must not win."""
    first = pipeline.unified_sales(fx.golden_inputs(spark), fx.T0)
    first = first.unionByName(first.limit(1).withColumn("sale_id", F.lit(None).cast("int")))
    first = spark.createDataFrame(first.collect(), UNIFIED_SCHEMA)
    again = first.where("sale_id = 1").withColumn("quantity", F.lit(7))
    newer = again.limit(2).withColumn("_ingested_at", F.lit(fx.T0 + dt.timedelta(days=1)).cast("timestamp"))
    older = again.withColumn("_ingested_at", F.lit(fx.T0 - dt.timedelta(days=1)).cast("timestamp"))
    return first, spark.createDataFrame(newer.collect(), UNIFIED_SCHEMA), older


def test_added_batches_equal_upserts_and_rewrite_nothing(spark, tmp_path):
    added, upserted = Warehouse(spark, str(tmp_path / "a")), Warehouse(spark, str(tmp_path / "u"))
    files = set()
    for number, rows in enumerate(_batches(spark)):
        before = upserted.unified()
        before = spark.createDataFrame(before.collect() if before else [], UNIFIED_SCHEMA)
        added.add("unified", rows, UNIFIED_SCHEMA, number, ("changes", number))
        upserted.upsert("unified", rows, UNIFIED_SCHEMA, pipeline.UNIFIED_RANK, keep_newest=True)
        want = sorted(map(str, upserted.unified().collect()))
        assert sorted(map(str, added.unified().collect())) == want
        stored = {str(p) for p in (tmp_path / "a" / "added").rglob("*.parquet")}
        assert files <= stored
        files = stored
        changes = spark.read.parquet(added.path("changes")).where(F.col("_commit_version") == number).drop("_commit_version")
        feed = change_feed(before, upserted.unified())
        assert sorted(map(str, changes.select(feed.columns).collect())) == sorted(map(str, feed.collect()))
    added.add("unified", rows, UNIFIED_SCHEMA, number)
    assert sorted(map(str, added.unified().collect())) == want


def test_only_repeated_sales_are_ranked_in_a_month(spark, tmp_path, monkeypatch):
    wh, ranked = Warehouse(spark, str(tmp_path)), []
    first, newer, _ = _batches(spark)
    months = wh.add("unified", first, UNIFIED_SCHEMA, 1)
    wh.add("unified", newer, UNIFIED_SCHEMA, 2)
    want = sorted(map(str, wh.unified().collect()))
    monkeypatch.setattr(warehouse, "newest_rows", lambda rows, added: ranked.append(rows.count()) or newest_rows(rows, added))
    assert sorted(map(str, wh.unified_months(months).collect())) == want
    assert ranked == [2 * newer.count() + 1]


def test_added_rows_move_into_the_table_before_it_is_rewritten(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    first, newer, _ = _batches(spark)
    assert wh.add("unified", first.limit(0), UNIFIED_SCHEMA, 0) == [] and wh.unified().count() == 0
    wh.add("unified", first, UNIFIED_SCHEMA, 1)
    wh.upsert("unified", newer, UNIFIED_SCHEMA, pipeline.UNIFIED_RANK)
    assert wh.keyed("unified", UNIFIED_SCHEMA).count() == wh.unified().count() == first.count()
    assert wh.unified().where("quantity = 7").count() == newer.count()
    wh.add("unified", first, UNIFIED_SCHEMA, 1)
    assert wh.unified().count() == first.count() and wh.unified().where("quantity = 7").count() == newer.count()
