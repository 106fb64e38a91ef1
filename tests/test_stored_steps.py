"""Arrival numbering at the size of a large listing, and steps that must not depend on order or layout."""

import datetime as dt

from pyspark.sql import functions as F

from retailflow.operators.approx import audit_sample
from retailflow.operators.sequence import running_max_before, with_sequence
from retailflow.operators.upsert import merge
from retailflow.sources.warehouse import Warehouse


def test_sequence_and_running_max_over_many_files(spark):
    n = 8000
    files = (spark.range(n).withColumn("path", F.md5(F.col("id").cast("string")))
             .withColumn("t", F.pmod(F.xxhash64("id"), F.lit(500))).withColumn("note", F.repeat(F.lit("x"), 200)))
    rows = with_sequence(files, ["t", "path"], "n", partitions=16).select("n", "t", "path").collect()
    in_order = sorted(rows, key=lambda r: (r.t, r.path))
    assert [r.n for r in in_order] == list(range(1, n + 1))
    found = {r.id: r.m for r in running_max_before(files, "id", "t", "m", partitions=16).select("id", "m").collect()}
    most = None
    for r in files.orderBy("id").select("id", "t").collect():
        assert found[r.id] == most
        most = r.t if most is None else max(most, r.t)


def test_newest_row_wins_in_either_order(spark):
    schema = "sale_id int, store_name string, sale_date date, price int, _ingested_at timestamp, _source_file string"
    day = dt.date(2024, 1, 2)
    old = spark.createDataFrame([(1, "a", day, 10, dt.datetime(2024, 2, 1), "x"), (2, "a", day, 5, dt.datetime(2024, 2, 1), "x")], schema)
    new = spark.createDataFrame([(1, "a", day, 20, dt.datetime(2024, 3, 1), "y")], schema)
    rank = ["_ingested_at", "_source_file"]
    results = [sorted(merge(a, b, rank=rank, keep_newest=True).select("sale_id", "price").collect())
               for a, b in ((old, new), (new, old))]
    assert results[0] == results[1] == [(1, 20), (2, 5)]


def test_sample_does_not_depend_on_layout(spark):
    rows = spark.range(20000).select((F.col("id") % 7000).alias("sale_id"), F.current_timestamp().alias("_published_at"))
    drawn = [sorted(r.sale_id for r in audit_sample(rows.repartition(n), 0.05).collect()) for n in (3, 11)]
    assert drawn[0] == drawn[1] and 850 < len(drawn[0]) < 1150


def test_an_empty_raw_table_keeps_its_columns(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.create_raw("fr", "nice")
    stored = spark.read.parquet(wh.path("raw", "fr"))
    assert stored.count() == 0 and "Date_Vente" in stored.columns and "_ingested_at" in stored.columns
    assert wh.raw("fr").count() == 0


def test_stored_batches_are_not_listed_for_every_new_one(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    wh.ensure_raw("en")
    monkeypatch.setattr(wh, "_read", None)
    wh.ensure_raw("en")
