"""What large steps shuffle: a line's own values and numbers, never what all lines of a file or store share."""

import re

from retailflow.model import SALE_KEY, UNIFIED_SCHEMA
from retailflow.operators.approx import audit_sample
from retailflow.operators.upsert import differing_months, in_months
from retailflow.plans import jobs, pipeline, queries, runs
from retailflow.sources import warehouse
from retailflow.sources.warehouse import Warehouse

from tests import fixtures as fx


def shuffled(df, column):
    """The columns of each shuffle that carries `column`."""
    plan = df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    found = [{name.split("#")[0] for name in columns.split(", ")} for columns in inputs]
    return [columns for columns in found if column in columns]


def test_file_replay_shuffles_each_line_once(spark, monkeypatch):
    monkeypatch.setattr(runs, "read_inputs", lambda spark, folder: fx.golden_inputs(spark, feed_en=fx.FEED_EN + [(fx.NY, None, *fx.FEED_EN[0][2:])]))
    found = runs.incremental_file_replay(spark, "")
    assert sorted(r.inserted for r in found.collect()) == [3, 3, 4]
    per_line = shuffled(found, "quantity")
    assert per_line and all(not columns & {"_source_file", "city", "country", "currency"} for columns in per_line)


def test_unified_sales_shuffle_no_file_or_store_texts(spark):
    sales = pipeline.unified_sales(fx.golden_inputs(spark), fx.T0)
    per_line = shuffled(sales, "quantity")
    assert len(per_line) == 1 and not per_line[0] & {"_source_file", "store_name", "city", "country", "currency", "_best"}


def test_change_feed_compares_numbers(spark, monkeypatch):
    monkeypatch.setattr(queries, "read_inputs", lambda spark, folder: fx.golden_inputs(spark))
    monkeypatch.setattr(queries, "CHANGE_FEED_CUTOFF", fx.T0 + fx.dt.timedelta(minutes=1))
    changes = queries.change_feed_report(spark, "")
    assert sorted((r.store_id, r._change_type) for r in changes.collect()) == [("paris", "insert")] * 3 + [("tokyo", "insert")] * 3
    compared = shuffled(changes, "b_quantity") + shuffled(changes, "a_quantity")
    assert compared and all(not columns & {"a_city", "b_city", "a__source_file", "b__source_file"} for columns in compared)


def test_publishing_does_not_pick_rows_again(spark, tmp_path, monkeypatch):
    inputs, wh = fx.golden_inputs(spark), Warehouse(spark, str(tmp_path))
    wh.upsert("unified", pipeline.unified_sales(inputs, fx.T0), UNIFIED_SCHEMA, pipeline.UNIFIED_RANK, collapsed=True)
    monkeypatch.setattr(warehouse, "collapse", None)
    assert jobs.publish(inputs, wh, fx.T0).count() == 9


def test_large_upsert_keeps_the_rows_it_does_not_replace(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    sales = pipeline.unified_sales(fx.golden_inputs(spark), fx.T0)
    wh.upsert("unified", sales, UNIFIED_SCHEMA, pipeline.UNIFIED_RANK)
    answers = iter([False, True])
    monkeypatch.setattr(warehouse, "is_small", lambda df: next(answers))
    new = sales.where("sale_id > 1").withColumn("quantity", sales.quantity + 100)
    stored = wh.upsert("unified", new, UNIFIED_SCHEMA, pipeline.UNIFIED_RANK).collect()
    assert next(answers, None) is None and len(stored) == 9
    assert all((r.quantity > 90) == (r.sale_id > 1) for r in stored)


def test_restated_facts_are_written_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(Warehouse, "_clear_staging", lambda self: None)
    feed = fx.FEED_EN + [(fx.NY, None, "2025-02-03", "Hat", "Accessories", "1.00", "1")]
    inputs, wh = fx.golden_inputs(spark, feed_en=feed), Warehouse(spark, str(tmp_path))
    wh.upsert("unified", pipeline.unified_sales(inputs, fx.T0), UNIFIED_SCHEMA, pipeline.UNIFIED_RANK, collapsed=True)
    jobs.publish(inputs, wh, fx.T0)
    later = fx.T0 + fx.dt.timedelta(hours=1)
    assert [r._published_at for r in jobs.publish(inputs, wh, later).select("_published_at").collect()] == [later] * 10
    staged = spark.read.option("recursiveFileLookup", True).schema("sale_id int").parquet(wh.path("_staging"))
    assert staged.count() == 0


def test_staged_rows_are_deleted_once_published(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    sales = pipeline.unified_sales(fx.golden_inputs(spark), fx.T0)
    for _ in range(2):
        assert wh.upsert("unified", sales, UNIFIED_SCHEMA, pipeline.UNIFIED_RANK).count() == 9
    assert wh.replace_keys("unified", UNIFIED_SCHEMA, sales.where("sale_id = 1"), sales.limit(0)).count() < 9
    assert (tmp_path / "_staging").exists() and not list(tmp_path.glob("_staging/**/*.parquet"))


def test_restating_some_sales_keeps_the_others(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    feed = fx.FEED_EN + [(file, None, "2025-02-03", "Hat", "Accessories", "1.00", "1") for file in (fx.NY, fx.TK)]
    sales = wh.snapshot("sales", pipeline.unified_sales(fx.golden_inputs(spark, feed_en=feed), fx.T0))
    wh.upsert("unified", sales, UNIFIED_SCHEMA, pipeline.UNIFIED_RANK)
    new = sales.where("sale_date < '2025-02-01' or store_id = 'tokyo'").withColumn("quantity", sales.quantity + 100)
    stored = wh.restate("unified", new, UNIFIED_SCHEMA).collect()
    assert len(stored) == 11 and sum(r.sale_id is None for r in stored) == 2
    assert all((r.quantity > 90) == (str(r.sale_date) < "2025-02-01" or r.store_id == "tokyo") for r in stored)


def test_a_rerun_compares_only_months_that_differ(spark, tmp_path):
    changes, _ = jobs.rerun_without_new_files(fx.golden_inputs(spark), Warehouse(spark, str(tmp_path)), fx.T0)
    assert changes.count() == 0 and not shuffled(changes, "b_quantity")


def test_months_that_differ(spark):
    schema = "sale_date date, name string, label string"
    day = fx.dt.date
    old = [(day(2025, 1, 1), "a", None), (day(2025, 2, 1), "a", None), (None, "c", "c"), (day(2025, 3, 1), "a", "b")]
    new = [(day(2025, 1, 1), None, "a"), (day(2025, 2, 1), "a", None), (None, "d", "d"), (day(2025, 4, 1), "a", "b")]
    left, right = (spark.createDataFrame(rows, schema) for rows in (old, new))
    months = differing_months(left, right, left.columns)
    assert set(months) == {"2025-01", "2025-03", "2025-04", None}
    assert left.where(in_months(months)).count() == 3 and left.where(in_months([])).count() == 0


def test_sample_is_the_same_with_known_keys(spark):
    rows = pipeline.unified_sales(fx.golden_inputs(spark, feed_en=fx.FEED_EN + [(fx.NY, None, *fx.FEED_EN[0][2:])] * 20), fx.T0)
    plain, keyed = (sorted(map(str, audit_sample(rows, 0.5, **known).collect())) for known in ({}, {"keys": SALE_KEY}))
    assert plain == keyed and 5 < len(keyed) < 25
