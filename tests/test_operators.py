"""Parsers, upsert and change-feed semantics, and brute-force checks of derived operators."""

import datetime as dt
import random
from decimal import Decimal as D

import pandas as pd
from pyspark.sql import functions as F

from retailflow.functions import parse_quantity, parse_sale_date, parse_sale_id, parse_unit_price
from retailflow.operators.sequence import running_max_before, with_sequence
from retailflow.operators.upsert import change_feed, collapse, merge
from retailflow.plans import pipeline

from tests import fixtures as fx


def _one(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


def test_parse_sale_id(spark):
    assert _one(spark, parse_sale_id, [" 12 ", "+7", "1.0", "", None, "99999999999", "-3"]) == \
        [12, 7, None, None, None, None, -3]


def test_parse_sale_date(spark):
    got = _one(spark, parse_sale_date, ["2024-02-29", "2024-02-29 00:00:00", "2024-02-29T10", "15/01/2025",
                                        "2023-02-30", "", None, "2024-03-01x"])
    assert got == [dt.date(2024, 2, 29)] * 3 + [None, None, None, None, None]


def test_parse_unit_price(spark):
    got = _one(spark, parse_unit_price, ["1.005", "-1.005", "25.5", "12,50", "4500.0", "", "99999999.995",
                                         "1e3", " 5"])
    assert got == [D("1.01"), D("-1.01"), D("25.50"), None, D("4500.00"), None, None, None, None]


def test_parse_quantity(spark):
    got = _one(spark, parse_quantity, ["3.0", "2.5", "-2.5", "2.999999999", ".5", "400", "x", "", "3000000000"])
    assert got == [3, 2, -2, 2, 0, 400, None, None, None]


SCHEMA = "sale_id int, store_name string, sale_date date, qty int, _ingested_at timestamp, _source_file string"
D1 = dt.date(2025, 1, 1)
T1, T2 = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 3)


def test_collapse_keeps_first_by_rank_with_nulls_last(spark):
    rows = [(1, "s", D1, None, T1, "a"), (1, "s", D1, 5, T1, "a"), (1, "s", D1, 9, T1, "a"),
            (None, "s", D1, 1, T1, "a"), (None, "s", D1, 1, T1, "a")]
    out = collapse(spark.createDataFrame(rows, SCHEMA), rank=["_ingested_at", "_source_file"]).collect()
    assert sorted((r.sale_id, r.qty) for r in out if r.sale_id is not None) == [(1, 9)]
    assert len([r for r in out if r.sale_id is None]) == 2


def test_merge_replaces_inserts_and_is_idempotent(spark):
    target = spark.createDataFrame([(1, "s", D1, 1, T1, "a"), (2, "s", D1, 2, T1, "a"),
                                    (None, "s", D1, 7, T2, "b")], SCHEMA)
    source = spark.createDataFrame([(2, "s", D1, 20, T2, "b"), (3, "s", D1, 3, T2, "b"),
                                    (None, "s", D1, 7, T2, "b")], SCHEMA)
    once = merge(target, source)
    twice = merge(once, source)
    want = [(1, 1), (2, 20), (3, 3), (None, 7)]
    assert sorted(((r.sale_id, r.qty) for r in once.collect()), key=str) == sorted(want, key=str)
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_change_feed_images(spark):
    before = spark.createDataFrame([(1, "s", D1, 1, T1, "a"), (2, "s", D1, 2, T1, "a")], SCHEMA)
    after = spark.createDataFrame([(1, "s", D1, 1, T2, "b"), (2, "s", D1, 5, T2, "b"),
                                   (3, "s", D1, 3, T2, "b"), (None, "s", D1, 4, T2, "b")], SCHEMA)
    got = sorted(((r.sale_id, r.qty, r._change_type) for r in change_feed(before, after).collect()), key=str)
    assert got == sorted([(2, 2, "update_preimage"), (2, 5, "update_postimage"), (3, 3, "insert"),
                          (None, 4, "insert")], key=str)


def test_with_sequence_is_dense_and_ordered(spark):
    rows = [(random.Random(7).random() * 1000 + i, f"p{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "t double, path string")
    got = sorted((r.seq, r.t) for r in with_sequence(df, ["t", "path"], "seq", partitions=5).collect())
    assert [s for s, _ in got] == list(range(1, 501))
    assert [t for _, t in got] == sorted(t for t, _ in rows)


def test_running_max_before_matches_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice([None, rng.randint(0, 100)])) for i in range(1, 301)]
    df = spark.createDataFrame(rows, "k long, v int")
    got = dict((r.k, r.m) for r in running_max_before(df, "k", "v", "m", partitions=4).collect())
    best = None
    for k, v in rows:
        assert got[k] == best
        if v is not None:
            best = v if best is None else max(best, v)


def test_harmonized_plan_is_codegen_only(spark):
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        pipeline.harmonized_lines(fx.golden_inputs(spark)).explain()
    plan = buf.getvalue()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
