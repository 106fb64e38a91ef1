"""Mixes of made-up documents: targets by hand, and the laws that every mix keeps."""

import collections
import random

from pyspark.sql import functions as F

from retailflow.llm.mixing import mix_documents

SCHEMA = "doc_id bigint, text string, source string, size bigint, nth int, target double"


def documents(spark, sizes):
    """`sizes`: source -> words of each of its documents."""
    rows, n = [], 0
    for source, words in sizes.items():
        for size in words:
            rows.append((n, None if size is None else " ".join(["w"] * size), source, 0, 0, 0.0))
            n += 1
    return spark.createDataFrame(rows, SCHEMA)


def test_targets_stop_at_three_times_the_source(spark):
    # 1,000 words; weights 5, 2, 1, 5.  'a' may take 30 words and None 300, so b and c share 670 as 2 to 1.
    df = documents(spark, {"a": [5, 5], "b": [10] * 50, "c": [10] * 39, None: [10] * 10})
    got = {r.source: r.target for r in mix_documents(df).select("source", "target").distinct().collect()}
    assert {k: round(v, 6) for k, v in got.items()} == {"a": 30, "b": round(670 * 2 / 3, 6), "c": round(670 / 3, 6), None: 300}


def test_sources_meet_their_targets_with_whole_documents(spark):
    rng = random.Random(5)
    sizes = {f"s{i}": [rng.choice([1, 3, 40, 200, 900]) for _ in range(400)] + [0, None] for i in range(4)}
    df = documents(spark, sizes)
    rows = mix_documents(df).collect()
    assert len(rows) == df.count() and all(0 <= r.copies <= 3 for r in rows)
    taken = collections.Counter()
    for r in rows:
        taken[r.source] += r.copies * r.size
        assert r.size > 0 or r.copies == 0
        assert r.size == 0 or abs(r.copies - r.target / r.source_size) < 1
    for source, target in {(r.source, r.target) for r in rows}:
        assert abs(taken[source] - target) <= 450
    assert sorted(rows) == sorted(mix_documents(df.repartition(7)).collect())


def test_every_document_has_the_same_chance(spark):
    df = documents(spark, {"a": [1, 2, 30, 4, 5, 60, 7, 8], "b": [50], "c": [70]})
    copies = collections.Counter()
    for seed in range(10):
        for r in mix_documents(df, seed=seed).where("source = 'a'").collect():
            copies[r.doc_id] += r.copies
            expected = 10 * r.target / r.source_size
    assert all(abs(n - expected) < 7 for n in copies.values())


def test_documents_without_words(spark):
    empty = documents(spark, {"a": [None, 0], None: [0]})
    assert [(r.size, r.target, r.copies) for r in mix_documents(empty).collect()] == [(0, 0.0, 0)] * 3
    assert mix_documents(empty.where(F.lit(False))).count() == 0
