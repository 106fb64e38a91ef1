"""Quality rules for documents, and lines that too many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from retailflow.llm.text_lines import without_lines
from retailflow.llm.words import WordHashes, windows
from retailflow.llm.working import stored, table
from retailflow.operators.joins import broadcast_if_small

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
# A line is frequent in more documents of its host than either of these allows.
MAX_LINE_DOCUMENTS = 20
MAX_LINE_PERCENT = 3
# A document is depleted when less than this much of it is left.
MIN_LEFT_PERCENT = 30

_WHITE = " \t\n\r\x0b\x0c"
_DIGITS = str.maketrans("123456789", "000000000")
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def judge_documents(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, counts, base_failed, kept, n_frequent_words, removed.

    Counts cover the whole text: words, characters in words, symbol characters,
    lines equal to an earlier line, and words inside three-word windows found more
    than once.  base_failed marks texts with fewer than 50 words or with over half
    their words repeated.  `removed` lists the numbers of the frequent lines.  A
    document is kept unless base_failed, or depleted: under 30% of its words
    are left without them.

    Lines are compared lower-cased, with digits alike and white space evened
    out.  A line is frequent when over 20 documents of the host (the `source`
    column), and over 3% of them, have it.  Documents whose lines are all alike
    count as one here, so a page with many copies does not deplete itself.

    A null or empty text has no words and fails; a null source is a host of its own; rows
    are judged one by one, also when they repeat a doc_id or have none.
    """
    judged = stored(documents.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("host"))
                    .mapInArrow(_counted, "row bigint, doc_id bigint, host string, content bigint, "
                                + "".join(f"{c} bigint, " for c in _COUNTS)
                                + "lines array<struct<number:int,hash:bigint,words:int>>"), "judged")
    hosts = judged.groupBy("host", "content").count().groupBy("host").agg(F.count("*").alias("documents"))
    lines = judged.select("row", "host", "content", F.inline("lines"))
    frequent = stored(
        lines.select("host", "hash", "content").distinct().groupBy("host", "hash").agg(F.count("*").alias("n"))
        .where(F.col("n") > MAX_LINE_DOCUMENTS).join(hosts, "host")
        .where(100 * F.col("n") > MAX_LINE_PERCENT * F.col("documents")).select("host", "hash"), "frequent_lines")
    lost = (lines.join(broadcast_if_small(frequent), ["host", "hash"]).groupBy("row")
            .agg(F.sum("words").alias("lost"), F.sort_array(F.collect_list("number")).alias("removed")))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    left = F.col("n_words") - F.col("n_frequent_words")
    return (judged.drop("lines", "host", "content").join(lost, "row", "left")
            .withColumn("base_failed", failed).withColumn("n_frequent_words", F.coalesce("lost", F.lit(0)))
            .withColumn("kept", ~failed & (100 * left >= MIN_LEFT_PERCENT * F.col("n_words")))
            .select("doc_id", *_COUNTS, "base_failed", "kept", "n_frequent_words", "removed"))


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, without the lines frequent on their host.

    Rows without doc_id cannot be told apart and stay.  Of rows that repeat a
    doc_id all go when one is rejected.
    """
    verdicts = stored(judge_documents(documents).where("doc_id is not null").select("doc_id", "kept", "removed"), "verdicts")
    rejected = verdicts.where("not kept").select("doc_id").distinct()
    lines = verdicts.where("kept and removed is not null").dropDuplicates(["doc_id"])
    return without_lines(documents.join(broadcast_if_small(rejected), "doc_id", "left_anti"), lines).select(documents.columns)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashes, row = WordHashes(), TaskContext.get().partitionId() << 40
    line = pa.struct([("number", pa.int32()), ("hash", pa.int64()), ("words", pa.int32())])
    for batch in batches:
        rows, numbers, keys, lengths, offsets = [], [], [], [], [0]
        for text in batch.column("text"):
            text = text.as_py() or ""
            words = text.encode("utf-8", "surrogatepass").split()
            lines = text.split("\n")
            full = [(i, s) for i, s in enumerate(lines) if s.strip(_WHITE)]
            blank = sum(map(text.count, _WHITE))
            first = len(keys)
            for i, s in full:
                parts = s.lower().translate(_DIGITS).split()
                keys.append(xxhash.xxh64_intdigest(" ".join(parts).encode("utf-8", "surrogatepass")))
                numbers.append(i)
                lengths.append(len(parts))
            content = xxhash.xxh64_intdigest(np.array(keys[first:], np.uint64).tobytes()) - (1 << 63)
            rows.append((row, content, len(words), len(text) - blank, sum(map(text.count, SYMBOLS)),
                         len(full) - len({s for _, s in full}), _repeated(hashes.of(words))))
            offsets.append(len(keys))
            row += 1
        inner = pa.StructArray.from_arrays([pa.array(numbers, pa.int32()), pa.array(np.array(keys, np.uint64).view(np.int64)),
                                            pa.array(lengths, pa.int32())], fields=list(line))
        counts = np.array(rows, np.int64).reshape(-1, 2 + len(_COUNTS)).T
        yield pa.record_batch(
            [pa.array(counts[0]), batch.column("doc_id").cast(pa.int64()), batch.column("host"),
             *(pa.array(c) for c in counts[1:]), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), inner)],
            names=["row", "doc_id", "host", "content", *_COUNTS, "lines"])


def _repeated(words: np.ndarray) -> int:
    """How many words lie in three-word windows found more than once."""
    if len(words) < 3:
        return 0
    found = windows(words, 3)
    order = np.argsort(found)
    same = found[order[1:]] == found[order[:-1]]
    covered = np.zeros(len(words), bool)
    for at in (order[1:][same], order[:-1][same]):
        covered[at] = covered[at + 1] = covered[at + 2] = True
    return int(covered.sum())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document in the `documents` table."""
    return judge_documents(table(spark, folder, "documents")).drop("removed")
