"""Remove passages that already stand in an earlier document, by suffix arrays.

A 50-byte string is routed by the smallest hash among the 20-byte strings
inside it (its anchor).  Equal strings have equal anchors, and neighbouring
strings mostly share one, so a text falls into runs of about 20 strings.  Only
anchors found in several documents matter.  Their runs meet in one task, which
sorts all suffixes in two stages and reads repeats off adjacent common prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from retailflow.llm.suffixes import agree, suffix_array, words_at
from retailflow.llm.words import mixed
from retailflow.llm.working import stored, table
from retailflow.operators.joins import broadcast_if_small

PASSAGE = 50
_ANCHOR = 20
_CONTEXT = 15
# Anchors of more documents than this are routed by the text around them as well.
CROWDED = 1000
_BLOCK_BYTES = 4 << 20
_ROWS = 10_000
_DIGEST = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_text binary"


def without_repeated_passages(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_text (UTF-8 bytes).

    A byte goes when a 50-byte string over it also starts in a document with a
    smaller doc_id.  Strings are judged on the input and overlaps count; matches
    never cross documents.  A null text is empty.  Rows without doc_id have
    no place in the order and stay whole.  Where rows repeat a doc_id, equal texts
    are cut alike; of different texts only the one with the smallest checksum
    takes part and the others stay whole.  Other columns are ignored.

    Exact copies of a text are settled by checksum, so a large group of them
    costs one text.  kept_text may end within a character, as matches are of bytes.
    """
    docs = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    numbered = docs.where("doc_id is not null")
    sums = stored(numbered.select("doc_id", F.md5("text").alias("sum"), F.octet_length("text").alias("size"))
                  .groupBy("doc_id").agg(F.min("sum").alias("sum"), F.max("size").alias("size")), "checksums")
    firsts = sums.groupBy("sum").agg(F.min("doc_id").alias("first"))
    copies = stored(sums.join(firsts, "sum").where("doc_id > first").select("doc_id", "size"), "copies")

    single = numbered.join(broadcast_if_small(copies.select("doc_id")), "doc_id", "left_anti")
    anchors = single.mapInArrow(_anchors, "anchor bigint, doc_id bigint")
    around = Window.partitionBy("anchor")
    shared = (anchors.select("anchor", "doc_id", F.min("doc_id").over(around).alias("low"),
                             F.max("doc_id").over(around).alias("high"), F.count("*").over(around).alias("n"))
              .where("low < high").groupBy("doc_id")
              .agg(F.collect_list("anchor").alias("anchors"),
                   F.collect_list(F.when(F.col("n") > CROWDED, F.col("anchor"))).alias("crowded")))
    runs = (numbered.join(shared, "doc_id").select("doc_id", "text", "anchors", "crowded")
            .mapInArrow(_runs, "route bigint, run binary, doc_id bigint, start int"))
    found = stored(runs.repartition("route").sortWithinPartitions("route", "run", "doc_id")
                   .mapInArrow(_repeats, "doc_id bigint, start int, stop int, passage binary"), "repeats")
    open_ones = found.where("passage is not null")
    least = open_ones.groupBy("passage").agg(F.min("doc_id").alias("least"))
    repeats = (found.where("passage is null").drop("passage")
               .union(open_ones.join(least, "passage").where("doc_id > least").select("doc_id", "start", "stop")))
    whole = copies.where(F.col("size") >= PASSAGE).select("doc_id", F.lit(0).alias("start"), F.col("size").alias("stop"))
    cuts = (repeats.union(whole).groupBy("doc_id")
            .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops"))
            .join(sums.select("doc_id", "sum"), "doc_id"))
    none = F.lit(None).cast("array<int>")
    cut = (numbered.join(cuts, "doc_id", "left").withColumn("own", F.md5("text") == F.col("sum"))
           .select("doc_id", "text", F.when(F.col("own"), F.col("starts")).alias("starts"),
                   F.when(F.col("own"), F.col("stops")).alias("stops")))
    unnumbered = docs.where("doc_id is null").select("doc_id", "text", none.alias("starts"), none.alias("stops"))
    return cut.union(unnumbered).mapInArrow(_cut, f"doc_id bigint, {_DIGEST}")


class _Routes:
    """Anchors of every 50-byte string in some texts, laid end to end."""

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array([len(t) for t in texts])
        self.ends = np.cumsum(self.sizes)
        self.bytes = b"".join([*texts, bytes(64)])
        n = len(self.bytes) - 64
        self.words = words = np.ndarray((n + 32,), "<u8", self.bytes, strides=(1,)).astype(np.uint64)
        h = words[:n] * np.uint64(0x9E3779B97F4A7C15)
        h ^= words[8:n + 8] * np.uint64(0xBF58476D1CE4E5B9)
        h ^= words[_ANCHOR - 8:n + _ANCHOR - 8] * np.uint64(0x94D049BB133111EB)
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        self.hashes = h
        inside = PASSAGE - _ANCHOR + 1
        span = 1
        while 2 * span <= inside:
            h = np.minimum(h[:-span], h[span:])
            span *= 2
        self.least = np.minimum(h[:span - inside], h[inside - span:])
        self.doc = np.repeat(np.arange(len(texts)), self.sizes)[:len(self.least)]
        self.valid = np.arange(len(self.least)) + PASSAGE <= self.ends[self.doc]


def _batch_texts(batch: pa.RecordBatch, size: int = 2 << 20) -> Iterator[tuple[list[int], list[bytes], list[int]]]:
    """The documents long enough to matter, in groups of bounded size, with their row numbers."""
    ids, texts, rows, total = [], [], [], 0
    for row, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text"))):
        text = text.as_py().encode("utf-8", "surrogatepass")
        if len(text) >= PASSAGE:
            ids.append(doc_id), texts.append(text), rows.append(row)
            total += len(text)
        if total >= size:
            yield ids, texts, rows
            ids, texts, rows, total = [], [], [], 0
    if ids:
        yield ids, texts, rows


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for ids, texts, _ in _batch_texts(batch):
            r = _Routes(texts)
            at = np.flatnonzero(r.valid)
            least, doc = r.least[at], r.doc[at]
            new = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (doc[1:] != doc[:-1])))
            yield pa.record_batch([pa.array(least[new].view(np.int64)), pa.array(np.array(ids)[doc[new]])],
                                  names=["anchor", "doc_id"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut out the runs of 50-byte strings that share an anchor with another document."""
    names = ["route", "run", "doc_id", "start"]
    for batch in batches:
        wanted, crowded = batch.column("anchors"), batch.column("crowded")
        for ids, texts, rows in _batch_texts(batch):
            r = _Routes(texts)
            starts = r.ends - r.sizes
            for k, row in enumerate(rows):
                a, b = starts[k], r.ends[k] - PASSAGE + 1
                least = r.least[a:b]
                found = np.isin(least, wanted[row].values.to_numpy().view(np.uint64))
                edges = np.flatnonzero(np.diff(np.concatenate([[False], found, [False]]).astype(np.int8)))
                busy = np.unique(crowded[row].values.to_numpy().view(np.uint64))
                out = []
                for low, high in zip(edges[::2], edges[1::2]):
                    turns = np.flatnonzero(least[low + 1:high] != least[low:high - 1]) + low + 1
                    for i, j in zip([low, *turns], [*turns, high]):
                        if len(busy) and busy[min(np.searchsorted(busy, least[i]), len(busy) - 1)] == least[i]:
                            out.extend(_by_context(r, a + i, a + j))
                        else:
                            out.append((least[i], a + i, a + j))
                if out:
                    yield pa.record_batch([
                        pa.array(np.array([o[0] for o in out], np.uint64).view(np.int64)),
                        pa.array([r.bytes[i:j + PASSAGE - 1] for _, i, j in out], pa.binary()),
                        pa.array([ids[k]] * len(out), pa.int64()),
                        pa.array([i - a for _, i, _ in out], pa.int32())], names=names)


def _by_context(r: _Routes, low: int, high: int) -> list[tuple[int, int, int]]:
    """Split a run around its anchors so that the bytes before or after an anchor take part in the route.

    Each string of the run holds its first anchor and at least 15 more bytes on
    one side of it.  Strings that differ there then go to different tasks.
    """
    out, least = [], r.least[low]
    while low < high:
        anchor = low + int(np.argmax(r.hashes[low:low + PASSAGE - _ANCHOR + 1] == least))
        stop = min(high, anchor + 1)
        middle = min(max(low, anchor - _CONTEXT + 1), stop)
        for i, j, side in ((low, middle, anchor - _CONTEXT), (middle, stop, anchor + _ANCHOR)):
            if i < j:
                near = np.array([r.words[side], r.words[side + _CONTEXT - 8]], np.uint64)
                mark = mixed(near * np.array([3, 5], np.uint64))
                out.append((mixed((mark[:1] ^ (mark[1:] << np.uint64(1))) + np.array([least], np.uint64))[0], i, j))
        low = stop
    return out


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Where documents repeat a string of an earlier one; rows come sorted by route, run and doc_id.

    Of equal runs only the first document's is sorted; the others are repeats as
    they stand.  A route with a single different run needs no sort.

    A route too large for one block is cut into several.  Each of them also gives its different
    strings (passage) where its smallest doc_id has them, as another block may hold them earlier.
    """
    block, group, size, held, out = [], [], 0, 0, []
    route = run = first = None
    parted = False
    for batch in batches:
        for r, text, doc_id, start in zip(*(batch.column(c).to_pylist() for c in ("route", "run", "doc_id", "start"))):
            if r != route:
                if parted and group:
                    yield from _earlier(group, parted)
                elif len(group) > 1:
                    block += group
                    size += held
                group, held, route, run, parted = [], 0, r, None, False
                if size >= _BLOCK_BYTES:
                    yield from _earlier(block)
                    block, size = [], 0
            if text == run and doc_id > first:
                out.append((doc_id, start, start + len(text), None))
                continue
            if text != run:
                run, first = text, doc_id
            group.append((text, doc_id, start))
            held += len(text)
            if held >= _BLOCK_BYTES:
                parted = True
                yield from _earlier(group, parted)
                group, held = [], 0
        if out:
            yield _found(*zip(*out))
            out = []
    if parted and group:
        yield from _earlier(group, parted)
    elif len(group) > 1:
        block += group
    if block:
        yield from _earlier(block)


def _found(doc_ids, starts, stops, passages) -> pa.RecordBatch:
    return pa.record_batch([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(stops, pa.int32()),
                            pa.array(passages, pa.binary())], names=["doc_id", "start", "stop", "passage"])


def _earlier(block: list[tuple[bytes, int, int]], parted: bool = False) -> Iterator[pa.RecordBatch]:
    """Stretches of the block's runs that an earlier document in the block holds as well.

    For a parted route, also each different string at its places in the block's first document that has it.
    """
    joined = b"".join(b[0] for b in block)
    text = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(b[0]) for b in block])
    ends = np.cumsum(sizes)
    words = words_at(text)
    order = suffix_array(text, words, PASSAGE)
    owner = np.repeat(np.arange(len(block)), sizes)[order]
    within = order + PASSAGE <= ends[owner]
    order, owner = order[within], owner[within]
    docs = np.array([b[1] for b in block])[owner]
    heads = np.flatnonzero(~agree(order, words, PASSAGE))
    least = np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(order))))
    hit = np.zeros(len(text) + 1, bool)
    hit[order[docs > least]] = True
    out = []
    for i in np.unique(owner[docs > least]):
        text_run, doc_id, start = block[i]
        low = ends[i] - sizes[i]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[low:ends[i]], [False]]).astype(np.int8)))
        out += [(doc_id, int(start + a), int(start + b + PASSAGE - 1), None) for a, b in zip(edges[::2], edges[1::2])]
    if out:
        yield _found(*zip(*out))
    if parted:
        firsts = np.flatnonzero(docs == least)
        shift = np.array([b[2] for b in block]) - (ends - sizes)
        for at in range(0, len(firsts), _ROWS):
            some = firsts[at:at + _ROWS]
            places, starts = order[some], order[some] + shift[owner[some]]
            yield _found(docs[some], starts, starts + PASSAGE, [joined[i:i + PASSAGE] for i in places])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, starts, stops in zip(*(batch.column(c) for c in ("text", "starts", "stops"))):
            text = text.as_py().encode("utf-8", "surrogatepass")
            kept, at, spans = [], 0, 0
            reach = -1
            if starts.is_valid:
                a, b = starts.values.to_numpy(), stops.values.to_numpy()
                for i in np.argsort(a, kind="stable"):
                    if a[i] > reach:
                        kept.append(text[at:a[i]])
                        spans += 1
                    reach = at = max(reach, b[i])
            kept.append(text[max(at, 0):])
            left = b"".join(kept)
            rows.append((len(text), len(text) - len(left), spans, left))
        yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(
            zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_text"])


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What passage removal leaves of every document in the `documents` table, as checksums."""
    cut = without_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))
