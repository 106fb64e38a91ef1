"""Mine hard negatives: vectors of another label that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from retailflow.llm.working import stored
from retailflow.operators.joins import broadcast_if_small

# Components are scored as whole numbers of this fraction.
SCALE = 256
# Scores of larger components might pass 64 bits.
MOST_COMPONENT = 1 << 20
# One-bit codes for each vector: every code describes what the ones before it leave over.
_CODES = 6
# Bits for each component of an anchor in the estimates.
_PLANES = 6
# Rows and anchors are compared in blocks of about this size, and so many anchors or exact pairs at a time.
_BLOCK = 4096
_TILE = 64
_PAIRS = 1 << 16
_BROADCAST_BLOCKS = 32
_POSITIVES = "array<struct<positive_id:bigint,score:bigint>>"
_ROW_BLOCK = "ids binary, labels binary, vectors binary, codes binary, alignments binary, leftovers binary"
_ANCHOR_BLOCK = "anchor_block int, anchor_ids binary, anchor_labels binary, anchor_vectors binary, positives binary"


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    `vectors` has vec_id, embedding and label; `anchors` is a condition on vec_id.  A
    score is the inner product of floor(256 x) over the components.  An anchor's positives are the
    best other rows of its label.  Each positive gets the best rows of other
    labels that score `least` to `most` percent of it.  Ties go to the smaller vec_id.

    Every row is compared with every anchor, in blocks.  One-bit codes of the
    rotated row and their stored alignments with it estimate the score by bit
    counts.  What the codes leave over bounds the error (Cauchy-Schwarz), so a row
    is scored exactly unless its interval rules it out, and none is lost.

    Rows with a null vec_id, label or vector or with a null or non-finite component take no
    part.  Of rows that repeat a vec_id the least by label and vector counts.
    Shorter vectors are filled up with zeros.  Components of 2^20 or more are an error.
    """
    valid = vectors.where("vec_id is not null and label is not null and embedding is not null").where(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    rows = stored(valid.groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row")).select(
        "vec_id", F.col("row.label").cast("bigint").alias("label"),
        F.transform("row.embedding", lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")), "vectors")
    count, width, largest = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(F.greatest(
        F.array_max("vector"), -F.array_min("vector")))).first()
    if (largest or 0) > MOST_COMPONENT * SCALE:
        raise ValueError(f"a component has an absolute value above {MOST_COMPONENT}")
    width = 64 * max(1, ceil((width or 0) / 64))
    indexed = stored(_blocks(rows, count, lambda group: _packed_rows(group, width), _ROW_BLOCK), "row_blocks")
    questions = rows.where(anchors).select(F.col("vec_id").alias("anchor_id"), "label", "vector")

    def compared(asked: DataFrame, best, columns: str) -> DataFrame:
        asked = stored(asked, "anchors")
        asked_blocks = stored(_blocks(asked, asked.count(), lambda group: _packed_anchors(group, width), _ANCHOR_BLOCK), "anchor_blocks")
        last = asked_blocks.agg(F.coalesce(F.max("anchor_block"), F.lit(0))).first()[0]
        return (indexed.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(last))))
                .join(broadcast_if_small(asked_blocks, _BROADCAST_BLOCKS), "anchor_block")
                .mapInArrow(lambda batches: _compared(batches, width, best), columns))

    near = compared(questions.withColumn("positives", F.array().cast(_POSITIVES)),
                    lambda a, b: _best_positives(a, b, positives), "anchor_id bigint, positive_id bigint, score bigint")
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "positive_id")
    chosen = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives)
    answered = questions.join(chosen.groupBy("anchor_id").agg(
        F.collect_list(F.struct("positive_id", "score")).alias("positives")), "anchor_id")
    below = compared(answered, lambda a, b: _best_negatives(a, b, negatives, least, most),
                     "anchor_id bigint, positive_id bigint, positive_score bigint, negative_id bigint, negative_score bigint")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (below.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def _blocks(rows: DataFrame, count: int, packed: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Rows in blocks of about _BLOCK, each packed into one row."""
    blocks = max(1, ceil(count / _BLOCK))
    place = F.pmod(F.xxhash64(rows.columns[0]), F.lit(blocks)).cast("int")
    return (rows.withColumn("block", place).repartition(blocks, "block")
            .groupBy("block").applyInPandas(packed, schema))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    filled = np.zeros((len(vectors), width), np.int32)
    for row, vector in zip(filled, vectors):
        row[:len(vector)] = vector
    return filled


def _packed_rows(group: pd.DataFrame, width: int) -> pd.DataFrame:
    """The vectors of a block with their codes, the codes' alignments and the length of what these leave over."""
    vectors = _matrix(group["vector"], width)
    left = vectors.astype(float)
    codes, alignments = [], []
    for rotation in _rotations(width):
        turned = left @ rotation
        codes.append(np.packbits(turned > 0, axis=1))
        alignments.append(np.abs(turned).mean(axis=1))
        left -= np.where(turned > 0, alignments[-1][:, None], -alignments[-1][:, None]) @ rotation.T
    # The last term is far above the rounding errors of the estimates.
    leftovers = np.linalg.norm(left, axis=1) + 1e-9 * np.linalg.norm(vectors.astype(float), axis=1)
    return pd.DataFrame([[group["vec_id"].to_numpy(np.int64).tobytes(), group["label"].to_numpy(np.int64).tobytes(), vectors.tobytes(),
                          np.stack(codes).tobytes(), np.stack(alignments).tobytes(), leftovers.tobytes()]],
                        columns=["ids", "labels", "vectors", "codes", "alignments", "leftovers"])


def _packed_anchors(group: pd.DataFrame, width: int) -> pd.DataFrame:
    positives = [(row, p["positive_id"], p["score"]) for row, found in enumerate(group["positives"]) for p in found]
    return pd.DataFrame([[group["block"].iloc[0], group["anchor_id"].to_numpy(np.int64).tobytes(), group["label"].to_numpy(np.int64).tobytes(),
                          _matrix(group["vector"], width).tobytes(), np.array(positives, np.int64).tobytes()]],
                        columns=["anchor_block", "anchor_ids", "anchor_labels", "anchor_vectors", "positives"])


@cache
def _rotations(width: int) -> list[np.ndarray]:
    random = np.random.default_rng(width)
    return [np.linalg.qr(random.standard_normal((width, width)))[0] for _ in range(_CODES)]


class _Rows(NamedTuple):
    """A block of rows; `codes` and `alignments` have one entry for each code of a row."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    alignments: np.ndarray
    leftovers: np.ndarray

    def only(self, rows: np.ndarray) -> _Rows:
        return _Rows(self.ids[rows], self.labels[rows], self.vectors[rows], self.codes[:, rows],
                     self.alignments[:, rows], self.leftovers[rows])


class _Anchors(NamedTuple):
    """A block of anchors; `positives` holds anchor row, vec_id and score."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positives: np.ndarray


def _compared(batches: Iterator[pa.RecordBatch], width: int, best: Callable[[_Anchors, _Rows], Iterator[pa.RecordBatch]]):
    for batch in batches:
        for row in batch.to_pylist():
            numbers = lambda name, kind=np.int64: np.frombuffer(row[name], kind)
            rows = _Rows(numbers("ids"), numbers("labels"), numbers("vectors", np.int32).reshape(-1, width),
                         numbers("codes", np.uint64).reshape(_CODES, -1, width // 64),
                         numbers("alignments", float).reshape(_CODES, -1), numbers("leftovers", float))
            anchors = _Anchors(numbers("anchor_ids"), numbers("anchor_labels"),
                               numbers("anchor_vectors", np.int32).reshape(-1, width), numbers("positives").reshape(-1, 3))
            yield from best(anchors, rows)


def _estimates(anchors: np.ndarray, rows: _Rows) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of every anchor and row."""
    middle = np.zeros((len(anchors), len(rows.ids)))
    error = np.linalg.norm(anchors.astype(float), axis=1)[:, None] * rows.leftovers
    width = anchors.shape[1]
    for rotation, codes, alignment in zip(_rotations(width), rows.codes, rows.alignments):
        turned = anchors @ rotation
        most = np.abs(turned).max(axis=1, keepdims=True) + 1e-9
        step = 2 * most / ((1 << _PLANES) - 1)
        levels = np.rint((turned + most) / step).astype(np.int64)
        common = np.zeros(middle.shape, np.int32)
        for plane in range(_PLANES):
            bits = np.packbits(levels >> plane & 1, axis=1).view(np.uint64)
            for word in range(width // 64):
                common += np.bitwise_count(bits[:, word, None] & codes[:, word]).astype(np.int32) << plane
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        middle += alignment * (step * (2 * common - levels.sum(axis=1, keepdims=True)) - most * (2 * ones - width))
        error += alignment * np.abs(turned - (levels * step - most)).sum(axis=1, keepdims=True)
    return middle - error, middle + error


def _nth_largest(values: np.ndarray, n: int) -> np.ndarray:
    if values.shape[1] < n:
        return np.full((len(values), 1), -np.inf)
    return np.partition(values, -n, axis=1)[:, -n, None]


def _scored(anchors: np.ndarray, rows: _Rows, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and exact score of the pairs that are kept."""
    a, b = np.nonzero(kept)
    score = [np.einsum("ij,ij->i", anchors[a[i:i + _PAIRS]].astype(np.int64), rows.vectors[b[i:i + _PAIRS]].astype(np.int64))
             for i in range(0, len(a), _PAIRS)]
    return a, b, np.concatenate(score) if score else np.empty(0, np.int64)


def _first(a: np.ndarray, ids: np.ndarray, score: np.ndarray, n: int) -> np.ndarray:
    """Where the first `n` pairs of each anchor are: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -score, a))
    ordered = a[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < n]


def _best_positives(anchors: _Anchors, rows: _Rows, n: int) -> Iterator[pa.RecordBatch]:
    for label in np.intersect1d(anchors.labels, rows.labels):
        same = rows.only(np.flatnonzero(rows.labels == label))
        asked = np.flatnonzero(anchors.labels == label)
        for tile in np.split(asked, range(_TILE, len(asked), _TILE)):
            low, high = _estimates(anchors.vectors[tile], same)
            itself = anchors.ids[tile, None] == same.ids
            low[itself] = high[itself] = -np.inf
            a, b, score = _scored(anchors.vectors[tile], same, (high >= _nth_largest(low, n)) & ~itself)
            best = _first(a, same.ids[b], score, n)
            yield pa.record_batch([anchors.ids[tile][a[best]], same.ids[b[best]], score[best]],
                                  names=["anchor_id", "positive_id", "score"])


def _best_negatives(anchors: _Anchors, rows: _Rows, n: int, least: int, most: int) -> Iterator[pa.RecordBatch]:
    by_anchor = anchors.positives[np.argsort(anchors.positives[:, 0], kind="stable")]
    for start in range(0, len(anchors.ids), _TILE):
        vectors = anchors.vectors[start:start + _TILE]
        low, high = _estimates(vectors, rows)
        same = anchors.labels[start:start + _TILE, None] == rows.labels
        first, last = np.searchsorted(by_anchor[:, 0], [start, start + _TILE])
        for positives in np.split(by_anchor[first:last], range(_TILE, last - first, _TILE)):
            at, target = positives[:, 0] - start, positives[:, 2, None]
            lower, upper, other = low[at], high[at], ~same[at]
            certain = other & (100 * lower >= least * target) & (100 * upper <= most * target)
            enough = _nth_largest(np.where(certain, lower, -np.inf), n)
            possible = other & (100 * upper >= least * target) & (100 * lower <= most * target) & (upper >= enough)
            a, b, score = _scored(vectors[at], rows, possible)
            right = (100 * score >= least * target[a, 0]) & (100 * score <= most * target[a, 0])
            a, b, score = a[right], b[right], score[right]
            best = _first(a, rows.ids[b], score, n)
            a, b, score = a[best], b[best], score[best]
            yield pa.record_batch([anchors.ids[start + at[a]], positives[a, 1], positives[a, 2], rows.ids[b], score],
                                  names=["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])
