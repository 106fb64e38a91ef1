"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import os
import string
from collections.abc import Iterator
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from retailflow.llm.working import stored, table
from retailflow.operators.joins import broadcast_if_small

CAPACITY = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
# ASCII signs that may stand around a word, and the first character after the Latin letters.
_SIGNS = string.punctuation
_LATIN_END = "\u0250"
_RANK_BITS = 44


def pack_documents(documents: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids, sequence_id, offset.

    A document is its token ids followed by id 0; only a longer one than
    `capacity` is cut, into full pieces and a rest.  `ids` holds the piece's ids
    as little-endian unsigned 32-bit numbers.  Pieces with one sequence_id fill
    that sequence without gaps from offset 0.  A null or empty text is the single
    id 0; a null doc_id is kept as it is, repeated rows are packed each, and other
    columns are ignored.  `tokenizer` is the path of a tokenizer file that every
    executor can read, by default the one in the folder TOKENIZER_DIR names.

    Only the number of pieces of each length (at most `capacity` numbers)
    reaches the driver, where minimum bin slack turns it into fill patterns.
    Each piece then finds its place from its rank among the pieces of its length.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = stored(documents.select("doc_id", "text").mapInArrow(
        lambda batches: _pieces(batches, path, capacity),
        "doc_id bigint, piece int, start bigint, length bigint, ids binary, part int, nth bigint"), "pieces")
    by_part = stored(pieces.groupBy("length", "part").count(), "piece_counts")
    counts = {r["length"]: r["n"] for r in by_part.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    place = F.pandas_udf(_placer(fill_patterns(counts, capacity)), "sequence_id bigint, offset bigint")
    return (pieces.join(broadcast_if_small(before), ["length", "part"])
            .withColumn("place", place("length", F.col("before") + F.col("nth")))
            .select("doc_id", "piece", "start", "length", "ids", "place.sequence_id", "place.offset"))


class Pattern(NamedTuple):
    """So many sequences that each hold these lengths, so often."""

    times: int
    uses: dict[int, int]


def fill_patterns(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Minimum bin slack: start each bin with the longest piece left, then fill the rest as full as possible.

    A pattern is repeated for as long as the pieces it takes are there, so the
    number of steps depends on the number of different lengths, not of pieces.
    """
    left = {length: n for length, n in counts.items() if n > 0}
    patterns = []
    while left:
        longest = max(left)
        uses = _fullest({k: n - (k == longest) for k, n in left.items()}, capacity - longest)
        uses[longest] = uses.get(longest, 0) + 1
        times = min(left[k] // n for k, n in uses.items())
        patterns.append(Pattern(times, uses))
        for k, n in uses.items():
            left[k] -= times * n
            if not left[k]:
                del left[k]
    return patterns


def _fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """The pieces with the largest total length within `room`, by a subset-sum bitset."""
    reachable, steps = 1, []
    within = (1 << (room + 1)) - 1
    for length in sorted((k for k, n in available.items() if n and k <= room), reverse=True):
        copies, chunk = min(available[length], room // length), 1
        while copies and not reachable >> room & 1:
            chunk = min(chunk, copies)
            steps.append((reachable, length, chunk))
            reachable |= reachable << (length * chunk) & within
            copies, chunk = copies - chunk, chunk * 2
        if reachable >> room & 1:
            break
    total, uses = reachable.bit_length() - 1, {}
    for before, length, chunk in reversed(steps):
        if not before >> total & 1:
            total -= length * chunk
            uses[length] = uses.get(length, 0) + chunk
    return uses


def _placer(patterns: list[Pattern]):
    """A function of (length, rank among the pieces of that length) to (sequence, offset)."""
    rows, taken, sequence = [], {}, 0
    for times, uses in patterns:
        offset = 0
        for length in sorted(uses, reverse=True):
            rank = taken.get(length, 0)
            rows.append((length << _RANK_BITS | rank, rank, uses[length], sequence, offset))
            taken[length] = rank + times * uses[length]
            offset += length * uses[length]
        sequence += times
    keys, ranks, per_sequence, first, offsets = np.array(sorted(rows), np.int64).reshape(-1, 5).T

    def place(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, (length << _RANK_BITS) | rank, side="right") - 1
        nth = rank - ranks[at]
        return pd.DataFrame({"sequence_id": first[at] + nth // per_sequence[at],
                             "offset": offsets[at] + nth % per_sequence[at] * length})

    return place


@cache
def _token_bytes(path: str) -> _WordTokens:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return _WordTokens(path)


class _Remembered(dict):
    """A value for each key seen lately; the older half goes when there are too many."""

    most = 300_000

    def keep(self, key: str, value: bytes) -> bytes:
        if len(self) >= self.most:
            for old in list(islice(self, self.most // 2)):
                del self[old]
        self[key] = value
        return value


class _PartTokens(_Remembered):
    """Token ids of parts of words, as bytes."""

    most = 500_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model

    def __missing__(self, part: str) -> bytes:
        if part.isascii() and part.isalpha() and part.islower():
            # Plain letters pass the tokenizer's other steps unchanged.
            ids = [token.id for token in self.model.tokenize(part)]
        else:
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
        return self.keep(part, np.array(ids, "<u4").tobytes())


class _WordTokens(_Remembered):
    """Token ids of blank-separated words, as bytes.

    The tokenizer drops white space and never joins characters across it, so a
    text's ids are those of its words in a row.  It ignores case and parts letters from
    signs, so a new word mostly consists of known parts.  Two things need the whole
    word: an apostrophe before letters, and "<", which may begin a special token.
    """

    def __init__(self, path: str):
        super().__init__()
        self.parts = _PartTokens(path)

    def __missing__(self, word: str) -> bytes:
        core = word.strip(_SIGNS)
        before, _, after = word.partition(core) if core else ("", "", "")
        if not core or "<" in word or before.endswith("'") or not all(
                c.lower().isalpha() and c < _LATIN_END for c in (core[0], core[-1])):
            return self.keep(word, self.parts[word])
        middle = self.parts[core.lower() if core.isascii() else core]
        return self.keep(word, (self.parts[before] if before else b"") + middle + (self.parts[after] if after else b""))

    def of(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _pieces(batches: Iterator[pa.RecordBatch], path: str, capacity: int) -> Iterator[pa.RecordBatch]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokens, part, seen = _token_bytes(path), TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
    names = ["doc_id", "piece", "start", "length", "ids", "part", "nth"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    for batch in batches:
        rows, size = [], 0
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = tokens.of(text.as_py() or "") + bytes(4)
            for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                part_ids = ids[4 * start:4 * (start + capacity)]
                length = len(part_ids) // 4
                rows.append((doc_id, piece, start, length, part_ids, part, int(seen[length])))
                seen[length] += 1
                size += len(part_ids)
            if size > 32_000_000:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
                rows, size = [], 0
        if rows:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of the `documents` table lies, with a checksum of its token ids."""
    packed = pack_documents(table(spark, folder, "documents"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")
