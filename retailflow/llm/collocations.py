"""Find phrases whose words stand together far more often than apart."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from retailflow.llm.working import stored, table
from retailflow.operators.joins import broadcast_if_small

LEAST_COUNT = 10
PHRASES_PER_LANGUAGE = 2000
# A phrase goes if a longer one makes up this share of its occurrences.
_INSIDE_PERCENT = 50
# Bytes that end a piece of text become one that UTF-8 never uses.
_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"\xff" * 10)
# Words are numbered in so many bits, three to a 64-bit key.
_BITS = 21
_LOW = (1 << _BITS) - 1
# A hash table with more phrases is split by their second word.
_BURST = 4096
# Phrases that one task holds before it hands them on.
_HELD = 250_000
# Words of a text that are counted before the trie's size is looked at.
_STEP = 100_000
# Text for each partition that merges phrases, so that their counts fit into memory; beyond so many partitions they spill.
_SLICE_BYTES = 2_000_000
_MOST_SLICES = 50_000
# Partitions that the phrases with the same first two words are spread over.
_SPREAD = 16


def collocations(documents: DataFrame, least: int = LEAST_COUNT, top: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """Each language's best phrases: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z only) and split into pieces at punctuation and line
    ends, pieces into words at blanks and tabs.  `n` counts a language's words.  A
    phrase is 2 or 3 words found `a` >= `least` times within pieces.  Cut in two, its
    parts occur `l` and `r` times, and it scores floor(1000000 a a / (l r)) at its
    worst cut, the earliest of equal ones.  Phrases that stand inside a longer one in half of their
    occurrences or more are left out.  Ties go to the more frequent, then to the phrase that comes first.

    A null language is 'und'; null and empty texts have no words; repeated rows count each.
    """
    words = F.split("phrase", " ")
    found = stored(_phrase_counts(documents).where((F.col("a") >= least) | (F.col("phrase") == ""))
                   .withColumn("length", F.when(F.col("phrase") == "", 0).otherwise(F.size(words))), "phrases")
    longer = found.where("length > 1")
    cuts = (longer.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k"))
            .select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
                    F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right")))
    parts = broadcast_if_small(found.where("length between 1 and 2").select("lang", "phrase", "a"))
    exact = {c: F.col(c).cast("decimal(20,0)") for c in ("a", "l", "r")}
    million = F.lit(1_000_000).cast("decimal(7,0)")
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(parts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
              .withColumn("top", exact["a"] * exact["a"] * million).withColumn("bottom", exact["l"] * exact["r"])
              .withColumn("score", F.expr("top div bottom"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inside = (found.where("length = 3").select("lang", "a", F.explode(F.array(
        F.array_join(F.slice(words, 1, 2), " "), F.array_join(F.slice(words, 2, 2), " "))).alias("phrase"))
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    totals = found.where("length = 0").select("lang", F.col("a").alias("n"))
    return (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < _INSIDE_PERCENT * F.col("a"), F.lit(True)))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(broadcast_if_small(totals), "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def _phrase_counts(documents: DataFrame) -> DataFrame:
    """lang, phrase, a: how often each run of 1 to 3 words occurs; the empty phrase counts all words.

    Each task counts in a trie and hands on sorted runs, one for each partition
    that phrases with the same first two words meet in.  As such a
    prefix can be very frequent, its third words are spread over some partitions.
    """
    size = documents.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    slices = min(_MOST_SLICES, 1 + size // _SLICE_BYTES)
    runs = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda batches: _runs(batches, slices), "lang string, slice int, phrases binary, counts array<int>")
    return (runs.repartition(slices, "slice")
            .select("lang", "slice", "counts", F.posexplode(F.split(F.col("phrases").cast("string"), "\n")).alias("i", "phrase"))
            .groupBy("slice", "lang", "phrase").agg(F.sum(F.col("counts")[F.col("i")]).alias("a")).drop("slice"))


class _WordIds(dict):
    """Numbers words as they come; 0 ends a piece."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class PhraseTrie:
    """Counts runs of three words: a hash table under each first word, which bursts into one for each second word.

    A run that reaches the end of its piece holds 0 from there on, so every word
    starts exactly one run, and shorter phrases are sums over the tables below them.
    """

    def __init__(self):
        self.ids = _WordIds({b"\xff": 0})
        self.tables, self.burst = defaultdict(lambda: defaultdict(int)), set()

    def add(self, words: list[bytes]) -> None:
        """Count the run that each word starts; the last two words only end the runs before them."""
        tables, burst = self.tables, self.burst
        ids = [*map(self.ids.__getitem__, words)]
        for first, second, third in zip(ids, ids[1:], ids[2:]):
            if first:
                if not second:
                    third = 0
                if first in burst:
                    tables[first << _BITS | second][third] += 1
                else:
                    table = tables[first]
                    table[second << _BITS | third] += 1
                    if len(table) > _BURST:
                        self._split(first)

    def _split(self, first: int) -> None:
        self.burst.add(first)
        for rest, count in self.tables.pop(first).items():
            self.tables[first << _BITS | rest >> _BITS][rest & _LOW] = count

    def __len__(self) -> int:
        return sum(map(len, self.tables.values()))

    def sorted_phrases(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """All words in order, all phrases as three places in them (0: no word), packed and sorted, and their counts."""
        words = sorted(self.ids, key=lambda word: (word != b"\xff", word))
        rank = np.empty(len(words), np.int64)
        rank[np.fromiter(map(self.ids.__getitem__, words), np.int64, len(words))] = np.arange(len(words))
        sizes = np.fromiter(map(len, self.tables.values()), np.int64, len(self.tables))
        prefix = np.repeat(np.fromiter(self.tables, np.int64, len(self.tables)), sizes)
        rest = np.fromiter((k for t in self.tables.values() for k in t), np.int64, len(prefix))
        counts = np.fromiter((n for t in self.tables.values() for n in t.values()), np.int64, len(prefix))
        run = np.where(prefix > _LOW, prefix << _BITS | rest, prefix << 2 * _BITS | rest)
        run = rank[run >> 2 * _BITS] << 2 * _BITS | rank[run >> _BITS & _LOW] << _BITS | rank[run & _LOW]
        order = np.argsort(run)
        run, counts = run[order], counts[order]
        levels = [(run, counts)]
        for shift in (_BITS, 2 * _BITS, 3 * _BITS):
            starts = np.flatnonzero(np.diff(run >> shift, prepend=-1))
            levels.append((run[starts] >> shift << shift, np.add.reduceat(counts, starts)))
        # A run that ends early is already the phrase one level above.
        wanted = [phrases & _LOW << shift > 0 for (phrases, _), shift in zip(levels, (0, _BITS, 2 * _BITS))] + [slice(None)]
        phrases, counts = (np.concatenate([level[i][keep] for level, keep in zip(levels, wanted)]) for i in (0, 1))
        return pa.array([b"", *words[1:]], pa.binary()), phrases, counts


def _sorted_runs(lang: str, trie: PhraseTrie, slices: int) -> pa.RecordBatch:
    words, phrases, counts = trie.sorted_phrases()
    hashes = np.fromiter(map(crc32, words.to_pylist()), np.int64, len(words))
    first, second, third = (phrases >> shift & _LOW for shift in (2 * _BITS, _BITS, 0))
    place = (hashes[first] * 31 + hashes[second] + hashes[third] % _SPREAD) % slices
    order = np.lexsort((phrases, place))
    first, second, third, place = first[order], second[order], third[order], place[order]
    texts = pc.binary_join_element_wise(words.take(pa.array(first)), *(
        pc.if_else(pa.array(part > 0), words.take(pa.array(part)), pa.scalar(None, pa.binary())) for part in (second, third)),
        pa.scalar(b" ", pa.binary()), null_handling="skip")
    starts = np.flatnonzero(np.diff(place, prepend=-1))
    offsets = pa.array(np.append(starts, len(place)), pa.int32())
    return pa.record_batch([
        pa.array([lang] * len(starts), pa.string()), pa.array(place[starts], pa.int32()),
        pc.binary_join(pa.ListArray.from_arrays(offsets, texts), pa.scalar(b"\n", pa.binary())),
        pa.ListArray.from_arrays(offsets, pa.array(counts[order], pa.int32()))], names=["lang", "slice", "phrases", "counts"])


def _runs(batches: Iterator[pa.RecordBatch], slices: int) -> Iterator[pa.RecordBatch]:
    tries, added = defaultdict(PhraseTrie), 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            words = (text.as_py() or b"").lower().translate(_ENDS).replace(b"\xff", b" \xff ").split()
            words += [b"\xff"] * 2
            for start in range(0, len(words) - 2, _STEP):
                part = words[start:start + _STEP + 2]
                tries[lang].add(part)
                added += len(part)
                if added > _STEP:
                    added = 0
                    while tries and sum(map(len, tries.values())) > _HELD:
                        largest = max(tries, key=lambda name: len(tries[name]))
                        yield _sorted_runs(largest, tries.pop(largest), slices)
    for lang, trie in tries.items():
        if trie.tables:
            yield _sorted_runs(lang, trie, slices)


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language of the `documents` table."""
    return collocations(table(spark, folder, "documents"))
