"""Repeat or drop documents so that every source reaches its share of a training mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from retailflow.llm.working import stored, table
from retailflow.operators.joins import broadcast_if_small
from retailflow.operators.sequence import with_sequence

# Sources in order of their names weigh so much, over and over.
SOURCE_WEIGHTS = (5, 2, 1)
# No source and no document is taken more often than this.
MOST_REPEATS = 3
_WORD = r"[^\x20\x09-\x0D]+"
# Shares of a document's words are whole numbers of this fraction, so that sums stay exact.
_PARTS = 1 << 20
# Documents that settle their shares in one task's array, on average.
_GROUP = 100


def mix_documents(documents: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_REPEATS,
                  seed: int = 0) -> DataFrame:
    """One row per document: doc_id, source, size (words), source_size, target, copies.

    The mix is as large as all documents together.  A source's `target` follows
    its weight, up to `most` times its size; what is above goes to the others by
    weight.  Each document gets the whole part of target / source_size as sure
    copies.  The fraction is settled by pivotal rounding: two documents trade
    words at random until one of them is taken wholly or not at all, and the
    other trades on.  Trades keep the words of a source and each document's
    expected copies; the last open document is rounded, so a source misses its
    target by at most half a document.  Equal tables give equal mixes.

    Null and empty texts have size 0 and no copies.  A null source is a source of
    its own and comes last.  Repeated rows count each.  Other columns are ignored.
    """
    sized = stored(documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0))
                                    .cast("bigint").alias("size")), "document_sizes")
    sources = stored(_targets(sized, weights, most), "source_targets")
    known = broadcast_if_small(sources.withColumnRenamed("source", "name"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    shares = (sized.where("size > 0").join(known, F.col("source").eqNullSafe(F.col("name")))
              .select("nth", "doc_id", "size", F.round((ratio - F.floor(ratio)) * F.col("size") * _PARTS)
                      .cast("bigint").alias("words")))
    extra = _settled(shares, seed).union(
        sized.where("size = 0").join(known, F.col("source").eqNullSafe(F.col("name")))
        .select("nth", "doc_id", "size", F.lit(0).alias("extra")))
    return (extra.join(broadcast_if_small(sources), "nth")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.when(F.col("size") > 0, F.floor(ratio) + F.col("extra")).otherwise(0).cast("int").alias("copies")))


def _targets(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """nth, source, source_size, target per source."""
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("unnamed", F.col("source").isNull())
    sources = stored(with_sequence(sizes, ["unnamed", "source"], "nth").withColumn(
        "weight", F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("nth") - 1, F.lit(len(weights))) + 1).cast("int"))),
        "source_sizes")
    rate, full = 0.0, None
    while True:
        above = F.lit(rate) * F.col("weight") > F.col("source_size") * most
        found = sources.agg(
            F.count_if(above), F.sum("source_size"), F.sum(F.when(above, F.col("source_size") * most).otherwise(0)),
            F.sum(F.when(~above, F.col("weight")))).first()
        if found[0] == full or not found[3]:
            break
        full, rate = found[0], (found[1] - found[2]) / found[3]
    return sources.select("nth", "source", "source_size", F.least(
        F.lit(rate) * F.col("weight"), (F.col("source_size") * most).cast("double")).alias("target"))


def _settled(shares: DataFrame, seed: int) -> DataFrame:
    """Round every document's open words to none or all: nth, doc_id, size, extra (0 or 1).

    Documents of one source and like size trade in groups of bounded size.  Each
    group leaves one open document, and these form the next, much smaller level.
    On the last level the sizes of a source meet, large ones first, so
    that the document left over is most likely a small one.
    """
    settled, level = [], 0
    shares = shares.withColumn("class", F.floor(2 * F.log2("size")).cast("int"))
    while True:
        counts = stored(shares.groupBy("nth", "class").agg(F.ceil(F.count("*") / _GROUP).alias("groups")), "group_counts")
        last = not counts.where("groups > 1").head(1)
        if last:
            grouped = shares.groupBy("nth")
        else:
            place = F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(level)), F.col("groups"))
            grouped = shares.join(broadcast_if_small(counts), ["nth", "class"]).groupBy("nth", "class", place.alias("group"))
        traded = stored(grouped.agg(_trades(F.sort_array(F.collect_list(F.struct(
            (-F.col("size")).alias("order"), "doc_id", "size", "words"))), seed).alias("result")), "trades")
        settled.append(traded.select("nth", F.explode("result.closed").alias("d")).select("nth", "d.*"))
        left = traded.select("nth", "result.open.*")
        if last:
            break
        shares, level = left.drop("order").withColumn("class", F.floor(2 * F.log2("size")).cast("int")), level + 1
    settled.append(left.select("nth", "doc_id", "size", (2 * F.col("words") >= F.col("size") * _PARTS).cast("int").alias("extra")))
    out = settled[0]
    for part in settled[1:]:
        out = out.union(part)
    return out


def _trades(documents: Column, seed: int) -> Column:
    """(closed, open): one document after another trades with the one still open, until either is settled."""
    start = F.struct(F.array().cast("array<struct<doc_id:bigint,size:bigint,extra:int>>").alias("closed"),
                     F.element_at(documents, 1).alias("open"))

    def trade(state: Column, new: Column) -> Column:
        old = state["open"]
        gain = F.least(old["size"] * _PARTS - old["words"], new["words"])
        loss = F.least(old["words"], new["size"] * _PARTS - new["words"])
        chance = F.pmod(F.xxhash64(old["doc_id"], new["doc_id"], F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
        moved = F.when(chance * (gain + loss) < loss, gain).otherwise(-loss)
        return F.transform(F.array(moved), lambda words: _close_one(state["closed"], old, new, words))[0]

    return F.aggregate(F.slice(documents, F.lit(2), F.greatest(F.size(documents) - 1, F.lit(0))), start, trade)


def _close_one(closed: Column, old: Column, new: Column, moved: Column) -> Column:
    def with_words(document: Column, words: Column) -> Column:
        return F.struct(document["order"].alias("order"), document["doc_id"].alias("doc_id"),
                        document["size"].alias("size"), words.alias("words"))

    def entry(document: Column, words: Column) -> Column:
        return F.array(F.struct(document["doc_id"].alias("doc_id"), document["size"].alias("size"),
                                (words > 0).cast("int").alias("extra")))

    kept, given = old["words"] + moved, new["words"] - moved
    old_is_settled = (kept == 0) | (kept == old["size"] * _PARTS)
    return F.struct(F.concat(closed, F.when(old_is_settled, entry(old, kept)).otherwise(entry(new, given))).alias("closed"),
                    F.when(old_is_settled, with_words(new, given)).otherwise(with_words(old, kept)).alias("open"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document of the `documents` table."""
    mixed = mix_documents(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
