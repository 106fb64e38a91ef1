"""Keyed upserts and change feeds as pure DataFrame transforms.

A batch may hold a key more than once.  The row kept per key is the greatest
under a rank: the rank columns first, then every remaining column in column
order, all descending with NULLs last.  This is computed with one grouped
`max(struct(...))`.  Most keys occur once, so rows are shuffled before they are
grouped: grouping them in each task first would sort, and spill, every row to
save hardly any.

Rows with a NULL key part can never be matched by key: each is its own row.
To keep a re-applied batch idempotent, its NULL-key rows replace the target's
NULL-key rows with the same identity (by default _source_file and _ingested_at).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from retailflow.functions import month_bucket
from retailflow.model import SALE_KEY
from retailflow.operators.joins import broadcast_if_small


class DuplicateKeyError(ValueError):
    """A batch holds one key on more than one row and duplicates were refused."""


def _all_keys_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def split_null_keys(df: DataFrame, keys: list[str] = SALE_KEY) -> tuple[DataFrame, DataFrame]:
    """(rows with a complete key, rows with a NULL key part)."""
    present = _all_keys_present(keys)
    return df.where(present), df.where(~present)


def own_number(keys: list[str] = SALE_KEY) -> Column:
    """NULL for a row with a complete key, else a number that no other row has, which sets it apart."""
    return F.when(~_all_keys_present(keys), F.monotonically_increasing_id())


def collapse(df: DataFrame, keys: list[str] = SALE_KEY, rank: list[str] = (),
             on_duplicate: str = "keep_first") -> DataFrame:
    """One row per complete key (the first by the rank), plus every NULL-key row.

    on_duplicate='error' raises DuplicateKeyError if any key occurs twice.
    """
    if on_duplicate == "error":
        keyed, _ = split_null_keys(df, keys)
        dup = keyed.groupBy(*keys).count().where(F.col("count") > 1).limit(1).collect()
        if dup:
            raise DuplicateKeyError(f"key {tuple(dup[0][k] for k in keys)} occurs {dup[0]['count']} times")
    order = list(rank) + [c for c in df.columns if c not in rank and c not in keys]
    rows = df.withColumn("_alone", own_number(keys)).repartition(*keys, "_alone")
    best = rows.groupBy(*keys, "_alone").agg(F.max(F.struct(*order)).alias("_best"))
    return best.select(*[F.col(c) if c in keys else F.col("_best")[c].alias(c) for c in df.columns])


def merge(target: DataFrame | None, source: DataFrame, keys: list[str] = SALE_KEY,
          rank: list[str] = ("_source_file",), identity: list[str] = ("_source_file", "_ingested_at"),
          on_duplicate: str = "keep_first", keep_newest: bool = False, collapsed: bool = False) -> DataFrame:
    """Upsert `source` into `target` on `keys`: replace on match, insert otherwise.

    With keep_newest a matching target row stays when it ranks above the source
    row, so the result does not depend on the order in which sources are applied.

    Nothing is deleted.  The source is first collapsed to one row per key by
    `rank`, unless it is stored and `collapsed` already.  NULL-key source rows are added once each, after dropping target
    NULL-key rows with the same `identity`.
    """
    src = source if collapsed else collapse(source, keys, list(rank), on_duplicate)
    if target is None:
        return src
    src_keyed, src_null = split_null_keys(src, keys)
    tgt_keyed, tgt_null = split_null_keys(target.select(*source.columns), keys)
    cols = source.columns
    if keep_newest:
        src_keyed = collapse(tgt_keyed.unionByName(src_keyed), keys, list(rank))
    replaced = src_keyed.select(*keys)
    if collapsed and not keep_newest:
        replaced = broadcast_if_small(replaced)
    kept = tgt_keyed.join(replaced, list(keys), "left_anti").select(*cols)
    kept_null = without_identities(tgt_null, src_null, identity)
    return kept.unionByName(src_keyed).unionByName(kept_null).unionByName(src_null)


def newest_rows(rows: DataFrame, added: str, keys: list[str] = SALE_KEY, rank: list[str] = ("_ingested_at", "_source_file"),
                identity: list[str] = ("_source_file", "_ingested_at")) -> DataFrame:
    """The state of a keyed table to which batches were only added; column `added` tells when.

    It is what merging the batches with keep_newest gives, in any order.  Rows without a
    complete key stay unless a later batch has their `identity` too.
    """
    keyed, others = split_null_keys(rows, keys)
    last = others.withColumn("_last", F.max(added).over(Window.partitionBy(*identity))).where(F.col("_last") == F.col(added))
    return collapse(keyed.drop(added), keys, list(rank)).unionByName(last.drop("_last", added))


def without_identities(rows: DataFrame, new: DataFrame, identity: list[str] = ("_source_file", "_ingested_at")) -> DataFrame:
    """Rows without a complete key, less those with the `identity` of a row in `new`."""
    return rows.join(new.select(*identity).distinct(), list(identity), "left_anti").select(*rows.columns)


def differing_months(left: DataFrame, right: DataFrame, columns: list[str]) -> list[str | None]:
    """The sale months in which two tables do not hold the same rows, as far as `columns` go.

    Each table's months are reduced to a row count and two sums of row hashes, so no row is shuffled.
    """
    # A hash skips NULLs, so it also takes which columns are NULL.
    values = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    digests = [F.sum(F.xxhash64(F.lit(i), *values).cast("decimal(38,0)")) for i in range(2)]
    found = [{tuple(r) for r in rows.groupBy(month_bucket("sale_date").alias("month")).agg(F.count(F.lit(1)), *digests).collect()}
             for rows in (left, right)]
    return list({month for month, *_ in found[0] ^ found[1]})


def in_months(months: list[str | None]) -> Column:
    """Whether a row's sale date lies in one of the `months`; None stands for no date."""
    month, named = month_bucket("sale_date"), [m for m in months if m is not None]
    found = F.coalesce(month.isin(*named), F.lit(False)) if named else F.lit(False)
    return found | month.isNull() if None in months else found


def replaced_rows(target: DataFrame, source: DataFrame, keys: list[str] = SALE_KEY,
                  identity: list[str] = ("_source_file", "_ingested_at")) -> DataFrame:
    """The rows of `target` that merging `source` takes out: same key, or same identity without a complete key."""
    (rows, others), (new, new_others) = split_null_keys(target, keys), split_null_keys(source, keys)
    return (rows.join(new.select(*keys), list(keys), "left_semi").select(*target.columns).unionByName(
        others.join(new_others.select(*identity).distinct(), list(identity), "left_semi").select(*target.columns)))


def change_feed(before: DataFrame, after: DataFrame, keys: list[str] = SALE_KEY,
                ignore: list[str] = ("_ingested_at", "_source_file"), file: str = "_source_file") -> DataFrame:
    """Row-level changes from `before` to `after`, with `_change_type`.

    'insert' for a key only in after; 'update_preimage' and
    'update_postimage' for a key whose compared columns (all but `ignore`)
    differ; 'delete' for a key only in before.  Unchanged keys give no row.
    NULL-key rows are matched on `file` and all columns but the stamps: those only in
    after are inserts, those only in before are deletes.
    """
    cols = after.columns
    compare = [c for c in cols if c not in ignore]
    b_keyed, b_null = split_null_keys(before.select(*cols), keys)
    a_keyed, a_null = split_null_keys(after, keys)
    b = b_keyed.select(*[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_in_b"))
    a = a_keyed.select(*[F.col(c).alias(f"a_{c}") for c in cols], F.lit(True).alias("_in_a"))
    joined = b.join(a, [b[f"b_{k}"] == a[f"a_{k}"] for k in keys], "full_outer")

    def image(prefix: str, kind: str) -> Column:
        return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in cols], F.lit(kind).alias("_change_type"))

    in_a, in_b = F.col("_in_a").isNotNull(), F.col("_in_b").isNotNull()
    changed = ~reduce(lambda x, y: x & y, [F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}")) for c in compare])
    images = (F.when(in_a & ~in_b, F.array(image("a_", "insert")))
              .when(in_b & ~in_a, F.array(image("b_", "delete")))
              .when(changed, F.array(image("b_", "update_preimage"), image("a_", "update_postimage"))))
    keyed = joined.select(F.explode(images).alias("_c")).select("_c.*")

    match = [c for c in cols if c not in ignore or c == file]
    inserts = _unmatched(a_null, b_null, match).withColumn("_change_type", F.lit("insert"))
    deletes = _unmatched(b_null, a_null, match).withColumn("_change_type", F.lit("delete"))
    return keyed.unionByName(inserts).unionByName(deletes)


def _unmatched(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of `left` with no row of `right` equal on `cols` (NULL equals NULL)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = [left[c].eqNullSafe(r[f"_r_{c}"]) for c in cols]
    return left.join(r, cond, "left_anti")
