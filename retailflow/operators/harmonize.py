"""Harmonisation: map each feed layout onto the unified sales schema.

One code path serves every store: the store spec (boutiques) supplies the
currency and labels, the feed language picks the column names, and the
`translate` flag decides whether the catalogue lookup applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from retailflow.functions import (
    line_amount, parse_quantity, parse_sale_date, parse_sale_id, parse_unit_price,
)
from retailflow.model import FEED_COLUMNS, FEED_ROLES, HARMONIZED_COLUMNS
from retailflow.operators.joins import broadcast_if_small
from retailflow.sources.listing import accepted_files

STORE_ATTRS = ["currency", "store_name", "city", "country", "translate"]
FILE_META = ["location", "file_name", "modified_at"]


def role(language: str, name: str) -> str:
    """Raw column name of a role ('id', 'date', ...) in a feed language."""
    return FEED_COLUMNS[language][FEED_ROLES.index(name)]


def files_with_stores(files: DataFrame, stores: DataFrame) -> DataFrame:
    """Attach each file's store attributes (left join on store_id)."""
    spec = stores.select("store_id", *STORE_ATTRS)
    return files.join(broadcast_if_small(spec), "store_id", "left")


def feed_lines(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Feed rows of the given files, with the file's listing and store columns.

    `files` is a listing (with store attributes); only its rows' lines are kept,
    repeats included.
    """
    meta = files.select("path", "store_id", *[c for c in files.columns
                                              if c not in ("path", "store_id", "header", "size_bytes")])
    return feed.join(broadcast_if_small(meta), "path")


def lookup_catalogue(lines: DataFrame, catalog: DataFrame, language: str = "en") -> DataFrame:
    """Left join on exact (name, category): adds target_name, target_category, matched.

    Case, blanks and code points count; NULL on either side never matches,
    and every line is kept.  `catalog` is the validated catalog_scan relation,
    one row per key, so the row count is unchanged.
    """
    cat = catalog.select(
        F.col("source_name").alias("_src_name"), F.col("source_category").alias("_src_cat"),
        "target_name", "target_category", F.lit(True).alias("matched"))
    cond = ((lines[role(language, "product")] == cat["_src_name"])
            & (lines[role(language, "category")] == cat["_src_cat"]))
    return (lines.join(broadcast_if_small(cat), cond, "left")
            .drop("_src_name", "_src_cat")
            .withColumn("matched", F.coalesce("matched", F.lit(False))))


def harmonize(lines: DataFrame, language: str, catalog: DataFrame | None = None) -> DataFrame:
    """Typed, labelled sales rows from raw feed lines (one row per line).

    Lines must carry the store attributes (see feed_lines).  Translating stores
    take the catalogue's French name and category, each falling back alone to
    the source label when missing.  Extra columns of `lines` are kept.
    """
    name, cat = F.col(role(language, "product")), F.col(role(language, "category"))
    if catalog is not None:
        lines = lookup_catalogue(lines, catalog, language)
        translate = F.coalesce(F.col("translate"), F.lit(False))
        product = F.when(translate, F.coalesce("target_name", name)).otherwise(name)
        category = F.when(translate, F.coalesce("target_category", cat)).otherwise(cat)
    else:
        product, category = name, cat
    price = parse_unit_price(role(language, "price"))
    qty = parse_quantity(role(language, "quantity"))
    raw = {c.lower() for c in FEED_COLUMNS[language]} | {"target_name", "target_category", "matched"}
    typed = {c.lower() for c in HARMONIZED_COLUMNS}
    keep = [c for c in lines.columns if c.lower() not in raw and c.lower() not in typed]
    return lines.select(
        parse_sale_id(role(language, "id")).alias("sale_id"),
        parse_sale_date(role(language, "date")).alias("sale_date"),
        product.alias("product_name"),
        category.alias("category"),
        price.alias("unit_price"),
        qty.alias("quantity"),
        line_amount(price, qty).alias("amount"),
        "currency", "store_name", "city", "country",
        F.col("path" if "path" in lines.columns else "_source_file").alias("_source_file"),
        "store_id",
        *[c for c in keep if c not in ("currency", "store_name", "city", "country", "store_id")],
    )


def harmonized_frame(inputs, language: str, catalog: DataFrame | None, files: DataFrame | None = None) -> DataFrame:
    """Harmonised lines of accepted files of one feed, keeping file metadata.

    `files` defaults to every accepted file of the feed language; pass a
    narrower listing (e.g. one batch) to harmonise only those files.
    """
    if files is None:
        files = accepted_files(inputs.landing_files, language)
    files = files_with_stores(files, inputs.boutiques)
    lines = feed_lines(inputs.feed(language), files)
    return harmonize(lines, language, catalog if language == "en" else None)


def harmonized_lines_frame(inputs, catalog: DataFrame, files_en: DataFrame | None = None,
                           files_fr: DataFrame | None = None, extra: list[str] = ()) -> DataFrame:
    """Both feeds stacked by column name, keeping `extra` columns."""
    cols = HARMONIZED_COLUMNS + list(extra)
    en = harmonized_frame(inputs, "en", catalog, files_en).select(*cols)
    fr = harmonized_frame(inputs, "fr", None, files_fr).select(*cols)
    return en.unionByName(fr)


def lineage(feed: DataFrame, listing: DataFrame, ingested_at: dt.datetime) -> DataFrame:
    """Stamp raw lines with store_id (from the listing), _source_file and one run time."""
    stores = listing.select("path", "store_id")
    return (feed.join(broadcast_if_small(stores), "path", "left")
            .withColumn("_source_file", F.col("path"))
            .withColumn("_ingested_at", F.lit(ingested_at).cast("timestamp")))
