"""File listings: discovery, pending files, validation and delivery status.

A listing has one row per file of the landing and archive folders:
path, store_id, location ('landing' or 'archive'), file_name, size_bytes,
modified_at and header (the file's first line).  Only file metadata is ever
handled here; no file content is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from retailflow.functions import is_csv_name
from retailflow.model import ENGLISH_HEADER, FILE_IDENTITY, FRENCH_HEADER, FEED_HEADERS
from retailflow.operators.joins import broadcast_if_small

LISTED = ["store_id", "location", "path", "size_bytes", "modified_at"]


def store_header(feed_language) -> F.Column:
    """The exact header a store of `feed_language` must send."""
    lang = F.col(feed_language) if isinstance(feed_language, str) else feed_language
    return (F.when(lang == "en", F.lit(ENGLISH_HEADER))
            .when(lang == "fr", F.lit(FRENCH_HEADER)))


def csv_files(listing: DataFrame, locations: tuple[str, ...] | None = None) -> DataFrame:
    """Files whose name ends in '.csv' in any letter case (flat folders only)."""
    out = listing.where(is_csv_name("file_name"))
    if locations is not None:
        out = out.where(F.col("location").isin(*locations))
    return out


def pending_files(listing: DataFrame, ledger: DataFrame,
                  locations: tuple[str, ...] = ("landing",)) -> DataFrame:
    """CSV files in `locations` whose identity is absent from the ledger.

    Identity is (store_id, file_name, size_bytes, modified_at): a file sent
    again under a known name with another size or time is new, and repeated
    ledger entries change nothing.
    """
    return (csv_files(listing, locations)
            .join(ledger.select(*FILE_IDENTITY), FILE_IDENTITY, "left_anti"))


def file_checks(listing: DataFrame, stores: DataFrame) -> DataFrame:
    """Every listed file with `reason` (NULL when it can be loaded).

    Checks in order: 'not_csv', 'header_mismatch' (header differs in any
    character from the store's feed header; a missing header never matches),
    'unknown_store'.
    """
    spec = stores.select("store_id", store_header("feed_language").alias("_expected"))
    checked = listing.join(broadcast_if_small(spec), "store_id", "left")
    known_header = F.col("header").isin(ENGLISH_HEADER, FRENCH_HEADER)
    header_ok = F.when(F.col("_expected").isNotNull(), F.col("header") == F.col("_expected")) \
        .otherwise(known_header)
    reason = (F.when(~is_csv_name("file_name"), F.lit("not_csv"))
              .when(~F.coalesce(header_ok, F.lit(False)), F.lit("header_mismatch"))
              .when(F.col("_expected").isNull(), F.lit("unknown_store")))
    return checked.withColumn("reason", reason).drop("_expected")


def rejected_files(listing: DataFrame, stores: DataFrame) -> DataFrame:
    """Files that fail a check, with the reason: path, store_id, location, reason, header."""
    return (file_checks(listing, stores).where(F.col("reason").isNotNull())
            .select("path", "store_id", "location", "reason", "header"))


def accepted_files(listing: DataFrame, language: str) -> DataFrame:
    """CSV files (either location) whose header is exactly the `language` feed header."""
    return csv_files(listing).where(F.col("header") == F.lit(FEED_HEADERS[language]))


def store_feed_status(stores: DataFrame, listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per configured store: files sent, pending, archived, last delivery, never sent."""
    files = csv_files(listing)
    pending = (pending_files(listing, ledger).groupBy("store_id")
               .agg(F.count(F.lit(1)).alias("pending")))
    sent = files.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("location") == "archive", 1)).alias("archived"),
        F.max("modified_at").alias("last_delivery"))
    out = (stores.select("store_id").join(sent, "store_id", "left")
           .join(pending, "store_id", "left"))
    return out.select(
        "store_id",
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
        F.coalesce("archived", F.lit(0)).cast("long").alias("archived"),
        "last_delivery",
        (F.coalesce("files", F.lit(0)) == 0).alias("never_sent"))
