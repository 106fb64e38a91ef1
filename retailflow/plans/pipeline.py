"""Pure pipelines from input tables to harmonised, unified and fact rows.

Nothing here writes: each function returns a lazy DataFrame whose plan
Catalyst optimises as a whole (column pruning reaches the Parquet scans, the
small dimensions are broadcast after a size check).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, functions as F

from retailflow.functions import line_amount
from retailflow.model import HARMONIZED_COLUMNS, LINE_COLUMNS, UNIFIED_COLUMNS
from retailflow.operators.facts import fact_rows
from retailflow.operators.harmonize import files_with_stores, harmonized_frame
from retailflow.operators.joins import broadcast_if_small
from retailflow.operators.sequence import with_sequence
from retailflow.operators.upsert import collapse
from retailflow.sources.catalogue import catalog_scan
from retailflow.sources.inputs import RetailInputs
from retailflow.sources.listing import accepted_files
from retailflow.sources.rates import rates_table

# Rank of rows sharing a sale key: latest application first, then file path,
# then the other columns in column order, all descending with NULLs last.
UNIFIED_RANK = ["_ingested_at", "_source_file"]
# The sale key with a number for the store name.
NUMBERED_KEY = ["sale_id", "store_number", "sale_date"]


def accepted_listing(inputs: RetailInputs) -> DataFrame:
    """Accepted CSV files of both feed languages, with a `language` column."""
    return (accepted_files(inputs.landing_files, "en").withColumn("language", F.lit("en"))
            .unionByName(accepted_files(inputs.landing_files, "fr").withColumn("language", F.lit("fr"))))


def harmonized_lines(inputs: RetailInputs, catalog: DataFrame | None = None,
                     files: DataFrame | None = None, extra: list[str] = ()) -> DataFrame:
    """English then French harmonised lines, stacked by name, nothing removed.

    `files` (a listing with `language`) restricts the lines to those files and
    may carry extra columns (such as `_ingested_at`) listed in `extra`.
    """
    catalog = catalog if catalog is not None else catalog_scan(inputs.catalogue)
    cols = HARMONIZED_COLUMNS + list(extra)
    frames = []
    for lang in ("en", "fr"):
        f = None if files is None else files.where(F.col("language") == lang).drop("language")
        frames.append(harmonized_frame(inputs, lang, catalog, f).select(*cols))
    return frames[0].unionByName(frames[1])


def applied_files(files: DataFrame, applied_from: dt.datetime) -> DataFrame:
    """Number files in arrival order (modified_at, then path) and stamp each
    with its application time: `applied_from` plus its arrival number in
    microseconds, so stamps increase strictly with arrival."""
    seq = with_sequence(files, ["modified_at", "path"], "arrival")
    base = int(applied_from.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
    return seq.withColumn("_ingested_at", F.timestamp_micros(F.lit(base) + F.col("arrival")))


def unified_sales(inputs: RetailInputs, applied_from: dt.datetime,
                  catalog: DataFrame | None = None, files: DataFrame | None = None) -> DataFrame:
    """The unified table after applying accepted files one at a time in arrival order.

    Applying files in order, each replacing the rows of the keys it holds, ends
    with every key holding its row from the last file that carries it; within a
    file the first row by the column rank wins.  That end state is computed in
    one grouped pass rather than file by file.  NULL-key lines are all kept.
    """
    lines, stamped = numbered_lines(inputs, applied_from, catalog, files)
    return last_sales(lines, stamped.withColumnRenamed("path", "_source_file"), inputs.boutiques)


def numbered_lines(inputs: RetailInputs, applied_from: dt.datetime, catalog: DataFrame | None = None,
                   files: DataFrame | None = None, extra: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(harmonised lines with their file's `arrival` and `store_number`, the files as applied)."""
    files = accepted_listing(inputs) if files is None else files
    stamped = numbered_stores(applied_files(files, applied_from), inputs.boutiques)
    return harmonized_lines(inputs, catalog, stamped, extra=["arrival", "store_number", *extra]), stamped


def numbered_stores(files: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `store_number` to files with an `arrival`: the first arrival of any file of that store name."""
    names = files_with_stores(files.select("arrival", "store_id"), stores)
    first = names.where(F.col("store_name").isNotNull()).groupBy("store_name").agg(F.min("arrival").alias("store_number"))
    numbers = stores.join(F.broadcast(first), "store_name").select("store_id", "store_number")
    return files.join(broadcast_if_small(numbers), "store_id", "left")


def last_sales(lines: DataFrame, files: DataFrame, stores: DataFrame) -> DataFrame:
    """The row of each sale key from the last file that carries it, as rows of the unified table.

    `lines` are harmonised lines with their file's `arrival` and `store_number`.  What all
    lines of a file share is looked up in `files` (arrival, _source_file, _ingested_at,
    store_id) afterwards, so only the numbers and the line's own values are shuffled.
    """
    return with_file_columns(last_lines(lines), files, stores)


def last_lines(lines: DataFrame) -> DataFrame:
    """Per sale key the line of the last file that carries it, still with numbers for its file and store."""
    return collapse(lines.select(*NUMBERED_KEY, "arrival", *LINE_COLUMNS), NUMBERED_KEY, ["arrival", *LINE_COLUMNS])


def with_file_columns(lines: DataFrame, files: DataFrame, stores: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Numbered lines as rows of the unified table, with the `extra` columns of `lines`."""
    shared = files_with_stores(files.select("arrival", "_source_file", "_ingested_at", "store_id"), stores)
    return (lines.select(*NUMBERED_KEY, "arrival", *LINE_COLUMNS, *extra).join(broadcast_if_small(shared), "arrival")
            .withColumn("amount", line_amount("unit_price", "quantity")).select(*UNIFIED_COLUMNS, *extra))


def sales_facts(inputs: RetailInputs, run_at: dt.datetime, catalog: DataFrame | None = None,
                rates: DataFrame | None = None) -> DataFrame:
    """Fact rows of the unified table at the configured rates."""
    rates = rates if rates is not None else rates_table(inputs.fx_rates)
    return fact_rows(unified_sales(inputs, run_at, catalog), rates, run_at)
