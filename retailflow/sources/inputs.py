"""The input tables of one environment, read lazily from Parquet."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

TABLES = ("boutiques", "fx_rates", "catalogue", "feed_en", "feed_fr", "landing_files", "load_ledger")


@dataclass(frozen=True)
class RetailInputs:
    """Store configuration, rates, catalogue, raw feed lines and file listings.

    boutiques      store spec: store_id, store_name, city, country, currency,
                   feed_language ('en'/'fr'), translate, folder
    fx_rates       currency, rate_to_eur
    catalogue      Nom_Produit_Anglais, Categorie_Anglais, Nom_Produit_Francais, Categorie_Francais
    feed_en/fr     one row per CSV data line, all text, with the file's path
    landing_files  listing of landing and archive folders with each file's header line
    load_ledger    identities of files loaded by earlier runs
    """

    boutiques: DataFrame
    fx_rates: DataFrame
    catalogue: DataFrame
    feed_en: DataFrame
    feed_fr: DataFrame
    landing_files: DataFrame
    load_ledger: DataFrame

    def feed(self, language: str) -> DataFrame:
        return self.feed_en if language == "en" else self.feed_fr

    def with_(self, **changes) -> "RetailInputs":
        return replace(self, **changes)


def read_inputs(spark: SparkSession, folder: str) -> RetailInputs:
    """Open every input table under `folder` (one `<name>.parquet` each)."""
    return RetailInputs(**{t: spark.read.parquet(f"{folder}/{t}.parquet") for t in TABLES})
