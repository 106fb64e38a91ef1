"""The product catalogue: English (name, category) -> French (name, category)."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

SOURCE = {"source_name": "Nom_Produit_Anglais", "source_category": "Categorie_Anglais",
          "target_name": "Nom_Produit_Francais", "target_category": "Categorie_Francais"}
KEY = ["source_name", "source_category"]


class CatalogueConflict(ValueError):
    """A catalogue key carries more than one translation."""


def _renamed(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(*[F.col(src).alias(dst) for dst, src in SOURCE.items()])


def catalogue_conflicts(catalogue: DataFrame) -> DataFrame:
    """Keys (both parts non-NULL) with two or more distinct translations.

    variants counts distinct (target_name, target_category) pairs with NULL
    as a value; lines counts catalogue rows of the key.  Comparison is exact.
    """
    rows = _renamed(catalogue).where(F.col("source_name").isNotNull()
                                     & F.col("source_category").isNotNull())
    return (rows.groupBy(*KEY).agg(
                F.count_distinct(F.struct("target_name", "target_category")).alias("variants"),
                F.count(F.lit(1)).alias("lines"))
            .where(F.col("variants") > 1))


def catalog_scan(catalogue: DataFrame) -> DataFrame:
    """One row per distinct key: source_name, source_category, target_name, target_category.

    Exact repeated lines count once and rows with a NULL key part are dropped
    (they can never match).  Values are kept exactly: no trimming, case or
    Unicode normalisation.  Raises CatalogueConflict naming the first key that
    has conflicting translations, since a lookup on it would multiply sales.
    """
    conflict = catalogue_conflicts(catalogue).orderBy(*KEY).limit(1).collect()
    if conflict:
        row = conflict[0]
        raise CatalogueConflict(
            f"catalogue key ({row['source_name']!r}, {row['source_category']!r}) "
            f"has {row['variants']} different translations")
    return (_renamed(catalogue)
            .where(F.col("source_name").isNotNull() & F.col("source_category").isNotNull())
            .dropDuplicates())
