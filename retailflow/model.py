"""Data model: feed layouts, table schemas and key columns."""

from __future__ import annotations

from pyspark.sql import types as T

# The exact first line each feed language must carry.
ENGLISH_HEADER = "ID_Sale,Sale_Date,Product_Name,Category,Unit_Price,Quantity"
FRENCH_HEADER = "ID_Vente,Date_Vente,Nom_Produit,Catégorie,Prix_Unitaire,Quantité"
FEED_HEADERS = {"en": ENGLISH_HEADER, "fr": FRENCH_HEADER}

# Column names of the raw line tables.  French headers carry accents; the
# stored raw columns drop them (Categorie, Quantite).
FEED_COLUMNS = {
    "en": ["ID_Sale", "Sale_Date", "Product_Name", "Category", "Unit_Price", "Quantity"],
    "fr": ["ID_Vente", "Date_Vente", "Nom_Produit", "Categorie", "Prix_Unitaire", "Quantite"],
}
# Role of each raw column, in header order.
FEED_ROLES = ["id", "date", "product", "category", "price", "quantity"]

SALE_KEY = ["sale_id", "store_name", "sale_date"]

HARMONIZED_COLUMNS = [
    "sale_id", "sale_date", "product_name", "category", "unit_price", "quantity",
    "amount", "currency", "store_name", "city", "country", "_source_file", "store_id",
]
UNIFIED_COLUMNS = [
    "sale_id", "sale_date", "product_name", "category", "unit_price", "quantity",
    "amount", "currency", "store_name", "city", "country", "_ingested_at",
    "_source_file", "store_id",
]
FACT_COLUMNS = UNIFIED_COLUMNS + ["rate", "amount_eur", "year_month", "_published_at"]

# Columns that are stamps rather than business data: a change in them alone is
# not a change of the sale.
STAMP_COLUMNS = ["_ingested_at", "_source_file", "_published_at"]
BUSINESS_COLUMNS = [c for c in UNIFIED_COLUMNS if c not in ("_ingested_at", "_source_file")]

# What a line itself says of a sale besides its key: the amount follows from it, all else from the store.
LINE_COLUMNS = ["product_name", "category", "unit_price", "quantity"]

PRICE_TYPE = T.DecimalType(10, 2)
AMOUNT_TYPE = T.DecimalType(21, 2)
RATE_TYPE = T.DecimalType(12, 6)
EUR_TYPE = T.DecimalType(18, 2)
REVENUE_TYPE = T.DecimalType(28, 2)

HARMONIZED_SCHEMA = T.StructType([
    T.StructField("sale_id", T.IntegerType()),
    T.StructField("sale_date", T.DateType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("unit_price", PRICE_TYPE),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("amount", AMOUNT_TYPE),
    T.StructField("currency", T.StringType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("_source_file", T.StringType()),
    T.StructField("store_id", T.StringType()),
])


def raw_schema(language: str) -> T.StructType:
    """Schema of a store's raw table: six text columns plus lineage."""
    fields = [T.StructField(c, T.StringType()) for c in FEED_COLUMNS[language]]
    fields += [
        T.StructField("_ingested_at", T.TimestampType()),
        T.StructField("_source_file", T.StringType()),
        T.StructField("store_id", T.StringType()),
    ]
    return T.StructType(fields)


def csv_read_schema(language: str) -> T.StructType:
    """All-text schema for reading a feed CSV, named as its header."""
    return T.StructType([T.StructField(c, T.StringType()) for c in FEED_HEADERS[language].split(",")])


LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("header", T.StringType()),
])

LEDGER_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

FILE_IDENTITY = ["store_id", "file_name", "size_bytes", "modified_at"]


def _schema_of(columns: list[str], extra: dict[str, T.DataType]) -> T.StructType:
    known = {f.name: f for f in HARMONIZED_SCHEMA.fields}
    return T.StructType([known[c] if c in known else T.StructField(c, extra[c]) for c in columns])


UNIFIED_SCHEMA = _schema_of(UNIFIED_COLUMNS, {"_ingested_at": T.TimestampType()})
FACT_SCHEMA = _schema_of(FACT_COLUMNS, {
    "_ingested_at": T.TimestampType(), "rate": RATE_TYPE, "amount_eur": EUR_TYPE,
    "year_month": T.StringType(), "_published_at": T.TimestampType()})
