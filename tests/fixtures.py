"""Small hand-built inputs: three stores, a three-line catalogue, nine sales lines.

All names, prices and files are made up for the tests.
"""

import datetime as dt

from retailflow.model import ENGLISH_HEADER, FRENCH_HEADER
from retailflow.sources.inputs import RetailInputs

BOUTIQUES = [
    ("new_york", "Boutique New York", "New York", "USA", "USD", "en", True, "boutique_new_york"),
    ("paris", "Boutique Paris", "Paris", "France", "EUR", "fr", False, "boutique_paris"),
    ("tokyo", "Boutique Tokyo", "Tokyo", "Japon", "JPY", "en", True, "boutique_tokyo"),
]
RATES = [("EUR", 1.0), ("USD", 0.93), ("JPY", 0.006)]
CATALOGUE = [
    ("Shirt", "Clothing", "Chemise", "Vêtements"),
    ("Bag", "Accessories", "Sac", "Accessoires"),
    ("Hat", "Accessories", None, "Accessoires"),
]
NY = "landing/boutique_new_york/sales_2025-02.csv"
PA = "landing/boutique_paris/ventes_2025-02.csv"
TK = "landing/boutique_tokyo/sales_2025-02.csv"
FEED_EN = [
    (NY, "1", "2025-01-15", "Shirt", "Clothing", "25.50", "2"),
    (NY, "2", "2025-01-31", "Shirt", "Sport", "10.00", "1"),
    (NY, "3", "2025-02-01", "Hat", "Accessories", "0.50", "1"),
    (TK, "1", "2025-01-20", "Shirt", "Clothing", "4500", "1"),
    (TK, "2", "2025-02-05", "Bag", "Accessories", "12000", "2"),
    (TK, "3", "2025-02-06", "Bag", "Accessories", None, "1"),
]
FEED_FR = [
    (PA, "1", "2025-01-15", "Chemise", "Vêtements", "30.00", "3"),
    (PA, "2", "2025-02-10", "Sac", "Accessoires", "1.005", "2"),
    (PA, "3", "2025-02-11", "Sac", "Accessoires", "80.00", "-1"),
]
T0 = dt.datetime(2025, 3, 2, 9, 0, 0)
LANDING = [
    (NY, "new_york", "landing", "sales_2025-02.csv", 100, T0, ENGLISH_HEADER),
    (PA, "paris", "landing", "ventes_2025-02.csv", 100, T0 + dt.timedelta(minutes=1), FRENCH_HEADER),
    (TK, "tokyo", "landing", "sales_2025-02.csv", 100, T0 + dt.timedelta(minutes=2), ENGLISH_HEADER),
]

BOUTIQUES_DDL = ("store_id string, store_name string, city string, country string, currency string, "
                 "feed_language string, translate boolean, folder string")
FEED_EN_DDL = "path string, ID_Sale string, Sale_Date string, Product_Name string, Category string, Unit_Price string, Quantity string"
FEED_FR_DDL = "path string, ID_Vente string, Date_Vente string, Nom_Produit string, Categorie string, Prix_Unitaire string, Quantite string"
LISTING_DDL = ("path string, store_id string, location string, file_name string, size_bytes bigint, "
               "modified_at timestamp_ntz, header string")
LEDGER_DDL = ("store_id string, file_name string, size_bytes bigint, modified_at timestamp_ntz, "
              "batch_id bigint, loaded_at timestamp_ntz")
CATALOGUE_DDL = ("Nom_Produit_Anglais string, Categorie_Anglais string, Nom_Produit_Francais string, "
                 "Categorie_Francais string")


def golden_inputs(spark, feed_en=FEED_EN, feed_fr=FEED_FR, landing=LANDING, catalogue=CATALOGUE,
                  rates=RATES, ledger=()) -> RetailInputs:
    return RetailInputs(
        boutiques=spark.createDataFrame(BOUTIQUES, BOUTIQUES_DDL),
        fx_rates=spark.createDataFrame(rates, "currency string, rate_to_eur double"),
        catalogue=spark.createDataFrame(catalogue, CATALOGUE_DDL),
        feed_en=spark.createDataFrame(feed_en, FEED_EN_DDL),
        feed_fr=spark.createDataFrame(feed_fr, FEED_FR_DDL),
        landing_files=spark.createDataFrame(landing, LISTING_DDL),
        load_ledger=spark.createDataFrame(list(ledger), LEDGER_DDL),
    )
