"""Reference SQL (DuckDB dialect) stating what the report queries return.

Each constant is a complete query over the input tables registered as views
under their own names (boutiques, fx_rates, catalogue, feed_en, feed_fr,
landing_files, load_ledger).  Tests run them in DuckDB and compare the
results with the Spark queries, row for row.  They share one prefix of CTEs
that parses and harmonises feed lines with the same rules as the library.
"""

EN_HEADER = "ID_Sale,Sale_Date,Product_Name,Category,Unit_Price,Quantity"
FR_HEADER = "ID_Vente,Date_Vente,Nom_Produit,Catégorie,Prix_Unitaire,Quantité"

_DEC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _id(c: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({c}, '^\\s*([+-]?[0-9]+)\\s*$', 1), '') AS INTEGER)"


def _date(c: str) -> str:
    return (f"TRY_CAST(NULLIF(regexp_extract({c}, '(?s)^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(?:[ T].*)?$', 1), '')"
            " AS DATE)")


def _price(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, '{_DEC}') THEN TRY_CAST({c} AS DECIMAL(10,2)) END"


def _qty(c: str) -> str:
    return (f"CASE WHEN regexp_matches({c}, '{_DEC}') THEN TRY_CAST("
            f"regexp_extract({c}, '^([+-]?)', 1) || COALESCE(NULLIF(regexp_extract({c}, '^[+-]?([0-9]*)', 1), ''), '0')"
            " AS INTEGER) END")


ACCEPTED_FILES = f"""
files AS (
  SELECT l.path, l.store_id, l.location, l.file_name, l.modified_at,
         b.currency, b.store_name, b.city, b.country, COALESCE(b.translate, false) AS translate,
         CASE WHEN l.header = '{EN_HEADER}' THEN 'en' ELSE 'fr' END AS language
  FROM landing_files l LEFT JOIN boutiques b USING (store_id)
  WHERE lower(l.file_name) LIKE '%.csv' AND l.header IN ('{EN_HEADER}', '{FR_HEADER}')
),
catalog AS (
  SELECT DISTINCT Nom_Produit_Anglais AS source_name, Categorie_Anglais AS source_category,
         Nom_Produit_Francais AS target_name, Categorie_Francais AS target_category
  FROM catalogue WHERE Nom_Produit_Anglais IS NOT NULL AND Categorie_Anglais IS NOT NULL
)"""

HARMONIZED_PREFIX = f"""WITH {ACCEPTED_FILES},
raw_lines AS (
  SELECT e.path, e.ID_Sale AS id_t, e.Sale_Date AS date_t,
         CASE WHEN f.translate THEN COALESCE(c.target_name, e.Product_Name) ELSE e.Product_Name END AS product_name,
         CASE WHEN f.translate THEN COALESCE(c.target_category, e.Category) ELSE e.Category END AS category,
         e.Unit_Price AS price_t, e.Quantity AS qty_t, 'en' AS language
  FROM feed_en e JOIN files f ON e.path = f.path AND f.language = 'en'
  LEFT JOIN catalog c ON e.Product_Name = c.source_name AND e.Category = c.source_category
  UNION ALL
  SELECT r.path, r.ID_Vente, r.Date_Vente, r.Nom_Produit, r.Categorie, r.Prix_Unitaire, r.Quantite, 'fr'
  FROM feed_fr r JOIN files f ON r.path = f.path AND f.language = 'fr'
),
lines AS (
  SELECT {_id('id_t')} AS sale_id, {_date('date_t')} AS sale_date, product_name, category,
         {_price('price_t')} AS unit_price, {_qty('qty_t')} AS quantity,
         CAST({_price('price_t')} * {_qty('qty_t')} AS DECIMAL(21,2)) AS amount,
         f.currency, f.store_name, f.city, f.country, l.path AS _source_file, f.store_id,
         l.language, f.modified_at, f.location
  FROM raw_lines l JOIN files f ON l.path = f.path AND l.language = f.language
),
rates AS (SELECT currency, CAST(CAST(rate_to_eur AS VARCHAR) AS DECIMAL(12,6)) AS rate FROM fx_rates)"""

_TIEBREAK = ("product_name DESC NULLS LAST, category DESC NULLS LAST, unit_price DESC NULLS LAST, "
             "quantity DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, "
             "city DESC NULLS LAST, country DESC NULLS LAST, store_id DESC NULLS LAST")

# Unified rows: per complete key, the line of the latest-arriving file, then
# the column tie-break; every NULL-key line kept.
FACT_PREFIX = HARMONIZED_PREFIX + f""",
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id, store_name, sale_date
                               ORDER BY modified_at DESC, _source_file DESC, {_TIEBREAK}) AS rn
  FROM lines WHERE sale_id IS NOT NULL AND store_name IS NOT NULL AND sale_date IS NOT NULL
),
unified AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
  UNION ALL
  SELECT * FROM lines WHERE sale_id IS NULL OR store_name IS NULL OR sale_date IS NULL
),
fact AS (
  SELECT u.*, r.rate, CAST(u.amount * r.rate AS DECIMAL(18,2)) AS amount_eur,
         strftime(u.sale_date, '%Y-%m') AS year_month
  FROM unified u LEFT JOIN rates r USING (currency)
)"""

HARMONIZED_COLS = ("sale_id, sale_date, product_name, category, unit_price, quantity, amount, currency, "
                   "store_name, city, country, _source_file, store_id")

CSV_DISCOVER_SQL = """SELECT store_id, location, path, size_bytes, modified_at FROM landing_files
WHERE lower(file_name) LIKE '%.csv'"""

INGEST_ONCE_SQL = """SELECT store_id, path, file_name, size_bytes, modified_at FROM landing_files l
WHERE location = 'landing' AND lower(file_name) LIKE '%.csv'
  AND NOT EXISTS (SELECT 1 FROM load_ledger g WHERE g.store_id = l.store_id AND g.file_name = l.file_name
                  AND g.size_bytes = l.size_bytes AND g.modified_at = l.modified_at)"""

FILE_VALIDATION_SQL = f"""SELECT * FROM (
  SELECT l.path, l.store_id, l.location,
    CASE WHEN lower(l.file_name) NOT LIKE '%.csv' THEN 'not_csv'
         WHEN NOT COALESCE(l.header = CASE b.feed_language WHEN 'en' THEN '{EN_HEADER}' WHEN 'fr' THEN '{FR_HEADER}' END,
                           b.store_id IS NULL AND l.header IN ('{EN_HEADER}', '{FR_HEADER}'), false) THEN 'header_mismatch'
         WHEN b.store_id IS NULL THEN 'unknown_store' END AS reason,
    l.header
  FROM landing_files l LEFT JOIN boutiques b USING (store_id)) WHERE reason IS NOT NULL"""

STORE_FEED_STATUS_SQL = """WITH csv AS (SELECT * FROM landing_files WHERE lower(file_name) LIKE '%.csv'),
pending AS (SELECT store_id, count(*) AS n FROM csv l WHERE location = 'landing' AND NOT EXISTS (
  SELECT 1 FROM load_ledger g WHERE g.store_id = l.store_id AND g.file_name = l.file_name
  AND g.size_bytes = l.size_bytes AND g.modified_at = l.modified_at) GROUP BY store_id)
SELECT b.store_id, CAST(count(c.path) AS BIGINT) AS files, CAST(COALESCE(max(p.n), 0) AS BIGINT) AS pending,
       CAST(count(CASE WHEN c.location = 'archive' THEN 1 END) AS BIGINT) AS archived,
       max(c.modified_at) AS last_delivery, count(c.path) = 0 AS never_sent
FROM boutiques b LEFT JOIN csv c USING (store_id) LEFT JOIN pending p USING (store_id)
GROUP BY b.store_id"""

CATALOG_SCAN_SQL = """SELECT DISTINCT Nom_Produit_Anglais AS source_name, Categorie_Anglais AS source_category,
       Nom_Produit_Francais AS target_name, Categorie_Francais AS target_category
FROM catalogue WHERE Nom_Produit_Anglais IS NOT NULL AND Categorie_Anglais IS NOT NULL"""

CATALOGUE_CONFLICTS_SQL = """SELECT Nom_Produit_Anglais AS source_name, Categorie_Anglais AS source_category,
       count(DISTINCT (Nom_Produit_Francais, Categorie_Francais)) AS variants, count(*) AS lines
FROM catalogue WHERE Nom_Produit_Anglais IS NOT NULL AND Categorie_Anglais IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT (Nom_Produit_Francais, Categorie_Francais)) > 1"""

RATES_TABLE_SQL = "SELECT currency, CAST(CAST(rate_to_eur AS VARCHAR) AS DECIMAL(12,6)) AS rate FROM fx_rates"

CATALOG_LOOKUP_SQL = f"""WITH {ACCEPTED_FILES}
SELECT e.path, e.ID_Sale, e.Product_Name, e.Category, c.target_name, c.target_category,
       c.source_name IS NOT NULL AS matched
FROM feed_en e JOIN files f ON e.path = f.path AND f.language = 'en' AND f.translate
LEFT JOIN catalog c ON e.Product_Name = c.source_name AND e.Category = c.source_category"""

HARMONIZE_ENGLISH_SQL = HARMONIZED_PREFIX + f"\nSELECT {HARMONIZED_COLS} FROM lines WHERE language = 'en'"
HARMONIZE_FRENCH_SQL = HARMONIZED_PREFIX + f"\nSELECT {HARMONIZED_COLS} FROM lines WHERE language = 'fr'"
HARMONIZED_LINES_SQL = HARMONIZED_PREFIX + f"\nSELECT {HARMONIZED_COLS} FROM lines"

FX_CONVERT_SQL = HARMONIZED_PREFIX + """
SELECT _source_file, sale_id, store_id, currency, amount, r.rate,
       CAST(amount * r.rate AS DECIMAL(18,2)) AS amount_eur, strftime(sale_date, '%Y-%m') AS year_month
FROM lines LEFT JOIN rates r USING (currency)"""

MONTHLY_REVENUE_SQL = FACT_PREFIX + """
SELECT year_month, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST"""

MONTHLY_STORE_REVENUE_SQL = FACT_PREFIX + """
SELECT year_month, store_name, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur FROM fact
GROUP BY 1, 2 ORDER BY 1 NULLS FIRST, 2 NULLS FIRST"""

PRODUCTS_BY_QUANTITY_SQL = FACT_PREFIX + """
SELECT product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"""

PRODUCTS_BY_REVENUE_SQL = FACT_PREFIX + """
SELECT product_name, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur FROM fact GROUP BY 1
ORDER BY 2 DESC NULLS LAST, 1 NULLS FIRST"""

CATEGORY_MONTHLY_REVENUE_SQL = FACT_PREFIX + """
SELECT year_month, category, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur,
       CAST(sum(quantity) AS BIGINT) AS quantity, count(*) AS lines FROM fact GROUP BY 1, 2"""

COUNTRY_MONTHLY_REVENUE_SQL = FACT_PREFIX + """
SELECT country, year_month, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(count(DISTINCT store_id) AS INTEGER) AS stores
FROM fact GROUP BY 1, 2"""

CURRENCY_EXPOSURE_SQL = FACT_PREFIX + """
SELECT currency, year_month, CAST(sum(amount) AS DECIMAL(31,2)) AS local_amount,
       CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur, count(*) AS lines,
       count(CASE WHEN amount IS NOT NULL AND amount_eur IS NULL THEN 1 END) AS unconverted_lines,
       bool_or(rate IS NOT NULL) AS has_rate
FROM fact GROUP BY 1, 2"""

RETURNS_BY_STORE_MONTH_SQL = FACT_PREFIX + """
SELECT store_name, year_month, count(*) AS return_lines, CAST(sum(-quantity) AS BIGINT) AS returned_units,
       CAST(sum(-amount_eur) AS DECIMAL(28,2)) AS refunded_eur
FROM fact WHERE quantity < 0 GROUP BY 1, 2"""

STORE_MONTH_SUMMARY_SQL = FACT_PREFIX + """
SELECT store_id, year_month, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT product_name) AS products, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur,
       count(CASE WHEN amount_eur IS NULL THEN 1 END) AS missing_amount_lines
FROM fact GROUP BY 1, 2"""

PRODUCT_LIFECYCLE_SQL = FACT_PREFIX + """
SELECT product_name, min(year_month) AS first_month, max(year_month) AS last_month,
       CAST(count(DISTINCT year_month) AS INTEGER) AS active_months,
       CAST(count(DISTINCT store_id) AS INTEGER) AS stores, CAST(sum(quantity) AS BIGINT) AS units
FROM fact WHERE product_name IS NOT NULL AND year_month IS NOT NULL GROUP BY 1"""

WEEKDAY_REVENUE_SQL = FACT_PREFIX + """
SELECT store_name, CAST(isodow(sale_date) AS INTEGER) AS weekday,
       CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur, count(*) AS lines
FROM fact WHERE sale_date IS NOT NULL GROUP BY 1, 2"""

PRODUCT_PRICE_HISTORY_SQL = FACT_PREFIX + """
SELECT store_id, product_name, year_month, max(currency) AS currency, min(unit_price) AS min_price,
       max(unit_price) AS max_price, CAST(count(DISTINCT unit_price) AS INTEGER) AS price_points, count(*) AS lines
FROM fact WHERE product_name IS NOT NULL AND year_month IS NOT NULL AND unit_price IS NOT NULL GROUP BY 1, 2, 3"""

REVENUE_ROLLUP_SQL = FACT_PREFIX + """
SELECT CAST(3 - (grouping(country) + grouping(store_name) + grouping(year_month)) AS INTEGER) AS level,
       country, store_name, year_month, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur, count(*) AS lines
FROM fact GROUP BY ROLLUP (country, store_name, year_month)"""

MISSING_RATE_EXPOSURE_SQL = FACT_PREFIX + """
SELECT currency, store_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(amount) AS DECIMAL(31,2)) AS local_amount, min(year_month) AS first_month, max(year_month) AS last_month
FROM fact WHERE currency NOT IN (SELECT currency FROM rates) GROUP BY 1, 2"""

RATE_RESTATEMENT_SQL = FACT_PREFIX + """,
revised AS (SELECT currency, CASE WHEN currency = 'USD' THEN CAST('0.95' AS DECIMAL(12,6)) ELSE rate END AS new_rate
            FROM rates UNION ALL SELECT 'USD', CAST('0.95' AS DECIMAL(12,6)) WHERE 'USD' NOT IN (SELECT currency FROM rates)),
m AS (SELECT year_month, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur,
             CAST(sum(CAST(amount * new_rate AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS restated_revenue_eur
      FROM fact LEFT JOIN revised USING (currency) GROUP BY 1)
SELECT *, CAST(restated_revenue_eur - revenue_eur AS DECIMAL(29,2)) AS delta FROM m"""

TOP_PRODUCTS_PER_MONTH_SQL = FACT_PREFIX + """,
p AS (SELECT year_month, product_name, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur FROM fact
      WHERE year_month IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2 HAVING sum(amount_eur) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year_month ORDER BY revenue_eur DESC, product_name) AS INTEGER) AS product_rank FROM p)
SELECT year_month, product_rank, product_name, revenue_eur FROM r WHERE product_rank <= 10"""

STORE_TOP_PRODUCTS_SQL = FACT_PREFIX + """,
p AS (SELECT store_id, product_name, CAST(sum(quantity) AS BIGINT) AS units FROM fact
      WHERE product_name IS NOT NULL GROUP BY 1, 2 HAVING sum(quantity) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY store_id ORDER BY units DESC, product_name) AS INTEGER) AS product_rank FROM p)
SELECT store_id, product_rank, product_name, units FROM r WHERE product_rank <= 5"""

DUPLICATE_SALE_KEYS_SQL = HARMONIZED_PREFIX + """
SELECT store_id, sale_id, sale_date, count(*) AS lines, count(DISTINCT _source_file) AS files,
       count(DISTINCT (sale_id, sale_date, product_name, category, unit_price, quantity, amount, currency,
                       store_name, city, country, store_id)) AS versions,
       count(DISTINCT (sale_id, sale_date, product_name, category, unit_price, quantity, amount, currency,
                       store_name, city, country, store_id)) > 1 AS conflicting
FROM lines WHERE store_id IS NOT NULL AND sale_id IS NOT NULL AND sale_date IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2"""

LATE_SALES_SQL = HARMONIZED_PREFIX + """
SELECT store_id, CAST((year(modified_at) * 12 + month(modified_at)) - (year(sale_date) * 12 + month(sale_date)) AS INTEGER) AS lag_months,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM lines WHERE sale_date IS NOT NULL GROUP BY 1, 2"""

# End to end loads every CSV file as one batch: per key, the line whose file
# path sorts last wins, then the column tie-break.
END_TO_END_SQL = FACT_PREFIX.replace("ORDER BY modified_at DESC, _source_file DESC", "ORDER BY _source_file DESC") + """
SELECT year_month, CAST(sum(amount_eur) AS DECIMAL(28,2)) AS revenue_eur FROM fact GROUP BY 1 ORDER BY 1 NULLS FIRST"""

BY_QUERY = {
    "csv_discover": CSV_DISCOVER_SQL,
    "ingest_once": INGEST_ONCE_SQL,
    "file_validation": FILE_VALIDATION_SQL,
    "store_feed_status": STORE_FEED_STATUS_SQL,
    "catalog_scan": CATALOG_SCAN_SQL,
    "catalogue_conflicts": CATALOGUE_CONFLICTS_SQL,
    "rates_table": RATES_TABLE_SQL,
    "catalog_lookup": CATALOG_LOOKUP_SQL,
    "harmonize_english": HARMONIZE_ENGLISH_SQL,
    "harmonize_french": HARMONIZE_FRENCH_SQL,
    "harmonized_lines": HARMONIZED_LINES_SQL,
    "fx_convert": FX_CONVERT_SQL,
    "monthly_revenue": MONTHLY_REVENUE_SQL,
    "monthly_store_revenue": MONTHLY_STORE_REVENUE_SQL,
    "products_by_quantity": PRODUCTS_BY_QUANTITY_SQL,
    "products_by_revenue": PRODUCTS_BY_REVENUE_SQL,
    "category_monthly_revenue": CATEGORY_MONTHLY_REVENUE_SQL,
    "country_monthly_revenue": COUNTRY_MONTHLY_REVENUE_SQL,
    "currency_exposure": CURRENCY_EXPOSURE_SQL,
    "returns_by_store_month": RETURNS_BY_STORE_MONTH_SQL,
    "store_month_summary": STORE_MONTH_SUMMARY_SQL,
    "product_lifecycle": PRODUCT_LIFECYCLE_SQL,
    "weekday_revenue": WEEKDAY_REVENUE_SQL,
    "product_price_history": PRODUCT_PRICE_HISTORY_SQL,
    "revenue_rollup": REVENUE_ROLLUP_SQL,
    "missing_rate_exposure": MISSING_RATE_EXPOSURE_SQL,
    "rate_restatement": RATE_RESTATEMENT_SQL,
    "top_products_per_month": TOP_PRODUCTS_PER_MONTH_SQL,
    "store_top_products": STORE_TOP_PRODUCTS_SQL,
    "end_to_end": END_TO_END_SQL,
}
