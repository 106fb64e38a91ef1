"""retailflow: multi-store retail sales analytics on Spark.

Loads each store's monthly sales CSV files once with lineage, harmonises the
differing feed layouts and product labels into one keyed, French-labelled
sales table, applies corrections by upsert, converts amounts to EUR with exact
decimal arithmetic and publishes revenue and product rankings.  Everything is a
DataFrame -> DataFrame function; storage is plain Parquet.
"""

__version__ = "0.1.0"
