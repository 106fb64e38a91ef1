"""Sources and sinks: input tables, file listings, CSV files, catalogue, rates and the Parquet warehouse."""
