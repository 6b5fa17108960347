"""Data sources for the hospital tables: Parquet directories, relational databases or DataFrames."""
