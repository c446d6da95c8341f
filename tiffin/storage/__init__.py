"""Storage layer: Parquet tables that are committed together, and a journal that can be read as a stream."""
