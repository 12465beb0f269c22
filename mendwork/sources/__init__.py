"""Table storage backends: Parquet directories, relational databases and delimited extracts."""
