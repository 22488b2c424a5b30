"""CSV and Parquet readers, and storage for the tables that jobs publish or update."""
