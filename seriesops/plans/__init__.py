"""Jobs over the tables of a data folder: each function takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (``bars.parquet``, ``kb_docs.parquet`` ...).
"""
