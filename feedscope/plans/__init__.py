"""Composed jobs: each function takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds one Parquet table per name (``feed_records.parquet``,
``model_terms.parquet``, ...). The functions only declare plans; nothing is
computed until the caller acts on the result.
"""
