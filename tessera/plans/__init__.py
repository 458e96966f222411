"""End-to-end jobs over the raw tables of a data folder.

Every job is a function ``job(spark, data_dir, **params) -> DataFrame``. Jobs whose answer can be
stated in SQL carry that SQL as a module constant named after what it computes; the tests run it
in DuckDB over the same Parquet files and compare.
"""
