"""Jobs that apply the library to a film shop's transactions, accounts, movies and ratings.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one Parquet table per source, and
returns a DataFrame. Jobs that write data use an isolated lake. Each job with an exact result is
paired with a DuckDB reference query, named ``..._SQL``, that independently computes the expected output.
"""
