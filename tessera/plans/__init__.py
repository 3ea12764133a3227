"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

Constants ending in ``_SQL`` state the same result as plain SQL over views named
after the tables; the tests run them in DuckDB and compare.
"""
