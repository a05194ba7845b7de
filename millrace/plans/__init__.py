"""End-to-end jobs, one module per domain.

Each module contains two kinds of function:

* queries, ``name(spark, tables)``, which read a directory of Parquet tables and return a DataFrame;
* jobs, ``run_*``, which take input paths and settings, and write results and reports to a new
  output directory. These are exposed through the CLI.

Where a result can be expressed in plain SQL, ``<domain>_sql`` contains a DuckDB reference query.
The tests compare the Spark and DuckDB results.
"""
