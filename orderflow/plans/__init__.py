"""Named jobs. Each job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding ``order_messages.parquet`` and the dimension
tables ``product_catalog``, ``store_directory`` and ``principals``. Jobs with
a reference SQL statement keep it beside their code as a constant; it runs
in DuckDB over the same tables, registered as views under their names.
"""
