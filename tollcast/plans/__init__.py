"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir` and read the result back. To
write to a persistent location of your own, call the underlying job directly.

Queries expressible in SQL have a DuckDB reference implementation in `sql/<query>.sql`. The tests compare the two.
"""
