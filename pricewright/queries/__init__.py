"""Predefined queries with the signature `(spark, tables) -> DataFrame`, where `tables` is the input table directory.

Queries that write output use a new directory under `spark.checkpoint.dir`; call the jobs in
`pricewright.plans` to choose the output path. Each module has a companion `<module>_sql` that computes the
same results in DuckDB SQL where possible, as an independent check.
"""
