"""Entry points ``job(spark, tables_dir, **params) -> DataFrame``, one per analysis."""
