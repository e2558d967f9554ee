"""The jobs.  Each public job is a function ``(spark, source_dir) -> DataFrame``."""
