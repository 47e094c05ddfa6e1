"""End-to-end jobs. Each public job takes ``(spark, tables_dir)`` and returns
its result as a DataFrame; ``write_*``/``run_*`` helpers add the job's sink."""
