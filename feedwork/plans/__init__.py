"""End-to-end jobs, one function of ``(spark, base_dir)`` per job, grouped by feed."""
