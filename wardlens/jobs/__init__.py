"""Ready-made jobs: each takes ``(spark, data_dir)``, reads the stored tables under
``data_dir`` and returns the result DataFrame of one report.

Where a report can be stated in plain SQL, the SQL sits beside the job as a
module constant named ``<JOB>_SQL``; it runs on DuckDB over the same tables
(registered as views under their table names) and serves as an independent
check of the Spark plan.
"""
