"""wardlens: case-mix and star-schema analytics for hospital discharge data on Spark.

Every operator takes and returns Spark DataFrames; nothing is collected to the
driver.  Sub-packages:

* ``sources``   -- reading the discharge star and the raw flat delivery
* ``functions`` -- column expressions (text repair, parsing, rounding) and
                   distributed exact quantiles
* ``plans``     -- the semantic layer (dimensions, metrics, filters) that
                   composes star-join aggregation plans
* ``operators`` -- OLAP, case-mix, cleaning, quality, warehouse, statistics
                   and mining operators
* ``streaming`` -- incremental, exactly-once ingestion of delivery files
* ``jobs``      -- ready-made jobs ``(spark, data_dir) -> DataFrame`` that run
                   the operators with fixed parameters over stored tables
"""

__version__ = "0.1.0"
