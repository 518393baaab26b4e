"""coverline: pre-game features, validation and cover models for head-to-head sports data on Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from Spark SQL
expressions, joins, aggregates and windows, so Catalyst plans, prunes and pushes
filters down to the scan.  ``coverline.plans`` holds the runnable queries and
jobs, each taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
