"""wearwatch: fleet-wide remaining-useful-life prediction and monitoring on Spark.

Jobs live in :mod:`wearwatch.plans` (one function per result table, taking a
SparkSession and a tables folder); the building blocks are in :mod:`wearwatch.sources`,
:mod:`wearwatch.operators`, :mod:`wearwatch.functions` and :mod:`wearwatch.streaming`.
"""
