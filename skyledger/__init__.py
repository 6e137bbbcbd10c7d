"""skyledger: a Spark-native pipeline for hourly weather observations.

Landed source responses become raw hourly rows, raw rows are cleaned and
classified, cleaned rows roll up into one summary per station and reporting
day, every raw batch is audited by five data checks, and missing or damaged
days can be backfilled or rebuilt without duplicates.  Every step is a lazy
DataFrame plan; only the job functions in ``skyledger.plans`` write.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
