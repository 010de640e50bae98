"""velocast: hourly bike-share demand profiling, feature preparation, regression,
tuning and ensembling as distributed Spark DataFrame jobs."""

__version__ = "0.1.0"
