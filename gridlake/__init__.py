"""Grid monitoring lakehouse on Spark.

Turns scattered batch folders of grid-computing monitoring data (job state
traces, job records and parsed job descriptions) into partitioned lake tables,
publishes and registers them, and runs the analytics a data team asks of them:
job outcomes, queue waits, site load, user usage, data quality, statistics,
exports and streaming ingestion. Every function takes and returns Spark
DataFrames; the work runs on the cluster.
"""

__version__ = "0.1.0"
