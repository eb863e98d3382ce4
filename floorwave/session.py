"""SparkSession factory and default Spark configuration for the jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Survey rows compress so well that 1 MB of shuffle data is enough work for several cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Unlike the default INT96, this type has column statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One job can generate several hundred classes, which iterative and streaming jobs reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("floorwave").config(
        map=DEFAULT_SPARK_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
