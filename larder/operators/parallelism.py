"""Input size estimation, and repartitioning of small but compute-heavy inputs to use all cores."""

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split size for a scan task, even though decoding a fraction of it already
# costs more than the task startup overhead.
_MIN_SCAN_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 256 << 10


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def heap_bytes(spark: SparkSession) -> int:
    """Return the maximum heap size of the driver JVM, where every broadcast is built."""
    return getattr(spark._jvm, "java.lang.Runtime").getRuntime().maxMemory()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for the DataFrame, which for a scan is the total file size."""
    return int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of scan tasks, assuming one per core if the source size is unknown."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = estimate_size_bytes(df)
    # Spark reports an unknown size as a huge default, which stays huge after column pruning.
    if size_bytes > conf.defaultSizeInBytes() >> 10:
        return df.sparkSession.sparkContext.defaultParallelism
    return size_bytes // conf.filesMaxPartitionBytes() + 1


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input too small to be scanned by every core. Large inputs aren't shuffled."""
    if df.isStreaming:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > 1 and size_bytes < num_cores * _MIN_SCAN_BYTES
        else df
    )
