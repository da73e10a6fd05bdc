"""Per-task workload limits. These settings affect execution plans but not exact results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark setting with a default."""

    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value of this setting in the Spark session of `df`."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum rows per key in one task. Keys with more rows are sharded.
SHARD_ROWS = Limit("spark.postlens.shardRows", 250_000)

# Rows per side of one tile in a many-to-many join, where cost is the product of both row counts.
TILE_ROWS = Limit("spark.postlens.tileRows", 1_024)

# Data below this size on disk may be broadcast, or processed without sharding its keys.
SMALL_BYTES = Limit("spark.postlens.smallBytes", 10 * 2**20)

# Maximum pixels of one image held in memory at once. Larger images are decoded in strips.
STRIP_PIXELS = Limit("spark.postlens.stripPixels", 2**24)

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def task_count(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, for stages that Spark must not coalesce.

    Spark's default is far too high for local mode, which defaults to the number of cores instead.
    """
    sc = spark.sparkContext
    if spark.conf.get(SHUFFLE_PARTITIONS, None) is None and sc.master.startswith(
        "local"
    ):
        return sc.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def is_small(df: DataFrame) -> bool:
    """Return whether the total input size of `df` is small enough to ignore data skew.

    Detecting hot keys takes extra passes, which would dominate a small job or micro-batch.
    """
    return _input_bytes(df) < SMALL_BYTES.of(df)


def task_count_for_input(df: DataFrame) -> int:
    """Return a task count based on the input size of `df`, from one per core up to `task_count`."""
    spark = df.sparkSession
    tasks_by_size = _input_bytes(df) // max(SMALL_BYTES.of(df), 1)
    return min(
        task_count(spark), max(spark.sparkContext.defaultParallelism, tasks_by_size)
    )


def _input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))
