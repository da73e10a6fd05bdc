"""Streaming ingestion of raw JSON lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.parsing import accepted_posts, check_lines, rejected_lines
from postlens.schemas import POST_SCHEMA
from postlens.streaming.queries import AVAILABLE_NOW, Trigger, start_append_query

_LINE_SCHEMA = f"dataset_id BIGINT, line_no BIGINT, verdict STRING, post STRUCT<{POST_SCHEMA}>, line STRING"


class StreamingIngest:
    """Appends each line of a stream to either the posts table or the quarantine table.

    The tables are the `kept_in=posts` and `kept_in=quarantine` partitions of a single sink, so
    each line is parsed once and each micro-batch is committed to both atomically.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def start(
        self, lines: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        target_partition = when(isnull("post"), "quarantine").otherwise("posts")
        validated_lines = check_lines(lines).withColumn("kept_in", target_partition)
        return start_append_query(
            validated_lines, self._root, trigger, partition_by=["kept_in"]
        )

    def _written(self) -> DataFrame:
        return self._spark.read.schema(f"{_LINE_SCHEMA}, kept_in STRING").parquet(
            f"{self._root}/table"
        )

    def posts(self) -> DataFrame:
        return accepted_posts(self._written().filter("kept_in = 'posts'"))

    def quarantine(self) -> DataFrame:
        return rejected_lines(
            self._written().filter("kept_in = 'quarantine'").drop("kept_in")
        )

    def progress(self) -> DataFrame:
        """Return (dataset_id, accepted, rejected, posts, last_seq) for the rows written so far."""
        is_accepted = col("kept_in") == "posts"
        return (
            self._written()
            .groupBy("dataset_id")
            .agg(
                count_if(is_accepted).alias("accepted"),
                count_if(~is_accepted).alias("rejected"),
                count_distinct("post.id").alias("posts"),
                F.max(when(is_accepted, col("line_no"))).alias("last_seq"),
            )
        )
