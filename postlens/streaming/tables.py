"""Counts, author statistics and indexes maintained incrementally from a stream of posts.

These jobs reuse the batch operators unchanged, so once a stream is fully processed the result
equals the batch result, regardless of micro-batch boundaries and arrival order.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.authors import AUTHOR_KEY, author_stats, merge_author_stats
from postlens.operators.entities import (
    ENTITY_KEY,
    ENTITY_KINDS,
    entity_counts,
    entity_index,
    merge_entity_counts,
)
from postlens.operators.retweets import (
    TOP_RETWEETS,
    merge_retweet_counts,
    rank_retweets,
    retweet_counts,
)
from postlens.operators.timeline import hourly_hashtags
from postlens.schemas import TABLE_SCHEMAS
from postlens.sources.store import MergedTable, keep_last
from postlens.streaming.queries import (
    AVAILABLE_NOW,
    Trigger,
    start_append_query,
    start_foreach_batch_query,
)

Operator = Callable[[DataFrame], DataFrame]


class StreamingAggregate:
    """A streaming aggregation that upserts changed rows into a table after each micro-batch."""

    def __init__(
        self, spark: SparkSession, root: str, aggregate: Operator, keys: Sequence[str]
    ):
        self._spark = spark
        self._root = root
        self._aggregate = aggregate
        self._table = MergedTable(spark, f"{root}/table", keep_last(keys))

    def start(
        self, posts: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        changes = self._aggregate(posts)
        return start_foreach_batch_query(
            changes, self._root, trigger, self._table.add, self._table.has
        )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch, or an empty table if there is none."""
        if not self._table.deliveries():
            return self._aggregate(
                self._spark.createDataFrame([], TABLE_SCHEMAS["posts"])
            )
        return self._table.read()


class StreamingMergedAggregate(StreamingAggregate):
    """Computes partial aggregates per micro-batch with `of_batch` and combines them with `merge`.

    The stored table is the only state needed. A state store would duplicate every row and write
    files for every shuffle partition after each batch, however small.

    `fields` lists the columns `of_batch` reads. Spark cannot prune columns from inside `foreachBatch`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        aggregate: Operator,
        keys: Sequence[str],
        fields: Sequence[Column | str],
        merge: Operator,
        of_batch: Operator | None = None,
    ):
        super().__init__(spark, root, aggregate, keys)
        self._fields = fields
        self._of_batch = of_batch or aggregate
        self._merged = MergedTable(spark, f"{root}/merged", merge)

    def start(
        self, posts: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        # A query checkpointed with a state store can only be resumed as a stateful query.
        if self._table.deliveries():
            return super().start(posts, trigger)
        projected_posts = posts.select(*self._fields)
        return start_foreach_batch_query(
            projected_posts, self._root, trigger, self._add, self._merged.has
        )

    def _add(self, batch_df: DataFrame, label: str) -> None:
        self._merged.add(self._of_batch(batch_df), label)

    def read(self) -> DataFrame:
        return self._merged.read() if self._merged.deliveries() else super().read()


def _project_struct(struct_name: str, *fields: str) -> Column:
    return struct(*(f"{struct_name}.{field}" for field in fields)).alias(struct_name)


class StreamingEntityCounts(StreamingMergedAggregate):
    """Maintains `entity_counts` over a stream of posts."""

    def __init__(self, spark: SparkSession, root: str):
        fields = [
            "dataset_id",
            "id",
            _project_struct("entities", "hashtags", "user_mentions", "media"),
        ]
        super().__init__(
            spark, root, entity_counts, ENTITY_KEY, fields, merge_entity_counts
        )


class StreamingAuthorStats(StreamingMergedAggregate):
    """Maintains `author_stats` over a stream of posts. Late data never overwrites newer values."""

    def __init__(self, spark: SparkSession, root: str):
        profile = _project_struct(
            "user", "screen_name", "followers_count", "friends_count"
        )
        super().__init__(
            spark,
            root,
            author_stats,
            AUTHOR_KEY,
            fields=["dataset_id", "seq", profile],
            merge=merge_author_stats,
            of_batch=partial(author_stats, mergeable=True),
        )

    def read(self) -> DataFrame:
        return super().read().drop("ratio_seq")


class StreamingHourlyHashtags(StreamingAggregate):
    """Maintains `hourly_hashtags` over a stream of posts. With no watermark, any past hour can change."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, hourly_hashtags, ["hour", "hashtag"])


class StreamingRetweets(StreamingMergedAggregate):
    """Maintains `retweet_counts` over a stream of posts.

    Counts are stored for all original posts, not just the top k: a late record can lower a
    top-ranked post's count and let any other post replace it.
    """

    def __init__(self, spark: SparkSession, root: str):
        original_post = _project_struct("retweeted_status", "id_str")
        fields = ["dataset_id", "seq", "id_str", "retweet_count", original_post]
        keys = ["dataset_id", "tweet_id"]
        super().__init__(
            spark, root, retweet_counts, keys, fields, merge_retweet_counts
        )

    def top(self, k: int = TOP_RETWEETS) -> DataFrame:
        """Return the `k` most retweeted original posts so far for each dataset."""
        return rank_retweets(self.read(), k)


class StreamingEntityIndex:
    """Maintains `entity_index` over a stream of posts, also indexing each post under the kind 'post'."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def start(
        self, posts: DataFrame, trigger: Trigger = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_append_query(
            entity_index(posts, (*ENTITY_KINDS, "post")), self._root, trigger
        )

    def read(self) -> DataFrame:
        """Return (dataset_id, kind, entity, post_id) as of the last committed batch."""
        schema = "dataset_id BIGINT, kind STRING, entity STRING, post_id BIGINT"
        return self._spark.read.schema(schema).parquet(f"{self._root}/table")
