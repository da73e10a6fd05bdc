"""Serve summary pages using only saved results and the catalog."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, lit

from postlens.operators import panels
from postlens.operators.catalog import (
    is_owned_by,
    is_published,
    is_started,
    select_datasets,
)
from postlens.operators.clusters import cluster_members, cluster_summary
from postlens.operators.flatten import flatten_posts
from postlens.operators.media import Fetcher
from postlens.operators.sampling import posts_at, sample_lines
from postlens.plans.flow import Flow, table_step
from postlens.plans.media import HASH_FILES_STEP, MATCH_MEDIA_STEP, fetch_media_step
from postlens.plans.summary import (
    ENTITY_COUNT_STEPS,
    RANKED_TABLE_STEPS,
    summaries_step,
    with_files,
)
from postlens.scale.ordering import top_k
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join
from postlens.sources.store import DatasetStore

PAGE_SAMPLE_SIZE = 1_500
PREVIEWED_POSTS = 1_002


class PageNotFound(LookupError):
    """Raised when no started dataset has the requested ID or folder."""


class SummaryPages:
    """Summary pages for the started `datasets`, backed by results stored under `root`."""

    def __init__(self, datasets: DataFrame, root: str):
        self._spark = datasets.sparkSession
        self._datasets = datasets.filter(is_started())
        self._root = root

    def prepare(self, posts: DataFrame, fetch: Fetcher, run_time: datetime) -> None:
        """Compute and save any missing counts, rankings and image clusters for each dataset."""
        media_steps = [fetch_media_step(fetch), HASH_FILES_STEP, MATCH_MEDIA_STEP]
        steps = [
            *ENTITY_COUNT_STEPS,
            *media_steps,
            *RANKED_TABLE_STEPS,
            summaries_step(run_time),
        ]
        Flow(self._spark, self._root, steps).run(
            {"datasets": self._datasets, "posts": posts}
        )

    def resample(
        self, posts: DataFrame, size: int = PAGE_SAMPLE_SIZE, seed: int = 0
    ) -> None:
        """Resample the posts of every dataset, replacing any existing sample."""

        def sample_posts(df: DataFrame) -> DataFrame:
            return flatten_posts(
                posts_at(df, materialize(sample_lines(df, size, seed)))
            )

        step = with_files(table_step("sample_posts", sample_posts, "posts"))
        inputs = {"datasets": self._datasets, "posts": posts}
        Flow(self._spark, self._root, [step]).run(inputs, redo=True)

    def page(
        self,
        dataset: int | str,
        viewer: str | None = None,
        k: int = panels.TOP_ENTITIES,
    ) -> DataFrame:
        """Return all panels for a dataset ID or folder, with the top `k` entities (0 for all).

        A `viewer` of None is anonymous. A private page raises `PermissionError` for anyone but its
        owner. If several datasets share a folder, the oldest is used.
        """
        filters = {"date_paths" if isinstance(dataset, str) else "ids": [dataset]}
        matches = select_datasets(self._datasets, **filters).orderBy("dataset_id")
        row = matches.select("dataset_id", is_published() | is_owned_by(viewer)).first()
        if row is None:
            raise PageNotFound(dataset)
        dataset_id, has_access = row
        if not has_access:
            raise PermissionError(f"dataset {dataset} is private")
        return _all_panels(partial(self._read, dataset_id=dataset_id), k)

    def as_seen_by_everyone(self, k: int = panels.TOP_ENTITIES) -> DataFrame:
        """Return every page for each viewer role: 'owner', 'stranger' and 'anonymous'.

        A viewer without access gets a single row with `panel` set to 'denied'.
        """
        roles = explode(lit(["owner", "stranger", "anonymous"]))
        dataset_roles = self._datasets.withColumn("viewer", roles)
        has_access = is_published() | (col("viewer") == "owner")
        viewers = dataset_roles.filter(has_access).select("dataset_id", "viewer")
        visible = lookup_join(
            _all_panels(self._read, k), viewers, ["dataset_id"], spread=["rank"]
        )
        denied_exprs = ["dataset_id", "viewer", "'denied' AS panel", "1 AS rank"]
        denied = dataset_roles.filter(~has_access).selectExpr(*denied_exprs)
        return denied.unionByName(visible, allowMissingColumns=True)

    def _read(self, table: str, dataset_id: int | None = None) -> DataFrame:
        return DatasetStore(self._spark, f"{self._root}/{table}").read(
            table, dataset_id
        )


def _all_panels(read_table: Callable[[str], DataFrame], k: int) -> DataFrame:
    """Return all panels as (dataset_id, panel, rank, label, value, sample_seq, sample_id)."""
    summary = read_table("dataset_summaries").withColumn("rank", lit(1))
    clusters = cluster_summary(
        cluster_members(read_table("match_media"), read_table("photo_counts"))
    )
    matches = top_k(clusters, ["dataset_id"], [desc("total"), "top_file"], 0)
    # Ranking this many rows materializes them, so Spark cannot prune unused columns automatically.
    sampled = read_table("sample_posts").select("dataset_id", "seq", "id")
    preview = top_k(sampled, ["dataset_id"], ["seq"], PREVIEWED_POSTS).selectExpr(
        "dataset_id",
        "'sample' AS panel",
        "rank",
        "seq AS sample_seq",
        "id AS sample_id",
    )
    return (
        panels.read_saved_panels(read_table, k)
        .union(panels.as_panel(summary, lit("summary"), "term", "num_tweets"))
        .union(panels.as_panel(matches, lit("matches"), "top_file", "total"))
        .unionByName(preview, allowMissingColumns=True)
    )
