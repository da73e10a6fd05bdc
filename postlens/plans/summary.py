"""The summary flow, which builds a dataset's result tables and bundle from its posts.

A run scans the posts twice: once for the flat export, and once for the narrow projection from
which everything else is derived.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from postlens.operators import authors, entities
from postlens.operators.catalog import dataset_summaries
from postlens.operators.clusters import photo_matches
from postlens.operators.flatten import flatten_posts
from postlens.operators.media import Fetcher
from postlens.operators.retweets import top_retweets
from postlens.operators.sampling import post_id_list, posts_at, quick_draws
from postlens.plans.bundle import BUNDLE_FILES, export_bundles
from postlens.plans.flow import FILES_FOLDER, Batch, Extract, Step, table_step
from postlens.plans.media import HASH_FILES_STEP, MATCH_MEDIA_STEP, fetch_media_step
from postlens.scale.scratch import materialize
from postlens.sources.outputs import WRITERS


def _project_posts(posts: DataFrame) -> DataFrame:
    author = struct("user.screen_name", "user.followers_count", "user.friends_count")
    columns = [
        "dataset_id",
        "seq",
        "id",
        "id_str",
        "retweet_count",
        "retweeted_status",
        "entities",
    ]
    return posts.select(*columns, author.alias("user"))


POST_PROJECTION = Extract("posts", _project_posts)


def with_files(step: Step) -> Step:
    """Wrap `step` to also export per-dataset files in the same commit, if it has a writer."""

    def run(batch: Batch) -> None:
        step.run(batch)
        WRITERS[step.name](
            batch.commit.read(step.name), batch.commit.folder(FILES_FOLDER)
        )

    return replace(step, run=run) if step.name in WRITERS else step


def _populate_entity_store(batch: Batch) -> None:
    posts = batch.read(POST_PROJECTION)
    batch.commit.write("populate_entity_store", entities.entity_counts(posts))
    batch.commit.write("entity_index", entities.entity_index(posts))
    batch.commit.write("distinct_post_ids", entities.distinct_post_ids(posts))


def _write_flat_posts(batch: Batch) -> None:
    """Write flattened posts. The rows are wide, so they are only shuffled to sort the export."""
    batch.commit.write_unshuffled("flat_posts_csv", flatten_posts(batch.read("posts")))


def _quick_sample(
    datasets: DataFrame, flat: DataFrame, ids: DataFrame, seed: int
) -> DataFrame:
    return posts_at(flat, materialize(quick_draws(datasets, ids, seed=seed)))


ENTITY_STORE_STEP = Step(
    "populate_entity_store",
    (POST_PROJECTION,),
    _populate_entity_store,
    also=("entity_index", "distinct_post_ids"),
)
ENTITY_COUNT_STEPS = (
    table_step("hashtag_counts", entities.hashtag_counts, POST_PROJECTION),
    table_step("mention_counts", entities.mention_counts, POST_PROJECTION),
    table_step("photo_counts", entities.photo_counts, POST_PROJECTION),
)
RANKED_TABLE_STEPS = (
    table_step("url_counts", entities.url_counts, POST_PROJECTION),
    table_step("author_stats", authors.author_stats, POST_PROJECTION),
    table_step("top_retweets", top_retweets, POST_PROJECTION),
    table_step("domain_counts", entities.domain_counts, POST_PROJECTION),
    table_step("follower_counts", authors.followers_of, "author_stats"),
    table_step("follow_ratios", authors.ratios_of, "author_stats"),
)
LISTING_STEPS = (
    Step("flat_posts_csv", ("posts",), _write_flat_posts),
    table_step("post_id_list", post_id_list, POST_PROJECTION),
    table_step("hashtag_edges", entities.hashtag_edges, POST_PROJECTION),
    table_step("mention_edges", entities.mention_edges, POST_PROJECTION),
)


def summaries_step(run_time: datetime) -> Step:
    """Build a step that writes each dataset's summary, timestamped with `run_time`."""
    summarise = partial(dataset_summaries, run_time=run_time)
    return table_step("dataset_summaries", summarise, "datasets", POST_PROJECTION)


def summary_steps(fetch: Fetcher, run_time: datetime, seed: int = 0) -> list[Step]:
    """Return all steps for a flow over `datasets` and `posts`, ending with the bundle export."""
    sample_posts = partial(_quick_sample, seed=seed)
    steps = [
        *map(with_files, ENTITY_COUNT_STEPS),
        fetch_media_step(fetch),
        *map(with_files, LISTING_STEPS),
        HASH_FILES_STEP,
        MATCH_MEDIA_STEP,
        ENTITY_STORE_STEP,
        *map(with_files, RANKED_TABLE_STEPS),
        with_files(summaries_step(run_time)),
        with_files(
            table_step(
                "quick_sample",
                sample_posts,
                "datasets",
                "flat_posts_csv",
                "post_id_list",
            )
        ),
        table_step("photo_matches", photo_matches, "match_media"),
    ]
    return [
        *steps,
        Step("export_bundle", tuple(step.name for step in steps), export_bundles),
    ]


def resolve_steps(steps: Sequence[Step], tables: Sequence[str]) -> list[Step]:
    """Return the steps that write `tables`, in that order, each preceded by its dependencies."""
    step_by_table = {table: step for step in steps for table in step.tables}
    target_steps = [step_by_table[table] for table in tables if table in step_by_table]
    chains = ([*resolve_steps(steps, step.sources), step] for step in target_steps)
    return list(dict.fromkeys(step for chain in chains for step in chain))


def bundle_steps(fetch: Fetcher, run_time: datetime, seed: int = 0) -> list[Step]:
    """Return only the steps required for a bundle, followed by the bundle export."""
    *steps, export_step = summary_steps(fetch, run_time, seed)
    required_steps = resolve_steps(steps, list(BUNDLE_FILES))
    return [*(step for step in steps if step in required_steps), export_step]
