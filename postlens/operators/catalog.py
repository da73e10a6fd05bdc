"""Dataset catalog views: visibility filters, the published feed and dataset summaries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bitwise_not,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lit,
    nvl2,
    struct,
    when,
    zeroifnull,
)

from postlens.functions.times import display_time, iso_utc
from postlens.functions.urls import dataset_url
from postlens.scale.ordering import top_k, with_position
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join, get_salt_columns

# The status of a dataset whose whole flow has finished.
FLOW_FINISHED = "FINISHED: RunFlow"

SUMMARY_FIELDS = ["id", "path", "date", "num_tweets", "term"]


def is_started() -> Column:
    """Check whether the dataset's job has reported its output folder."""
    return col("date_path") != ""


def is_finished() -> Column:
    """Check whether every step has finished for the dataset. The result is never null."""
    return col("status").eqNullSafe(FLOW_FINISHED)


def is_published() -> Column:
    """Check whether the dataset is publicly visible."""
    return col("published").isNotNull()


def is_owned_by(viewer: str | None) -> Column:
    """Check whether `viewer` owns the dataset. Always false for anonymous viewers."""
    return col("user").eqNullSafe(viewer) if viewer else lit(False)


def filter_visible_datasets(datasets: DataFrame, viewer: str | None) -> DataFrame:
    """Filter the catalog to datasets that are published or owned by `viewer`."""
    return datasets.filter(is_owned_by(viewer) | is_published())


def select_datasets(
    datasets: DataFrame, ids: Sequence[int] = (), date_paths: Sequence[str] = ()
) -> DataFrame:
    """Return the catalog rows matching any of the given IDs or folders."""
    return datasets.filter(
        col("dataset_id").isin(*ids) | col("date_path").isin(*date_paths)
    )


def filter_by_datasets(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Keep the rows of `df` whose `dataset_id` is in `datasets`."""
    ids = (
        datasets
        if datasets.columns == ["dataset_id"]
        else datasets.select("dataset_id")
    )
    return lookup_join(
        df, ids, ["dataset_id"], "left_semi", spread=get_salt_columns(df)
    )


def rank_newest_first(datasets: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based `position`, ordered by descending ID within each group of `keys`."""
    ranked = with_position(datasets, keys, bitwise_not("dataset_id"))
    return ranked.withColumn("position", col("position") + 1)


def catalog_views(datasets: DataFrame, viewer: str | None, time_zone: str) -> DataFrame:
    """Build the three catalog listings, newest first, with timestamps formatted for display.

    'anonymous' shows the published datasets, 'own' the viewer's, and 'signed_in' both.
    """
    published = is_published()
    owned = is_owned_by(viewer)
    views = array(
        when(published, "anonymous"),
        when(owned, "own"),
        when(published | owned, "signed_in"),
    )
    listings = datasets.withColumn("view", explode(array_compact(views)))
    return rank_newest_first(listings, ["view"]).select(
        "view",
        "dataset_id",
        "position",
        "text",
        "user",
        "status",
        iso_utc("created").alias("created"),
        iso_utc("published").alias("published"),
        display_time("created", time_zone).alias("created_local"),
    )


def get_top_owner(datasets: DataFrame) -> str | None:
    """Return the user who owns the most datasets, breaking ties by ascending name."""
    top_row = datasets.groupBy("user").count().orderBy(desc("count"), "user").first()
    return top_row["user"] if top_row else None


def published_feed(datasets: DataFrame, site: str) -> DataFrame:
    """Build a feed entry for each published, finished dataset, newest first."""
    return rank_newest_first(datasets.filter(is_published() & is_finished())).select(
        "dataset_id",
        "position",
        dataset_url(site, "date_path").alias("url"),
        col("text").alias("title"),
        concat("user", lit(" created a collection for "), "text").alias("content"),
        iso_utc("published").alias("updated"),
    )


def dataset_summaries(
    datasets: DataFrame, posts: DataFrame, run_time: datetime
) -> DataFrame:
    """Return `dataset_id` and `SUMMARY_FIELDS` for every dataset, including those with no posts."""
    post_counts = posts.groupBy("dataset_id").count()
    return datasets.join(post_counts, "dataset_id", "left").select(
        "dataset_id",
        col("dataset_id").alias("id"),
        col("date_path").alias("path"),
        iso_utc(lit(run_time)).alias("date"),
        zeroifnull("count").alias("num_tweets"),
        col("text").alias("term"),
    )


def comparison_candidates(datasets: DataFrame) -> DataFrame:
    """Count the comparison candidates of each started dataset and find the newest one.

    Candidates are datasets in other folders that the owner can see. They come from three pools: all
    published datasets, the owner's private ones, and (counted separately) the owner's published
    ones. To avoid a pairwise self-join, each pool is aggregated once and the count for the
    dataset's own folder is subtracted.
    """
    public_pool = lit("everyone")
    own_private_pool = concat(lit("private:"), "user")
    own_public_pool = concat(lit("public:"), "user")
    pool_keys = nvl2(
        "published", array(public_pool, own_public_pool), array(own_private_pool)
    )
    folder_stats = materialize(
        datasets.withColumn("pool", explode(pool_keys))
        .groupBy("pool", "date_path")
        .agg(count("*").alias("in_folder"), F.max("dataset_id").alias("newest"))
    )
    # The newest dataset outside any given folder is in one of the pool's two newest folders.
    newest_folders = (
        top_k(folder_stats, ["pool"], [desc("newest")], 2)
        .groupBy("pool")
        .agg(collect_list(struct("newest", "date_path")).alias("leaders"))
    )
    pool_stats = (
        folder_stats.groupBy("pool")
        .agg(F.sum("in_folder").alias("in_pool"))
        .join(newest_folders, "pool")
    )

    dataset_pools = datasets.filter(is_started()).select(
        "dataset_id",
        "date_path",
        "user",
        explode(array(public_pool, own_private_pool, own_public_pool)).alias("pool"),
    )
    dataset_pools = lookup_join(
        dataset_pools, pool_stats, ["pool"], "left", spread=["dataset_id"]
    )
    dataset_pools = lookup_join(
        dataset_pools,
        folder_stats,
        ["pool", "date_path"],
        "left",
        spread=["dataset_id"],
    )

    candidate_count = zeroifnull("in_pool") - zeroifnull("in_folder")
    other_folders = F.filter(
        "leaders", lambda folder: folder["date_path"] != col("date_path")
    )
    return dataset_pools.groupBy("dataset_id").agg(
        F.sum(when(col("pool") != own_public_pool, candidate_count)).alias(
            "candidates"
        ),
        F.sum(when(col("pool") != public_pool, candidate_count)).alias(
            "own_candidates"
        ),
        F.max(array_max(other_folders)["newest"]).alias("first_candidate_id"),
    )
