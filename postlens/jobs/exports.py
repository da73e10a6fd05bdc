"""Jobs that export datasets as flat CSV, id lists, samples and summaries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postlens.functions.terms import DEFAULT_REQUESTED_COUNT
from postlens.jobs import DEFAULT_RUN_TIME, get_output_path
from postlens.operators import catalog, sampling
from postlens.operators.flatten import flatten_posts
from postlens.scale.scratch import materialize
from postlens.sources.outputs import WRITERS
from postlens.sources.posts import write_flat_csv
from postlens.sources.store import DatasetStore
from postlens.sources.tables import read_table


def flat_posts_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    legacy_header: bool = False,
) -> DataFrame:
    """Export every post as one flat CSV row for spreadsheets."""
    flat_posts = flatten_posts(read_table(spark, data_dir, "posts"))
    write_flat_csv(
        flat_posts, get_output_path(spark, output_dir, "flat_posts_csv"), legacy_header
    )
    return flat_posts


def post_id_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each dataset as a list of post ids, for use when posts cannot be redistributed."""
    posts = read_table(spark, data_dir, "posts")
    WRITERS["post_id_list"](posts, get_output_path(spark, output_dir, "post_id_list"))
    return sampling.post_id_list(posts).drop("seq")


def first_posts(
    spark: SparkSession, data_dir: str, count: int = DEFAULT_REQUESTED_COUNT
) -> DataFrame:
    """Return the first `count` posts of each dataset, matching a search with that limit."""
    posts = read_table(spark, data_dir, "posts")
    limited_posts = posts.join(sampling.first_lines(posts, count), sampling.LINE_KEY)
    return limited_posts.select("dataset_id", "rank", "seq", "id_str", "text")


def dataset_summaries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Summarise each dataset's search term, path and size, writing one JSON object per dataset."""
    datasets = read_table(spark, data_dir, "datasets")
    posts = read_table(spark, data_dir, "posts")
    summaries = materialize(catalog.dataset_summaries(datasets, posts, run_time))
    WRITERS["dataset_summaries"](
        summaries, get_output_path(spark, output_dir, "dataset_summaries")
    )
    return summaries.select(*catalog.SUMMARY_FIELDS)


def _replace_samples(
    sample: DataFrame, datasets: DataFrame, output_dir: str | None
) -> None:
    """Overwrite the stored samples of `datasets`; `DatasetStore.folders("csv")` locates them."""
    spark = sample.sparkSession
    with DatasetStore(spark, get_output_path(spark, output_dir, "samples")).replace(
        datasets
    ) as commit:
        write_flat_csv(flatten_posts(sample), commit.folder("csv"))


def sample_posts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    size: int = sampling.SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Write a uniform sample of each dataset as flat CSV, replacing the previous sample."""
    posts = read_table(spark, data_dir, "posts")
    sampled_lines = materialize(sampling.sample_lines(posts, size, seed))
    sample = materialize(posts.join(sampled_lines, sampling.LINE_KEY))
    _replace_samples(sample, posts.select("dataset_id").distinct(), output_dir)
    return sample.select("dataset_id", "sample_no", "seq", "id_str", "text")


def quick_sample(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Sample ten line numbers per dataset and write the matching posts as flat CSV."""
    datasets = read_table(spark, data_dir, "datasets")
    posts = read_table(spark, data_dir, "posts")
    sampled_lines = materialize(
        sampling.quick_draws(datasets, sampling.post_id_list(posts), seed=seed)
    )
    _replace_samples(
        materialize(sampling.posts_at(posts, sampled_lines)), datasets, output_dir
    )
    return sampled_lines
