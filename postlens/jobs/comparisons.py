"""Jobs that compare datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import get_output_path
from postlens.operators import compare
from postlens.operators.catalog import filter_by_datasets
from postlens.operators.entities import hashtag_counts
from postlens.plans.flow import Flow, table_step
from postlens.scale.scratch import materialize
from postlens.sources.files import write_lines
from postlens.sources.tables import read_table


def comparison_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the datasets in each comparison with their path, search term and column name."""
    comparisons = read_table(spark, data_dir, "comparisons")
    return compare.comparison_members(
        comparisons, read_table(spark, data_dir, "datasets")
    )


def _load_members_and_counts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    members = materialize(comparison_members(spark, data_dir))
    dataset_ids = members.select("dataset_id").distinct()
    posts = filter_by_datasets(read_table(spark, data_dir, "posts"), dataset_ids)
    return members, materialize(hashtag_counts(posts))


def compare_hashtags(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every hashtag in each comparison with its count per member dataset.

    Also writes the members, and any comparisons with an unknown base dataset, as JSON.
    """
    members, counts = _load_members_and_counts(spark, data_dir)
    _save_members(
        members, data_dir, get_output_path(spark, output_dir, "compare_hashtags")
    )
    return compare.compare_hashtags(members, counts)


def _save_members(members: DataFrame, data_dir: str, path: str) -> None:
    spark = members.sparkSession
    comparisons = read_table(spark, data_dir, "comparisons")
    unknown_bases = compare.unknown_bases(
        comparisons, read_table(spark, data_dir, "datasets")
    )
    members.write.json(f"{path}/members")
    unknown_bases.write.json(f"{path}/unknown_bases")


def _build_count_flow(spark: SparkSession, output_dir: str | None) -> Flow:
    count_step = table_step("hashtag_counts", hashtag_counts, "posts")
    return Flow(
        spark, get_output_path(spark, output_dir, "compared_counts"), [count_step]
    )


def comparison_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write hashtag counts and the comparison tables derived from them; return the table cells.

    Each table is written as JSON Lines to its base dataset's directory, with one `count_<id>`
    field per member.
    """
    datasets, posts = (
        read_table(spark, data_dir, name) for name in ("datasets", "posts")
    )
    flow = _build_count_flow(spark, output_dir)
    flow.run({"datasets": datasets, "posts": posts})

    path = get_output_path(spark, output_dir, "comparison_table")
    members = materialize(comparison_members(spark, data_dir))
    _save_members(members, data_dir, path)
    comparison_counts = compare.compare_hashtags(members, flow.read("hashtag_counts"))
    records = materialize(compare.comparison_records(comparison_counts))
    records_by_base = records.withColumnRenamed("base_id", "dataset_id")
    write_lines(records_by_base, f"{path}/tables", "record", order_by="position")
    return compare.comparison_cells(records)


def wide_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    base_id: int,
    other_ids: Sequence[int] = (),
) -> DataFrame:
    """Pivot the counts written by `comparison_table` into one column per requested dataset."""
    id_pairs = [(base_id, other_id) for other_id in (base_id, *other_ids)]
    comparison = spark.createDataFrame(id_pairs, "base_id BIGINT, other_id BIGINT")
    members = compare.comparison_members(
        comparison, read_table(spark, data_dir, "datasets")
    )
    counts = _build_count_flow(spark, output_dir).read("hashtag_counts")
    return compare.comparison_table(members, counts, base_id)


def compare_top_hashtags(
    spark: SparkSession, data_dir: str, k: int = compare.CHARTED_TAGS
) -> DataFrame:
    """Compare each base dataset's top `k` hashtags with their counts in the other members."""
    return compare.compare_top_hashtags(*_load_members_and_counts(spark, data_dir), k)


def comparison_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hashtag similarity between each base dataset and the datasets compared with it."""
    return compare.comparison_similarity(*_load_members_and_counts(spark, data_dir))


def dataset_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find datasets that have posts in common and measure their overlap."""
    return compare.dataset_overlap(read_table(spark, data_dir, "posts"))
