"""Compare datasets by hashtag usage and post overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    format_string,
    from_json,
    lit,
    map_from_entries,
    rtrim,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from postlens.scale.ordering import top_k, with_rank
from postlens.scale.scratch import materialize, materialize_if_large
from postlens.scale.skew import lookup_join, pair_join, salted_join

CHARTED_TAGS = 25
COUNT_COLUMN_PREFIX = "count_"


def _count_column_name() -> Column:
    return concat(lit(COUNT_COLUMN_PREFIX), "dataset_id")


def _join_by_dataset(
    df: DataFrame, id_column: str, lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per dataset, using `id_column` as the join key."""
    keyed = df.withColumn("dataset_id", col(id_column))
    return lookup_join(keyed, lookup, ["dataset_id"], how, spread=df.columns).drop(
        "dataset_id"
    )


def comparison_members(comparisons: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return (base_id, dataset_id, date_path, text, name) for each dataset in each comparison.

    Members include the base and are deduplicated. Datasets missing from the catalog are dropped.
    If the base is missing, the whole comparison is dropped.
    """
    catalog = materialize_if_large(datasets.select("dataset_id", "date_path", "text"))
    member_ids = comparisons.select(
        "base_id", explode(array("base_id", "other_id")).alias("pick")
    )
    with_known_base = _join_by_dataset(
        member_ids.distinct(), "base_id", catalog, "left_semi"
    )
    members = _join_by_dataset(with_known_base, "pick", catalog).withColumnRenamed(
        "pick", "dataset_id"
    )
    column_name = _count_column_name().alias("name")
    return members.select("base_id", "dataset_id", "date_path", "text", column_name)


def unknown_bases(comparisons: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the distinct `base_id` values that are missing from the catalog."""
    known_ids = datasets.select(col("dataset_id").alias("base_id"))
    return (
        comparisons.select("base_id").distinct().join(known_ids, "base_id", "left_anti")
    )


def _base_count() -> Column:
    is_base = col("dataset_id") == col("base_id")
    return F.max(when(is_base, col("count")).otherwise(0)).alias("base_count")


def compare_hashtags(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (base_id, hashtag, position, base_count, dataset_ids, counts) for all members' tags.

    `counts` holds the tag's count in each of `dataset_ids`, or 0 where it is absent. `position`
    is the tag's 1-based rank by descending count in the base dataset.
    """
    members = members.select("base_id", "dataset_id")
    counts_by_member = map_from_entries(collect_list(struct("dataset_id", "count")))
    tag_counts = (
        pair_join(counts, members, ["dataset_id"])
        .groupBy("base_id", "hashtag")
        .agg(_base_count(), counts_by_member.alias("by_member"))
    )
    ranked = with_rank(tag_counts, ["base_id"], [desc("base_count"), "hashtag"])
    member_ids = members.groupBy("base_id").agg(
        sort_array(collect_list("dataset_id")).alias("dataset_ids")
    )
    return lookup_join(ranked, member_ids, ["base_id"], spread=["hashtag"]).select(
        "base_id",
        "hashtag",
        col("rank").alias("position"),
        "base_count",
        "dataset_ids",
        expr("transform(dataset_ids, id -> coalesce(by_member[id], 0)) AS counts"),
    )


def compare_top_hashtags(
    members: DataFrame, counts: DataFrame, k: int = CHARTED_TAGS
) -> DataFrame:
    """Return (base_id, rank, dataset_id, hashtag, name, text, value) for each base's top `k` tags.

    A base with fewer tags is padded with the other members' tags in alphabetical order. Only the
    base's most frequent tags and each member's first `k` alphabetically can qualify, so the counts
    are pruned before the join.
    """
    top_by_count = top_k(counts, ["dataset_id"], [desc("count"), "hashtag"], k)
    first_by_name = top_k(counts, ["dataset_id"], ["hashtag"], k)
    pruned_counts = top_by_count.union(first_by_name).drop("rank")
    candidates = (
        lookup_join(members, pruned_counts, ["dataset_id"], spread=["base_id"])
        .groupBy("base_id", "hashtag")
        .agg(_base_count())
    )
    top_tags = top_k(candidates, ["base_id"], [desc("base_count"), "hashtag"], k)
    member_tags = lookup_join(members, top_tags, ["base_id"], spread=["dataset_id"])
    with_counts = lookup_join(
        member_tags, counts, ["dataset_id", "hashtag"], "left", spread=["base_id"]
    )
    value = zeroifnull("count").alias("value")
    return with_counts.select(
        "base_id", "rank", "dataset_id", "hashtag", "name", "text", value
    )


def comparison_records(hashtag_comparison: DataFrame) -> DataFrame:
    """Serialize each row of `compare_hashtags` to JSON, returning (base_id, position, record).

    The JSON keys are `hashtag` and one `count_<id>` per member, so they vary by comparison.
    """

    def format_count_field(dataset_id: Column, count: Column) -> Column:
        return format_string(f',"{COUNT_COLUMN_PREFIX}%d":%d', dataset_id, count)

    json_prefix = rtrim(to_json(struct("hashtag")), lit("}"))
    count_fields = array_join(zip_with("dataset_ids", "counts", format_count_field), "")
    record = concat(json_prefix, count_fields, lit("}")).alias("record")
    return hashtag_comparison.select("base_id", "position", record)


def comparison_cells(records: DataFrame) -> DataFrame:
    """Explode `comparison_records` into (base_id, hashtag, column_name, position, count) rows."""
    fields = from_json("record", "MAP<STRING, STRING>", {"mode": "FAILFAST"})
    cells = records.withColumn("fields", fields).select("*", explode("fields"))
    return cells.filter("key != 'hashtag'").selectExpr(
        "base_id",
        "fields.hashtag",
        "key AS column_name",
        "position",
        "bigint(value) AS count",
    )


def comparison_table(members: DataFrame, counts: DataFrame, base_id: int) -> DataFrame:
    """Pivot one comparison to `hashtag` and a `count_<id>` per member, highest base count first."""
    max_pivot_values = int(members.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    member_rows = (
        members.filter(col("base_id") == base_id)
        .select("dataset_id")
        .take(max_pivot_values + 1)
    )
    member_ids = sorted(row.dataset_id for row in member_rows)
    if not member_ids:
        raise ValueError(f"there is no comparison with a known base {base_id}")
    if len(member_ids) > max_pivot_values:
        raise ValueError(f"comparison {base_id} is too wide for one column per member")
    return (
        counts.filter(col("dataset_id").isin(member_ids))
        .withColumn("name", _count_column_name())
        .groupBy("hashtag")
        .pivot(
            "name", [f"{COUNT_COLUMN_PREFIX}{member_id}" for member_id in member_ids]
        )
        .sum("count")
        .fillna(0)
        .orderBy(desc(f"{COUNT_COLUMN_PREFIX}{base_id}"), "hashtag")
    )


def comparison_similarity(members: DataFrame, counts: DataFrame) -> DataFrame:
    """Return (base_id, other_id, shared, base_only, other_only, cosine) per base/member pair.

    `cosine` is the cosine similarity of the tag count vectors, or null if either has no tags.
    """
    pair_key = ["base_id", "other_id"]
    tag_stats = materialize_if_large(
        counts.groupBy("dataset_id").agg(
            F.count("*").alias("tags"), sqrt(F.sum(F.pow("count", 2))).alias("norm")
        )
    )
    pairs = (
        members.filter("dataset_id != base_id")
        .select("base_id", "dataset_id")
        .toDF(*pair_key)
    )
    for side in ("base", "other"):
        with_stats = _join_by_dataset(pairs, f"{side}_id", tag_stats, "left").fillna(
            0, "tags"
        )
        pairs = with_stats.withColumnsRenamed(
            {"tags": f"{side}_tags", "norm": f"{side}_norm"}
        )
    pairs = materialize(pairs)

    # For each pair, look up the smaller dataset's tags in the larger one.
    join_sides = pairs.selectExpr(
        *pair_key,
        "IF(base_tags <= other_tags, base_id, other_id) AS dataset_id",
        "IF(base_tags <= other_tags, other_id, base_id) AS larger_id",
    )
    probe_tags = pair_join(counts, join_sides, ["dataset_id"]).selectExpr(
        *pair_key, "larger_id AS dataset_id", "hashtag", "double(count) AS weight"
    )
    overlap = (
        lookup_join(probe_tags, counts, ["dataset_id", "hashtag"], spread=pair_key)
        .groupBy(*pair_key)
        .agg(F.count("*").alias("shared"), expr("sum(weight * count) AS product"))
    )
    return (
        pairs.join(overlap, pair_key, "left")
        .fillna(0, ["shared", "product"])
        .selectExpr(
            *pair_key,
            "shared",
            "base_tags - shared AS base_only",
            "other_tags - shared AS other_only",
            "product / (base_norm * other_norm) AS cosine",
        )
    )


def dataset_overlap(posts: DataFrame) -> DataFrame:
    """Return (dataset_a, dataset_b, shared, posts_a, posts_b, jaccard) for datasets sharing a post.

    Repeated searches collect many of the same posts. Posts that belong to exactly the same set of
    datasets are therefore grouped by a 128-bit fingerprint of that set, and only one
    representative per group is expanded into dataset pairs.
    """
    dataset_posts = materialize(posts.select("dataset_id", "id").distinct())
    fingerprint = [bit_xor(xxhash64(lit(seed), "dataset_id")) for seed in (0, 1)]
    representatives = (
        dataset_posts.groupBy("id")
        .agg(F.count("*").alias("holders"), struct(*fingerprint).alias("fingerprint"))
        .filter("holders > 1")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("id"), F.count("*").alias("posts"))
        .drop("fingerprint")
    )
    memberships = materialize(
        salted_join(dataset_posts, representatives, ["id"], spread=["dataset_id"])
    )
    pairs = materialize_if_large(
        pair_join(
            memberships.selectExpr("id", "dataset_id AS dataset_a"), memberships, ["id"]
        )
        .filter("dataset_a < dataset_id")
        .groupBy("dataset_a", col("dataset_id").alias("dataset_b"))
        .agg(F.sum("posts").alias("shared"))
    )
    post_counts = materialize_if_large(dataset_posts.groupBy("dataset_id").count())
    for side in "ab":
        pairs = _join_by_dataset(
            pairs, f"dataset_{side}", post_counts
        ).withColumnRenamed("count", f"posts_{side}")
    return pairs.withColumn("jaccard", expr("shared / (posts_a + posts_b - shared)"))
