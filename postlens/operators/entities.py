"""Hashtags, mentions, links and photos: occurrences, counts, edge lists and indexes.

Counts include every occurrence: a tag used twice in a post counts twice, and so does a post that
was collected twice. Indexes are deduplicated. Tags and mentioned screen names are lowercased.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    explode,
    isnotnull,
    lit,
    lower,
    posexplode,
    when,
)

from postlens.functions.posts import (
    AUTHOR,
    HASHTAGS,
    LINKS,
    MEDIA_TYPES,
    MEDIA_URLS,
    MENTIONS,
)
from postlens.functions.urls import file_stem, url_domain, url_file

ENTITY_KINDS = ("hashtag", "mention", "photo")
ENTITY_KEY = ["dataset_id", "kind", "entity"]


def _explode(
    posts: DataFrame, array_column: Column, alias: str, columns: Sequence[Column | str]
) -> DataFrame:
    # Project first: selecting a nested field alongside the explode would scan its whole struct.
    return posts.select(*columns, array_column.alias(alias)).withColumn(
        alias, explode(alias)
    )


def _explode_non_null(
    posts: DataFrame, array_column: str, alias: str, columns: Sequence[Column | str]
) -> DataFrame:
    return _explode(posts, col(array_column), alias, columns).filter(isnotnull(alias))


def hashtags(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per hashtag occurrence, with `columns` and `hashtag`."""
    return _explode_non_null(posts, HASHTAGS, "hashtag", columns).withColumn(
        "hashtag", lower("hashtag")
    )


def mentions(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per mention, with `columns` and `screen_name`."""
    screen_names = _explode_non_null(posts, MENTIONS, "screen_name", columns)
    return screen_names.withColumn("screen_name", lower("screen_name"))


def links(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per link, with `columns` and `url` (null if the link was not expanded)."""
    return _explode(posts, col(LINKS), "url", columns)


def photos(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per photo, with `columns` and `url`. Other media types are excluded."""
    media = arrays_zip(col(MEDIA_TYPES).alias("type"), col(MEDIA_URLS).alias("url"))
    media_items = _explode(posts, media, "item", columns)
    photo_items = media_items.filter("item.type = 'photo' AND item.url IS NOT NULL")
    return photo_items.withColumn("url", col("item.url")).drop("item")


def hashtag_counts(posts: DataFrame) -> DataFrame:
    """(dataset_id, hashtag, count)."""
    return hashtags(posts, "dataset_id").groupBy("dataset_id", "hashtag").count()


def mention_counts(posts: DataFrame) -> DataFrame:
    """Count mentions, returning (dataset_id, screen_name, count)."""
    return mentions(posts, "dataset_id").groupBy("dataset_id", "screen_name").count()


def url_counts(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, url, count) by exact URL. Links without a URL are grouped under null."""
    return links(posts, "dataset_id").groupBy("dataset_id", "url").count()


def domain_counts(posts: DataFrame) -> DataFrame:
    """Count links by domain, returning (dataset_id, url, count) with the domain in `url`."""
    return (
        links(posts, "dataset_id")
        .groupBy("dataset_id", url_domain("url").alias("url"))
        .count()
    )


def photo_counts(posts: DataFrame) -> DataFrame:
    """(dataset_id, url, file, count), where `file` is the name the photo is stored under."""
    counts = photos(posts, "dataset_id").groupBy("dataset_id", "url").count()
    return counts.select("dataset_id", "url", url_file("url").alias("file"), "count")


def hashtag_edges(posts: DataFrame) -> DataFrame:
    """(dataset_id, seq, user, hashtag) for every use of a tag. Authors keep their case."""
    return hashtags(posts, "dataset_id", "seq", col(AUTHOR).alias("user"))


def mention_edges(posts: DataFrame) -> DataFrame:
    """(dataset_id, seq, from_user, to_user) for every mention. Both names keep their case."""
    columns = ["dataset_id", "seq", col(AUTHOR).alias("from_user")]
    return _explode_non_null(posts, MENTIONS, "to_user", columns)


def entity_occurrences(
    posts: DataFrame, kinds: Sequence[str] = ENTITY_KINDS
) -> DataFrame:
    """Extract (dataset_id, kind, entity, post_id) for the given entity kinds in a single pass.

    A photo's entity is the stem of its file name. The extra kind 'post' emits one row per post,
    with an empty string as the entity.
    """
    entity_arrays = posts.select(
        "dataset_id",
        col("id").alias("post_id"),
        col(MEDIA_TYPES).alias("media_types"),
        col(HASHTAGS).alias("hashtag"),
        col(MENTIONS).alias("mention"),
        col(MEDIA_URLS).alias("photo"),
        array(lit("")).alias("post"),
    )
    entity = when(col("kind") == "photo", file_stem(url_file("item"))).otherwise(
        lower("item")
    )
    return (
        entity_arrays.unpivot(
            ["dataset_id", "post_id", "media_types"], list(kinds), "kind", "items"
        )
        .select("*", posexplode("items").alias("slot", "item"))
        .filter(
            "item IS NOT NULL AND (kind != 'photo' OR get(media_types, slot) = 'photo')"
        )
        .select("dataset_id", "kind", entity.alias("entity"), "post_id")
    )


def entity_counts(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, kind, entity, count) for hashtags, mentions and photos."""
    return entity_occurrences(posts).groupBy(*ENTITY_KEY).count()


def merge_entity_counts(parts: DataFrame) -> DataFrame:
    """Sum partial `entity_counts` results into totals."""
    return parts.groupBy(*ENTITY_KEY).agg(F.sum("count").alias("count"))


def entity_index(posts: DataFrame, kinds: Sequence[str] = ENTITY_KINDS) -> DataFrame:
    """Build the inverted index (dataset_id, kind, entity, post_id).

    The index uses rows rather than arrays because one tag can appear in nearly every post.
    """
    return entity_occurrences(posts, kinds).distinct()


def distinct_post_ids(posts: DataFrame) -> DataFrame:
    """Return (dataset_id, post_id, lines, first_seq) per post. `lines` is its occurrence count."""
    return posts.groupBy("dataset_id", col("id").alias("post_id")).agg(
        count("*").alias("lines"), F.min("seq").alias("first_seq")
    )
