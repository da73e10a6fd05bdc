"""Run a batch of searches against an archive of posts.

A post matches a term if it contains all of the term's tokens: `#tag` in its hashtags, `@name` in
its mentions, `from:name` as its author, and anything else as a whole word in its text. Matching is
case-insensitive, and wildcards are not supported.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    length,
    lit,
    log2,
    lower,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from postlens.functions.posts import AUTHOR, HASHTAGS, MENTIONS
from postlens.functions.terms import (
    AUTHOR_PREFIX,
    HASHTAG_PREFIX,
    MENTION_PREFIX,
    words,
)
from postlens.scale.limits import is_small
from postlens.scale.ordering import with_position
from postlens.scale.scratch import materialize
from postlens.scale.skew import (
    broadcast_if_small,
    can_broadcast,
    lookup_join,
    pair_join,
    salted_join,
    tiled_join,
)


def _post_tokens() -> Column:
    """Return a post's distinct search tokens, ignoring text words with a prefix such as `#`."""

    def to_prefixed_tokens(prefix: str, items: Column | str) -> Column:
        tokens = transform(items, lambda item: concat(lit(prefix), lower(item)))
        return coalesce(tokens, array())

    prefix_pattern = f"^(?:{HASHTAG_PREFIX}|{MENTION_PREFIX}|{AUTHOR_PREFIX})"
    plain_words = F.filter(words("text"), lambda word: ~word.rlike(prefix_pattern))
    return array_distinct(
        concat(
            coalesce(plain_words, array()),
            to_prefixed_tokens(HASHTAG_PREFIX, HASHTAGS),
            to_prefixed_tokens(MENTION_PREFIX, MENTIONS),
            to_prefixed_tokens(AUTHOR_PREFIX, array(AUTHOR)),
        )
    )


def match_terms(terms: DataFrame, archive: DataFrame) -> DataFrame:
    """Join each row of `terms` to the `archive_id` of every matching post.

    `terms` has one row per `term`, an array of tokens. A term is evaluated only against posts that
    contain its anchor: the token shared by the fewest other terms, preferring the longest on ties.
    """
    term_tokens = terms.withColumn("token", explode("term"))
    token_counts = term_tokens.groupBy("token").count()
    anchors = materialize(
        lookup_join(term_tokens, token_counts, ["token"], spread=["term"])
        .groupBy(*terms.columns)
        .agg(F.min(struct("count", -length("token"), "token"))["token"].alias("token"))
    )
    postings = archive.select("archive_id", _post_tokens().alias("tokens"))
    postings = postings.withColumn("token", explode("tokens"))
    if can_broadcast(anchors):
        candidates = postings.join(broadcast(anchors), "token")
    else:
        candidates = tiled_join(
            _filter_to_query_tokens(postings, token_counts), anchors, ["token"]
        )
    has_all_tokens = forall("term", lambda token: array_contains("tokens", token))
    return candidates.filter(has_all_tokens).select(*terms.columns, "archive_id")


def _filter_to_query_tokens(postings: DataFrame, query_tokens: DataFrame) -> DataFrame:
    """Filter postings to the tokens used by at least one term, to reduce shuffle size."""
    post_tokens = postings.drop("tokens")
    matched = lookup_join(
        post_tokens, query_tokens, ["token"], "left_semi", spread=["archive_id"]
    )
    posts = materialize(
        matched.groupBy("archive_id").agg(collect_list("token").alias("tokens"))
    )
    return posts.withColumn("token", explode("tokens"))


def _find_cutoff_ids(matches: DataFrame, first_id: int) -> DataFrame:
    """Return (term, last_id), an upper bound on the ids of each term's first `most` matches.

    For a term with fewer matches, this is the id of its last match. Matches are only counted, in
    buckets of ids. A bucket spans about 2% of its offset from `first_id`, so a term has at most
    2,049 buckets, and the last required bucket adds few extra rows.
    """
    offset = col("archive_id").cast("decimal(20)") - first_id + 1
    buckets = matches.groupBy("term", "most", floor(32 * log2(offset))).agg(
        count("*").alias("found"), F.max("archive_id").alias("last_id")
    )
    preceding_count = F.sum("found").over(
        Window.partitionBy("term").orderBy("last_id")
    ) - col("found")
    required_buckets = buckets.withColumn("earlier", preceding_count).filter(
        "earlier < most"
    )
    return required_buckets.groupBy("term").agg(F.max("last_id").alias("last_id"))


def first_matches(searches: DataFrame, archive: DataFrame) -> DataFrame:
    """Return (request_id, seq, archive_id) for the first matches of each search, in arrival order.

    `searches` has the columns (request_id, text, requested_count). Terms are deduplicated before
    matching. A large archive is scanned twice, the first time only to count matches, so that the
    number of rows materialized stays close to the number needed.
    """
    searches = searches.filter("requested_count > 0").select(
        "request_id", "requested_count", sort_array(words("text")).alias("term")
    )
    terms = materialize(
        searches.groupBy("term").agg(F.max("requested_count").alias("most"))
    )
    matches = match_terms(terms, archive)
    if not is_small(archive):
        cutoffs = _find_cutoff_ids(
            matches, archive.agg(zeroifnull(F.min("archive_id"))).first()[0]
        )
        bounded_terms = materialize(terms.join(cutoffs, "term"))
        matches = materialize(
            match_terms(bounded_terms, archive).filter("archive_id <= last_id")
        )

    # Split matches into pages that double in size, so a search joins at most twice as many rows
    # as it returns, even if another search for the same term requests far more.
    pages = (
        with_position(matches, ["term"], col("archive_id"))
        .filter("position < most")
        .selectExpr(
            "term", "int(log2(position + 1)) AS page", "position AS seq", "archive_id"
        )
    )
    page_requests = searches.withColumn(
        "page", expr("explode(sequence(0, int(log2(requested_count))))")
    )
    results = pair_join(page_requests, pages, ["term", "page"]).filter(
        "seq < requested_count"
    )
    return results.select("request_id", "seq", "archive_id")


def _filter_posts_by_ids(archive: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the posts with the given distinct `archive_id` values.

    A small set of ids is broadcast to avoid shuffling a large archive.
    """
    return archive.join(
        ids if is_small(archive) else broadcast_if_small(ids), "archive_id", "semi"
    )


def collect_posts(searches: DataFrame, archive: DataFrame) -> DataFrame:
    """Return `first_matches` joined with the full post records."""
    matches = materialize(first_matches(searches, archive))
    matched_posts = _filter_posts_by_ids(
        archive, matches.select("archive_id").distinct()
    )
    posts = salted_join(matches, matched_posts, ["archive_id"], spread=["request_id"])
    return posts.select("request_id", "seq", *archive.columns)


def rehydrate(id_lists: DataFrame, archive: DataFrame) -> DataFrame:
    """Return each distinct (dataset_id, id_str) with a `found` flag and its latest archived post.

    The post columns are null if the post is no longer in the archive.
    """
    ids = materialize(id_lists.select("dataset_id", "id_str").distinct())
    post_columns = [name for name in archive.columns if name != "id_str"]
    latest_versions = archive.groupBy("id_str").agg(
        F.max("archive_id").alias("archive_id")
    )
    archive_ids = materialize(
        latest_versions.join(ids.select("id_str").distinct(), "id_str").drop("id_str")
    )
    matched_posts = _filter_posts_by_ids(archive, archive_ids)
    posts = salted_join(ids, matched_posts, ["id_str"], "left", spread=["dataset_id"])
    return posts.select(
        "dataset_id", "id_str", isnotnull("archive_id").alias("found"), *post_columns
    )
