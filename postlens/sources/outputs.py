"""Export formats and writers for each result, shared by all jobs and flows."""

from functools import partial

from pyspark.sql import DataFrame

from postlens.operators.catalog import SUMMARY_FIELDS
from postlens.operators.flatten import FLAT_COLUMNS
from postlens.operators.media import manifest_lines
from postlens.sources.files import write_csv, write_json_lines, write_lines

# Maps each CSV output to its columns and sort key.
CSV_LAYOUTS = {
    "hashtag_counts": (["hashtag", "count"], "hashtag"),
    "mention_counts": (["screen_name", "count"], "screen_name"),
    "url_counts": (["url", "count"], "url"),
    "domain_counts": (["url", "count"], "url"),
    "photo_counts": (["url", "file", "count"], "url"),
    "follower_counts": (["user", "count"], "user"),
    "follow_ratios": (["user", "count"], "user"),
    "hashtag_edges": (["user", "hashtag"], "seq"),
    "mention_edges": (["from_user", "to_user"], "seq"),
    "top_retweets": (["tweet_id", "count"], "rank"),
    "flat_posts_csv": (FLAT_COLUMNS, "seq"),
    "quick_sample": (FLAT_COLUMNS, "seq"),
    "sample_posts": (FLAT_COLUMNS, "seq"),
}


def _write_manifests(downloads: DataFrame, path: str) -> None:
    write_lines(manifest_lines(downloads), path, "line", order_by="url")


# Maps each result name to the function that writes its DataFrame to a path.
WRITERS = {
    **{
        name: partial(write_csv, columns=cols, order_by=sort_key)
        for name, (cols, sort_key) in CSV_LAYOUTS.items()
    },
    "post_id_list": partial(write_lines, column="id_str", order_by="seq"),
    "dataset_summaries": partial(
        write_json_lines, columns=SUMMARY_FIELDS, order_by="id"
    ),
    "fetch_media": _write_manifests,
}
