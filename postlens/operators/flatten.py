"""Flatten nested posts for spreadsheet export."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col

from postlens.functions.posts import (
    AUTHOR,
    HASHTAGS,
    LINKS,
    coordinates_text,
    post_url,
    profile_urls,
)

# The columns of the flat export, in output order.
FLAT_COLUMNS = """
    coordinates created_at hashtags media urls favorite_count id in_reply_to_screen_name
    in_reply_to_status_id in_reply_to_user_id lang place possibly_sensitive retweet_count
    retweet_id retweet_screen_name source text tweet_url user_created_at user_screen_name
    user_default_profile_image user_description user_favourites_count user_followers_count
    user_friends_count user_listed_count user_location user_name user_screen_name_2
    user_statuses_count user_time_zone user_urls user_verified
""".split()


def flatten_posts(posts: DataFrame) -> DataFrame:
    """Flatten each post to `dataset_id`, `seq` and the `FLAT_COLUMNS`.

    Arrays are joined with spaces, preserving order and case. Unless derived here, `user_x`
    columns are copied from `user.x` and other columns from the field of the same name.
    """
    derived_columns = {
        "coordinates": coordinates_text(),
        "hashtags": array_join(HASHTAGS, " "),
        "media": array_join("entities.media.expanded_url", " "),
        "urls": array_join(LINKS, " "),
        "id": col("id_str"),
        "place": col("place.full_name"),
        "retweet_id": col("retweeted_status.id_str"),
        "retweet_screen_name": col("retweeted_status.user.screen_name"),
        "tweet_url": post_url(),
        "user_screen_name_2": col(AUTHOR),
        "user_urls": profile_urls(),
    }
    user_columns = {
        name: col("user")[name.removeprefix("user_")]
        for name in FLAT_COLUMNS
        if name.startswith("user_") and name not in derived_columns
    }
    return posts.withColumns(derived_columns | user_columns).select(
        "dataset_id", "seq", *FLAT_COLUMNS
    )
