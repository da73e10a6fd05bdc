"""Column expressions for posts.

Arrays are referenced by their leaf field, so nested schema pruning reads only that Parquet field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    lower,
    rint,
    signum,
    size,
    transform,
    try_divide,
    when,
)

AUTHOR = "user.screen_name"
HASHTAGS = "entities.hashtags.text"
MENTIONS = "entities.user_mentions.screen_name"
LINKS = "entities.urls.expanded_url"
MEDIA_URLS = "entities.media.media_url"
MEDIA_TYPES = "entities.media.type"


def account() -> Column:
    """Return the author's lowercased screen name, used as a case-insensitive account key."""
    return lower(AUTHOR)


def lowercase_array(items: Column | str) -> Column:
    """Lowercase each element of a string array."""
    return transform(items, lambda item: lower(item))


def original_id() -> Column:
    """Return the id of the retweeted post, or the post's own id if it is not a retweet."""
    return coalesce("retweeted_status.id_str", "id_str")


def follow_ratio() -> Column:
    """Return the author's follower-to-following ratio, or null if they follow no accounts."""
    friends_count = col("user.friends_count")
    return when(friends_count > 0, try_divide("user.followers_count", friends_count))


def post_url() -> Column:
    """Return the post's public URL, or null if the author is missing."""
    return concat(lit("https://twitter.com/"), AUTHOR, lit("/status/"), "id_str")


def profile_urls() -> Column:
    """Return the URLs in the author's profile, space-separated; null only if `user` is null."""
    urls = array_join(array_remove("user.entities.url.urls.expanded_url", ""), " ")
    return when(col("user").isNotNull(), coalesce(urls, lit("")))


def coordinates_text() -> Column:
    """Format longitude and latitude to six decimals; null unless there are two finite values."""
    coords = col("coordinates.coordinates")
    longitude = get(coords, 0)
    latitude = get(coords, 1)
    is_valid = (size(coords) == 2) & (F.abs(longitude) + F.abs(latitude) < float("inf"))
    text = format_string(
        "%.6f %.6f", _round_to_six_decimals(longitude), _round_to_six_decimals(latitude)
    )
    return when(is_valid, text)


def _round_to_six_decimals(value: Column) -> Column:
    """Round the exact binary value to six decimals, ties to even, as C's `printf` does.

    The JVM rounds the shortest decimal representation instead, which can produce false ties.
    Scaling the high and low parts of the value separately is exact and identifies the true ties.
    """
    scaled = value * 1e6
    high = value.cast("float").cast("double")
    rounding_error = (high * 1e6 - scaled) + (value - high) * 1e6
    tie_correction = when(
        F.abs(scaled - rint(scaled)) == 0.5, signum(rounding_error) / 4
    )
    return rint(coalesce(scaled + tie_correction, scaled)) / 1e6
