"""Search terms: words, `#tag`, `@name` and `from:name`, all of which a post must match."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    split,
    when,
)

HASHTAG_PREFIX, MENTION_PREFIX, AUTHOR_PREFIX = "#", "@", "from:"

DEFAULT_REQUESTED_COUNT = 1000


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace and return the distinct lowercase tokens."""
    return array_distinct(array_remove(split(lower(text), r"\s+"), ""))


def requested_count(raw_count: Column | str) -> Column:
    """Parse the post count from a search form, using the default if it is not an integer."""
    digits = regexp_extract(raw_count, r"^ *([+-]?[0-9]{1,18}) *\z", 1)
    return coalesce(digits.try_cast("long"), lit(DEFAULT_REQUESTED_COUNT))


def refine_term(term: Column, suffix: Column) -> Column:
    """Append a space and `suffix` to the search term, unless it already contains `suffix`."""
    return when(term.contains(suffix), term).otherwise(concat(term, lit(" "), suffix))
