"""Parse raw JSON lines into typed posts and assign each line a validation status."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    concat,
    count,
    exists,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

from postlens.schemas import POST_SCHEMA

_ASCII_WHITE_SPACE = " \t\n\v\f\r"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "failure",
}


def _decode_object(line: Column, schema_ddl: str) -> Column:
    """Parse a line into a struct, or null unless it is exactly one object matching `schema_ddl`.

    `from_json` stops after the first value and ignores the rest, so two concatenated posts would
    parse as one. To detect this, the line is wrapped in an array and followed by a sentinel it
    cannot contain (its own hash). The sentinel is the second element only if the line is one value.
    """
    sentinel = xxhash64(line).cast("string")
    wrapped = concat(
        lit('{"items":['), line, lit(',{"id_str":"'), sentinel, lit('"}]}')
    )
    parsed = from_json(
        wrapped,
        f"items ARRAY<STRUCT<{schema_ddl}>>, failure STRING",
        _STRICT_JSON_OPTIONS,
    )

    def extract_single_item(result: Column) -> Column:
        items = result["items"]
        is_valid = result["failure"].isNull() & (get(items, 1)["id_str"] == sentinel)
        return when(is_valid, get(items, 0))

    # Binding the result to a lambda variable makes Spark parse each line once.
    return transform(array(parsed), extract_single_item)[0]


def _lacks_id(post: Column) -> Column:
    return post["id"].isNull() | post["id_str"].isNull()


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate `line` into (verdict, post, line), preserving the source metadata columns.

    Rejected rows have the verdict 'blank', 'malformed', 'not_a_post' or 'wrong_type'; they keep
    `line` and have a null `post`. Accepted rows have a `post` and a null `line`; their verdict is
    'ok' or one of the warnings 'no_author', 'no_entities' and 'null_url'.
    """
    text = btrim("line", lit(_ASCII_WHITE_SPACE))
    post, ids = col("post"), col("ids")
    # Only lines that fail the typed parse are parsed again, to determine the failure reason.
    decoded = lines.withColumn("post", _decode_object(text, POST_SCHEMA)).withColumn(
        "ids", when(post.isNull(), _decode_object(text, "id STRING, id_str STRING"))
    )

    failure_reason = (
        when(text == "", "blank")
        .when(ids.isNull(), "malformed")
        .when(_lacks_id(ids), "not_a_post")
        .otherwise("wrong_type")
    )
    hashtags, mentions, urls = (
        post["entities"][name] for name in ("hashtags", "user_mentions", "urls")
    )
    verdict = (
        when(post.isNull(), failure_reason)
        .when(_lacks_id(post), "not_a_post")
        .when(post["user"]["screen_name"].isNull(), "no_author")
        .when(hashtags.isNull() | mentions.isNull() | urls.isNull(), "no_entities")
        .when(exists(urls["expanded_url"], lambda url: url.isNull()), "null_url")
        .otherwise("ok")
    )
    return decoded.select(
        *lines.drop("line").columns,
        verdict.alias("verdict"),
        when(~_lacks_id(post), post).alias("post"),
        when(_lacks_id(post), col("line")).alias("line"),
    )


def accepted_posts(checked_lines: DataFrame) -> DataFrame:
    """Return the posts accepted by `check_lines`, with the line number as `seq`."""
    accepted = checked_lines.filter("post.id IS NOT NULL")
    return accepted.select("dataset_id", col("line_no").alias("seq"), "post.*")


def rejected_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the raw lines rejected by `check_lines` as (dataset_id, line_no, verdict, line)."""
    return checked_lines.filter("post.id IS NULL").drop("post")


class BadLineError(ValueError):
    """Raised when a line is not a valid post and the caller requires every line to be valid."""


def require_all_accepted(checked_lines: DataFrame) -> None:
    """Raise `BadLineError` for the first rejected line, if there is one."""
    first_rejected = (
        rejected_lines(checked_lines)
        .drop("line")
        .orderBy("dataset_id", "line_no")
        .first()
    )
    if first_rejected:
        raise BadLineError(
            f"dataset {first_rejected.dataset_id}, line {first_rejected.line_no}: {first_rejected.verdict}"
        )


def verdict_counts(checked_lines: DataFrame) -> DataFrame:
    """Count lines per dataset and verdict as (dataset_id, verdict, lines, first_line_no)."""
    return checked_lines.groupBy("dataset_id", "verdict").agg(
        count("*").alias("lines"), F.min("line_no").alias("first_line_no")
    )
