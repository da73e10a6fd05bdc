"""Derive step outcomes and durations from job progress updates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    regexp_extract,
    struct,
    unix_micros,
)

from postlens.scale.ordering import with_previous, with_rank
from postlens.scale.scratch import materialize
from postlens.scale.skew import lookup_join

_STATUS_PATTERN = r"\A(STARTED|FINISHED|FAILED): ([A-Za-z]+)\z"


def step_attempts(updates: DataFrame) -> DataFrame:
    """Return (step, update_id, ending, seconds) for each STARTED event.

    `ending` is the next event for the same job and step. `seconds` is null unless the attempt
    finished, and is never negative.
    """
    events = updates.filter(
        (col("date_path") != "") & col("status").rlike(_STATUS_PATTERN)
    ).select(
        "update_id",
        "date_path",
        regexp_extract("status", _STATUS_PATTERN, 1).alias("event"),
        regexp_extract("status", _STATUS_PATTERN, 2).alias("step"),
        unix_micros("received_at").alias("at"),
    )
    # A lag in descending order acts as a lead, so `previous` holds the next event.
    descending_key = bitwise_not("update_id")
    event = struct("event", "at")
    with_next_event = with_previous(
        events.distinct(), ["date_path", "step"], descending_key, event
    )
    return with_next_event.filter("event = 'STARTED'").selectExpr(
        "step",
        "update_id",
        "previous.event AS ending",
        "IF(previous.event = 'FINISHED', greatest(previous.at - at, 0) / 1e6, NULL) AS seconds",
    )


def step_report(attempts: DataFrame) -> DataFrame:
    """Return each step's outcome counts and its total, median and maximum time to finish."""
    attempts = materialize(attempts)
    totals = attempts.groupBy("step").agg(
        count("*").alias("attempts"),
        count("seconds").alias("finished"),
        count_if(col("ending") == "FAILED").alias("failed"),
        F.sum("seconds").alias("total_seconds"),
        F.max("seconds").alias("max_seconds"),
    )
    # `step` has low cardinality, so an exact median aggregate would send most rows to one task.
    ranked = with_rank(
        attempts.filter("seconds IS NOT NULL"), ["step"], ["seconds", "update_id"]
    )
    medians = (
        lookup_join(ranked, totals, ["step"], spread=["rank"])
        .filter("rank IN ((finished + 1) DIV 2, finished DIV 2 + 1)")
        .groupBy("step")
        .agg(avg("seconds").alias("median_seconds"))
    )
    return totals.join(medians, "step", "left").selectExpr(
        *(
            "step",
            "attempts",
            "finished",
            "failed",
            "attempts - finished - failed AS unended",
        ),
        *("total_seconds", "median_seconds", "max_seconds"),
    )
