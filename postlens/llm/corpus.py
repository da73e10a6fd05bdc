"""Helpers for reading corpus tables and for selecting, deduplicating and filtering documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from postlens.scale.skew import broadcast_if_small


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read `documents` (doc_id, text, lang), `pages` (page_id, url, html) or `benchmark`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def select_texts(docs: DataFrame) -> DataFrame:
    """Select (doc_id, text), replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(col("doc_id").cast("long"), text.alias("text"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, as required by operators that compare documents.

    Rows with a null `doc_id` cannot be referenced and are dropped. For duplicate ids, the row with
    the lexicographically greatest text is kept. Only those rows are aggregated in full.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_docs
    duplicate_ids = broadcast_if_small(duplicate_ids)
    max_text_row = max_by(struct("*"), struct("text")).alias("row")
    deduplicated = (
        valid_docs.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_text_row)
    )
    return exclude_documents(valid_docs, duplicate_ids).unionByName(
        deduplicated.select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join `docs` against `excluded` on `doc_id`, keeping all columns of `docs`."""
    excluded_ids = broadcast_if_small(excluded.select("doc_id"))
    return docs.join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
