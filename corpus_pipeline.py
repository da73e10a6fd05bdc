"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination, tokenization.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory and `docs` is
the full output of the previous stage. All stages except the last filter rows and preserve the input
columns, regardless of their names. Every stage treats null text as empty and returns an empty
result for empty input. The filtering stages drop rows with a null `doc_id` and deduplicate by id.
"""

from pyspark.sql import DataFrame, SparkSession

from postlens.jobs import get_output_path
from postlens.llm import bpe
from postlens.llm.corpus import deduplicate_by_id, read_corpus, exclude_documents
from postlens.llm.decontamination import find_contamination
from postlens.llm.exact_dedup import exact_duplicates
from postlens.llm.jaccard import JaccardJoin
from postlens.llm.language import fit_dictionaries, identify_languages
from postlens.scale.scratch import scratch_scope


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled rows; drop ambiguous texts and those with no letters."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, identify_languages(docs, fit_dictionaries(docs)).filter("rejected")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest (lowest id on ties)."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(docs, exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words are always kept."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, JaccardJoin(docs).classes().filter("doc_id != class_id")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or fuzzy match of an item in the `benchmark` table."""
    docs = deduplicate_by_id(docs)
    return exclude_documents(
        docs, find_contamination(docs, read_corpus(spark, sf_dir, "benchmark"))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document and return (doc_id, ids, n_tokens, ids_sha256, decoded_sha256)."""
    return bpe.round_trip(docs, bpe.read_ranks(spark))


STAGES = [
    ("language_id", keep_clear_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output as Parquet under the stage name."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = get_output_path(spark, output_dir, name)
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
