"""Jobs that run the operators on the tables in a data directory and return verifiable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from postlens.llm import bpe
from postlens.llm.corpus import read_corpus
from postlens.llm.decontamination import flag_contaminated
from postlens.llm.exact_dedup import exact_duplicates
from postlens.llm.jaccard import JaccardJoin
from postlens.llm.language import fit_dictionaries, identify_languages
from postlens.llm.masked_lm import fit_masked_model, score_documents
from postlens.llm.pii import find_personal_data, fit_span_model
from postlens.llm.pii_rules import RULE_KINDS
from postlens.llm.substrings import remove_repeated_passages
from postlens.llm.templates import extract_main_text, site_templates
from postlens.llm.warc import list_archive_files, convert_arcs

# Reference implementations of two jobs in DuckDB SQL. The tests compare job output against them.
EXACT_COPIES_SQL = r"""
WITH bare AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM bare
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS list FROM documents
), words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead = 50 AS is_full
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), starts AS (
    SELECT *, is_full AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats FROM windows
), judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def token_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """BPE-encode and decode each document, returning checksums of the ids and the decoded text."""
    documents = read_corpus(spark, data_dir, "documents")
    return bpe.round_trip(documents, bpe.read_ranks(spark, ranks_path)).drop("ids")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a checksum of the rule-based matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    documents = read_corpus(spark, data_dir, "documents")
    return find_personal_data(documents, fit_span_model(documents)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        sha2(serialize_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def convert_crawl(
    spark: SparkSession, arc_dir: str, output_dir: str, salvage: bool = False
) -> DataFrame:
    """Convert all ARC files under `arc_dir` to WARC in a new directory and return a manifest.

    A corrupt file fails the job. With `salvage`, its readable prefix is kept and the error is
    reported in the manifest.
    """
    arc_files = list_archive_files(spark, arc_dir, "*.{arc,arc.gz}")
    return convert_arcs(arc_files, output_dir, salvage=salvage)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    pages = read_corpus(spark, data_dir, "pages")
    extracted = extract_main_text(pages, site_templates(pages))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, verbatim or edited."""
    documents = read_corpus(spark, data_dir, "documents")
    return flag_contaminated(documents, read_corpus(spark, data_dir, "benchmark"))


def near_duplicate_classes(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return JaccardJoin(read_corpus(spark, data_dir, "documents"), threshold).classes()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding a third out of training to measure accuracy."""
    documents = read_corpus(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predicted = identify_languages(
        documents, fit_dictionaries(documents.filter(~held_out))
    )
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and mark the document to keep in each group."""
    return exact_duplicates(read_corpus(spark, data_dir, "documents"))


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and score each by pseudo-likelihood."""
    documents = read_corpus(spark, data_dir, "documents")
    return score_documents(documents, fit_masked_model(documents))


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 50
) -> DataFrame:
    """Count the words in passages duplicated from earlier documents and checksum what remains."""
    deduplicated = remove_repeated_passages(
        read_corpus(spark, data_dir, "documents"), window
    )
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")
