import zlib

import pytest

from postlens.llm.jobs import document_languages
from postlens.llm.language import fit_dictionaries, identify_languages
from tests.llm.support import SYLLABLES, documents, random_text, with_clashing_columns
from tests.support.rows import create_df, read_rows, collect_sorted_rows, write_rows

LABELLED_TEXTS = [
    (random_text(n, 80, language), language)
    for language in SYLLABLES
    for n in range(60)
]


def fit(spark, rows, **options):
    labelled_df = with_clashing_columns(
        create_df(spark, "text STRING, lang STRING", rows)
    )
    return fit_dictionaries(labelled_df, **options)


@pytest.fixture(scope="module")
def dictionaries(spark):
    return fit(
        spark, [*LABELLED_TEXTS, (None, "xx"), ("123", "yy"), (random_text(1, 9), None)]
    )


def test_classifies_unseen_texts_regardless_of_case_and_length(spark, dictionaries):
    cases = [
        (language, num_words)
        for language in SYLLABLES
        for num_words in (8, 100, 100_000)
    ]
    texts = [
        random_text(999, num_words, language).upper() for language, num_words in cases
    ]
    actual = identify_languages(documents(spark, enumerate(texts)), dictionaries)
    assert sorted(dictionaries) == sorted(SYLLABLES)
    assert collect_sorted_rows(actual, "doc_id", "lang_pred", "rejected") == [
        (n, language, False) for n, (language, _) in enumerate(cases)
    ]


def test_rejects_low_margin_and_breaks_ties_by_language_frequency(spark, dictionaries):
    greek_docs = documents(spark, [(1, "αυτό δεν μοιάζει με καμία γνωστή γλώσσα " * 9)])
    assert collect_sorted_rows(
        identify_languages(greek_docs, dictionaries), "rejected"
    ) == [(True,)]
    tied_dictionaries = fit(
        spark, [("same text", "rare"), *2 * [("same text", "usual")]]
    )
    assert collect_sorted_rows(identify_languages(greek_docs, tied_dictionaries)) == [
        (1, "usual", 0.0, True)
    ]


def test_dictionaries_are_bounded_and_independent_of_row_order(spark):
    small_dictionaries = fit(spark, LABELLED_TEXTS, sample_rows=5, excerpt_chars=20)
    assert small_dictionaries == fit(
        spark, 2 * LABELLED_TEXTS[::-1], sample_rows=5, excerpt_chars=20
    )
    assert all(
        len(content.decode()) <= 5 * 22 for content in small_dictionaries.values()
    )


def test_handles_edge_case_rows(spark, dictionaries):
    docs = documents(
        spark,
        [(1, None), (2, ""), (2, ""), (3, "12 + 3 😀"), (None, random_text(7, 50))],
    )
    undetermined = [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 2, 3)]
    assert (
        collect_sorted_rows(identify_languages(docs, dictionaries))[1:] == undetermined
    )
    assert collect_sorted_rows(identify_languages(docs, {"ka": b"ka"})) == [
        (None, "ka", 1, False),
        *undetermined,
    ]
    untrained_predictions = identify_languages(docs, fit(spark, []))
    assert collect_sorted_rows(untrained_predictions) == [
        (None, "und", 0, False),
        *undetermined,
    ]
    assert identify_languages(documents(spark, []), dictionaries).isEmpty()


def test_classifies_held_out_sample_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    rows = read_rows(sample_dir, "documents")
    true_labels = {
        r["doc_id"]: r["lang"] for r in rows if zlib.crc32(b"%d" % r["doc_id"]) % 3 == 1
    }
    masked_rows = [
        row | {"lang": "hidden"} if row["doc_id"] in true_labels else row
        for row in rows
    ]
    write_rows(
        tmp_path / "documents.parquet",
        "doc_id BIGINT, text STRING, lang STRING",
        masked_rows,
    )

    actual = document_languages(spark, str(tmp_path)).collect()
    assert all(0 <= row.score <= 1 and row.lang_pred != "hidden" for row in actual)
    predicted_labels = {row.doc_id: row.lang_pred for row in actual if row.held_out}
    assert predicted_labels.keys() == true_labels.keys()
    assert len(predicted_labels.items() & true_labels.items()) >= 0.98 * len(
        true_labels
    )
    assert sum(row.rejected for row in actual) <= 0.02 * len(actual)
