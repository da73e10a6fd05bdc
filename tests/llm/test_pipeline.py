import pytest

import corpus_pipeline
from postlens.llm import bpe
from tests.llm.support import CLASHING_NAMES, SYLLABLES, apply_random_edits, random_text
from tests.support.rows import collect_sorted_rows, write_rows

COLUMNS = [
    "doc_id BIGINT",
    *(f"{name} STRING" for name in ["text", "lang", *CLASHING_NAMES]),
]
BENCHMARK_ITEM = random_text(-1, 30, "sch")


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(rows):
        write_rows(tmp_path / "documents.parquet", ", ".join(COLUMNS), rows)
        write_rows(
            tmp_path / "benchmark.parquet",
            "item_id BIGINT, text STRING",
            [(1, BENCHMARK_ITEM)],
        )
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    return run_pipeline


def test_each_stage_drops_only_expected_rows(spark, tmp_path, run):
    clean_rows = [
        (n, random_text(n + 9, 200, lang), lang)
        for n, lang in enumerate(20 * [*SYLLABLES])
    ]
    clean_rows += [(60, random_text(99, 100_000), None)]
    text = clean_rows[0][1]
    dropped_by_stage = {
        "language_id": [(70, None, "ka"), (71, "", None), (72, "1 2 3", "ka")],
        "exact_dedup": [(73, text, "ka"), (74, text.replace(" ", "\n"), None)],
        "near_dedup": [
            (75, apply_random_edits(text, 1, 2), "ka"),
            (76, apply_random_edits(text, 2, 3), "ka"),
        ],
        "decontamination": [
            (
                77,
                f"{random_text(98, 80, 'sch')} {apply_random_edits(BENCHMARK_ITEM, 1, 4)}",
                "sch",
            )
        ],
    }
    remaining_rows = clean_rows + sum(dropped_by_stage.values(), [])
    tokens_df = run([*remaining_rows, clean_rows[1], (None, random_text(97, 50), "ka")])

    for stage, dropped_rows in dropped_by_stage.items():
        remaining_rows = [row for row in remaining_rows if row not in dropped_rows]
        stage_df = spark.read.parquet(str(tmp_path / "out" / stage))
        assert stage_df.columns == [column.split()[0] for column in COLUMNS]
        assert collect_sorted_rows(stage_df, "doc_id", "text", "lang") == remaining_rows
    decoded = collect_sorted_rows(bpe.decode(tokens_df, bpe.read_ranks(spark)))
    assert decoded == [(doc_id, text.encode()) for doc_id, text, _ in clean_rows]


def test_empty_corpus_produces_empty_output(run):
    assert run([]).isEmpty()
