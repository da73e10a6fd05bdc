from random import Random

import pytest

from postlens.llm.count_min import filter_probable_duplicates
from postlens.llm.substrings import remove_repeated_passages
from postlens.llm.words import GOLDEN, split_words
from tests.llm.support import documents, apply_random_edits, random_text
from tests.support.rows import collect_sorted_rows


def reference_substring_dedup(texts: dict, window: int):
    seen_ngrams = set()
    for doc_id, text in sorted(texts.items()):
        words = text.encode().split()
        ngrams = [
            b" ".join(words[n : n + window]) for n in range(len(words) - window + 1)
        ]
        removed = {
            n + k
            for n, ngram in enumerate(ngrams)
            if ngram in seen_ngrams
            for k in range(window)
        }
        seen_ngrams.update(ngrams)
        deduplicated = b" ".join(
            word for n, word in enumerate(words) if n not in removed
        )
        yield doc_id, len(words), len(removed), deduplicated.decode()


def test_sketch_finds_all_duplicates_with_few_false_positives(spark, plan):
    key_expr = "CASE WHEN id < 1000 THEN 0 WHEN id < 1400 THEN id DIV 2 ELSE id END"
    df = (
        spark.range(4_000)
        .repartition(5)
        .selectExpr("id", f"xxhash64({key_expr}) AS key")
    )
    candidate_ids = [
        row_id
        for (row_id,) in collect_sorted_rows(
            filter_probable_duplicates(df, "key"), "id"
        )
    ]
    assert candidate_ids[:1_400] == list(range(1_400))
    assert len(candidate_ids) - 1_400 < 0.03 * 2_600


@pytest.mark.parametrize("cells_per_key", [4, 0.01])
def test_removes_duplicate_passages_regardless_of_sketch_size(
    spark, plan, cells_per_key
):
    words = random_text(1, 200).split()
    passages = [" ".join(words[n % 7 :][: 45 + n % 30]) for n in range(90)]
    texts = [
        f"{random_text(n, n % 40)}\n{p}\t{random_text(n + 999, n % 3)}"
        for n, p in enumerate(passages, 2)
    ]
    texts += [apply_random_edits(" ".join(words), n, 3) for n in range(10)] + [
        f"{random_text(777, 60)} " * 3
    ]
    texts = dict(zip(Random(1).sample(range(-500, 500), len(texts)), texts))
    result_df = remove_repeated_passages(
        documents(spark, texts.items()), cells_per_key=cells_per_key
    )
    assert collect_sorted_rows(result_df) == list(reference_substring_dedup(texts, 50))


@pytest.mark.parametrize("window", [1, 4, 11])
def test_matches_reference_on_small_vocabulary(spark, split_plans, window):
    rng = Random(window)
    texts = {
        n: " ".join(rng.choices(["a", "A", "é\xa0"], [9, 2, 1], k=n)) for n in range(50)
    }
    result_df = remove_repeated_passages(documents(spark, texts.items()), window)
    assert collect_sorted_rows(result_df) == list(
        reference_substring_dedup(texts, window)
    )


def test_hash_collision_does_not_remove_distinct_passages(spark, plan):
    # Two words constructed to produce a hash collision.
    base_word = b"a~z\x7f0{z"
    colliding_word = (
        (int.from_bytes(base_word, "little") - GOLDEN) % 2**64
    ).to_bytes(8, "little")
    assert len(set(split_words([base_word, colliding_word]).hashes())) == 1

    variants = [
        f"{random_text(1, 25)} {word.decode()} {random_text(2, 24)}"
        for word in (base_word, colliding_word)
    ]
    texts = {
        n: variants[n % 2].replace(" ", " \t\n"[n % 3] * (1 + n % 5)) for n in range(40)
    }
    result_df = remove_repeated_passages(documents(spark, texts.items()))
    assert collect_sorted_rows(result_df, "doc_id", "n_removed") == [
        (n, 0 if n < 2 else 50) for n in texts
    ]


def test_handles_edge_case_rows(spark):
    long_text = random_text(1, 100_000)
    texts = {
        1: "",
        2: "",
        3: " \n",
        4: long_text,
        5: f"{long_text[-999:]} end",
        6: "a " * 999,
        7: "a " * 50,
    }
    rows = [*{**texts, 2: None}.items(), (4, long_text), (None, long_text)]
    result_df = remove_repeated_passages(documents(spark, rows))
    assert collect_sorted_rows(result_df) == list(reference_substring_dedup(texts, 50))
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
