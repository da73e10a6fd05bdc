"""Synthetic text generators and edge-case inputs that every operator must handle."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.rows import create_df

# Syllables for three synthetic test languages.
SYLLABLES = {
    "ka": "ka ki ku ta ti tu ra ri ru ma mi mu".split(),
    "sch": "sch ung ber lich ein ach keit pf st ü ö en".split(),
    "zh": "жа ло ви на ск ов ер да ты ще бу го".split(),
}

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_NAMES = (
    "count score shard shards size rank kept rejected class_id item_id recipe signature runs seed "
    "host template ids spans n_chars row"
).split()


def random_text(seed: int, num_words: int, language: str = "ka") -> str:
    """Generate random words, varied enough that multi-word n-grams are unlikely to repeat."""
    rng = Random(seed)
    lengths = rng.choices([1, 2, 3, 4], k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=length)) for length in lengths
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` random word substitutions, deletions or insertions."""
    rng, words = Random(seed), text.split()
    for position in sorted(rng.sample(range(len(words)), num_edits), reverse=True):
        new_word = f"new{seed}x{position}"
        words[position : position + 1] = rng.choice(
            [[new_word], [], [words[position], new_word]]
        )
    return " ".join(words)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("in the way")))


def documents(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Create a repartitioned (doc_id, text) DataFrame with the `CLASHING_NAMES` columns added."""
    df = create_df(spark, "doc_id BIGINT, text STRING", list(rows))
    return with_clashing_columns(df).repartition(num_partitions)
