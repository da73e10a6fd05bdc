"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context by a `window_network`.
The most frequent words have dedicated tokens. Other words that meet a minimum count are hashed to
a shared token, whose probability is split in proportion to their counts (Brown et al., 1992). Rare
and unseen words fall back to a first-byte token, and a byte bigram model scores the remaining
bytes, so these words and junk text get individual probabilities instead of one "unknown" token.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least, lit, when

from postlens.llm import window_network as network
from postlens.llm.batches import (
    Batches,
    blocks,
    map_in_blocks,
    map_task,
    pack_arrays,
    concat_ranges,
    segment_sums,
    unpack_arrays,
)
from postlens.llm.corpus import select_texts
from postlens.llm.word_counts import count_words, top_k_words, unpack_counts
from postlens.llm.words import SPACE, Words, split_words, to_utf8_bytes
from postlens.scale.scratch import materialize

# Token id layout: padding, 256 first-byte tokens, the most frequent words, then shared tokens.
_FIRST_BYTE_TOKEN = network.PAD_TOKEN + 1
_FIRST_WORD_TOKEN = _FIRST_BYTE_TOKEN + 256
_FIRST_SHARED_TOKEN = _FIRST_WORD_TOKEN + 2_047
_TOKEN_DTYPE = np.uint16
# Longer words get no dedicated token, so they are stored only as hashes.
_MAX_TOKEN_BYTES = 64

_SHUFFLE_BUFFER_BYTES = 2**21


class MaskedModel(NamedTuple):
    """A trained model. `spelling[a, b]` is the log-probability of byte b following byte a.

    `vocabulary` holds the words with dedicated tokens. `lexicon` holds the sorted hashes of words
    with a shared token, and `shares` their log-probabilities given that token (12 bytes per word).
    """

    vocabulary: pa.Array
    lexicon: np.ndarray
    shares: np.ndarray
    spelling: np.ndarray
    weights: np.ndarray


def fit_masked_model(
    docs: DataFrame,
    rounds: int = 4,
    epochs: int = 1,
    batch_size: int = 4_000,
    learning_rate: float = 0.02,
    seed: int = 0,
    min_count: int = 5,
) -> MaskedModel:
    """Train on all (doc_id, text) rows, masking each word exactly once per epoch.

    An epoch is split into `rounds`, each masking a disjoint subset of every text's words. In each
    round, every task trains a replica of the network on its partition and the replicas are averaged
    (McDonald et al., 2010). The weights therefore depend on the seed and the partitioning. Empty
    input produces a uniform model.

    All words occurring at least `min_count` times are modeled whole; the lexicon size is unbounded.
    """
    texts = select_texts(docs)
    word_counts = materialize(count_words(texts))
    top_words = top_k_words(
        word_counts, _FIRST_SHARED_TOKEN - _FIRST_WORD_TOKEN, _MAX_TOKEN_BYTES
    )
    vocabulary, vocabulary_counts = (
        column.combine_chunks() for column in top_words.columns
    )
    lexicon, lexicon_counts = _build_lexicon(word_counts, vocabulary, min_count)
    lookups_bc = docs.sparkSession.sparkContext.broadcast((vocabulary, lexicon))
    bigram_counts = _count_byte_pairs(word_counts, lookups_bc)

    token_counts = np.zeros(network.VOCAB_SIZE)
    np.add.at(token_counts, _hash_to_shared_tokens(lexicon), lexicon_counts)
    lexicon_log_probs = np.log(
        lexicon_counts / token_counts[_hash_to_shared_tokens(lexicon)]
    ).astype(np.float32)
    token_counts[_FIRST_BYTE_TOKEN:_FIRST_WORD_TOKEN] = bigram_counts[SPACE]
    token_counts[_FIRST_WORD_TOKEN:][: len(vocabulary)] = vocabulary_counts
    weights = network.init_weights(token_counts, seed)

    def encode(block: pa.RecordBatch) -> dict:
        words = split_words(to_utf8_bytes(block["text"]))
        return {
            "tokens": pack_arrays(_tokens(words, *lookups_bc.value)[0], words.bounds)
        }

    encoded = materialize(map_in_blocks(texts, encode, "tokens BINARY"))
    lookups_bc.unpersist()
    for round_idx in range(epochs * rounds):
        decayed_rate = learning_rate * (1 - round_idx / (epochs * rounds))
        weights = _train_round(
            encoded,
            weights,
            _TrainingRound(round_idx, rounds, batch_size, decayed_rate, seed),
        )
    smoothed_counts = bigram_counts + 0.01
    bigram_log_probs = np.log(
        smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
    )
    return MaskedModel(
        vocabulary, lexicon, lexicon_log_probs, bigram_log_probs, weights
    )


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return (doc_id, n_tokens, log_likelihood, perplexity) for each (doc_id, text) row.

    `log_likelihood` is the sum of each word's natural log-probability given its context.
    `perplexity` is exp(-log_likelihood / n_tokens); lower values indicate more typical text.

    Null, empty or blank texts have no tokens, a log-likelihood of 0 and a null perplexity.
    Perplexity is capped at the largest finite double. Null and duplicate ids are passed through.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score(block: pa.RecordBatch) -> dict:
        vocabulary, lexicon, lexicon_log_probs, bigram_log_probs, weights = (
            model_bc.value
        )
        words = split_words(to_utf8_bytes(block["text"]))
        tokens, lexicon_idx = _tokens(words, vocabulary, lexicon)
        contexts = network.context_windows(tokens, words.bounds, np.arange(len(tokens)))
        log_probs = network.log_probabilities(weights, contexts, tokens)
        log_probs[tokens >= _FIRST_SHARED_TOKEN] += lexicon_log_probs[lexicon_idx]
        word_idx, bigrams = _fallback_byte_pairs(words, tokens)
        log_probs += np.bincount(
            word_idx, bigram_log_probs.ravel()[bigrams], len(tokens)
        )
        totals = {
            "n_tokens": words.counts(),
            "log_likelihood": segment_sums(log_probs, words.bounds),
        }
        return {"doc_id": block["doc_id"], **totals}

    schema = "doc_id BIGINT, n_tokens BIGINT, log_likelihood DOUBLE"
    scored = map_in_blocks(select_texts(docs), score, schema)
    perplexity = least(expr("exp(-log_likelihood / n_tokens)"), lit(sys.float_info.max))
    return scored.withColumn("perplexity", when(col("n_tokens") > 0, perplexity))


def _build_lexicon(
    word_counts: DataFrame, vocabulary: pa.Array, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes and counts of out-of-vocabulary words that meet `min_count`."""

    def hash_words(block: pa.RecordBatch) -> dict:
        words, counts = unpack_counts(block)
        is_eligible = (counts >= min_count) & (_ranks(words, vocabulary) < 0)
        return {
            "hash": words.hashes()[is_eligible].view(np.int64),
            "uses": counts[is_eligible],
        }

    table = map_in_blocks(
        word_counts, hash_words, "hash BIGINT, uses BIGINT", by="words"
    ).toArrow()
    hashes, inverse_idx = np.unique(table["hash"].to_numpy(), return_inverse=True)
    return hashes, np.bincount(inverse_idx, table["uses"].to_numpy())


def _ranks(words: Words, vocabulary: pa.Array) -> np.ndarray:
    return pc.index_in(words.values(), vocabulary).fill_null(-1).to_numpy()


def _hash_to_shared_tokens(hashes: np.ndarray) -> np.ndarray:
    return _FIRST_SHARED_TOKEN + hashes % (network.VOCAB_SIZE - _FIRST_SHARED_TOKEN)


def _tokens(
    words: Words, vocabulary: pa.Array, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's token id, and the lexicon indices of the words with shared tokens."""
    ranks = _ranks(words, vocabulary)
    tokens = (ranks + _FIRST_WORD_TOKEN).astype(_TOKEN_DTYPE)
    oov_idx = np.flatnonzero(ranks < 0)
    oov_words = words._replace(starts=words.starts[oov_idx], ends=words.ends[oov_idx])
    tokens[oov_idx] = (
        words.data[oov_words.starts].astype(_TOKEN_DTYPE) + _FIRST_BYTE_TOKEN
    )

    hashes = oov_words.hashes().view(np.int64)
    # Search in sorted order for better CPU cache locality on a large lexicon.
    order = np.argsort(hashes)
    lexicon_idx = np.empty(len(hashes), np.intp)
    lexicon_idx[order] = lexicon.searchsorted(hashes[order])
    matched_idx = np.flatnonzero(lexicon_idx < len(lexicon))
    matched_idx = matched_idx[lexicon[lexicon_idx[matched_idx]] == hashes[matched_idx]]
    tokens[oov_idx[matched_idx]] = _hash_to_shared_tokens(hashes[matched_idx])
    return tokens, lexicon_idx[matched_idx]


def _fallback_byte_pairs(
    words: Words, tokens: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and the bigram starting at each byte of the byte-fallback words.

    A bigram is encoded as 256 * byte + next byte. A word's last byte is paired with a space.
    """
    fallback_idx = np.flatnonzero(tokens < _FIRST_WORD_TOKEN)
    lengths = words.ends[fallback_idx] - words.starts[fallback_idx]
    current_bytes = words.data[concat_ranges(words.starts[fallback_idx], lengths)]
    next_bytes = np.roll(current_bytes, -1)
    next_bytes[lengths.cumsum() - 1] = SPACE
    return (
        np.repeat(fallback_idx, lengths),
        current_bytes.astype(np.intp) * 256 + next_bytes,
    )


def _count_byte_pairs(word_counts: DataFrame, lookups_bc: Broadcast) -> np.ndarray:
    """Count byte bigrams in the byte-fallback words, including leading and trailing spaces."""

    def count_bigrams(batches: Batches) -> Iterator[dict]:
        table = np.zeros((256, 256), np.int64)
        for words, counts in map(unpack_counts, blocks(batches, by="words")):
            tokens, _ = _tokens(words, *lookups_bc.value)
            word_idx, bigrams = _fallback_byte_pairs(words, tokens)
            np.add.at(table.ravel(), bigrams, counts[word_idx])
            np.add.at(
                table[SPACE],
                words.data[words.starts],
                counts * (tokens < _FIRST_WORD_TOKEN),
            )
        yield {"pair": np.flatnonzero(table), "count": table[table > 0]}

    totals = np.zeros(256 * 256)
    partial_counts = map_task(word_counts, count_bigrams, "pair INT, count BIGINT")
    for bigram, total in partial_counts.groupBy("pair").sum("count").collect():
        totals[bigram] = total
    return totals.reshape(256, 256)


class _TrainingRound(NamedTuple):
    """A training round that masks one in every `stride` words."""

    number: int
    stride: int
    batch_size: int
    rate: float
    seed: int

    def examples(self, batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        rng = np.random.default_rng(
            [self.seed, self.number, TaskContext.get().partitionId()]
        )
        for block in blocks(batches, "tokens", _SHUFFLE_BUFFER_BYTES):
            tokens, bounds = unpack_arrays(block["tokens"], _TOKEN_DTYPE)
            is_masked = (
                concat_ranges(0, np.diff(bounds)) + self.number
            ) % self.stride == 0
            positions = rng.permutation(np.flatnonzero(is_masked))
            contexts = network.context_windows(tokens, bounds, positions)
            targets = tokens[positions]
            for start in range(0, len(positions), self.batch_size):
                batch = slice(start, start + self.batch_size)
                yield contexts[batch], targets[batch]


def _train_round(
    encoded: DataFrame, weights: np.ndarray, config: _TrainingRound
) -> np.ndarray:
    """Train one replica per task and tree-aggregate their mean, weighted by example count."""

    def train(batches: Batches) -> Iterator[dict]:
        local_weights, n_examples = network.train(
            weights, config.examples(batches), config.rate
        )
        yield {
            "weighted": [
                (np.append(local_weights, np.float64(1)) * n_examples).tobytes()
            ]
        }

    replicas = map_task(encoded, train, "weighted BINARY").rdd.map(
        lambda row: np.frombuffer(row[0])
    )
    total = replicas.treeAggregate(0.0, np.add, np.add, depth=3) + np.zeros(
        len(weights) + 1
    )
    return (total[:-1] / total[-1]).astype(np.float32) if total[-1] else weights
