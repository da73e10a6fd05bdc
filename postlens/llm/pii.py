"""PII detection using weak supervision (Ratner et al., "Data Programming", 2016).

Labelers vote on every candidate span in the corpus, and Spark counts each combination of votes and
traits. The number of combinations is bounded, so training needs only these counts.
Expectation-maximisation estimates each labeler's reliability from its agreement with the others,
and the resulting soft labels are used to train the span classifier.
"""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.batches import Batches, blocks, map_in_blocks, map_task
from postlens.llm.corpus import select_texts
from postlens.llm.pii_labelers import (
    KINDS,
    LABELERS,
    TRAITS,
    Evidence,
    find_candidate_spans,
    collect_evidence,
)
from postlens.llm.pii_rules import Span, find_rule_spans

# Prior pseudo-counts for each labeler: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# Labelers are assumed to be better than chance, but never perfect.
_RELIABILITY_RANGE = (0.6, 0.99)
# The soft label of a candidate on which every labeler abstains.
_NO_VOTE_PRIOR = 0.02
_L2_PENALTY = 1.0
_TOLERANCE = 1e-8


class SpanModel(NamedTuple):
    """Each labeler's estimated accuracy, and the classifier's weights."""

    reliabilities: dict[str, float]
    weights: np.ndarray

    def probability(self, evidence: Evidence) -> float:
        """Return the probability that a span is PII."""
        return float(_sigmoid(_extract_features(evidence) @ self.weights))


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit on the candidate spans in all (doc_id, text) rows, or use the priors if none exist."""

    def count_evidence(batches: Batches) -> Iterator[list[dict]]:
        partial_counts = Counter(
            collect_evidence(text, span)
            for block in blocks(batches)
            for text in block["text"].to_pylist()
            for spans in _propose_spans(text)
            for span in spans
        )
        yield [
            {**evidence._asdict(), "count": count}
            for evidence, count in partial_counts.items()
        ]

    schema = "kind STRING, votes ARRAY<INT>, traits ARRAY<BOOLEAN>, count BIGINT"
    counts = (
        map_task(select_texts(docs), count_evidence, schema)
        .groupBy(*Evidence._fields)
        .agg(F.sum("count"))
    )
    rows = sorted(counts.collect())
    return fit_from_counts(
        {Evidence(kind, (*votes,), (*traits,)): n for kind, votes, traits, n in rows}
    )


def fit_from_counts(counts: dict[Evidence, int]) -> SpanModel:
    """Fit the label model and then the classifier from aggregated evidence counts."""
    votes = np.array([evidence.votes for evidence in counts]).reshape(-1, len(LABELERS))
    frequencies = np.array(list(counts.values()), float)
    reliabilities = _estimate_reliabilities(votes, frequencies)

    # With these weights the classifier exactly reproduces the label model's posterior.
    label_model = np.zeros(len(LABELERS) + 1 + len(TRAITS) + len(KINDS))
    label_model[: len(LABELERS) + 1] = _logit(np.append(reliabilities, _NO_VOTE_PRIOR))
    features = np.array([_extract_features(evidence) for evidence in counts]).reshape(
        -1, len(label_model)
    )
    labels = _sigmoid(features @ label_model)
    weights = _fit_logistic(
        features, labels, np.log1p(frequencies), start=label_model / 2
    )
    return SpanModel(dict(zip(LABELERS, reliabilities.tolist())), weights)


def find_personal_data(
    docs: DataFrame, model: SpanModel, threshold: float = 0.6
) -> DataFrame:
    """Detect and redact PII, returning (doc_id, spans, redacted) for each (doc_id, text) row.

    `spans` holds (kind, start, end) with code point offsets, sorted by kind in `KINDS` order and
    then by start. Matches from `find_rule_spans` are always kept. A candidate is added if its
    probability is at least `threshold` and it overlaps no previously accepted span. In `redacted`,
    each span is replaced with `[KIND]`.

    Null or empty texts have no spans and an empty `redacted`. Null and duplicate ids are passed
    through.
    """

    def detect_and_redact(block: pa.RecordBatch) -> dict:
        texts = block["text"].to_pylist()
        spans = [_select_accepted_spans(text, model, threshold) for text in texts]
        redacted = list(map(_redact, texts, spans))
        return {"doc_id": block["doc_id"], "spans": spans, "redacted": redacted}

    spans_type = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    return map_in_blocks(
        select_texts(docs),
        detect_and_redact,
        f"doc_id BIGINT, spans {spans_type}, redacted STRING",
    )


class _Coverage:
    """A mask of the code points in a text that are covered by a span."""

    def __init__(self, text: str, spans: list[Span]):
        self._covered = bytearray(len(text))
        for span in spans:
            self.add(span)

    def add(self, span: Span) -> None:
        self._covered[span.start : span.end] = b"\x01" * (span.end - span.start)

    def overlaps(self, span: Span) -> bool:
        return self._covered.find(1, span.start, span.end) >= 0


def _propose_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Return the rule-based spans and the candidate spans that do not overlap them."""
    rule_spans = find_rule_spans(text)
    coverage = _Coverage(text, rule_spans)
    return rule_spans, [
        span for span in find_candidate_spans(text) if not coverage.overlaps(span)
    ]


def _select_accepted_spans(text: str, model: SpanModel, threshold: float) -> list[Span]:
    spans, candidates = _propose_spans(text)
    coverage = _Coverage(text, [])
    for span in candidates:
        if (
            not coverage.overlaps(span)
            and model.probability(collect_evidence(text, span)) >= threshold
        ):
            coverage.add(span)
            spans.append(span)
    return spans


def _redact(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > offset:
            parts += [text[offset : span.start], f"[{span.kind.upper()}]"]
            offset = span.end
    return "".join([*parts, text[offset:]])


def _extract_features(evidence: Evidence) -> np.ndarray:
    kind_one_hot = [evidence.kind == kind for kind in KINDS]
    return np.array(
        [*evidence.votes, not any(evidence.votes), *evidence.traits, *kind_one_hot],
        float,
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _logit(probability: np.ndarray) -> np.ndarray:
    return np.log(probability / (1 - probability))


def _estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate labeler accuracies with EM, assuming independent errors and allowing abstentions."""
    # Ignore spans with a single vote: their posterior just reproduces the current estimate.
    counts = counts * (np.count_nonzero(votes, axis=1) > 1)
    reliabilities = np.full(len(LABELERS), _PRIOR_RIGHT / _PRIOR_VOTES)
    delta = 1.0
    while delta > _TOLERANCE:
        pii_prob = _sigmoid(votes @ _logit(reliabilities))[:, None]
        n_correct = (
            counts @ ((votes > 0) * pii_prob + (votes < 0) * (1 - pii_prob))
            + _PRIOR_RIGHT
        )
        updated = np.clip(
            n_correct / (counts @ (votes != 0) + _PRIOR_VOTES), *_RELIABILITY_RANGE
        )
        reliabilities, delta = updated, np.abs(updated - reliabilities).max()
    return reliabilities


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on soft labels, with L2 regularization towards `start`.

    Each step uses an upper bound on the Hessian, so the loss decreases monotonically.
    """
    hessian_bound = (features.T * sample_weights / 4) @ features + _L2_PENALTY * np.eye(
        len(start)
    )
    weights, step = start, np.ones_like(start)
    while np.abs(step).max() > _TOLERANCE:
        errors = sample_weights * (_sigmoid(features @ weights) - labels)
        step = np.linalg.solve(
            hessian_bound, errors @ features + _L2_PENALTY * (weights - start)
        )
        weights = weights - step
    return weights
