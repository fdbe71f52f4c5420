"""Detect and redact PII using a span classifier trained with weak supervision.

Regexes extract candidate spans, and labelers vote on each based on format, gazetteers and context.
Expectation-maximisation estimates each labeler's accuracy from vote agreement across the corpus.
The weighted votes then serve as soft labels for the final classifier.

Base spans (email addresses, IP addresses, card and phone numbers that pass validation) are always kept;
the classifier only adds to them. Null or empty text has no spans, and each row is classified using
only its own text.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhaul.llm import weak_supervision
from gridhaul.llm.pii_candidates import extract_candidates
from gridhaul.llm.pii_labelers import LABELERS, extract_features, apply_labelers
from gridhaul.runtime import as_table


@dataclass(frozen=True)
class PiiModel:
    """A logistic regression classifier for candidate PII spans.

    Attributes:
        accuracies: Estimated accuracy of each labeler.
        weights: One coefficient per labeler vote and per binary feature.
        threshold: Minimum probability for accepting a candidate. Set above 0.5 so that
            candidates with no evidence either way are rejected.
    """

    accuracies: Mapping[str, float]
    weights: Sequence[float]
    threshold: float = 0.6

    def accepted(self, candidates: Column | str) -> Column:
        """Filter :func:`label_candidates` output to PII spans, with ``kind``, ``start``, ``end`` and ``base``."""
        weights = F.lit(list(self.weights))
        min_log_odds = float(weak_supervision.log_odds(self.threshold))

        def is_pii(candidate: Column) -> Column:
            terms = F.zip_with(
                candidate["features"], weights, lambda feature, weight: feature * weight
            )
            return candidate["base"] | (
                F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x) >= min_log_odds
            )

        return F.transform(
            F.filter(candidates, is_pii),
            lambda candidate: candidate.dropFields("features"),
        )

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace PII spans in ``text`` with their kind, e.g. ``[EMAIL]``, merging overlaps and preserving nulls."""
        redacted = F.arrow_udf(_redact_batch, "string")(
            F.make_valid_utf8("text"), self.accepted(label_candidates())
        )
        return docs.withColumn("text", redacted)


def label_candidates(text_col: Column | str = "text") -> Column:
    """Extract candidate spans, replacing their text with a ``features`` array of votes and binary features."""

    def featurize(candidate: Column) -> Column:
        features = F.array(
            *apply_labelers(candidate),
            *(flag.cast("int") for flag in extract_features(candidate)),
        )
        span_fields = (
            candidate[name].alias(name) for name in ("kind", "start", "end", "base")
        )
        return F.struct(*span_fields, features.alias("features"))

    return F.transform(extract_candidates(text_col), featurize)


def detect_pii(docs: DataFrame) -> tuple[DataFrame, PiiModel]:
    """Train a model on all of ``docs`` and detect their PII spans, reading each text once.

    Returns:
        ``doc_id`` and ``spans`` for every row, and the fitted model, which can redact these or other texts.
    """
    candidates = as_table(docs.select("doc_id", label_candidates().alias("candidates")))
    model = _fit(candidates.select(F.explode("candidates.features").alias("features")))
    return (
        candidates.select("doc_id", model.accepted("candidates").alias("spans")),
        model,
    )


def _fit(examples: DataFrame) -> PiiModel:
    """Fit the model on the driver, collecting only the distinct feature vectors (a bounded set) and their counts."""
    vector_counts = sorted(examples.groupBy("features").count().collect())
    num_features = len(LABELERS) + len(extract_features(F.col("candidate")))
    features = np.array([vector for vector, _ in vector_counts], float).reshape(
        -1, num_features
    )
    counts = np.array([count for _, count in vector_counts], float)
    votes = features[:, : len(LABELERS)]

    accuracies = weak_supervision.estimate_accuracies(votes, counts)
    prior = np.pad(
        weak_supervision.log_odds(accuracies), (0, num_features - len(LABELERS))
    )
    labels = weak_supervision.compute_soft_labels(votes, accuracies)
    weights = weak_supervision.fit_classifier(
        features, labels, counts * votes.any(axis=1), prior
    )
    return PiiModel(dict(zip(LABELERS, accuracies.tolist())), weights.tolist())


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def redact(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(text_spans, key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [text and redact(text, text_spans) for text, text_spans in rows], texts.type
    )
