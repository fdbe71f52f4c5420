"""PII detection and redaction tests. All names, numbers, addresses and credentials are synthetic."""

import hashlib
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest

from gridhaul.llm import pii_candidates, queries, weak_supervision
from gridhaul.llm.pii import detect_pii
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    read_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])][::-1]
            luhn_sum = sum(digits[::2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[1::2]
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 13 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def test_base_spans_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"@@...-_+ ()é😀a01",
        "255",
        "256.",
        "0007.",
        "1.2.",
        "b.c",
        "4111 1111 ",
        "1111",
        "+1 ",
        "x@y.z",
    ]
    texts = [
        "a@b.c_d@e.f",
        "@a.b@c.d",
        *("".join(rng.choices(fragments, k=40)) for _ in range(4000)),
    ]
    candidates = pii_candidates._extract_candidates_batch(pa.array(texts)).to_pylist()
    spans = [
        [
            (span["kind"], span["start"], span["end"])
            for span in doc_spans
            if span["base"]
        ]
        for doc_spans in candidates
    ]
    assert spans == [list(reference_spans(text)) for text in texts]
    assert {kind for doc_spans in spans for kind, _, _ in doc_spans} == set(
        REFERENCE_PATTERNS
    )


def test_candidate_extraction_avoids_quadratic_time_on_pathological_input():
    start_time = time.process_time()
    pii_candidates._extract_candidates_batch(
        pa.array(
            [
                fragment * 200_000 + "@ 1"
                for fragment in ("a", "1", "1.", "@a", "+1", "1 ", "A")
            ]
        )
    )
    assert time.process_time() - start_time < 20


def test_weak_supervision_estimates_accuracies_and_trains_classifier():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55])
    true_labels = rng.choice([-1, 1], 20_000)
    votes = (
        true_labels[:, None]
        * np.where(rng.random((20_000, 4)) < accuracies, 1, -1)
        * (rng.random((20_000, 4)) < 0.6)
    )
    estimated = weak_supervision.estimate_accuracies(
        *np.unique(votes, axis=0, return_counts=True)
    )
    assert estimated == pytest.approx(accuracies, abs=0.03)

    features = np.column_stack([votes, true_labels + rng.normal(0, 0.3, 20_000)])
    all_abstained = ~votes.any(axis=1)
    soft_labels = weak_supervision.compute_soft_labels(votes, estimated)
    weights = weak_supervision.fit_classifier(
        features, soft_labels, 1.0 - all_abstained, np.zeros(5)
    )
    assert (np.sign(features @ weights) == true_labels)[all_abstained].mean() > 0.95


def test_classifier_detects_additional_spans_without_false_positives(spark):
    cases = {
        "😀 Write to ann@example.org from 10.0.0.7.": "😀 Write to [EMAIL] from [IP].",
        "Pay with 4111-1111-1111-1111 or +4222222222222.": "Pay with [CARD] or [PHONE].",
        "My credit card is 4111 1111 1111 1112, exp 01/30": "My credit card is [CARD], exp 01/30",
        "Call (212) 555-0147 today.": "Call [PHONE] today.",
        "Reach ann [at] example [dot] org": "Reach [EMAIL]",
        "SSN: 219-09-9999": "SSN: [SSN]",
        "Ask Dr. Okon Velt, or what Maria Velt said.": "Ask Dr. [NAME], or what [NAME] said.",
        'api_key = "made0up0for0the0test"': 'api_key = "[SECRET]"',
    }
    non_pii_texts = [
        "Order 9000 1111 1111 1112 left New York.",
        "Version 10.0.19041.1288",
        "password = ${SOME_NAME}",
    ]
    rows = [*enumerate([*cases, *non_pii_texts]), *edge_case_rows()]
    docs = with_conflicting_columns(make_documents(spark, rows), "spans", "candidates")
    detections_df, model = detect_pii(docs)
    assert sorted(len(row.spans) for row in detections_df.collect()) == [0] * (
        len(rows) - 8
    ) + [1] * 5 + [2, 2, 3]
    assert [row.text for row in model.redact(docs).collect()] == [
        cases.get(row[1], row[1]) for row in rows
    ]


def test_job_output_includes_all_base_spans(spark, medium):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium, "documents")}
    for row in queries.pii_spans(spark, medium.folder).collect():
        text = texts.pop(row.doc_id)
        base_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in reference_spans(text)
        ]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert [
            span for span in row.spans.split(",") if span in base_spans
        ] == base_spans
        assert not row.spans or re.search("[0-9@=]", text)
    assert not texts
