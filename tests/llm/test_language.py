import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridhaul.llm import ppm, queries
from gridhaul.llm.language import LanguageModel, train_language_model
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

OTHER_SYLLABLES = "schä ung öt zwi heit ß ach".split()


def pad_text(text, order):
    return b"\xff" * order + text.encode()


def reference_ppm_bits(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusions."""
    context_counts = defaultdict(Counter)
    for data in (pad_text(sample, order) for sample in training_texts):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    bits, data = 0, pad_text(text, order)
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := context_counts.get(data[pos - length : pos]):
                total = sum(
                    count for byte, count in counts.items() if byte not in excluded
                ) + len(counts)
                bits += math.log2(total / (counts[data[pos]] or len(counts)))
                if counts[data[pos]]:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def extract_ngrams(texts, order):
    return np.concatenate(
        [ngrams for ngrams, _ in ppm.ngram_windows(pa.array(texts), order)]
    ).astype(np.int64)


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference(order, monkeypatch):
    monkeypatch.setattr(ppm, "SLICE_BYTES", 8)
    training_texts = [
        generate_text(0, 200),
        "",
        "a",
        "é",
        generate_text(1, 30, OTHER_SYLLABLES),
    ]
    text = generate_text(2, 30) + " Unseen! ßach"
    tree = ppm.build_context_tree(
        *np.unique(extract_ngrams(training_texts, order), return_counts=True), order
    )
    assert ppm.code_lengths(tree, extract_ngrams([text], order)).sum() == pytest.approx(
        reference_ppm_bits(training_texts, text, order)
    )
    for ngram in extract_ngrams([text], order):
        assert np.exp2(
            -ppm.code_lengths(tree, ngram >> 8 << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


@pytest.fixture
def training(spark):
    rows = [
        (1, generate_text(1, 500), "xx"),
        (2, generate_text(2, 500, OTHER_SYLLABLES), "yy"),
        (3, None, "zz"),
        (4, "text", None),
    ]
    return with_conflicting_columns(make_documents(spark, rows), "gram")


def test_identify_handles_edge_cases_and_scores_full_text(spark, training):
    mixed_text = (
        generate_text(3, 150_000) + " " + generate_text(4, 250_000, OTHER_SYLLABLES)
    )
    docs = with_conflicting_columns(
        make_documents(spark, [*edge_case_rows(), (1, "12 + 3 😀"), (2, mixed_text)]),
        "score",
    )
    predictions = train_language_model(training).identify(docs).drop("text").collect()
    by_id = {row.doc_id: row for row in predictions}
    assert len(predictions) == 12 and all(
        0 <= row.score <= 1 and row["a.b"] == "extra" for row in predictions
    )
    assert [(by_id[n].lang_pred, by_id[n].score) for n in (901, 902, 903, 1)] == [
        ("und", 0)
    ] * 4
    assert [by_id[n].lang_pred for n in (904, None, 2)] == ["xx", "xx", "yy"]
    text = generate_text(905, 40)
    assert by_id[905].bits_per_byte == pytest.approx(
        reference_ppm_bits([generate_text(1, 500)], text, 3) / len(text)
    )


def assert_same_predictions(model, reference_model, docs):
    actual, expected = (
        lm.identify(docs).orderBy("doc_id", "text").drop("text").collect()
        for lm in (model, reference_model)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert list(row) == [
            pytest.approx(value, rel=1e-8) if isinstance(value, float) else value
            for value in expected_row
        ]
    return actual


def test_sharded_model_respects_size_limit_and_matches_unsharded(spark, training):
    model = train_language_model(training, max_grams=60)
    row_ids = model.terms.toArrow()["row"].to_numpy()
    shard_sizes = [
        ((row_ids >= first) & (row_ids <= last)).sum() for first, last in model.shards
    ]
    assert max(shard_sizes) == 60 and sum(shard_sizes) == len(row_ids)
    docs = make_documents(
        spark, [(1, generate_text(7, 30)), (2, generate_text(8, 30, OTHER_SYLLABLES))]
    )
    assert [
        row.lang_pred
        for row in assert_same_predictions(model, train_language_model(training), docs)
    ] == ["xx", "yy"]


@pytest.mark.parametrize(("order", "max_grams"), [(0, 40), (3, 500), (6, 2_500)])
def test_broadcast_limit_does_not_change_predictions(spark, order, max_grams):
    # The key is synthetic. Its bytes are rare in the language with the most training data; the other two are tied.
    key = "key Q7-X9:10.4.8.2"
    other_text = generate_text(2, 30, OTHER_SYLLABLES)
    training = make_documents(
        spark,
        [
            (1, f"{generate_text(1, 500) * 20} {key}", "xx"),
            (2, other_text, "yy"),
            (3, other_text, "zz"),
        ],
    )
    docs = with_conflicting_columns(
        make_documents(
            spark, [(1, key), (2, other_text), (3, "t"), *edge_case_rows(100)]
        ),
        "score",
        "digest",
    )
    model = train_language_model(training, order, max_grams)
    by_id = {
        row.doc_id: row
        for row in assert_same_predictions(
            model, train_language_model(training, order), docs
        )
    }
    assert len(model.shards) > 1 and (by_id[2].lang_pred, by_id[2].score) == ("yy", 0.5)


def test_identify_handles_ties_and_empty_model(spark):
    tree = ppm.build_context_tree(np.array([97]), np.array([1]), 0)
    docs = make_documents(spark, [(1, "abc")])
    for trees, expected in (({"b": tree, "a": tree}, ("a", 0.5)), ({}, ("und", 0))):
        assert (
            LanguageModel(0, trees).identify(docs).select("lang_pred", "score").first()
            == expected
        )


def test_held_out_accuracy(spark, medium):
    true_labels = {row["doc_id"]: row["lang"] for row in read_rows(medium, "documents")}
    held_out = (
        queries.document_languages(spark, medium.folder).where("held_out").collect()
    )
    assert (
        sum(row.lang_pred == true_labels[row.doc_id] for row in held_out)
        >= 0.97 * len(held_out)
        > 100
    )
