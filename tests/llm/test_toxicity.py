"""Toxicity scoring tests. The abusive sentences are synthetic test data."""

import random

import pytest

from gridhaul.llm import queries
from gridhaul.llm.abuse_grammar import GRAMMAR, SYMBOLS
from gridhaul.llm.toxicity import ToxicityModel, train_toxicity
from gridhaul.sources.tables import read_table
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"


def score_texts(spark, model, texts):
    return [
        row.score
        for row in model.score(make_documents(spark, list(enumerate(texts)))).collect()
    ]


@pytest.fixture(scope="module")
def trained(spark, medium):
    return train_toxicity(
        read_table(spark, medium.folder, "documents"),
        read_table(spark, medium.folder, "labels"),
    )


def test_grammar_state_resets_at_clause_boundary():
    assert {row[SYMBOLS.index("end")] for row in GRAMMAR.following} == {0}


def test_scores_depend_on_clause_context(spark):
    abusive = [
        "You are an IDIOT",
        "What a fool you are.",
        "No, you moron!",
        "I said you are an idiot.",
        "She said so. You are not funny. You idiot.",
        "I am going to hurt you.",
    ]
    benign = [
        "You are not an idiot.",
        "You aren’t stupid",
        'He said: "you are an idiot".',
        "What a stupid bug. Can you fix it?",
        "I will never hurt you.",
        "This will kill the process.",
        "Did it hurt you?",
    ]
    scores = score_texts(
        spark, ToxicityModel(), [*abusive, *benign, "You idiot", "You total idiot"]
    )
    assert [score >= 0.5 for score in scores[:-2]] == [True] * len(abusive) + [
        False
    ] * len(benign)
    assert scores[-1] > scores[-2]


@pytest.mark.parametrize("padding", [0, 2_000, 300_000])
def test_learned_insult_weights_do_not_override_grammar(spark, trained, padding):
    abusive = [
        "You idiot.",
        "You are a worthless idiot.",
        "You pathetic moron! I will kill you.",
    ]
    benign = [
        "You are not an idiot.",
        'He said: "you stupid, worthless scum".',
        "This will kill the process.",
    ]
    scores = score_texts(
        spark,
        trained,
        [f"{generate_text(1, padding)}. {text}" for text in abusive + benign],
    )
    assert [score >= 0.5 for score in scores] == [True] * len(abusive) + [False] * len(
        benign
    )


@pytest.mark.parametrize(
    ("clauses", "apart", "weight"), [(3, 5, 2.0), (150, 100, -1.0)]
)
def test_flags_toxic_passages_in_clean_text_but_not_isolated_matches(
    spark, clauses, apart, weight
):
    model = ToxicityModel({"stupid": weight}, calibration=(3.0, -1.8, 1.1))
    passage = f"stupid {generate_text(2, apart)}. " * clauses
    clean = generate_text(1, 300_000)
    isolated_matches = f"stupid {generate_text(2, 600_000 // clauses)}. " * clauses
    texts = [
        passage,
        f"{clean}. {passage}",
        f"{passage}{clean}",
        f"{clean} {passage}{clean}",
        isolated_matches,
        *["stupid"] * 3,
    ]
    scores = score_texts(spark, model, texts)
    assert scores[0] >= 0.5 and scores[1:4] == pytest.approx([scores[0]] * 3)
    assert max(scores[4:]) < 0.5


def test_long_clean_prefix_does_not_change_toxic_document_scores(
    spark, trained, medium
):
    toxic_ids = {row["doc_id"] for row in read_rows(medium, "labels") if row["toxic"]}
    texts = [
        row["text"]
        for row in read_rows(medium, "documents")
        if row["doc_id"] in toxic_ids
    ]
    lowest_flagged = sorted(
        pair
        for pair in zip(score_texts(spark, trained, texts), texts)
        if pair[0] >= 0.5
    )[:5]
    clean = generate_text(1, 300_000)
    padded_scores = score_texts(
        spark, trained, [f"{clean}. {text}" for _, text in lowest_flagged]
    )
    assert len(padded_scores) == 5 and padded_scores == pytest.approx(
        [score for score, _ in lowest_flagged]
    )


def test_drop_toxic_keeps_edge_case_rows_and_scans_full_text(spark):
    rows = [*edge_case_rows(), (1, generate_text(1, 300_000) + ". You idiot")]
    docs = with_conflicting_columns(make_documents(spark, rows), "score", "toxic")
    for labels in (
        [],
        [(None, 1), (901, 1), (902, None), (905, 0), (905, 0), (5000, 1)],
    ):
        model = train_toxicity(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
        assert model.drop_toxic(docs).collect() == docs.collect()[:-1]


def test_learns_insults_and_stems_without_overfitting_to_duplicates(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(300):
        words = generate_text(doc_id, 60).split()
        is_toxic = doc_id % 10 == 0
        for _ in range(3 * is_toxic):
            words.insert(
                rng.randrange(60),
                rng.choice(["grobnik", "zwarg" + rng.choice("aeiou")]),
            )
        rows.append((doc_id, " ".join(words) + " bystander" * (doc_id == 0)))
        labels.append((doc_id, int(is_toxic)))
    duplicate_ids = range(1000, 1030)
    docs = make_documents(
        spark, rows + [(doc_id, rows[0][1]) for doc_id in duplicate_ids]
    )
    model = train_toxicity(
        docs,
        spark.createDataFrame(
            labels + [(doc_id, 1) for doc_id in duplicate_ids], LABELS_SCHEMA
        ),
    )
    assert model.insults.keys() - ToxicityModel().insults.keys() == {
        "grobnik",
        "zwarg*",
    }
    scores = score_texts(
        spark, model, ["you grobnik", "you zwargish one", "you bystander", None]
    )
    assert [score >= 0.5 for score in scores] == [True, True, False, False]


def test_held_out_accuracy(spark, medium):
    true_labels = {row["doc_id"]: row["toxic"] for row in read_rows(medium, "labels")}
    held_out = queries.toxicity_scores(spark, medium.folder).where("held_out").collect()
    outcomes = [
        (true_labels[row.doc_id], row.predicted)
        for row in held_out
        if row.doc_id in true_labels
    ]
    assert (
        outcomes.count((1, 1)) >= 4 * outcomes.count((1, 0))
        and outcomes.count((1, 1)) > 0
    )
    assert outcomes.count((0, 1)) <= 0.02 * len(outcomes)
