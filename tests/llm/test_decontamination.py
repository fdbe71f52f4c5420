import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridhaul.llm import decontamination
from gridhaul.llm.batches import tokenize
from gridhaul.llm.decontamination import (
    SpacedSeeds,
    decontaminate,
    find_overlaps,
    flag_contaminated,
)
from tests.exports import assert_rows
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def overlaps(text, item_text):
    """Check for overlap with a benchmark item by brute force over all alignments and windows."""
    doc_words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item_text)
    )
    matches = np.array(item_words, str)[:, None] == np.array(doc_words, str)
    diagonals = (
        np.append(matches.diagonal(offset), 0)
        for offset in range(-len(item_words), len(doc_words))
    )
    return len(item_words) >= 8 and any(
        np.convolve(diag, np.ones(13)).max() >= min(11, len(item_words))
        for diag in diagonals
    )


def items(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string").coalesce(1)


def test_tokenize_handles_unicode_and_respects_text_boundaries():
    tokens, offsets = tokenize(
        pa.array(["skipped", "“Ça\xa0VA”—ok", "", "a_1.b", "漢字"])[1:], marks="."
    )
    assert tokens.to_pylist() == ["ça", "va", "ok", "a", "1", ".", "b", "漢", "字"]
    assert offsets.tolist() == [0, 3, 3, 7, 9]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        SpacedSeeds(masks=("######",))


@pytest.mark.parametrize("huge_benchmark", [False, True])
def test_overlaps_match_brute_force(spark, rows_per_task, monkeypatch, huge_benchmark):
    if huge_benchmark:
        rows_per_task(10)
        monkeypatch.setattr(decontamination, "_MAX_CELLS", 1)
    rng = random.Random(0)
    benchmark = [
        (n, generate_text(1000 + n, length))
        for n, length in enumerate([3, 7, 8, 11, 12, 13, 20, 40])
    ]
    docs = []
    for doc_id in range(150):
        # Inject deliberately corrupted copies of the synthetic benchmark items.
        injected = [
            word if rng.random() < 0.8 else "other"
            for word in rng.choice(benchmark)[1].split()
        ]
        padding = [
            generate_text(f"{doc_id}{side}", rng.choice([0, 9])) for side in "<>"
        ]
        docs.append(
            (
                doc_id,
                f"{padding[0]} {', '.join(injected[rng.choice([0, 0, 2]) :]).title()}. {padding[1]}",
            )
        )
    expected = [
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in benchmark
        if overlaps(text, item)
    ]
    assert 30 < len(expected) < 120
    assert_rows(
        find_overlaps(make_documents(spark, docs), items(spark, benchmark)).select(
            "doc_id", "item_id"
        ),
        expected,
    )


def test_edge_case_rows_are_flagged_independently(spark):
    passage = generate_text(907, 40)
    fragments = [
        (1, " ".join(passage.split()[:8])),
        (2, " ".join(passage.split()[8:16])),
    ]
    rows = [
        *fragments,
        (3, f"{generate_text(3, 200_000)} {passage}"),
        (None, passage),
        *edge_case_rows(),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "n_items", "context")
    benchmark = items(
        spark,
        [
            (None, passage),
            (None, passage),
            (2, None),
            (3, ""),
            (4, generate_text(905, 40)),
        ],
    )
    expected_flags = [
        text is not None and (passage in text or doc_id == 905)
        for doc_id, text, *_ in rows
    ]
    flagged_df = flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items"
    )
    assert_rows(
        flagged_df,
        [(row[0], flag, int(flag)) for row, flag in zip(rows, expected_flags)],
    )
    assert_rows(
        decontaminate(docs, benchmark),
        [row for row, flag in zip(docs.collect(), expected_flags) if not flag],
    )


def test_empty_benchmark_removes_nothing(spark):
    assert decontaminate(
        make_documents(spark, edge_case_rows(10)), items(spark, [])
    ).count() == len(edge_case_rows(10))


def test_overlap_extends_to_end_of_long_repeated_text(spark):
    passage, copies = generate_text(1, 20), 8_000
    (overlap,) = find_overlaps(
        make_documents(spark, [(1, f"{passage} " * copies)]),
        items(spark, [(7, passage)]),
    ).collect()
    min_mask_length = min(map(len, SpacedSeeds().masks))
    assert (overlap.item_id, overlap.first_word, overlap.last_word) == (
        7,
        0,
        20 * copies - min_mask_length,
    )


@pytest.mark.parametrize("task_size", [1, 1_000_000])
def test_reports_all_items_sharing_a_passage(spark, rows_per_task, task_size):
    rows_per_task(task_size)
    duplicate = generate_text(1, 20)
    shared = generate_text(2, 60)
    padded_items = [
        (n, f"{generate_text(n, 20)} {shared} {generate_text(n + 10, 20)}")
        for n in (3, 4, 5)
    ]
    benchmark = items(
        spark,
        [
            (1, duplicate),
            (2, duplicate),
            (2, duplicate),
            (None, duplicate),
            *padded_items,
        ],
    )
    docs = make_documents(
        spark,
        [
            (1, duplicate),
            (2, " ".join(shared.split()[20:40])),
            (3, padded_items[1][1]),
            (4, generate_text(9, 20)),
        ],
    )
    overlaps_df = find_overlaps(docs, benchmark).where("doc_id < 3").drop("text_hash")
    assert_rows(
        overlaps_df,
        [
            (*pair, 0, 13, 13)
            for pair in [(1, 1), (1, 2), (1, None), (2, 3), (2, 4), (2, 5)]
        ],
    )
    assert_rows(
        flag_contaminated(docs, benchmark).select("doc_id", "n_items"),
        [(1, 3), (2, 3), (3, 3), (4, 0)],
    )
