from collections import Counter

import pytest

from gridhaul.llm import queries
from gridhaul.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mixture,
)
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    read_rows,
    with_conflicting_columns,
)


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: 1 + i % 3 for i, source in enumerate(sorted_sources)
    }, {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = {
            source: 3 * sizes[source]
            for source in weights
            if weights[source] * size_per_weight > 3 * sizes[source]
        }
        targets |= capped or {
            source: weight * size_per_weight for source, weight in weights.items()
        }
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in targets
        }
    return targets


def word_counts(rows):
    sizes = Counter()
    for source, text in rows:
        sizes[source] += len((text or "").encode().split())
    return sizes


@pytest.mark.parametrize("task_size", [2, 10**6])
def test_mixture_handles_edge_cases_and_cascading_source_caps(
    spark, rows_per_task, task_size
):
    rows_per_task(task_size)
    rows = [
        *edge_case_rows(2000),
        (1, None, None, "wordless"),
        (2, "a b c", None, None),
    ]
    docs = with_conflicting_columns(make_documents(spark, rows), "copy", "target")
    sizes = compute_document_sizes(docs)
    mixture = plan_mixture(sizes, assign_round_robin_weights(sizes, (1, 2, 3)))
    allocations = mixture.allot(docs).collect()
    assert {row.source: row.target for row in allocations} == pytest.approx(
        reference_targets(word_counts((row[3], row[1]) for row in rows))
    )
    emitted = Counter(
        (row.doc_id, row["copy"], row["a.b"])
        for row in mixture.emit(docs.repartition(3)).collect()
    )
    assert emitted == Counter(
        (row.doc_id, n + 1, "extra") for row in allocations for n in range(row.copies)
    )
    assert emitted[2, 3, "extra"] == 1 and emitted[1, 1, "extra"] == 0


def test_copy_counts_use_stochastic_rounding_of_sampling_rate(spark):
    sizes = spark.range(30_000).selectExpr(
        "id as doc_id", "if(id % 3 = 0, 'a', 'b') as source", "1L as size"
    )
    sizes = sizes.union(spark.sql("select -1L, 'unweighted', 0L"))
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0)], "source string, weight double"
    )
    counts = (
        plan_mixture(sizes, weights, seeds=[0])
        .allot(sizes)
        .groupBy("source", "copies")
        .count()
        .collect()
    )
    expected = {
        ("a", 2): 7500,
        ("a", 3): 2500,
        ("b", 0): 12_500,
        ("b", 1): 7500,
        ("unweighted", 0): 1,
    }
    assert {
        (source, copies): count for source, copies, count in counts
    } == pytest.approx(expected, rel=0.05)


def test_job_meets_source_targets_within_tolerance(spark, medium):
    docs = {
        row["doc_id"]: (row["source"], row["text"])
        for row in read_rows(medium, "documents")
    }
    sizes = word_counts(docs.values())
    sampled_sizes = Counter()
    targets = reference_targets(sizes)
    for row in queries.source_mixture(spark, medium.folder).collect():
        source, text = docs.pop(row.doc_id)
        assert (row.size, row.source_size) == (len(text.split()), sizes[source])
        assert row.target == pytest.approx(targets[source])
        assert row.taken <= 3 * row.size
        sampled_sizes[source] += row.taken
    assert not docs and sampled_sizes == pytest.approx(targets, rel=0.1)
