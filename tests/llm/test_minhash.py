import statistics
import struct

import pytest
import xxhash

from gridhaul.llm.minhash import MinHash, as_hex, probe_orders
from tests.llm.corpora import (
    make_documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def chained_hash(*parts):
    value = 42
    for part in parts:
        value = xxhash.xxh64_intdigest(part, value)
    return value


def shingles(text):
    words = (text or "").lower().encode().split() or [b""]
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def reference_fingerprint(text, bins, bits):
    bin_minima = {}
    for value in sorted(chained_hash(*shingle) for shingle in shingles(text)):
        bin_minima.setdefault(value * bins >> 64, value)
    packed = 0
    for bin_index, probe_order in enumerate(probe_orders(bins)):
        value = next(bin_minima[probe] for probe in probe_order if probe in bin_minima)
        packed = (
            packed << bits
            | chained_hash(struct.pack("<Q", value), struct.pack("<Q", bin_index))
            % 2**bits
        )
    return f"{packed:0{bins * bits // 4}x}"


def compute_similarities(spark, minhash, pairs):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    fingerprints_df = minhash.with_fingerprints(
        minhash.with_fingerprints(pairs_df, "a", "a"), "b", "b"
    )
    return [
        row[0] for row in fingerprints_df.select(minhash.likeness("a", "b")).collect()
    ]


@pytest.mark.parametrize("bins, bits", [(128, 4), (64, 1), (8, 32)])
def test_edge_case_fingerprints_match_reference(spark, bins, bits):
    rows = [*((n, generate_text(n, n)) for n in (1, 4, 5, 6, 100)), *edge_case_rows()]
    fingerprints_df = MinHash(bins, bits).with_fingerprints(
        with_conflicting_columns(make_documents(spark, rows), "fingerprint")
    )
    actual = [row[0] for row in fingerprints_df.select(as_hex("fingerprint")).collect()]
    assert actual == [reference_fingerprint(row[1], bins, bits) for row in rows]


@pytest.mark.parametrize("bits", [1, 4])
@pytest.mark.parametrize("words", [16, 600])
def test_jaccard_estimates_are_unbiased_for_sparse_and_full_bins(spark, bits, words):
    pairs = [
        (
            generate_text(n, words),
            generate_text(n, words * 3 // 4)
            + " "
            + generate_text(-n - 0.5, words // 4),
        )
        for n in range(100)
    ]
    exact_jaccard = [
        len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
        for a, b in pairs
    ]
    errors = [
        estimate - exact
        for estimate, exact in zip(
            compute_similarities(spark, MinHash(bits=bits), pairs), exact_jaccard
        )
    ]
    assert abs(statistics.mean(errors)) < 0.025 and statistics.stdev(errors) < 0.1


def test_similarity_is_one_for_equivalent_texts_and_low_for_distinct_short_texts(spark):
    equivalent_pairs = [("A  b\nc", "a b c"), (None, " ")]
    similarities = compute_similarities(
        spark,
        MinHash(),
        equivalent_pairs + [(f"word{n}", f"other{n}") for n in range(100)],
    )
    assert (
        similarities[:2] == [1, 1]
        and min(similarities) == 0
        and max(similarities[2:]) < 0.15
    )


def test_query_plan_has_no_python_udf_or_shuffle(spark, capsys):
    MinHash().with_fingerprints(
        spark.range(3).selectExpr("string(id) as text")
    ).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan
    assert MinHash().with_fingerprints(make_documents(spark, [])).collect() == []
