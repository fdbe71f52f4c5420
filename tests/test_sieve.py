"""The Sieve membership filter stays compact, with no false negatives and few false positives."""

from gridhaul.operators.sieve import Sieve
from tests.shuffles import shuffles_above


def collect_ids(df):
    return {row.id for row in df.collect()}


def test_filters_without_shuffle_when_keys_exceed_broadcast_limit(spark, rows_per_task):
    rows_per_task(100)
    df = spark.range(5000)
    key_filter = Sieve.of(spark.range(500), "id")
    matched_ids = collect_ids(key_filter.within(df))
    assert key_filter.words.count() <= 100
    assert set(range(500)) <= matched_ids and len(matched_ids) < 1000
    assert collect_ids(key_filter.outside(df)) == set(range(5000)) - matched_ids
    assert shuffles_above(key_filter.within(df), "Range") == [[]]


def test_includes_keys_from_existing_filter(spark):
    key_filter = Sieve.of(
        spark.range(3), "id", including=Sieve.of(spark.range(7, 9), "id")
    )
    assert collect_ids(key_filter.within(spark.range(20))) == {0, 1, 2, 7, 8}
