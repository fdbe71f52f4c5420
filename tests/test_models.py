"""Trained models outperform simple baselines on holdout data, without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice
from statistics import median

from gridhaul.plans import analysis
from gridhaul.plans.analysis import DEFAULT_CUTOFF
from tests.exports import assert_rows, make_requests, collect_dicts
from tests.sequential import unique


def is_early(call):
    return call["issued_at"].date() < DEFAULT_CUTOFF


def drop_last_week(export, write_export):
    return write_export(
        **export.tables | {"requests": list(filter(is_early, export.requests))}
    )


def test_price_estimates_beat_median_baseline(spark, medium):
    lines = [line for line in medium.tables["contain"] if line["price"] > 0]
    median_price = median(line["price"] for line in lines if line["tag"] % 5)
    estimates = analysis.price_estimate(spark, medium.folder)
    assert_rows(
        estimates.drop("estimated_price"),
        [line for line in lines if line["tag"] % 5 == 0],
    )
    rows = estimates.collect()
    median_abs_error = median(abs(row.estimated_price - row.price) for row in rows)
    assert median_abs_error < median(abs(median_price - row.price) for row in rows) / 3


def test_holdout_prices_do_not_leak_into_estimates(spark, tangled, write_export):
    lines = [
        line | {"price": line["price"] * (1 if line["tag"] % 5 else 9)}
        for line in tangled.tables["contain"]
    ]
    modified_export = write_export(**tangled.tables | {"contain": lines[::-1]})
    estimates = collect_dicts(analysis.price_estimate(spark, tangled.folder))
    assert estimates and all(
        0 < row["estimated_price"] < float("inf") for row in estimates
    )
    assert_rows(
        analysis.price_estimate(spark, modified_export.folder).drop("price"), estimates
    )


def test_price_estimate_handles_empty_training_set(spark, write_export):
    export = write_export(contain=[("s", 5, "p", 1, 40)])
    assert_rows(analysis.price_estimate(spark, export.folder), [("s", 5, "p", 40, 1.0)])


def test_forecast_beats_mean_and_zero_baselines(spark, medium, write_export):
    purchases = [
        req for req in unique(medium.requests) if req["op"] == "purchase_product"
    ]
    demand = Counter((req["id"], req["issued_at"].date()) for req in purchases)
    train_counts = Counter(req["id"] for req in purchases if is_early(req))
    forecast = analysis.demand_forecast(spark, medium.folder)
    days = [DEFAULT_CUTOFF + timedelta(offset) for offset in range(7)]
    services = medium.model().delivery_services
    assert_rows(
        forecast.drop("forecast"),
        [(key, day, demand[key, day]) for key in services for day in days],
    )

    rows = collect_dicts(forecast)

    def loss(predict):
        return sum(
            (row["actual"] - predict(row)) ** 2 / (1 + train_counts[row["id"]] / 21)
            for row in rows
        )

    assert loss(lambda row: row["forecast"]) < min(
        loss(lambda row: train_counts[row["id"]] / 21), loss(lambda row: 0)
    )
    train_export = drop_last_week(medium, write_export)
    assert_rows(
        analysis.demand_forecast(spark, train_export.folder).drop("actual"), rows
    )


def requested_products(export):
    """Return the products each business requested, split at the cutoff into training and holdout sets."""
    model = export.model()
    train = defaultdict(set)
    holdout = defaultdict(set)
    for req in export.requests:
        has_valid_keys = (
            req["long_name"] in model.businesses and req["barcode"] in model.products
        )
        if req["op"] == "purchase_product" and has_valid_keys:
            (train if is_early(req) else holdout)[req["long_name"]].add(req["barcode"])
    return train, holdout


def test_recommendations_are_unseen_ranked_and_complete(spark, export):
    train, _ = requested_products(export)
    catalog = set().union(*train.values())
    recommendations = defaultdict(list)
    for row in (
        analysis.product_recommendations(spark, export.folder)
        .orderBy("suggestion_rank")
        .collect()
    ):
        recommendations[row.long_name].append(row)
    assert recommendations.keys() == train.keys()
    for name, rows in recommendations.items():
        assert [row.suggestion_rank for row in rows] == [1, 2, 3, 4, 5]
        assert len({row.barcode for row in rows} & (catalog - train[name])) == 5
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_beat_popularity_baseline(spark, medium, write_export):
    train, holdout = requested_products(medium)
    popularity = Counter(barcode for barcodes in train.values() for barcode in barcodes)
    ranked_barcodes = sorted(
        popularity, key=lambda barcode: (-popularity[barcode], barcode)
    )
    baseline_hits = sum(
        len(
            holdout[name].intersection(
                islice(
                    (barcode for barcode in ranked_barcodes if barcode not in seen), 5
                )
            )
        )
        for name, seen in train.items()
    )
    rows = collect_dicts(analysis.product_recommendations(spark, medium.folder))
    assert (
        sum(row["barcode"] in holdout[row["long_name"]] for row in rows)
        > 1.3 * baseline_hits
    )
    assert_rows(
        analysis.product_recommendations(
            spark, drop_last_week(medium, write_export).folder
        ),
        rows,
    )


def test_recommends_all_remaining_candidates_when_fewer_than_top_k(spark, write_export):
    purchases = [("a", "p"), ("a", "q"), ("a", "r"), ("b", "p")]
    export = write_export(
        businesses=[(name, 1, 0, "town") for name in "ab"],
        products=[(barcode, None, None) for barcode in "pqrs"],
        requests=make_requests(
            *(
                ("purchase_product", name, None, None, barcode, 1)
                for name, barcode in purchases
            )
        ),
    )
    assert_rows(
        analysis.product_recommendations(spark, export.folder).drop("score"),
        [("b", 1, "q"), ("b", 2, "r")],
    )
