import unicodedata
from collections import Counter, defaultdict

from gridhaul.plain_sql import load_sql
from gridhaul.plans import reporting
from tests.exports import assert_rows, make_requests
from tests.sequential import unique


def test_product_report_is_sorted_with_null_names_first(spark, tangled):
    keys = [
        (row.product_name, row.location)
        for row in reporting.product_report(spark, tangled.folder).collect()
    ]
    assert keys[0][0] is None
    assert keys == sorted(
        keys, key=lambda key: (key[0] is not None, key[0] or "", key[1])
    )


def test_view_lookup_defaults_to_largest_fleet(spark, export):
    van_counts = Counter(van["id"] for van in export.tables["vans"])
    expected = min(
        export.sql(load_sql("reports/service_report")),
        key=lambda row: (-van_counts[row["id"]], row["id"]),
    )
    assert_rows(reporting.service_view_lookup(spark, export.folder), [expected])


def test_view_lookup_prevents_sql_injection(spark, write_export):
    export = write_export(
        delivery_services=[
            ("a' or 'x' = 'x", None, "yard", None),
            ("b", None, "yard", None),
        ]
    )
    result = reporting.service_view_lookup(spark, export.folder, "a' or 'x' = 'x")
    assert [row.id for row in result.collect()] == ["a' or 'x' = 'x"]


def test_loose_key_matches(spark, export):
    def normalize(text):
        return "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if unicodedata.category(c) != "Mn"
        ).lower()

    model, expected = export.model(), []
    tables = {
        "username": model.users,
        "id": model.delivery_services,
        "barcode": model.products,
        "long_name": model.businesses,
        "label": model.locations,
    }
    for column, keys in tables.items():
        normalized_index = defaultdict(list)
        for key in keys:
            normalized_index[normalize(key)].append(key)
        for value, request_count in Counter(
            req[column] for req in unique(export.requests)
        ).items():
            if (
                value is not None
                and value not in keys
                and (matches := normalized_index[normalize(value)])
            ):
                expected.append(
                    (column, value, min(matches), len(matches), request_count)
                )
    assert expected
    assert_rows(reporting.loose_key_matches(spark, export.folder), expected)


def test_loose_matching_ignores_unicode_form_but_not_whitespace_or_leading_zeros(
    spark, write_export
):
    barcodes = ["café", "CAFÉ", "café", "café ", "7"]
    export = write_export(
        products=[("café", None, None), ("07", None, None)],
        requests=make_requests(*(("remove_product", barcode) for barcode in barcodes)),
    )
    assert_rows(
        reporting.loose_key_matches(spark, export.folder),
        [("barcode", "café", "café", 1, 1), ("barcode", "CAFÉ", "café", 1, 1)],
    )
