"""URL filtering tests. All URLs are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from gridhaul.llm import digest_array, queries
from gridhaul.llm.url_filter import classify_urls, find_suspect_domains
from tests.exports import assert_rows
from tests.llm.corpora import read_rows, with_conflicting_columns

RULES_SCHEMA = "verdict string, host string, path string"


def reference_verdict(url, rules, blocklist=()):
    def matches_domain(host, domain):
        return host == domain or host.endswith(f".{domain}")

    authority_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = authority_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (len(h + p), len(h), h + p, verdict)
        for verdict, h, p in rules
        if matches_domain(host, h) and path.startswith(p)
    ]
    if matching_rules:
        return host, path, *max(matching_rules)[2:]
    domain = host.split("@")[-1].split(":")[0].removesuffix(".")
    return (
        host,
        path,
        None,
        (
            "block"
            if any(matches_domain(domain, entry) for entry in blocklist)
            else "allow"
        ),
    )


def test_digest_collisions_are_resolved_by_stored_keys(monkeypatch):
    monkeypatch.setattr(
        digest_array,
        "digests",
        lambda keys: np.array([len(key) for key in keys], np.int64),
    )
    array = digest_array.DigestArray(
        np.array([1, 2, 2, 2]),
        pa.array(["a", "ab", "cd", "ef"]),
        pa.array(list("1234")),
    )
    assert array.get(["ef", "gh", "a", "b", "", "long", "cd"]) == [
        "4",
        None,
        "1",
        None,
        None,
        None,
        "3",
    ]


@pytest.mark.parametrize("max_shipped_bytes", [1 << 30, 0])
def test_map_side_lookup_and_join_match_brute_force(spark, settings, max_shipped_bytes):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(0)

    def generate_host(label_count_range):
        return ".".join(
            rng.choices(["a", "b", "ab", "É", "x-y"], k=rng.randint(*label_count_range))
        )

    def generate_path():
        return "".join(rng.choices(["/", "/e", "/😀"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), generate_host((2, 3)), generate_path())
        for _ in range(120)
    ]
    blocklist = [generate_host((2, 2)) for _ in range(9)]
    suffixes = ["", "", "", ":80", "."]
    authorities = (
        f"{rng.choice(['', 'me@'])}{generate_host((1, 5)).upper()}{rng.choice(suffixes)}"
        for _ in range(900)
    )
    urls = [f"http://{authority}{generate_path()}?q=://z/" for authority in authorities]
    urls += [
        None,
        "",
        "a.b/e",
        "://",
        "x://a.b#/e",
        urls[0],
        f"ftp://{'a.' * 100_000}b{'/e' * 100_000}",
    ]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    pages = with_conflicting_columns(pages, "host", "rule", "value")
    classified_df = classify_urls(
        pages,
        spark.createDataFrame(
            [*rules, (None, "a", "/"), ("block", None, None), ("block", "", "")],
            RULES_SCHEMA,
        ),
        spark.createDataFrame([(host,) for host in [*blocklist, None]], "host string"),
        max_shipped_bytes,
    )
    expected = [(*reference_verdict(url, rules, blocklist), "extra") for url in urls]
    assert_rows(
        classified_df.select("host", "path", "rule", "verdict", "value"), expected
    )


def test_empty_rule_set_allows_all_urls(spark):
    pages = spark.createDataFrame([("http://a.b/",)], "url string")
    assert (
        classify_urls(pages, spark.createDataFrame([], RULES_SCHEMA)).first().verdict
        == "allow"
    )


def test_suspect_keywords_match_only_whole_words_in_host(spark):
    urls = [
        "http://m.Best-Casino7.example.com:80/",
        "http://alphabet.example.com/casino",
        "http://roads.test",
        None,
    ]
    pages = spark.createDataFrame([(url,) for url in urls], "url string")
    assert_rows(find_suspect_domains(pages), [("best-casino7.example.com",)])


def test_job_matches_brute_force(spark, medium):
    blocklist = [
        row.host
        for row in find_suspect_domains(
            queries.read_table(spark, medium.folder, "pages")
        ).collect()
    ]
    pages = read_rows(medium, "pages")
    expected = [
        (row["page_id"], *reference_verdict(row["url"], queries.URL_RULES, blocklist))
        for row in pages
    ]
    assert_rows(queries.url_filter_decisions(spark, medium.folder), expected)
