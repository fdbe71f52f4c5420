"""Allow or block pages using URL host and path rules and a domain blocklist."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhaul.llm.batches import sanitize_text
from gridhaul.llm.columns import ascii_lower, join_as_struct, temp_column_name
from gridhaul.llm.digest_array import DigestArray, open_digest_array, distribute_entries
from gridhaul.operators.joins import skew_join
from gridhaul.runtime import as_table

# Hostname keywords that indicate a gambling, adult, drug, spam or advertising site.
SUSPECT_WORDS = tuple(
    "ads adserver adult bet bets betting casino escort pills poker porn spam viagra xxx".split()
)

_HOST_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = pa.struct({"rule": pa.string(), "verdict": pa.string()})


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    max_broadcast_bytes: int = 4 << 30,
) -> DataFrame:
    """Classify each row's ``url``, adding ``host``, ``path``, the best matching ``rule`` and the ``verdict``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule
    takes precedence; ties go to the longer host, then to ``block``. If no rule matches, ``rule`` is null and
    the verdict is ``block`` for blocklisted domains and their subdomains, otherwise ``allow``. A URL that
    is null or has no ``://`` gets an empty host and path, and is allowed.

    Args:
        pages: Rows to classify. They are not shuffled.
        rules: Rules with ``host``, ``path`` (null matches any path) and ``verdict``. Rows without a host,
            or with a verdict other than ``allow`` or ``block``, are ignored.
        blocklist: Blocked domains in a ``host`` column. Matching ignores a URL's user name, port and trailing dot.
        max_broadcast_bytes: Lists up to this size are distributed to every executor's disk as a
            :mod:`gridhaul.llm.digest_array`. Larger lists fall back to a join, with the same result.
    """
    url = sanitize_text("url")
    host = ascii_lower(F.regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = F.regexp_extract(url, _HOST_PATH_PATTERN, 2)
    pages = pages.withColumns({"host": host, "path": path})
    pages, rule_col = _with_best_rule(
        pages, F.col("host"), F.col("path"), rules, max_broadcast_bytes
    )
    match_cols = [rule_col]
    if blocklist is not None:
        block_rules = blocklist.select(
            "host", F.lit("").alias("path"), F.lit("block").alias("verdict")
        )
        pages, blocklist_col = _with_best_rule(
            pages,
            _extract_domain(F.col("host")),
            F.lit(""),
            block_rules,
            max_broadcast_bytes,
        )
        match_cols.append(blocklist_col)
    verdict = F.coalesce(
        *(F.col(match_col)["verdict"] for match_col in match_cols), F.lit("allow")
    )
    return pages.withColumns(
        {"rule": F.col(rule_col)["rule"], "verdict": verdict}
    ).drop(*match_cols)


def find_suspect_domains(
    pages: DataFrame, keywords: Sequence[str] = SUSPECT_WORDS
) -> DataFrame:
    """Build a blocklist from crawled pages, trimming each ``host`` to start at its first label with a keyword."""
    hosts = pages.select(
        ascii_lower(
            F.regexp_extract(sanitize_text("url"), _HOST_PATH_PATTERN, 1)
        ).alias("host")
    ).distinct()
    labels = hosts.select(
        F.split(_extract_domain(F.col("host")), r"\.").alias("labels")
    )
    has_keyword = F.transform(
        "labels",
        lambda label: F.arrays_overlap(
            F.split(label, "[^a-z]+"), F.lit(list(keywords))
        ),
    )
    return (
        labels.withColumn("first", F.array_position(has_keyword, True))
        .where("first between 1 and size(labels) - 1")
        .selectExpr(
            "array_join(filter(labels, (label, at) -> at + 1 >= first), '.') as host"
        )
    )


def _extract_domain(host: Column) -> Column:
    return F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:[0-9]*+)?\z", "")


def _with_best_rule(
    pages: DataFrame,
    host: Column,
    path: Column,
    rules: DataFrame,
    max_broadcast_bytes: int,
) -> tuple[DataFrame, str]:
    """Add a struct column of the best matching ``rule`` and ``verdict``; return the DataFrame and column name."""
    entries = as_table(_entries(rules))
    size_bytes, max_labels = entries.selectExpr(
        "coalesce(sum(octet_length(key) + octet_length(value) + 24), 0)",
        "coalesce(max(labels), 1)",
    ).first()
    if size_bytes > max_broadcast_bytes:
        urls = pages.select(host.alias("host"), path.alias("path")).distinct()
        return join_as_struct(
            pages,
            _match_rules_by_join(urls, entries.drop("labels"), max_labels),
            {"host": host, "path": path},
        )
    files = distribute_entries(entries)

    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        lookup = open_digest_array(files)
        for hosts, paths in batches:
            yield _match_rules_by_lookup(
                lookup, hosts.to_pylist(), paths.to_pylist(), max_labels
            )

    match_col = temp_column_name(pages)
    return (
        pages.withColumn(
            match_col,
            F.arrow_udf(match_batches, "rule string, verdict string")(host, path),
        ),
        match_col,
    )


def _entries(rules: DataFrame) -> DataFrame:
    """Build lookup entries mapping ``host#path`` to a verdict and ``host`` to the path prefix lengths to check."""
    rules = rules.select(
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
        "verdict",
    )
    rules = rules.where(
        "host <> '' and not contains(host, '#') and verdict in ('allow', 'block')"
    )
    rules = rules.withColumn("labels", F.size(F.split("host", r"\.")))
    path_lengths = F.concat_ws(" ", F.collect_set(F.length("path").cast("string")))
    key = F.concat_ws("#", "host", "path").alias("key")
    verdicts = rules.groupBy(key, "labels").agg(F.max("verdict").alias("value"))
    return verdicts.union(rules.groupBy("host", "labels").agg(path_lengths))


def _match_rules_by_lookup(
    lookup: DigestArray, hosts: list[str], paths: list[str], max_labels: int
) -> pa.Array:
    domains = [
        (row, ".".join(labels[start:]))
        for row, labels in enumerate(
            host.rsplit(".", max_labels)[-max_labels:] for host in hosts
        )
        for start in range(len(labels))
    ]
    candidates = [
        (len(domain) + length, len(domain), row, domain, paths[row][:length])
        for (row, domain), path_lengths in zip(
            domains, lookup.get([domain for _, domain in domains])
        )
        for length in map(int, (path_lengths or "").split())
        if length <= len(paths[row])
    ]
    verdicts = lookup.get([f"{domain}#{prefix}" for *_, domain, prefix in candidates])
    matches = sorted(
        (*candidate, verdict)
        for candidate, verdict in zip(candidates, verdicts)
        if verdict
    )
    best_matches = {
        row: (domain + prefix, verdict)
        for _, _, row, domain, prefix, verdict in matches
    }
    return pa.array(map(best_matches.get, range(len(hosts))), _RULE_MATCH_TYPE)


def _match_rules_by_join(
    urls: DataFrame, entries: DataFrame, max_labels: int
) -> DataFrame:
    suffixes = f"transform(sequence(1, {max_labels}), labels -> substring_index(host, '.', -labels))"
    domains = urls.selectExpr("*", f"explode(array_distinct({suffixes})) as domain")
    candidates = (
        skew_join(domains, entries, {"key": "domain"}, "inner")
        .selectExpr(
            "* except (value)",
            "explode(cast(split(value, ' ') as array<int>)) as length",
        )
        .where("length <= length(path)")
    )
    matches = skew_join(
        candidates, entries, {"key": "concat(domain, '#', left(path, length))"}, "inner"
    )
    sort_key = "struct(length(domain) + length, length(domain), domain || left(path, length) as rule, value as verdict)"
    best_matches = matches.groupBy("host", "path").agg(
        F.expr(f"max({sort_key}) as best")
    )
    return best_matches.select("host", "path", "best.rule", "best.verdict")
