"""Jobs that run the corpus operators on a folder containing one ``NAME.parquet`` per table.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridhaul.llm.chat import format_conversations
from gridhaul.llm.columns import null_to_empty
from gridhaul.llm.decontamination import flag_contaminated
from gridhaul.llm.language import train_language_model
from gridhaul.llm.line_dedup import drop_repeated_lines
from gridhaul.llm.minhash import MinHash, as_hex
from gridhaul.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mixture,
)
from gridhaul.llm.pii import detect_pii
from gridhaul.llm.simhash import find_near_duplicate_groups
from gridhaul.llm.toxicity import train_toxicity
from gridhaul.llm.url_filter import classify_urls, find_suspect_domains
from gridhaul.sources.tables import read_table

# Mixture weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)
# (verdict, host, path) rules that take precedence over the blocklist.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and count the matching benchmark items."""
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    return flag_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", "n_items"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) as fingerprint",
        "component_id",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and holding out the rest."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = train_language_model(docs.where("not held_out"))
    return model.identify(docs).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines seen in an earlier document and return line counts and a digest of the remaining text."""
    deduplicated = drop_repeated_lines(read_table(spark, folder, "documents"))
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's MinHash fingerprint as a hexadecimal string."""
    fingerprinted = MinHash().with_fingerprints(read_table(spark, folder, "documents"))
    return fingerprinted.select("doc_id", as_hex("fingerprint").alias("fingerprint"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the word count each document contributes to the training mixture, with its source's size and target."""
    sizes = compute_document_sizes(read_table(spark, folder, "documents"))
    allocations = plan_mixture(
        sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHTS)
    ).allot(sizes)
    return allocations.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies as taken", "copies"
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Format each conversation as training text, with the spans that contribute to the loss."""
    return format_conversations(read_table(spark, folder, "conversations"))


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, plus per-kind counts and a digest of its base spans."""
    detections, _ = detect_pii(read_table(spark, folder, "documents"))
    base_spans = F.expr("filter(spans, span -> span.base)")

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = (
        F.expr(
            f"bigint(size(filter(spans, span -> span.base and span.kind = '{kind}'))) as n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, training on the labels of 80% of the documents and holding out the rest."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity(docs, read_table(spark, folder, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "n_clauses"
    )


def url_filter_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a blocklist of the crawl's suspect domains."""
    pages = read_table(spark, folder, "pages")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return classify_urls(pages, rules, find_suspect_domains(pages)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
