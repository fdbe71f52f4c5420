"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names that collide with the operators' output or intermediate columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "_work",
    "_WORK_",
    "text_hash",
    "count",
    "position",
    "seed",
    "size",
    "rate",
    "keep",
    "a.b",
)


def generate_text(
    seed, num_words, syllables="ka lo mi nu pe ra si to vu ze bra cle".split()
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def make_documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` tuples, optionally extended with a language and a source."""
    padded_rows = [
        (*row, *(None,) * (4 - len(row)), None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENTS_SCHEMA).coalesce(2)


def with_conflicting_columns(docs, *extra_columns):
    return docs.selectExpr(
        "*",
        *(f"'extra' as `{name}`" for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def edge_case_rows(long_text_words=60_000):
    """Return rows covering nulls in each column, blank and very long texts, a duplicate row and a duplicate ID."""
    return [
        (901, None, None, None),
        (902, "", "xx", "web"),
        (903, " \n\t ", "xx", None),
        (904, generate_text(904, long_text_words), "xx", "books"),
        (905, generate_text(905, 40), "xx", "web"),
        (905, generate_text(905, 40), "xx", "web"),
        (906, generate_text(906, 40), None, "web"),
        (906, generate_text(907, 40), "xx", "web"),
        (None, generate_text(908, 40), "xx", "web"),
        (-5, "Ünïcödé 😀 漢字 \x00 text\r\n", "xx", "Ünï"),
    ]


def read_rows(export, name):
    return pq.read_table(Path(export.folder, f"{name}.parquet")).to_pylist()
