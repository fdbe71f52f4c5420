"""Identify a text's language by selecting the language model that compresses it best."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.llm import ppm
from gridhaul.llm.batches import (
    as_lists,
    flatten_values,
    sizes_to_offsets,
    find_item_indices,
    map_text_batches,
    sanitize_text,
)
from gridhaul.llm.columns import join_as_struct, temp_column_name, with_struct_fields
from gridhaul.llm.ppm_terms import UNKNOWN_BITS, summed_terms, build_term_table
from gridhaul.runtime import as_table, drop_working_tables, saved_counting

UNDETERMINED = "und"
_PREDICTION_FIELDS = ("lang_pred", "score", "bits_per_byte")
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"


@dataclass(frozen=True)
class LanguageModel:
    """A model with one frozen context tree per language, built by :func:`gridhaul.llm.ppm.build_context_tree`."""

    order: int
    trees: Mapping[str, Sequence[ppm.Level]]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its probability ``score`` among the known languages, and its ``bits_per_byte``.

        Only ``text`` is read, without truncation. Ties are broken alphabetically by language. If the text
        is null or has no letters, or the model has no languages, the columns are ``und``, 0 and null.
        """
        order = self.order
        broadcast_trees = docs.sparkSession.sparkContext.broadcast(
            dict(sorted(self.trees.items()))
        )

        def predict(texts: pa.Array) -> pa.Array:
            scorers = {
                lang: partial(ppm.code_lengths, tree)
                for lang, tree in broadcast_trees.value.items()
            }
            return _build_predictions(
                _compute_bit_costs(texts, list(scorers), scorers, order),
                _scorable_byte_counts(texts),
                list(scorers),
            )

        return with_struct_fields(
            docs, map_text_batches(predict, _PREDICTION_SCHEMA), *_PREDICTION_FIELDS
        )


@dataclass(frozen=True)
class ShardedLanguageModel:
    """A model too large for one broadcast, stored as a table from :func:`gridhaul.llm.ppm_terms.build_term_table`.

    Attributes:
        order: Maximum context length, in bytes.
        languages: Sorted language names.
        terms: Term table, with a ``row`` id that increases by language and key.
        shards: Inclusive ``row`` range of each shard.
    """

    order: int
    languages: Sequence[str]
    terms: DataFrame
    shards: Sequence[tuple[int, int]]

    def identify(self, docs: DataFrame) -> DataFrame:
        """Like :meth:`LanguageModel.identify`, but runs eagerly and scans the texts once per shard."""
        languages = self.languages
        digest = F.unhex(F.sha2(sanitize_text("text"), 256))
        texts = docs.select(digest.alias("digest"), "text")
        totals = None
        for shard in self.shards:
            totals = self._with_shard(totals, texts, shard)

        def predict(sums: pa.Array, sizes: pa.Array) -> pa.Array:
            sums = flatten_values(sums)[0].reshape(-1, len(languages))
            sizes = sizes.to_numpy()
            return _build_predictions(
                sums + UNKNOWN_BITS * sizes[:, None], sizes, languages
            )

        predictions = as_table(
            totals.select(
                "digest",
                F.arrow_udf(predict, _PREDICTION_SCHEMA)("sums", "size").alias(
                    "verdict"
                ),
            )
        )
        drop_working_tables(totals)
        # Hash before the join so the text is only shuffled if the caller selects it.
        hash_col = temp_column_name(docs)
        joined, match_col = join_as_struct(
            docs.withColumn(hash_col, digest), predictions, {"digest": F.col(hash_col)}
        )
        return with_struct_fields(
            joined, F.col(match_col)["verdict"], *_PREDICTION_FIELDS
        ).drop(hash_col, match_col)

    def _with_shard(
        self, totals: DataFrame | None, texts: DataFrame, shard: tuple[int, int]
    ) -> DataFrame:
        """Add one shard's terms to each distinct text's ``sums``, destroying its broadcast before the next shard."""
        order, languages = self.order, self.languages
        shard_terms = (
            self.terms.where(F.col("row").between(*shard))
            .drop("row")
            .toArrow()
            .sort_by("key")
            .to_pandas()
        )
        broadcast_terms = texts.sparkSession.sparkContext.broadcast(
            {
                lang: (group["key"].to_numpy(), group["bits"].to_numpy())
                for lang, group in shard_terms.groupby("lang")
            }
        )

        def score_batch(texts: pa.Array) -> pa.Array:
            scorers = {
                lang: partial(summed_terms, *lang_terms, order)
                for lang, lang_terms in broadcast_terms.value.items()
            }
            sums = as_lists(
                _compute_bit_costs(texts, languages, scorers, order).ravel(),
                np.arange(len(texts) + 1) * len(languages),
            )
            return pa.StructArray.from_arrays(
                [sums, pa.array(_scorable_byte_counts(texts))], ["sums", "size"]
            )

        shard_scores = with_struct_fields(
            texts,
            map_text_batches(score_batch, "sums array<double>, size long"),
            "sums",
            "size",
        )
        shard_scores = shard_scores.drop("text").dropDuplicates(["digest"])
        if totals is None:
            updated_totals = as_table(shard_scores)
        else:
            joined = shard_scores.join(
                totals.selectExpr("digest", "sums as earlier"), "digest"
            )
            updated_totals = as_table(
                joined.selectExpr(
                    "digest", "zip_with(earlier, sums, (a, b) -> a + b) as sums", "size"
                )
            )
            drop_working_tables(totals)
        broadcast_terms.destroy()
        return updated_totals


def train_language_model(
    docs: DataFrame, order: int = 3, max_grams: int = 1_000_000
) -> LanguageModel | ShardedLanguageModel:
    """Train a model by counting the byte n-grams in ``text`` per ``lang``. Rows missing either are ignored.

    Args:
        docs: Labelled training texts. Duplicate rows are counted each time.
        order: Maximum context length, in bytes.
        max_grams: Limits the broadcast size, not the model size. If there are more distinct n-grams,
            all are kept and the model is applied in shards of at most this many rows.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {ppm.MAX_ORDER}")
    labelled = docs.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).where("lang is not null")
    counts = labelled.mapInArrow(
        partial(_count_ngrams, order=order), "lang string, gram long, count long"
    )
    counts, row_count = saved_counting(
        counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")), save=as_table
    )
    if row_count > max_grams:
        return _build_sharded_model(counts, order, max_grams)
    trees = {
        lang: ppm.build_context_tree(
            group["gram"].to_numpy(), group["count"].to_numpy(), order
        )
        for lang, group in counts.toArrow().to_pandas().groupby("lang")
    }
    return LanguageModel(order, trees)


def _build_sharded_model(
    counts: DataFrame, order: int, shard_size: int
) -> ShardedLanguageModel:
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    unsorted_terms = build_term_table(counts, order)
    terms = as_table(
        unsorted_terms.orderBy("lang", "key").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    drop_working_tables(counts, unsorted_terms)
    # Row ids are consecutive only within a partition. The partition id is stored above the lowest 33 bits.
    partition_stats = (
        terms.groupBy(F.shiftright("row", 33)).agg(F.min("row"), F.count("*")).collect()
    )
    _, starts, sizes = np.array(sorted(partition_stats)).T
    offsets = sizes_to_offsets(sizes)

    def get_row_id(rank: int) -> int:
        partition = find_item_indices(offsets, rank)
        return int(starts[partition] + rank - offsets[partition])

    shards = [
        (get_row_id(rank), get_row_id(min(rank + shard_size, offsets[-1]) - 1))
        for rank in range(0, offsets[-1], shard_size)
    ]
    return ShardedLanguageModel(order, languages, terms, shards)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            for ngrams, _ in ppm.ngram_windows(
                batch["text"].filter(pc.equal(batch["lang"], lang)), order
            ):
                ngrams, counts = np.unique(ngrams, return_counts=True)
                columns = {
                    "lang": pa.repeat(lang, len(ngrams)),
                    "gram": ngrams.astype(np.int64),
                    "count": counts,
                }
                yield pa.record_batch(columns)


def _compute_bit_costs(
    texts: pa.Array,
    languages: Sequence[str],
    scorers: Mapping[str, Callable[[np.ndarray], np.ndarray]],
    order: int,
) -> np.ndarray:
    """Sum the n-gram bit costs for each text and language. Languages without a scorer get a cost of 0."""
    bits = np.zeros((len(texts), max(len(languages), 1)))
    for ngrams, offsets in ppm.ngram_windows(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        unique_ngrams = encoded.dictionary.to_numpy().astype(np.int64)
        ngram_indices = encoded.indices.to_numpy().astype(np.intp)
        sort_order = np.argsort(unique_ngrams)
        costs = np.empty(len(unique_ngrams))
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        for lang, scorer in scorers.items():
            costs[sort_order] = scorer(unique_ngrams[sort_order])
            bits[nonempty_rows, languages.index(lang)] += np.add.reduceat(
                costs.take(ngram_indices), offsets[nonempty_rows]
            )
    return bits


def _scorable_byte_counts(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 if it contains no letters."""
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    return pc.binary_length(texts).to_numpy().astype(np.int64) * has_letter


def _build_predictions(
    bits: np.ndarray, sizes: np.ndarray, languages: Sequence[str]
) -> pa.Array:
    min_bits = bits.min(axis=1)
    is_scorable = (sizes > 0) & bool(languages)
    fields = [
        pa.array([*languages, UNDETERMINED]).take(
            np.where(is_scorable, bits.argmin(axis=1), len(languages))
        ),
        pa.array(is_scorable / np.exp2(min_bits[:, None] - bits).sum(axis=1)),
        pa.array(min_bits / np.maximum(sizes, 1), mask=~is_scorable),
    ]
    return pa.StructArray.from_arrays(fields, _PREDICTION_FIELDS)
