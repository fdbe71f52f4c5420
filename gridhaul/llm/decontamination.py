"""Find training documents that contain a benchmark passage, allowing for word substitutions.

A spaced seed (Ma, Tromp and Li, 2002) hashes the words at a mask's ``#`` positions and ignores those
at its ``-`` positions. Document seeds are joined with benchmark seeds, and each hit is verified by
comparing the surrounding words. A size-capped Bloom filter drops nearly all non-matching seeds during
the scan; a benchmark that saturates the filter makes the join larger but causes no missed matches.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.llm.batches import (
    as_lists,
    digests,
    find_item_indices,
    text_chunk_bounds,
    hash_tokens,
    tokenize,
    sanitize_text,
)
from gridhaul.llm.columns import (
    join_as_struct,
    select_with_document_key,
    document_key,
    temp_column_name,
    exclude_documents,
)
from gridhaul.operators.joins import broadcast_if_small, skew_join
from gridhaul.runtime import as_table, drop_working_tables, saved_counting

# The Bloom filter has at most 2 ** 21 cells of 64 bits. A seed's high 32 bits select a cell, and four
# groups of six low bits select the bits within it.
_MAX_CELLS = 1 << 21
_BIT_SHIFTS = (0, 6, 12, 18)
# Each seed row includes its context, so cap the rows per batch even for a huge text that matches everywhere.
_SEED_BATCH_SIZE = 1 << 16
_PASSAGE_COLUMNS = ("seed", "needed", "passage")


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria: ``window`` aligned words with at most ``substitutions`` mismatches.

    Positions beyond the end of either text count as mismatches. Items too short to meet the threshold
    must match in full, and items with fewer than ``min_words`` words are ignored as inconclusive.
    The ``masks`` are validated to ensure they detect every such overlap.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("####-##", "###-#--##")

    def __post_init__(self):
        if (
            any(mask != mask.strip("-") for mask in self.masks)
            or min(map(len, self.masks)) > self.min_words
        ):
            raise ValueError(
                "masks must start and end with '#', and one must fit an item of min_words"
            )
        placements = [
            {start + offset for offset in _hashed_offsets(mask)}
            for mask in self.masks
            for start in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks would miss an overlap with substitutions at {mismatch_positions}"
                )

    @property
    def context(self) -> range:
        """Word offsets, relative to a seed, covered by the windows that contain it."""
        return range(min(map(len, self.masks)) - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per document and overlapping item of ``benchmark`` (``item_id``, ``text``).

    Matching ignores case and punctuation. Null and empty texts never match. A passage shared
    by several items is reported for each ``item_id``.

    Returns:
        ``doc_id``, ``text_hash``, ``item_id``, ``first_word`` and ``last_word`` (zero-based start positions of the
        document's first and last verified seeds), and ``equal_words`` (maximum matching words in one window).
    """
    passages = as_table(_extract_benchmark_passages(benchmark, seeds).distinct())
    # Deduplicate passages so each is compared once. Passages from the same set of items share a ``holders`` key,
    # so a document's hits are aggregated before the join fans them out to items.
    unique_passages = passages.groupBy(*_PASSAGE_COLUMNS).agg(
        F.bit_xor(F.xxhash64("item_id")).alias("holders")
    )
    unique_passages, passage_count = saved_counting(unique_passages, save=as_table)
    item_mapping = (
        skew_join(passages, unique_passages, _PASSAGE_COLUMNS, "inner")
        .select("holders", "item_id")
        .distinct()
    )
    item_mapping, mapping_count = saved_counting(item_mapping, save=as_table)
    drop_working_tables(passages)
    hits = _merge_hits(
        _find_verified_matches(docs, unique_passages, passage_count, seeds), "holders"
    )
    return _merge_hits(
        skew_join(
            hits, broadcast_if_small(item_mapping, mapping_count), ["holders"], "inner"
        ),
        "item_id",
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Add ``contaminated`` and the number of overlapping items, ``n_items``, to every row."""
    counts = find_overlaps(docs, benchmark, seeds).groupBy(*document_key()).count()
    # Hash before the join so the text is only shuffled if the caller selects it.
    hash_col = temp_column_name(docs)
    join_keys = document_key() | {"text_hash": F.col(hash_col)}
    joined, match_col = join_as_struct(
        docs.withColumn(hash_col, document_key()["text_hash"]), counts, join_keys
    )
    n_items = F.coalesce(F.col(match_col)["count"], F.lit(0))
    return joined.withColumns({"contaminated": n_items > 0, "n_items": n_items}).drop(
        hash_col, match_col
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop documents that overlap a benchmark item and return the rest unchanged."""
    passages, passage_count = saved_counting(
        _extract_benchmark_passages(benchmark, seeds)
        .select(*_PASSAGE_COLUMNS)
        .distinct(),
        save=as_table,
    )
    return exclude_documents(
        docs,
        _find_verified_matches(docs, passages, passage_count, seeds)
        .select(*document_key())
        .distinct(),
    )


def _extract_benchmark_passages(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each item's seeds with the surrounding ``passage`` and the number of matching words ``needed``."""
    return (
        _explode_seeds(
            benchmark.select("item_id", sanitize_text("text").alias("text")), seeds
        )
        .where(F.col("words") >= seeds.min_words)
        .withColumn(
            "needed", F.least("words", F.lit(seeds.window - seeds.substitutions))
        )
        .selectExpr("item_id", "seed", "needed", "context as passage")
    )


def _find_verified_matches(
    docs: DataFrame, passages: DataFrame, count: int, seeds: SpacedSeeds
) -> DataFrame:
    """Return one row per document seed and matching passage. ``count`` is the row count of ``passages``."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(passages, count)
    )
    candidates = _explode_seeds(
        select_with_document_key(docs, sanitize_text("text").alias("text")),
        seeds,
        bloom_filter,
    )

    width = len(seeds.context)
    match_bits_expr = " + ".join(
        f"if(context[{i}] = passage[{i}], {1 << i}L, 0L)" for i in range(width)
    )
    window_masks = (
        ((1 << seeds.window) - 1) << start for start in range(width - seeds.window + 1)
    )
    return (
        skew_join(
            candidates, broadcast_if_small(passages, count * width), ["seed"], "inner"
        )
        # Use explode to evaluate the bitmask once. A plain column would be inlined into the filter for each window.
        .withColumn("agreement", F.explode(F.array(F.expr(match_bits_expr))))
        .withColumn(
            "equal_words",
            F.array_max(
                F.array(*(F.expr(f"bit_count(agreement & {w}L)") for w in window_masks))
            ),
        )
        .where("equal_words >= needed")
        .withColumns({"first_word": F.col("position"), "last_word": F.col("position")})
    )


def _merge_hits(hits: DataFrame, key: str) -> DataFrame:
    return hits.groupBy(*document_key(), key).agg(
        F.min("first_word").alias("first_word"),
        F.max("last_word").alias("last_word"),
        F.max("equal_words").alias("equal_words"),
    )


def _explode_seeds(
    texts: DataFrame, seeds: SpacedSeeds, bloom_filter: Broadcast | None = None
) -> DataFrame:
    """Explode ``text`` into one row per seed, with its position, surrounding words and the text's word count."""

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in text_chunk_bounds(batch["text"]):
                yield from _seed_rows(
                    batch[start:stop], seeds, bloom_filter and bloom_filter.value
                )

    passthrough_schema = "".join(
        f"{name} {dtype}, " for name, dtype in texts.drop("text").dtypes
    )
    return texts.mapInArrow(
        extract_seeds,
        passthrough_schema + "seed long, position long, context array<int>, words long",
    )


def _seed_rows(
    batch: pa.RecordBatch, seeds: SpacedSeeds, bloom_filter: np.ndarray | None
) -> Iterator[pa.RecordBatch]:
    tokens, offsets = tokenize(batch["text"])
    word_hashes = hash_tokens(tokens)
    for positions, hashes in _iter_seed_hashes(
        word_hashes, offsets, seeds.masks, bloom_filter
    ):
        row_indices = find_item_indices(offsets, positions)
        context_positions = positions[:, None] + np.array(seeds.context)
        out_of_bounds = (context_positions < offsets[row_indices, None]) | (
            context_positions >= offsets[row_indices + 1, None]
        )
        context = pa.array(
            word_hashes.take(context_positions.ravel(), mode="clip").astype(np.int32),
            mask=out_of_bounds.ravel(),
        )
        seed_cols = {
            "seed": hashes,
            "position": positions - offsets[row_indices],
            "context": as_lists(
                context, np.arange(len(positions) + 1) * len(seeds.context)
            ),
            "words": np.diff(offsets)[row_indices],
        }
        yield pa.record_batch(
            {
                name: batch[name].take(row_indices)
                for name in batch.schema.names
                if name != "text"
            }
            | seed_cols
        )


def _iter_seed_hashes(
    words: np.ndarray,
    offsets: np.ndarray,
    masks: tuple[str, ...],
    bloom_filter: np.ndarray | None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of positions and hashes for seeds that fit within one text and pass the Bloom filter."""
    for mask in masks:
        hashes = np.zeros(max(len(words) - len(mask) + 1, 0), np.int64)
        for offset in _hashed_offsets(mask):
            hashes += words[offset : offset + len(hashes)] * (
                digests([f"{mask}{offset}".encode()]) | 1
            )
        positions = (
            np.arange(len(hashes))
            if bloom_filter is None
            else _probe_bloom_filter(bloom_filter, hashes)
        )
        positions = positions[
            positions + len(mask) <= offsets[find_item_indices(offsets, positions) + 1]
        ]
        for batch_positions in np.split(
            positions, range(_SEED_BATCH_SIZE, len(positions), _SEED_BATCH_SIZE)
        ):
            yield batch_positions, hashes[batch_positions]


def _build_bloom_filter(passages: DataFrame, count: int) -> np.ndarray:
    bloom_filter = np.zeros(min(2 << count.bit_length(), _MAX_CELLS), np.int64)
    bits_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    nonzero_cells = (
        passages.groupBy(F.expr(f"shiftright(seed, 32) & {len(bloom_filter) - 1}"))
        .agg(F.expr(f"bit_or({bits_expr})"))
        .toArrow()
    )
    bloom_filter[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return bloom_filter


def _probe_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = bloom_filter.take((hashes >> 32) & (len(bloom_filter) - 1))
    indices = np.flatnonzero(cells != 0)
    for shift in _BIT_SHIFTS:
        indices = indices[
            (cells[indices] >> ((hashes[indices] >> shift) & 63)) & 1 == 1
        ]
    return indices
