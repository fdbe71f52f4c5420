"""Arrow and NumPy helpers for code that runs inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridhaul.llm.columns import null_to_empty

# Texts are processed in chunks of about this many bytes to limit the size of temporary arrays.
SLICE_BYTES = 1 << 20
# Same seed as Spark's xxhash64, so hashes computed in Python and Spark match.
_XXHASH_SEED = 42


def sanitize_text(text: Column | str) -> Column:
    """Make text safe for Arrow by converting nulls to empty strings and replacing invalid UTF-8."""
    return F.make_valid_utf8(null_to_empty(text))


def map_text_batches(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str = "text"
) -> Column:
    """Apply ``func`` to chunks of a text column in an Arrow UDF that returns ``return_type``."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:stop]) for start, stop in text_chunk_bounds(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def chunk_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` bounds of chunks that exceed ``limit`` by less than the size of their last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1).tolist(), len(sizes)])


def text_chunk_bounds(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Return bounds that split non-null texts into chunks of about ``SLICE_BYTES``."""
    return chunk_bounds(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_item_indices(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the item that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list array."""
    return lists.flatten().to_numpy(), sizes_to_offsets(
        lists.value_lengths().to_numpy()
    )


def as_strings(
    data: np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets without copying. Inverse of :func:`flatten_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from values and offsets. Inverse of :func:`flatten_values`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def digests(values: Iterable[bytes]) -> np.ndarray:
    """Return the signed XXH64 hash of each value, matching Spark's ``xxhash64``."""
    return np.fromiter(
        map(xxhash.xxh64_intdigest, values, repeat(_XXHASH_SEED)), np.uint64
    ).view(np.int64)


def tokenize(texts: pa.Array, marks: str = "") -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into lowercase words, returning a flat token array and each text's offset into it.

    A word is a run of letters and digits in any script; each Chinese or Japanese character starts
    a new word. ASCII characters in ``marks`` become standalone tokens. Everything else is dropped.
    """
    return tokenize_with_positions(texts, marks)[:2]


def tokenize_with_positions(
    texts: pa.Array, marks: str = ""
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Like :func:`tokenize`, but also return each token's byte offset in the concatenated, normalised texts."""
    cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    data, offsets = flatten_bytes(pc.utf8_lower(cleaned))
    separator, letter, ideograph, mark = range(4)
    class_table = np.array(
        [
            letter if byte > 0x7F or chr(byte).isalnum() else separator
            for byte in range(256)
        ],
        np.uint8,
    )
    class_table[0xE3:0xEA] = ideograph
    class_table[list(marks.encode())] = mark

    byte_classes = np.frombuffer(
        data.tobytes().translate(class_table.tobytes()), np.uint8
    )
    is_boundary = np.append(byte_classes >= ideograph, True)
    is_boundary[1:] |= (byte_classes == separator) | (byte_classes == mark)
    is_boundary[offsets] = True
    token_byte_indices = np.flatnonzero(byte_classes != separator)
    starts = np.flatnonzero(is_boundary.take(token_byte_indices))
    tokens = as_strings(
        data.take(token_byte_indices), np.append(starts, len(token_byte_indices))
    )
    positions = token_byte_indices.take(starts)
    return tokens.dictionary_encode(), np.searchsorted(positions, offsets), positions


def hash_tokens(tokens: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash per token, hashing each distinct token only once."""
    vocabulary = tokens.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return digests(vocabulary).take(tokens.indices.to_numpy())
