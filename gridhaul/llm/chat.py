"""Format conversations as training texts with a loss mask, and parse them back into turns.

::

    <s>[SYS]Be brief.[/SYS][INST]Hello[/INST][REPLY]Hi</s>[ROLE]tool[SAYS]42[/ROLE]

A control token inside a text or role is escaped by inserting a backslash after its first character, even if
it already has backslashes there. Only the template emits unescaped control tokens, and escaping is lossless.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridhaul.llm.batches import (
    SLICE_BYTES,
    as_lists,
    as_strings,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    chunk_bounds,
    sanitize_text,
)
from gridhaul.llm.columns import join_as_struct, with_struct_fields
from gridhaul.operators.joins import broadcast_if_small
from gridhaul.operators.timeline import with_row_number
from gridhaul.runtime import as_table, saved_counting

# Chat template: the beginning-of-sequence token, and the header and footer for each role.
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
# Other roles are written by name, with markers before the name, between name and text, and after the text.
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
CONTROL_TOKENS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)

_CONTROL_SUFFIX_PATTERN = "|".join(re.escape(token[1:]) for token in CONTROL_TOKENS)
_ESCAPE_PATTERN = rf"([\[<])(\\*+(?:{_CONTROL_SUFFIX_PATTERN}))"
_UNESCAPE_PATTERN = re.compile(rf"([\[<])\\(\\*+(?:{_CONTROL_SUFFIX_PATTERN}))")
_CONTROL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, CONTROL_TOKENS))})")
_ROLE_BY_HEADER = {header: role for role, (header, _) in ROLE_MARKERS.items()}
# Estimated template overhead per turn, in addition to the bytes of its role and text.
_TURN_OVERHEAD_BYTES = sum(map(len, CUSTOM_ROLE_MARKERS))


def format_conversations(turns_df: DataFrame, max_bytes: int = 8 << 20) -> DataFrame:
    """Apply the chat template to rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each row is one turn, and duplicates are kept. Turns are ordered by ``turn`` (nulls last), then role and text.
    A null role or text is treated as an empty string, and rows with a null ``conv_id`` form one conversation.

    Args:
        turns_df: One row per turn, in any order.
        max_bytes: Larger conversations are split at turn boundaries into parts of about this size, which
            are formatted by separate tasks. Concatenating the parts gives the full conversation.

    Returns:
        ``conv_id``, ``part`` (increasing from 0), ``is_split``, ``text``, and ``loss_spans``: the ``start`` and
        exclusive ``end`` of each assistant text within ``text``, in code points.
    """
    message_cols = ("role", "text")
    turns_df = turns_df.select(
        "conv_id",
        F.col("turn").alias("number"),
        *(sanitize_text(name).alias(name) for name in message_cols),
    )
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.isnull("number"), "number", *message_cols))
    )
    escaped_turns = F.transform(
        sorted_turns,
        lambda turn: F.struct(
            *(escape(turn[name]).alias(name) for name in message_cols)
        ),
    )
    parts_df = (
        _split_conversations(turns_df, max_bytes)
        .groupBy("conv_id", "part", "is_split")
        .agg(escaped_turns.alias("turns"))
    )
    assemble_udf = F.arrow_udf(
        _assemble_conversations,
        "text string, loss_spans array<struct<start: long, end: long>>",
    )
    return with_struct_fields(
        parts_df, assemble_udf("turns", "part"), "text", "loss_spans"
    ).drop("turns")


def escape(text: Column) -> Column:
    """Escape control tokens in a string column."""
    return F.regexp_replace(text, _ESCAPE_PATTERN, r"$1\\$2")


def unescape(text: str) -> str:
    """Reverse the escaping applied by :func:`escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1\2", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted conversation or conversation part."""
    segments = _CONTROL_TOKEN_PATTERN.split(formatted)
    for text_before, token, text_after in zip(
        segments[::2], segments[1::2], segments[2::2]
    ):
        if token in _ROLE_BY_HEADER:
            yield _ROLE_BY_HEADER[token], unescape(text_after)
        elif token == CUSTOM_ROLE_MARKERS[1]:
            yield unescape(text_before), unescape(text_after)


def _split_conversations(turns_df: DataFrame, max_bytes: int) -> DataFrame:
    turn_size_sql = (
        f"bigint(octet_length(role)) + octet_length(text) + {_TURN_OVERHEAD_BYTES}"
    )
    oversized_df = (
        turns_df.groupBy("conv_id")
        .agg(F.expr(f"sum({turn_size_sql}) as bytes"))
        .where(F.col("bytes") > max_bytes)
    )
    oversized_df, oversized_count = saved_counting(oversized_df, save=as_table)
    unsplit_cols = {"part": F.lit(0).cast("long"), "is_split": F.lit(False)}
    if not oversized_count:
        return turns_df.withColumns(unsplit_cols)
    unsplit_df, split_df = (
        join_as_struct(
            turns_df,
            broadcast_if_small(oversized_df, oversized_count),
            {"conv_id": F.col("conv_id")},
            how,
        )[0]
        for how in ("left_anti", "left_semi")
    )
    split_df = with_row_number(
        split_df,
        ["conv_id"],
        [F.asc_nulls_last("number"), "role", "text"],
        "so_far",
        step=turn_size_sql,
    )
    split_df = split_df.withColumns(
        {
            "part": F.expr(f"(so_far - ({turn_size_sql})) div {max_bytes}"),
            "is_split": F.lit(True),
        }
    )
    return unsplit_df.withColumns(unsplit_cols).unionByName(split_df.drop("so_far"))


def _assemble_conversations(conversations: pa.Array, parts: pa.Array) -> pa.Array:
    """Build the text column by copying all turn segments into a single buffer, and compute the loss spans."""
    turn_offsets = sizes_to_offsets(conversations.value_lengths().to_numpy())
    roles, texts = (
        field.cast(pa.string()) for field in conversations.flatten().flatten()
    )
    needs_bos = np.zeros(len(roles), bool)
    needs_bos[turn_offsets[:-1]] = parts.to_numpy() == 0
    headers, footers = _get_role_markers(roles)
    segments = [pc.if_else(needs_bos, BOS_TOKEN, ""), headers, texts, footers]

    def compute_segment_offsets(length_fn) -> np.ndarray:
        return sizes_to_offsets(
            np.column_stack(
                [length_fn(segment).to_numpy() for segment in segments]
            ).ravel()
        )

    byte_offsets = compute_segment_offsets(pc.binary_length)
    buffer = pa.allocate_buffer(byte_offsets[-1])
    for index, segment in enumerate(segments):
        _scatter(
            segment,
            np.frombuffer(buffer, np.uint8),
            byte_offsets[index : -1 : len(segments)],
        )
    formatted = as_strings(buffer, byte_offsets[turn_offsets * len(segments)]).cast(
        pa.string()
    )

    char_offsets = compute_segment_offsets(pc.utf8_length)[:-1].reshape(
        -1, len(segments)
    )
    char_offsets -= np.repeat(
        char_offsets[turn_offsets[:-1], :1], np.diff(turn_offsets), axis=0
    )
    is_assistant = pc.equal(roles, "assistant").to_numpy(zero_copy_only=False)
    spans = pa.StructArray.from_arrays(
        [char_offsets[is_assistant, 2], char_offsets[is_assistant, 3]], ["start", "end"]
    )
    loss_spans = as_lists(spans, sizes_to_offsets(is_assistant)[turn_offsets])
    return pa.StructArray.from_arrays([formatted, loss_spans], ["text", "loss_spans"])


def _get_role_markers(roles: pa.Array) -> tuple[pa.Array, pa.Array]:
    role_indices = pc.index_in(roles, pa.array(list(ROLE_MARKERS)))
    headers, footers = (
        pa.array(markers).take(role_indices) for markers in zip(*ROLE_MARKERS.values())
    )
    prefix, separator, suffix = CUSTOM_ROLE_MARKERS
    return pc.coalesce(
        headers, pc.binary_join_element_wise(prefix, roles, separator, "")
    ), footers.fill_null(suffix)


def _scatter(
    segments: pa.Array, target: np.ndarray, target_offsets: np.ndarray
) -> None:
    data, source_offsets = flatten_bytes(segments)
    sizes = np.diff(source_offsets)
    for start, stop in chunk_bounds(sizes, SLICE_BYTES):
        target[concat_ranges(target_offsets[start:stop], sizes[start:stop])] = data[
            source_offsets[start] : source_offsets[stop]
        ]
