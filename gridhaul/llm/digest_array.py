"""A read-only string-to-string map shared by all Python workers on an executor through the page cache.

Spark sorts the entries by the 64-bit xxhash of their keys. Each executor fetches them once, writes
them to local disk as flat arrays and memory-maps the files. Replacement executors do the same.
"""

import contextlib
import uuid
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridhaul.llm.batches import as_strings, digests, flatten_bytes
from gridhaul.runtime import as_table

_TEXT_COLUMNS = ("key", "value")
_END_OFFSET_NAMES = {name: f"{name}-ends" for name in _TEXT_COLUMNS}


@dataclass(frozen=True)
class DigestArray:
    """Lookup table of sorted ``digests``, with the full ``keys`` and ``values`` in the same order."""

    digests: np.ndarray
    keys: pa.Array
    values: pa.Array

    def get(self, keys: list[str]) -> list[str | None]:
        """Return each key's value, or ``None`` if missing. Full keys are compared to resolve hash collisions."""
        lookup_keys = pa.array(keys, self.keys.type)
        hashes = digests(map(str.encode, keys))
        positions = np.searchsorted(self.digests, hashes)
        found = np.zeros(len(keys), bool)
        pending = np.flatnonzero(positions < len(self.digests))
        while len(
            pending := pending[self.digests[positions[pending]] == hashes[pending]]
        ):
            found[pending] = pc.equal(
                self.keys.take(positions[pending]), lookup_keys.take(pending)
            ).to_numpy(zero_copy_only=False)
            pending = pending[
                ~found[pending] & (positions[pending] + 1 < len(self.digests))
            ]
            positions[pending] += 1
        return self.values.take(pa.array(positions, mask=~found)).to_pylist()


def distribute_entries(entries: DataFrame) -> list[str]:
    """Distribute the ``key`` and ``value`` columns to every executor. The caller must check their size first.

    Returns the file names to pass to :func:`open_digest_array`.
    """
    sorted_entries = as_table(
        entries.select(F.xxhash64("key").alias("digest"), "key", "value").orderBy(
            "digest"
        )
    )
    paths = sorted(sorted_entries.inputFiles())
    for path in paths:
        entries.sparkSession.sparkContext.addFile(path)
    return [path.rpartition("/")[2] for path in paths]


def open_digest_array(file_names: list[str]) -> DigestArray:
    """Memory-map the array in a task. The first task on an executor writes it next to the files Spark fetched."""
    files = [Path(SparkFiles.get(name)) for name in file_names]
    array_paths = {
        name: files[0].with_suffix(f".{name}")
        for name in (*_TEXT_COLUMNS, *_END_OFFSET_NAMES.values(), "digest")
    }
    if not array_paths["digest"].exists():
        temp_paths = {
            name: path.with_suffix(f".{uuid.uuid4().hex}")
            for name, path in array_paths.items()
        }
        _write_arrays(files, temp_paths)
        # Races are safe: concurrent tasks write identical bytes, and each renames the digest file last.
        for name, temp_path in temp_paths.items():
            temp_path.replace(array_paths[name])
    buffers = {
        name: pa.memory_map(str(path)).read_buffer()
        for name, path in array_paths.items()
    }
    keys, values = (
        as_strings(
            buffers[name], np.frombuffer(buffers[_END_OFFSET_NAMES[name]], np.int64)
        )
        for name in _TEXT_COLUMNS
    )
    return DigestArray(np.frombuffer(buffers["digest"], np.int64), keys, values)


def _write_arrays(files: list[Path], array_paths: dict[str, Path]) -> None:
    with contextlib.ExitStack() as stack:
        writers = {
            name: stack.enter_context(path.open("wb"))
            for name, path in array_paths.items()
        }
        for name in _TEXT_COLUMNS:
            writers[_END_OFFSET_NAMES[name]].write(np.zeros(1, np.int64))
        for batch in (
            batch for file in files for batch in pq.ParquetFile(file).iter_batches()
        ):
            writers["digest"].write(batch["digest"].to_numpy())
            for name in _TEXT_COLUMNS:
                data, offsets = flatten_bytes(batch[name])
                writers[_END_OFFSET_NAMES[name]].write(
                    offsets[1:] + writers[name].tell()
                )
                writers[name].write(data)
