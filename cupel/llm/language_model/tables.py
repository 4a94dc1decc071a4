"""Sharded tables of sorted hash arrays, written by Spark tasks and read through memory maps.

A shard is an Arrow file of four arrays. The leading bits of a hash select a bucket in `directory`,
which stores the bucket's start offset in `keys`. `keys` holds the next 32 bits of each hash, in
ascending hash order. Since few rows of counts are distinct, they are dictionary-encoded: `codes`
holds each key's index into `values`. This takes six or seven bytes per entry, with a false positive
rate of about 1 in 300 million for missing keys.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from cupel.llm.language_model.blocks import hash_records, find_run_starts, assign_shards

# Upper bound on the average number of keys per bucket.
KEYS_PER_BUCKET = 16


def _bucket_and_key(
    hashes: np.ndarray, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    prefixes = hashes >> (32 - bucket_bits)
    return (prefixes >> 32).view(np.int64), prefixes.astype(np.uint32)


class Shard:
    """A single shard file. When memory-mapped, the OS pages it in and shares it among workers."""

    def __init__(self, file: pa.NativeFile, width: int):
        with file:
            batch = pa.ipc.open_file(file).get_batch(0)
        self._directory, self._keys, self._codes, values = (
            column.values.to_numpy() for column in batch.columns
        )
        # The first row is an all-zero sentinel for missing keys.
        self._values = values.reshape(-1, width)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row for each hash with a vectorised binary search within its bucket."""
        if not len(self._keys):
            return self._values.repeat(len(hashes), axis=0)
        buckets, keys = _bucket_and_key(
            hashes, (len(self._directory) - 1).bit_length() - 1
        )
        low = self._directory.take(buckets).astype(np.int64)
        high = self._directory.take(buckets + 1).astype(np.int64) - 1
        for power in reversed(range(int((high - low).max()).bit_length())):
            probe = np.minimum(low + (1 << power), high)
            low += (probe - low).clip(0) * (self._keys.take(probe) <= keys)
        found = (low <= high) & (self._keys.take(low, mode="clip") == keys)
        return self._values.take(self._codes.take(low, mode="clip") * found, axis=0)


@dataclass(frozen=True)
class ShardedTable:
    """A table of `width` counts per key hash, stored in `shards` files under the URI `folder`."""

    folder: str
    name: str
    shards: int
    width: int

    def _file(self, shard_id: int) -> tuple[FileSystem, str]:
        fs, folder = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.folder))
        return fs, f"{folder}/{self.name}-{shard_id}.arrow"

    def write(self, shard_id: int, hashes: np.ndarray, fields: np.ndarray) -> None:
        """Write a shard from its hashes, in ascending order, and one array per field.

        The file is written to a temporary path and renamed when complete. Its content depends only
        on the counts, so the write is safe under task failures, retries and speculative execution.
        """
        bucket_bits = (len(hashes) // KEYS_PER_BUCKET).bit_length()
        buckets, keys = _bucket_and_key(hashes, bucket_bits)
        encoded_rows = pa.array(hash_records(fields)).dictionary_encode()
        codes = encoded_rows.indices.to_numpy() + 1
        values = np.zeros((len(encoded_rows.dictionary) + 1, self.width), np.uint64)
        index_by_code = np.empty(len(values), np.int64)
        index_by_code[codes] = np.arange(len(codes))
        values[1:] = fields[:, index_by_code[1:]].T
        arrays = {
            "directory": np.searchsorted(
                buckets, np.arange(2**bucket_bits + 1)
            ).astype(np.uint32),
            "keys": keys,
            "codes": codes.astype(np.min_scalar_type(len(values) - 1)),
            "values": values.ravel(),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(arr)], arr)
                for name, arr in arrays.items()
            }
        )

        fs, path = self._file(shard_id)
        fs.create_dir(path.rpartition("/")[0])
        temp_path = f"{path}.{uuid4().hex}"
        with fs.open_output_stream(temp_path) as sink:
            with pa.ipc.new_file(sink, batch.schema) as writer:
                writer.write_batch(batch)
        fs.move(temp_path, path)

    def is_mounted(self) -> bool:
        """Return whether workers can memory-map the files in place, as on a network file system."""
        return self.folder.startswith("file:")

    def distribute(self, spark: SparkSession) -> None:
        """Have Spark copy the folder once to each executor's local disk, unless it is mounted."""
        if not self.is_mounted():
            spark.sparkContext.addFile(self.folder, recursive=True)

    def open(self) -> "TableReader":
        return TableReader(self)

    def fetch_shard(self, shard_id: int) -> Shard:
        """Open a shard from storage: memory-map it if mounted, otherwise read it into memory."""
        fs, path = self._file(shard_id)
        file = pa.memory_map(path) if self.is_mounted() else fs.open_input_file(path)
        return Shard(file, self.width)

    def map_shard(self, shard_id: int) -> Shard:
        """Memory-map a shard. The table must be mounted or already distributed."""
        if self.is_mounted():
            return self.fetch_shard(shard_id)
        local_dir = SparkFiles.get(self.folder.rpartition("/")[2])
        return Shard(
            pa.memory_map(f"{local_dir}/{self.name}-{shard_id}.arrow"), self.width
        )


class TableReader:
    """A per-task table reader that lazily memory-maps shards on first access."""

    def __init__(self, table: ShardedTable):
        self._table = table
        self._shard = cache(table.map_shard)

    def find(self, key_fields: Sequence[np.ndarray]) -> np.ndarray:
        """Look up the keys and return one array per field, with zeros for missing keys."""
        hashes = hash_records(key_fields)
        shard_ids = assign_shards(hashes, self._table.shards)
        order = np.argsort(shard_ids, kind="stable")
        shard_ids = shard_ids[order]
        hashes = hashes[order]
        rows = np.empty((len(hashes), self._table.width), np.uint64)
        for start, end in pairwise(
            [*find_run_starts(shard_ids).tolist(), len(shard_ids)]
        ):
            rows[start:end] = self._shard(int(shard_ids[start])).find(hashes[start:end])
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return rows.take(inverse_order, axis=0).T
