"""Vectorised hashing, aggregation and serialisation of counts for a shuffle.

A block is a matrix of unsigned 64-bit integers with one row per field and one column per record;
its first rows are the key. A corpus has about as many n-grams as words, so one Spark row per n-gram
would take several times the size of the text. A packed block takes about four bytes per record.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard

# Each row holds a target shard and either a packed block or a few integers of metadata (`note`).
SCHEMA = "shard int, block binary, note array<long>"
_ARROW_SCHEMA = pa.schema(
    {"shard": pa.int32(), "block": pa.binary(), "note": pa.list_(pa.int64())}
)

# SplitMix64 constants.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def hash_records(fields: Sequence[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash of each record."""
    hashes = np.ones(len(fields[0]), np.uint64)
    for field in fields:
        hashes *= _GOLDEN
        hashes += field
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    return (hashes - hashes // num_shards * num_shards).astype(
        np.min_scalar_type(num_shards)
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort keys that differ in their high bits, at the speed of NumPy's vectorised `sort`.

    Indices are packed into the low bits. A cheap second sort of the nearly sorted result orders
    the keys that differ only in those bits.
    """
    index_mask = (1 << len(keys).bit_length()) - 1
    packed_keys = (
        (keys | index_mask) - index_mask + np.arange(len(keys), dtype=np.uint64)
    )
    packed_keys.sort()
    order = (packed_keys & index_mask).view(np.int64)
    return order[np.argsort(keys[order], kind="stable")]


def sum_by_key(block: np.ndarray, num_key_fields: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum records by key. Return the key hashes in ascending order and the aggregated block."""
    hashes = hash_records(block[:num_key_fields])
    order = fast_argsort(hashes)
    starts = find_run_starts(hashes[order])
    first_indices = order[starts]
    aggregated = np.empty((len(block), len(starts)), np.uint64)
    for i, field in enumerate(block):
        is_key = i < num_key_fields
        aggregated[i] = (
            field[first_indices] if is_key else np.add.reduceat(field[order], starts)
        )
    return hashes[first_indices], aggregated


def partition_block(
    block: np.ndarray,
    num_key_fields: int,
    num_shards: int,
    stride: int = 1,
    shard_offset: int = 0,
) -> pa.RecordBatch:
    """Sum a block by key and partition it into one packed block per range of `stride` shards.

    `shard_offset` selects the target shard within each range. Each packed block is sorted by its
    first field, which is delta-encoded, and is compressed one byte plane at a time, since the high
    bytes of small integers are mostly zero.
    """
    hashes, block = sum_by_key(block, num_key_fields)
    shard_ids = assign_shards(hashes, num_shards) // stride * stride
    leading_zeros = 64 - int(block[0].max(initial=1)).bit_length()
    order = fast_argsort(block[0] << leading_zeros)
    order = order[np.argsort(shard_ids[order], kind="stable")]
    shard_ids = shard_ids[order]
    block = block.take(order, axis=1)
    starts = find_run_starts(shard_ids)
    base_values = block[0, starts]
    block[0, 1:] = np.diff(block[0])
    block[0, starts] = base_values

    plane_mask = np.bitwise_or.reduce(block, axis=1).view(np.uint8) > 0
    field_indices, byte_offsets = np.divmod(np.flatnonzero(plane_mask), 8)
    planes = block.view(np.uint8).reshape(*block.shape, 8)[
        field_indices, :, byte_offsets
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in pairwise([*starts.tolist(), len(shard_ids)]):
        stream = compressor.compressobj(len(planes) * (end - start))
        parts = [np.packbits(plane_mask).tobytes()]
        for plane in planes:
            parts.append(stream.compress(plane[start:end].tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*parts, stream.flush()]))
    range_starts = shard_ids[starts].astype(np.int32)
    target_shards = range_starts + shard_offset % np.minimum(
        stride, num_shards - range_starts
    )
    return pa.record_batch(
        [target_shards, payloads, [None] * len(payloads)], _ARROW_SCHEMA
    )


def build_notes_batch(shard_id: int, notes: Sequence[Sequence[int]]) -> pa.RecordBatch:
    rows = [{"shard": shard_id, "note": note} for note in notes]
    return pa.RecordBatch.from_pylist(rows, _ARROW_SCHEMA)


def _unpack(payload: bytes, width: int) -> np.ndarray:
    plane_mask = np.unpackbits(np.frombuffer(payload, np.uint8, width))
    field_indices, byte_offsets = np.divmod(np.flatnonzero(plane_mask), 8)
    planes = np.frombuffer(zstandard.decompress(payload[width:]), np.uint8).reshape(
        len(field_indices), -1
    )
    block = np.zeros((width, planes.shape[1]), np.uint64)
    block.view(np.uint8).reshape(*block.shape, 8)[
        field_indices, :, byte_offsets
    ] = planes
    np.cumsum(block[0], out=block[0])
    return block


def _iter_packed_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[bytes]:
    return (
        payload.as_py()
        for batch in batches
        for payload in batch["block"]
        if payload.is_valid
    )


def merge_shard_blocks(
    batches: Iterable[pa.RecordBatch],
    num_key_fields: int,
    width: int,
    buffer_records: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally aggregate one shard's packed blocks, with the same result as `sum_by_key`.

    Memory use scales with the shard's distinct keys, not the number of blocks that repeat them.
    """
    buffer = [np.empty((width, 0), np.uint64)]
    num_pending = 0
    for payload in _iter_packed_blocks(batches):
        buffer.append(_unpack(payload, width))
        num_pending += buffer[-1].shape[1]
        if num_pending > buffer_records:
            buffer = [np.hstack(buffer)]
            buffer = [sum_by_key(buffer.pop(), num_key_fields)[1]]
            num_pending = 0
    buffer = [np.hstack(buffer)]
    return sum_by_key(buffer.pop(), num_key_fields)
