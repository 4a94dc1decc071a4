"""Order-independent digests of groups of rows, for comparing reruns and copies of a table."""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.functions.columns import or_else, quoted
from cupel.operators.ordered import (
    RANGE_COLUMN,
    assign_ranges,
    scan_in_order,
    sum_before,
)
from cupel.quality import resumable_hash
from cupel.scratch import checkpoint, stage

# Pickle the helper module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(resumable_hash)

LINES_PER_TASK = 20_000_000
LINES_PER_UPDATE = 4096


def _serialize_row(columns: Sequence[str]) -> Column:
    values = [or_else(F.col(quoted(name)).cast("string"), "None") for name in columns]
    return F.concat_ws("|", *values)


def _serialize_row_length_prefixed(columns: Sequence[str]) -> Column:
    """Serialize a row unambiguously by length-prefixing each value and encoding null as a dash."""
    values = [F.col(quoted(name)).cast("string") for name in columns]
    return F.concat(
        *(or_else(F.concat(F.octet_length(v), F.lit(":"), v), "-") for v in values)
    )


def compute_checksums(
    df: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Sum the row hashes of each group. The sum is order-independent, so it scales to any size."""
    digest = F.sha2(_serialize_row_length_prefixed(columns), 256)
    row_hash = F.conv(digest.substr(1, 15), 16, 10).cast("decimal(20,0)")
    total = F.pmod(F.sum(row_hash), F.lit(16**15)).cast("bigint")
    return df.groupBy(group_col).agg(
        F.count("*").alias("row_count"), F.lpad(F.hex(total), 15, "0").alias("checksum")
    )


def fingerprints(
    df: DataFrame,
    group_col: str,
    columns: Sequence[str],
    lines_per_task: int = LINES_PER_TASK,
) -> DataFrame:
    """Return the first 8 hex digits of the SHA-256 of a header and each group's sorted lines.

    SHA-256 must consume its input sequentially. Rows are serialized to lines, sorted across the
    cluster and hashed in rounds. Each round processes groups in parallel, hashes at most
    `lines_per_task` distinct lines per group, and resumes from the previous round's hash state.
    If any digest is acceptable, `compute_checksums` is much faster.
    """
    line = F.concat(F.lit("\n"), _serialize_row(columns)).alias("text")
    lines_df = df.groupBy(group_col, line).agg(F.count("*").alias("copies"))
    ranged_df = assign_ranges(lines_df, [group_col, "text"])
    indexed_df = scan_in_order(
        ranged_df, [group_col], ["text"], RANGE_COLUMN, before=sum_before(F.lit(1))
    )
    round_col = F.floor(F.col("before") / lines_per_task).alias("turn")
    staged_df = stage(
        indexed_df.select(*lines_df.columns, round_col), partition_by=["turn"]
    )

    header = ",".join(columns).encode()
    state_df = None
    for round_index in range((staged_df.agg(F.max("turn")).first()[0] or 0) + 1):
        round_df = staged_df.where(F.col("turn") == round_index).drop("turn")
        round_df = round_df.withColumn("state", F.lit(None).cast("binary"))
        if state_df is not None:
            round_df = round_df.union(checkpoint(state_df))
        state_df = _update_hash_states(round_df, group_col, header)
    return state_df.select(
        group_col,
        F.col("copies").alias("row_count"),
        F.upper(F.col("text").substr(1, 8)).alias("fingerprint"),
    )


def _update_hash_states(df: DataFrame, group_col: str, header: bytes) -> DataFrame:
    """Reduce each group to one row: its current digest as `text`, line count and hash `state`.

    Pass that row back in with more lines to resume hashing from it.
    """
    schema = df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def split_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            run_ends = pc.run_end_encode(batch[group_col]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    def iter_line_buffers(batch: pa.RecordBatch) -> Iterator[bytes]:
        """Yield the batch's lines as contiguous buffers, repeating each line `copies` times."""
        run_ends = np.cumsum(batch["copies"].to_numpy())
        for start in range(0, run_ends.max(initial=0), LINES_PER_UPDATE):
            positions = np.arange(start, min(start + LINES_PER_UPDATE, run_ends[-1]))
            lines = batch["text"].take(
                np.searchsorted(run_ends, positions, side="right")
            )
            yield lines.buffers()[2][
                : pc.sum(pc.binary_length(lines)).as_py()
            ].to_pybytes()

    def hash_group(key: object, batches: Iterator[pa.RecordBatch]) -> dict:
        hasher, total = resumable_hash.Sha256(), 0
        hasher.update(header)
        for batch in batches:
            total += pc.sum(batch["copies"]).as_py()
            if state := batch["state"][0].as_py():
                hasher = resumable_hash.Sha256(state)
                batch = batch[1:]
            for buffer in iter_line_buffers(batch):
                hasher.update(buffer)
        return dict(
            zip(
                schema.names,
                (key, hasher.hexdigest(), total, hasher.state),
                strict=True,
            )
        )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            split_by_group(batches), lambda batch: batch[group_col][0].as_py()
        )
        yield from pa.Table.from_pylist(
            [hash_group(*group) for group in groups], arrow_schema
        ).to_batches()

    sorted_df = df.repartition(group_col).sortWithinPartitions(
        group_col, F.isnull("state"), "text"
    )
    return sorted_df.mapInArrow(hash_partition, schema)
