"""Shuffle counts to their shards, keeping the number of packed blocks linear in the corpus size.

There are about as many input blocks as shards. Partitioning each block across every shard would
produce a quadratic number of packed blocks, each as small as a single record. Instead, a block is
partitioned across a bounded number of shard ranges. If a range spans several shards, the receiving
task aggregates its input and repartitions it into narrower ranges, as in a butterfly network.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from cupel.llm.language_model import blocks


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle of records with `width` fields, sharded by the first `key_fields`."""

    key_fields: int
    width: int
    shards: int
    task_records: int
    fan_out: int

    @property
    def strides(self) -> list[int]:
        """The number of shards per range at each hop, decreasing to one."""
        strides = [math.ceil(self.shards / self.fan_out)]
        while strides[-1] > 1:
            strides.append(math.ceil(strides[-1] / self.fan_out))
        return strides

    def send(self, block: np.ndarray, hop: int = 0) -> pa.RecordBatch:
        """Partition a block for the given hop. Routing is deterministic across task retries."""
        partition_id = TaskContext.get().partitionId()
        return blocks.partition_block(
            block, self.key_fields, self.shards, self.strides[hop], partition_id
        )

    def receive(
        self, batches: Iterable[pa.RecordBatch]
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Merge a task's input and return its sorted hashes, summed block and metadata notes."""
        notes = []

        def collect_notes(batch: pa.RecordBatch) -> pa.RecordBatch:
            notes.extend(batch["note"].drop_null().to_pylist())
            return batch

        merged = blocks.merge_shard_blocks(
            map(collect_notes, batches), self.key_fields, self.width, self.task_records
        )
        return *merged, notes

    def deliver(self, blocks_df: DataFrame) -> GroupedData:
        """Shuffle packed blocks through the remaining hops and group them by target shard."""
        for hop in range(1, len(self.strides)):
            blocks_df = self._relay(blocks_df, hop)
        return self._by_shard(blocks_df)

    def _relay(self, blocks_df: DataFrame, hop: int) -> DataFrame:
        def forward(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            _, block, notes = self.receive(batches)
            yield blocks.build_notes_batch(key[0].as_py(), notes)
            yield self.send(block, hop)

        return self._by_shard(blocks_df).applyInArrow(forward, blocks.SCHEMA)

    def _by_shard(self, blocks_df: DataFrame) -> GroupedData:
        """Group by shard with one partition per shard, including shards that have no blocks."""
        shards_df = blocks_df.sparkSession.range(
            self.shards, numPartitions=1
        ).selectExpr("int(id) AS shard")
        padded_df = blocks_df.unionByName(shards_df, allowMissingColumns=True)
        return padded_df.repartitionById(self.shards, "shard").groupBy("shard")
