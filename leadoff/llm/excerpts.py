"""Distributed hash lookups in stored tables that are too large for a worker to memory-map.

Each group of rows sends requests for the distinct hashes it needs to the shards that own them. One
task reads each shard and responds to all groups in batches. Each group then holds a subset of the
tables, whose size depends on the group's own rows rather than on the size of the tables.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from leadoff.llm.arrays import group_indices_by_value
from leadoff.llm.blocks import (
    BLOCK_SCHEMA,
    Exchange,
    decode_blocks,
    decode_blocks_in_chunks,
)
from leadoff.llm.hash_arrays import ShardedHashTable

_REQUEST_BYTES = 2 * 2**20


class TableSubset:
    """An in-memory subset of a table, usable in its place for the hashes it contains."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        self._hashes = pd.Index(hashes)
        self._counts = counts

    def look_up(self, hashes: np.ndarray) -> np.ndarray:
        indices = self._hashes.get_indexer(hashes)
        if (indices < 0).any():
            raise KeyError("the excerpt holds only the hashes that were asked for")
        return self._counts.take(indices, axis=1)


class ShardedLookup:
    """Routes lookups from groups with ids below `groups` to `tables` with equal shard counts."""

    def __init__(self, tables: Sequence[ShardedHashTable], groups: int):
        self._tables = tables
        self._to_shards = Exchange(tables[0].shards)
        self._to_groups = Exchange(groups)

    def ask(self, group_id: int, hashes_by_table: Sequence[np.ndarray]) -> pa.Table:
        """Encode a group's requests for `hashes_by_table[t]` in table `t` as BLOCK_SCHEMA rows."""
        requests = np.hstack(
            [
                np.broadcast_arrays(
                    group_id, table_id, pd.unique(hashes).view(np.int64)
                )
                for table_id, hashes in enumerate(hashes_by_table)
            ]
        )
        return pa.table(self._to_shards.send(requests, requests[-1].view(np.uint64)))

    def answer(self, requests: DataFrame) -> GroupedData:
        """Return the responses grouped by requesting group id, to be decoded with `excerpts`."""

        def look_up_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for records in decode_blocks_in_chunks(batch, _REQUEST_BYTES):
                    yield self._answers(*records)

        responses = self._to_shards.by_shard(requests).applyInArrow(
            look_up_batches, BLOCK_SCHEMA
        )
        return self._to_groups.by_shard(responses)

    def excerpts(self, responses: pa.Table) -> list[TableSubset]:
        """Decode one group's responses into a subset of each table."""
        records, subsets = decode_blocks(responses), []
        for table_id, table in enumerate(self._tables):
            entries = records[1 : table.width + 2].compress(
                records[0] == table_id, axis=1
            )
            subsets.append(TableSubset(entries[0].view(np.uint64), entries[1:]))
        return subsets

    def _answers(
        self, groups: np.ndarray, table_ids: np.ndarray, hashes: np.ndarray
    ) -> pa.RecordBatch:
        counts = np.zeros(
            (max(table.width for table in self._tables), len(hashes)), np.int64
        )
        for table_id, indices in group_indices_by_value(table_ids):
            table = self._tables[table_id]
            counts[: table.width, indices] = table.look_up(
                hashes[indices].view(np.uint64)
            )
        return self._to_groups.send(
            np.vstack([table_ids, hashes, counts]), groups.view(np.uint64)
        )
