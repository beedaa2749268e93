"""Shuffle integer tables as compressed blocks.

One Spark row per word would take several times the size of the corpus itself. Instead, each batch
emits one row per shard, containing all its records for that shard. A table is a 2-D array of
64-bit integers with one array row per field.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from leadoff.llm.arrays import group_indices_by_value, slice_by_size

BLOCK_SCHEMA = "shard long, block binary"
_RELAY_BYTES = 8 * 2**20


@dataclass(frozen=True)
class Exchange:
    """Shuffles records to their shards.

    With more than `fan_out` shards, blocks would be too small to be efficient. The shuffle then
    runs in stages: records first go to a range of shards, where they are combined and repartitioned.
    """

    shards: int
    fan_out: int = 512

    def send(self, table: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """Hash-partition the records into BLOCK_SCHEMA rows."""
        return _partition_into_blocks(
            table, assign_shards(hashes, self.shards), self._first_span()
        )

    def by_shard(self, blocks_df: DataFrame) -> GroupedData:
        """Group the rows produced by `send` by shard. Read each group with `decode_blocks`."""
        span = self._first_span()
        while span > 1:
            shuffled_df = blocks_df.repartition("shard", F.spark_partition_id() % span)
            repartition_fn = partial(
                _repartition_blocks, span=span, next_span=span // self.fan_out
            )
            blocks_df = shuffled_df.sortWithinPartitions("shard").mapInArrow(
                repartition_fn, BLOCK_SCHEMA
            )
            span //= self.fan_out
        return blocks_df.groupBy("shard")

    def _first_span(self) -> int:
        span = 1
        while span * self.fan_out < self.shards:
            span *= self.fan_out
        return span


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each hash, using the narrowest dtype because it sorts fastest."""
    return (hashes % np.uint64(n_shards)).astype(np.min_scalar_type(n_shards))


def decode_blocks(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Decode one or more BLOCK_SCHEMA rows into a single table."""
    decompressor = zstandard.ZstdDecompressor()
    return np.hstack(
        [_decompress_block(block.as_py(), decompressor) for block in rows["block"]]
    )


def decode_blocks_in_chunks(
    rows: pa.RecordBatch, max_bytes: int
) -> Iterator[np.ndarray]:
    """Decode BLOCK_SCHEMA rows into tables, each from at most about `max_bytes` compressed bytes."""
    for chunk in slice_by_size(pc.binary_length(rows["block"]).to_numpy(), max_bytes):
        yield decode_blocks(rows[chunk])


def _partition_into_blocks(
    table: np.ndarray, shard_ids: np.ndarray, span: int
) -> pa.RecordBatch:
    """Build one block per range of `span` shards.

    If `span` > 1, an extra last field stores each record's shard offset within its range.
    """
    if span > 1:
        table, shard_ids = np.vstack([table, shard_ids % span]), shard_ids // span
    compressor = zstandard.ZstdCompressor(level=1)
    groups = group_indices_by_value(shard_ids)
    blocks = [
        _compress_block(table.take(indices, axis=1), compressor)
        for _, indices in groups
    ]
    shard_column = pa.array([shard_id for shard_id, _ in groups], pa.int64())
    return pa.record_batch(
        {"shard": shard_column, "block": pa.array(blocks, pa.binary())}
    )


def _repartition_blocks(
    batches: Iterator[pa.RecordBatch], span: int, next_span: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for range_id, indices in group_indices_by_value(batch["shard"].to_numpy()):
            for table in decode_blocks_in_chunks(batch.take(indices), _RELAY_BYTES):
                yield _partition_into_blocks(
                    table[:-1], range_id * span + table[-1], next_span
                )


def _compress_block(table: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Compress each byte plane of each field separately, omitting leading zero bytes.

    Fields in ascending order are delta-encoded.
    """
    fields = table.view("<u8")
    is_ascending = (fields[:, 1:] >= fields[:, :-1]).all(axis=1) & (
        fields[:, 0] < fields[:, -1]
    )
    fields[is_ascending, 1:] = np.diff(fields[is_ascending])
    widths = [
        max(1, (int(max_value).bit_length() + 7) // 8)
        for max_value in fields.max(axis=1)
    ]
    stream = compressor.compressobj(sum(widths) * table.shape[1])
    parts = [bytes([len(widths), *widths]), is_ascending.tobytes()]
    for field, width in zip(fields.view(np.uint8), widths):
        for byte_index in range(width):
            parts.append(stream.compress(field[byte_index::8].tobytes()))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([*parts, stream.flush()])


def _decompress_block(
    block: bytes, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    n_fields = block[0]
    payload = memoryview(block)[1:]
    widths = payload[:n_fields]
    is_ascending = np.frombuffer(payload, bool, n_fields, n_fields)
    planes = np.frombuffer(decompressor.decompress(payload[2 * n_fields :]), np.uint8)
    table = np.zeros((n_fields, len(planes) // sum(widths)), "<i8")
    plane_iter = iter(planes.reshape(sum(widths), -1))
    for field, width in zip(table.view(np.uint8), widths):
        for byte_index in range(width):
            field[byte_index::8] = next(plane_iter)
    table[is_ascending] = table[is_ascending].cumsum(axis=1)
    return table
