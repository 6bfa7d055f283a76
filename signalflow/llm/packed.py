"""Pack large numbers of small records into compressed blocks to reduce shuffle size.

A Spark row is several times larger than an n-gram or a signature. To avoid that overhead, each
task packs its records for a shard into a single row, and Spark groups those rows by shard. Records
are stored in a uint64 matrix of shape (fields, records). Most values are small, so a block is
encoded as a bitmask of its non-zero bytes plus the bytes themselves. When the shard count is so
high that a block has only a few records, they are stored uncompressed; in the worst case this
costs the same as shuffling ordinary rows.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from signalflow.llm.arrays import splitmix64, run_starts

BLOCK_SCHEMA = "shard int, tag int, records int, mask binary, data binary"
_ARROW_BLOCK_SCHEMA = pa.schema(
    dict(
        shard=pa.int32(),
        tag=pa.int32(),
        records=pa.int32(),
        mask=pa.binary(),
        data=pa.binary(),
    )
)

# Shards are unpacked one at a time, so this bounds Python worker memory.
RECORDS_PER_SHARD = 1_000_000

# Below this record count, compressing a block takes longer than sending it uncompressed.
COMPRESSION_THRESHOLD = 64


def choose_shard_count(spark: SparkSession, num_records: float) -> int:
    """Return a shard count high enough to bound shard size and use every core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_records / RECORDS_PER_SHARD),
    )


def pack(
    records: np.ndarray, keys: np.ndarray, num_shards: int, tag: int = 0
) -> pa.Table:
    """Hash-partition records by key and pack them into one block per shard."""
    shard_ids = (splitmix64(keys) % np.uint64(num_shards)).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    records, starts = records.take(order, axis=1), run_starts(shard_ids[order])
    shard_ids, sizes = shard_ids[order[starts]].astype(np.int32), np.diff(
        starts, append=len(order)
    )
    is_large = sizes >= COMPRESSION_THRESHOLD
    compressed = [
        {"shard": shard, "tag": tag, **_encode_block(records[:, start : start + size])}
        for shard, start, size in zip(
            shard_ids[is_large], starts[is_large], sizes[is_large]
        )
    ]
    raw = _pack_uncompressed(
        records[:, np.repeat(~is_large, sizes)],
        shard_ids[~is_large],
        sizes[~is_large],
        tag,
    )
    return pa.concat_tables(
        [pa.Table.from_pylist(compressed, _ARROW_BLOCK_SCHEMA), raw]
    )


def unpack(
    blocks: pa.Table | pa.RecordBatch, num_fields: int, tag: int = 0
) -> np.ndarray:
    """Decode all blocks with the given tag into a single record matrix."""
    has_tag = pc.equal(blocks["tag"], tag)
    is_raw = blocks["mask"].is_null()
    raw = b"".join(blocks["data"].filter(pc.and_(has_tag, is_raw)).to_pylist())
    compressed = blocks.filter(pc.and_not(has_tag, is_raw)).to_pylist()
    parts = [_decode_block(block, num_fields) for block in compressed]
    parts.append(np.frombuffer(raw, np.uint64).reshape(-1, num_fields).T)
    return np.ascontiguousarray(np.hstack(parts))


def _pack_uncompressed(
    records: np.ndarray, shard_ids: np.ndarray, sizes: np.ndarray, tag: int
) -> pa.Table:
    offsets = np.append(0, np.cumsum(sizes) * 8 * len(records)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.T.tobytes())]
    data = pa.Array.from_buffers(pa.binary(), len(sizes), buffers)
    columns = [
        shard_ids,
        np.full(len(sizes), tag),
        sizes,
        pa.nulls(len(sizes), pa.binary()),
        data,
    ]
    return pa.table(columns, schema=_ARROW_BLOCK_SCHEMA)


def _encode_block(records: np.ndarray) -> dict:
    raw_bytes = np.ascontiguousarray(records).view(np.uint8).ravel()
    nonzero_mask = raw_bytes != 0
    return {
        "records": records.shape[1],
        "mask": pa.compress(np.packbits(nonzero_mask), "zstd", asbytes=True),
        "data": pa.compress(raw_bytes.compress(nonzero_mask), "zstd", asbytes=True),
    }


def _decode_block(block: dict, num_fields: int) -> np.ndarray:
    def decompress(column: str, size: int) -> np.ndarray:
        return np.frombuffer(pa.decompress(block[column], size, "zstd"), np.uint8)

    raw_bytes = np.unpackbits(decompress("mask", num_fields * block["records"]))
    nonzero_indices = np.flatnonzero(raw_bytes.view(bool))
    raw_bytes[nonzero_indices] = decompress("data", len(nonzero_indices))
    return raw_bytes.view(np.uint64).reshape(num_fields, -1)
