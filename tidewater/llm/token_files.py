"""Token ids in patched frame-of-reference blocks.

Layout.  A token file set is a folder of Parquet files, so that Spark commits
it and any store can hold it.  Each row is one segment: the ids of some
documents that follow one another, with

* ``part``, ``segment``: the segment's place; the documents' order is the order
  of (``part``, ``segment``),
* ``ids``: the document ids, ``lengths``: how many token ids each document has,
* ``starts``: for each block of 256 token ids, the byte in ``payload`` at which
  it begins, so that a block can be read alone,
* ``payload``: the blocks.  A block is its minimum (uint32), bit width (uint8),
  number of outliers (uint8), the 256 differences to the minimum packed at that
  width, least significant bit first, then the outliers' positions (uint8 each)
  and high parts (uint32 each).

The width is the smallest that holds nine tenths of a block's differences; what
an outlier has above that width is stored in the exception list.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import keyed_texts, list_array, map_batches, slices
from tidewater.llm.chunk_encoder import ENCODED_BYTES, encoder

BLOCK = 256
#: Share of a block's differences that must fit the packed width.
PACKED_SHARE = 0.9
HEADER = 6
SEGMENT_SCHEMA = "part int, segment int, ids array<{id}>, lengths array<int>, starts array<int>, payload binary"


def pack_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of uint32 ids as bytes, and the byte at which each block starts.

    The last block is filled up with its own last id; readers know the count.
    """
    if not len(ids):
        return np.zeros(0, np.uint8), np.zeros(0, np.int32)
    blocks = np.concatenate([ids, np.full(-len(ids) % BLOCK, ids[-1])]).astype(np.uint32).reshape(-1, BLOCK)
    low = blocks.min(axis=1)
    rest = blocks - low[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)
    rank = int(np.ceil(PACKED_SHARE * BLOCK)) - 1
    width = np.partition(bits, rank, axis=1)[:, rank]
    # At most a tenth of a block lies above that width, so the count fits a byte.
    over = bits > width[:, None]
    outliers = over.sum(axis=1)
    sizes = HEADER + width.astype(np.int64) * (BLOCK // 8) + 5 * outliers
    starts = np.cumsum(sizes) - sizes
    out = np.zeros(int(sizes.sum()), np.uint8)
    header = np.concatenate([low[:, None].view(np.uint8), width[:, None], outliers.astype(np.uint8)[:, None]], axis=1)
    out[starts[:, None] + np.arange(HEADER)] = header
    for w in np.unique(width):
        at = np.flatnonzero(width == w)
        if w:
            raw = rest[at].astype("<u4").view(np.uint8).reshape(-1, 4)
            if w % 8 == 0:  # whole bytes need no packing
                packed = raw[:, : w // 8].reshape(len(at), -1)
            else:
                packed = np.packbits(np.unpackbits(raw, axis=1, count=int(w), bitorder="little").reshape(len(at), -1), axis=1, bitorder="little")
            out[starts[at][:, None] + HEADER + np.arange(packed.shape[1])] = packed
    block, position = np.nonzero(over)
    if len(block):
        nth = np.arange(len(block)) - np.repeat(np.cumsum(outliers) - outliers, outliers)
        lists = starts[block] + HEADER + width[block].astype(np.int64) * (BLOCK // 8)
        out[lists + nth] = position
        high = (rest[block, position] >> width[block]).astype("<u4")
        out[(lists + outliers[block] + 4 * nth)[:, None] + np.arange(4)] = high[:, None].view(np.uint8)
    return out, starts.astype(np.int32)


def unpack_blocks(payload: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The uint32 ids of the blocks that start at ``starts``."""
    starts = starts.astype(np.int64)
    header = payload[starts[:, None] + np.arange(HEADER)]
    low = np.ascontiguousarray(header[:, :4]).view("<u4")[:, 0]
    width, outliers = header[:, 4], header[:, 5].astype(np.int64)
    out = np.zeros((len(starts), BLOCK), np.uint32)
    for w in np.unique(width):
        if not w:
            continue
        at = np.flatnonzero(width == w)
        packed = payload[starts[at][:, None] + HEADER + np.arange(int(w) * BLOCK // 8)]
        if w % 8 == 0:
            raw = packed.reshape(-1, w // 8)
        else:
            raw = np.packbits(np.unpackbits(packed, axis=1, bitorder="little").reshape(-1, int(w)), axis=1, bitorder="little")
        wide = np.zeros((len(raw), 4), np.uint8)
        wide[:, : raw.shape[1]] = raw
        out[at] = wide.view("<u4").reshape(len(at), BLOCK)
    block = np.repeat(np.arange(len(starts)), outliers)
    if len(block):
        nth = np.arange(len(block)) - np.repeat(np.cumsum(outliers) - outliers, outliers)
        lists = starts[block] + HEADER + width[block].astype(np.int64) * (BLOCK // 8)
        position = payload[lists + nth]
        high = np.ascontiguousarray(payload[(lists + outliers[block] + 4 * nth)[:, None] + np.arange(4)]).view("<u4")[:, 0]
        out[block, position] |= high << width[block]
    return (out + low[:, None]).reshape(-1)


def _pack(definition: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, rows in enumerate(slices(batches, "text", ENCODED_BYTES)):
            ids, counts = encoder(definition).encode(rows.column("text").to_pylist())
            ids = np.insert(ids, np.cumsum(counts), end_id)
            payload, starts = pack_blocks(ids)
            keys = rows.column("id")
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([part], pa.int32()),
                    pa.array([number], pa.int32()),
                    pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                    list_array(counts + 1, np.array([len(keys)]), pa.int32()),
                    list_array(starts, np.array([len(starts)]), pa.int32()),
                    pa.array([payload.tobytes()], pa.binary()),
                ],
                ["part", "segment", "ids", "lengths", "starts", "payload"],
            )

    return run


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the ids, in ascending order of ``id_col``, to the new folder ``path``.

    Each document ends with ``end_id``.  A null text is empty and so has that id
    alone; rows with a null id come first, rows with the same id stay together,
    and other columns are ignored.
    """
    definition = Path(tokenizer_path).read_bytes()
    texts = keyed_texts(docs, id_col, text_col)
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    map_batches(ordered, _pack(definition, end_id), SEGMENT_SCHEMA.format(id=texts.schema["id"].dataType.simpleString())).write.parquet(path)


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[pa.Array], np.ndarray, np.ndarray, np.ndarray]]:
    """For each segment: part, segment and id columns, the documents' first and end positions, and the token ids."""
    for batch in batches:
        for row in range(batch.num_rows):
            rows = batch.slice(row, 1)
            keys, lengths, starts = (rows.column(name).flatten() for name in ("ids", "lengths", "starts"))
            ends = np.cumsum(lengths.to_numpy(), dtype=np.int64)
            ids = unpack_blocks(np.frombuffer(rows.column("payload")[0].as_buffer(), np.uint8), starts.to_numpy())
            place = [pa.repeat(rows.column(name)[0], len(keys)) for name in ("part", "segment")]
            yield [*place, keys], ends - lengths.to_numpy(), ends, ids[: ends[-1]]


def _token_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for columns, first, end, ids in _segment_rows(batches):
        columns += [pa.array(first), pa.array(end - first), list_array(ids.astype(np.int64), end - first, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "id", "first", "n_tokens", "token_ids"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for columns, first, end, ids in _segment_rows(batches):
        raw = memoryview(ids.astype("<u4")).cast("B")
        sums = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(first.tolist(), end.tolist(), strict=True)]
        columns += [pa.array(first), pa.array(end - first), pa.array(sums, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["part", "segment", "id", "first", "n_tokens", "ids_crc32"])


def _read(spark: SparkSession, path: str, function, column: str, kind: str) -> DataFrame:
    files = spark.read.parquet(path)
    # Only the number of parts and of segments in a part meet in one task here, never documents.
    totals = files.select("part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda s, n: s + n).alias("n"))
    parts = totals.groupBy("part").agg(F.sum("n").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("segment")) - F.col("n")
    places = totals.select("part", "segment", before.alias("segment_start")).join(parts, "part")
    schema = f"part int, segment int, id {files.schema['ids'].dataType.elementType.simpleString()}, first bigint, n_tokens bigint, {column} {kind}"
    rows = map_batches(files, function, schema).join(places, ["part", "segment"])
    return rows.select("id", (F.col("part_start") + F.col("segment_start") + F.col("first")).alias("start"), "n_tokens", column)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file set: ``id``, ``start`` (token ids of all documents before it), ``n_tokens`` and ``token_ids``."""
    return _read(spark, path, _token_lists, "token_ids", "array<bigint>")


def token_file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """As ``read_token_files``, with ``ids_crc32`` in place of the ids: the crc32 of a document's ids as little-endian uint32."""
    return _read(spark, path, _checksums, "ids_crc32", "bigint")
