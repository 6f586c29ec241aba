"""Similarity join over word shingles with adaptive multi-match prefixes.

Two texts are linked when the Jaccard similarity of their shingle sets reaches a
threshold.  The join finds every link's component without comparing all pairs:

1. Texts with the same set are one class from here on.
2. All shingles are ordered, rare ones first.  A class's prefix is so long that
   two similar classes share at least one prefix shingle.  Where the shingles of
   a prefix are frequent and would bring many candidates, the prefix gets
   ``level - 1`` more, and similar classes then share ``level`` of them.
3. Classes that share a prefix shingle form a group.  In it, pairs that share
   enough prefix shingles are screened with parity sketches, whose distance
   never exceeds the number of shingles that one set has and the other lacks.
   So a screen drops no link.
4. What remains connected is a family.  Its texts are fetched once and compared
   exactly.

Groups and families hold a bounded number of classes in a task; larger ones are
dealt out by pairs of parts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import byte_texts, keyed_texts, list_array, map_batches, ragged_take, slices
from tidewater.llm.components import connected_components
from tidewater.session import scratch_path

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
#: Shingles are counted in this many buckets, which gives their order; it affects speed only.
BUCKET_BITS = 20
BUCKET_ROWS = 64
HIGHEST_LEVEL = 6
#: Classes that a task compares at once.
PART_CLASSES = 4000
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A shingle is five lower-cased words in a row; a text with fewer words is one
    shingle, and one without words has none.
    """
    words = [text.lower().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()) + SHINGLE_WORDS - 1, object)
    flat[:] = b""
    flat[: int(counts.sum())] = [w for own in words for w in own]
    hashes = pd.util.hash_array(flat, categorize=False)
    rolled = hashes[: len(hashes) - SHINGLE_WORDS + 1].copy()
    for k in range(1, SHINGLE_WORDS):
        rolled = rolled * _MIX + hashes[k : len(hashes) - SHINGLE_WORDS + 1 + k]
    rolled = (rolled ^ (rolled >> np.uint64(32))) * _MIX
    sets = []
    for end, count in zip(np.cumsum(counts).tolist(), counts.tolist(), strict=True):
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(rolled[end - count : end - SHINGLE_WORDS + 1]))
        elif count:
            whole = np.uint64(count)
            for h in hashes[end - count : end]:
                whole = np.uint64((int(whole) * int(_MIX) + int(h)) & 0xFFFFFFFFFFFFFFFF)
            sets.append(np.array([whole]))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets


def class_key(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def _buckets(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def _count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << BUCKET_BITS)
    for part in slices(batches, "text"):
        total += np.bincount(_buckets(np.concatenate(shingle_sets(byte_texts(part.column("text"))))), minlength=len(total))
    if total.any():
        rows = list(total.reshape(BUCKET_ROWS, -1))
        yield pa.RecordBatch.from_arrays([pa.array(range(BUCKET_ROWS), pa.int32()), pa.array(rows, pa.list_(pa.float64()))], ["row", "counts"])


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls in each slot, for two to four slots a shingle (at least 64)."""
    bits = max(6, int(2 * len(shingles) - 1).bit_length())
    slots = ((shingles * _MIX) >> np.uint64(64 - bits)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=1 << bits) & 1).astype(np.uint8)).view(np.uint64)


@dataclass(frozen=True)
class Threshold:
    percent: int

    def least_overlap(self, size: int) -> int:
        """Shingles that a set shares at least with any similar set."""
        return -(-self.percent * size // 100)

    def most_apart(self, sizes: np.ndarray, size: int) -> np.ndarray:
        """Shingles that similar sets of these sizes hold apart at most."""
        return (100 - self.percent) * (sizes + size) // (100 + self.percent)


def _sign(frequency: np.ndarray, threshold: Threshold):
    usual = frequency.mean()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for part in slices(batches, "text"):
            rows = []
            for shingles in shingle_sets(byte_texts(part.column("text"))):
                size = len(shingles)
                key = class_key(shingles) if size else None
                if key is None or key in seen:  # a copy in the same task has told everything
                    rows.append((size, key, None, None, None, None))
                    continue
                seen.add(key)
                counts = frequency[_buckets(shingles)]
                order = np.lexsort((shingles, counts))
                length = size - threshold.least_overlap(size) + 1
                cost = np.maximum(counts[order[:length]] - usual, 0).mean()
                level = min(HIGHEST_LEVEL, 1 + int(np.log2(1 + cost / 8)), threshold.least_overlap(size))
                prefix = order[: length + level - 1]
                common = counts[prefix] > 4 * usual + 1000
                tokens = shingles[prefix].view(np.int64)
                rows.append((size, key, level, tokens[~common], tokens[common], parity_sketch(shingles).tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "size", "key", "level", "rare", "common", "sketch"])

    return run


def _runs(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.Table]:
    """Neighbouring rows with the same values in the columns ``names``, across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(n).to_numpy() for n in names])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1).tolist()]
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            key = tuple(keys[:, start].tolist())
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)


def _reach(count: int, neighbours: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member of each member's component; ``neighbours`` picks from members not reached yet."""
    root = np.full(count, -1)
    for first in range(count):
        if root[first] >= 0:
            continue
        root[first], queue = first, [first]
        while queue:
            free = np.flatnonzero(root < 0)
            if not len(free):
                break
            found = neighbours(queue.pop(), free)
            root[found] = first
            queue += found.tolist()
    return root


class Overlaps:
    """Numbers of values that one of many sets shares with each other one."""

    def __init__(self, sets: list[np.ndarray]):
        self.lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        self.owners = np.repeat(np.arange(len(sets)), self.lengths)
        _, values = np.unique(np.concatenate(sets), return_inverse=True)
        self.values = np.split(values, np.cumsum(self.lengths)[:-1])
        self.owners = self.owners[np.argsort(values, kind="stable")]
        self.sizes = np.bincount(values)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def of(self, member: int) -> np.ndarray:
        own = self.values[member]
        return np.bincount(ragged_take(self.owners, self.starts[own], self.sizes[own]), minlength=len(self.lengths))


def _sketch_distances(sketches: list[np.ndarray], member: int, others: np.ndarray) -> np.ndarray:
    """Slots whose parity differs, after folding longer sketches to the shorter one's length."""
    out = np.zeros(len(others), np.int64)
    own = sketches[member]
    sizes = np.fromiter((len(sketches[i]) for i in others), np.int64, len(others))
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        theirs, mine = np.stack([sketches[i] for i in others[at]]), own
        # A slot is the top bits of a mixed hash, so neighbouring slots fold together.
        out[at] = np.bitwise_count(_fold(theirs, min(size, len(own))) ^ _fold(mine[None], min(size, len(own)))).sum(axis=1)
    return out


def _fold(sketches: np.ndarray, size: int) -> np.ndarray:
    while sketches.shape[1] > size:
        bits = np.unpackbits(sketches.view(np.uint8), axis=1)
        sketches = np.packbits(bits[:, ::2] ^ bits[:, 1::2], axis=1).view(np.uint64)
    return sketches


def _screen(threshold: Threshold):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches, ["token", "low", "high"]):
            if group.num_rows < 2:
                continue
            keys, sizes, levels = (group.column(n).to_numpy() for n in ("key", "size", "level"))
            sketches = [np.frombuffer(s.as_buffer(), np.uint64) for s in group.column("sketch")]
            tokens = group.column("tokens").combine_chunks()
            shared = Overlaps(np.split(tokens.flatten().to_numpy(), np.cumsum(tokens.value_lengths().to_numpy())[:-1]))

            def near(member: int, free: np.ndarray) -> np.ndarray:
                matches = shared.of(member)[free]
                fit = matches >= np.minimum(levels[free], levels[member])
                fit &= 100 * np.minimum(sizes[free], sizes[member]) >= threshold.percent * np.maximum(sizes[free], sizes[member])
                free = free[fit]
                apart = _sketch_distances(sketches, member, free)
                return free[apart <= threshold.most_apart(sizes[free], sizes[member])]

            root = _reach(len(keys), near)
            linked = root != np.arange(len(keys))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[root[linked]])], ["a", "b"])

    return run


def _verify(threshold: Threshold):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for family in _runs(batches, ["family", "low", "high"]):
            keys = family.column("key").to_numpy()
            sets = shingle_sets([t.encode() for t in family.column("text").to_pylist()])
            # Another row may have the same id; it isn't the text that was asked for.
            kept = np.array([class_key(s) == key for s, key in zip(sets, keys.tolist(), strict=True)])
            keys, sets = keys[kept], [s for s, keep in zip(sets, kept, strict=True) if keep]
            if len(sets) < 2:
                continue
            overlaps = Overlaps(sets)

            def linked_with(member: int, free: np.ndarray) -> np.ndarray:
                both = overlaps.of(member)[free]
                return free[100 * both >= threshold.percent * (overlaps.lengths[free] + overlaps.lengths[member] - both)]

            root = _reach(len(keys), linked_with)
            linked = root != np.arange(len(keys))
            if linked.any():
                yield pa.RecordBatch.from_arrays([pa.array(keys[linked]), pa.array(keys[root[linked]])], ["a", "b"])

    return run


def _in_parts(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Deal each group out to tasks by pairs of parts (``low``, ``high``), so that all pairs of a group meet.

    A group of up to ``PART_CLASSES`` rows is one part.
    """
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / PART_CLASSES).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64(key), F.col("parts")).cast("int")
    dealt = rows.join(sizes, group).withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("parts", "own", "other")


def _together(rows: DataFrame, group: str) -> DataFrame:
    """Bring the rows of each pair of parts into one task, one after the other."""
    return rows.repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", "key")


def near_duplicates(docs: DataFrame, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id reachable over links, a row's own id
    included.  Null texts and texts without words have no shingles and no links.
    Repeated rows link with one another; rows with a null id take part, but a
    component's id comes from the others.  Other columns are ignored.
    """
    spark = docs.sparkSession
    threshold = Threshold(percent)
    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()

    def kept(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    counts = map_batches(texts.select("text"), _count_buckets, "row int, counts array<double>")
    counts = counts.groupBy("row").agg(vector_to_array(Summarizer.sum(array_to_vector("counts"))).alias("counts")).orderBy("row").collect()
    frequency = np.concatenate([r["counts"] for r in counts]).astype(np.float32) if counts else np.zeros(1 << BUCKET_BITS, np.float32)

    schema = f"id {kind}, size bigint, key bigint, level int, rare array<bigint>, common array<bigint>, sketch binary"
    signed = kept(map_batches(texts, _sign(frequency, threshold), schema), "signatures")

    # Shingles that only one class has in its prefix bring no candidates.
    rare = signed.select("key", F.explode("rare").alias("token"))
    every = Window.partitionBy("token")
    rare = rare.withColumns({"first": F.min("key").over(every), "last": F.max("key").over(every)}).where("first <> last")
    postings = rare.select("token", "key").union(signed.select(F.explode("common").alias("token"), "key"))
    postings = kept(postings.distinct(), "postings")

    # Groups with the same members are looked at once.
    members = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("key")).alias("x"), F.sum(F.xxhash64("key", F.lit(1)) % (1 << 31)).alias("y")]
    groups = postings.groupBy("token").agg(*members).where("n > 1").groupBy("n", "x", "y").agg(F.min("token").alias("token"))
    # Two bytes tell shingles apart well enough here: a confusion only adds a candidate.
    short = (F.col("token") % (1 << 15)).cast("short")
    about = signed.where("level IS NOT NULL").select("key", "size", "level", "sketch").dropDuplicates(["key"])
    about = about.join(postings.groupBy("key").agg(F.collect_list(short).alias("tokens")), "key")
    grouped = _in_parts(postings.join(groups.select("token"), "token"), "token", "key").join(about, "key")
    close = map_batches(_together(grouped, "token"), _screen(threshold), "a bigint, b bigint")
    families = connected_components(close).select(F.col("node").alias("key"), F.col("root").alias("family"))

    firsts = signed.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first_id")).join(families, "key")
    chosen = texts.join(firsts, texts["id"].eqNullSafe(firsts["first_id"])).select("family", "key", "text")
    links = map_batches(_together(_in_parts(chosen, "family", "key"), "family"), _verify(threshold), "a bigint, b bigint")
    roots = connected_components(links).select(F.col("node").alias("key"), "root")

    classes = signed.where("key IS NOT NULL").groupBy("key").agg(F.min("id").alias("first_id")).join(roots, "key", "left")
    root: Column = F.coalesce("root", "key")
    smallest = classes.groupBy(root.alias("root")).agg(F.min("first_id").alias("component_id"))
    named = classes.select("key", root.alias("root")).join(smallest, "root").select("key", "component_id")
    return signed.join(named, "key", "left").select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
