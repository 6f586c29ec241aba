"""Alignment of two tokenizers over the bytes they share.

Both tokenizations of a text cover the same bytes.  Token-byte incidence
matrices in compressed sparse rows state which bytes each token covers, and the
row-by-row product of one with the transpose of the other links every two tokens
that overlap.  Where linked tokens end at the same byte, they close a group:
a shortest stretch that both tokenizers cover with whole tokens.  The product of
the tokens' incidence with these ends links the tokens that close a group together.

``align_tokens`` aligns texts.  ``link_strengths`` counts over all texts how often
two ids are linked and rates each text's links by these counts.
"""

from __future__ import annotations

import contextlib
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import keyed_texts, list_array, map_batches, ragged_take, slices
from tidewater.llm.chunk_encoder import ChunkEncoder
from tidewater.llm.sentence_pieces import codec
from tidewater.operators.keywords import least_common_count
from tidewater.session import scratch_path

#: Text bytes encoded at once.
SLICE_BYTES = 1 << 19
#: Links counted or rated at once.
SLICE_LINKS = 1 << 18
#: Distinct chunks a worker remembers before it starts afresh; it bounds memory only.
MEMO_CHUNKS = 500_000
#: Bytes whose rows are multiplied at once.
BLOCK_BYTES = 1 << 20
#: Texts that pass between Spark and a worker at once.
BATCH_ROWS = 1000
#: Pairs of ids whose counts travel with the tasks; all others are joined.
FREQUENT_PAIRS = 1 << 17
#: Pairs are numbered ``first * ID_RANGE + second``.
ID_RANGE = 1 << 31

#: A space next to other white space or an end, and one between other characters.
_TOUCHING_SPACE, _SINGLE_SPACE = re.compile(r" \s|\s |^ | $"), re.compile(r"(?<=\S) (?=\S)")

_aligners: dict[str, Aligner] = {}


@dataclass
class Rows:
    """A sparse 0/1 matrix: ``columns[starts[i]:starts[i + 1]]`` are the columns set in row i."""

    starts: np.ndarray
    columns: np.ndarray


def overlap_product(a: Rows, b: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The entries of ``a`` times ``b`` as row, column and value, row by row.

    Each row of ``a`` adds up the rows of ``b`` that it names.  Equal columns must
    follow each other there, as they do where both matrices describe neighbouring tokens.
    """
    found = []
    row = 0
    while row < len(a.starts) - 1:
        end = max(row + 1, int(np.searchsorted(a.starts, a.starts[row] + BLOCK_BYTES, "right")) - 1)
        inner = a.columns[a.starts[row] : a.starts[end]]
        sizes = b.starts[inner + 1] - b.starts[inner]
        columns = ragged_take(b.columns, b.starts[inner], sizes)
        rows = np.repeat(np.repeat(np.arange(row, end), np.diff(a.starts[row : end + 1])), sizes)
        first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]) | (columns[1:] != columns[:-1])))[: len(rows)]
        found.append((rows[first], columns[first], np.diff(np.append(first, len(rows)))))
        row = end
    return tuple(np.concatenate(own) for own in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths)])


def linked_ends(a_lengths: np.ndarray, b_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first and second tokenizer's tokens that end together, for tokens over the same bytes."""
    a_starts, b_starts = _offsets(a_lengths), _offsets(b_lengths)
    size = int(a_starts[-1])
    a_bytes = Rows(a_starts, np.arange(size))
    bytes_b = Rows(np.arange(size + 1), np.repeat(np.arange(len(b_lengths)), b_lengths))
    a, b, _ = overlap_product(a_bytes, bytes_b)
    together = a_starts[a + 1] == b_starts[b + 1]
    closing_a, closing_b = a[together], b[together]
    groups = len(closing_a)
    has_end = np.zeros(len(a_lengths), np.int64)
    has_end[closing_a] = 1
    a, b, _ = overlap_product(Rows(_offsets(has_end), np.arange(groups)), Rows(np.arange(groups + 1), closing_b))
    return a, b


class ByteLevelEncoder(ChunkEncoder):
    """Encodes chunks of text by a byte-level tokenizer; special strings inside are ordinary text."""

    def __init__(self, definition: bytes):
        super().__init__(definition)
        self.tokenizer.encode_special_tokens = True
        if self.cut(["a b"], []).to_pylist() != [[b"a", b" b"]]:
            raise ValueError("only byte-level tokenizers can be aligned")
        self.surface = Surface(self._entries())

    def encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the chunks one after the other, and the number of ids of each."""
        # Latin chunks are cut into pieces as lines of one text; each different piece is encoded once.
        # White space at a chunk's ends would run into the line's end.
        latin = np.array([(c.isascii() or max(c) < "\u0250") and "\n" not in c and not c[1].isspace() and not c[-1].isspace() for c in chunks], bool)
        pieces = self.pieces("\n".join([*compress(chunks, latin), ""]))
        last = np.fromiter(map("\n".__eq__, pieces), bool, len(pieces))
        ids, sizes = self._piece_ids(list(compress(pieces, ~last)))
        line = (np.cumsum(last) - last)[~last]
        rest = [e.ids for e in self.tokenizer.encode_batch_fast(list(compress(chunks, ~latin)), add_special_tokens=False)]
        counts = np.zeros(len(chunks), np.int64)
        counts[latin] = np.bincount(line, sizes, int(latin.sum()))
        counts[~latin] = list(map(len, rest))
        out = np.empty(int(counts.sum()), np.int64)
        own = np.repeat(latin, counts)
        out[own], out[~own] = ids, list(chain.from_iterable(rest))
        return out, counts

    def _entries(self) -> list[bytes]:
        """Bytes of each id; entries write every byte as one printable character."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
        entries = [b""] * self.tokenizer.get_vocab_size()
        for entry, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            entries[number] = bytes(byte.get(c, 0) for c in entry)
        return entries


class Surface:
    """A byte string for each id."""

    def __init__(self, strings: list[bytes]):
        self.flat = np.frombuffer(b"".join(strings), np.uint8)
        self.sizes = np.fromiter(map(len, strings), np.int64, len(strings))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def join(self, ids: np.ndarray) -> np.ndarray:
        return ragged_take(self.flat, self.starts[ids], self.sizes[ids])


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, closing_a: np.ndarray, closing_b: np.ndarray, numbers: Surface) -> tuple[bytes, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2,b3;``, and where each group ends in that text.

    ``numbers`` has each id in decimal with one character after it.
    """
    groups = len(closing_a)
    group_a = np.repeat(np.arange(groups), np.diff(closing_a, prepend=-1))
    group_b = np.repeat(np.arange(groups), np.diff(closing_b, prepend=-1))
    # A group's tokens follow all tokens of the groups before, the first tokenizer's before the second's.
    at_a = np.arange(len(a_ids)) + np.append(0, closing_b + 1)[group_a]
    at_b = np.arange(len(b_ids)) + closing_a[group_b] + 1
    ids = np.empty(len(a_ids) + len(b_ids), np.int64)
    ids[at_a], ids[at_b] = a_ids, b_ids
    marks = np.full(len(ids), ord(","), np.uint8)
    marks[at_a[closing_a]], marks[at_b[closing_b]] = ord("|"), ord(";")
    text = numbers.join(ids)
    ends = np.cumsum(numbers.sizes[ids])
    text[ends - 1] = marks
    return text.tobytes(), ends[at_b[closing_b]]


class Ragged:
    """Rows of different lengths, one after the other."""

    def __init__(self, kind: type):
        self.flat = np.zeros(0, kind)
        self.starts = self.sizes = np.zeros(0, np.int64)

    def append(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.flat = np.concatenate([self.flat, flat.astype(self.flat.dtype)])

    def take(self, rows: np.ndarray) -> np.ndarray:
        return ragged_take(self.flat, self.starts[rows], self.sizes[rows])


class Aligner:
    """Aligns each distinct chunk once.

    Both tokenizers start a new token at a single space between other characters,
    so texts are cut there and their alignments are put together from their chunks'.
    """

    def __init__(self, definition: bytes, model: bytes):
        self.first, self.second = ByteLevelEncoder(definition), codec(model)
        starts, sizes = self.second.surface_starts, self.second.surface_lengths
        self.pieces = Surface([self.second.surface[s : s + n].tobytes() for s, n in zip(starts, sizes, strict=True)])
        self.numbers = Surface([b"%d," % n for n in range(max(len(sizes), len(self.first.surface.sizes)))])
        self._forget()

    def _forget(self) -> None:
        self.first._forget()
        self.memo: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.linked = Ragged(np.int32), Ragged(np.int32)
        #: Tokens of both tokenizers in each chunk, and whether it is not given back byte for byte.
        self.counts = np.zeros((0, 3), np.int64)

    def _learn(self, chunks: list[str]) -> None:
        whole = "".join(chunks).encode()
        sides, joined = [], []
        # The second tokenizer puts the space before a text itself.
        for (ids, counts), surface in ((self.first.encode(chunks), self.first.surface), (self.second.encode([c[1:] for c in chunks]), self.pieces)):
            ends = _offsets(surface.sizes[ids])[_offsets(counts)]
            sides.append((ids, counts))
            joined.append((surface.join(ids).tobytes(), ends))
        fits = np.ones(len(chunks), bool)
        if not (joined[0][0] == joined[1][0] == whole and (joined[0][1] == joined[1][1]).all()):
            for own, ends in joined:
                fits &= [own[start:end] == chunk.encode() for start, end, chunk in zip(ends[:-1].tolist(), ends[1:].tolist(), chunks, strict=True)]
        (a_ids, a_counts), (b_ids, b_counts) = ((ids[np.repeat(fits, n)].astype(np.int64), np.where(fits, n, 0)) for ids, n in sides)
        closing_a, closing_b = linked_ends(self.first.surface.sizes[a_ids], self.pieces.sizes[b_ids])
        groups = np.diff(np.searchsorted(closing_a, _offsets(a_counts)))
        text, ends = group_texts(a_ids, b_ids, closing_a, closing_b, self.numbers)
        stops = np.append(0, ends)[_offsets(groups)].tolist()
        self.groups += [text[start:end] for start, end in zip(stops[:-1], stops[1:], strict=True)]
        for own, ids, closing in zip(self.linked, (a_ids, b_ids), (closing_a, closing_b), strict=True):
            own.append(ids[closing], groups)
        self.counts = np.vstack([self.counts, np.column_stack([a_counts, b_counts, ~fits])])
        self.memo.update(zip(chunks, range(len(self.memo), len(self.memo) + len(chunks)), strict=True))

    def align(self, texts: list[str], digests: bool) -> list[pa.Array]:
        """Columns ``n_a``, ``n_b``, ``groups``, ``linked_a`` and ``linked_b`` of the texts."""
        if len(self.memo) > MEMO_CHUNKS:
            self._forget()
        cut = [chunks_of(text) for text in texts]
        flat = list(chain.from_iterable(cut))
        fresh = list(set(flat).difference(self.memo))
        if fresh:
            self._learn(fresh)
        row = np.repeat(np.arange(len(texts)), np.fromiter(map(len, cut), np.int64, len(cut)))
        used = np.fromiter(map(self.memo.__getitem__, flat), np.int64, len(flat))
        whole = np.bincount(row, self.counts[used, 2], len(texts)) == 0
        used, row = used[whole[row]], row[whole[row]]
        n_a, n_b, links = (np.bincount(row, n[used], len(texts)).astype(np.int64) for n in (*self.counts.T[:2], self.linked[0].sizes))
        ends = np.searchsorted(row, np.arange(len(texts) + 1)).tolist()
        groups = [b"".join(map(self.groups.__getitem__, used[start:end].tolist()))[:-1] for start, end in zip(ends[:-1], ends[1:], strict=True)]
        if digests:
            groups = [hashlib.sha256(own).hexdigest() if own else "" for own in groups]
        return [pa.array(n_a), pa.array(n_b), pa.array(groups, pa.string()), *(list_array(own.take(used), links, pa.int32()) for own in self.linked)]


def chunks_of(text: str) -> list[str]:
    """The text with a space before it, cut before each single space between other characters."""
    if not text:
        return []
    if "\0" in text:
        return [" " + text]
    if _TOUCHING_SPACE.search(text):
        return (" " + _SINGLE_SPACE.sub("\0 ", text)).split("\0")
    return (" " + text.replace(" ", "\0 ")).split("\0")


def _aligner(definition: bytes, model: bytes) -> Aligner:
    """The worker's aligner for two tokenizers, built once per process."""
    key = hashlib.sha256(definition + model).hexdigest()
    if key not in _aligners:
        _aligners.clear()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
        _aligners[key] = Aligner(definition, model)
    return _aligners[key]


def _align(definition: bytes, model: bytes, digests: bool = False):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _aligner(definition, model)
        for part in slices(batches, "text", SLICE_BYTES):
            columns = own.align(part.column("text").to_pylist(), digests)
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n_a", "n_b", "groups", "linked_a", "linked_b"])
        own._forget()  # the worker's next task may need the memory for other work

    return run


def align_tokens(docs: DataFrame, byte_level_path: str, piece_path: str, digests: bool = False, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level tokenizer (a) with a SentencePiece one (b) on every whole text with a space before it.

    Gives ``id_col``, ``n_a`` and ``n_b`` (tokens), ``groups`` (ids in the form
    ``a1,a2|b1;a3|b2,b3``, or with ``digests`` the SHA-256 digest of that text where
    it is not empty), and ``linked_a`` and ``linked_b``: the ids of each two tokens
    that end together.  A null or empty text, and one that a tokenizer
    does not give back byte for byte, has no tokens.  Repeated rows stay, and
    other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_a bigint, n_b bigint, groups string, linked_a array<int>, linked_b array<int>"
    return map_batches(texts, _align(Path(byte_level_path).read_bytes(), Path(piece_path).read_bytes(), digests), schema).withColumnRenamed("id", id_col)


def _link_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part has about ``SLICE_LINKS`` links."""
    for batch in batches:
        if batch.num_rows:
            part = np.cumsum(batch.column("linked_a").value_lengths().to_numpy(), dtype=np.int64) // SLICE_LINKS
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])).tolist()
            for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                yield batch.slice(start, end - start)


def _pairs(batch: pa.RecordBatch) -> np.ndarray:
    a, b = (batch.column(name).flatten().to_numpy().astype(np.int64) for name in ("linked_a", "linked_b"))
    return a * ID_RANGE + b


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _aligners.clear()  # all texts are aligned by now; the worker needs the memory
    for batch in _link_slices(batches):
        pairs, counts = np.unique(_pairs(batch), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "n"])


def _rate_pairs(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Each row's links that the given counts cover, summed up, and the pairs that they don't cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _link_slices(batches):
            own = _pairs(batch)
            row = np.repeat(np.arange(batch.num_rows), batch.column("linked_a").value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            known = pairs[at] == own
            sums = [np.bincount(row[known], values[at[known]], batch.num_rows).astype(np.int64) for values in (best, counts)]
            rest = list_array(own[~known], np.bincount(row[~known], minlength=batch.num_rows), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, sums), rest], ["row", "n_best", "count_sum", "rest"])

    return run


@contextlib.contextmanager
def _short_batches(spark: SparkSession):
    """Pass rows to the workers in batches of ``BATCH_ROWS``; each row holds the links of a whole text."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _rated_links(aligned: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """The stored rows, what the most frequent pairs give each, all pairs' counts, and the count from which a pair is frequent."""
    spark = aligned.sparkSession
    rows_path, pairs_path, rated_path = (scratch_path(spark, f"token-links-{name}") for name in ("rows", "pairs", "rated"))
    aligned.withColumn("row", F.monotonically_increasing_id()).write.parquet(rows_path)
    rows = spark.read.parquet(rows_path)

    counts = map_batches(rows.select("linked_a", "linked_b"), _count_pairs, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
    counts.withColumn("second", F.col("pair") % ID_RANGE).write.parquet(pairs_path)
    counts = spark.read.parquet(pairs_path)
    most = counts.groupBy("second").agg(F.max("n").alias("most"))
    counts = counts.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).cast("long").alias("best"))

    least = least_common_count(spark.read.parquet(pairs_path), FREQUENT_PAIRS, "n")
    frequent = counts.where(F.col("n") >= least).orderBy("pair").toPandas()
    table = [frequent[name].to_numpy(np.int64) if len(frequent) else np.array([-1]) for name in ("pair", "n", "best")]
    rated = map_batches(rows.select("row", "linked_a", "linked_b"), _rate_pairs(*table), "row bigint, n_best bigint, count_sum bigint, rest array<bigint>")
    rated.write.parquet(rated_path)
    rated = spark.read.parquet(rated_path)
    return rows, rated, counts, least


def link_strengths(aligned: DataFrame) -> DataFrame:
    """Add to rows of ``align_tokens``, without their links, how strong these are in all rows together.

    A link's count is the number of links between its two ids.  ``n_links`` is the
    number of the row's links, ``n_best`` that of links whose count no other
    partner of the second id exceeds, and ``count_sum`` the sum of their counts.
    """
    spark = aligned.sparkSession
    with _short_batches(spark):
        rows, rated, counts, least = _rated_links(aligned)

    rest = rated.select("row", F.explode("rest").alias("pair")).join(counts.where(F.col("n") < least), "pair")
    rest = rest.groupBy("row").agg(F.sum("best").alias("more_best"), F.sum("n").alias("more_count"))
    found = rows.join(rated.drop("rest"), "row").join(rest, "row", "left")
    return found.select(
        *(c for c in aligned.columns if c not in ("linked_a", "linked_b")),
        F.size("linked_a").cast("long").alias("n_links"),
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_count", F.lit(0))).alias("count_sum"),
    )
