"""Find benchmark passages in documents with a Wu-Manber multi-pattern search.

A pattern is a window of consecutive benchmark words.  The search looks at the
pair of words at the end of the next possible occurrence: a shift table tells
how far it may skip ahead, a pair that can end a pattern selects a bucket of
patterns by its hash, and those whose first word agrees are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import byte_texts, keyed_texts, map_batches, slices
from tidewater.session import scratch_path

WINDOW = 13
#: Benchmark words searched for in one pass; larger benchmarks take more passes over the documents.
PASS_WORDS = 1_000_000

#: ASCII letters in lower case, digits and all non-ASCII bytes; anything else separates words.
_WORD_BYTES = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))

Hits = tuple[list[int], set[str]]


def words(text: bytes) -> list[bytes]:
    """Runs of ASCII letters (lower-cased), digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


class PatternSearch:
    """Occurrences of word sequences that all have at least ``shortest`` words."""

    def __init__(self, patterns: dict[tuple[bytes, ...], set[str]]):
        self.shortest = m = min(map(len, patterns))
        self.skip = max(1, m - 1)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list[tuple[list[bytes], set[str]]]]] = {}
        block = min(2, m)
        for pattern, items in patterns.items():
            for end in range(block, m + 1):
                key = pattern[end - block : end]
                self.shift[key] = min(self.shift.get(key, m), m - end)
            self.buckets.setdefault(pattern[m - block : m], {}).setdefault(pattern[0], []).append((list(pattern), items))
        self.block = block

    def find(self, text: list[bytes]) -> Iterator[tuple[int, int, set[str]]]:
        """First and end position of each occurrence, in order of the first, and its items."""
        shift, skip, m, block, size = self.shift.get, self.skip, self.shortest, self.block, len(text)
        end = m
        while end <= size:
            key = (text[end - 2], text[end - 1]) if block == 2 else (text[end - 1],)
            step = shift(key, skip)
            if step:
                end += step
                continue
            start = end - m
            for pattern, items in self.buckets[key].get(text[start], ()):
                if text[start : start + len(pattern)] == pattern:
                    yield start, start + len(pattern), items
            end += 1


def windows(items: list[tuple[str, bytes]], window: int) -> dict[tuple[bytes, ...], set[str]]:
    """Every window of the items' words, with the ids of its items; an item with fewer words is one window."""
    found: dict[tuple[bytes, ...], set[str]] = {}
    for item, text in items:
        own = words(text)
        for start in range(max(1, len(own) - window + 1)) if own else ():
            found.setdefault(tuple(own[start : start + window]), set()).add(item)
    return found


def _searches(items: list[tuple[str, bytes]], window: int) -> list[PatternSearch]:
    """One search for full windows and one for shorter items, which would shorten every skip."""
    found = windows(items, window)
    groups = [{p: i for p, i in found.items() if (len(p) == window) is full} for full in (True, False)]
    return [PatternSearch(g) for g in groups if g]


def _search(items: list[tuple[str, bytes]], window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = _searches(items, window)
        for part in slices(batches, "text"):
            counts, hits, names = [], part.column("hits").to_pylist(), part.column("items").to_pylist()
            for row, text in enumerate(byte_texts(part.column("text"))):
                own = words(text)
                counts.append(len(own))
                for search in searches:
                    for start, end, ids in search.find(own):
                        hits[row].append({"start": start, "end": end})
                        names[row] += ids
                hits[row] = _union(hits[row])
                names[row] = sorted(set(names[row]))
            columns = [part.column("id"), part.column("text"), pa.array(counts, pa.int64())]
            columns += [pa.array(hits, part.schema.field("hits").type), pa.array(names, part.schema.field("items").type)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text", "n_words", "hits", "items"])

    return run


def _union(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Spans in order, with those that touch or overlap made one."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda s: s["start"]):
        if out and span["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], span["end"])
        else:
            out.append(dict(span))
    return out


def _passes(benchmark: DataFrame, item_col: str, text_col: str, limit: int) -> Iterator[list[tuple[str, bytes]]]:
    """The benchmark's items in groups of about ``limit`` words, so that a task holds a bounded table."""
    rows = benchmark.select(F.col(item_col).cast("string"), text_col).where(F.col(item_col).isNotNull() & F.col(text_col).isNotNull())
    group, size = [], 0
    for item, text in rows.distinct().toLocalIterator():
        group.append((item, text.encode()))
        size += len(words(group[-1][1]))
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    pass_words: int = PASS_WORDS,
) -> DataFrame:
    """Where benchmark passages stand in each whole text: ``id_col``, ``n_words``, ``hits`` and ``items``.

    ``hits`` lists the word spans (``start``, ``end``) inside occurrences of
    ``window`` consecutive words of an item, joined where they touch; ``items``
    names those items, sorted.  Null texts have no words, items without id or
    words are ignored, repeated rows stay, and other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    state = "hits array<struct<start:bigint,end:bigint>>, items array<string>"
    empty = [F.from_json(F.lit("[]"), "array<struct<start:bigint,end:bigint>>").alias("hits"), F.array().cast("array<string>").alias("items")]
    schema = f"id {texts.schema['id'].dataType.simpleString()}, text string, n_words bigint, {state}"
    found = texts.select("id", "text", *empty)
    for n, items in enumerate(_passes(benchmark, item_col, text_col, pass_words) if benchmark.take(1) else [[]]):
        if n:
            # Ends the pass before, so that tasks and the driver hold one group's patterns at a time.
            path = scratch_path(docs.sparkSession, "benchmark-pass")
            found.select("id", "text", "hits", "items").write.parquet(path)
            found = docs.sparkSession.read.parquet(path)
        found = map_batches(found.select("id", "text", "hits", "items"), _search(items, window), schema)
    if "n_words" not in found.columns:
        found = map_batches(found.select("id", "text", "hits", "items"), _search([], window), schema)
    return found.select(F.col("id").alias(id_col), "n_words", "hits", "items")
