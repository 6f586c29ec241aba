"""Fill-in-the-middle examples by rotating the parts of a text in place.

A text is cut after two of its words into prefix, middle and suffix.  A mark goes
in front of each part, and the part that a model shall learn to fill in moves to
the end: neighbouring blocks of one bytearray change places by three reversals.
The same rotation with the sizes exchanged moves them back, so that every text
can be restored from its example.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidewater.llm.batches import byte_texts, map_batches, slices

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts: prefix, suffix, middle, or suffix, prefix, middle; a plain text is left as it is.
PLAIN, PSM, SPM = "plain", "psm", "spm"

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def token_ends(text: bytes) -> np.ndarray:
    """Where each token ends: a word with the white space before it, or white space at the end of the text."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space & np.append(space[1:], True)) + 1
    return np.append(ends, len(text)) if len(text) and space[-1] else ends


def rotate(buffer: np.ndarray, start: int, middle: int, end: int) -> None:
    """Exchange the blocks ``start:middle`` and ``middle:end`` in place."""
    for low, high in ((start, middle), (middle, end), (start, end)):
        buffer[low:high] = buffer[low:high][::-1].copy()


def rearrange(text: bytes, first: int, second: int, form: str) -> bytes:
    """The example in ``form`` of a text cut at ``first`` and ``second``."""
    marked = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        marked[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    rotate(np.frombuffer(marked, np.uint8), middle if form == PSM else 0, suffix, len(marked))
    return bytes(marked)


def restore(example: bytes, form: str) -> bytes:
    """The text that ``rearrange`` made ``example`` of."""
    if form == PLAIN:
        return example
    buffer = bytearray(example)
    if form == PSM:
        suffix, middle = example.index(SUFFIX), example.index(MIDDLE)
        rotate(np.frombuffer(buffer, np.uint8), suffix, middle, len(buffer))
    else:
        rotate(np.frombuffer(buffer, np.uint8), 0, example.index(PREFIX), len(buffer))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _transform(share: int, suffix_first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text, digest in zip(byte_texts(part.column("text")), part.column("digest").to_pylist(), strict=True):
                draws = [int(digest[n : n + 8], 16) for n in range(0, 32, 8)]
                ends = token_ends(text)
                n = len(ends)
                if not text or draws[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
                    rows.append((n, PLAIN, None, None, text))
                    continue
                cuts = sorted(draw % (n + 1) for draw in draws[:2])
                first, second = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
                form = SPM if draws[3] % 100 < suffix_first else PSM
                rows.append((n, form, len(text[:first].decode()), len(text[first:second].decode()), rearrange(text, first, second, form)))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(own, kind) for own, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
            columns[-1] = columns[-1].cast(pa.string())
            yield pa.RecordBatch.from_arrays([part.column("id"), *columns], ["id", "n_tokens", "form", "prefix_chars", "middle_chars", "example"])

    return run


def fill_in_middle(docs: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Examples of whole texts: ``id_col``, ``n_tokens``, ``form``, ``prefix_chars``, ``middle_chars`` and ``example``.

    ``share`` is the percentage of texts that are rearranged, ``suffix_first`` the
    percentage of these whose suffix comes first.  The SHA-256 digest of seed and
    id makes all draws, so a run can be repeated in any order.  Empty texts and
    texts that hold a mark stay plain, without sizes.  A null text is empty, a
    null id draws as an empty one, rows with the same id are cut by the same
    draws, and other columns are ignored.
    """
    key = F.coalesce(F.col(id_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.sha2(F.concat(F.lit(f"{seed}:"), key), 256).alias("digest"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, form string, prefix_chars bigint, middle_chars bigint, example string"
    return map_batches(texts, _transform(share, suffix_first), schema).withColumnRenamed("id", id_col)


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "example"):
        texts = [restore(example, form) for example, form in zip(byte_texts(part.column("example")), part.column("form").to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*part.schema.names, "restored"])


def restore_texts(examples: DataFrame) -> DataFrame:
    """Add ``restored``, each row's original text, to rows with ``form`` and ``example``."""
    return map_batches(examples, _restore, StructType([*examples.schema, StructField("restored", StringType())]))
