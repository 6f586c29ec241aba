"""SentencePiece byte pair encoding and decoding in numpy.

A text is cut into units that no vocabulary piece crosses, and each distinct
unit of a slice of texts is encoded once.  All units merge together, in rounds
over flat symbol arrays: a segmented minimum finds the best pair rank of each
unit, every leftmost pair of that rank merges at once, and the arrays are
compacted, until no unit has a pair left.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import keyed_texts, list_array, map_batches, ragged_take, slices

SPACE = "▁"
#: Runs of letters, or of other characters, with the spaces before them; {} are word characters that aren't letters.
FINE_UNITS = r" *(?:[^\W\d_{0}]+|(?:[^\w ]|[\d_{0}])+)| +"
#: Whatever stands between two spaces, with the spaces before it.
COARSE_UNITS = re.compile(r" *[^ ]+| +")
NO_RANK = np.int32(2**31 - 1)

_codecs: dict[str, Codec] = {}


class PairTable:
    """Rank and merged symbol for pairs of symbols, in an open-addressing hash table."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray, symbols: int):
        self.symbols = np.int64(symbols)
        self.bits = int(np.ceil(np.log2(max(16, 8 * len(left)))))
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.merged = np.full(1 << self.bits, NO_RANK, np.int32)
        keys = left.astype(np.int64) * self.symbols + right
        slot, self.probes = self._slots(keys), 0
        while len(keys):
            self.probes += 1
            _, first = np.unique(slot, return_index=True)
            free = first[self.keys[slot[first]] < 0]
            self.keys[slot[free]], self.merged[slot[free]] = keys[free], merged[free]
            rest = np.ones(len(keys), bool)
            rest[free] = False
            keys, merged, slot = keys[rest], merged[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged symbol of each pair, ``NO_RANK`` for pairs that never merge."""
        keys = left.astype(np.int64) * self.symbols + right
        slot = self._slots(keys)
        out = np.where(self.keys[slot] == keys, self.merged[slot], NO_RANK)
        open_ = np.flatnonzero((self.keys[slot] != keys) & (self.keys[slot] >= 0))
        for _ in range(self.probes - 1):
            if not len(open_):
                break
            slot[open_] = (slot[open_] + 1) & ((1 << self.bits) - 1)
            found = self.keys[slot[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.merged[slot[open_[hit]]]
            open_ = open_[(found >= 0) & ~hit]
        return out


class Codec:
    """Encoder and decoder for one BPE model that leaves texts unnormalised.

    Symbols are numbered by merge order, so that a symbol's number is also the
    rank of every pair that merges into it.
    """

    def __init__(self, model: bytes):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = library.get_piece_size()
        special = [library.is_control(i) or library.is_unknown(i) or library.is_byte(i) or library.is_unused(i) for i in range(size)]
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = np.flatnonzero(~np.array(special))
        score = np.array([library.get_score(int(i)) for i in plain])
        self.ids = plain[np.lexsort((plain, -score))].astype(np.int32)  # by symbol
        symbol = {pieces[i]: n for n, i in enumerate(self.ids.tolist())}

        pairs = [(symbol[p[:k]], symbol[p[k:]], n) for p, n in symbol.items() for k in range(1, len(p)) if p[:k] in symbol and p[k:] in symbol]
        left, right, merged = np.array(pairs or np.zeros((0, 3)), np.int32).T
        self.pairs = PairTable(left, right, merged, len(symbol) + 1)
        # A symbol that can merge on with a better rank than its own must do so
        # before the next pair of its rank merges; most vocabularies have few.
        self.hasty = np.zeros(len(symbol) + 1, bool)
        self.hasty[left[merged < left]] = True
        self.hasty[right[merged < right]] = True

        self.characters = np.full(0x110000, len(symbol), np.int32)
        for piece, n in symbol.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = n
        fine = re.compile(FINE_UNITS.format("".join(c for c in symbol if len(c) == 1 and c.isalnum() and not c.isalpha() and not c.isdecimal())))
        whole = all(fine.fullmatch(p.replace(SPACE, " ")) for p in symbol if p)
        self.units = (fine if whole else COARSE_UNITS).findall
        self.bytes = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)

        surface = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else b"" if library.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        self.surface_lengths = np.fromiter(map(len, surface), np.int64, size)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths

    def merge(self, symbols: np.ndarray, unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge the symbols of all units; the symbols, units and first positions that remain, in order."""
        at = np.arange(len(symbols))
        done = []
        pair = self._pair_ranks(symbols, unit)
        while len(symbols):
            first = np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))
            sizes = np.diff(np.append(first, len(unit)))
            best = np.minimum.reduceat(pair, first)
            if (best == NO_RANK).any():
                ended = np.repeat(best == NO_RANK, sizes)
                done.append((symbols[ended], unit[ended], at[ended]))
                symbols, unit, at, pair = symbols[~ended], unit[~ended], at[~ended], pair[~ended]
                best, sizes = best[best != NO_RANK], sizes[best != NO_RANK]
                if not len(symbols):
                    break
            chosen = np.flatnonzero(pair == np.repeat(best, sizes))
            rank = pair[chosen]
            # In a run of overlapping pairs, every second one merges, from the left.
            run = np.concatenate([[True], np.diff(chosen) != 1])
            place = np.arange(len(chosen))
            keep = (place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0
            if self.hasty[rank].any():
                fresh = np.concatenate([[True], unit[chosen][1:] != unit[chosen][:-1]])
                keep &= fresh | ~self.hasty[rank]
            chosen, rank = chosen[keep], rank[keep]
            symbols[chosen] = rank
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[chosen] = True
            touched[np.maximum(chosen - 1, 0)] = True
            # The symbol before a merged pair may itself have been merged away.
            touched[np.maximum(chosen - 2, 0)] = True
            symbols, unit, at, pair, touched = symbols[stay], unit[stay], at[stay], pair[stay], np.flatnonzero(touched[stay])
            pair[touched] = self._pair_ranks(symbols, unit, touched)
        symbols, unit, at = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*done, strict=True) if done else ([], [], [])))
        order = np.argsort(at)
        return symbols[order], unit[order], at[order]

    def _pair_ranks(self, symbols: np.ndarray, unit: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, len(symbols) - 1)
        ranks = np.full(len(at), NO_RANK, np.int32)
        inside = np.flatnonzero((unit[after] == unit[at]) & (after != at))
        ranks[inside] = self.pairs.find(symbols[at[inside]], symbols[after[inside]])
        return ranks

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of ids of each text."""
        cut = [self.units(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        flat = list(chain.from_iterable(cut))
        number = dict(zip(dict.fromkeys(flat), count()))
        used = np.fromiter(map(number.__getitem__, flat), np.int64, len(flat))
        ids, lengths = self._encode_units(list(number))
        ends = np.concatenate([[0], np.cumsum(lengths[used])])[np.concatenate([[0], np.cumsum(counts)])]
        return ragged_take(ids, (np.cumsum(lengths) - lengths)[used], lengths[used]), np.diff(ends)

    def _encode_units(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(units).replace(" ", SPACE).encode("utf-32-le"), np.uint32)
        unit = np.repeat(np.arange(len(units)), np.fromiter(map(len, units), np.int64, len(units)))
        symbols, unit, at = self.merge(self.characters[points], unit)
        unknown = symbols == len(self.ids)
        if not unknown.any():
            return self.ids[symbols], np.bincount(unit, minlength=len(units))
        # Characters outside the vocabulary become the ids of their UTF-8 bytes.
        raw = [self.bytes[np.frombuffer(chr(p).encode(), np.uint8)] for p in points[at[unknown]].tolist()]
        lengths = np.ones(len(symbols), np.int64)
        lengths[unknown] = [len(r) for r in raw]
        out = np.repeat(self.ids[np.where(unknown, 0, symbols)], lengths)
        out[np.repeat(unknown, lengths)] = np.concatenate(raw)
        return out, np.bincount(unit, weights=lengths, minlength=len(units)).astype(np.int64)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts that the ids stand for, as the library decodes them."""
        ends = np.concatenate([[0], np.cumsum(self.surface_lengths[ids])])[np.concatenate([[0], np.cumsum(counts)])]
        raw = ragged_take(self.surface, self.surface_starts[ids], self.surface_lengths[ids]).tobytes()
        stops = np.cumsum(counts)
        texts = []
        for row, (start, end) in enumerate(zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True)):
            own = raw[start:end]
            try:
                texts.append((own[1:] if own[:1] == b" " else own).decode())
            except UnicodeDecodeError:  # ids that cut a character apart
                texts.append(self.library.decode(ids[stops[row] - counts[row] : stops[row]].tolist()))
        return texts


def codec(model: bytes) -> Codec:
    """The worker's codec for a model file's content, built once per process."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(model)
    return _codecs[key]


def _encode(model: bytes, add_end: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for part in slices(batches, "text"):
            ids, counts = own.encode(part.column("text").to_pylist())
            if add_end:
                ids, counts = np.insert(ids, np.cumsum(counts), own.library.eos_id()), counts + 1
            yield pa.RecordBatch.from_arrays([part.column("id"), list_array(ids, counts, pa.int32())], ["id", "ids"])

    return run


def encode(docs: DataFrame, model_path: str, add_end: bool = True, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Piece ids of every whole text: ``id_col`` and ``ids`` (array<int>), one row per input row.

    The ids equal those of the sentencepiece library, without sampling or a
    begin id; ``add_end`` appends the end id.  A null text is encoded as empty,
    repeated rows stay, and other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    coded = map_batches(texts, _encode(_model(model_path), add_end), f"id {kind}, ids array<int>")
    return coded.withColumnRenamed("id", id_col)


def _decode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                ids = part.column("ids")
                counts = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
                texts = own.decode(ids.flatten().to_numpy(), counts)
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, pa.array(texts, pa.string())], ["id", "ids", "decoded"])

    return run


def decode(coded: DataFrame, model_path: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Texts of piece ids: ``id_col``, ``ids_col`` and ``decoded``; null ids give an empty text."""
    rows = coded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, decoded string"
    return map_batches(rows, _decode(_model(model_path)), schema).withColumnsRenamed({"id": id_col, "ids": ids_col})


def _model(path: str) -> bytes:
    """The model file's content, after checking that this codec covers its settings."""
    model = Path(path).read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for probe in ("  two  spaces ", "ﬁ½　x"):
        if library.decode(library.encode(probe)) != probe.replace(SPACE, " "):
            raise ValueError(f"{path} normalises texts or has no byte pieces; only unnormalised BPE models are covered")
    return model
