"""Encode texts with the tokenizers library, one distinct chunk at a time.

Corpora repeat their words, and byte pair encoding never merges across the
pieces that a tokenizer's pre-tokenizer cuts.  So a text is cut at white space
where that cannot change the result, each distinct chunk is encoded once by the
library, and a text's ids are put together from its chunks.  Most chunks are in
the tokenizer's normal form already; the library's model encodes their pieces
without normalising them again, which takes half the time.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import re
import unicodedata
from collections.abc import Callable
from itertools import chain, count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from tidewater.llm.batches import ragged_take

#: Distinct chunks a worker remembers before it starts afresh; it bounds memory only.
MEMO_CHUNKS = 700_000

#: Text bytes to encode at once; the library's results take many times their texts' memory.
ENCODED_BYTES = 2 << 20

#: Pieces that are encoded as one text.
LINES = 1000

#: A space or line end that touches other white space or an end of the text.
_TOUCHING_SPACE = re.compile(r"\s\s|^\s|\s$")

#: The pieces that the library's byte-level pre-tokenizer cuts.
BYTE_LEVEL_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_encoders: dict[str, ChunkEncoder] = {}


class ChunkEncoder:
    """Ids of whole texts, without added tokens, truncation or padding."""

    def __init__(self, definition: bytes):
        # Tasks keep all cores busy; the library's own threads would add memory and time to each.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_buffer(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        config = json.loads(definition)
        added = [t["content"] for t in config.get("added_tokens", [])]
        self.specials = [t.lower().encode() for t in added]
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)", re.IGNORECASE)
        self.cut, pattern = _cutter(config)
        self.pieces = regex.compile(pattern).findall if pattern else None
        # Encodes many pieces as the lines of one text, which costs less than a call's result for each.
        self.model = Tokenizer(self.tokenizer.model)
        by_line = pre_tokenizers.Split("\n", "isolated")
        self.model.pre_tokenizer = pre_tokenizers.Sequence([by_line, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.line_end = self.model.encode("\n").ids
        self._forget()

    def _forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.flat = np.zeros(0, np.uint32)
        self.starts = self.lengths = np.zeros(0, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and the number of ids of each text."""
        if len(self.memo) > MEMO_CHUNKS:
            self._forget()
        cut = self.cut(texts, self.specials)
        counts = cut.value_lengths().to_numpy()
        coded = cut.flatten().dictionary_encode()
        distinct = coded.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        known = np.fromiter(map(self.memo.get, distinct, repeat(-1)), np.int64, len(distinct))
        unseen = [distinct[i] for i in np.flatnonzero(known < 0).tolist()]
        if unseen:
            gc.disable()  # many small lists and no cycles: collections would take most of the time
            try:
                self._learn(unseen)
            finally:
                gc.enable()
            known[known < 0] = [self.memo[chunk] for chunk in unseen]
        chunks = known[coded.indices.to_numpy()]
        lengths = self.lengths[chunks]
        ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
        return ragged_take(self.flat, self.starts[chunks], lengths), np.diff(ends)

    def _learn(self, chunks: list[str]) -> None:
        pieces = [self.pieces(c) if self._is_normal(c) else () for c in chunks]
        plain = [n for n, own in enumerate(pieces) if own]
        rest = [n for n, own in enumerate(pieces) if not own]
        ids, lengths = self._piece_ids([p for own in pieces for p in own])
        more, rest_lengths = _encoded(self.tokenizer, [chunks[n] for n in rest])
        if plain:
            sizes = np.array([len(pieces[n]) for n in plain])
            lengths = np.add.reduceat(lengths, np.cumsum(sizes) - sizes)
        lengths = np.concatenate([lengths, rest_lengths])
        self.memo.update(zip((chunks[n] for n in chain(plain, rest)), range(len(self.memo), len(self.memo) + len(chunks)), strict=True))
        self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.flat = np.concatenate([self.flat, ids, more])

    def _is_normal(self, text: str) -> bool:
        """Whether normalising would change nothing and no added token can occur.

        Only for Latin letters, whose classes and cases all Unicode versions share.
        """
        if not self.pieces or len(self.line_end) != 1 or "\n" in text or self.added.search(text):
            return False
        if text.isascii():
            return self.cut is _space_opens_piece or text == text.lower()
        return max(text) < "\u0250" and (self.cut is _space_opens_piece or text == text.lower() and unicodedata.is_normalized("NFC", text))

    def _piece_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces one after the other, and their numbers; pieces that are known chunks aren't encoded again."""
        number = dict(zip(dict.fromkeys(pieces), count()))
        known = np.fromiter(map(self.memo.get, number, repeat(-1)), np.int64, len(number))
        ids, new = self._encode_pieces([p for p, at in zip(number, known.tolist(), strict=True) if at < 0])
        starts, lengths = np.zeros(len(number), np.int64), np.zeros(len(number), np.int64)
        starts[known >= 0], lengths[known >= 0] = self.starts[known[known >= 0]], self.lengths[known[known >= 0]]
        starts[known < 0], lengths[known < 0] = len(self.flat) + np.cumsum(new) - new, new
        used = np.fromiter(map(number.__getitem__, pieces), np.int64, len(pieces))
        return ragged_take(np.concatenate([self.flat, ids]), starts[used], lengths[used]), lengths[used]

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lines = ["\n".join([*pieces[n : n + LINES], ""]) for n in range(0, len(pieces), LINES)]
        ids, _ = _encoded(self.model, lines)
        ends = np.flatnonzero(ids == self.line_end[0])
        return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1


def _encoded(tokenizer: Tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    lengths = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths


def encoder(definition: bytes) -> ChunkEncoder:
    """The worker's encoder for a tokenizer file's content, built once per process."""
    key = hashlib.sha256(definition).hexdigest()
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = ChunkEncoder(definition)
    return _encoders[key]


def _whole(texts: list[str], specials: list[bytes]) -> pa.LargeListArray:
    return pa.LargeListArray.from_arrays(np.arange(len(texts) + 1), pa.array(texts, pa.large_string()))


def _white_space_dropped(texts: list[str], specials: list[bytes]) -> pa.ListArray:
    """For tokenizers that lower-case texts and drop white space."""
    raw = pa.array(texts, pa.large_string())
    lowered = pc.ascii_lower(raw)
    special = pa.repeat(False, len(texts))
    for own in specials:
        special = pc.or_(special, pc.match_substring(lowered, own))
    return pc.ascii_split_whitespace(pc.if_else(special, raw, lowered))


def _space_opens_piece(texts: list[str], specials: list[bytes]) -> pa.ListArray:
    """For byte-level tokenizers, where a single space belongs to the piece that it precedes."""
    # No UTF-8 text holds the byte 255, so it can mark the cuts.
    raw = [t.encode() if _TOUCHING_SPACE.search(t) else t.encode().replace(b"\n", b"\xff\n\xff").replace(b" ", b"\xff ") for t in texts]
    return pc.split_pattern(pa.array(raw, pa.large_binary()), b"\xff")


def _cutter(config: dict) -> tuple[Callable[[list[str], list[bytes]], pa.Array], str | None]:
    """How to cut texts, and the pattern of a chunk's pieces, where both are known to keep the results.

    Tokenizers of other kinds get whole texts.
    """
    before, normal = config.get("pre_tokenizer") or {}, config.get("normalizer") or {}
    first = before.get("pretokenizers", [before])[0]
    if first.get("type") == "Split" and first["behavior"] == "Removed" and first["invert"]:
        if [n["type"] for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]:
            return _white_space_dropped, first["pattern"].get("Regex")
    if first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"] and not normal:
        return _space_opens_piece, BYTE_LEVEL_PIECES
    return _whole, None
