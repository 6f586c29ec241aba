"""Toxicity by compression distance.

Two zstandard dictionaries are trained: one on words that toxic texts hold far
more often than ordinary ones, the other on the words of ordinary texts.  A text
is cut into windows of one word each.  A window speaks for toxicity when the
toxic dictionary covers all of it, so that it shrinks to almost nothing, and
shrinks it further than the ordinary dictionary does.  Labelled texts decide how
short and how much shorter, and turn the share of such windows into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import product

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import keyed_texts, map_batches, slices
from tidewater.llm.quality_classifier import isotonic

#: Texts of each label that a model learns from, about; a hash of their ids draws them.
SAMPLE_PER_LABEL = 3000
#: A toxic text's word is learned when toxic texts hold it this many times as often as ordinary ones would lead one to expect.
EXCESS = 4
TOXIC_BYTES, ORDINARY_BYTES = 8 << 10, 64 << 10
#: Weighted words that a dictionary is trained on at most; a larger number is scaled down.
TRAINING_WORDS = 400_000
#: Marks around each window, so that a part of a longer word is not taken for a word.
OPEN, CLOSE = b"(((", b")))"
#: Ends every window.  Both dictionaries hold it; without it a window would be too short to be compressed at all.
TAIL = b"0123456789abcdefghijklmn"
#: Letters without a break are cut into windows of this many bytes.
WINDOW_BYTES = 64
#: Windows added to each text's own, so that one window in a short text weighs little.
SMOOTHING = 60
#: How many bytes above the shortest window, and how many below the ordinary length, the calibration tries.
ABOVE_SHORTEST, BELOW_ORDINARY = (0, 1, 2, 3), (1, 2, 3, 4, 5)
#: Distinct windows a worker remembers before it starts afresh; it bounds memory only.
MEMO_WINDOWS = 400_000

_LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def windows(text: str) -> list[bytes]:
    """The runs of letters of a text, lower-cased."""
    words = text.lower().encode().translate(_LETTERS).split()
    if words and len(max(words, key=len)) > WINDOW_BYTES:
        return [word[n : n + WINDOW_BYTES] for word in words for n in range(0, len(word), WINDOW_BYTES)]
    return words


def train_dictionary(words: dict[bytes, int], size: int) -> bytes:
    """A dictionary of at most about ``size`` bytes for words with the given weights; few words are a dictionary themselves."""
    marked = {OPEN + word + CLOSE: n for word, n in words.items()}
    if sum(map(len, marked)) <= size:
        return b"".join(sorted(marked, key=lambda w: (marked[w], w)))
    names = sorted(marked)
    weights = np.array([marked[w] for w in names], float)
    copies = np.maximum(1, weights * min(100, TRAINING_WORDS / weights.sum())).astype(int)
    order = np.random.default_rng(0).permutation(np.repeat(np.arange(len(names)), copies)).tolist()
    lines = [b"".join(names[i] for i in order[n : n + 8]) for n in range(0, len(order), 8)]
    return zstandard.train_dictionary(size, lines, k=40, d=8).as_bytes()


@dataclass
class ToxicityModel:
    """Both dictionaries, the calibrated thresholds, and the probability for each share of toxic windows."""

    toxic: bytes
    ordinary: bytes
    longest: int = 0
    gain: int = 1
    shares: np.ndarray = field(default_factory=lambda: np.array([0.0]))
    levels: np.ndarray = field(default_factory=lambda: np.array([0.5]))

    def lengths(self, words: list[bytes]) -> np.ndarray:
        """Compressed length of each window with the toxic and with the ordinary dictionary."""
        found = []
        for content in (self.toxic, self.ordinary):
            # As plain content the dictionary brings no letter frequencies: only repeated strings shorten a window.
            known = zstandard.ZstdCompressionDict(content + TAIL, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            press = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False).compress
            found.append([len(press(OPEN + word + CLOSE + TAIL)) for word in words])
        return np.array(found, np.int64).reshape(2, -1)

    def is_toxic(self, words: list[bytes]) -> np.ndarray:
        toxic, ordinary = self.lengths(words)
        return (toxic <= self.longest) & (ordinary - toxic >= self.gain)

    def scores(self, share: np.ndarray) -> np.ndarray:
        return np.interp(share, self.shares, self.levels)


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word, how many ordinary and how many toxic texts of the task hold it."""
    counts = Counter(), Counter()
    for part in slices(batches, "text"):
        for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist(), strict=True):
            counts[label].update(set(windows(text)))
    words = list(counts[0] | counts[1])
    columns = [pa.array(words, pa.binary()), *(pa.array([own[w] for w in words], pa.int64()) for own in counts)]
    yield pa.RecordBatch.from_arrays(columns, ["word", "ordinary", "toxic"])


def _choices(model: ToxicityModel, shortest: int):
    """For each text, the share of toxic windows under every pair of thresholds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = []
            for text in part.column("text").to_pylist():
                own = Counter(windows(text))
                n = np.array(list(own.values()), float)
                toxic, ordinary = model.lengths(list(own))
                hits = [n[(toxic <= shortest + a) & (ordinary - toxic >= b)].sum() for a, b in product(ABOVE_SHORTEST, BELOW_ORDINARY)]
                rows.append(np.array(hits) / (n.sum() + SMOOTHING))
            yield pa.RecordBatch.from_arrays([part.column("label"), pa.array(rows, pa.list_(pa.float64()))], ["label", "shares"])

    return run


def _best_cut(share: np.ndarray, label: np.ndarray) -> float:
    """The best F1 that any threshold on ``share`` gives."""
    order = np.argsort(-share, kind="stable")
    last = np.append(np.diff(share[order]) != 0, True)  # equal shares fall on one side
    found = np.cumsum(label[order])
    return float((2 * found / (np.arange(1, len(label) + 1) + label.sum()))[last].max())


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label", sample: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Learn from about ``sample`` whole texts of each label (1 toxic, 0 ordinary).

    ``labels`` has the ids of labelled texts.  It is drawn from before it meets the
    texts, so that only the drawn texts leave their place.  Rows without an id or
    a label count for nothing and a null text is empty.  Without labelled rows
    every text scores one half.
    """
    rows = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return ToxicityModel(b"", b"")
    rate = F.when(F.col("label") == 1, sample / sizes.get(1, 1)).otherwise(sample / sizes.get(0, 1))
    chosen = rows.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < rate * (1 << 30))  # some 2 * sample ids
    drawn = keyed_texts(docs, id_col, text_col).join(F.broadcast(chosen), "id").select("text", "label")

    counts = map_batches(drawn, _count_texts, "word binary, ordinary bigint, toxic bigint")
    # Words of a single text say nothing; most different words are such.
    counts = counts.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).where("ordinary + toxic > 1")
    table = counts.orderBy("word").toPandas()
    texts = [min(sample, sizes.get(label, 0)) for label in (0, 1)]
    expected = (table["ordinary"] + 1) * (texts[1] / (texts[0] + 1))
    excess = table[table["toxic"] >= EXCESS * expected + 2]
    common = table[table["ordinary"] > 0]
    model = ToxicityModel(
        train_dictionary(dict(zip(map(bytes, excess["word"]), excess["toxic"])), TOXIC_BYTES),
        train_dictionary(dict(zip(map(bytes, common["word"]), common["ordinary"])), ORDINARY_BYTES),
    )
    shortest = int(model.lengths([bytes(w) for w in excess["word"]] or [b""])[0].min())
    tried = map_batches(drawn, _choices(model, shortest), "label int, shares array<double>").toPandas()
    if not len(tried):
        return model
    label, shares = tried["label"].to_numpy(float), np.array(tried["shares"].tolist())
    best = int(np.argmax([_best_cut(own, label) for own in shares.T]))
    above, model.gain = list(product(ABOVE_SHORTEST, BELOW_ORDINARY))[best]
    model.longest = shortest + above

    # Draws differ from the table in their mix of labels; weights restore it.
    weight = np.array([sizes.get(n, 0) / max(1, (label == n).sum()) for n in (0, 1)])[label.astype(int)]
    model.shares, place = np.unique(shares[:, best], return_inverse=True)
    total = np.bincount(place, weight)
    model.levels = isotonic(np.bincount(place, weight * label) / total, total)
    return model


def _predict(model: ToxicityModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo: dict[bytes, bool] = {}
        for part in slices(batches, "text"):
            cut = [windows(text) for text in part.column("text").to_pylist()]
            fresh = list(set().union(*cut).difference(memo))
            memo.update(zip(fresh, model.is_toxic(fresh).tolist(), strict=True))
            hits = np.fromiter((sum(map(memo.__getitem__, own)) for own in cut), np.int64, len(cut))
            sizes = np.fromiter(map(len, cut), np.int64, len(cut))
            scores = model.scores(hits / (sizes + SMOOTHING))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(sizes), pa.array(hits), pa.array(scores)], ["id", "n_windows", "n_toxic", "score"])
            if len(memo) > MEMO_WINDOWS:
                memo.clear()

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_windows``, ``n_toxic`` and ``score``, the probability of label 1, of every whole text.

    A null text is empty and scores as a text without toxic windows; repeated
    rows stay, and other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_windows bigint, n_toxic bigint, score double"
    return map_batches(texts, _predict(model), schema).withColumnRenamed("id", id_col)
