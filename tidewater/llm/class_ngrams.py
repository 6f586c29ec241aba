"""Class-based bigram language model for scoring texts.

Exchange clustering moves each of the most frequent words to the class that
raises the likelihood of the class bigrams most, until no word moves.  Every
other word seen more than once then joins the class that makes its neighbours
likeliest.  A word's probability is that of its class after the class before,
times that of the word in its class.  Words seen once show how unknown words
behave, so both share a class; text ends have one of their own.

Counts cover the whole training corpus.  Words with their counts and classes stay
in Spark: only a fixed number of frequent words travels to the tasks, and all
others are joined to the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.batches import byte_texts, keyed_texts, list_array, map_batches, slices
from tidewater.operators.keywords import least_common_count
from tidewater.session import scratch_path

#: Words that the exchange moves, classes for all words, and words that travel to the tasks.
CLUSTERED = 1022
CLASSES = 32
FREQUENT = 1 << 17
SWEEPS = 20
#: Stands for the end of a text among the word hashes.
END = np.int64(-1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's lower-cased words and its end, and the number of these tokens."""
    words = [text.lower().split() for text in texts]
    counts = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.empty(int(counts.sum()), object)
    flat[:] = [w for own in words for w in own]
    hashes = pd.util.hash_array(flat, categorize=False).view(np.int64) if len(flat) else np.zeros(0, np.int64)
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", 32 << 20):
        words, n = np.unique(word_hashes(byte_texts(part.column("text")))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])


class WordTable:
    """Numbers of known words by hash; others get the number after the last."""

    def __init__(self, words: np.ndarray):
        self.order = np.argsort(words)
        self.words = words[self.order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.order[at], len(self.words))


def _bigrams(table: WordTable):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(table.words) + 1
        total = np.zeros(size * size, np.int64)
        for part in slices(batches, "text"):
            hashes, _ = word_hashes(byte_texts(part.column("text")))
            words = table.find(hashes)
            before = np.concatenate([table.find(np.array([END])), words[:-1]])
            total += np.bincount(before * size + words, minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return run


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(bigrams: np.ndarray, movable: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """Classes of all words of a bigram count matrix.

    Movable words start in turn in the first ``classes`` classes; every other
    word keeps a class of its own.
    """
    size = len(bigrams)
    own = np.zeros(size, np.int64)
    own[movable] = np.arange(len(movable)) % classes
    fixed = np.setdiff1d(np.arange(size), movable)
    own[fixed] = classes + np.arange(len(fixed))
    member = np.eye(classes + len(fixed))[own]
    after, before = bigrams @ member, bigrams.T @ member
    pairs = member.T @ after
    both = np.arange(classes)

    def change(word: int, sign: int, at: np.ndarray) -> None:
        """Add a word to class ``at`` of the pair counts, or take it away."""
        pairs[at] += sign * after[word]
        pairs[:, at] += sign * before[word]

    for _ in range(sweeps):
        moved = 0
        for word in movable:
            old = own[word]
            loop = bigrams[word, word]
            change(word, -1, old)
            pairs[old, old] += loop
            after[:, old] -= bigrams[:, word]
            before[:, old] -= bigrams[word]
            rows, columns = pairs[:classes] + after[word], pairs[:, :classes].T + before[word]
            gain = (_xlogx(rows) - _xlogx(pairs[:classes])).sum(1) + (_xlogx(columns) - _xlogx(pairs[:, :classes].T)).sum(1)
            corner = pairs[both, both]
            with_word = corner + after[word, :classes] + before[word, :classes] + loop
            gain += _xlogx(with_word) + _xlogx(corner) - _xlogx(rows[both, both]) - _xlogx(columns[both, both])
            # Wherever the word goes, its neighbours' classes keep their pairs with it.
            left, right = pairs[:classes].sum(1) + before[word, :classes], pairs[:, :classes].sum(0) + after[word, :classes]
            gain -= _xlogx(left + bigrams[word].sum()) - _xlogx(left) + _xlogx(right + bigrams[:, word].sum()) - _xlogx(right)
            new = int(gain.argmax())
            new = new if gain[new] > gain[old] + 1e-9 else old
            after[:, new] += bigrams[:, word]
            before[:, new] += bigrams[word]
            # Both now count the word's pairs with itself.
            change(word, 1, new)
            pairs[new, new] -= loop
            own[word] = new
            moved += new != old
        if not moved:
            break
    return own


def _neighbours(table: WordTable, classes: np.ndarray):
    """Every word outside ``table`` with the classes before and after each of its occurrences, a byte each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", 32 << 20):
            hashes, _ = word_hashes(byte_texts(part.column("text")))
            at = table.find(hashes)
            own = classes[at].astype(np.uint8)
            # Text ends are in the table, so that no other word is the last token; the first follows an end.
            other = np.flatnonzero(at == len(table.words))
            other = other[np.argsort(hashes[other])]
            sides = np.stack([own[other - 1], own[other + 1]], axis=1)
            words, n = np.unique(hashes[other], return_counts=True)
            offsets = np.concatenate([[0], 2 * np.cumsum(n)]).astype(np.int32)
            pairs = pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(offsets), pa.py_buffer(sides.tobytes())])
            yield pa.RecordBatch.from_arrays([pa.array(words), pairs], ["word", "sides"])

    return run


def _join_classes(between: np.ndarray, classes: int):
    """Count and class of each word, from rows of ``_neighbours`` sorted by word."""
    size = len(between)
    after = np.log(between / between.sum(axis=1, keepdims=True))[:classes].T
    before = np.log(between / between.sum(axis=0))[:, :classes]

    def rows(words: np.ndarray, fit: np.ndarray) -> pa.RecordBatch:
        n = fit[:, -1].astype(np.int64)
        own = np.where(n > 1, fit[:, :-1].argmax(axis=1), size - 1)
        return pa.RecordBatch.from_arrays([pa.array(words), pa.array(n), pa.array(own)], ["word", "n", "class"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, fit = np.zeros(0, np.int64), np.zeros((0, classes + 1))
        for part in slices(batches, "sides"):
            sides = part.column("sides").to_pylist()
            n = np.fromiter(map(len, sides), np.int64, len(sides)) // 2
            flat = np.frombuffer(b"".join(sides), np.uint8).reshape(-1, 2)
            row = np.repeat(np.arange(len(n)) * size, n)
            left, right = (np.bincount(row + flat[:, side], minlength=len(n) * size).reshape(-1, size) for side in (0, 1))
            words = np.concatenate([words, part.column("word").to_numpy()])
            fit = np.vstack([fit, np.column_stack([left @ before + right @ after, n])])
            starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            words, fit = words[starts], np.add.reduceat(fit, starts)
            yield rows(words[:-1], fit[:-1])
            # The next rows may hold more of the last word.
            words, fit = words[-1:], fit[-1:]
        yield rows(words, fit)

    return run


@dataclass(frozen=True)
class Vocabulary:
    """Counts and classes of frequent words, and the folder that holds those of all others."""

    frequent: WordTable
    counts: np.ndarray
    classes: np.ndarray
    unknown: int
    path: str


@dataclass(frozen=True)
class ClassModel:
    """The words with their classes, and log10 probabilities of classes and totals of their words."""

    vocabulary: Vocabulary
    end_class: int
    transitions: np.ndarray
    emission_totals: np.ndarray
    tokens: int
    words: int


def _look_up(vocabulary: Vocabulary):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.append(np.log10(vocabulary.counts + 0.5), 0)
        known = np.append(vocabulary.classes, vocabulary.unknown).astype(np.uint8)
        row = TaskContext.get().partitionId() << 40
        for part in slices(batches, "text"):
            hashes, counts = word_hashes(byte_texts(part.column("text")))
            first = np.cumsum(counts) - counts
            at = vocabulary.frequent.find(hashes)
            rare = at == len(vocabulary.counts)
            classes = known[at].tobytes()
            columns = {
                "row": np.arange(row, row + len(counts)),
                "id": part.column("id"),
                "n_tokens": counts,
                "classes": pa.array([classes[a : a + n] for a, n in zip(first.tolist(), counts.tolist(), strict=True)], pa.binary()),
                "count_score": np.add.reduceat(logs[at], first),
                "rare": list_array(hashes[rare], np.add.reduceat(rare.astype(np.int64), first), pa.int64()),
                "places": list_array((np.arange(len(hashes)) - np.repeat(first, counts))[rare], np.add.reduceat(rare.astype(np.int64), first), pa.int64()),
            }
            row += len(counts)
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    return run


def _classified(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text's token classes, a byte each, without those of rare words, which ``placed`` lists as place * 256 + class."""
    spark = texts.sparkSession
    schema = f"row bigint, id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, classes binary, count_score double, rare array<bigint>, places array<bigint>"
    path = scratch_path(spark, "text-classes")
    map_batches(texts, _look_up(vocabulary), schema).write.parquet(path)  # also fixes the row numbers
    found = spark.read.parquet(path)
    rare = found.select("row", F.explode(F.arrays_zip("rare", "places")).alias("r")).select("row", F.col("r.rare").alias("word"), F.col("r.places").alias("place"))
    rare = rare.join(spark.read.parquet(vocabulary.path), "word", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_score"),
        F.count_if(F.col("n").isNull()).alias("unknown"),
        # Unknown words and those seen once have their class already.
        F.collect_list(F.when(F.col("class") != vocabulary.unknown, F.col("place") * 256 + F.col("class"))).alias("placed"),
    )
    return found.drop("rare", "places").join(rare, "row", "left").select(
        "id",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0))).alias("n_known"),
        (F.col("count_score") + F.coalesce("rare_score", F.lit(0.0))).alias("count_score"),
        "classes",
        F.coalesce("placed", F.array().cast("array<bigint>")).alias("placed"),
    )


def _token_classes(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Classes of all tokens of the texts, and where each text starts."""
    counts = part.column("n_tokens").to_numpy()
    first = np.cumsum(counts) - counts
    classes = np.frombuffer(b"".join(part.column("classes").to_pylist()), np.uint8).astype(np.int64)
    placed = part.column("placed")
    flat = placed.flatten().to_numpy()
    classes[np.repeat(first, placed.value_lengths().to_numpy()) + (flat >> 8)] = flat & 255
    return classes, first


def _class_bigrams(end_class: int, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for part in slices(batches, "classes"):
            classes, _ = _token_classes(part)
            total += np.bincount(np.concatenate([[end_class], classes[:-1]]) * size + classes, minlength=size * size)
        pairs = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(total[pairs])], ["pair", "n"])

    return run


def _pair_matrix(pairs: DataFrame, size: int) -> np.ndarray:
    """The summed counts of ``pair`` numbers as a square matrix."""
    total = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(size * size)
    out[total["pair"].to_numpy(np.int64)] = total["n"]
    return out.reshape(size, size)


def fit_class_model(training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> ClassModel:
    """Count words, give each a class and estimate class bigrams on all texts of ``training``."""
    spark = training.sparkSession
    keyed = keyed_texts(training, id_col, text_col)
    texts = keyed.select("text")
    counts = map_batches(texts, _word_counts, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = np.array(counts.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(CLUSTERED + 1).toPandas(), np.int64).reshape(-1, 2)
    if not len(top):
        top = np.array([[END, 0]])
    table = WordTable(top[:, 0])
    size = len(top) + 1
    bigrams = _pair_matrix(map_batches(texts, _bigrams(table), "pair bigint, n bigint"), size)
    own = exchange(bigrams, np.flatnonzero(top[:, 0] != END), CLASSES)
    end_class, unknown = int(own[0]), int(own[-1])
    member = np.eye(unknown + 1)[own]

    path = scratch_path(spark, "word-classes")
    sides = map_batches(texts, _neighbours(table, own), "word bigint, sides binary").repartition("word").sortWithinPartitions("word")
    map_batches(sides, _join_classes(member.T @ bigrams @ member + 0.5, CLASSES), "word bigint, n bigint, class bigint").write.parquet(path)
    others = spark.read.parquet(path)
    # Only words above a count that few words reach leave their tasks.
    more = others.where(F.col("n") >= least_common_count(others, FREQUENT, "n"))
    more = np.array(more.orderBy(F.desc("n"), "word").toPandas(), np.int64).reshape(-1, 3)
    frequent = np.vstack([np.column_stack([top, own[:-1]]), more])
    frequent = frequent[frequent[:, 1] > 0]  # no text, no text end
    vocabulary = Vocabulary(WordTable(frequent[:, 0]), frequent[:, 1], frequent[:, 2], unknown, path)

    between = _pair_matrix(map_batches(_classified(keyed, vocabulary), _class_bigrams(end_class, unknown + 1), "pair bigint, n bigint"), unknown + 1) + 0.5
    # Each class keeps half a count for every word of it; the last one also for all unknown words.
    mass = np.bincount(own[:-1], top[:, 1] + 0.5, unknown + 1)
    tokens, words = int(top[:, 1].sum()), int((top[:, 1] > 0).sum())
    for kind, n, different in others.groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        mass[kind] += n + 0.5 * different
        tokens, words = tokens + n, words + different
    mass[unknown] += 0.5
    return ClassModel(vocabulary, end_class, np.log10(between / between.sum(axis=1, keepdims=True)), np.log10(np.maximum(mass, 0.5)), tokens, words)


def _score(model: ClassModel):
    """Adds to the words' counts what their classes give."""
    transitions, totals, end_class = model.transitions, model.emission_totals, model.end_class

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "classes"):
            classes, first = _token_classes(part)
            before = np.concatenate([[end_class], classes[:-1]])
            score = np.add.reduceat(transitions[before, classes] - totals[classes], first) + part.column("count_score").to_numpy()
            columns = [part.column(name) for name in ("id", "n_tokens", "n_known", "count_score")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(score)], ["id", "n_tokens", "n_known", "count_score", "score"])

    return run


def score_texts(docs: DataFrame, model: ClassModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probabilities of every whole text: ``id_col``, ``n_tokens``, ``n_known``, ``score`` and ``unigram_score``.

    ``n_known`` counts tokens that the training texts hold.  ``unigram_score``
    uses the words' smoothed counts alone.  A text's perplexity is
    ``10 ** (-score / n_tokens)``.  A null or empty text is its end alone,
    repeated rows stay, and other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, n_tokens bigint, n_known bigint, count_score double, score double"
    return map_batches(_classified(texts, model.vocabulary), _score(model), schema).select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        "score",
        (F.col("count_score") - F.col("n_tokens") * float(np.log10(model.tokens + 0.5 * (model.words + 1)))).alias("unigram_score"),
    )
