"""Language identification with a blended-spectrum string kernel.

Two texts are alike when they share n-grams of UTF-8 bytes: for each n from 1 to 3,
the kernel is the cosine of the texts' n-gram presence vectors, and the blend is
their mean.  A Nyström map over landmark texts makes the kernel a short vector,
and ridge regression learns one language against the rest on it.  Since the
kernel is linear in the presence vectors, landmarks, map and weights multiply
into one matrix, and a batch of texts is scored by one product.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.batches import byte_texts, keyed_texts, map_batches, slices

UNKNOWN = "und"
#: Texts learned from for each language, drawn by a hash of their id.
SAMPLE_PER_LANGUAGE = 600
LANDMARKS = 400
RIDGE = 1e-2
#: Slots for the n-grams of each length; they are hashed over UTF-8 bytes.
SLOTS = 4096
ROWS = 256

#: Letters, and a few characters that count as word characters without being letters, such as ².
_WORD = re.compile(r"[^\W\d_]")
_LETTER_BYTES = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def presence(texts: list[bytes]) -> np.ndarray:
    """One row of scaled n-gram presence for each text; products of rows are kernel values."""
    out = np.zeros((len(texts), 3, SLOTS), np.float32)
    for row, text in enumerate(texts):
        one = _LETTER_BYTES[np.frombuffer(text, np.uint8)]
        two = one[:-1] * np.uint32(257) + one[1:]
        three = two[:-1] * np.uint32(257) + one[2:]
        for n, grams in enumerate((one, two, three)):
            out[row, n, (grams * np.uint32(2654435761)) >> np.uint32(20)] = 1
    out /= np.sqrt(np.maximum(out.sum(axis=2, keepdims=True), 1) * 3)
    return out.reshape(len(texts), -1)


def has_letter(text: str) -> bool:
    return any(found[0].isalpha() for found in _WORD.finditer(text))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its score from 0 to 1."""
        names, scores = [], np.zeros(len(texts))
        for start in range(0, len(texts), ROWS):
            part = texts[start : start + ROWS]
            found = presence(part) @ self.weights if self.languages else np.zeros((len(part), 1))
            best = found.argmax(axis=1)
            scores[start : start + ROWS] = np.clip(found[np.arange(len(part)), best], 0, 1)
            for row, text in enumerate(part):
                known = self.languages and has_letter(text.decode())
                names.append(self.languages[best[row]] if known else UNKNOWN)
                if not known:
                    scores[start + row] = 0
        return names, scores


def fit_languages(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from at most ``sample`` texts of each language; rows without text or language are ignored, and a repeated id gives one text."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("id").isNotNull())
    # Ids are ranked without their texts; then a few thousand ids fetch the texts.  Of a language
    # with many ids, only the share with the lowest hashes is ranked, which holds the whole sample.
    share = F.broadcast(rows.groupBy("lang").agg((F.lit(2 * sample + 1000) / F.approx_count_distinct("id")).alias("share")))
    place = F.xxhash64("id") / F.lit(2.0**64) + 0.5
    low = rows.select("id", "lang").join(share, "lang").where(place <= F.col("share"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id"))
    chosen = low.withColumn("rank", rank).where(F.col("rank") <= sample).select("id").distinct()
    texts = rows.join(F.broadcast(chosen), "id").groupBy("id", "lang").agg(F.min("text").alias("text")).collect()
    texts = sorted((r for r in texts if has_letter(r["text"])), key=lambda r: (r["id"], r["lang"], r["text"]))
    languages = sorted({r["lang"] for r in texts})
    if not languages:
        return LanguageModel([], np.zeros((3 * SLOTS, 1), np.float32))
    x = presence([r["text"].encode() for r in texts])
    targets = np.array([[float(r["lang"] == name) for name in languages] for r in texts])
    landmarks = x[np.random.default_rng(0).permutation(len(x))[:LANDMARKS]]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    to_features = vectors[:, keep] / np.sqrt(values[keep])
    mapped = (x @ landmarks.T) @ to_features
    balance = 1 / targets.sum(axis=0)[targets.argmax(axis=1)]
    weighted = mapped * (balance * len(x) / len(languages))[:, None]
    solved = np.linalg.solve(weighted.T @ mapped + RIDGE * np.eye(mapped.shape[1]), weighted.T @ targets)
    return LanguageModel(languages, (landmarks.T @ (to_features @ solved)).astype(np.float32))


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            names, scores = model.predict(byte_texts(part.column("text")))
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(names, pa.string()), pa.array(scores)], ["id", "lang_pred", "score"])

    return run


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` of every whole text; ``und`` and 0 for texts without letters.

    Null texts have no letters, repeated rows stay, and other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    return map_batches(texts, _predict(model), schema).withColumnRenamed("id", id_col)
