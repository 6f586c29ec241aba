"""Tokenizers: ids equal those of their libraries, and files give back what was written."""

from __future__ import annotations

import os
import random
import subprocess
import sys
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import sentence_pieces, token_counts, token_files
from tidewater.llm.chunk_encoder import ChunkEncoder

SCHEMA = "doc_id long, text string, ids string"


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Made-up texts that mix words, white space, scripts and special strings."""
    draw = random.Random(5)
    odd = ["", " ", "  a", "a  b", "▁x ▁", "<s></s><0x41>", "a" * 50, "\t\n\n x\r\n", "日本 🎉 ok", "a<|endoftext|> b", "A<|ENDOFTEXT|>", "it's WE'LL", "x\xa0 y", "x² 3²."]
    return odd + ["".join(draw.choice("ab the\n .,()_19é漢▁Çñ") for _ in range(draw.randint(1, 80))) for _ in range(400)]


def split(ids: np.ndarray, counts: np.ndarray) -> list[list[int]]:
    return [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]


def test_pieces_equal_the_library(texts):
    model = path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        codec = sentence_pieces.Codec(file.read())
    ids, counts = codec.encode(texts)
    want = library.encode(texts)
    assert split(ids, counts) == want
    assert codec.decode(ids, counts) == [library.decode(own) for own in want]


def test_pieces_of_cut_characters_decode_as_in_the_library():
    model = path("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as file:
        codec = sentence_pieces.Codec(file.read())
    ids = library.encode("🎉")[:-1]
    assert codec.decode(np.array(ids), np.array([len(ids)])) == [library.decode(ids)]


def test_encode_and_decode_tables(spark):
    rows = [(1, None, "x"), (2, "", "y"), (3, "The cat  sat.\n", "z"), (3, "The cat  sat.\n", "z"), (None, "é", "w")]
    model = path("piece_bpe_32k.model")
    coded = sentence_pieces.encode(spark.createDataFrame(rows, SCHEMA), model)
    found = sentence_pieces.decode(coded, model).collect()
    assert sorted(r["decoded"] for r in found) == ["", "", "The cat  sat.\n", "The cat  sat.\n", "é"]
    assert all(r["ids"][-1] == 2 for r in found)
    assert sentence_pieces.encode(spark.createDataFrame([], SCHEMA), model).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_equal_whole_texts(name, texts):
    with open(path(name), "rb") as file:
        ids, counts = ChunkEncoder(file.read()).encode(texts)
    assert split(ids, counts) == [e.ids for e in Tokenizer.from_file(path(name)).encode_batch(texts, add_special_tokens=False)]


def test_encoding_starts_no_threads_of_its_own():
    script = """
import os, sys
from tidewater.llm.chunk_encoder import ChunkEncoder
with open(sys.argv[1], "rb") as file:
    encoder = ChunkEncoder(file.read())
before = len(os.listdir("/proc/self/task"))
encoder.encode([f"word{n}  and x{n}" for n in range(5000)])
print(len(os.listdir("/proc/self/task")) - before)
"""
    env = {k: v for k, v in os.environ.items() if k not in ("TOKENIZERS_PARALLELISM", "RAYON_NUM_THREADS")}
    env["PYTHONPATH"] = os.pathsep.join(filter(None, sys.path))
    found = subprocess.run([sys.executable, "-c", script, path("byte_bpe_50k.json")], env=env, capture_output=True, text=True, check=True)
    assert found.stdout.strip() == "0"


def test_counts_come_from_the_cache_when_known(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "one two", "x"), (2, "one two", "x"), (3, None, "x"), (None, "three", "x")], SCHEMA)
    cache = f"{tmp_dir}/cache"
    first = token_counts.count_tokens(docs, path("byte_bpe_50k.json"), cache).collect()
    assert sorted((r["doc_id"] or 0, r["n_bytes"], r["n_tokens"]) for r in first) == [(0, 5, 1), (1, 7, 2), (2, 7, 2), (3, 0, 0)]
    assert spark.read.parquet(cache).count() == 3
    again = token_counts.count_tokens(docs.union(docs), path("byte_bpe_50k.json"), cache)
    assert again.count() == 8
    assert spark.read.parquet(cache).count() == 3


@pytest.mark.parametrize("high", [1, 2, 200, 49408, 2**32])
def test_blocks_give_back_their_ids(high):
    ids = np.random.default_rng(0).integers(0, high, 1000).astype(np.uint32)
    ids[::50] = 2**32 - 1
    payload, starts = token_files.pack_blocks(ids)
    assert (token_files.unpack_blocks(payload, starts)[:1000] == ids).all()
    assert (token_files.unpack_blocks(payload, starts[1:2]) == ids[256:512]).all()


def test_token_files_hold_documents_in_order(spark, tmp_dir):
    rows = [(n, f"text {n} with {'many ' * (n % 7)}words", "x") for n in range(50)] + [(60, None, "x"), (3, "again", "x")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    name = path("word_bpe_49k.json")
    token_files.write_token_files(docs, name, f"{tmp_dir}/ids", end_id=1)
    found = token_files.read_token_files(spark, f"{tmp_dir}/ids").orderBy("start").collect()
    assert [r["id"] for r in found] == sorted(r[0] for r in rows)
    assert [r["start"] for r in found] == [0, *np.cumsum([r["n_tokens"] for r in found])[:-1].tolist()]
    library = Tokenizer.from_file(name)
    want = sorted((key, [*library.encode(text or "", add_special_tokens=False).ids, 1]) for key, text, _ in rows)
    assert sorted((r["id"], r["token_ids"]) for r in found) == want
    sums = {(r["id"], r["start"]): r["ids_crc32"] for r in token_files.token_file_checksums(spark, f"{tmp_dir}/ids").collect()}
    assert sums == {(r["id"], r["start"]): zlib.crc32(np.array(r["token_ids"], "<u4").tobytes()) for r in found}
