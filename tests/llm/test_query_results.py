"""Results of whole queries on small tables with odd rows, against plain versions of what they count."""

from __future__ import annotations

import collections
import hashlib
import re
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.test_corpus import plain_spans
from tidewater.llm import queries

#: Made-up texts: none, empty, only white space, repeated, with contact data, special strings and one of a million characters.
TEXTS = {
    1: None,
    2: "",
    3: " \n\t ",
    4: "The cat sat on the mat.\nThe cat sat on the mat.\n",
    5: "The cat sat on the mat.\nThe cat sat on the mat.\n",
    6: "Mail ab.c@x.example.com or +1 (555) 555-0100, from 10.0.0.1 with 4111 1111 1111 1111.",
    7: "<s>日本 🎉</s> <|endoftext|> é ▁ x\xa0y #a $b",
    8: " ".join(f"word{n % 5000}" for n in range(110_000)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """A folder with a ``documents`` table that holds one row twice and columns named like those of the operators."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(key, text, "id", "digest", 1) for key, text in TEXTS.items()]
    spark.createDataFrame([*rows, rows[3]], "doc_id long, text string, id string, digest string, n_tokens int").write.parquet(f"{path}/documents.parquet")
    return path


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def results(rows, *columns: str) -> list[tuple]:
    return sorted(tuple(row[c] for c in ("doc_id", *columns)) for row in rows.collect())


def expected(row) -> list[tuple]:
    return sorted((key, *row(TEXTS[key] or "")) for key in [*TEXTS, 4])


def test_sentence_pieces(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))

    def row(text: str) -> tuple:
        ids = library.encode(text, add_eos=True)
        return len(ids), digest(" ".join(map(str, ids))), digest(library.decode(ids))

    assert results(queries.sentence_piece_digests(spark, folder), "n_tokens", "ids_sha256", "decoded_sha256") == expected(row)


def test_personal_data(spark, folder):
    def row(text: str) -> tuple:
        spans = plain_spans(text)
        kinds = collections.Counter(kind for kind, _, _ in spans)
        return *(kinds[kind] for kind in ("email", "ip", "card", "phone")), digest(",".join(f"{kind}:{start}:{end}" for kind, start, end in spans))

    found = queries.personal_data_spans(spark, folder)
    assert results(found, "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == expected(row)
    assert {r["doc_id"]: r["n_spans"] for r in found.collect()} == {key: 4 * (key == 6) for key in TEXTS}


def test_quality_rules(spark, folder):
    def row(text: str) -> tuple:
        words = text.encode().split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = collections.Counter(windows)
        repeated = len({n + k for n, window in enumerate(windows) if times[window] > 1 for k in range(3)})
        lines = [line for line in text.split("\n") if line.encode().split()]
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        return len(words), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed

    assert results(queries.rule_based_quality(spark, folder), "n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected(row)


def test_token_counts(spark, folder):
    library = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))

    def row(text: str) -> tuple:
        n = len(library.encode(text, add_special_tokens=False).ids)
        return len(text.encode()), n, n > 512

    assert results(queries.document_token_counts(spark, folder), "n_bytes", "n_tokens", "over_limit") == expected(row)


def test_token_files(spark, folder):
    library = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json"))
    want, start = [], 0
    for key in sorted([*TEXTS, 4]):
        ids = [*library.encode(TEXTS[key] or "", add_special_tokens=False).ids, 1]
        want.append((key, start, len(ids), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in ids))))
        start += len(ids)
    assert results(queries.token_file_index(spark, folder), "start", "n_tokens", "ids_crc32") == want


def test_benchmark_passages(spark, folder):
    # Made-up items: a passage with its case and marks changed, a short one, one that no text holds, and one without words.
    items = {"a": "THE CAT, sat on the mat; the cat sat on the mat", "b": "from 10", "c": "the cat sat there", "d": "..."}
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.mode("overwrite").parquet(f"{folder}/benchmark.parquet")

    def words(text: str) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))

    def row(text: str) -> tuple:
        own, hit, names = words(text), set(), []
        for name, item in items.items():
            window = words(item)
            places = [n for n in range(len(own) - len(window) + 1) if window and own[n : n + len(window)] == window]
            hit |= {n + k for n in places for k in range(len(window))}
            names += [name] if places else []
        return len(own), len(hit), len(names), digest(",".join(names)), bool(hit) and 20 * len(hit) >= len(own)

    assert results(queries.benchmark_contamination(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected(row)
