"""Fill-in-the-middle examples, tokenizer alignment and toxicity against plain versions and held-out labels."""

from __future__ import annotations

import collections
import hashlib
import os
import re

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tidewater.llm import fill_in_middle, queries, token_alignment, toxicity
from tidewater.session import read_table

SCHEMA = "doc_id long, text string, id string, row string"
# Made-up texts: marks and special strings inside, scripts, white space at the ends, repeated and missing rows.
ODD = [None, "", " ", "\n\t", "one", " one", "one ", "a b", "a  b\n\nc ", "no<S>mark", "▁ x", "é漢 🎉 x y", "a<|endoftext|> <s> b", "x\xa0y " * 40, "ab " * 30_000]


def odd_rows(spark):
    rows = [(n, text, "x", None) for n, text in enumerate(ODD * 4)]
    return spark.createDataFrame([*rows, (7, "a b", "y", "z"), (None, "c d e", None, None)], SCHEMA)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_example(doc_id: int | None, text: str | None) -> tuple:
    text = text or ""
    digest = sha(f"42:{'' if doc_id is None else doc_id}")
    draws = [int(digest[n : n + 8], 16) for n in (0, 8, 16, 24)]
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_of_odd_texts(spark):
    found = fill_in_middle.restore_texts(fill_in_middle.fill_in_middle(odd_rows(spark))).collect()
    texts = [(r["doc_id"], r["text"]) for r in odd_rows(spark).collect()]
    assert [tuple(r)[:6] for r in found] == [(key, *plain_example(key, text)) for key, text in texts]
    assert [r["restored"] for r in found] == [text or "" for _, text in texts]
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("form", [fill_in_middle.PSM, fill_in_middle.SPM])
def test_every_pair_of_cuts_is_undone(form):
    text = b"ab cd<e"
    for first in range(len(text) + 1):
        for second in range(first, len(text) + 1):
            assert fill_in_middle.restore(fill_in_middle.rearrange(text, first, second, form), form) == text


def test_examples_of_documents(spark, sf0001):
    texts = read_table(spark, sf0001, "documents").collect()
    expected = {}
    for r in texts:
        *sizes, example = plain_example(r["doc_id"], r["text"])
        expected[r["doc_id"]] = (*sizes, sha(example), sha(r["text"] or ""))
    assert {r[0]: tuple(r)[1:] for r in queries.fill_in_middle_examples(spark, sf0001).collect()} == expected


PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTES = PRINTABLE + [b for b in range(256) if b not in PRINTABLE]
#: The byte behind each character of a byte-level vocabulary.
BYTE_OF = dict(zip([*map(chr, PRINTABLE), *map(chr, range(256, 324))], BYTES, strict=True))


def plain_alignment(texts: dict[int, str | None]) -> dict[int, tuple]:
    first = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=queries.tokenizer_file("piece_bpe_32k.model"))
    encoded, links = {}, collections.Counter()
    for key, text in texts.items():
        own = []
        if text:
            a = first.encode(" " + text, add_special_tokens=False)
            # Offsets count characters, so byte ends come from the decoded entries.
            a_bytes = [bytes(BYTE_OF[c] for c in t) for t in a.tokens]
            a_ids, b_ids = a.ids, second.encode(text)
            b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b_ids)]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a_ends, b_ends = np.cumsum(list(map(len, a_bytes))).tolist(), np.cumsum(list(map(len, b_bytes))).tolist()
                i = j = 0
                for end in sorted(set(a_ends) & set(b_ends)):
                    m, n = a_ends.index(end, i) + 1, b_ends.index(end, j) + 1
                    own.append((a_ids[i:m], b_ids[j:n]))
                    i, j = m, n
        encoded[key] = own
        links.update((a[-1], b[-1]) for a, b in own)
    best = collections.Counter()
    for (_, b), n in links.items():
        best[b] = max(best[b], n)
    out = {}
    for key, own in encoded.items():
        pairs = [(a[-1], b[-1]) for a, b in own]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in own)
        n_a, n_b = sum(len(a) for a, _ in own), sum(len(b) for _, b in own)
        out[key] = n_a, n_b, len(own), len(own), sum(links[p] == best[p[1]] for p in pairs), sum(links[p] for p in pairs), text
    return out


@pytest.mark.parametrize("frequent", [0, 5, 1 << 17])
def test_alignment_of_odd_texts(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    rows = odd_rows(spark).where("id = 'x'")
    files = queries.tokenizer_file("byte_bpe_50k.json"), queries.tokenizer_file("piece_bpe_32k.model")
    found = token_alignment.link_strengths(token_alignment.align_tokens(rows, *files)).collect()
    expected = plain_alignment({r["doc_id"]: r["text"] for r in rows.collect()})
    assert {r["doc_id"]: (r["n_a"], r["n_b"], r["n_links"], r["n_best"], r["count_sum"], r["groups"]) for r in found} == {k: (*v[:2], *v[3:]) for k, v in expected.items()}


def test_alignment_of_documents(spark, sf0001):
    expected = plain_alignment({r["doc_id"]: r["text"] for r in read_table(spark, sf0001, "documents").collect()})
    found = {r[0]: tuple(r)[1:] for r in queries.tokenizer_alignment(spark, sf0001).collect()}
    assert found == {key: (*own[:6], sha(own[6]) if own[6] else "") for key, own in expected.items()}


def test_overlapping_tokens_are_linked_by_their_shared_bytes():
    a = token_alignment.Rows(np.array([0, 2, 5]), np.arange(5))
    b = token_alignment.Rows(np.arange(6), np.array([0, 0, 0, 1, 1]))
    assert list(zip(*(x.tolist() for x in token_alignment.overlap_product(a, b)))) == [(0, 0, 2), (1, 0, 1), (1, 1, 2)]


def test_toxic_words_are_found_in_new_texts(spark):
    # Made-up texts: one of three unpleasant words marks the toxic ones.
    draw = np.random.default_rng(3)
    plain = ["".join(draw.choice(list("abdeginorst"), 6)) for _ in range(300)]
    rows = []
    for n in range(600):
        words = list(draw.choice(plain, 40))
        if n % 3 == 0:
            words[5] = words[25] = str(draw.choice(["scumbag", "worthless", "moronic"]))
        rows.append((n, " ".join(words), "x", "1" if n % 3 == 0 else "0"))
    docs = spark.createDataFrame([*rows, (None, None, None, None)], SCHEMA)
    model = toxicity.fit_toxicity(docs, docs.where("doc_id < 400 OR doc_id IS NULL"), label_col="row")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(docs, model).collect()}
    assert all((scores[n] >= 0.7) == (n % 3 == 0) for n in range(400, 600))
    assert scores[None] < 0.5


def test_toxicity_of_odd_texts_and_without_labels(spark):
    model = toxicity.fit_toxicity(odd_rows(spark), spark.createDataFrame([], "doc_id long, label int"))
    scored = toxicity.score_toxicity(odd_rows(spark), model).collect()
    assert len(scored) == 4 * len(ODD) + 2 and {r["score"] for r in scored} == {0.5}
    one_kind = toxicity.fit_toxicity(odd_rows(spark), spark.createDataFrame([(0, 0), (5, 0), (6, None), (None, 1)], "doc_id long, label int"))
    assert {r["score"] for r in toxicity.score_toxicity(odd_rows(spark), one_kind).collect()} == {0.0}


def test_held_out_toxic_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = queries.document_toxicity(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").collect()
    toxic, found = [r for r in scored if r["toxic"]], [r for r in scored if r["predicted"]]
    hits = sum(r["toxic"] for r in found)
    assert hits / len(toxic) > 0.75 and hits / len(found) > 0.9


def test_queries_of_empty_tables(spark, sf0001, tmp_dir):
    for name in ("documents", "labels"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    for query in (queries.fill_in_middle_examples, queries.tokenizer_alignment, queries.document_toxicity):
        assert query(spark, tmp_dir).count() == 0
