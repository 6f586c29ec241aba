"""Corpus operators against brute force, and learned models against held-out rows."""

from __future__ import annotations

import collections
import math
import random
import re

import numpy as np
import pytest

import corpus_pipeline
from tidewater.llm import class_ngrams, decontamination, jaccard_join, language_id, personal_data, quality_classifier, queries, quality_rules
from tidewater.session import read_table

SCHEMA = "doc_id long, text string, items string"


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r["doc_id"]: r["text"] for r in read_table(spark, sf001, "documents").collect()}


def components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for key, text in texts.items():
        words = tuple((text or "").encode().lower().split())
        sets[key] = {words[n : n + 5] for n in range(max(1, len(words) - 4))} if words else set()
    root = {key: key for key in texts}

    def find(key: int) -> int:
        while root[key] != key:
            key = root[key]
        return key

    owners = collections.defaultdict(list)
    for key in sorted(sets):
        shared = collections.Counter(other for shingle in sets[key] for other in owners[shingle])
        for other, n in shared.items():
            if 100 * n >= 80 * (len(sets[key]) + len(sets[other]) - n):
                low, high = sorted((find(key), find(other)))
                root[high] = low
        for shingle in sets[key]:
            owners[shingle].append(key)
    return {key: (len(sets[key]), find(key)) for key in texts}


def grown_copies(count: int) -> dict[int, str | None]:
    """Made-up copies of copies, each with one more word changed, among rows without words."""
    draw = random.Random(1)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two  WORDS"}
    texts[5] = " ".join(f"w{draw.randrange(500)}" for _ in range(120))
    for key in range(6, count):
        words = texts[draw.randrange(5, key)].split()
        words[draw.randrange(len(words))] = f"n{key}"
        texts[key] = " ".join(words)
    return texts


@pytest.mark.parametrize("part", [4000, 30])
def test_near_duplicates_of_grown_copies(spark, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "PART_CLASSES", part)
    texts = grown_copies(250)
    found = jaccard_join.near_duplicates(spark.createDataFrame([(k, t, "x") for k, t in texts.items()], SCHEMA)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(texts)


def test_near_duplicates_of_documents(spark, sf001, documents):
    found = queries.near_duplicate_components(spark, sf001).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == components(documents)


def test_near_duplicates_of_no_rows(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("pass_words", [10, 1_000_000])
def test_benchmark_hits_equal_a_plain_search(spark, pass_words):
    draw = random.Random(2)
    items = {f"i{n}": " ".join(draw.choice("abcde") for _ in range(size)) for n, size in enumerate([0, 2, 4, 5, 9, 9])}
    texts = {n: ",".join(draw.choice("ABcde") for _ in range(draw.randint(0, 300))) for n in range(60)}
    benchmark = spark.createDataFrame([*items.items(), (None, "a b"), ("null", None)], "item_id string, text string")
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()] + [(99, None, "x")], SCHEMA)
    found = {r["doc_id"]: r for r in decontamination.benchmark_hits(docs, benchmark, window=5, pass_words=pass_words).collect()}
    assert found[99]["n_words"] == 0 and not found[99]["hits"]
    for key, text in texts.items():
        words, hit, names = text.lower().replace(",", " ").split(), set(), set()
        for name, item in items.items():
            own = item.split()
            for window in [own[n : n + 5] for n in range(max(1, len(own) - 4))] if own else []:
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(name)
        assert {p for h in found[key]["hits"] for p in range(h["start"], h["end"])} == hit
        assert found[key]["items"] == sorted(names)


def test_each_benchmark_pass_is_a_stage_of_its_own(spark, capsys):
    benchmark = spark.createDataFrame([(f"i{n}", f"a{n} b c") for n in range(3)], "item_id string, text string")
    found = decontamination.benchmark_hits(spark.createDataFrame([(1, "a0 b c a2 b c", "x")], SCHEMA), benchmark, pass_words=1)
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1
    assert found.first()["items"] == ["i0", "i2"]


def test_benchmark_hits_without_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b", "x")], SCHEMA)
    assert decontamination.benchmark_hits(docs, spark.createDataFrame([], "item_id string, text string")).first()["n_words"] == 2


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    rules = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for order, (kind, rule) in enumerate(rules.items()):
        for m in re.finditer(rule, text):
            digits = [int(d) for d in re.sub(r"\D", "", m[0])]
            luhn = sum(d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))) % 10 == 0
            good = {"email": True, "ip": kind == "ip" and max(map(int, m[0].split("."))) < 256, "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}
            if good[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_patterns_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(20_000):
        text = "".join(draw.choice("a@@..0123 -+()é%x255") for _ in range(draw.randint(1, 40)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text


def test_random_field_finds_new_lines_and_leaves_others(spark):
    field = personal_data.train_personal_data(personal_data.example_table(spark))
    secret = "the words password=ab12cd34ef56ab78cd of it"  # made up for the test
    texts = [secret, "Licensed under the Apache License, Version 2.0. The", "", "no signal here"]
    spans = [all_spans for _, all_spans in personal_data.find_spans(texts, field)]
    assert [secret[start:end] for _, start, end in spans[0]] == ["password=ab12cd34ef56ab78cd"]
    assert spans[1:] == [[], [], []]
    docs = spark.createDataFrame([(1, "mail ab.c@x.example.com now", "x"), (2, None, "x")], SCHEMA)
    assert sorted(map(tuple, personal_data.mask_personal_data(docs, field).collect())) == [(1, "mail [EMAIL] now", "x"), (2, None, "x")]


def test_spelled_addresses_in_texts_without_digits(spark):
    field = personal_data.train_personal_data(personal_data.example_table(spark))
    # Addresses made up for the test.
    addresses = ["jane at mail dot example dot com", "jane dot doe at mail dot some dot example dot org", "jane_miller at something.com"]
    texts = [f"You can always write to {address} for the details" for address in addresses]
    found = personal_data.find_spans([*texts, "They met at home and left. The end"], field)
    assert [[(kind, text[start:end]) for kind, start, end in spans] for text, (_, spans) in zip(texts, found)] == [[("email", a)] for a in addresses]
    assert found[-1] == ([], [])


def test_whole_texts_are_decoded(spark, documents):
    field = personal_data.train_personal_data(personal_data.example_table(spark))
    # Made-up texts: short secrets, a spaced number that is no phone number, and only numbers.
    texts = ["log in with password=hunter2 and go", "a population of 1 234 567 890 people", "call 555-123-4567 now", " ".join(map(str, range(9000)))]
    found = [[(kind, text[start:end]) for kind, start, end in spans] for text, (_, spans) in zip(texts, personal_data.find_spans(texts, field), strict=True)]
    assert found[:3] == [[("secret", "password=hunter2")], [], [("phone", "555-123-4567")]]
    texts += [text or "" for text in documents.values()]
    assert personal_data.find_spans(texts, field) == personal_data.find_spans(texts, field, cut=False)


def test_quality_counts_equal_plain_counts(spark, documents):
    texts = {**documents, -1: None, -2: "a b c a b c a b", -3: "x y\nx y\n\nx y z", -4: ""}
    found = quality_rules.judge_quality(spark.createDataFrame([(k, t, "x") for k, t in texts.items()], SCHEMA)).collect()
    for row in found:
        text = texts[row["doc_id"]] or ""
        words = text.encode().split()
        windows = list(zip(words, words[1:], words[2:], strict=False))
        times = collections.Counter(windows)
        repeated = {n + k for n, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        want = (len(words), len(b"".join(words).decode()), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == want


def test_long_keyword_lists_need_their_share_of_stop_words(spark):
    keywords = [f"keyword{n}" for n in range(2000)]
    texts = ["the of " + " ".join(keywords), " ".join(f"the {word} word" for word in keywords)]
    found = quality_rules.judge_quality(spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], SCHEMA)).orderBy("doc_id").collect()
    assert [(r["n_stop_words"], r["failed"]) for r in found] == [(2, ["stop_words"]), (2000, [])]


def test_exchange_finds_words_that_follow_each_other():
    bigrams = np.random.default_rng(0).integers(0, 5, (12, 12)).astype(float)
    bigrams[:5, 5:10] += 20
    bigrams[5:10, :5] += 20
    own = class_ngrams.exchange(bigrams, np.arange(10), 2)
    assert len(set(own[:5])) == len(set(own[5:10])) == 1 and own[0] != own[5]


def test_model_beats_word_frequencies_on_held_out_documents(spark, sf001, documents):
    rows = queries.document_probabilities(spark, sf001).collect()
    held_out = {r["doc_id"] for r in rows if r["held_out"]}
    counts = collections.Counter(t for k, text in documents.items() if k not in held_out for t in [*(text or "").encode().lower().split(), None])
    tokens, words = sum(counts.values()), len(counts)
    for row in rows:
        own = [*(documents[row["doc_id"]] or "").encode().lower().split(), None]
        assert row["n_known"] == sum(t in counts for t in own)
        assert math.isclose(row["base_score"], sum(math.log10((counts[t] + 0.5) / (tokens + 0.5 * (words + 1))) for t in own), rel_tol=1e-9)
    assert sum(r["score"] for r in rows if r["held_out"]) > sum(r["base_score"] for r in rows if r["held_out"])


def test_infrequent_words_have_classes(spark, monkeypatch):
    monkeypatch.setattr(class_ngrams, "CLUSTERED", 14)
    monkeypatch.setattr(class_ngrams, "FREQUENT", 10)
    # Made-up texts: a word of the first kind comes after "the", one of the second after "they"; five of each are frequent.
    draw = random.Random(4)
    kinds = [*range(5)] * 20 + [*range(5, 50)]
    texts = [" ".join(f"the a{draw.choice(kinds)} of they b{draw.choice(kinds)} to" for _ in range(20)) for _ in range(100)]
    model = class_ngrams.fit_class_model(spark.createDataFrame([(n, t, "x") for n, t in enumerate(texts)], SCHEMA))
    docs = spark.createDataFrame([(n, f"the a{n} of they b{n} to", "x") for n in range(50)] + [(100 + n, f"the b{n} of they a{n} to", "x") for n in range(50)], SCHEMA)
    scores = {r["doc_id"]: r["score"] for r in class_ngrams.score_texts(docs, model).collect()}
    assert all(scores[n] > scores[100 + n] + 1 for n in range(50))
    nothing = class_ngrams.fit_class_model(spark.createDataFrame([], SCHEMA))
    assert class_ngrams.score_texts(docs, nothing).agg({"n_known": "sum"}).first()[0] == 0


def test_held_out_accuracy(spark, sf001):
    docs, labels = (read_table(spark, sf001, name) for name in ("documents", "labels"))
    languages = queries.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").select("lang", "lang_pred").collect()
    assert np.mean([a == b for a, b in languages]) > 0.97
    quality = queries.document_quality(spark, sf001).where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    assert np.mean([a == b for a, b in quality]) > 0.95


def test_pipeline_stages_keep_the_columns(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf001).columns == docs.columns
    assert 0 < corpus_pipeline.run(spark, sf001).count() < docs.count()


def test_windows_with_equal_hashes_are_told_apart(spark):
    # Each of 300,000 different words leaves its hash some forty bits; repeated windows stand at the end.
    text = " ".join([*(f"w{n}" for n in range(300_000)), "a b c d a b c"])
    found = quality_rules.quality_counts(spark.createDataFrame([(1, text, "x"), (2, "a a a a", "x")], SCHEMA)).collect()
    assert [r["n_repeat_words"] for r in found] == [6, 4]


def test_texts_without_letters_have_no_language(spark):
    # Made-up texts: digits, marks and word characters that are no letters.
    model = language_id.fit_languages(spark.createDataFrame([(1, "hello there", "en"), (2, "guten tag", "de")], "doc_id long, text string, lang string"))
    texts = {1: None, 2: "", 3: "²½ ① 12_", 4: "² hello", 5: "漢"}
    found = language_id.predict_languages(spark.createDataFrame([(k, t, "x") for k, t in texts.items()], SCHEMA), model).collect()
    assert {r["doc_id"] for r in found if r["lang_pred"] == "und"} == {key for key, text in texts.items() if not any(map(str.isalpha, text or ""))}


def test_languages_of_many_texts_and_of_one_repeated_id(spark):
    # Made-up rows: one language has far more texts than its sample, all texts of another share one id.
    many = spark.range(6000).selectExpr("id AS doc_id", "concat('hello there ', id) AS text", "'en' AS lang")
    one = spark.range(6000).selectExpr("CAST(-1 AS LONG) AS doc_id", "'guten tag' AS text", "'de' AS lang")
    model = language_id.fit_languages(many.union(one), sample=20)
    assert model.predict([b"hello there", b"guten tag"])[0] == ["en", "de"]


def test_quality_without_labels_is_one_half(spark):
    stats = quality_classifier.document_statistics(spark.createDataFrame([(1, None, "x"), (2, "a b", "x")], SCHEMA))
    model = quality_classifier.fit_quality(stats.selectExpr("stats", "CAST(NULL AS INT) AS label"))
    assert {r["score"] for r in quality_classifier.score_quality(stats, model).collect()} == {0.5}


def test_queries_and_pipeline_of_empty_tables(spark, sf0001, tmp_dir):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sf0001, name).limit(0).write.parquet(f"{tmp_dir}/{name}.parquet")
    for query in (queries.document_languages, queries.rule_based_quality, queries.document_quality, queries.document_probabilities, corpus_pipeline.run):
        assert query(spark, tmp_dir).count() == 0
