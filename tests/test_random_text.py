"""Randomized checks of the text rules against small Python versions of them.

Strings are drawn (seeded) from an alphabet rich in separators and edge
characters; each property runs as one Spark job over all strings.
"""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tidewater.functions.text import line_reader_tokens, text_lines, tokens
from tidewater.sources.key_counts import key_and_value

ALPHABET = [" ", " ", "\r", "\n", "\t", "a", "B", "#", "@", ",", "-", "7", "0", "é", " ", "😀", "é"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(2024)
    out = ["", " ", "\n", "\r\n", "\r", "a\r\n\r\nb", " a  b  "]
    for _ in range(400):
        out.append("".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 14))))
    return out


def py_tokens(text):
    return [t for t in re.split(r"[ \r\n]", text) if t]


def py_lines(text):
    lines = re.split(r"\r\n|\r|\n", text)
    if text.endswith(("\n", "\r")):
        lines = lines[:-1]
    return lines


def py_line_reader_tokens(text):
    out = []
    for line in py_lines(text) if text else [""]:
        pieces = line.split(" ")
        while pieces and pieces[-1] == "":
            pieces.pop()
        out += [""] if line == "" else pieces
    return out


def test_rules_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    rows = df.select("i", tokens(F.col("t")).alias("a"), text_lines(F.col("t")).alias("b"), line_reader_tokens(F.col("t")).alias("c")).collect()
    for r in rows:
        text = texts[r.i]
        assert r.a == py_tokens(text), repr(text)
        assert r.b == (py_lines(text) if text else []), repr(text)
        assert r.c == py_line_reader_tokens(text), repr(text)


def py_key_value(line):
    if "," not in line:
        return None
    key, _, value = line.rpartition(",")
    if not re.fullmatch(r"-?[0-9]+", value):
        return None
    v = int(value)
    if not -(2**63) <= v < 2**63:
        return None
    return key, v


def test_key_count_parsing_matches_python(spark):
    rng = random.Random(7)
    pieces = ["a", ",", "-", "7", "0", " ", "9223372036854775807", "9223372036854775808", "+", ".", "é", "\r"]
    lines = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 6))) for _ in range(600)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    key, value = key_and_value(F.col("line"))
    for r in df.select("i", key.alias("k"), value.alias("v")).collect():
        expected = py_key_value(lines[r.i])
        assert ((r.k, r.v) if r.v is not None else None) == expected, repr(lines[r.i])
