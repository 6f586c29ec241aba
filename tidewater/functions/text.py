"""Column expressions for cutting text into lines, tokens and tags.

All of them are built-in Spark expressions, so they run inside the JVM and work
the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: the space character, carriage return and line feed.
# Tabs, no-break spaces and other white space do not cut.
TOKEN_SEPARATORS = r"[ \r\n]+"
# Line terminators: CR LF, a lone CR or a lone LF.
LINE_TERMINATORS = r"\r\n|\r|\n"
EMPTY_STRINGS = "array<string>"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: str | Column) -> Column:
    """Tokens of a text: cut at every space, CR and LF, with empty pieces dropped.

    Case, punctuation and Unicode form are kept; a null text gives null.
    """
    return F.array_remove(F.split(_col(text), TOKEN_SEPARATORS, -1), "")


def text_lines(text: str | Column, empty_text_is_a_line: bool = False) -> Column:
    """Lines of a text, as a line reader sees a file.

    A final terminator does not start an extra line and inner empty lines are
    kept.  An empty text has no lines unless ``empty_text_is_a_line`` is set,
    in which case it is one empty line.  A null text gives null.
    """
    t = _col(text)
    parts = F.split(t, LINE_TERMINATORS, -1)
    ends_with_terminator = t.endswith("\n") | t.endswith("\r")
    lines = F.when(ends_with_terminator, F.slice(parts, F.lit(1), F.size(parts) - 1)).otherwise(parts)
    if empty_text_is_a_line:
        return lines
    return F.when(t == "", F.array().cast(EMPTY_STRINGS)).otherwise(lines)


def line_reader_tokens(text: str | Column) -> Column:
    """Tokens with the rule of a line reader followed by a split on single spaces.

    Each line is cut at every space; trailing empty pieces are dropped while
    leading and inner ones stay as empty tokens.  A line of spaces gives no
    token and an empty line gives one empty token, so ``" a  b  "`` gives
    ``"", "a", "", "b"``.  Tabs do not cut.
    """

    def per_line(line: Column) -> Column:
        stripped = F.rtrim(line)
        return (
            F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast(EMPTY_STRINGS))
            .otherwise(F.split(stripped, " ", -1))
        )

    return F.flatten(F.transform(text_lines(text, empty_text_is_a_line=True), per_line))


def hashtag(token: str | Column) -> Column:
    """The tag of a hashtag token, or null for other tokens.

    A hashtag starts with ``#`` (U+0023 only); the tag is the rest, lower-cased,
    with punctuation kept.  ``#`` alone is the empty tag and ``##z`` gives ``#z``.
    """
    t = _col(token)
    return F.when(t.startswith("#"), F.lower(F.substr(t, F.lit(2))))
