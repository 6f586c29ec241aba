"""Rule-based quality filter: one table of thresholds, compiled into one Spark projection.

Each rule bounds a ratio of a document.  ``quality_ratios`` computes the counts
behind the ratios with built-in functions and ``apply_rules`` turns the rule
table into expressions over them, so a document is judged inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Frequent function words of English, Spanish, French and German.
STOP_WORDS = (
    "the of and to in a is that it for was on be with as at this by from "
    "de la que el en y los se del las un por con una para es "
    "le les des et est une du dans pour au sur pas avec "
    "der die und das den ist von zu mit sich auf nicht ein im dem"
).split()


@dataclass(frozen=True)
class Rule:
    """``count``, divided by ``per`` where given, must lie within the bounds."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("words", "n_words", least=50),
    Rule("repeated_windows", "n_repeat_words", "n_words", most=0.5),
    Rule("word_length", "word_chars", "n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
)

SPACE = r"\\x20\\x09-\\x0D"

#: Counts over ``text``, its ``words``, its ``lines`` that hold a word, and the
#: positions of ``repeated`` three-word windows.  Rules may use each of them.
COUNTS = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
    "n_lines": "size(lines)",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_stop_words": "size(filter(words, w -> w IN ({})))".format(", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))),
    # Each window covers three words, less those that the window before covers.
    "n_repeat_words": """aggregate(
        repeated, named_struct('n', 0L, 'last', -3L),
        (s, p) -> named_struct('n', s.n + least(3L, p - s.last), 'last', p), s -> s.n)""",
}


def _repeated_windows(places: str, at: str, salt: int) -> Column:
    """Those of the sorted ``places`` in ``words`` whose three-word windows are alike, going by a hash.

    A window's hash and its position share one number, so that sorting the
    numbers brings equal windows together; ``at`` is the position of element w, i.
    ``transform(array(x), s -> ...)`` binds x to a name; the function would
    compute it again for each element.
    """
    bits = "length(bin(size(words)))"
    numbers = f"""transform({places}, (w, i) ->
        (shiftleft(xxhash64({salt}, words[{at}], words[{at} + 1], words[{at} + 2]), {bits}) + {at}) & {2**63 - 1})"""
    # Numbers with the same hash differ in their position bits only.
    pick = "filter(s.v, (p, i) -> (get(s.v, i + 1) ^ p) < s.m OR (get(s.v, i - 1) ^ p) < s.m)"
    positions = f"transform({pick}, p -> p & (s.m - 1))"
    return F.expr(f"array_sort(flatten(transform(array(struct(sort_array({numbers}) AS v, shiftleft(1L, {bits}) AS m)), s -> {positions})))")


def quality_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The counts of ``COUNTS`` for every whole text, with ``id_col``; one row per input row.

    Words are separated by ASCII white space.  A null text has no words, lines
    or characters; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    parts = texts.select(
        "id",
        "text",
        F.expr(f"array_remove(split(text, '[{SPACE}]+'), '')").alias("words"),
        F.expr(rf"filter(split(text, '\\n'), l -> l RLIKE '[^{SPACE}]')").alias("lines"),
    )
    # The longer a text, the fewer bits its hashes have.  A second, independent hash
    # compares only the windows that the first one takes for equal.
    parts = parts.withColumn("suspects", _repeated_windows("slice(words, 1, greatest(size(words) - 2, 0))", "i", 1))
    parts = parts.withColumn("repeated", _repeated_windows("suspects", "CAST(w AS INT)", 2))
    return parts.select(F.col("id").alias(id_col), *(F.expr(sql).cast("long").alias(name) for name, sql in COUNTS.items()))


def failed_rules(rules: tuple[Rule, ...] = RULES) -> Column:
    """Names of the rules that a row of counts breaks; a ratio without a value breaks none."""
    checks = []
    for rule in rules:
        ratio = F.try_divide(F.col(rule.count), F.col(rule.per)) if rule.per else F.col(rule.count)
        low = ratio < rule.least if rule.least is not None else F.lit(False)
        high = ratio > rule.most if rule.most is not None else F.lit(False)
        checks.append(F.when(low | high, F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``quality_counts`` with ``failed``, the names of the broken rules; a document without any is good."""
    return quality_counts(docs, id_col, text_col).withColumn("failed", failed_rules(rules))
