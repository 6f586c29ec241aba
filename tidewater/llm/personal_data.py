"""Personal data in texts: exact patterns, and a conditional random field for the rest.

Patterns find e-mail and IP addresses, card and phone numbers in their usual
form.  A linear-chain conditional random field over word shapes, trained from a
small labelled table, adds what patterns miss: numbers in national form, spelled
addresses, and credentials.  It labels every word of a text.  Where a word is so
plainly nothing personal that no label of its neighbours could change this, the
text is cut there, and only the pieces in between are decoded; the labels are
those of the whole text.
"""

from __future__ import annotations

import random
import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.batches import keyed_texts, map_batches, slices

KINDS = ("email", "ip", "card", "phone", "secret")
SPAN = "struct<kind:string,start:bigint,end:bigint>"
Span = tuple[str, int, int]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number that fails from its first digit fails from every later one too.
_IP = re.compile(r"(?<![0-9])[0-9]++\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each ``@``, which takes linear time in texts without spaces too."""
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Personal data in exact form, by start and then in the order of ``KINDS``."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple[int, int, int]:
    return span[1], KINDS.index(span[0]), span[2]


LABELS = ("other", *KINDS)
SLOTS = 1 << 12
#: Every pattern needs a digit or this sign.
_SIGNAL = re.compile(r"[0-9@]")
_WORD = re.compile(r"\S+")
_SHAPES = ((re.compile(r"[A-Z]+"), "A"), (re.compile(r"[^\W\d_A-Z]+"), "a"), (re.compile(r"[0-9]+"), "9"))
#: Words that say what follows them.
CUES = frozenset("at dot call phone tel fax mail email e-mail password passwd pwd token key secret api version page ip card".split())


#: A credential with its name in one word.
_ASSIGNED = re.compile(r"(?:passw(?:or)?d|pwd|token|key|secret)[\"']?[=:][\"']?\w", re.IGNORECASE)
_MARKS = ".,;:!?\"'()[]<>="


def word_features(word: str) -> tuple[str, ...]:
    """A word's shape, a shape with its length, and the word itself where it is a cue."""
    size = f"l{min(len(word), 20) // 4}"
    if word.isalpha() and word.islower():  # most words, with what the lines below give for them
        return "sa", "ca", "d0", "mFalse", "kFalse", f"w{word}" if word in CUES else size
    shape = word
    for pattern, mark in _SHAPES:
        shape = pattern.sub(mark, shape)
    core = shape.strip(_MARKS)
    digits = sum(map(str.isdigit, word)) if "9" in shape else 0
    bare = word.lower().strip(_MARKS)
    mixed = digits > 0 and len(word) > 15 and any(map(str.isalpha, word))
    assigned = bool(_ASSIGNED.search(word))
    return f"s{shape[:12]}", f"c{core[:12]}", f"d{min(digits, 12)}", f"m{mixed}", f"k{assigned}", f"w{bare}" if bare in CUES else size


def _slot(feature: str) -> int:
    """A slot that doesn't depend on the process, unlike ``hash``."""
    value = 2166136261
    for byte in feature.encode():
        value = (value ^ byte) * 16777619 & 0xFFFFFFFF
    return value % SLOTS


def _slots(features: tuple[str, ...]) -> list[list[int]]:
    """Slots of a word's features as the word before, the word itself and the word after."""
    return [[_slot(f"{side}{f}") for f in features] for side in "<.>"]


def sequence_slots(words: list[str]) -> np.ndarray:
    """Feature slots of each word: its own and those of its neighbours, by side."""
    own = [_slots(word_features(word)) for word in ["", *words, ""]]
    return np.array([own[i - 1][0] + own[i][1] + own[i + 1][2] for i in range(1, len(own) - 1)])


class WordForms(dict[str, int]):
    """Numbers of words, equal for words with equal features; number 0 is the empty word at the ends of a text."""

    def __init__(self, emissions: np.ndarray):
        super().__init__()
        self.emissions = emissions
        self.numbers: dict[tuple[str, ...], int] = {}
        self.scores: list[np.ndarray] = []
        self[""]

    def __missing__(self, word: str) -> int:
        features = word_features(word)
        number = self.numbers.setdefault(features, len(self.scores))
        if number == len(self.scores):
            self.scores.append(self.emissions[np.array(_slots(features))].sum(axis=1))
        self[word] = number
        return number


#: Words whose scores are computed at once, and words that a worker remembers.
SCORED_WORDS = 1 << 17
KNOWN_WORDS = 1 << 18


@dataclass(frozen=True)
class RandomField:
    """Weights of features by label, and of one label after another."""

    emissions: np.ndarray
    transitions: np.ndarray

    def _most_gained(self) -> np.ndarray:
        """For each label, the most that a word's neighbours can favour it over "other"."""
        gain_after = (self.transitions - self.transitions[:, :1]).max(axis=0)
        gain_before = (self.transitions - self.transitions[:1]).max(axis=1)
        return np.maximum(gain_after, 0) + np.maximum(gain_before, 0)

    def label(self, texts: list[list[str]], forms: WordForms, cut: bool = True) -> list[np.ndarray | None]:
        """The likeliest labels of each text's words, None where all are "other".

        ``cut`` saves time and changes no label.
        """
        flat = np.fromiter(map(forms.__getitem__, chain([""], *([*words, ""] for words in texts))), np.int32)
        before, own, after = np.stack(forms.scores, axis=1)
        inner = np.flatnonzero(flat)
        unsure = []
        for start in range(0, len(inner), SCORED_WORDS):
            at = inner[start : start + SCORED_WORDS]
            scores = before[flat[at - 1]] + own[flat[at]] + after[flat[at + 1]]
            if cut:
                rows = (scores[:, 1:] + self._most_gained()[1:] >= scores[:, :1]).any(axis=1)
                at, scores = at[rows], scores[rows]
            unsure.append((at, scores))
        at = np.concatenate([a for a, _ in unsure]) if unsure else inner
        if not len(at):
            return [None] * len(texts)
        scores = np.concatenate([s for _, s in unsure])
        first = np.flatnonzero(np.diff(at, prepend=-1) > 1)
        last = np.append(first[1:], len(at)) - 1
        # A word beyond a cut is "other"; the ends of a text have no label.
        scores[first] += np.where(flat[at[first] - 1] > 0, 1, 0)[:, None] * self.transitions[0]
        scores[last] += np.where(flat[at[last] + 1] > 0, 1, 0)[:, None] * self.transitions[:, 0]
        labels = np.zeros(len(flat), np.int8)
        labels[at] = self.decode(scores, first, last + 1 - first)
        ends = np.cumsum([len(words) + 1 for words in texts])
        found = [labels[end - len(words) : end] for end, words in zip(ends, texts, strict=True)]
        return [own if own.any() else None for own in found]

    def decode(self, scores: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The likeliest labels of sequences that follow each other in ``scores`` (Viterbi), for all sequences at once."""
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        # The sequences that reach each step come first.
        running = len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0]), side="right")
        back = np.zeros(scores.shape, np.int8)
        best = scores[first]
        for t in range(1, sizes[0]):
            n = running[t]
            paths = best[:n, :, None] + self.transitions
            back[first[:n] + t] = paths.argmax(axis=1)
            best[:n] = paths.max(axis=1) + scores[first[:n] + t]
        labels = np.zeros(len(scores), np.int8)
        labels[first + sizes - 1] = best.argmax(axis=1)
        for t in range(sizes[0] - 1, 0, -1):
            at = first[: running[t]] + t
            labels[at - 1] = back[at, labels[at]]
        return labels


def _log_product(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """The matrix product of numbers that are given, and returned, as logarithms."""
    top = rows.max(axis=1, keepdims=True)
    return np.log(np.exp(rows - top) @ np.exp(matrix)) + top


def fit_random_field(sequences: list[list[str]], labels: list[list[str]], steps: int = 150, rate: float = 0.1, decay: float = 1e-3) -> RandomField:
    """Maximise the conditional likelihood of labelled word sequences by gradient steps (Adam)."""
    slots = [sequence_slots(words) for words in sequences]
    longest, size = max(map(len, slots)), len(LABELS)
    x = np.zeros((len(slots), longest, slots[0].shape[1]), int)
    y = np.full((len(slots), longest), -1)
    for row, own in enumerate(slots):
        x[row, : len(own)] = own
        y[row, : len(own)] = [LABELS.index(label) for label in labels[row]]
    mask = y >= 0
    used = x[mask]
    truth = np.eye(size)[np.maximum(y, 0)] * mask[:, :, None]
    seen_pairs = np.einsum("ntk,ntl->kl", truth[:, :-1], truth[:, 1:])
    weights = [np.zeros((SLOTS, size)), np.zeros((size, size))]
    means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
    for step in range(1, steps + 1):
        emissions, transitions = weights
        scores = emissions[x].sum(axis=2)
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            move = _log_product(ahead[:, t - 1], transitions) + scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None], move, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            move = _log_product(scores[:, t + 1] + behind[:, t + 1], transitions.T)
            behind[:, t] = np.where(mask[:, t + 1, None], move, 0)
        total = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
        chance = np.exp(ahead + behind - total) * mask[:, :, None]
        both = ahead[:, :-1, :, None] + transitions + (scores + behind)[:, 1:, None, :] - total[..., None]
        pairs = (np.exp(np.minimum(both, 0)) * mask[:, 1:, None, None]).sum(axis=(0, 1))
        missed = (truth - chance)[mask]
        slope = np.stack([np.bincount(used.ravel(), np.repeat(missed[:, k], used.shape[1]), SLOTS) for k in range(size)], axis=1)
        for k, gradient in enumerate((slope, seen_pairs - pairs)):
            gradient = gradient / len(slots) - decay * weights[k]
            means[k] = 0.9 * means[k] + 0.1 * gradient
            squares[k] = 0.99 * squares[k] + 0.01 * gradient**2
            weights[k] = weights[k] + rate * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.99**step)) + 1e-8)
    return RandomField(*weights)


_MARKED = re.compile(r"\{(\w+):([^}]*)\}")


def labelled_words(line: str) -> tuple[list[str], list[str]]:
    """Words and labels of a line in which ``{kind:words}`` marks personal data."""
    words, labels, last = [], [], 0
    for m in [*_MARKED.finditer(line), None]:
        plain = line[last : m.start() if m else len(line)].split()
        words, labels = words + plain, labels + ["other"] * len(plain)
        if m:
            words, labels, last = words + m[2].split(), labels + [m[1]] * len(m[2].split()), m.end()
    return words, labels


def train_personal_data(labelled: DataFrame, line_col: str = "line") -> RandomField:
    """Train on a small table of lines in which ``{kind:words}`` marks personal data."""
    rows = [labelled_words(r[0]) for r in labelled.select(line_col).where(F.col(line_col).isNotNull()).orderBy(line_col).collect()]
    rows = [r for r in rows if r[0]]
    return fit_random_field([words for words, _ in rows], [labels for _, labels in rows])


#: What a span of the random field must hold.  Card and IP numbers have an exact
#: form, so one that fails its pattern's check is some other number.
_PLAUSIBLE = {"email": re.compile(r"@|\bat\b.*(?:\bdot\b|\.\w)", re.IGNORECASE), "phone": re.compile(r"(?:[0-9][^0-9]*){7}"), "secret": re.compile(r"[0-9]")}


def _field_spans(text: str, labels: np.ndarray) -> Iterator[Span]:
    """Neighbouring words with the same label, without the punctuation around them."""
    words = [m.span() for m in _WORD.finditer(text)]
    starts = np.flatnonzero(np.diff(labels, prepend=-1))
    for a, b in zip(starts, [*starts[1:], len(labels)], strict=True):
        if labels[a]:
            start, end = words[a][0], words[b - 1][1]
            found = text[start:end]
            start, end = start + len(found) - len(found.lstrip(",;:!?\"'")), end - len(found) + len(found.rstrip(".,;:!?\"'"))
            kind = LABELS[labels[a]]
            if start < end and kind in _PLAUSIBLE and _PLAUSIBLE[kind].search(text, start, end):
                yield kind, start, end


def find_spans(texts: list[str], field: RandomField, forms: WordForms | None = None, cut: bool = True) -> list[tuple[list[Span], list[Span]]]:
    """For each text, the spans of the patterns, and these with the random field's in between."""
    forms = WordForms(field.emissions) if forms is None else forms
    found = []
    for text, labels in zip(texts, field.label([text.split() for text in texts], forms, cut), strict=True):
        exact = pattern_spans(text) if _SIGNAL.search(text) else []
        ends = list(accumulate((end for _, _, end in exact), max))
        starts = [start for _, start, _ in exact]
        more = []
        for span in _field_spans(text, labels) if labels is not None else ():
            before = bisect_left(starts, span[2]) - 1
            if before < 0 or ends[before] <= span[1]:
                more.append(span)
        found.append((exact, sorted([*exact, *more], key=_order)))
    return found


def _find_in_slices(batches: Iterator[pa.RecordBatch], column: str, field: RandomField) -> Iterator[tuple[pa.RecordBatch, list[tuple[list[Span], list[Span]]]]]:
    """Record batches in slices, each with what ``find_spans`` finds in its texts."""
    forms = WordForms(field.emissions)
    for part in slices(batches, column, 4 << 20):
        if len(forms) > KNOWN_WORDS:
            forms = WordForms(field.emissions)
        yield part, find_spans([text or "" for text in part.column(column).to_pylist()], field, forms)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _spans_column(rows: list[list[Span]]) -> pa.Array:
    return pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in row] for row in rows], _SPANS)


def _find(field: RandomField):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _find_in_slices(batches, "text", field):
            exact, spans = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([part.column("id"), _spans_column(exact), _spans_column(spans)], ["id", "exact", "spans"])

    return run


def find_personal_data(docs: DataFrame, field: RandomField, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``exact`` and ``spans`` of every whole text.

    Both list kind, start and end in code points (end exclusive), by start:
    ``exact`` what the patterns find, ``spans`` also what the random field adds.
    A null text has none, repeated rows stay, and other columns are ignored.
    """
    texts = keyed_texts(docs, id_col, text_col)
    schema = f"id {texts.schema['id'].dataType.simpleString()}, exact array<{SPAN}>, spans array<{SPAN}>"
    return map_batches(texts, _find(field), schema).withColumnRenamed("id", id_col)


def mask(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in brackets; of overlapping spans, by the first one's."""
    parts, at = [], 0
    for kind, start, end in spans:
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def _mask(field: RandomField, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, found in _find_in_slices(batches, text_col, field):
            clean = [None if t is None else mask(t, spans) for t, (_, spans) in zip(part.column(text_col).to_pylist(), found, strict=True)]
            column = part.schema.get_field_index(text_col)
            yield part.set_column(column, part.schema.field(column), pa.array(clean, part.schema.field(column).type))

    return run


def mask_personal_data(docs: DataFrame, field: RandomField, text_col: str = "text") -> DataFrame:
    """The same rows and columns, with the personal data in ``text_col`` masked; null texts stay null."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, _mask(field, text_col), schema)


# Made-up lines for training.  # stands for a digit, ? for a lower-case letter, ^ for an upper-case one,
# ~ for any of these and * for a word of any length.
EXAMPLES = (
    "???? the ???? {email:????.##@????#.example.com} and ???????",
    "write to {email:????? at ???? dot example dot com} ??? ?????",
    "mail {email:???.?????@???????.example} ????? ??",
    "contact {email:????_????? at ????????.com} for ????",
    "?????? of {ip:##.###.##.###} ???? the ???",
    "server {ip:###.##.#.##} ?????????, ????",
    "??? card {card:#### #### #### ####} ??????",
    "????? ??? {card:################} ???????? ????",
    "paid {card:####-####-####-####} ??? ??",
    "??????? {phone:+# (###) ###-####} ??????. ????",
    "?? call {phone:(###) ###-####} ?? ?????",
    "?? call {phone:###-###-####} ?? ?????",
    "phone {phone:+## ## #### ####} ???? ??",
    "tel {phone:0### ### ####} ????? ?????",
    "??????? {phone:+###########} ????",
    "????? {secret:password=????##??####??##??#} ?? ????",
    "???? {secret:password=##?#??###??#######} ?????? ??",
    'the ????? {secret:token = "##??####????####??##??????########??####"} ?????, ????',
    '???? {secret:token = "?#??##?#??##?????##?###??#?##?###?????##"} ??? ???????',
    "????????? {secret:^^^^^^##^^#^^^^^^^^^} ??????? ????",
    "api key {secret:AKIA^^^##^^#^^^^^^^^} ????? ???",
    "???? {secret:AKIA^#^^##^^^^^#^^^#} ???????? ?",
    "Licensed under the ?????? License, Version #.#. ^???",
    "General Public License, version #. ^???? ???? ??",
    "Licensed under CC BY-NC #.#. ^????? ??????",
    "????? in #### the ????? ?? ##, ### ???",
    "chapter ## of ## ?????, page ### ??",
    "???? #,### ??? and ##.# ?????? ??? ##%",
    "on ##.##.#### ??? ???? ####-##-## ????",
    "a = # and ?? = ## ?? ????? ????",
    "at ##:## ??? ????? #th ???? ###",
    "?????? @???? ??? ??????? the ???",
    "?????? ???? ??????????? ?? ????, ??????. ^????",
    "* write to {email:????_???? [at] ?????? [dot] com} * *",
    "* * {email:?????.????? (at) ????.????? (dot) org}, * *",
    "* reach {email:????? dot ???? at ??????? dot example dot org} * *",
    "* * {secret:password=??????#} * *",
    "* {secret:passwd=????##} * * *",
    "* * {secret:pwd=~~~~#~~~} * *",
    "the password: {secret:??????#} * *",
    "* password is {secret:????####} * *",
    "* {secret:api_key=~~~~~~~~~~#~~~~~#~~~~~} * *",
    "* {secret:secret_key: ~~~~~~~~~#~~~~~~~#~~~} * *",
    "* * {secret:ghp_~~~~~~~~~~~#~~~~~~#~~~~~~~~~~~#~~~~~} * *",
    "* token {secret:~~~~~~~~#~~~~~#~~~~~~~~~~#~~~} * *",
    "* * {phone:### ### ####} * *",
    "* tel {phone:0## #######} * *",
    "* * {secret:AKIA^^^^^^^^^#^^^^^^} * *",
    "* write to {email:???? dot ??? at ???? dot ???? dot example dot org} for the *",
    "* * * * * * * * * * * *",
    "* * * at * * * * * at the * *",
    "^??? * at *. ^?? * * at ?? *, * at * * *.",
    "* at * and * at ???? * the dot * * a dot.",
    "* * at the * of * dot * * * the phone * * page *",
    "^???? ^???????? ^?? ^???? ^?????? at ^????? ^?????",
    "^^^^ ^^^^^^^ AT ^^^^ ^^^ ^^^^^^^^^ ^^ ^^^^^^",
    "the password * * * a token of * * the secret * the key * * api * version *",
    "a * of # ### ### * * # ### ### ### * and ## ### *",
    "* of ### ### ??? and # ### ### ### ??????",
    "see https://???????.example/????/####/##/????????-??? * * ????_####_##.???",
    "* ????## * ???# ????# ????## ????### ????#### ????#### ????#### * *",
    "????#### ????#### ????### ????## ????# ????#",
    "* * ###### * ######## * ############ * * #",
    "* - * -- * / * & * ... * (*) * '*' * \"*\" *; * *: *! *?",
)


def example_table(spark: SparkSession, copies: int = 12, seed: int = 3) -> DataFrame:
    """A small labelled table for ``train_personal_data``: made-up lines, each with other digits and letters."""
    draw = random.Random(seed)
    marks = {"#": string.digits, "?": string.ascii_lowercase, "^": string.ascii_uppercase, "~": string.ascii_letters + string.digits}
    marks["*"] = ["".join(draw.choices(string.ascii_lowercase, k=draw.randint(1, 14))) for _ in range(200)]
    lines = ["".join(draw.choice(marks[c]) if c in marks else c for c in line) for line in EXAMPLES for _ in range(copies)]
    return spark.createDataFrame([(line,) for line in lines], "line string")
