"""Find personal data in text with patterns, checksums and nearby words, and mask it.

Everything runs as built-in column expressions. Patterns propose spans, validators confirm them
(number ranges, digit counts, Luhn, mod 97), and words near a span raise its score. Kinds that a
pattern alone defines start at or above the threshold; weaker ones need their context.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

THRESHOLD = 0.5
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
CHUNK_CHARS = 256
RUN_LENGTH = 256

# Possessive quantifiers and the checks for a run's start keep each pattern linear in the text.
# They match what the plain greedy patterns match.
_RUN_START = r"(?:\G|(?<![{0}]))"
PATTERNS = {
    "email": _RUN_START.format("A-Za-z0-9._%+-") + r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": _RUN_START.format("0-9") + r"[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}\b",
    "local_phone": r"(?<![0-9+.-])\(?[0-9]{2,5}\)?[\x20./-][0-9]{3,4}(?:[\x20.-]?[0-9]{2,4}){0,2}(?![0-9.-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.7, "local_phone": 0.3}
CONTEXT = {
    "email": r"e-?mail|contact|write",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|payment",
    "phone": r"phone|tel\b|call|fax|mobile",
    "iban": r"iban|account|bank",
    "local_phone": r"phone|tel\b|call|fax|mobile",
}
# A character that every match of a kind has; texts without it are not searched.
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}

SPAN = "struct<kind:string,start:bigint,end:bigint,score:double,value:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _mod97(value: Column) -> Column:
    """The remainder of an account number with its first four characters moved to the end."""
    plain = F.regexp_replace(value, r"\x20", "")
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(acc, c):
        code = F.ascii(c)
        return F.when(code <= 57, (acc * 10 + code - 48) % 97).otherwise((acc * 100 + code - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda acc, c: F.when(c == "", acc).otherwise(step(acc, c)))


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        part = r"0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])?"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}\z")
    if kind == "card":
        return F.length(digits).between(13, 19) & F.coalesce(F.call_function("luhn_check", digits), F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    if kind == "iban":
        return _mod97(value) == 1
    if kind == "local_phone":
        return F.length(digits).between(7, 12)
    return F.lit(True)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value worked out once, and not again for every element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """0, then ``join`` of all values up to each one; ``values`` must be bound.

    The results are gathered in short runs, since every addition to an array copies it.
    """
    def run(found, number):
        last = F.element_at(F.element_at(found, -1), -1)
        own = F.slice(values, number * RUN_LENGTH + 1, F.lit(RUN_LENGTH))
        joined = F.aggregate(own, F.array(last), lambda acc, v: F.concat(acc, F.array(join(F.element_at(acc, -1), v))))
        return F.concat(found, F.array(F.slice(joined, 2, RUN_LENGTH)))

    runs = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / RUN_LENGTH).cast("int"))
    zero = F.array(F.array(F.lit(0).cast("long")))
    return F.when(F.size(values) > 0, F.flatten(F.aggregate(runs, zero, run))).otherwise(F.flatten(zero))


def _chunks(text: Column) -> Column:
    """The text in chunks of equal length, so that a place far into it is found without reading up to it."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))


def _cut(chunks: Column, start: Column, end: Column) -> Column:
    """The characters from ``start`` to before ``end`` of a text in chunks; none if they don't lie in that order."""
    first = F.floor(start / CHUNK_CHARS).cast("int")
    n_chunks = F.floor((end - 1) / CHUNK_CHARS).cast("int") - first + 1
    near = F.array_join(F.slice(chunks, first + 1, F.greatest(n_chunks, F.lit(0))), "")
    return F.substr(near, (start % CHUNK_CHARS + 1).cast("int"), F.greatest(end - start, F.lit(0)).cast("int"))


def _spans_of(kind: str, text: Column) -> Column:
    """Valid spans of one kind in text order, from the lengths of the matches and of what lies between them."""
    def place(matches):
        steps = F.zip_with(
            F.slice(F.split(text, PATTERNS[kind], -1), F.lit(1), F.size(matches)), matches,
            lambda gap, value: (F.length(gap) + F.length(value)).cast("long"),
        )
        ends = _bound(steps, lambda own: _running(own, lambda at, step: at + step))
        return _bound(ends, lambda own: F.transform(matches, lambda value, i: F.struct(
            (F.get(own, i + 1) - F.length(value)).alias("start"), F.get(own, i + 1).alias("end"), value.alias("value")
        )))

    def score(chunks, span):
        before = _cut(chunks, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
        near = F.concat(before, span["value"], _cut(chunks, span["end"], span["end"] + CONTEXT_CHARS))
        bonus = F.when(F.lower(near).rlike(CONTEXT[kind]), CONTEXT_BONUS).otherwise(0.0)
        return F.struct(
            F.lit(kind).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
            F.least(F.lit(SCORES[kind]) + bonus, F.lit(1.0)).alias("score"), span["value"].alias("value"),
        )

    matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    placed = _bound(matches, lambda found: F.when(F.size(found) > 0, place(found)))
    valid = F.filter(placed, lambda span: _is_valid(kind, span["value"]))
    scored = _bound(valid, lambda spans: F.when(F.size(spans) > 0, _bound(
        _chunks(text), lambda chunks: F.transform(spans, lambda span: score(chunks, span))
    )))
    searched = F.instr(text, _NEEDS[kind]) > 0 if kind in _NEEDS else text.rlike("[0-9]")
    strong = F.filter(F.when(searched, scored), lambda span: span["score"] >= THRESHOLD)
    return F.coalesce(strong.cast(f"array<{SPAN}>"), F.expr(f"cast(array() as array<{SPAN}>)"))


def personal_spans(text: Column, kinds: tuple[str, ...] = tuple(PATTERNS)) -> Column:
    """All spans of personal data in a text, by kind in the order given, then by start.

    Each span has its ``kind``, ``start`` and ``end`` in code points (end exclusive), ``score`` and
    ``value``. Spans of different kinds may overlap. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    return F.concat(*[_spans_of(kind, text) for kind in kinds])


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Documents with a column of spans; an input column of that name is replaced."""
    return docs.withColumn(spans, personal_spans(F.col(text)))


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Documents whose personal data is replaced by its kind in brackets, such as ``[EMAIL]``.

    Where spans overlap, the one that starts first gives the name and all of them are covered. Null
    texts stay null, other columns and repeated rows stay as they are.
    """
    own = F.col(text)
    spans = F.array_sort(F.transform(personal_spans(own), lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def cover(spans, chunks, covered):
        def piece(span, i):
            at = F.get(covered, i)
            name = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(span["start"] < at, "").otherwise(F.concat(_cut(chunks, at, span["start"]), name))

        rest = _cut(chunks, F.element_at(covered, -1), F.length(own).cast("long"))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    def mask(spans):
        covered = _bound(F.transform(spans, lambda s: s["end"]), lambda ends: _running(ends, F.greatest))
        return F.when(F.size(spans) > 0, _bound(
            _chunks(own), lambda chunks: _bound(covered, lambda until: cover(spans, chunks, until))
        )).otherwise(own)

    return docs.withColumn(text, _bound(spans, mask)).select(*docs.columns)
