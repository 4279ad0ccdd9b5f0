"""Personal data in whole texts: patterns propose, checksums confirm, context decides.

E-mail addresses, IP addresses, card numbers and international phone numbers
are reported wherever their pattern and check hold. Bank account numbers,
national phone numbers and social security numbers look like other numbers, so
they also need a score: their pattern and checksum give a start, and telling
words shortly before or after raise it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsframe.llm.text import slices

#: Kinds that need no context, in the order they are reported.
CERTAIN = ("email", "ip", "card", "phone")
#: Kinds that a score decides on, with telling words and the score without them.
CONTEXT = {
    "iban": (re.compile(r"iban|account|konto|compte|cuenta|bank|banque|banco", re.I), 0.8),
    "local_phone": (re.compile(r"phone|tel\b|tel[.:]|mobile|call|fax|handy|telefon|téléphone|teléfono", re.I), 0.3),
    "ssn": (re.compile(r"\bssn\b|social security|sozialversicherung|sécurité sociale|seguridad social", re.I), 0.3),
}
#: What a telling word within ``WINDOW`` characters adds, and the score from which a span counts.
CONTEXT_BONUS, LEAST_SCORE, WINDOW = 0.4, 0.6, 40

_EMAIL_NAME = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_EMAIL_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# Possessive runs that start where a digit run starts: a failed run is not tried again from its middle.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")
_LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3,4}\)?[ -][0-9]{3,4}[ -][0-9]{4}(?![0-9.-])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_LONG_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9]){12}")


@dataclass(frozen=True)
class Span:
    """Code points ``start`` to ``end`` (exclusive) of a text."""

    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of a card number."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the check digits of a bank account number are right."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: the longest name before each host, not reaching into the address before."""
    free = 0
    for host in _EMAIL_HOST.finditer(text):
        at = host.start()
        before = text[free:at]
        name = len(before) - len(before.rstrip(_EMAIL_NAME))
        if name:
            yield at - name, host.end()
            free = host.end()
        else:
            free = max(free, at + 1)


def find_spans(text: str) -> list[Span]:
    """All spans of a text by kind, then start. Spans of different kinds may overlap."""
    found = [Span("email", a, b, 1.0) for a, b in _emails(text)] if "@" in text else []
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m.group().split("."))):
            found.append(Span("ip", *m.span(), 1.0))
    if _LONG_DIGITS.search(text):
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m.group())) <= 19 and luhn(digits):
                found.append(Span("card", *m.span(), 1.0))
    for m in _PHONE.finditer(text):
        if 9 <= len(_digits(m.group())) <= 15:
            found.append(Span("phone", *m.span(), 1.0))
    certain = list(found)
    for kind, pattern in (("iban", _IBAN), ("local_phone", _LOCAL_PHONE), ("ssn", _SSN)):
        for m in pattern.finditer(text):
            if kind == "iban" and not mod97(m.group().replace(" ", "")):
                continue
            a, b = m.span()
            if kind != "iban" and any(s.start < b and a < s.end for s in certain):
                continue
            words, score = CONTEXT[kind]
            if words.search(text[max(0, a - WINDOW) : a]) or words.search(text[b : b + WINDOW]):
                score += CONTEXT_BONUS
            if score >= LEAST_SCORE:
                found.append(Span(kind, a, b, round(score, 3)))
    return found


SPANS = T.ArrayType(
    T.StructType(
        [
            T.StructField("kind", T.StringType()),
            T.StructField("start", T.IntegerType()),
            T.StructField("end", T.IntegerType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
)


def with_personal_data(docs: DataFrame, text: str = "text", spans: str = "personal_data") -> DataFrame:
    """``docs`` with the array column ``spans`` of ``(kind, start, end, score)``.

    Whole texts are read; positions are code points, ends are exclusive. NULL
    and empty texts get an empty array. All columns are passed on; an earlier
    column ``spans`` is replaced.
    """
    source = docs.drop(spans)
    schema = T.StructType([*source.schema.fields, T.StructField(spans, SPANS)])
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text):
            texts = batch.column(batch.schema.get_field_index(text)).to_pylist()
            found = [[vars(s) for s in find_spans(t)] if t else [] for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, spans])

    return source.mapInArrow(run, schema)


def span_list(spans: str) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
