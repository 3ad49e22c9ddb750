"""Personal data in whole texts, also where it is disguised.

Plain e-mail addresses, IP addresses, payment cards and phone numbers are found
by fixed patterns.  Disguised ones are found in a normalised copy of the text:
small transducers replace look-alike letters and digits, spelled-out digits and
"at" and "dot" in words or brackets, and note where each replacement came from.
The same patterns then run over the copy, and their spans are mapped back to
the characters of the source.  Only spans that hold a replacement are added.

Defined results for odd input: null and empty texts have no spans; equal rows
give equal rows; other columns are ignored.  Every pattern runs in time linear
in the text, so very long texts and very long words are safe.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right

from pyspark.sql import DataFrame

from cilex.llm.spans import Cover, Span, redact, span_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def passes_luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> list[Span]:
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append((start, end, "email"))
        at = text.find("@", max(at + 1, end))
    return found


def plain_spans(text: str) -> list[Span]:
    """Spans of undisguised personal data."""
    found = _emails(text)
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((*m.span(), "card"))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            found.append((*m.span(), "ip"))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((*m.span(), "phone"))
    return found


# Cyrillic and Greek letters that look like Latin ones.
_LOOKALIKES = dict(zip("авсеһіјкмопрԛѕтухАВСЕНІЈКМОРЅТУХαεικνορτυχΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "abcehijkmonpqstyxABCEHIJKMOPSTYXaeiknoptuxABEZHIKMNOPTYX"))
_INVISIBLE = "­​‌‍⁠﻿"
_NUMBER_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
                 "seven": "7", "eight": "8", "nine": "9"}
_WORD = "|".join(_NUMBER_WORDS)


def _letter(c: str) -> str:
    """The ASCII character that ``c`` looks like, or ``c``."""
    if c.isascii():
        return c
    # Mathematical, circled and full-width forms are letters and signs in another dress.
    form = unicodedata.decomposition(c).split(" ")
    if len(form) == 2 and form[0] in ("<font>", "<circle>", "<wide>") and (plain := chr(int(form[1], 16))).isascii():
        return plain
    value = unicodedata.decimal(c, None)
    return str(value) if value is not None else _LOOKALIKES.get(c, c)


_REPLACED = re.compile(
    rf"(?i)(?P<digit>(?<![^\W_])(?:{_WORD})(?![^\W_]))"
    r"|(?P<plus>(?<![^\W_])plus[ ,-]{1,2}(?=[0-9]|" + _WORD + r"))"
    r"|(?P<at>[ \t]{0,2}[(\[{<][ \t]?at[ \t]?[)\]}>][ \t]{0,2})"
    r"|(?P<dot>[ \t]{0,2}[(\[{<][ \t]?(?:dot|\.)[ \t]?[)\]}>][ \t]{0,2}|(?<=\w)[ \t]{1,2}dot[ \t]{1,2}(?=\w))"
    r"|(?P<bare>(?<=\w)[ \t]{1,2}at[ \t]{1,2}(?=\w))"
    rf"|(?P<none>[{_INVISIBLE}])")


class Normalised:
    """A text with its disguises undone, and the way back to the source."""

    def __init__(self, source: str) -> None:
        plain = {} if source.isascii() else {ord(c): new for c in set(source) if (new := _letter(c)) != c}
        text = source.translate(plain) if plain else source
        self.letters = {i for i, c in enumerate(source) if c != text[i]} if text != source else set()
        out, at, size = [], 0, 0
        self.starts, self.moves, self.replaced = [0], [(0, 0)], []
        for m in _REPLACED.finditer(text):
            new = {"digit": _NUMBER_WORDS.get(m[0].lower(), ""), "plus": "+", "at": "@", "bare": "@", "dot": ".",
                   "none": ""}[m.lastgroup]
            out += [text[at:m.start()], new]
            size += m.start() - at
            self.starts += [size, size + len(new)]
            self.moves += [(m.start(), m.end()), (m.end(), m.end())]
            self.replaced.append((*m.span(), m.lastgroup))
            size += len(new)
            at = m.end()
        self.text = "".join([*out, text[at:]])

    def _source(self, position: int, end: bool) -> int:
        i = bisect_right(self.starts, position) - 1
        start, stop = self.moves[i]
        if stop > start:
            return stop if end else start
        return start + position - self.starts[i]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Source characters behind the normalised characters ``start`` to ``end``."""
        return self._source(start, False), self._source(end - 1, True) + (not self._inside(end - 1))

    def _inside(self, position: int) -> bool:
        start, stop = self.moves[bisect_right(self.starts, position) - 1]
        return stop > start


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Spans of personal data that only show once the disguise is undone."""
    copy = Normalised(text)
    if not copy.replaced and not copy.letters:
        return []
    found, known = [], set(plain)
    first = [r[0] for r in copy.replaced]
    letters = sorted(copy.letters)
    spans = plain_spans(copy.text)
    # Spelled numbers are phone numbers also without the sign of the country code.
    spans += [(*m.span(), "spelled") for m in _DIGITS.finditer(copy.text)
              if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    others = None
    for a, b, kind in spans:
        start, end = copy.source_span(a, b)
        inside = copy.replaced[bisect_right(first, start - 1):bisect_right(first, end - 1)]
        ways = [r[2] for r in inside]
        if kind == "spelled":
            others = others or Cover(found)
            if ways.count("digit") < 7 or others.holds(start, end):
                continue
            kind = "phone"
        if "bare" in ways and "dot" not in ways:
            continue  # "look at example.com" is ordinary prose
        changed = ways or bisect_right(letters, end - 1) > bisect_right(letters, start - 1)
        if changed and (start, end, kind) not in known:
            found.append((start, end, kind))
    return found


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal data of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, the number of plain spans by kind (``n_email, n_ip,
    n_card, n_phone``), ``base_sha256`` over them and ``spans``, which lists all
    spans, disguised ones included, as ``kind:start:end``.
    """
    return span_table(docs, plain_spans, disguised_spans, KINDS, KINDS)


def mask_personal_data(docs: DataFrame, mask: str = "[PERSONAL DATA]") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by ``mask``."""

    def find(text: str) -> list[Span]:
        plain = plain_spans(text)
        return plain + disguised_spans(text, plain)

    return redact(docs, find, mask)
