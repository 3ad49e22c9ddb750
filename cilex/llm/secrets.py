"""Secrets in whole texts: passwords, keys and random strings.

Fixed patterns find assignments to telling names, access keys and long
hexadecimal numbers.  Other random strings show in how badly a byte-pair
vocabulary fits them: ordinary words need few tokens, random characters nearly
one token for two of them.  Digests of known lengths, UUIDs and names made of
words are no secrets and are left out of this test.  Readable words before or
after a random string, as in paths and assignments, do not hide it: what stands
between them is tested by itself.

Defined results for odd input: null and empty texts have no spans; equal rows
give equal rows; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

from pyspark.sql import DataFrame

from cilex.llm.spans import Cover, Span, redact, span_table

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "random")

MIN_RANDOM = 20
"""Characters a string needs for the token test; shorter ones say too little."""

MAX_CHARS_PER_TOKEN = 2.0
"""Strings with fewer characters per token count as random."""

WORD_LETTERS_PER_TOKEN = 4
"""Words with at least so many letters per token end a random string; others also occur in it by chance."""

_ASSIGN = re.compile(r"(?ai:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)")
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_STRING = re.compile(rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{MIN_RANDOM},}}+")
_DIGEST = re.compile(r"(?i)(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
                     r"|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}")
_PART = re.compile(rf"(?P<digest>(?<![A-Za-z0-9])(?:{_DIGEST.pattern.removeprefix('(?i)')})(?![A-Za-z0-9]))|[A-Za-z0-9]+", re.I)
# Words of letters or numbers joined by the separators of names and paths.
_IDENTIFIER = re.compile(r"[/_=-]*(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8})(?:[/_=-]+(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]{1,8}))*[/_=-]*")
_LETTERS = re.compile(r"[A-Za-z]+")

PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How the vocabulary cuts a text before merging."""


@cache
def _vocabulary(ranks: bytes):
    import tiktoken

    rows = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PIECES, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in rows})


def plain_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns."""
    found = [(*m.span(), "hex") for m in _HEX.finditer(text)]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    lower = text.lower()
    if any(name in lower for name in _NAMES):
        found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    return found


def _word_tokens(word: str, vocabulary) -> int:
    """Tokens of a word as the vocabulary knows it best: in lower case and after a space."""
    return len(vocabulary.encode_ordinary(f" {word.lower()}"))


def _is_name(string: str, vocabulary) -> bool:
    """Whether ``string`` is made of numbers and of words that take few tokens."""
    if not _IDENTIFIER.fullmatch(string):
        return False
    words = [(len(w), _word_tokens(w, vocabulary)) for w in _LETTERS.findall(string)]
    # A word of one token is known, however short it is.
    return sum(min(MAX_CHARS_PER_TOKEN * n - length, 0 if n == 1 else length) for length, n in words) <= 0


def _is_random(string: str, vocabulary) -> bool:
    return (len(string) >= MIN_RANDOM and not _DIGEST.fullmatch(string) and not _is_name(string, vocabulary)
            and len(string) < MAX_CHARS_PER_TOKEN * len(vocabulary.encode_ordinary(string)))


def _between_words(string: str, vocabulary) -> Iterator[list[tuple[int, int]]]:
    """The parts of ``string`` between separators, grouped by the readable words and digests among them."""
    parts = []
    for m in _PART.finditer(string):
        word = m[0].isalpha() and len(m[0]) >= WORD_LETTERS_PER_TOKEN * _word_tokens(m[0], vocabulary)
        if not word and not m["digest"]:
            parts.append(m.span())
        elif parts:
            yield parts
            parts = []
    if parts:
        yield parts


def _random_parts(string: str, vocabulary) -> Iterator[tuple[int, int]]:
    """Where ``string`` is random: as a whole, between its readable words, or in single parts."""
    if _is_random(string, vocabulary):
        yield 0, len(string)
    elif not _DIGEST.fullmatch(string):
        for parts in _between_words(string, vocabulary):
            start, end = parts[0][0], parts[-1][1]
            if _is_random(string[start:end], vocabulary):
                yield start, end
            else:
                yield from ((a, b) for a, b in parts if _is_random(string[a:b], vocabulary))


def random_strings(text: str, plain: list[Span], vocabulary) -> list[Span]:
    """Strings with few characters per token that no plain span holds."""
    found, known = [], Cover(plain)
    for m in _STRING.finditer(text):
        string = m[0].strip("=-_/+")
        if len(string) < MIN_RANDOM:
            continue
        first = m.start() + m[0].index(string)
        for start, end in _random_parts(string, vocabulary):
            start, end = first + start, first + end
            if not known.holds(start, end):
                found.append((start, end, "random"))
    return found


def _ranks(docs: DataFrame, vocabulary_file: str | None):
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def secret_spans(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, the number of spans by fixed pattern (``n_assign,
    n_access, n_hex``), ``base_sha256`` over them and ``spans``, which lists all
    spans, random strings included, as ``kind:start:end``.
    """
    ranks = _ranks(docs, vocabulary_file)
    return span_table(docs, plain_spans, lambda text, plain: random_strings(text, plain, _vocabulary(ranks.value)),
                      KINDS, BASE_KINDS)


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", vocabulary_file: str | None = None) -> DataFrame:
    """``docs`` with the secrets in ``text`` replaced by ``mask``; no document is dropped."""
    ranks = _ranks(docs, vocabulary_file)

    def find(text: str) -> list[Span]:
        plain = plain_spans(text)
        return plain + random_strings(text, plain, _vocabulary(ranks.value))

    return redact(docs, find, mask)
