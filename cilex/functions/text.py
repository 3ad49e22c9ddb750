"""Text rules for log lines and token sequences, as native column expressions.

All patterns avoid look-around so Java regular expressions and RE2 accept
the same text.  White space is spelled out as ``[ \\t-\\r]`` (space and
U+0009..U+000D) instead of ``\\s``, whose meaning differs between engines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date-time stamp "yyyy-MM-dd HH:mm:ss" with any white space between the parts.
TIMESTAMP = r"\d{4}-\d{2}-\d{2}[ \t-\r]+\d{2}:\d{2}:\d{2}"
# A run of ASCII white space (space, tab, LF, VT, FF, CR).
WHITESPACE = r"[ \t-\r]+"
# A character that makes a line non-blank: anything but Unicode separators
# (category Z), U+0009..U+000D, U+001C..U+001F and U+0085.
NOT_BLANK = r"[^\p{Z}\t-\r\x1c-\x1f\x85]"
# A terminal colour escape: ESC '[' digits-or-semicolons 'm'.
COLOR = r"\x1b\[[0-9;]*m"
# ASCII punctuation: U+0021..U+002F, U+003A..U+0040, U+005B..U+0060, U+007B..U+007E.
PUNCT = r"[!-/:-@\[-`{-~]"
# The log time at the head of a line: date, a space or 'T', and time of day.
LOG_TIME = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}"

# Tokenizer rewrite rules, applied in this order to all non-overlapping
# matches; then the text is split on runs of spaces and empty strings dropped.
# (pattern, replacement) with $n naming groups; '$' is the end of the text.
TOKEN_RULES = (
    (r'([;@#$%&?!\[\](){}<>"]|\.\.\.|--)', r" $1 "),
    (r"([:,])([^0-9]|$)", r" $1 $2"),
    (r"([^. ])\.( |$)", r"$1 . "),
    (r"(?i)([^' ])(n't|'ll|'re|'ve|'s|'m|'d|')( |$)", r"$1 $2 "),
)

# Java's '$' also matches before a trailing line terminator such as U+2028;
# UNIX_LINES ('(?d)') limits that to '\n', which cleaning has already removed,
# so '$' means the end of the text as in the rules above.
_JAVA_TOKEN_RULES = tuple(("(?d)" + p, r) for p, r in TOKEN_RULES)


def utc_timestamp(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text as a UTC time, whatever the session time zone.

    Impossible dates give null.
    """
    return F.try_to_timestamp(F.concat(_col(text) if not isinstance(text, str) else F.lit(text),
                                       F.lit(" +0000")),
                              F.lit("yyyy-MM-dd HH:mm:ss Z"))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_timestamps(c: str | Column) -> Column:
    """Delete every ``yyyy-MM-dd HH:mm:ss`` stamp (ISO 'T' forms survive)."""
    return F.regexp_replace(_col(c), TIMESTAMP, "")


def collapse_whitespace(c: str | Column) -> Column:
    """Replace each run of ASCII white space by one space; no trimming."""
    return F.regexp_replace(_col(c), WHITESPACE, " ")


def clean_message(c: str | Column) -> Column:
    """Strip date-time stamps, then collapse white space."""
    return collapse_whitespace(strip_timestamps(c))


def is_not_blank(c: str | Column) -> Column:
    """True when the text holds a character other than Unicode white space."""
    return _col(c).rlike(NOT_BLANK)


def strip_color_codes(c: str | Column) -> Column:
    """Delete terminal colour escape sequences (ESC [ ... m)."""
    return F.regexp_replace(_col(c), COLOR, "")


def strip_punctuation(c: str | Column) -> Column:
    """Delete ASCII punctuation; non-ASCII punctuation is kept."""
    return F.regexp_replace(_col(c), PUNCT, "")


def tokenize(c: str | Column) -> Column:
    """Split text into word and punctuation tokens by the rewrite rules.

    The rules never match across a single space, so tokenizing lines one by
    one and concatenating the arrays gives the same tokens as tokenizing the
    lines joined with spaces.
    """
    return F.filter(F.split(_rewrite(c), " +"), lambda t: t != F.lit(""))


def _rewrite(c: str | Column) -> Column:
    text = _col(c)
    for pattern, replacement in _JAVA_TOKEN_RULES:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def simple_lower(c: str | Column) -> Column:
    """Lower-case by Unicode simple case mapping.

    Spark's ``lower`` applies the full mapping, which differs from the simple
    one only for U+0130 (dotted capital I, to 'i' plus a combining dot) and a
    word-final capital sigma (to U+03C2).  Mapping those two first to their
    simple lower-case forms makes the result per-code-point.
    """
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def lowercase_tokens(tokens: str | Column) -> Column:
    """Lower-case every token (simple case mapping)."""
    return F.transform(_col(tokens), simple_lower)


def drop_short_tokens(tokens: str | Column, min_length: int = 4) -> Column:
    """Keep tokens of at least ``min_length`` code points, numbers and paths included."""
    return F.filter(_col(tokens), lambda t: F.length(t) >= min_length)


def normalize(tokens: str | Column, min_length: int = 4) -> Column:
    """Lower-case every token and keep those of at least ``min_length`` code points."""
    return drop_short_tokens(lowercase_tokens(tokens), min_length)


def features(text: str | Column, stop_words: Iterable[str] = (), min_length: int = 4) -> Column:
    """Tokens of a line, lower-cased, at least ``min_length`` code points, minus stop words.

    Equal to ``without_words(normalize(tokenize(text)))`` but one pass: the
    line is lower-cased before tokenizing (the rules do not depend on letter
    case and simple lower-casing maps one code point to one), and the length
    and stop-word tests share a single filter over the split text.
    """
    words = sorted(set(stop_words))
    split = F.split(_rewrite(simple_lower(text)), " +")

    def keep(t: Column) -> Column:
        cond = F.length(t) >= min_length
        return cond & ~t.isin(words) if words else cond

    return F.filter(split, keep)


def without_words(tokens: str | Column, words: Iterable[str]) -> Column:
    """Drop tokens equal to any of ``words``, keeping order and repeats."""
    words = sorted(set(words))
    if not words:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~t.isin(words))
