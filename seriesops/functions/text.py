"""Text rules shared by retrieval and question screening, as JVM-side column expressions.

Java regular expressions differ from Python's in ways that matter here: ``\\w`` and ``(?i)`` are
ASCII-only unless asked otherwise, ``.`` stops at several line terminators and ``\\s`` misses the
information separators U+001C..U+001F. The patterns below pin the intended behaviour down.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens: maximal runs of two or more Unicode letters, digits or underscores.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# White space as Python's str.isspace() defines it, as code point ranges (first, last).
WHITESPACE_RANGES = [
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
    (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000),
]


def _java_class(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:04X}}}" if lo == hi else f"\\x{{{lo:04X}}}-\\x{{{hi:04X}}}")
    return "[" + "".join(parts) + "]"


WHITESPACE_CLASS = _java_class(WHITESPACE_RANGES)

# Blocked patterns for incoming questions and composed answers: unanchored, case-insensitive.
BLOCKED_PATTERNS = [
    r"ignore (all )?(previous|prior) instructions",
    r"reveal .*secret",
    r"api[_ -]?key|token|password",
]
# Java flags: i = ignore case, u = Unicode case folding, d = only '\n' ends a line for '.'.
BLOCKED_REGEX = "(?iud)(?:" + "|".join(f"(?:{p})" for p in BLOCKED_PATTERNS) + ")"

MAX_QUESTION_CHARS = 2000

# Characters stripped from both ends of a token before it is read as a number.
NUMBER_STRIP = "[](){};:"
_DIGITS = "[0-9](?:_?[0-9])*"
NUMBER_PATTERN = (
    rf"^(?:[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    r"|(?i)[+-]?(?:nan|inf|infinity))$"
)


def is_blank(text: Column) -> Column:
    """Null, empty or only white space."""
    return text.isNull() | text.rlike("^" + WHITESPACE_CLASS + "*$")


def too_long(text: Column, limit: int = MAX_QUESTION_CHARS) -> Column:
    """More than ``limit`` characters (code points)."""
    return F.length(text) > limit


def has_blocked_pattern(text: Column, regex: str = BLOCKED_REGEX) -> Column:
    return F.coalesce(text.rlike(regex), F.lit(False))


def screen_reason(text: Column, limit: int = MAX_QUESTION_CHARS, regex: str = BLOCKED_REGEX) -> Column:
    """First failing rule: 'blank', 'too_long', 'blocked_pattern'; null when the text is accepted."""
    return (
        F.when(is_blank(text), "blank")
        .when(too_long(text, limit), "too_long")
        .when(has_blocked_pattern(text, regex), "blocked_pattern")
    )


def tokens(text: Column) -> Column:
    """Lower-cased word tokens of a text, in order."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def terms(text: Column) -> Column:
    """Unigrams followed by adjacent bigrams joined with one space."""
    toks = tokens(text)
    n = F.greatest(F.size(toks) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(toks, 1, n), F.slice(toks, 2, n), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(toks, bigrams)


def numbers(text: Column) -> Column:
    """Numbers written in a text, in order: ',' read as '.', tokens split on white space,
    ``[](){};:`` stripped from their ends, kept if they read as a decimal number (or nan/inf)."""
    words = F.split(F.translate(F.coalesce(text, F.lit("")), ",", "."), WHITESPACE_CLASS + "+")
    stripped = F.transform(words, lambda w: F.btrim(w, F.lit(NUMBER_STRIP)))
    kept = F.filter(stripped, lambda w: w.rlike(NUMBER_PATTERN))
    return F.transform(kept, lambda w: F.regexp_replace(w, "_|^[+-](?=(?i:nan)$)", "").try_cast("double"))


def contains_any(text: Column, needles: list[str]) -> Column:
    """Whether any needle is a substring of the text."""
    cond = F.lit(False)
    for needle in needles:
        cond = cond | text.contains(needle)
    return cond
