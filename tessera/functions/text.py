"""Text cleaning for the tag predictor, as JVM regular expressions.

Cleaning deletes rather than replaces: markup spans vanish without leaving a
space, and every character that is not an ASCII letter, digit, underscore or
white space is removed, so ``C#`` and ``c++`` both become ``c`` and ``don't``
becomes ``dont``.  White space is the ASCII set space, tab, line feed,
vertical tab, form feed and carriage return; it is spelled out so that the
meaning does not depend on a regex dialect.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, VT, FF, CR.
WHITESPACE_CLASS = " \\t\\n\\x0B\\f\\r"
# Shortest '<' ... '>' span holding no line break.
MARKUP_PATTERN = "<[^\\n\\r]*?>"
# Anything but ASCII letters, digits, underscore and white space.
NON_WORD_PATTERN = f"[^A-Za-z0-9_{WHITESPACE_CLASS}]"
SPLIT_PATTERN = f"[{WHITESPACE_CLASS}]"


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_html(c: Column | str) -> Column:
    """Delete each shortest markup span that does not cross a line break."""
    return F.regexp_replace(_c(c), MARKUP_PATTERN, "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete every character other than ASCII word characters and white space."""
    return F.regexp_replace(_c(c), NON_WORD_PATTERN, "")


def tokenize(c: Column | str, keep_empty: bool = False) -> Column:
    """Lower-case and split at each white-space character; null text gives no tokens."""
    parts = F.split(F.lower(F.coalesce(_c(c), F.lit(""))), SPLIT_PATTERN)
    if keep_empty:
        return parts
    return F.filter(parts, lambda t: F.length(t) > 0)


def clean_tokens(c: Column | str, html: bool = False) -> Column:
    """The predictor's full cleaning chain before stop-word removal."""
    text = strip_html(c) if html else _c(c)
    return tokenize(strip_punctuation(text))


def remove_words(tokens: Column | str, words: list[str]) -> Column:
    """Drop tokens found in ``words`` (case-insensitive), keeping order and repeats."""
    stop = sorted({w.lower() for w in words})
    return F.filter(_c(tokens), lambda t: ~F.lower(t).isin(stop))


def normalise_tag(c: Column | str) -> Column:
    """Trim surrounding white space and lower-case a tag."""
    return F.lower(F.trim(_c(c)))


def split_words(c: Column | str, pattern: str = SPLIT_PATTERN) -> Column:
    """Tokenizer used by the content features: lower-case, split, drop empties."""
    parts = F.split(F.lower(F.coalesce(_c(c), F.lit(""))), pattern)
    return F.filter(parts, lambda t: F.length(t) > 0)
