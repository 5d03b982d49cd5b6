"""Text cleaning, canonical names and ASCII-only case folding."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Values that mean "missing" once trimmed and lower-cased.
BLANK_TOKENS = ("", "nan", "none")

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def strip_ws(c: Column) -> Column:
    """Remove white space at both ends (tabs and line breaks too, not only spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def clean_text(c: Column, blank_tokens: tuple[str, ...] = BLANK_TOKENS) -> Column:
    """Trimmed text, or null when it is null or a blank token in any case."""
    t = strip_ws(c)
    return F.when(t.isNull() | F.lower(t).isin(*blank_tokens), F.lit(None).cast("string")).otherwise(t)


def ascii_lower(c: Column) -> Column:
    """Lower-case A-Z only; accented and other letters stay as they are."""
    return F.translate(c, _UPPER, _LOWER)


def like_pattern(needle: str) -> str:
    """A LIKE pattern finding ``needle`` anywhere, with ASCII letters folded.

    ``%`` and ``_`` in the needle keep their wildcard meaning; a backslash is
    doubled so it matches itself rather than escaping the next character.
    """
    folded = needle.translate(str.maketrans(_UPPER, _LOWER)).replace("\\", "\\\\")
    return f"%{folded}%"


def contains_ascii_ci(c: Column, needle: str) -> Column:
    """``c`` contains ``needle``, ignoring the case of ASCII letters only."""
    return ascii_lower(c).like(like_pattern(needle))


def equals_ascii_ci(a: Column, b: Column) -> Column:
    """Equality with ASCII letters compared without case, all else exact."""
    return ascii_lower(a) == ascii_lower(b)
