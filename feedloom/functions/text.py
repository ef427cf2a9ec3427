"""Whitespace cleaning and word counts with Python's notion of whitespace.

The feed's text helper collapses whitespace the way ``' '.join(s.split())`` does.
Python's ``str.split()`` splits on 29 code points; Java's ``\\s`` knows only 6 of
them, so the class is spelled out: tab to carriage return, the four information
separators 0x1C to 0x1F, space, next line 0x85, no-break space 0xA0, ogham space
mark 0x1680, the en quad to hair space block 0x2000 to 0x200A, line and paragraph
separators 0x2028 and 0x2029, narrow no-break space 0x202F, medium mathematical
space 0x205F and ideographic space 0x3000. Zero-width space 0x200B is not among them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 whitespace code points of Python's str.split(), as a Java regex class.
WS_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
WS_RUN = WS_CLASS + "+"
# The same runs, except one that is already a single plain space: a run that starts
# with another whitespace character, or a space followed by more whitespace.
# Replacing only these gives the same text with far fewer matches.
WS_RUN_TO_FIX = "[" + WS_CLASS[1:-1] + "&&[^ ]]" + WS_CLASS + "*| " + WS_CLASS + "+"
# One word: a run of anything but those code points.
WORD_RUN = "[^" + WS_CLASS[1:-1] + "]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Null becomes '', every whitespace run becomes one space, then the ends are trimmed.

    The replacement runs first: afterwards every run is a single space, which is
    the only character ``trim`` removes.
    """
    return F.trim(F.regexp_replace(F.coalesce(_col(c), F.lit("")), WS_RUN_TO_FIX, " "))


def word_count(c) -> Column:
    """Number of whitespace-separated words; null counts as 0 words."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(WORD_RUN)).cast("long")


def search_words(*texts) -> Column:
    """The words of ``texts`` in order: the longest runs of letters, marks and numbers, lower-cased; null texts have none."""
    return F.regexp_extract_all(F.lower(F.concat_ws("\n", *map(_col, texts))), F.lit(r"[\p{L}\p{M}\p{N}]+"), F.lit(0))


def normalize_whitespace(df, cols):
    """``df`` with each column of ``cols`` cleaned by :func:`clean_text`, in place."""
    for c in ([cols] if isinstance(cols, str) else cols):
        df = df.withColumn(c, clean_text(c))
    return df
