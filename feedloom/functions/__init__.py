"""Column expressions shared by the jobs. All are built-in Spark SQL functions."""

from feedloom.functions.text import WS_RUN, clean_text, normalize_whitespace, search_words, word_count
from feedloom.functions.time import parse_instant, utc_date, millis_between, seconds_between
from feedloom.functions.urls import form_encode

__all__ = [
    "WS_RUN",
    "clean_text",
    "normalize_whitespace",
    "search_words",
    "word_count",
    "parse_instant",
    "utc_date",
    "millis_between",
    "seconds_between",
    "form_encode",
]
