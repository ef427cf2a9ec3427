"""Form encoding of URL query values.

Spark's ``url_encode`` is Java's ``URLEncoder``: space becomes '+', letters, digits
and '.', '-', '*', '_' stay, every other UTF-8 byte becomes %XX. An HTML form (and
Python's ``urlencode``) keeps '~' and encodes '*', so those two are swapped back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def form_encode(c) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    encoded = F.url_encode(c)
    return F.replace(F.replace(encoded, F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))
