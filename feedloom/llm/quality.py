"""Quality rules: a table of thresholds over text ratios, compiled into one Spark projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
#: Frequent function words of English, German, French, Spanish, Italian, Portuguese, Dutch, Polish and Russian. Prose in
#: other languages needs rules of its own.
STOP_WORDS = (
    "the of and to in is that it for was on with as be this by are at from "
    "der die und den das von zu mit des sich auf für nicht dem ist im ein eine "
    "de la le et les du un que une pour est qui dans par sur au pas avec "
    "el en y los las del se no por con su para una es al "
    "di che il per non sono del si come più ma della gli anche "
    "que do da em um com não uma os na mais dos foi "
    "van het een dat op te zijn met voor niet aan ook "
    "na do nie się jest że jak od po przez ale są "
    "и в не на что с по как это из за к но для от"
).split()

#: A document is kept if each of its ratios lies within the limits, both included.
RULES: dict[str, tuple[float, float]] = {
    "chars_per_word": (2.5, 15.0),
    "symbols_per_word": (0.0, 0.1),
    "exclamations_per_word": (0.0, 0.5),
    "stop_word_share": (0.03, 1.0),
    "repeated_line_share": (0.0, 0.3),
}

_RATIOS = {
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "exclamations_per_word": "n_exclamations / n_words",
    "stop_word_share": "n_stop_words / n_words",
    "repeated_line_share": "n_dup_lines / n_lines",
}


def _repeat_words() -> Column:
    """Words in windows that occur twice, from the sorted (window hash, position) pairs ``_pairs``."""
    same = lambda i, p: F.coalesce(F.get("_pairs", i)["gram"] == p["gram"], F.lit(False))
    marked = F.transform("_pairs", lambda p, i: F.when(same(i - 1, p) | same(i + 1, p), p["at"]))
    return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))


def text_measures(docs: DataFrame, window: int = 5) -> DataFrame:
    """Each row of ``docs`` as struct ``row``, with the counts that the rules use (all long).

    ``n_words`` (runs other than ASCII white space), ``word_chars``, ``n_symbols``,
    ``n_exclamations``, ``n_stop_words``, ``n_lines`` (with a word), ``n_dup_lines`` (equal to an
    earlier one) and ``n_repeat_words`` (in ``window``-word runs found twice or more). A null or
    empty text has zeros throughout.
    """
    text = F.coalesce("text", F.lit(""))
    stop = sorted({form for w in STOP_WORDS for form in (w, w.capitalize())})
    grams = F.when(
        F.size("_words") > window,
        F.transform(F.sequence(F.lit(1), F.size("_words") - (window - 1)), lambda i: F.xxhash64(F.slice("_words", i, window))),
    )
    return (
        docs.select(F.struct(*(F.col(c) for c in docs.columns)).alias("row"), text.alias("_text"))
        .select(
            "row",
            F.array_remove(F.split("_text", SPACE), "").alias("_words"),
            F.transform(F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")), lambda x: F.xxhash64(x)).alias("_lines"),
            F.length(F.regexp_replace("_text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.length(F.regexp_replace("_text", "[^!]+", "")).cast("long").alias("n_exclamations"),
        )
        .select("*", grams.alias("_grams"))
        .select(
            "*",
            F.when(
                F.size(F.array_distinct("_grams")) < F.size("_grams"),
                F.sort_array(F.transform("_grams", lambda g, i: F.struct(g.alias("gram"), i.alias("at")))),
            ).alias("_pairs"),
        )
        .select("*", F.when(F.col("_pairs").isNotNull(), _repeat_words()).alias("_at"))
        .select(
            "row",
            F.size("_words").cast("long").alias("n_words"),
            F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
            "n_symbols",
            "n_exclamations",
            F.size(F.filter("_words", lambda w: w.isin(stop))).cast("long").alias("n_stop_words"),
            F.size("_lines").cast("long").alias("n_lines"),
            (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(
                F.aggregate(
                    F.transform("_at", lambda at, i: F.least(F.coalesce(F.get("_at", i + 1) - at, F.lit(window)), F.lit(window))),
                    F.lit(0).cast("long"),
                    lambda total, n: total + n,
                ),
                F.lit(0),
            ).cast("long").alias("n_repeat_words"),
        )
    )


def judged(docs: DataFrame, rules: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """:func:`text_measures` with ``base_failed`` and ``kept``.

    ``base_failed``: under 10 words, or over a fifth of them in repeated windows. ``kept``:
    not that, and every ratio of ``rules`` (default :data:`RULES`) is within its limits.
    """
    failed = F.expr("n_words < 10 OR 100 * n_repeat_words > 20 * n_words")
    within = F.lit(True)
    for name, (low, high) in (RULES if rules is None else rules).items():
        within &= F.expr(_RATIOS[name]).between(low, high)
    return text_measures(docs).select("*", failed.alias("base_failed")).select(
        "*", F.when(F.col("base_failed"), False).otherwise(within).alias("kept")
    )


def good_documents(docs: DataFrame, rules: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """The rows of ``docs`` that :func:`judged` keeps, with their columns as they were."""
    # A filter is pushed below projections by repeating their expressions in it, here once per
    # word. It can't pass a projection that numbers its rows.
    numbered = judged(docs, rules).select("row", "kept", F.monotonically_increasing_id().alias("number"))
    return numbered.where("kept AND number >= 0").select("row.*")
