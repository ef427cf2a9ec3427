"""Papers by their words: ranked search, the terms of each category, and topics.

Words are the runs of letters, marks and numbers of a text, lower-cased (``functions.search_words``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions import search_words
from feedloom.session import new_run_dir

#: Parts of a group that are ranked on their own before the best of each are ranked together.
PARTS = 64


def _first(rows: DataFrame, group: list[str], n: int, order: list[Column], spread_by: str) -> DataFrame:
    """The first ``n`` rows of each group with their ``rank``; large groups are ranked in parts first."""
    part = F.pmod(F.xxhash64(spread_by), F.lit(PARTS))
    for keys in ([*group, part], group):
        rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        rows = rows.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
    return rows


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of :func:`word_index` for papers with their ``words``."""
    for batch in batches:
        lists = batch.column("words")
        coded = lists.flatten().dictionary_encode()
        size = max(len(coded.dictionary), 1)
        keys = pc.list_parent_indices(lists).to_numpy().astype(np.int64) * size + coded.indices.to_numpy()
        keys, f = np.unique(keys, return_counts=True)
        lengths = pc.list_value_length(lists).to_numpy()
        empty = np.flatnonzero(lengths == 0)
        paper = np.r_[keys // size, empty]
        words = pa.concat_arrays([coded.dictionary.take(pa.array(keys % size)), pa.nulls(len(empty), pa.string())])
        columns = [batch.column("paper_id").take(pa.array(paper)), words, pa.array(np.r_[f, np.zeros(len(empty), np.int64)]), pa.array(lengths[paper])]
        yield pa.record_batch(columns, names=["paper_id", "word", "f", "length"])


def word_index(papers: DataFrame) -> DataFrame:
    """``paper_id``, ``word``, its occurrences ``f`` in title and abstract, and the paper's number of words ``length``.

    ``papers`` has one row for each paper, so its words are counted where it lies and nothing is shuffled. Papers without words
    have one row with a null word, so that their number stays known.
    """
    words = papers.select("paper_id", search_words("title", "abstract").alias("words"))
    kind = papers.schema["paper_id"].dataType.simpleString()
    return words.mapInArrow(_counted_words, f"paper_id {kind}, word string, f long, length int")


def relevance(papers: Column, holding: Column, f: Column, length: Column, mean_length: Column) -> Column:
    """How much ``f`` occurrences of a word that ``holding`` of all ``papers`` have say for a paper of this length."""
    rarity = F.log(1 + (papers - holding + 0.5) / (holding + 0.5))
    return rarity * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)


def search_papers(index: DataFrame, queries: DataFrame, n: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``paper_id`` and ``score`` of the ``n`` best papers for each text of ``queries``.

    ``index`` is a stored :func:`word_index`. Every paper that has a word of the text takes part. Scores are rounded to 6 decimals;
    of equal ones the lower paper_id comes first. A text without words finds nothing.
    """
    lengths = index.groupBy("paper_id").agg(F.first("length").alias("length"))
    papers, mean_length = lengths.agg(F.count(F.lit(1)), F.avg("length")).first()
    asked = queries.select("query_id", F.explode(F.array_distinct(search_words("text"))).alias("word"))
    # The texts' words are few, and the index stays where it lies: common words would meet in one task.
    asked = F.broadcast(asked)
    hits = index.join(F.broadcast(asked.select("word").distinct()), "word", "left_semi")
    holding = hits.groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    score = relevance(F.lit(papers), F.col("d"), F.col("f"), F.col("length"), F.lit(mean_length))
    weighed = hits.join(F.broadcast(holding), "word").select("word", "paper_id", score.alias("weight"))
    scores = asked.join(weighed, "word").groupBy("query_id", "paper_id").agg(F.round(F.sum("weight"), 6).alias("score"))
    ranked = _first(scores, ["query_id"], n, [F.desc("score"), F.asc("paper_id")], "paper_id")
    return ranked.select("query_id", "rank", "paper_id", "score")


def _surprise(observed: Column, row: Column, column: Column, total: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed * total / (row * column))).otherwise(F.lit(0.0))


def key_terms(rows: DataFrame, group: str, n: int = 25) -> DataFrame:
    """The ``n`` words that set each group's texts most apart from all others.

    ``rows`` have a non-null ``group`` and an array ``words``, in which a word counts once. The score is the log-likelihood ratio of the
    four counts (in the group or outside, with the word or without it), rounded to 6 decimals. Only words that are more frequent in
    the group than outside count. Columns: the group, rank, word, papers (with the word, in the group), others, score.
    """
    sizes = rows.groupBy(group).agg(F.count(F.lit(1)).alias("inside"))
    counts = rows.select(group, F.explode(F.array_distinct("words")).alias("word")).groupBy(group, "word").agg(F.count(F.lit(1)).alias("papers"))
    # The word's total is joined and not taken over a window, which would gather a common word's groups in one task.
    totals = counts.groupBy("word").agg(F.sum("papers").alias("with_word"))
    total = sizes.agg(F.coalesce(F.sum("inside"), F.lit(0))).first()[0]
    df = counts.join(totals, "word").join(sizes, group)
    papers, inside, with_word, total = F.col("papers"), F.col("inside"), F.col("with_word"), F.lit(total).cast("double")
    others, outside, without = with_word - papers, total - inside, total - with_word
    score = 2 * (
        _surprise(papers, inside, with_word, total)
        + _surprise(inside - papers, inside, without, total)
        + _surprise(others, outside, with_word, total)
        + _surprise(outside - others, outside, without, total)
    )
    scored = df.where((outside > 0) & (papers * outside > others * inside)).select(
        group, "word", "papers", others.cast("bigint").alias("others"), F.round(score, 6).alias("score")
    )
    return _first(scored, [group], n, [F.desc("score"), F.asc("word")], "word").select(group, "rank", "word", "papers", "others", "score")


def category_key_terms(papers: DataFrame, n: int = 25) -> DataFrame:
    """The ``n`` words that set the abstracts of each primary category apart from all others."""
    rows = papers.where(F.col("primary_category").isNotNull())
    return key_terms(rows.select("primary_category", search_words("abstract").alias("words")), "primary_category", n)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read back, for steps that read it many times."""
    path = new_run_dir(df.sparkSession, "topics")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def paper_topics(papers: DataFrame, topics: int = 20, named_by: int = 4, vocabulary: int = 1 << 15, seed: int = 1, starts: int = 5) -> DataFrame:
    """``paper_id``, ``topic`` and the topic's ``name``, by k-means over the weighted words of the abstracts.

    A word weighs more the more often the abstract has it and the fewer abstracts do; the ``vocabulary`` most frequent words count,
    but for those that only one abstract has or more than half of them. Abstracts are compared by direction, so their length
    doesn't matter. The clustering starts ``starts`` times from other centres, and the tightest result counts. Topics are numbered by size from 0 and named by the words that set them most apart from each other. Papers
    without a word that counts have a null topic. ``papers`` must be a stored table, as each round of the clustering reads it.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import IDF, CountVectorizer

    words = _stored(papers.select("paper_id", search_words("abstract").alias("words")))
    used = words.select("paper_id", F.explode(F.array_distinct("words")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("d"))
    if used.where(F.col("d").between(2, words.count() // 2)).isEmpty():
        return words.select("paper_id", F.lit(None).cast("int").alias("topic"), F.lit(None).cast("string").alias("name"))
    counted = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary, minDF=2.0, maxDF=0.5).fit(words).transform(words)
    # A vector without entries has no direction.
    counted = counted.where(F.size(F.unwrap_udt("counts")["indices"]) > 0)
    weighed = IDF(inputCol="counts", outputCol="features").fit(counted).transform(counted)
    weighed = _stored(weighed.select("paper_id", "words", "features"))
    means = KMeans(k=topics, distanceMeasure="cosine", predictionCol="cluster")
    tries = (means.copy({means.seed: seed + i}).fit(weighed) for i in range(starts))
    clusters = min(tries, key=lambda model: model.summary.trainingCost).transform(weighed)
    found = clusters.select("paper_id", "cluster", "words")
    number = F.row_number().over(Window.orderBy(F.desc("count"), "cluster")) - 1  # a row for each topic
    sizes = found.groupBy("cluster").count().select("cluster", number.alias("topic"))
    terms = key_terms(found, "cluster", named_by).groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("rank", "word"))).alias("terms"))
    names = sizes.join(terms, "cluster", "left").select(
        "cluster", "topic", F.array_join(F.transform(F.coalesce("terms", F.array()), lambda t: t["word"]), ", ").alias("name")
    )
    named = found.drop("words").join(F.broadcast(names), "cluster")  # a row for each topic
    return papers.select("paper_id").join(named, "paper_id", "left").select("paper_id", "topic", "name")
