"""The corpus operators over the tables of a folder: one function of (spark, root) each.

Tables: ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import attention
from feedloom.llm.alignment import aligned, with_pair_counts
from feedloom.llm.common import stored
from feedloom.llm.neighbours import nearest
from feedloom.llm.packing import packed_sequences
from feedloom.llm.phrases import collocations
from feedloom.llm.pieces import decoded, encoded
from feedloom.llm.quality import judged
from feedloom.llm.setsketch import similar_documents
from feedloom.llm.simhash import near_duplicates
from feedloom.llm.suffixes import without_repeats
from feedloom.llm.toxicity import fit, scored


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without its 200-byte strings that occur elsewhere too."""
    return without_repeats(_table(spark, root, "documents"), 200).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's fingerprint of 4-word shingles and its group of near duplicates (4 bits)."""
    return near_duplicates(_table(spark, root, "documents"), shingle=4, max_bits=4)


def held_out(share: int) -> Column:
    """Whether a document is kept out of training: one in ``share``, by its id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % share == 0


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each document's toxicity by a classifier trained on the labels that aren't held out."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = fit(docs, _table(spark, root, "labels").where(~held_out(5)))
    return scored(docs, model).select(
        "row.doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    ).select("doc_id", held_out(5).alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of each document and whether the quality rules keep it."""
    return judged(_table(spark, root, "documents")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    return packed_sequences(_table(spark, root, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def piece_round_trips(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids (number and checksum) and the text that they decode to (a hash)."""
    return decoded(encoded(_table(spark, root, "documents"))).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_ids"),
        F.crc32(F.array_join("ids", " ")).alias("ids_crc32"),
        F.sha2("text", 256).alias("decoded_sha256"),
        "parity",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = _table(spark, root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is by the attention model and by word counts, learnt from nine in ten."""
    docs = _table(spark, root, "documents")
    return attention.scored(docs, ~held_out(10)).select(
        "doc_id", held_out(10).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers share the bytes of each document, with corpus-wide counts of the linked ids."""
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    found = aligned(_table(spark, root, "documents")).select("row", "doc_id", "n_a", "n_b", "n_groups", groups, "links")
    return with_pair_counts(stored(found, "alignment")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest collocations of each language."""
    return collocations(_table(spark, root, "documents"))


def similar_sets(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near duplicates by the similarity of their sets of 2-word shingles."""
    return similar_documents(_table(spark, root, "documents"), shingle=2, similarity=0.8)
