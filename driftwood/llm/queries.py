"""Runnable corpus analyses: each takes ``(spark, data_dir)`` and returns a DataFrame.

The tokenizer file is found in the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import (
    alignment,
    bpe,
    hamming,
    html_text,
    near_duplicates,
    packing,
    piece_bpe,
    quality_model,
    quality_rules,
    repeated_text,
    token_counts,
    toxicity,
)
from driftwood.llm.labelled import training_sample
from driftwood.sources.tables import read_table

#: Labelled texts of either class that a classifier is fitted to, at most.
TRAINING_TEXTS = 4_000


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's labels are kept from training."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2048 tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(), ["doc_id"])
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every line of every document, counted on the whole document's encoding."""
    return token_counts.section_tokens(read_table(spark, data_dir, "documents"), tokenizer_file(), ["doc_id"])


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", bpe.round_trip(spark, tokenizer_file(), F.col("text")).alias("coded"))
    return coded.select("doc_id", "coded.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    coded = docs.select("doc_id", piece_bpe.round_trip(spark, piece_file(), F.col("text")).alias("coded")).select("doc_id", "coded.*")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual its links are in all of them."""
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    documents, postings = alignment.index_documents(docs, tokenizer_file(), piece_file(), ["doc_id"], keep=digest)
    scored = alignment.link_scores(documents, postings)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))


def unrepeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps once strings of 400 bytes that occur elsewhere too are cut out."""
    done = repeated_text.remove_repeated(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return done.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed_starts").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from four fifths of the labels."""
    docs, labels = read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "labels")
    lexicon = toxicity.learn_lexicon(
        training_sample(docs, labels.where(~held_out(5, 0)), "doc_id", "toxic", TRAINING_TEXTS)
    )
    return _scored(docs, held_out(5, 0), toxicity.toxicity(lexicon, F.col("text")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by a model fitted to two thirds of the labels."""
    docs, labels = read_table(spark, data_dir, "documents", ["doc_id", "text"]), read_table(spark, data_dir, "labels")
    model = quality_model.learn_quality(
        training_sample(docs, labels.where(~held_out(3, 1)), "doc_id", "quality", TRAINING_TEXTS)
    )
    return _scored(docs, held_out(3, 1), quality_model.quality(model, F.col("text")))


def _scored(docs: DataFrame, apart: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", apart.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of near duplicates and how many of them are linked to it."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), "doc_id")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings, by the signs of their dimensions, to each whose id is divisible by 20."""
    codes = hamming.sign_codes(read_table(spark, data_dir, "embeddings"), "embedding")
    return hamming.nearest_codes(codes, codes.where(F.col("vec_id") % 20 == 0), "vec_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    return quality_rules.judge(read_table(spark, data_dir, "documents"), ["doc_id"], ["lang", "source"])


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    texts = pages.select("page_id", "url", html_text.extract(F.col("html")).alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
