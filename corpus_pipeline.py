"""From raw documents to packed training sequences.

Toxic and poor documents go first, so that the dearer comparisons see fewer
texts.  Then one document of each group of near duplicates stays, passages
that still repeat are cut out, and what is left is packed.

A stage takes the documents that its predecessor kept and returns documents
with the same columns; the last one returns packed pieces.  Null texts count
as empty and pass through every stage but the quality classifier, which judges
them like other texts.  Repeated rows are near duplicates of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwood.llm import near_duplicates, packing, quality_model, repeated_passages, toxicity
from driftwood.llm.labelled import training_sample
from driftwood.llm.queries import TRAINING_TEXTS, tokenizer_file
from driftwood.sources.tables import read_table
from driftwood.storage import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity lexicon scores below one half."""
    sample = training_sample(docs, read_table(spark, sf_dir, "labels"), "doc_id", "toxic", TRAINING_TEXTS)
    return docs.where(toxicity.toxicity(toxicity.learn_lexicon(sample), F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores at one half or more."""
    sample = training_sample(docs, read_table(spark, sf_dir, "labels"), "doc_id", "quality", TRAINING_TEXTS)
    return docs.where(quality_model.quality(quality_model.learn_quality(sample), F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the first by id."""
    name = F.concat_ws(":", F.lpad(F.col("doc_id").cast("string"), 20, "0"), F.xxhash64("text").cast("string"))
    rows = docs.select(F.struct("*").alias("row"), name.alias("name"), "text")
    groups = near_duplicates.near_duplicates(rows, "name")
    first = groups.where("name = class_id").select("name")
    return rows.drop("text").join(first, "name", "left_semi").dropDuplicates(["name"]).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words, or of 400 bytes, that occur more than once."""
    return repeated_passages.remove_passages(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's pieces with their token ids and places in sequences of 2048 tokens."""
    return packing.pack_pieces(packing.token_pieces(docs, tokenizer_file(), ["doc_id"]))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each result is written to the shared folder and read again."""
    work = new_work_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
