"""From raw documents to token ids: filter, deduplicate, decontaminate and encode.

Each stage takes the documents that the one before it kept and returns what it
keeps; results are written between stages, so a lost executor costs one stage's
work at most. Documents without an id have no place in the corpus and are dropped
by the line stage; null and empty texts stay, since nothing speaks against them. Each
stage takes texts of any length, and an empty table stays empty. All columns but the
text and its length pass through until the last stage, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratestream.llm import bpe_codec
from ratestream.llm.leaked_questions import leaked_questions
from ratestream.llm.near_duplicates import near_duplicates
from ratestream.llm.repeated_lines import remove_repeated_lines
from ratestream.llm.resampling import resample
from ratestream.llm.tables import documents, stored
from ratestream.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that read like those labelled good."""
    return resample(docs, read_table(spark, folder, "labels")).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without runs of lines that stand earlier; those with nothing left go. ``n_chars``, if there, is counted again."""
    cut = remove_repeated_lines(docs).where("n_removed < n_lines or n_lines = 0").select("doc_id", "text")
    kept = docs.drop("text").join(cut, "doc_id")
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return docs.join(near_duplicates(docs).where("kept").select("doc_id"), "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without benchmark questions."""
    return docs.join(leaked_questions(docs, read_table(spark, folder, "benchmark")).select("doc_id"), "doc_id", "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with the text they decode to.

    The ids are written before they are decoded, so the same Python workers do
    both, one after the other, and no second set of workers takes up memory.
    """
    path = bpe_codec.vocabulary_path(bpe_codec.VOCABULARY)
    return bpe_codec.decode(stored(bpe_codec.encode(docs, path), "token-ids"), path)


STAGES = [
    ("quality filter", keep_good_documents),
    ("line deduplication", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
