"""From raw documents to training tokens in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written and read again as the next one's ``docs``.  All but the last keep the
columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marqlake.llm import bpe, language, queries
from marqlake.llm.line_dedup import drop_repeated_lines
from marqlake.llm.near_duplicates import near_duplicates
from marqlake.session import run_dir


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without any letter, and give the others the language that
    their text shows.  Profiles come from the documents' own language labels; if
    there are none, documents keep the label that they have."""
    found = language.predict(F.col("text"), language.learn_profiles(docs))["lang"]
    lang = F.when(found == language.NO_LANGUAGE, F.col("lang")).otherwise(found)
    return docs.where(language.has_letter(F.col("text"))).withColumn("lang", lang)


def unique_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the lines that an earlier document holds too.  A document stays even
    if no line is left; the next stage joins such rests."""
    kept = drop_repeated_lines(docs, queries.line_index(spark, docs)).drop("n_lines", "n_dropped")
    return kept.withColumn("n_chars", F.char_length("text").cast("long"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and of rows that
    share an id the one with the least values.  Rows without an id all stay."""
    found = near_duplicates(docs, run_dir(spark, "near-duplicates"))
    first = found.where("doc_id = component_id").select("doc_id").distinct()
    in_order = Window.partitionBy("doc_id").orderBy(*(c for c in docs.columns if c != "doc_id"))
    kept = docs.join(first, "doc_id", "left_semi").withColumn("_row", F.row_number().over(in_order)).where("_row = 1").drop("_row")
    return kept.union(docs.where("doc_id is null"))


def weighted_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources' words follow their weights."""
    return queries.source_mix(docs).drop("epoch", "taken_tokens")


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as token ids; ``exact`` says that they decode to the same text."""
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], queries.RANK_FILE))
    return docs.select("doc_id", "lang", "source", bpe.checked_ids(F.col("text"), ranks).alias("found")).select("doc_id", "lang", "source", "found.*")


STAGES = [
    ("language", known_language),
    ("line dedup", unique_lines),
    ("near duplicates", one_of_each_group),
    ("mix", weighted_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is a table in a fresh shared folder."""
    folder = run_dir(spark, "corpus")
    docs = queries.documents(spark, tables_dir)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
