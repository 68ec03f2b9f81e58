"""Corpus jobs over a folder of tables: (spark, tables_dir) -> DataFrame.

Each job applies one operator of this subpackage to all of ``documents`` and
reports its outcome per document, long texts as digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marqlake.llm import bpe, fingerprints, language, mixing, personal_data, quality_model, quality_rules
from marqlake.llm.collocations import collocations
from marqlake.llm.divergence import source_divergence
from marqlake.llm.jaccard_join import jaccard_join
from marqlake.llm.line_dedup import LineIndex, drop_repeated_lines
from marqlake.llm.near_duplicates import near_duplicates
from marqlake.llm.passages import drop_repeated_passages
from marqlake.session import run_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
COLLECTIONS = 4

#: Half of the tokens in English, the rest in equal parts; one collection counts double.
MIX_WEIGHTS = {("0",): 2.0} | {(str(k), "en"): 3.0 for k in range(COLLECTIONS)}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def fold(id: str, folds: int) -> Column:
    """Deals rows out to folds for good, by the id alone."""
    return F.pmod(F.crc32(F.col(id).cast("string").cast("binary")), F.lit(folds))


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How alike each document's fingerprint is to that of a half-rewritten copy
    and to that of the next document.

    The copy's second half is replaced by the beginning of the next document
    in descending order of doc_id."""
    docs = documents(spark, tables_dir).select("doc_id", fingerprints.packed_with_fingerprint(F.col("text")).alias("own"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = fingerprints.with_next(docs, "doc_id", {"next": "own"}, ranges)
    docs = docs.select("doc_id", "own.fingerprint", fingerprints.half_rewritten(F.col("own"), F.col("next")).alias("edit"))
    return docs.select(
        "doc_id",
        "edit.n_chars",
        "edit.edited_sha256",
        F.lower(F.hex("fingerprint")).alias("fingerprint"),
        F.lower(F.hex("edit.edited_fingerprint")).alias("edited_fingerprint"),
        "edit.near_edited",
        "edit.near_next",
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share most of their word pairs; the first of each group is kept."""
    docs = documents(spark, tables_dir)
    found = near_duplicates(docs, run_dir(spark, "near-duplicates"), words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def source_mix(docs: DataFrame) -> DataFrame:
    """Draw as many words as there are, by collection, language and source.

    The tables name no collections, so sources are dealt to four of them."""
    levels = [fold("source", COLLECTIONS), F.col("lang"), F.col("source")]
    return mixing.mix(docs, levels, F.regexp_count("text", F.lit(r"\S+")), MIX_WEIGHTS)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents the mix takes, how often and with how many words."""
    return source_mix(documents(spark, tables_dir)).select("doc_id", "lang", "source", "epoch", "taken_tokens")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality; a fifth of the ids is held out of training."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    held_out = fold("doc_id", 5) == 0
    weights = quality_model.train(docs.join(labels.where(~held_out & F.col("label").isNotNull()), "doc_id"))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality_model.score(F.col("text"), weights).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def line_index(spark: SparkSession, docs: DataFrame) -> LineIndex:
    """An index of all lines of the given documents, in a fresh shared folder."""
    index = LineIndex(spark, run_dir(spark, "lines"), shards=int(spark.conf.get("spark.sql.shuffle.partitions")))
    index.insert(docs)
    return index


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the lines that an earlier document holds too; report what is left."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = drop_repeated_lines(docs, line_index(spark, docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document into tokens and decode them again."""
    ranks = bpe.load_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    docs = documents(spark, tables_dir).select("doc_id", bpe.round_trip(F.col("text"), ranks).alias("trip"))
    return docs.select(
        "doc_id",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("trip.ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find personal data in every document; spans are kind:start:end."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = personal_data.find(docs, personal_data.SpanScorer(docs)).drop("text")
    kinds = list(personal_data.STRICT)

    def listed(kind: str, added: bool) -> Column:
        ends = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))
        own = F.transform(F.col("strict")[kind], ends)
        if added:
            own = F.array_sort(F.concat(own, F.transform(F.filter("added", lambda s: s["kind"] == kind), ends)))
        return F.transform(own, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

    return found.select(
        "doc_id",
        *(F.size(F.col("strict")[kind]).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(F.array_join(F.concat(*(listed(kind, False) for kind in kinds)), ",").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.concat(*(listed(kind, True) for kind in kinds)), ",").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the quality rules to every document, in the order that a sample favours."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    rules = quality_rules.best_order(quality_rules.sample_of(docs))
    return docs.select("doc_id", quality_rules.judge(F.col("text"), rules).alias("v")).select("doc_id", "v.*")


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the 50-byte passages that an earlier document holds too; report what is left."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    kept = drop_repeated_passages(docs, run_dir(spark, "passages"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return kept.select("doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the ids is held out of the profiles."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    held_out = fold("doc_id", 4) == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    found = language.predict(F.col("text"), profiles)
    docs = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return docs.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of two and three words in every language."""
    return collocations(documents(spark, tables_dir), run_dir(spark, "collocations"))


def source_divergence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and by which words."""
    return source_divergence(documents(spark, tables_dir), run_dir(spark, "divergence"))


def shingle_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that share nine tenths of their word triples."""
    return jaccard_join(documents(spark, tables_dir), run_dir(spark, "links"), words=3, percent=90)
