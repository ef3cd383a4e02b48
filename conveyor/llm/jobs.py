"""Runnable corpus jobs over a folder that holds `documents` (doc_id, text, lang, source, n_chars) and `embeddings`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conveyor.llm import (exact_duplicates, fill_middle, hard_negatives, line_duplicates, mixing, near_duplicates, packing,
                          personal_data, quality_rules, sharding, token_counts, token_files, word_pieces)
from conveyor.llm.token_counts import default_model
from conveyor.sources.tables import read_table


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds e-mail and IP addresses, card and phone numbers, plain or disguised."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def token_file_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and return each document's place and checksum."""
    index = token_files.write_token_files(read_table(spark, folder, "documents"), default_model("byte_bpe_50k.json"))
    return token_files.read_checksums(index)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix by source weights reads."""
    return mixing.mix(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"), near_duplicates.Likeness(words=3, percent=85))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """A place for every document's tokens in training sequences of 2,048 tokens."""
    return packing.pack(read_table(spark, folder, "documents"), default_model("word_bpe_49k.json"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose texts are equal but for white space."""
    return exact_duplicates.exact_duplicates(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), default_model("piece_bpe_32k.model"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    return line_duplicates.drop_repeated_lines(read_table(spark, folder, "documents"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus in random order as 40 shards and return each document's place, from the shards."""
    text = F.coalesce("text", F.lit(""))
    return sharding.write_shards(read_table(spark, folder, "documents"), 40).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality_rules.apply_quality_rules(read_table(spark, folder, "documents"))


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector and its nearest ones of the same label: the nearest of other labels, not too near.

    Every seventh label is moved on by one, so that labels and vectors disagree in places, as labels in use do.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_table(spark, folder, "embeddings").withColumn("label", moved), F.col("vec_id") % 50 == 0)


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with a sentencepiece model; checksums of both."""
    return word_pieces.round_trip(read_table(spark, folder, "documents"), default_model("piece_bpe_32k.model"))


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document reordered for training to fill in the middle, with checksums of it and of the text rebuilt from it."""
    made = fill_middle.fill_in_middle(read_table(spark, folder, "documents"))
    text = fill_middle.restored(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(text, 256).alias("restored_sha256"))
