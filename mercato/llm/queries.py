"""The corpus operators applied to the tables of one folder.

Every function takes a session and the folder that holds the tables as
``<name>.parquet``, and returns its result as a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.contamination import find_items
from mercato.llm.exact_dedup import exact_duplicates
from mercato.llm.language_model import score_texts
from mercato.llm.near_dedup import near_duplicates
from mercato.llm.packing import encode_pieces, pack_sequences
from mercato.llm.personal_data import KINDS, find_personal_data, train_tagger
from mercato.llm.quality import grades, train_grades
from mercato.llm.repeats import remove_repeats
from mercato.llm.sharding import shard_documents
from mercato.llm.storage import Workspace, read_table
from mercato.llm.token_counts import count_tokens
from mercato.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the one that stays of all with the same text."""
    return exact_duplicates(read_table(spark, source_dir, "documents"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per page its host, path, rule and verdict."""
    return judge_urls(read_table(spark, source_dir, "pages"), URL_RULES)


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, source_dir: str, limit: int = 512) -> DataFrame:
    """Per document its bytes, its tokens and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, source_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per piece of a document its checksum and its place in a training sequence of 2048 tokens."""
    with Workspace(spark, "packed-pieces") as work:
        pieces = encode_pieces(read_table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
        return pack_sequences(work.store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document the group of documents that share at least 85 % of their shingles with another of the group."""
    return near_duplicates(read_table(spark, source_dir, "documents"), percent=85)


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document how many words repeat passages of earlier documents, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, source_dir, "documents"))
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return cleaned.select("doc_id", "n_words", removed.alias("n_removed"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_grade() -> Column:
    """2 for a good text, 1 for a poor one and 0 for a toxic one."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def quality_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its expected grade, the probability that it is good, and whether it is selected."""
    docs = read_table(spark, source_dir, "documents")
    model = train_grades(docs, read_table(spark, source_dir, "labels"), text_grade())
    return (docs.select("doc_id", grades(model, F.col("text")).alias("grade")).select("doc_id", "grade.*")
            .withColumn("kept", F.col("p_best") >= 0.5))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share of it that they hold."""
    return find_items(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def text_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document its log10 probability under a model of six sevenths of all documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table(spark, source_dir, "documents"), held_out)


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document how many spans of each kind the patterns find, and where all spans lie."""
    docs = read_table(spark, source_dir, "documents")
    found = find_personal_data(docs, train_tagger(docs))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("sure", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.withColumn("sure", F.filter("spans", lambda span: ~span["learnt"])).select(
        "doc_id", *[count(kind) for kind in KINDS],
        F.sha2(listed(F.col("sure")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def balanced_shards(spark: SparkSession, source_dir: str, shards: int = 16) -> DataFrame:
    """Per document its shard, of nearly equal bytes, its place there, and a checksum of its text."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    docs = read_table(spark, source_dir, "documents").withColumn("text_crc32", checksum)
    return shard_documents(docs, shards, "text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
