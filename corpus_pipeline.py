"""From raw documents to packed training sequences, stage by stage.

Every stage reads what its predecessor kept, written as Parquet, and all but
the last return the columns of the input documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.contamination import find_items
from mercato.llm.exact_dedup import drop_exact_copies
from mercato.llm.near_dedup import near_duplicates
from mercato.llm.packing import encode_pieces, pack_sequences
from mercato.llm.quality import grades, train_grades
from mercato.llm.queries import text_grade, tokenizer_file
from mercato.llm.storage import Workspace, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely poor or toxic than good."""
    model = train_grades(docs, read_table(spark, sf_dir, "labels"), text_grade())
    return docs.where(grades(model, F.col("text"))["p_best"] >= 0.5)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents with the same text, keep the one with the largest id."""
    return drop_exact_copies(docs)


def keep_one_variant(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near duplicates, keep the document with the smallest id; rows without an id stay."""
    dropped = near_duplicates(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    leaks = find_items(docs.select(row.alias("row"), "text"), read_table(spark, sf_dir, "benchmark"), id_col="row")
    leaks = leaks.select(F.col("doc_id").alias("leaking_row")).distinct()
    return docs.join(leaks, row == leaks["leaking_row"], "left_anti")


def pack_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of every document in training sequences: one row per piece, with a checksum of its ids."""
    with Workspace(spark, "packed-pieces") as work:
        pieces = encode_pieces(docs, tokenizer_file("word_bpe_49k.json"))
        return pack_sequences(work.store(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")))


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", keep_one_copy),
    ("near duplicates", keep_one_variant),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces.

    Each stage's result is stored and replaces that of the stage before it; only
    the last one stays.  Without documents there are no pieces.
    """
    docs = read_table(spark, sf_dir, "documents")
    work = Workspace(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.store(stage(spark, docs, sf_dir))
        work.drop_before(number)
    return docs
