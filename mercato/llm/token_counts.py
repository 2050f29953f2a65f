"""Token counts of whole texts; huge documents are encoded in overlapping chunks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.storage import Workspace, id_and_text
from mercato.llm.tokens import encoder, read_tokenizer

BOUNDARIES = "array<struct<at: long, before: long>>"


def _count_whole(definition: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [n for n, _ in encoder(definition).encode(batch["text"], counts_only=True)]
            n_tokens = np.concatenate(counts) if counts else np.zeros(0, np.int64)
            yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(n_tokens, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])
    return count


def _cut(size: int, overlap: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist()):
                for start in range(0, max(len(text), 1), size):
                    yield pa.record_batch([[row], [start], [text[start:start + size + overlap]],
                                           [start + size >= len(text)]], ["row", "start", "chunk", "last"])
    return cut


def _count_chunks(definition: str, size: int, overlap: int):
    """Tokens of each chunk, and the tokens before each word start inside its two overlaps."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(definition).tokenizer
        special = max((len(token.content) for token in tokenizer.get_added_tokens_decoder().values()), default=0)
        for batch in batches:
            rows = []
            for row, start, text, last in zip(*(batch[c].to_pylist() for c in ("row", "start", "chunk", "last"))):
                code = tokenizer.encode(text, add_special_tokens=False)
                words = np.array([-1 if w is None else w for w in code.word_ids], np.int64)
                begins = np.array([a for a, _ in code.offsets], np.int64)
                first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
                # The last word may go on behind the chunk, and so may a special string that begins
                # near its end and is read as words there: such starts prove nothing.
                marks = [{"at": start + int(begins[i]), "before": int(i)} for i in first[:-1]
                         if last or begins[i] + special <= len(text)]
                rows.append({
                    "row": row, "start": start, "last": last, "n_tokens": len(words),
                    "head": [m for m in marks if start < m["at"] < start + overlap],
                    "tail": [] if last else [m for m in marks if start + size < m["at"]]})
            if rows:
                marks_type = pa.list_(pa.struct([("at", pa.int64()), ("before", pa.int64())]))
                yield pa.RecordBatch.from_pylist(rows, pa.schema([
                    ("row", pa.int64()), ("start", pa.int64()), ("last", pa.bool_()), ("n_tokens", pa.int64()),
                    ("head", marks_type), ("tail", marks_type)]))
    return count


def _splice(chunks: DataFrame) -> DataFrame:
    """Tokens per document from its chunks; null where two neighbours share no word start."""
    order = Window.partitionBy("row").orderBy("start")
    following = F.lead("head").over(order)
    shared = F.array_min(F.array_intersect(F.transform("tail", lambda m: m["at"]),
                                           F.transform(following, lambda m: m["at"])))

    def before(marks: str, at: str) -> Column:
        return F.get(F.filter(marks, lambda mark: mark["at"] == F.col(at)), F.lit(0))["before"]

    spliced = (chunks.withColumn("to", shared).withColumn("from", F.lag("to").over(order))
               .withColumn("until", F.when(F.col("last"), F.col("n_tokens")).otherwise(before("tail", "to")))
               .withColumn("skip", F.when(F.col("start") == 0, F.lit(0)).otherwise(before("head", "from"))))
    known = F.count(F.col("until") - F.col("skip")) == F.count(F.lit(1))
    return spliced.groupBy("row").agg(F.when(known, F.sum(F.col("until") - F.col("skip"))).alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                 chunk_chars: int = 32_768, overlap_chars: int = 512) -> DataFrame:
    """Count the tokens of every text as the tokenizer's library does, without added special tokens.

    Texts of up to ``chunk_chars`` characters are encoded as they are.  Longer
    ones are cut into chunks that overlap and are spread over the cluster, so
    one huge document never occupies a single task.  Each chunk is encoded with
    offsets.  A word start that both neighbours report inside their overlap is
    a stable boundary: splitting depends only on what follows, so from there on
    both encodings are equal, and counts are spliced at the first such place.
    Where neighbours share none, the document is cut anew with chunks and
    overlaps four times as wide, until it aligns or is a single chunk.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``.  Null texts count as empty, with no tokens.
    """
    definition = read_tokenizer(tokenizer_path)
    texts = id_and_text(docs, id_col, text_col).withColumn("n_bytes", F.octet_length("text").cast("long"))
    huge = F.length("text") > chunk_chars
    id_type = texts.schema["doc_id"].dataType.simpleString()
    ordinary = texts.where(~huge).mapInArrow(_count_whole(definition), f"doc_id {id_type}, n_bytes long, n_tokens long")
    with Workspace(docs.sparkSession, "token-counts") as work:
        long = work.store(texts.where(huge).withColumn("row", F.monotonically_increasing_id()))
        counted, open_rows = [], long
        size, overlap = chunk_chars, overlap_chars
        while not open_rows.isEmpty():
            chunks = (open_rows.select("row", "text")
                      .mapInArrow(_cut(size, overlap), "row long, start long, chunk string, last boolean")
                      .repartition("row", "start")
                      .mapInArrow(_count_chunks(definition, size, overlap), "row long, start long, last boolean, "
                                  f"n_tokens long, head {BOUNDARIES}, tail {BOUNDARIES}"))
            spliced = work.store(_splice(chunks))
            counted.append(spliced.where("n_tokens is not null"))
            open_rows = open_rows.join(spliced.where("n_tokens is null").select("row"), "row", "left_semi")
            size, overlap = 4 * size, 4 * overlap
        if not counted:
            return ordinary
        return ordinary.unionAll(work.keep(
            long.join(reduce(DataFrame.unionAll, counted), "row").select("doc_id", "n_bytes", "n_tokens")))
