"""The stages of the corpus pipeline on made-up rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.texts import frame, made_up_rows


def test_stages_keep_clean_documents_and_columns(spark, tmp_path):
    rows = made_up_rows()
    leak = " ".join(rows[-5][1].split()[:30])
    pq.write_table(pa.table({"item_id": [1], "text": [leak]}), tmp_path / "benchmark.parquet")
    pq.write_table(pa.table({"doc_id": pa.array([], pa.int64()), "quality": pa.array([], pa.int32()),
                             "toxic": pa.array([], pa.int32())}), tmp_path / "labels.parquet")
    docs = frame(spark, [*rows, (None, "no id, but a text of its own", None, None, None)])
    for name, stage in corpus_pipeline.STAGES[1:4]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        kept.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    ids = {r["doc_id"] for r in docs.collect()}
    assert None in ids and len(ids & {5, 6, 7, 8, 9}) == 1 and rows[-5][0] not in ids and {3, 4} <= ids
    assert corpus_pipeline.STAGES[4][1](spark, docs, str(tmp_path)).select("doc_id").distinct().count() == len(ids)


@pytest.mark.parametrize("texts", [True, False])
def test_all_stages(spark, tmp_path, texts):
    """Good and poor texts are told apart, copies go, and the rest is packed; no documents give no pieces."""
    rng = random.Random(8)
    good = [" ".join(rng.choice(["the", "river", "quiet", "morning", "carries", "small", "boats"]) + str(rng.randrange(9))
                     for _ in range(60)) for _ in range(60)]
    poor = [" ".join(rng.choice(["$$$", "click", "!!!", "win", "now"]) for _ in range(60)) for _ in range(60)]
    rows = [(i, t) for i, t in enumerate([*good, *poor, good[0]])] if texts else []
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("text_sha256", pa.string()), ("kept_id", pa.int64())])
    pq.write_table(pa.Table.from_pylist([{"doc_id": i, "text": t} for i, t in rows], schema), tmp_path / "documents.parquet")
    labels = [{"doc_id": i, "quality": int(i < 60), "toxic": 0} for i, _ in rows[:120]]
    pq.write_table(pa.Table.from_pylist(labels, pa.schema([("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())])),
                   tmp_path / "labels.parquet")
    pq.write_table(pa.table({"item_id": [1], "text": [good[5]]}), tmp_path / "benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == ({*range(1, 60), 120} - {5} if texts else set())
