import pytest

from mercato.sources.sinks import run_concurrently, write_counted
from mercato.session import work_path


def test_concurrent_writes_count_each_table(spark):
    root = work_path(spark, "test-concurrent")
    frames = {f"t{i}": spark.range(i * 10).selectExpr("id", "id * 2 AS v") for i in range(1, 7)}
    jobs = {name: (lambda df=df, name=name: write_counted(df, f"{root}/{name}")) for name, df in frames.items()}
    counts = run_concurrently(spark, jobs, workers=3)
    assert list(counts) == list(frames)
    assert counts == {f"t{i}": i * 10 for i in range(1, 7)}
    assert spark.read.parquet(f"{root}/t4").count() == 40


def test_concurrent_writes_raise_a_failure(spark):
    def broken():
        raise ValueError("no such table")

    with pytest.raises(ValueError):
        run_concurrently(spark, {"ok": lambda: 1, "broken": broken})


def test_concurrent_jobs_have_their_own_properties(spark):
    context = spark.sparkContext

    def named(name):
        context.setLocalProperty("test.name", name)
        spark.range(100).count()
        return context.getLocalProperty("test.name")

    names = [str(i) for i in range(24)]
    assert run_concurrently(spark, {name: (lambda name=name: named(name)) for name in names}) == {n: n for n in names}
