"""Repair of short made-up conversations, and of a long one that is aligned in parts."""

import pytest

from mercato.llm.conversations import PART, repair_conversations, report_repairs

SCHEMA = "conv_id long, turn long, role string, text string, code string"


def repaired(spark, turns):
    rows = [(1, i, role, text, "extra") for i, (role, text) in enumerate(turns)]
    edited = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    report = report_repairs(edited).first()
    return report, [(r["role"], r["text"]) for r in edited.collect() if r["role"]]


def test_repairs(spark):
    report, turns = repaired(spark, [("system", "Be brief."), ("user", "Hi."), ("user", "Hi."), ("assistant", "Hello!"),
                                     ("assistant", " \n"), ("user", "And no")])
    # The open question is cheaper to delete than to keep and answer.
    assert (report["audit"], report["cost"]) == ("KKDKDD", 12)
    assert (report["blank"], report["duplicate"], report["truncated"], report["illegal"]) == (1, 1, 1, 2)
    assert turns == [("system", "Be brief."), ("user", "Hi."), ("assistant", "Hello!")]


def test_long_conversation(spark):
    turns = [("user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(2001)]
    turns[1000] = ("tool", "Found it.")
    report, fixed = repaired(spark, turns)
    assert report["audit"] == "K" * 1000 + "R" + "K" * 999 + "IK"[::-1] and report["cost"] == 6
    assert [role for role, _ in fixed] == ["user", "assistant"] * 1001 and fixed[1000] == ("user", "Found it.")


@pytest.mark.parametrize("turns", [PART, 3 * PART, PART + 2])
def test_nothing_left_at_the_end(spark, turns):
    report, _ = repaired(spark, [(("user", "assistant")[i % 2], f"Line {i}.") for i in range(turns)])
    assert (report["audit"], report["cost"]) == ("K" * turns, 0)


def test_odd_rows(spark):
    rows = [(1, None, None, None, None), (2, 5, "user", "", None), (2, 1, "assistant", "So.", None), (2, 1, "user", "Ok?", None)]
    report = {r["conv_id"]: r for r in report_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert (report[1]["audit"], report[1]["gaps"], report[1]["blank"]) == ("D", 0, 1)
    # Turns with one number follow each other by role.
    assert (report[2]["audit"], report[2]["gaps"]) == ("IKKDI", 3)
    empty = spark.createDataFrame([], SCHEMA)
    assert report_repairs(repair_conversations(empty)).collect() == []
