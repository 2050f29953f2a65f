"""Small made-up documents, odd rows included, and helpers for the tests of the corpus operators."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
# Extra columns carry names that operators might use themselves.
SCHEMA = "doc_id long, text string, source string, row int, length long"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5))) for _ in range(n)]


def made_up_rows() -> list[tuple]:
    """Null, empty and blank texts, one very long text, copies, near copies and shared passages."""
    base = words(120, 1)
    shared = words(40, 2)
    texts = [None, "", "  \n\t ", "one", "Two words", " ".join(base), " ".join(base), "\n".join(base)]
    for i in range(12):  # few, then many changes to the same text
        changed = list(base)
        for at in range(i):
            changed[9 * at] = f"new{i}x{at}"
        texts.append(" ".join(changed).upper() if i == 3 else " ".join(changed))
    texts += [" ".join([*words(30, i), *shared[:20 + i], *words(5, 50 + i)]) for i in range(10, 20)]
    texts += [" ".join(words(20000, 77)), "x" * 50000, "  a  b\r\n\r\nc  d  ", "it's <|endoftext|> 12 345"]
    return [(i, text, f"s{i % 3}", i, None) for i, text in enumerate(texts)]


def frame(spark, rows=None):
    return spark.createDataFrame(made_up_rows() if rows is None else rows, SCHEMA).repartition(3)
