"""Quality grades of texts: ordinal cumulative-link regression on hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.storage import id_and_text
from mercato.llm.words import TERMS, blocks

TERM_BITS = 18
# A feature is a term with the order of its share in the text: over 1/8, over 1/64, or less.
SHARES = (8, 64)
FEATURES = (len(SHARES) + 1) << TERM_BITS
# Counts every term that equals one of the two before it, as stuck or listed text does.
REPEATED = 0
# Features enter the model if grades deviate this many standard errors among their documents.
LEAST_DEVIATION = 4.0


class GradeModel(NamedTuple):
    weights: np.ndarray     # per feature, shared by all grades
    thresholds: np.ndarray  # ascending; grade > k where the score passes threshold k

    def above(self, scores: np.ndarray) -> np.ndarray:
        """Probability of a grade above 0, 1, ... for every score."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - scores[:, None], -500, 500)))


def term_sets(texts: pa.Array, useful: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of rows: its number of rows, and the distinct features as pairs of row and feature.

    Terms are runs of letters and digits, A-Z in lower case, and runs of
    punctuation.  ``useful`` marks the terms to look at, all by default.
    """
    for block in blocks(texts, lower=True, classes=TERMS):
        term = (block.hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)
        again = np.zeros(len(term), bool)
        for gap in (1, 2):
            again[gap:] |= (term[gap:] == term[:-gap]) & (block.doc[gap:] == block.doc[:-gap])
        doc, repeats = block.doc, block.doc[again]
        if useful is not None:
            known = useful[term]
            term, doc = term[known], doc[known]
        pairs, uses = np.unique(np.concatenate([(doc << TERM_BITS) | term, (repeats << TERM_BITS) | REPEATED]),
                                return_counts=True)
        doc, term = pairs >> TERM_BITS, pairs & ((1 << TERM_BITS) - 1)
        total = block.counts()[doc]
        share = sum((uses * limit <= total).astype(np.int64) for limit in SHARES)
        yield block.rows, doc, (share << TERM_BITS) | term


def fit_grades(terms: list[np.ndarray], grades: np.ndarray, steps: int = 150, rate: float = 0.1,
               penalty: float = 1e-4) -> GradeModel:
    """Maximise the likelihood of grades 0, 1, ... with Adam; a grade that no row has is allowed."""
    levels = max(int(grades.max(initial=0)) + 1, 2)
    term, doc = np.concatenate(terms), np.repeat(np.arange(len(terms)), [len(t) for t in terms])
    uses = np.bincount(term, minlength=FEATURES)
    telling = np.zeros(FEATURES, bool)
    for level in range(levels - 1):
        above = grades > level
        rate_above = np.clip(above.mean(), 1e-6, 1 - 1e-6)
        surplus = np.bincount(term, weights=above[doc], minlength=FEATURES) - rate_above * uses
        telling |= np.abs(surplus) > LEAST_DEVIATION * np.sqrt(np.maximum(uses, 1) * rate_above * (1 - rate_above))
    used = np.flatnonzero(telling)
    keep = telling[term]
    doc, column = doc[keep], np.searchsorted(used, term[keep])
    share = np.cumsum(np.bincount(grades, minlength=levels) + 1.0)[:-1] / (len(grades) + levels)
    start = np.log(share / (1 - share))
    values = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.diff(start))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(grades))
    for step in range(1, steps + 1):
        weights, first, gaps = np.split(values, [len(used), len(used) + 1])
        limits = first + np.concatenate([[0], np.cumsum(np.exp(gaps))])
        score = np.bincount(doc, weights=weights[column], minlength=len(grades))
        below = 1 / (1 + np.exp(np.clip(score[:, None] - limits, -500, 500)))
        below = np.column_stack([np.zeros(len(grades)), below, np.ones(len(grades))])
        upper, lower = below[rows, grades + 1], below[rows, grades]
        chance = np.maximum(upper - lower, 1e-12)
        slope = np.zeros((len(grades), levels + 1))
        slope[rows, grades + 1] += upper * (1 - upper) / chance
        slope[rows, grades] -= lower * (1 - lower) / chance
        on_limits = slope[:, 1:-1].mean(axis=0)
        on_gaps = np.cumsum(on_limits[::-1])[::-1][1:] * np.exp(gaps)
        on_weights = np.bincount(column, weights=(upper + lower - 1)[doc], minlength=len(used)) / len(grades)
        gradient = np.concatenate([on_weights - penalty * weights, [on_limits.sum()], on_gaps])
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    weights, first, gaps = np.split(values, [len(used), len(used) + 1])
    every = np.zeros(FEATURES, np.float32)
    every[used] = weights
    return GradeModel(every, first + np.concatenate([[0], np.cumsum(np.exp(gaps))]))


def _collect_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows: list[bytes] = []
        for count, doc, term in term_sets(batch["text"]):
            cut = np.searchsorted(doc, np.arange(count + 1))
            rows += [term[a:b].astype(np.uint32).tobytes() for a, b in zip(cut[:-1], cut[1:])]
        yield pa.record_batch([batch["grade"], pa.array(rows, pa.binary())], ["grade", "terms"])


def train_grades(docs: DataFrame, labels: DataFrame, grade: Column, sample_rows: int = 10_000) -> GradeModel:
    """Fit the model on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and the columns that ``grade`` (0, 1, ...) reads.
    Labels without a grade or document are left out; without any label every
    document gets the same score.
    """
    rated = labels.select("doc_id", grade.cast("int").alias("grade")).where("doc_id is not null and grade >= 0")
    sample = rated.orderBy(F.xxhash64("doc_id"), "doc_id", "grade").limit(sample_rows)
    rows = (id_and_text(docs).join(F.broadcast(sample), "doc_id").select("grade", "text")
            .mapInArrow(_collect_terms, "grade int, terms binary").toArrow())
    terms = [np.frombuffer(row, np.uint32).astype(np.int64) for row in rows["terms"].to_pylist()]
    return fit_grades(terms or [np.zeros(0, np.int64)], np.array(rows["grade"].to_pylist() or [0], np.int64))


def grades(model: GradeModel, text: Column) -> Column:
    """Struct of ``expected_grade`` and ``p_best``, the probability of the highest grade.

    Null and empty texts have no terms and get what the thresholds alone give.
    """
    useful = (model.weights != 0).reshape(-1, 1 << TERM_BITS).any(axis=0)

    @F.arrow_udf("struct<expected_grade: double, p_best: double>")
    def score(texts: pa.Array) -> pa.Array:
        scores = [np.bincount(doc, weights=model.weights[term], minlength=rows)
                  for rows, doc, term in term_sets(texts, useful)]
        above = model.above(np.concatenate(scores) if scores else np.zeros(0))
        return pa.StructArray.from_arrays([pa.array(above.sum(axis=1)), pa.array(above[:, -1])],
                                          ["expected_grade", "p_best"])

    return score(F.coalesce(text, F.lit("")))
