"""Scores against a plain dictionary model with the same smoothing."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from mercato.llm.language_model import score_texts
from tests.llm.texts import LOWER, WORD, frame, made_up_rows


def rounded(count: int) -> int:
    return 1 << count.bit_length() - 1 if count else 0


def prior(histories: Counter, grams: Counter) -> float:
    """Occurrences that the shorter history counts for, so that it gets the share of n-grams seen once."""
    groups = {}
    for count in histories.values():
        groups.setdefault(rounded(count), []).append(count)
    once = sum(count == 1 for count in grams.values())
    low, high = 1e-3, 1e6
    for _ in range(60):
        middle = math.sqrt(low * high)
        new = sum(sum(own) * middle / (sum(own) / len(own) + middle) for own in groups.values())
        low, high = (middle, high) if new < once else (low, middle)
    return high


def dictionary_scores(texts: dict, held_out: set) -> dict:
    tokens = {i: [None, *WORD.findall((text or "").translate(LOWER)), None] for i, text in texts.items()}
    learnt = [own for i, own in tokens.items() if i not in held_out]
    one = Counter(w for own in learnt for w in own[1:])
    two = Counter(g for own in learnt for g in zip(own, own[1:]))
    three = Counter(g for own in learnt for g in zip(own, own[1:], own[2:]))
    total, levels = sum(one.values()), {}
    for count in two.values():
        levels.setdefault(rounded(count), []).append(count)
    lost = [1 - sum(map(rounded, grams.values())) / sum(grams.values()) for grams in (two, three)]
    priors = [prior(one, two), prior(two, three)]
    scores = {}
    for i, own in tokens.items():
        score = 0.0
        for at in range(1, len(own)):
            p = (one[own[at]] + 1) / (total + len(one) + 1)
            histories = [(one[own[at - 1]], two[own[at - 1], own[at]])]
            if at > 1:
                seen = levels.get(rounded(two[own[at - 2], own[at - 1]]), [0])
                histories.append((sum(seen) / len(seen), three[own[at - 2], own[at - 1], own[at]]))
            for (history, count), weight, missing in zip(histories, priors, lost):
                p = (min(rounded(count), history) + (weight + missing * history) * p) / (history + weight)
            score += math.log10(p)
        scores[i] = score
    return scores


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 20_000, "pass_bytes": 60_000}])
def test_scores_equal_a_dictionary_model(spark, limits):
    texts = {row[0]: row[1] for row in made_up_rows()}
    held_out = {3, 9, 15, 22, 30}
    want = dictionary_scores(texts, held_out)
    docs, apart = frame(spark), F.col("doc_id").isin(held_out)
    # With so much room the filter gives no wrong answer.
    exact = {r["doc_id"]: r["score"] for r in score_texts(docs, apart, **limits, entry_bytes=64).collect()}
    assert exact == pytest.approx(want, rel=1e-9)
    for r in score_texts(docs, apart, **limits).collect():
        # Usually a wrong yes raises the count of 2 % of the n-grams.
        assert abs(r["score"] - want[r["doc_id"]]) <= 0.06 * r["n_tokens"] + 0.7


def test_known_word_order_scores_higher(spark):
    texts = [(1, "red fox runs"), (2, "red owl"), (3, "red fox runs"), (4, "runs fox red")]
    rows = score_texts(frame(spark, [(i, text, None, None, None) for i, text in texts]), F.col("doc_id") > 2).collect()
    score = {r["doc_id"]: r["score"] for r in rows}
    assert score[3] == score[1] > score[4]
