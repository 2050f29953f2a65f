"""Words of review texts against a plain count, with accents, case and marks written in different ways."""

import unicodedata
from collections import Counter

import duckdb
import pytest

from mercato.plans.complaints import review_complaint_words


def words(text):
    out, word = set(), ""
    for c in unicodedata.normalize("NFC", text.lower()) + " ":
        kind = unicodedata.category(c)[0]
        if kind == "L" or (kind == "M" and word):
            word += c
        elif word:
            out.add(word)
            word = ""
    return out


def test_words_and_lifts(spark, odd):
    rows = duckdb.sql(f"""
        SELECT concat_ws(chr(10), review_comment_title, review_comment_message), coalesce(review_score < 3, false),
               order_id IN (SELECT order_id FROM '{odd}/order_headers.parquet'
                            WHERE order_delivered_customer_date > order_estimated_delivery_date)
        FROM '{odd}/order_reviews.parquet'""").fetchall()
    found, total = {}, Counter()
    for text, *flags in rows:
        own = words(text)
        for word in own:
            found.setdefault(word, Counter()).update({"n": 1, "poor": flags[0], "late": bool(flags[1])})
        total.update({"n": bool(own), "poor": bool(own) and flags[0], "late": bool(own) and bool(flags[1])})
    got = {r["word"]: tuple(r)[1:] for r in review_complaint_words(spark, odd).collect()}
    assert len(got) > 50 and got.keys() == found.keys()
    for word, c in found.items():
        lifts = [c[k] / c["n"] / (total[k] / total["n"]) for k in ("poor", "late")]
        assert got[word] == pytest.approx((c["n"], c["poor"], c["late"], *lifts)), word
