"""Ingestion of a few made-up text files with values that don't fit."""

from datetime import datetime
from decimal import Decimal

from mercato.plans.text_ingest import ingest_texts
from mercato.sources.schemas import SCHEMAS, TABLE_NAMES

ROWS = {
    "order_payments": ["o1,1,credit_card,3,10.50", "o1,2,voucher,x,3.999", "o2,1,boleto,1.0,", 'o3,1,"",2,1e2'],
    "order_reviews": ['r1,o1,5,,"Bem ""bom"",\r\nobrigado ",2021-02-01 00:00:00,2021-02-02 10:11:12.123456',
                      "r2,o1,bad,,,2021-02-30 00:00:00,"],
}


def test_values_that_do_not_fit(spark, tmp_path):
    for name in TABLE_NAMES:
        lines = [",".join(SCHEMAS[name].names), *ROWS.get(name, [])]
        (tmp_path / f"{name}.csv").write_bytes(("\n".join(lines) + "\n").encode())
    report = {tuple(r)[:2]: tuple(r)[2:] for r in ingest_texts(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert len(report) == sum(len(schema) for schema in SCHEMAS.values())
    assert report["order_payments", "payment_installments"] == (4, 2, "1.0")
    assert report["order_payments", "payment_value"] == (3, 1, "3.999")
    assert report["order_payments", "payment_type"] == (4, 0, None)
    assert report["order_reviews", "review_score"] == (2, 1, "bad")
    assert report["order_reviews", "review_creation_date"] == (2, 1, "2021-02-30 00:00:00")
    assert report["sellers", "seller_id"] == (0, 0, None)

    payments = spark.read.parquet(str(tmp_path / "out/tables/order_payments.parquet")).orderBy("order_id", "payment_sequential")
    assert [tuple(r)[2:] for r in payments.collect()] == [
        ("credit_card", 3, Decimal("10.50")), ("voucher", None, None), ("boleto", None, None), ("", 2, Decimal(100))]
    review = spark.read.parquet(str(tmp_path / "out/tables/order_reviews.parquet")).where("review_id = 'r1'").first()
    assert review["review_comment_title"] is None and review["review_comment_message"] == 'Bem "bom",\r\nobrigado '
    assert review["review_answer_timestamp"] == datetime(2021, 2, 2, 10, 11, 12, 123456)
    bad = spark.read.parquet(str(tmp_path / "out/quarantine/order_payments")).collect()
    assert sorted(tuple(r) for r in bad) == [("order_payments", "payment_installments", "o1", "x"),
                                             ("order_payments", "payment_installments", "o2", "1.0"),
                                             ("order_payments", "payment_value", "o1", "3.999")]
