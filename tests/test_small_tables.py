"""Jobs on a few made-up rows, with the values they must give."""

import csv
import tempfile
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pytest

from mercato.operators.order_aggregates import order_main_category
from mercato.plans import ingest, mart, orders, reports
from mercato.sources.schemas import SCHEMAS, TABLE_NAMES
from mercato.sources.tables import read_tables

ROWS = {
    "customers": [("c1", "u1", 1000, "São  Paulo ", "SP"), ("c2", "u1", 2000, "sao paulo", "RJ"),
                  ("c2", "u1", 2000, "SAO PAULO", "RJ")],
    "order_headers": [
        ("o1", "c1", "delivered", datetime(2022, 1, 31, 23), datetime(2022, 2, 1, 1), datetime(2022, 2, 2, 1),
         datetime(2022, 2, 5, 23), datetime(2022, 2, 4)),
        ("o2", None, "canceled", datetime(2022, 2, 6, 9), None, None, None, datetime(2022, 2, 20))],
    "order_items": [("o1", 1, "p1", "s1", None, Decimal(10), Decimal(2)), ("o1", 2, "p1", "s1", None, Decimal(10), Decimal(2)),
                    ("o1", 3, "p2", "s2", None, Decimal(30), Decimal(1))],
    "order_payments": [("o1", 1, "credit_card", 3, Decimal(40)), ("o1", 2, "voucher", 1, Decimal(15))],
    "order_reviews": [("r1", "o1", 2, None, 'He said "late",\nthen left', None, None), ("r2", "o1", 5, None, None, None, None)],
    "products": [("p1", "brinquedos", *[None] * 7), ("p2", "livros", *[None] * 7)],
    "sellers": [("s1", 1, "Rio", "SP"), ("s2", 2, None, "RJ")],
    "geolocation": [(1, 0.5, 0.5, " ", "SP"), (None, 0.5, 0.5, None, "SP")],
    "category_translation": [("brinquedos", "toys")],
}


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="small-tables-")
    for name in TABLE_NAMES:
        spark.createDataFrame(ROWS[name], SCHEMAS[name]).write.parquet(f"{path}/{name}.parquet")
    return path


def test_master_row(spark, folder):
    tables = {row["order_id"]: row.asDict() for row in orders.build_master(read_tables(spark, folder)).where("customer_id = 'c1' or order_id = 'o2'").collect()}
    assert len(tables) == 2
    want = {
        "order_status": "delivered", "customer_unique_id": "u1", "customer_state": "SP", "item_count": 3,
        "total_price": 50, "total_freight": 5, "unique_sellers": 2, "unique_products": 2, "payment_count": 2,
        "payment_value": 55, "payment_installments_max": 3, "payment_installments_mean": 2.0, "paytype_boleto": 0,
        "paytype_credit_card": 1, "paytype_voucher": 1, "paytype_other": 0, "review_score": 3.5,
        "has_review_comment": 1, "product_category": "toys", "seller_state": "SP", "purchase_year": 2022,
        "purchase_month": 1, "purchase_dayofweek": "Monday", "purchase_hour": 23, "approval_delay_hours": 2.0,
        "carrier_delay_days": 1.0, "delivery_days": 5.0, "late_delivery": 1, "delivery_gap_days": 47 / 24,
        "delivered_flag": 1, "seller_customer_same_state": 1, "freight_ratio": 0.1, "order_value_per_item": 50 / 3,
        "purchase_ym": "2022-01"}
    assert {name: tables["o1"][name] for name in want} == pytest.approx(want)
    bare = tables["o2"]
    assert [bare[c] for c in ("total_price", "review_score", "delivery_days", "late_delivery", "delivered_flag")] == [None, None, None, 0, 0]


def test_unnamed_category_can_win(spark):
    items = spark.createDataFrame(
        [("o1", "plain"), ("o1", "plain"), ("o1", "toy"), ("o2", "gone"), ("o2", "gone"), ("o2", "toy"), ("o3", "gone"),
         ("o4", "plain"), ("o4", "zebra")], "order_id string, product_id string")
    products = spark.createDataFrame([("plain", None), ("toy", "brinquedos"), ("zebra", "zebra")],
                                     "product_id string, product_category_name string")
    names = spark.createDataFrame([("brinquedos", "toys")], SCHEMAS["category_translation"])
    found = {row[0]: row[1] for row in order_main_category(items, products, names).collect()}
    assert found == {"o1": "unknown", "o2": "toys", "o3": "unknown", "o4": "unknown"}


def test_order_facts(spark, folder):
    first, second = mart.mart_fact_orders(spark, folder).orderBy("order_id").collect()
    assert first["order_purchase_date"] == "2022-01-31" and second["order_purchase_date"] == "2022-02-06"
    assert [first[c] for c in ("customer_state", "seller_state", "item_count", "total_price", "payment_value", "review_score",
                               "late_delivery")] == ["SP", "SP", 3, 50, 55, 3.5, 1]
    assert second["item_count"] is None and second["late_delivery"] == 0


def test_workbook_sample_equals_the_master(spark, sf0001):
    from mercato.sources.tables import read_tables
    sample = reports.first_orders(read_tables(spark, sf0001), 50).collect()
    assert sample == orders.build_master(read_tables(spark, sf0001)).orderBy("order_id").limit(50).collect()


def test_kpi_summary(spark, folder, monkeypatch):
    model = {"model_selected": "RandomForest", "selected_auc": 0.73349, "optimal_threshold": 0.5, "optimal_precision": 0.25,
             "optimal_recall": None}
    monkeypatch.setattr(reports, "load_run", lambda *_: SimpleNamespace(metrics=model))
    assert [tuple(row) for row in reports.kpi_summary(spark, folder).collect()] == [
        ("Total Orders", "2"), ("Delivered Orders", "1"), ("Late Deliveries", "1"), ("Late Rate", "50.0"),
        ("Revenue Total", "50.00"), ("Average Order Value", "50.0"), ("Average Review Score", "3.5"),
        ("Average Delivery Days", "5.0"), ("Selected Model", "RandomForest"), ("Selected ROC-AUC", "0.733"),
        ("Optimal Threshold", "0.5"), ("Optimal Precision", "0.25"), ("Optimal Recall", None)]


def test_csv_tables_are_stored_once_with_keyless_rows_apart(spark):
    source, target = tempfile.mkdtemp(prefix="csv-"), tempfile.mkdtemp(prefix="stored-")
    for name in TABLE_NAMES:
        with open(f"{source}/{name}.csv", "w", newline="") as file:
            writer = csv.writer(file)
            writer.writerow(SCHEMAS[name].names)
            writer.writerows(ROWS[name])
    for _ in range(2):
        report = {row["table_name"]: row for row in ingest.ingest_raw_tables(spark, source, "csv", target).collect()}
        assert {name: row["rows_in"] for name, row in report.items()} == {name: len(rows) for name, rows in ROWS.items()}
        assert report["geolocation"]["rows_rejected"] == 1 and sum(row["rows_rejected"] for row in report.values()) == 1
        for name in ("order_headers", "order_items", "order_reviews", "order_payments"):
            stored = spark.read.parquet(f"{target}/tables/{name}")
            assert stored.schema == SCHEMAS[name]
            assert sorted(map(tuple, stored.collect())) == sorted(ROWS[name])
        assert spark.read.parquet(f"{target}/quarantine/geolocation").first()["table_name"] == "geolocation"


def test_cleaned_tables(spark, folder):
    report = {row[0]: tuple(row)[1:] for row in ingest.clean_tables(spark, folder).collect()}
    assert report["customers"] == (3, 2, 1, 2)
    assert report["sellers"] == (2, 1, 0, 2)
    assert report["geolocation"] == (2, 1, 0, 2)
    assert report["order_headers"] == (2, 0, 0, 2)
    clean = ingest.output_dir(spark, folder, "clean")
    assert {row[0] for row in spark.read.parquet(f"{clean}/customers.parquet").select("customer_city").collect()} == {"sao paulo"}
    assert all(row["cities_changed"] == row["rows_removed"] == 0 for row in ingest.clean_tables(spark, clean).collect())
