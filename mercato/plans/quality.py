"""Data-quality reports over the nine raw tables.

Each check is one aggregation per table (or per relationship); results of
several tables are stacked with ``unionByName`` into one small report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.stats import quantiles_of_counts, ranked_counts
from mercato.sources.schemas import PRIMARY_KEYS, TABLE_NAMES
from mercato.sources.tables import read_tables


def _stack(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ------------------------------------------------------------ primary keys --

def key_report(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows, null keys, duplicated key values and the rows carrying them.

    Rows are first counted per key value (combined map-side), so the report
    costs one shuffle of distinct keys, however often a key repeats.
    """
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    dup = F.col(key).isNotNull() & (F.col("n") > 1)
    return per_key.agg(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.count_if(dup).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(dup, F.col("n"))), F.lit(0)).cast("long").alias("duplicate_rows"))


def dq_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table with a declared key: rows, null keys, duplicated keys and their rows."""
    t = read_tables(spark, source_dir)
    return _stack([key_report(t.table(name), name, key) for name, key in PRIMARY_KEYS.items()])


def _pk_sql(table: str, key: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_column, coalesce(sum(n), 0)::BIGINT AS rows, "
            f"coalesce(sum(n) FILTER (WHERE k IS NULL), 0)::BIGINT AS null_keys, "
            f"count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS duplicate_keys, "
            f"coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n > 1), 0)::BIGINT AS duplicate_rows "
            f"FROM (SELECT {key} AS k, count(*) AS n FROM {table} GROUP BY {key}) x")


DQ_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(_pk_sql(t, k) for t, k in PRIMARY_KEYS.items())


# ------------------------------------------------------------ foreign keys --

FOREIGN_KEYS = (
    # (child table, child column, parent table, parent column)
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
)


def orphan_report(child: DataFrame, ref: str, parent: DataFrame, key: str, name: str) -> DataFrame:
    """Child rows whose reference matches no parent row, counted per relationship.

    Child references are reduced to distinct values with their row counts
    before the anti join, so a hot reference value (one seller with a large
    share of all items) is a single row by the time it is shuffled.
    """
    refs = (child.filter(F.col(ref).isNotNull()).groupBy(F.col(ref).alias("_ref"))
            .agg(F.count(F.lit(1)).alias("n")))
    parents = parent.select(F.col(key).alias("_ref")).filter(F.col("_ref").isNotNull())
    orphans = refs.join(parents, "_ref", "left_anti")
    total = refs.select(F.coalesce(F.sum("n"), F.lit(0)).cast("long")).scalar()
    return orphans.agg(F.lit(name).alias("relationship"), total.alias("rows"),
                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
                       F.count(F.lit(1)).alias("orphan_keys"))


def relationship_name(child: str, ref: str, parent: str, key: str) -> str:
    return f"{child}.{ref}→{parent}.{key}"


def dq_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows whose reference points to no parent row, per relationship."""
    t = read_tables(spark, source_dir)
    return _stack([orphan_report(t.table(c), r, t.table(p), k, relationship_name(c, r, p, k))
                   for c, r, p, k in FOREIGN_KEYS])


def _fk_sql(c: str, r: str, p: str, k: str) -> str:
    return (f"SELECT '{relationship_name(c, r, p, k)}' AS relationship, "
            f"count(*) AS rows, count(*) FILTER (WHERE NOT EXISTS "
            f"(SELECT 1 FROM {p} WHERE {p}.{k} = ch.{r})) AS orphan_rows, "
            f"count(DISTINCT CASE WHEN NOT EXISTS (SELECT 1 FROM {p} WHERE {p}.{k} = ch.{r}) "
            f"THEN ch.{r} END) AS orphan_keys FROM {c} ch WHERE ch.{r} IS NOT NULL")


DQ_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(_fk_sql(*fk) for fk in FOREIGN_KEYS)


# ----------------------------------------------------------------- missing --

def missing_report(df: DataFrame, table: str) -> DataFrame:
    """Null count and rate of every column of one table, from one aggregation."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
            for i, c in enumerate(cols)]
    return (agg.select("_rows", F.inline(F.array(*rows)))
            .select(F.lit(table).alias("table_name"), "column_name", F.col("_rows").alias("rows"),
                    F.col("nulls").cast("long").alias("nulls"),
                    F.try_divide(F.col("nulls").cast("double"),
                                 F.nullif(F.col("_rows"), F.lit(0)).cast("double")).alias("null_rate")))


def dq_missing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null count and null rate for every column of every table."""
    t = read_tables(spark, source_dir)
    return _stack([missing_report(t.table(name), name) for name in TABLE_NAMES])


def _missing_sql() -> str:
    from mercato.sources.schemas import SCHEMAS
    parts = []
    for table in TABLE_NAMES:
        for f in SCHEMAS[table].fields:
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
                         f"(count(*) FILTER (WHERE {f.name} IS NULL))::DOUBLE / nullif(count(*), 0) AS null_rate "
                         f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


DQ_MISSING_SQL = _missing_sql()


# -------------------------------------------------------------- duplicates --

def duplicate_report(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct whole rows (nulls equal) and the difference, for one table."""
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(F.lit(table).alias("table_name"),
                       F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                       F.count(F.lit(1)).alias("distinct_rows")).select(
        "table_name", "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("duplicate_rows"))


def dq_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fully repeated rows per table."""
    t = read_tables(spark, source_dir)
    return _stack([duplicate_report(t.table(name), name) for name in TABLE_NAMES])


DQ_DUPLICATES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in TABLE_NAMES)


# ----------------------------------------------------------- date sequence --

DATE_STEPS = (
    # (check name, earlier step, later step)
    ("purchase→approved", "order_purchase_timestamp", "order_approved_at"),
    ("approved→carrier", "order_approved_at", "order_delivered_carrier_date"),
    ("carrier→delivered", "order_delivered_carrier_date", "order_delivered_customer_date"),
    ("purchase→delivered", "order_purchase_timestamp", "order_delivered_customer_date"),
)


def dq_date_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose lifecycle timestamps are out of order, per pair of steps."""
    o = read_tables(spark, source_dir).order_headers
    aggs = []
    for i, (_, a, b) in enumerate(DATE_STEPS):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"c{i}"), F.count_if(both & (F.col(a) > F.col(b))).alias(f"v{i}")]
    rows = [F.struct(F.lit(name).alias("check_name"), F.col(f"c{i}").alias("checked"),
                     F.col(f"v{i}").alias("violations")) for i, (name, _, _) in enumerate(DATE_STEPS)]
    return o.agg(*aggs).select(F.inline(F.array(*rows)))


DQ_DATE_SEQUENCE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS check_name, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS checked, "
    f"count(*) FILTER (WHERE {a} > {b}) AS violations FROM order_headers"
    for n, a, b in DATE_STEPS)


# ---------------------------------------------------------------- outliers --

OUTLIER_COLUMNS = (("order_items", "price"), ("order_items", "freight_value"),
                   ("order_payments", "payment_value"))


def fence_report(values: DataFrame) -> DataFrame:
    """Exact quartiles, 1.5 IQR fences and outlier counts per ``column_name``.

    ``values`` is long form (column_name, v) and is read once: quartiles and
    outliers both come from the stored counts of its distinct values.
    """
    ranked = ranked_counts(values, "column_name", "v")
    q = quantiles_of_counts(ranked, [0.25, 0.75]).select("g", F.col("q0").alias("q1"), F.col("q1").alias("q3"))
    fences = q.select("*", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"))
    outside = (F.col("v") < F.col("lower")) | (F.col("v") > F.col("upper"))
    return (ranked.join(F.broadcast(fences), "g").groupBy(F.col("g").alias("column_name"))
            .agg(F.sum("cnt").alias("values"), F.first("q1").alias("q1"), F.first("q3").alias("q3"),
                 F.first("lower").alias("lower"), F.first("upper").alias("upper"),
                 F.sum(F.when(outside, F.col("cnt")).otherwise(0)).alias("outliers")))


def dq_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amounts outside the interquartile fences for item price, freight and payment value."""
    t = read_tables(spark, source_dir)
    values = _stack([t.table(tb).select(F.lit(f"{tb}.{c}").alias("column_name"), F.col(c).cast("double").alias("v"))
                     for tb, c in OUTLIER_COLUMNS])
    return fence_report(values).orderBy("column_name")


DQ_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{tb}.{c}' AS column_name, count({c}) AS values, q.q1, q.q3,
       q.q1 - 1.5 * (q.q3 - q.q1) AS lower, q.q3 + 1.5 * (q.q3 - q.q1) AS upper,
       count(*) FILTER (WHERE {c}::DOUBLE < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR {c}::DOUBLE > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM {tb}, (SELECT quantile_cont({c}::DOUBLE, 0.25) AS q1, quantile_cont({c}::DOUBLE, 0.75) AS q3 FROM {tb}) q
GROUP BY q.q1, q.q3""" for tb, c in OUTLIER_COLUMNS)


# ------------------------------------------------------------- review text --

LONG_MESSAGE_CHARS = 1000


def dq_review_text_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review comment text: present, empty, blank-only, multi-line and long messages."""
    r = read_tables(spark, source_dir).order_reviews
    m = F.col("review_comment_message")
    return r.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(m).alias("with_message"),
        F.count_if(m == F.lit("")).alias("empty"),
        F.count_if((m != F.lit("")) & m.rlike(r"(?U)^\s+$")).alias("blank"),
        F.count_if(m.contains("\n") | m.contains("\r")).alias("multi_line"),
        F.count_if(F.char_length(m) > LONG_MESSAGE_CHARS).alias("long"))


DQ_REVIEW_TEXT_PROFILE_SQL = r"""
SELECT count(*) AS rows, count(review_comment_message) AS with_message,
       count(*) FILTER (WHERE review_comment_message = '') AS empty,
       count(*) FILTER (WHERE review_comment_message <> '' AND regexp_full_match(review_comment_message, '[\s\x0B\x{85}\p{Z}]+')) AS blank,
       count(*) FILTER (WHERE contains(review_comment_message, chr(10)) OR contains(review_comment_message, chr(13))) AS multi_line,
       count(*) FILTER (WHERE length(review_comment_message) > 1000) AS long
FROM order_reviews
"""
