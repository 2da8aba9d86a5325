"""Jobs over order-topic records (topic, partition, offset, timestamp, key, value), read as a
batch table. The streaming forms of the same jobs live in ``shopflow.streaming``."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.messages import (
    is_json_object,
    message_number,
    order_message_json,
    parse_order_message,
    typed_order_fields,
)
from shopflow.plans.orders import ORDER_COLUMNS
from shopflow.session import work_dir
from shopflow.sinks.tables import create_table_if_missing, quoted_name
from shopflow.sinks.topics import publish
from shopflow.sources.tables import read_table

RECORD_ID = ("topic", "partition", "offset")


def parse_records(records: DataFrame) -> DataFrame:
    """Typed order columns for records whose value is a JSON object (one row per record)."""
    return (
        records.where(is_json_object("value"))
        .select(*RECORD_ID, parse_order_message("value").alias("m"))
        .select(*RECORD_ID, *typed_order_fields("m"))
    )


def quarantine_records(records: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object, kept aside with their identity and value."""
    return records.where(~F.coalesce(is_json_object("value"), F.lit(False))).select(*RECORD_ID, "value")


def _one_record_per_order(records: DataFrame, earliest: bool) -> DataFrame:
    candidates = records.withColumn("orderid", message_number("value", "orderid"))
    record = F.struct("timestamp", "topic", "partition", "offset", "value")
    best = candidates.where(F.col("orderid").isNotNull()).groupBy("orderid").agg(
        (F.min(record) if earliest else F.max(record)).alias("r")
    )
    return best.select("orderid", "r.topic", "r.partition", "r.offset", "r.timestamp", "r.value")


def earliest_per_order(records: DataFrame) -> DataFrame:
    """One record per order id made of ASCII digits: the earliest by timestamp, then topic,
    partition, offset. An aggregation keeps the smallest record per order id, partially
    aggregated before the shuffle, so no group is collected into one task; Spark runs it
    sort-based, as its buffer is a struct holding text."""
    return _one_record_per_order(records, earliest=True)


def newest_per_order(records: DataFrame) -> DataFrame:
    """Like ``earliest_per_order`` but keeping the newest record per order id."""
    return _one_record_per_order(records, earliest=False)


def state_revenue(kept: DataFrame) -> DataFrame:
    """Orders and total price per state over de-duplicated order records."""
    parsed = kept.select(parse_order_message("value").alias("m"))
    return parsed.groupBy(F.col("m.state").alias("state")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("m.totalprice").cast("bigint").alias("total_price")
    )


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_messages")


def order_message_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """Typed order columns of every record whose value is a JSON object. The other records are set aside in the
    folder ``quarantine``, which they replace; by default in a new one below the checkpoint folder."""
    records = _records(spark, tables_dir)
    quarantine_records(records).write.mode("overwrite").parquet(quarantine or work_dir(spark, "quarantine"))
    return parse_records(records)


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that can't become an order, with the first reason that applies: ``no value``, ``not an object``
    (the value isn't exactly one valid JSON object) or ``no order id`` (no string of digits that fits 64 bits)."""
    reason = (
        F.when(F.coalesce(F.col("value").rlike(r"^[ \t\n\r]*\z"), F.lit(True)), "no value")
        .when(~is_json_object("value"), "not an object")
        .when(message_number("value", "orderid").isNull(), "no order id")
    )
    return records.withColumn("reason", reason).where("reason IS NOT NULL").select(*RECORD_ID, "reason", "value")


def quarantine_rejects(records: DataFrame, table: str) -> DataFrame:
    """Add the rejected records to catalog table ``table``, which is made if it is missing, and return it. Records
    that it already holds are not added again."""
    spark = records.sparkSession
    create_table_if_missing(spark, table, "topic STRING, partition INT, offset BIGINT, reason STRING, value STRING")
    known = spark.table(quoted_name(table)).select(*RECORD_ID)
    rejected_records(records).join(known, list(RECORD_ID), "left_anti").write.insertInto(quoted_name(table))
    return spark.table(quoted_name(table))


def missing_order_messages(orders: DataFrame, records: DataFrame) -> DataFrame:
    """``orderid, key, value``: a message for each distinct order header whose id no record holds. Numbers in records
    may carry a minus or leading zeros."""
    sent = records.select(message_number("value", "orderid", r"^-?[0-9]+\z").alias("orderid")).where("orderid IS NOT NULL").distinct()
    missing = orders.select(*ORDER_COLUMNS).distinct().join(sent, "orderid", "left_anti")
    return missing.select("orderid", F.lit(None).cast("string").alias("key"), order_message_json(missing).alias("value"))


def publish_missing_orders(
    orders: DataFrame, records: DataFrame, topic: str, bootstrap_servers: str,
    options: Mapping[str, str] | None = None, sink_format: str = "kafka",
) -> None:
    """Send the orders that never reached ``topic``, whose records so far are ``records``. Once they are among the
    records, a second run sends none. See ``shopflow.sinks.topics.publish`` for the delivery settings."""
    publish(missing_order_messages(orders, records), bootstrap_servers, topic, options, sink_format)


def order_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per order id, the earliest by timestamp (ties: topic, partition, offset)."""
    return earliest_per_order(_records(spark, tables_dir))


def stream_state_revenue_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and total price per state, each order counted once (its earliest record)."""
    return state_revenue(earliest_per_order(_records(spark, tables_dir)))


def message_counts_per_5s(spark: SparkSession, tables_dir: str, length: str = "5 seconds") -> DataFrame:
    """Records per topic and tumbling window of record time (epoch-aligned, half-open)."""
    counts = _records(spark, tables_dir).groupBy("topic", F.window("timestamp", length).alias("w")).agg(
        F.count(F.lit(1)).alias("records")
    )
    return counts.select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records")


def late_order_messages(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Records that reached the topic more than ``threshold_seconds`` after their order date."""
    recs = _records(spark, tables_dir).where(is_json_object("value"))
    orderdate = F.try_to_timestamp(F.get_json_object("value", "$.orderdate"), F.lit("yyyy-MM-dd HH:mm:ss"))
    with_dates = recs.select(*RECORD_ID, orderdate.alias("orderdate"), "timestamp").where(
        F.col("orderdate").isNotNull()
    )
    delay = F.unix_seconds("timestamp") - F.unix_seconds("orderdate")
    return with_dates.withColumn("delay_seconds", delay).where(F.col("delay_seconds") > threshold_seconds)


def order_json_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order header as an unkeyed JSON order message (key NULL, value JSON text)."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return orders.select(F.lit(None).cast("string").alias("key"), order_message_json(orders).alias("value"))


def keyed_order_messages(spark: SparkSession, tables_dir: str, key_column: str = "orderid") -> DataFrame:
    """Every order header as a JSON order message keyed by the text of ``key_column``."""
    orders = read_table(spark, tables_dir, "shop_orders")
    return orders.select(F.col(key_column).cast("string").alias("key"), order_message_json(orders).alias("value"))


def publish_orders(
    spark: SparkSession,
    tables_dir: str,
    topic: str,
    bootstrap_servers: str,
    key_column: str | None = None,
    options: Mapping[str, str] | None = None,
    sink_format: str = "kafka",
) -> None:
    """Send every order header to ``topic`` as a JSON message, keyed by the text of ``key_column`` if one
    is given. See ``shopflow.sinks.topics.publish`` for the delivery settings."""
    if key_column is None:
        messages = order_json_messages(spark, tables_dir)
    else:
        messages = keyed_order_messages(spark, tables_dir, key_column)
    publish(messages, bootstrap_servers, topic, options, sink_format)


def merged_orders(orders: DataFrame, records: DataFrame) -> DataFrame:
    """Order headers upserted with the newest message per order id: headers whose id has a
    message are replaced by one row built from it, other headers stay as they are.

    The headers' side needs only the order ids that have a message, so it reads no message text
    past the scan.
    """
    newest = newest_per_order(records).select("orderid", F.struct("timestamp", "topic", "partition", "offset", "value").alias("r"))
    kept = orders.join(newest.select("orderid"), "orderid", "left_anti").select(*ORDER_COLUMNS)
    parsed = newest.select(parse_order_message("r.value").alias("m"))
    from_messages = parsed.select(*typed_order_fields("m")).select(
        "orderid",
        "customerid",
        "campaignid",
        "orderdate",
        "city",
        "state",
        "zipcode",
        "paymenttype",
        F.col("totalprice").cast("string").alias("totalprice"),
        "numorderlines",
        F.col("numunit").alias("numunits"),
    )
    return kept.unionByName(from_messages)


# Expected-result SQL (DuckDB dialect) used by tests to check the jobs above.
_OBJECTS = (
    "(SELECT *, CAST(value AS JSON) AS j FROM order_messages "
    "WHERE json_valid(value) AND json_type(CAST(value AS JSON)) = 'OBJECT')"
)
_DIGITS = "CASE WHEN json_type(j->'{f}') = 'VARCHAR' AND regexp_full_match(j->>'{f}', '[0-9]+') THEN TRY_CAST(j->>'{f}' AS {t}) END"
_TYPED = f"""
       {_DIGITS.format(f='orderid', t='BIGINT')} AS orderid,
       {_DIGITS.format(f='customerid', t='BIGINT')} AS customerid,
       {_DIGITS.format(f='campaignid', t='INTEGER')} AS campaignid,
       try_strptime(j->>'orderdate', '%Y-%m-%d %H:%M:%S') AS orderdate,
       j->>'city' AS city, j->>'state' AS state, j->>'zipcode' AS zipcode, j->>'paymenttype' AS paymenttype,
       TRY_CAST(j->>'totalprice' AS INTEGER) AS totalprice,
       TRY_CAST(j->>'numorderlines' AS INTEGER) AS numorderlines,
       TRY_CAST(j->>'numunit' AS INTEGER) AS numunit"""

ORDER_MESSAGE_PARSE_SQL = f'SELECT topic, partition, "offset", {_TYPED} FROM {_OBJECTS} t'

ORDER_MESSAGE_DEDUP_SQL = f"""
SELECT orderid, topic, partition, "offset", timestamp, value FROM (
  SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY timestamp, topic, partition, "offset") AS rn
  FROM (SELECT *, {_DIGITS.format(f='orderid', t='BIGINT')} AS orderid FROM {_OBJECTS} t) x
  WHERE orderid IS NOT NULL) y
WHERE rn = 1
"""

STREAM_STATE_REVENUE_SQL = f"""
SELECT CAST(value AS JSON)->>'state' AS state, COUNT(*) AS orders,
       CAST(SUM(TRY_CAST(CAST(value AS JSON)->>'totalprice' AS BIGINT)) AS BIGINT) AS total_price
FROM ({ORDER_MESSAGE_DEDUP_SQL}) d GROUP BY 1
"""

MESSAGE_COUNTS_PER_5S_SQL = """
SELECT topic, timezone('UTC', time_bucket(INTERVAL 5 SECOND, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00')) AS window_start,
       timezone('UTC', time_bucket(INTERVAL 5 SECOND, timestamp, TIMESTAMPTZ '1970-01-01 00:00:00+00')) + INTERVAL 5 SECOND AS window_end,
       COUNT(*) AS records
FROM order_messages GROUP BY 1, 2, 3
"""

LATE_ORDER_MESSAGES_SQL = f"""
SELECT topic, partition, "offset", orderdate, timestamp,
       CAST(floor(epoch(timestamp)) - epoch(orderdate) AS BIGINT) AS delay_seconds
FROM (SELECT topic, partition, "offset", timestamp,
             try_strptime(j->>'orderdate', '%Y-%m-%d %H:%M:%S') AS orderdate FROM {_OBJECTS} t) x
WHERE orderdate IS NOT NULL AND floor(epoch(timestamp)) - epoch(orderdate) > 3600
"""

_PRICE = (
    "CASE WHEN regexp_full_match(trim(totalprice), '-?[0-9]+(\\.[0-9]+)?') "
    "THEN CAST(ROUND(TRY_CAST(trim(totalprice) AS DECIMAL(38,6)), 0) AS BIGINT) END"
)
_ORDER_JSON = f"""json_object('orderid', CAST(orderid AS VARCHAR), 'customerid', CAST(customerid AS VARCHAR),
       'campaignid', CAST(campaignid AS VARCHAR),
       'orderdate', strftime(timezone('UTC', orderdate), '%Y-%m-%d %H:%M:%S'),
       'city', city, 'state', state, 'zipcode', zipcode, 'paymenttype', paymenttype,
       'totalprice', {_PRICE}, 'numorderlines', CAST(numorderlines AS BIGINT), 'numunit', CAST(numunits AS BIGINT))"""

ORDER_JSON_PUBLISH_SQL = f"SELECT CAST(NULL AS VARCHAR) AS key, CAST({_ORDER_JSON} AS VARCHAR) AS value FROM shop_orders"

KEYED_MESSAGE_PUBLISH_SQL = f"SELECT CAST(orderid AS VARCHAR) AS key, CAST({_ORDER_JSON} AS VARCHAR) AS value FROM shop_orders"

ORDER_MESSAGE_REJECTS_SQL = f"""
SELECT topic, partition, "offset", reason, value FROM (
  SELECT *, CASE WHEN value IS NULL OR regexp_full_match(value, '[ \\t\\n\\r]*') THEN 'no value'
                 WHEN NOT json_valid(value) OR json_type(TRY_CAST(value AS JSON)) <> 'OBJECT' THEN 'not an object'
                 WHEN {_DIGITS.format(f='orderid', t='BIGINT').replace("j->", "TRY_CAST(value AS JSON)->")} IS NULL THEN 'no order id' END AS reason
  FROM order_messages) WHERE reason IS NOT NULL
"""

MISSING_ORDER_PUBLISH_SQL = f"""
SELECT orderid, CAST(NULL AS VARCHAR) AS key, CAST({_ORDER_JSON} AS VARCHAR) AS value FROM (SELECT DISTINCT * FROM shop_orders)
WHERE orderid NOT IN (SELECT TRY_CAST(j->>'orderid' AS BIGINT) FROM {_OBJECTS} t
                      WHERE json_type(j->'orderid') = 'VARCHAR' AND regexp_full_match(j->>'orderid', '-?[0-9]+')
                        AND TRY_CAST(j->>'orderid' AS BIGINT) IS NOT NULL)
"""

ORDER_MESSAGE_MERGE_SQL = f"""
WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY timestamp DESC, topic DESC, partition DESC, "offset" DESC) AS rn
    FROM (SELECT t.*, {_TYPED} FROM {_OBJECTS} t) x WHERE orderid IS NOT NULL) y
  WHERE rn = 1)
SELECT orderid, customerid, campaignid, orderdate, city, state, zipcode, paymenttype, totalprice, numorderlines, numunits
FROM shop_orders WHERE orderid NOT IN (SELECT orderid FROM m)
UNION ALL
SELECT orderid, customerid, campaignid, orderdate, city, state, zipcode, paymenttype,
       CAST(totalprice AS VARCHAR), numorderlines, numunit FROM m
"""


def merge_order_messages(spark: SparkSession, table: str, records: DataFrame, root: str) -> DataFrame:
    """Upsert the newest message per order id into catalog table ``table`` and swap the table to
    the merged version in one metadata step (see ``shopflow.sinks.tables.replace_table``).
    Applying the same messages again gives the same table."""
    from shopflow.sinks.tables import replace_table

    replace_table(spark, merged_orders(spark.table(table), records), table, root)
    return spark.table(table)


CUSTOMER_ORDER_SESSIONS_SQL = f"""
WITH orders AS (
  SELECT {_DIGITS.format(f='customerid', t='BIGINT')} AS customerid, try_strptime(j->>'orderdate', '%Y-%m-%d %H:%M:%S') AS orderdate,
         TRY_CAST(j->>'totalprice' AS BIGINT) AS price
  FROM (SELECT CAST(value AS JSON) AS j FROM ({ORDER_MESSAGE_DEDUP_SQL}))),
begun AS (SELECT *, coalesce(orderdate - lag(orderdate) OVER w >= INTERVAL 24 HOUR, true) AS apart FROM orders
          WHERE customerid IS NOT NULL AND orderdate IS NOT NULL WINDOW w AS (PARTITION BY customerid ORDER BY orderdate)),
numbered AS (SELECT *, SUM(apart::INT) OVER (PARTITION BY customerid ORDER BY orderdate ROWS UNBOUNDED PRECEDING) AS session FROM begun)
SELECT customerid, MIN(orderdate) AS session_start, MAX(orderdate) AS session_end, COUNT(*) AS orders, CAST(SUM(price) AS BIGINT) AS total_price
FROM numbered GROUP BY customerid, session
"""
