"""Wide-column order store jobs. The store is a catalog table of cells (row_key, family,
qualifier, value, version); flat order rows are read and written through a column mapping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.asof import latest_before
from shopflow.operators.wide_columns import CELL_COLUMNS, ORDER_MAPPING, ColumnMapping, cells_to_rows, rows_to_cells
from shopflow.plans.orders import order_cell_values
from shopflow.sinks.tables import create_table_if_missing
from shopflow.sources.tables import read_table

MAPPED_VIEW = "orders_mapped"


def mapped_orders(spark: SparkSession, store: str, mapping: ColumnMapping = ORDER_MAPPING) -> DataFrame:
    """The store's cells as flat order rows, newest version of each cell winning."""
    return cells_to_rows(spark.table(store), mapping)


CELL_DDL = "row_key STRING, family STRING, qualifier STRING, value STRING, version TIMESTAMP"


def _append_cells(cells: DataFrame, table: str, regions: int) -> None:
    # A new table is created with ``regions`` hash buckets on the row key, so later reads by row
    # key are co-located; cells are then appended by position in the table's column order.
    create_table_if_missing(cells.sparkSession, table, CELL_DDL, "row_key", regions)
    cells.select(*CELL_COLUMNS).write.insertInto(table)


def copy_orders(
    spark: SparkSession, store: str, target: str, state: str, regions: int = 3, mapping: ColumnMapping = ORDER_MAPPING
) -> DataFrame:
    """Select the mapped orders of one state with SQL over a named view, and copy every mapped
    row (not only the selected ones) as cells into store table ``target``."""
    rows = mapped_orders(spark, store, mapping)
    rows.createOrReplaceTempView(MAPPED_VIEW)
    selected = spark.sql(f"SELECT * FROM {MAPPED_VIEW} WHERE state = :state", args={"state": state})
    values = [F.col(name) for name, _, _ in mapping.columns]
    cells = rows_to_cells(rows, mapping, mapping.row_key, values).withColumn("version", F.current_timestamp())
    _append_cells(cells, target, regions)
    return selected


def file_sequence() -> Column:
    """The place of a row in its table: its file's path, then its position in the file."""
    return F.struct("_metadata.file_path", "_metadata.row_index")


def upsert_orders(spark: SparkSession, store: str, orders: DataFrame, regions: int = 3, sequence: Column | None = None) -> DataFrame:
    """Put order headers into the store by row key: one cell per non-NULL mapped field, newer than
    every existing cell. Among rows sharing an order id the later row wins field by field; NULL
    fields put nothing. Returns the store's mapped rows afterwards. ``sequence`` tells which row is
    later: ``file_sequence()`` for rows read from Parquet files, by default the order of partitions.
    """
    sequenced = orders.withColumn("_seq", F.monotonically_increasing_id() if sequence is None else sequence)
    # Orders are merged before they become cells, so that one row travels for each order and its cells stay together.
    latest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_seq"))).alias(name) for _, _, name in ORDER_MAPPING.columns]
    merged = sequenced.groupBy("orderid").agg(*latest)
    cells = rows_to_cells(merged, ORDER_MAPPING, "orderid", order_cell_values(merged))
    exists = spark.catalog.tableExists(store)
    newest = spark.table(store).agg(F.max("version")).first()[0] if exists else None
    version = F.lit(newest).cast("timestamp") + F.expr("INTERVAL 1 SECOND") if newest is not None else F.current_timestamp()
    _append_cells(cells.withColumn("version", version), store, regions)
    return mapped_orders(spark, store)


def row_history(cells: DataFrame, mapping: ColumnMapping = ORDER_MAPPING) -> DataFrame:
    """What each mapped row looked like over time: a row for each longest period in which no column changes.

    A column holds the value of its newest cell version, and NULL before the first. ``valid_from`` is inclusive;
    ``valid_to`` is the start of the next period, and NULL for the one that still lasts. Versions of one time change
    the row together; a version that repeats the current value starts no period.
    """
    names = [name for name, _, _ in mapping.columns]
    own = [(F.col("family") == family) & (F.col("qualifier") == qualifier) for _, family, qualifier in mapping.columns]
    put = [F.max(F.when(mine, F.struct("value"))).alias(name) for name, mine in zip(names, own)]
    mapped = cells.where(F.col("version").isNotNull() & F.greatest(*own))
    changes = latest_before(mapped.groupBy("row_key", F.col("version").alias("valid_from")).agg(*put), ["row_key"], "valid_from", names)
    before = lambda name: F.col(f"before_{name}")
    state = {name: F.coalesce(name, before(name))["value"] for name in names}
    first = F.coalesce(*[before(name) for name in names]).isNull()
    changed = F.lit(False)
    for name in names:
        changed = changed | ~state[name].eqNullSafe(before(name)["value"])
    periods = changes.where(first | changed).select("row_key", "valid_from", *[state[name].alias(name) for name in names])
    ended = latest_before(periods, ["row_key"], "valid_from", ["valid_from"], newest_first=True)
    return ended.select(F.col("row_key").alias(mapping.row_key), "valid_from", F.col("before_valid_from").alias("valid_to"), *names)


def order_store_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each order of the wide-column store looked like at any time."""
    return row_history(read_table(spark, tables_dir, "order_cells"))


_COLUMNS = [(name, f"family = '{family}' AND qualifier = '{qualifier}'") for name, family, qualifier in ORDER_MAPPING.columns]
_NAMES = ", ".join(name for name, _ in _COLUMNS)
ORDER_STORE_HISTORY_SQL = f"""
WITH times AS (SELECT DISTINCT row_key, version FROM order_cells WHERE {" OR ".join(f"({own})" for _, own in _COLUMNS)}),
states AS (SELECT row_key, version, {", ".join(
    f"(SELECT arg_max(value, c.version) FROM order_cells c WHERE c.row_key = t.row_key AND c.version <= t.version AND {own}) AS {name}"
    for name, own in _COLUMNS)} FROM times t),
starts AS (SELECT * FROM states WINDOW w AS (PARTITION BY row_key ORDER BY version)
           QUALIFY row_number() OVER w = 1 OR row({_NAMES}) IS DISTINCT FROM lag(row({_NAMES})) OVER w)
SELECT row_key AS order_id, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to, {_NAMES}
FROM starts
"""
