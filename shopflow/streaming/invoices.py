"""Streaming pick-up of daily invoice files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans.invoices import INVOICE_COLUMNS, INVOICE_FILE_COLUMNS
from shopflow.sources.files import EMPTY_MARKER, decoded_path, restore_empty_strings

# Daily files are read as text with their header, by position.
INVOICE_FILE_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in INVOICE_FILE_COLUMNS])


def read_invoice_files_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the rows of daily invoice CSV files as they land in ``folder``, with the name of
    each row's file in ``source_file``. Values are kept exactly as written."""
    reader = (
        spark.readStream.schema(INVOICE_FILE_SCHEMA)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", EMPTY_MARKER)
        .option("multiLine", True)
        .option("enforceSchema", True)
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = restore_empty_strings(reader.csv(folder))
    return rows.withColumn("source_file", decoded_path(F.col("_metadata.file_name"))).select(*INVOICE_COLUMNS)


def append_invoice_files(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the rows of newly landed daily files to the stacked invoice table at ``table``.

    The checkpoint remembers which files were taken, so restarts skip them.
    """
    rows = read_invoice_files_stream(spark, folder, files_per_batch)
    writer = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", table)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
