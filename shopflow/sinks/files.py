"""File writers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _csv_writer(df: DataFrame, sep: str, header: bool, timestamp_format: str = "yyyy-MM-dd HH:mm:ss"):
    # Values are written as they are: outer spaces kept, NULL as an empty field and an empty
    # string as two quotes, so a reader can tell them apart.
    return (
        df.write.option("header", header)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("timestampFormat", timestamp_format)
    )


def write_single_csv(
    df: DataFrame,
    target: str,
    sep: str = ",",
    header: bool = True,
    files: int = 1,
    timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
    stored: bool = False,
) -> None:
    """Replace folder ``target`` with ``files`` CSV files (one by default) holding ``df``.

    ``repartition`` (not ``coalesce``) keeps the upstream plan parallel; only the final write
    runs in ``files`` tasks. If ``df`` only reads ``stored`` files, the task that writes a single file reads them
    itself, as they are much smaller than shuffled rows. Timestamps are written with ``timestamp_format`` (whole seconds by
    default; ``yyyy-MM-dd HH:mm:ss.SSSSSS`` keeps microseconds).
    """
    rows = df.coalesce(1) if stored and files == 1 else df.repartition(files)
    _csv_writer(rows, sep, header, timestamp_format).mode("overwrite").csv(target)


def write_csv_by_key(
    df: DataFrame,
    target: str,
    key: str,
    folder_column: str = "dept",
    keys: Iterable[str] | None = None,
    files_per_key: int | None = 1,
    sep: str = ";",
) -> DataFrame:
    """Write one folder of delimited files per non-NULL value of ``key`` in a single pass.

    The key column stays in the files; folders are named ``{folder_column}={value}``. Only the
    folders of keys present in this write are replaced (dynamic partition overwrite); other
    folders stay. ``keys`` limits the write to listed values; rows with a NULL key are not
    written. Up to ``files_per_key`` files are written per key: rows are spread over them by a
    hash of the whole row, so one large key is written by that many tasks. The shuffle uses an
    explicit partition count (``spark.sql.shuffle.partitions``) so that adaptive execution does
    not merge the spread back into fewer tasks. With ``files_per_key=None`` the count adapts to
    each key's size instead: a rebalance by key lets adaptive execution split only oversized keys
    into several tasks (``spark.sql.adaptive.advisoryPartitionSizeInBytes``), still in one pass.
    Returns the rows that were written.
    """
    rows = df.where(F.col(key).isNotNull())
    if keys is not None:
        rows = rows.where(F.col(key).isin(list(dict.fromkeys(keys))))
    rows = rows.withColumn(folder_column, F.col(key))
    if files_per_key is None:
        out = rows.hint("rebalance", folder_column)
    else:
        spread = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_key))
        partitions = max(files_per_key, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        # Neighbouring partitions take a key's slots, so no two slots of a key share a file.
        slot = F.pmod(F.xxhash64(folder_column), F.lit(partitions)) + spread
        out = rows.repartitionById(partitions, F.pmod(slot, F.lit(partitions)).cast("int"))
    (
        _csv_writer(out, sep, True)
        .option("partitionOverwriteMode", "dynamic")
        .mode("overwrite")
        .partitionBy(folder_column)
        .csv(target)
    )
    return rows.drop(folder_column)


def write_orc(
    df: DataFrame,
    target: str,
    bloom_filter_columns: Sequence[str] = (),
    dictionary_key_threshold: float | None = None,
    direct_encoding_columns: Sequence[str] = (),
    bloom_filter_fpp: float | None = None,
) -> None:
    """Write ``df`` as ORC with bloom filters, dictionary threshold and direct encoding per column.

    Every named column must exist in ``df``; unknown names are rejected before anything is written.
    """
    unknown = [c for c in [*bloom_filter_columns, *direct_encoding_columns] if c not in df.columns]
    if unknown:
        raise ValueError(f"not columns of the table: {unknown}")
    writer = df.write.mode("overwrite")
    if bloom_filter_columns:
        writer = writer.option("orc.bloom.filter.columns", ",".join(bloom_filter_columns))
    if bloom_filter_fpp is not None:
        writer = writer.option("orc.bloom.filter.fpp", str(bloom_filter_fpp))
    if dictionary_key_threshold is not None:
        writer = writer.option("orc.dictionary.key.threshold", str(dictionary_key_threshold))
    if direct_encoding_columns:
        writer = writer.option("orc.column.encoding.direct", ",".join(direct_encoding_columns))
    writer.orc(target)


def write_text_lines(lines: DataFrame, target: str, files: int = 1) -> None:
    """Replace folder ``target`` with ``files`` plain-text files, one line per row of a
    single-string-column DataFrame."""
    lines.repartition(files).write.mode("overwrite").text(target)


def save_table(df: DataFrame, name: str, mode: str = "overwrite") -> None:
    """Save ``df`` as managed catalog table ``name`` (Parquet by default)."""
    df.write.mode(mode).saveAsTable(name)
