"""Search-index writes: one document per row."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


def write_documents(
    docs: DataFrame,
    index: str,
    options: Mapping[str, str] | None = None,
    id_column: str | None = None,
    sink_format: str = "org.elasticsearch.spark.sql",
) -> None:
    """Append every row of ``docs`` to ``index`` as a document, in one write.

    With ``id_column`` the column's value becomes the document id, so reloading a row replaces
    its document instead of adding another. ``options`` carries the connection settings
    (``es.nodes``, ``es.port``, credentials ...).
    """
    writer = docs.write.format(sink_format).mode("append")
    if id_column is not None:
        if id_column not in docs.columns:
            raise ValueError(f"{id_column!r} is not a column")
        writer = writer.option("es.mapping.id", id_column)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save(index)
