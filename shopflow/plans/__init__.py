"""End-to-end batch jobs. Each job takes a session and the folder holding the input tables
(one Parquet dataset per table name, see ``shopflow.sources.tables``) and returns a DataFrame."""
