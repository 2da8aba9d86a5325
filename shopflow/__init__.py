"""shopflow: retail, address and text data jobs written as Spark DataFrame plans.

Sub-packages:

* ``functions``  - Column expressions (number and date parsing, discounts, phone check, tokens).
* ``operators``  - DataFrame-to-DataFrame building blocks (sales joins, running totals, buckets,
  wide-column mapping, de-duplication).
* ``sources``    - readers for table folders, delimited files, text, catalog tables, JDBC, topics
  and wide-column stores.
* ``sinks``      - writers for single-file and per-key CSV, ORC, text, catalog tables, JDBC,
  search indexes and topics.
* ``plans``      - the end-to-end batch jobs; each takes a session and a folder of input tables.
* ``streaming``  - Structured Streaming jobs over the order topic and landing invoice files.
"""

__version__ = "0.1.0"
