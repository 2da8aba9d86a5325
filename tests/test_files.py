"""File readers and writers: exact round trips, single-file exports, per-department export."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.plans.addresses import ADDRESS_SCHEMA, with_department
from shopflow.sinks.files import write_csv_by_key, write_orc, write_single_csv, write_text_lines

# Made-up text values for the test that CSV handling often damages: outer spaces, empty vs NULL,
# separators, quotes and newlines.
ODD_TEXT = [" lead", "trail ", "", None, "a,b", 'say "hi"', "two\nlines", "semi;colon", "ß é 😀", "\\back"]


def data_files(folder):
    return sorted(f for f in os.listdir(folder) if not f.startswith((".", "_")))


def test_single_csv_export_has_one_file_and_header(spark, tmp_path):
    target = tmp_path / "report"
    os.makedirs(target)
    (target / "old.csv").write_text("stale\n")
    df = spark.range(100).select(F.col("id").cast("string").alias("state"), F.lit("c").alias("city"))
    write_single_csv(df, str(target))
    files = data_files(target)
    assert len(files) == 1 and files[0].endswith(".csv")
    assert (target / files[0]).read_text().splitlines()[0] == "state,city"


def test_single_csv_of_stored_rows_is_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    spark.range(100).repartition(5).write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    monkeypatch.setattr(type(rows), "repartition", None)
    for name, df in (("all", rows), ("none", rows.where("id < 0"))):
        write_single_csv(df, str(tmp_path / name), stored=True)
    (file,), (empty,) = data_files(tmp_path / "all"), data_files(tmp_path / "none")
    header, *lines = (tmp_path / "all" / file).read_text().splitlines()
    assert header == "id" and sorted(map(int, lines)) == list(range(100))
    assert (tmp_path / "none" / empty).read_text() == "id\n"


def test_address_export_one_folder_per_department(spark, tmp_path):
    rows = [(f"id{i}", "1", "rue", pc, "Ville", src, "1.0", "2.0")
            for i, (pc, src) in enumerate([("01400", "OSM"), ("20000", "CAD"), ("97400", "OD"), (None, "OSM"),
                                           ("7500", "BAN"), ("75001", "C+O"), ("75001", "C+O")])]
    addresses = with_department(spark.createDataFrame(rows, ADDRESS_SCHEMA))
    target = str(tmp_path / "export")
    written = write_csv_by_key(addresses, target, "code_depart", "dept", sep=";")
    assert written.count() == 6
    assert sorted(data_files(target)) == ["dept=01", "dept=20", "dept=75", "dept=97"]
    for d in ("01", "20", "75", "97"):
        files = data_files(os.path.join(target, f"dept={d}"))
        assert len(files) == 1
        header = open(os.path.join(target, f"dept={d}", files[0])).readline().strip()
        assert header.split(";")[-2:] == ["code_depart", "source"]
    # A second write of one department replaces only that department.
    write_csv_by_key(addresses, target, "code_depart", "dept", keys=["01"], sep=";")
    assert sorted(data_files(target)) == ["dept=01", "dept=20", "dept=75", "dept=97"]
    export_schema = T.StructType([*ADDRESS_SCHEMA.fields, T.StructField("code_depart", T.StringType()),
                                  T.StructField("source", T.StringType())])
    back = spark.read.schema(export_schema).option(
        "header", True).option("sep", ";").csv(os.path.join(target, "dept=75"))
    assert back.count() == 3 and {r.code_depart for r in back.collect()} == {"75"}


def test_export_files_per_department_parameter(spark, tmp_path):
    rows = [(f"id{i}", str(i), "rue", "75001", "Paris", "OSM", None, None) for i in range(400)]
    addresses = with_department(spark.createDataFrame(rows, ADDRESS_SCHEMA))
    target = str(tmp_path / "export")
    write_csv_by_key(addresses, target, "code_depart", "dept", files_per_key=4, sep=";")
    files = data_files(os.path.join(target, "dept=75"))
    assert 1 < len(files) <= 4


def test_export_adapts_file_count_to_department_size(spark, tmp_path):
    rows = [(f"id{i}", str(i), "rue " * 20, "75001" if i < 3000 else "01000", "Paris", "OSM", None, None)
            for i in range(3010)]
    addresses = with_department(spark.createDataFrame(rows, ADDRESS_SCHEMA)).repartition(8)
    target = str(tmp_path / "export")
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    try:
        written = write_csv_by_key(addresses, target, "code_depart", "dept", files_per_key=None, sep=";")
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    assert written.count() == 3010
    assert len(data_files(os.path.join(target, "dept=75"))) > 1
    assert len(data_files(os.path.join(target, "dept=01"))) == 1
    back = spark.read.option("header", True).option("sep", ";").csv(target)
    assert back.count() == 3010


def test_orc_export_options_and_unknown_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "orderid bigint, city string")
    with pytest.raises(ValueError):
        write_orc(df, str(tmp_path / "bad"), bloom_filter_columns=["nope"])
    assert not os.path.exists(tmp_path / "bad")
    write_orc(df, str(tmp_path / "orc"), bloom_filter_columns=["orderid"], dictionary_key_threshold=1.0,
              direct_encoding_columns=["city"])
    assert sorted(spark.read.orc(str(tmp_path / "orc")).collect()) == sorted(df.collect())


def test_orc_options_change_the_files(spark, tmp_path):
    df = spark.range(0, 20_000, 1, 1).select("id", F.concat(F.lit("city "), F.col("id") % 7).alias("city"))

    def size(name, **options):
        write_orc(df, str(tmp_path / name), **options)
        return sum(os.path.getsize(tmp_path / name / f) for f in data_files(tmp_path / name))

    plain = size("plain")
    assert size("bloom", bloom_filter_columns=["id"]) > plain + 5_000  # the filter's bits
    assert size("direct", direct_encoding_columns=["city"]) != plain  # no dictionary of the seven names
    assert size("threshold", dictionary_key_threshold=0.0) != plain


def test_word_lines_written_as_text(spark, tmp_path):
    lines = spark.createDataFrame([("(a,1)",), ("(b,c),2)",)], "value string")
    write_text_lines(lines, str(tmp_path / "t"), files=1)
    assert len(data_files(tmp_path / "t")) == 1
    assert sorted(r.value for r in spark.read.text(str(tmp_path / "t")).collect()) == ["(a,1)", "(b,c),2)"]


def test_daily_invoice_files_read_as_one_table(spark, tmp_path):
    from shopflow.plans.invoices import invoice_calendar_from_files, invoice_enrichment_from_files, read_invoice_files

    header = ",invoiceno,stockcode,description,quantity,unitprice,invoicedate,country\n"
    (tmp_path / "2011-02-28.csv").write_text(header + '7,1,22633,"a, b",2,5,2011-02-28 10:00:00,France\n'
                                             + ",2,85123A,,1,20.5,2/28/2011 9:05,Italy\n")
    (tmp_path / "2011-03-01.csv").write_text(header + '8,C3,1.9,"",-1,1.5,bad date, France\n')
    table = read_invoice_files(spark, str(tmp_path))
    assert table.count() == 3 and table.columns[0] == "source_file"
    listed = read_invoice_files(spark, [str(tmp_path / "2011-02-28.csv")] * 2)
    assert listed.count() == 2
    enriched = invoice_enrichment_from_files(spark, str(tmp_path)).collect()
    assert [(r.invoiceno, r.source_file, r.stockcode_num) for r in enriched] == [("1", "2011-02-28.csv", 22633)]
    cal = {r.invoiceno: r for r in invoice_calendar_from_files(spark, str(tmp_path)).collect()}
    assert str(cal["2"].add_month) == "2011-04-30" and cal["C3"].invoice_date is None and cal["C3"].description == ""


def test_replace_table_with_unusual_names_and_paths(spark, tmp_path):
    from shopflow.sinks.tables import replace_table

    root = str(tmp_path / "it's here")
    df = spark.createDataFrame([(1,)], "x int")
    replace_table(spark, df, "order", root)
    replace_table(spark, df.union(df), "order", root)
    assert spark.table("`order`").count() == 2
