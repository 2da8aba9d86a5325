"""Address-file jobs: department and source label per address, and the per-department export."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.numbers import DECIMAL_TEXT_PATTERN, parse_decimal_text
from shopflow.functions.retail import source_label
from shopflow.functions.text import leading_chars, plain_spelling
from shopflow.session import work_dir
from shopflow.sinks.files import write_csv_by_key
from shopflow.sources.files import read_csv_declared
from shopflow.sources.tables import read_table

# Declared schema of the national address file (all text).
ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("id_bano", T.StringType()),
        T.StructField("num_voie", T.StringType()),
        T.StructField("nom_voie", T.StringType()),
        T.StructField("code_postal", T.StringType()),
        T.StructField("nom_commune", T.StringType()),
        T.StructField("code_source_bano", T.StringType()),
        T.StructField("latitude", T.StringType()),
        T.StructField("longitude", T.StringType()),
    ]
)


def with_department(addresses: DataFrame) -> DataFrame:
    """Add ``code_depart`` (first two postcode characters, as text) and ``source`` (label)."""
    return addresses.withColumn("code_depart", leading_chars("code_postal", 2)).withColumn(
        "source", source_label("code_source_bano")
    )


def read_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The address table under its declared schema (columns by name, all text)."""
    return read_table(spark, tables_dir, "addresses").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ADDRESS_SCHEMA.fields]
    )


def department_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct non-NULL departments of the address file."""
    addr = read_table(spark, tables_dir, "addresses").select(leading_chars("code_postal", 2).alias("code_depart"))
    return addr.where(F.col("code_depart").isNotNull()).distinct()


def address_source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses and distinct ids per department and source label (two plain aggregations: per
    id, then per department and source)."""
    addr = with_department(read_table(spark, tables_dir, "addresses"))
    per_id = addr.groupBy("code_depart", "source", "id_bano").agg(F.count(F.lit(1)).alias("_n"))
    return per_id.groupBy("code_depart", "source").agg(
        F.sum("_n").alias("addresses"),
        F.count("id_bano").alias("distinct_ids"),
    )


def address_department_export(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    departments: Iterable[str] | None = None,
    files_per_department: int | None = 1,
) -> DataFrame:
    """Write one semicolon-separated CSV folder per department in a single scan of the input.

    Only the departments written are replaced under ``target``; rows without a department are not
    written. ``files_per_department`` files are written per department (one by default), or,
    with None, as many as each department's size needs. Returns the rows written.
    """
    rows = with_department(read_addresses(spark, tables_dir))
    return write_csv_by_key(
        rows,
        target or work_dir(spark, "address_export"),
        key="code_depart",
        folder_column="dept",
        keys=departments,
        files_per_key=files_per_department,
        sep=";",
    )


# Expected-result SQL (DuckDB dialect) used by tests to check the jobs above.
_SOURCE_LABEL_SQL = """CASE code_source_bano WHEN 'OSM' THEN 'OpenStreetMap' WHEN 'OD' THEN 'OpenData'
    WHEN 'O+O' THEN 'OpenData OSM' WHEN 'CAD' THEN 'Cadastre' WHEN 'C+O' THEN 'Cadastre OSM' END"""

DEPARTMENT_CODES_SQL = """
SELECT DISTINCT substr(code_postal, 1, 2) AS code_depart FROM addresses WHERE code_postal IS NOT NULL
"""

ADDRESS_SOURCE_MIX_SQL = f"""
SELECT substr(code_postal, 1, 2) AS code_depart, {_SOURCE_LABEL_SQL} AS source,
       COUNT(*) AS addresses, COUNT(DISTINCT id_bano) AS distinct_ids
FROM addresses GROUP BY 1, 2
"""

ADDRESS_DEPARTMENT_EXPORT_SQL = f"""
SELECT id_bano, num_voie, nom_voie, code_postal, nom_commune, code_source_bano, latitude, longitude,
       substr(code_postal, 1, 2) AS code_depart, {_SOURCE_LABEL_SQL} AS source
FROM addresses WHERE code_postal IS NOT NULL
"""


def department_commune_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses and distinct street names per department and commune, to size per-commune work
    inside the per-department export (two plain aggregations: per street, then per commune)."""
    addr = with_department(read_table(spark, tables_dir, "addresses"))
    per_street = addr.groupBy("code_depart", "nom_commune", "nom_voie").agg(F.count(F.lit(1)).alias("_n"))
    return per_street.groupBy("code_depart", "nom_commune").agg(
        F.sum("_n").alias("addresses"), F.count("nom_voie").alias("streets")
    )


DEPARTMENT_COMMUNE_COUNTS_SQL = """
SELECT substr(code_postal, 1, 2) AS code_depart, nom_commune, COUNT(*) AS addresses,
       COUNT(DISTINCT nom_voie) AS streets
FROM addresses GROUP BY 1, 2
"""


def _comparable(text: str) -> F.Column:
    """Decimal text as a number that compares with two-decimal bounds as the exact value does: digits past the
    second decimal count as half a hundredth. NULL for numbers far beyond any coordinate."""
    head = F.regexp_extract(text, r"^(-?[0-9]+(\.[0-9]{1,2})?)", 1).try_cast("decimal(30,3)")
    rest = F.when(F.col(text).rlike(r"\.[0-9]{2}[0-9]*[1-9]"), F.lit("0.005")).otherwise(F.lit("0")).cast("decimal(4,3)")
    return F.when(F.startswith(F.col(text), F.lit("-")), head - rest).otherwise(head + rest)


def addresses_outside_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses whose coordinates lie in none of the boxes of their department, to be corrected.

    Edges are inside. Addresses without a postcode, a readable coordinate pair or a box for their
    department are left out. An id that occurs with several values gives one row, the least of them.
    """
    box = F.struct("min_latitude", "max_latitude", "min_longitude", "max_longitude")
    boxes = read_table(spark, tables_dir, "department_boxes").groupBy("department").agg(F.collect_list(box).alias("boxes"))
    placed = (
        read_table(spark, tables_dir, "addresses")
        .select("id_bano", leading_chars("code_postal", 2).alias("department"), "latitude", "longitude")
        .withColumns({"lat": F.trim("latitude"), "lon": F.trim("longitude")})
        .where(F.col("lat").rlike(DECIMAL_TEXT_PATTERN) & F.col("lon").rlike(DECIMAL_TEXT_PATTERN))
        .withColumns({"lat": _comparable("lat"), "lon": _comparable("lon")})
    )
    inside = F.exists(
        "boxes",
        lambda b: F.coalesce(
            F.col("lat").between(b.min_latitude, b.max_latitude) & F.col("lon").between(b.min_longitude, b.max_longitude),
            F.lit(False),
        ),
    )
    outside = placed.join(boxes, "department").where(~inside)
    row = F.min(F.struct("department", "latitude", "longitude")).alias("row")
    return outside.groupBy("id_bano").agg(row).select("id_bano", "row.*")


ADDRESSES_OUTSIDE_DEPARTMENT_SQL = """
WITH placed AS (
  SELECT DISTINCT id_bano, left(code_postal, 2) AS department, latitude, longitude,
         CAST(trim(latitude) AS DECIMAL(38,18)) AS lat, CAST(trim(longitude) AS DECIMAL(38,18)) AS lon
  FROM addresses
  WHERE regexp_full_match(trim(latitude), '-?[0-9]+(\\.[0-9]+)?') AND regexp_full_match(trim(longitude), '-?[0-9]+(\\.[0-9]+)?'))
SELECT id_bano, department, latitude, longitude FROM placed p
WHERE department IN (SELECT department FROM department_boxes)
  AND NOT EXISTS (SELECT 1 FROM department_boxes b WHERE b.department = p.department
                  AND lat BETWEEN min_latitude AND max_latitude AND lon BETWEEN min_longitude AND max_longitude)
"""


def address_coordinate_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per department: addresses, and those whose latitude or longitude is missing, written with a
    decimal comma, or otherwise not a plain decimal number (after trimming spaces)."""
    addr = with_department(read_table(spark, tables_dir, "addresses"))
    lat, lon = F.col("latitude"), F.col("longitude")
    missing = lat.isNull() | lon.isNull()
    comma = F.coalesce(lat.contains(","), F.lit(False)) | F.coalesce(lon.contains(","), F.lit(False))
    bad = F.lit(False)
    for place in (lat, lon):
        bad = bad | F.coalesce(~F.trim(place).rlike(DECIMAL_TEXT_PATTERN), F.lit(False))
    return addr.groupBy("code_depart").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.count(F.when(missing, F.lit(1))).alias("missing_coordinates"),
        F.count(F.when(comma, F.lit(1))).alias("decimal_comma"),
        F.count(F.when(bad, F.lit(1))).alias("unparsable"),
    )


_PLAIN = "regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?')"
ADDRESS_COORDINATE_CHECK_SQL = f"""
SELECT substr(code_postal, 1, 2) AS code_depart, COUNT(*) AS addresses,
       COUNT(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates,
       COUNT(*) FILTER (WHERE contains(latitude, ',') OR contains(longitude, ',')) AS decimal_comma,
       COUNT(*) FILTER (WHERE (latitude IS NOT NULL AND NOT {_PLAIN.format(c='latitude')})
                           OR (longitude IS NOT NULL AND NOT {_PLAIN.format(c='longitude')})) AS unparsable
FROM addresses GROUP BY 1
"""


def read_address_file(spark: SparkSession, paths: str | Iterable[str], sep: str = ",") -> DataFrame:
    """Delimited address files with a header, read under their declared schema. NULL and empty text stay apart."""
    return read_csv_declared(spark, paths, ADDRESS_SCHEMA, sep=sep, keep_text=True)


def street_directory(addresses: DataFrame) -> DataFrame:
    """Each street with its number of addresses, range of house numbers and mean position.

    Addresses with the same ``id_bano`` count once. Streets are the same if their postcodes are equal and the names of
    commune and street differ only in accents, case, spaces or punctuation; the smallest spelling is shown. The
    position is the mean over addresses whose latitude and longitude are both plain decimal numbers.
    """
    places = [parse_decimal_text(c, 30, 15) for c in ("latitude", "longitude")]
    placed = places[0].isNotNull() & places[1].isNotNull()
    number = F.regexp_extract("num_voie", "^[0-9]+", 0).try_cast("bigint")
    once = addresses.dropDuplicates(["id_bano"])
    # Spellings are summed up first, so that only distinct names need folding.
    spelled = once.groupBy("code_postal", "nom_commune", "nom_voie").agg(
        F.count("id_bano").alias("addresses"), F.min(number).alias("first_number"), F.max(number).alias("last_number"),
        F.count_if(placed).alias("placed"), *[F.sum(F.when(placed, p)).alias(c) for p, c in zip(places, ("latitude", "longitude"))],
    )
    folded = spelled.groupBy("code_postal", plain_spelling("nom_commune").alias("_commune"), plain_spelling("nom_voie").alias("_street"))
    return folded.agg(
        F.min("nom_commune").alias("nom_commune"), F.min("nom_voie").alias("nom_voie"), F.sum("addresses").alias("addresses"),
        F.min("first_number").alias("first_number"), F.max("last_number").alias("last_number"),
        *[F.try_divide(F.sum(c).cast("double"), F.sum("placed")).alias(c) for c in ("latitude", "longitude")],
    ).drop("_commune", "_street")


def street_directory_build(spark: SparkSession, files: str | Iterable[str]) -> DataFrame:
    """The street directory of the national address file, for maps and search."""
    return street_directory(read_address_file(spark, files))


_FOLDED = "regexp_replace(lower(strip_accents({c})), '[^\\p{{L}}\\p{{Nd}}]', '', 'g')"
_PLACED = " AND ".join(f"regexp_full_match(trim({c}), '-?[0-9]+(\\.[0-9]+)?')" for c in ("latitude", "longitude"))
STREET_DIRECTORY_BUILD_SQL = f"""
WITH once AS (SELECT DISTINCT ON (id_bano) *, TRY_CAST(regexp_extract(num_voie, '^[0-9]+') AS BIGINT) AS number, {_PLACED} AS placed FROM addresses)
SELECT code_postal, MIN(nom_commune) AS nom_commune, MIN(nom_voie) AS nom_voie, COUNT(*) AS addresses, MIN(number) AS first_number,
       MAX(number) AS last_number, SUM(TRY_CAST(trim(latitude) AS DECIMAL(30,15))) FILTER (placed)::DOUBLE / nullif(count_if(placed), 0) AS latitude, SUM(TRY_CAST(trim(longitude) AS DECIMAL(30,15))) FILTER (placed)::DOUBLE / nullif(count_if(placed), 0) AS longitude
FROM once GROUP BY code_postal, {_FOLDED.format(c="nom_commune")}, {_FOLDED.format(c="nom_voie")}
"""
