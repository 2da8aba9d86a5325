"""The street directory and file keywords, on rows made up for the tests."""

import math

import pytest

from shopflow.plans.addresses import ADDRESS_SCHEMA, STREET_DIRECTORY_BUILD_SQL, read_address_file, street_directory
from shopflow.plans.text import file_keywords
from shopflow.sinks.files import write_single_csv
from shopflow.sources.tables import read_table
from tests.oracle import data_dir, diff, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_street_directory_matches_expected_sql(spark, scale):
    folder = data_dir(scale)
    found = street_directory(read_table(spark, folder, "addresses"))
    assert not diff(rows_of_spark(found), rows_of_sql(folder, STREET_DIRECTORY_BUILD_SQL))


def test_streets_join_spellings(spark, tmp_path):
    rows = [
        ("1", "12bis", "Allée des Prés", "01000", "Bourg", "OSM", "46.5", " 5.0 "), ("1", "12bis", "Allée des Prés", "01000", "Bourg", "OSM", "46.5", " 5.0 "),
        ("2", "3", "ALLEE DES PRES", "01000", "BOURG", "OD", "47.5", "6.0"), ("3", "", "Allée-des prés", "01000", "bourg", "OD", "46,5", "6.0"),
        ("4", "", "Rue 1", None, "Bourg", "OD", None, None), ("5", "ter", "rue 1", None, "Bourg", "OD", "", "1"), ("6", "9", "Rue 1", "", "Bourg", "OD", "1", "2"),
    ]
    folder = str(tmp_path / "file")
    write_single_csv(spark.createDataFrame(rows, ADDRESS_SCHEMA), folder)
    found = street_directory(read_address_file(spark, folder)).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([
        ("01000", "BOURG", "ALLEE DES PRES", 3, 3, 12, 47.0, 5.5), (None, "Bourg", "Rue 1", 2, None, None, None, None), ("", "Bourg", "Rue 1", 1, 9, 9, 1.0, 2.0),
    ], key=repr)


def test_keywords_weigh_uses_against_files(spark):
    rows = [("a", "Data, data! été b b"), ("a", "ETÉ c"), ("b", "data x2 b"), ("c", " ... "), ("d", "")]
    found = file_keywords(spark.createDataFrame(rows, "file_name string, line string"), k=4).collect()
    score = lambda uses, files: round(uses * math.log(4 / files), 6)
    assert sorted(map(tuple, found)) == [
        ("a", 1, "b", 2, 2, score(2, 2)), ("a", 2, "c", 1, 1, score(1, 1)), ("a", 3, "data", 2, 2, score(2, 2)), ("a", 4, "eté", 1, 1, score(1, 1)),
        ("b", 1, "x2", 1, 1, score(1, 1)), ("b", 2, "b", 1, 2, score(1, 2)), ("b", 3, "data", 1, 2, score(1, 2)),
    ]


def test_words_in_every_file_score_nothing_but_take_a_place(spark):
    found = file_keywords(spark.createDataFrame([("a", "x y"), ("b", "x")], "file_name string, line string")).collect()
    assert ("b", 1, "x", 1, 2, 0.0) in list(map(tuple, found))
