"""Addresses outside their department's boxes, on rows made up for the test."""

from shopflow.plans.addresses import addresses_outside_department


def test_edges_several_boxes_and_unreadable_coordinates(spark, tmp_path):
    rows = [
        ("edge", "01000", "46.50", "5.00"),
        ("past-edge", "01000", "46.50000000000000000000000000001", "5.0"),
        ("second-box", "01000", " -1.5 ", "-2"),
        ("below-second", "01000", "-2.001", "-2"),
        ("below-second", "01000", "-2.001", "-2"),
        ("huge", "01000", "9" * 50, "5.0"),
        ("comma", "01000", "99,5", "5.0"),
        ("no-box", "99000", "1", "1"),
        ("no-postcode", None, "1", "1"),
        ("no-latitude", "01000", None, "1"),
    ]
    columns = "id_bano string, code_postal string, latitude string, longitude string"
    spark.createDataFrame(rows, columns).write.parquet(str(tmp_path / "addresses.parquet"))
    spark.sql(
        "SELECT box_id, '01' AS department, CAST(a AS DECIMAL(6,2)) AS min_latitude, CAST(b AS DECIMAL(6,2)) AS max_latitude, "
        "CAST(c AS DECIMAL(6,2)) AS min_longitude, CAST(d AS DECIMAL(6,2)) AS max_longitude "
        "FROM VALUES (1, 45.5, 46.5, 4.5, 5.5), (2, -2, -1, -3, -1) AS t(box_id, a, b, c, d)"
    ).write.parquet(str(tmp_path / "department_boxes.parquet"))
    found = addresses_outside_department(spark, str(tmp_path)).collect()
    assert sorted(r["id_bano"] for r in found) == ["below-second", "huge", "past-edge"]
    assert {r["department"] for r in found} == {"01"}
