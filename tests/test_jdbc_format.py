"""Dump lines made by the importer round-trip through the dump reader."""

from shopflow.sources.dumps import DUMP_COLUMNS, read_snapshot
from shopflow.sources.jdbc import as_dump_lines, export_lines


def test_imported_rows_read_back_exactly(spark):
    cols = DUMP_COLUMNS["base_province"]
    rows = [(1, "东岭省", 3, "110000", None, "ZX-01", "2024-01-01 00:00:00", None),
            (2, "  padded ", 3, "", "CN-2", "ZX-02", "2024-01-01 00:00:00", "2024-02-01 00:00:00")]
    df = spark.createDataFrame(rows, "id int, name string, region_id int, area_code string, iso_code string, "
                                     "iso_3166_2 string, create_time string, operate_time string")
    lines = as_dump_lines(df, "base_province", "2026-03-31")
    back = read_snapshot(lines, "base_province", "2026-03-31").collect()
    got = sorted(tuple(r[c] for c in cols) for r in back)
    assert got[0] == ("1", "东岭省", "3", "110000", None, "ZX-01", "2024-01-01 00:00:00", None)
    assert got[1][1] == "  padded " and got[1][3] is None  # an empty text field reads back as null


def test_export_lines_write_null_as_backslash_n(spark):
    df = spark.createDataFrame([("a", None, 3)], "x string, y string, z int")
    assert export_lines(df).first().line == "a\t\\N\t3"
