"""Parallel range extraction and appends."""

from hypothesis import given
from hypothesis import strategies as st

from tallyline.sources.extract import append_rows, id_ranges, land_invoices, read_parquet_ranges
from tallyline.sources.tables import read_invoices, table_path


@given(st.integers(-10**12, 10**12), st.integers(0, 10**6), st.integers(1, 64))
def test_ranges_cover_bounds_once(lo, span, parts):
    hi = lo + span
    ranges = id_ranges(lo, hi, parts)
    assert ranges[0][0] == lo and ranges[-1][1] == hi + 1
    assert all(a < b for a, b in ranges)
    assert all(ranges[i][1] == ranges[i + 1][0] for i in range(len(ranges) - 1))
    assert len(ranges) <= parts


def test_range_reads_land_every_row_once(spark, small_dir, tmp_path):
    inv = read_invoices(spark, small_dir)
    lo, hi = inv.agg({"invoice_id": "min"}).first()[0], inv.agg({"invoice_id": "max"}).first()[0]
    landed = land_invoices(read_parquet_ranges(spark, table_path(small_dir, "invoices"), lo, hi, 5),
                           str(tmp_path / "landing"))
    assert landed.schema == inv.schema
    assert sorted(map(tuple, landed.collect())) == sorted(map(tuple, inv.collect()))


def test_append_rows_adds(spark, small_dir, tmp_path):
    inv = read_invoices(spark, small_dir)
    target = str(tmp_path / "table")
    append_rows(inv, target)
    append_rows(inv, target)
    assert spark.read.parquet(target).count() == 2 * inv.count()
