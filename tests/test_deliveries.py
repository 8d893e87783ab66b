"""A warehouse filled by several deliveries equals one that got everything at once."""

import pytest
from pyspark.sql import functions as F

from reelstar.plans import deliveries, star
from reelstar.session import new_run_folder
from reelstar.sources import RawInputs, write_table
from tests.compare import normalized, warehouse_content


def _parts(spark, folder, n):
    """Rows of every raw table dealt to n deliveries by a hash, copies together; returns their folders."""
    raw, run = RawInputs(spark, folder), new_run_folder(spark, "parts")
    for name, key in {"rating_docs": "external_links", "movies": "id", "credits": "movie_id", "users": "user_id"}.items():
        for k in range(n):
            write_table(getattr(raw, name).where(F.pmod(F.xxhash64(F.lit(name), key), F.lit(n)) == k), f"{run}/{k}/{name}.parquet")
    return [f"{run}/{k}" for k in range(n)]


@pytest.fixture(scope="module")
def whole(spark, data_root):
    warehouse = new_run_folder(spark, "whole")
    deliveries.first_delivery(spark, f"{data_root}/odd", warehouse)
    return warehouse_content(spark, warehouse)


def test_deliveries_equal_one_load(spark, data_root, scratch, whole):
    parts, grown = _parts(spark, f"{data_root}/odd", 2), scratch
    deliveries.first_delivery(spark, parts[0], grown)
    before = {t: set(map(tuple, star.WrittenStar(spark, grown).table(t).collect())) for t in ("dim_cast", "dim_crew", "star_fact", "bridge_cast")}
    for part in parts[1:]:
        deliveries.add_delivery(spark, part, grown)
    found = warehouse_content(spark, grown)
    assert {t: len(rows) for t, rows in found.items()} == {t: len(rows) for t, rows in whole.items()}
    for table in whole:
        assert found[table] == whole[table], table
    after = star.WrittenStar(spark, grown)
    for table, rows in before.items():
        assert rows <= set(map(tuple, after.table(table).collect()))
        assert after.table(table).select("id").distinct().count() == after.table(table).count()

    # A delivery that comes again changes nothing.
    ids = normalized(after.table("star_fact").collect())
    deliveries.add_delivery(spark, parts[1], grown)
    assert normalized(star.WrittenStar(spark, grown).table("star_fact").collect()) == ids


def test_a_stopped_delivery_is_written_again(spark, data_root, scratch, monkeypatch, whole):
    first, second = _parts(spark, f"{data_root}/odd", 2)
    deliveries.first_delivery(spark, first, scratch)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(star, "keyed_crew", stop)
        deliveries.add_delivery(spark, second, scratch)
    deliveries.add_delivery(spark, second, scratch)
    assert warehouse_content(spark, scratch) == whole


def test_a_lost_row_fails_the_delivery(spark, data_root, scratch, monkeypatch):
    first, second = _parts(spark, f"{data_root}/sf0.001", 2)
    deliveries.first_delivery(spark, first, scratch)
    rows = star.fact_rows
    monkeypatch.setattr(star, "fact_rows", lambda *tables: rows(*tables).limit(1))
    with pytest.raises(ValueError, match="star_fact"):
        deliveries.add_delivery(spark, second, scratch)
