"""Snapshots brought to a corrected type, also after a stop. The rows are made up."""

import os

import pytest

from landfall.plans import retype
from landfall.sources.catalog import ColumnSpec

SPEC = ColumnSpec("N", "integer", None, 1)
OLD = {"2024-01-31": [("a", "1", 2.0), ("a", "1", 2.0), ("b", "x", None), ("c", None, 1.0)], "2024-02-29": [("d", "+7", 0.0)], "2024-03-31": []}
NEW = {"2024-01-31": [("a", 1, 2.0), ("a", 1, 2.0), ("b", None, None), ("c", None, 1.0)], "2024-02-29": [("d", 7, 0.0)], "2024-03-31": []}
REPORT = [("2024-01-31", 4, 3, 2, 1, 1), ("2024-02-29", 1, 1, 1, 7, 7), ("2024-03-31", 0, 0, 0, None, None)]


@pytest.fixture()
def out(spark, workdir):
    for day, rows in [*OLD.items(), ("latest", OLD["2024-02-29"]), ("2024-04-30", OLD["2024-02-29"])]:
        spark.createDataFrame(rows, "k string, n string, v double").coalesce(1).write.parquet(f"{workdir}/out/t/{day}")
    os.remove(f"{workdir}/out/t/2024-04-30/_SUCCESS")
    return f"{workdir}/out"


def contents(spark, out, days):
    return {d: sorted(map(tuple, spark.read.parquet(f"{out}/t/{d}").collect()), key=str) for d in days}


def report(frame):
    return [(str(r[0]), *r[1:]) for r in frame.orderBy("snapshot_date").collect()]


def test_every_snapshot_gets_the_new_type(spark, out, workdir):
    assert report(retype.retype_snapshots(spark, out, "t", SPEC, f"{workdir}/work")) == REPORT
    assert contents(spark, out, NEW) == {d: sorted(rows, key=str) for d, rows in NEW.items()}
    assert spark.read.parquet(f"{out}/t/2024-01-31").dtypes == [("k", "string"), ("n", "bigint"), ("v", "double")]
    for untouched in ("latest", "2024-04-30"):
        assert spark.read.parquet(f"{out}/t/{untouched}").dtypes[1] == ("n", "string")
    files = {d: os.listdir(f"{out}/t/{d}") for d in NEW}
    again = report(retype.retype_snapshots(spark, out, "t", SPEC, f"{workdir}/later"))
    assert [r[:2] + r[3:] for r in again] == [r[:2] + r[3:] for r in REPORT]
    assert files == {d: os.listdir(f"{out}/t/{d}") for d in NEW}


def test_a_stop_loses_no_snapshot(spark, out, workdir, monkeypatch):
    write = retype.write_snapshot

    def stopped(df, root, table, day):
        path = write(df, root, table, day)
        if root == out and str(day) == "2024-02-29":  # stopped before the commit
            os.remove(f"{path}/_SUCCESS")
            for name in os.listdir(path):
                os.remove(f"{path}/{name}")
            raise KeyboardInterrupt
        return path

    monkeypatch.setattr(retype, "write_snapshot", stopped)
    with pytest.raises(KeyboardInterrupt):
        retype.retype_snapshots(spark, out, "t", SPEC, f"{workdir}/work")
    monkeypatch.setattr(retype, "write_snapshot", write)
    assert report(retype.retype_snapshots(spark, out, "t", SPEC, f"{workdir}/work")) == REPORT
    assert contents(spark, out, NEW) == {d: sorted(rows, key=str) for d, rows in NEW.items()}


def test_no_snapshots(spark, workdir):
    assert retype.retype_snapshots(spark, f"{workdir}/none", "t", SPEC, f"{workdir}/work").count() == 0
