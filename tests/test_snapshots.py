import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from landfall.plans.ingest import BatchRequest, run_batch
from landfall.sinks import fs
from landfall.sinks.report import REPORT_HEADER, ReportRow, plain_decimal, report_lines, write_report
from landfall.sinks.snapshot import NoSnapshotError, read_latest, write_snapshot, write_snapshot_optional
from landfall.sources.landing import Landing


def frame(spark, n, tag="a"):
    return spark.createDataFrame([(i, tag) for i in range(n)], "id bigint, tag string")


def test_latest_committed_snapshot(spark, workdir):
    out = f"{workdir}/out"
    write_snapshot(frame(spark, 2), out, "t", "2024-01-31")
    write_snapshot(frame(spark, 3), out, "t", "2024-02-29")
    write_snapshot(frame(spark, 4), out, "t", "2024-03-31")
    os.remove(f"{out}/t/2024-03-31/_SUCCESS")
    os.makedirs(f"{out}/t/2024-13-01")
    open(f"{out}/t/2024-13-01/_SUCCESS", "w").close()
    d, df = read_latest(spark, out, "t")
    assert d == dt.date(2024, 2, 29) and df.count() == 3
    with pytest.raises(NoSnapshotError, match="'u'"):
        read_latest(spark, out, "u")


def test_overwrite_replaces_only_its_date(spark, workdir):
    out = f"{workdir}/out"
    write_snapshot(frame(spark, 5, "old"), out, "t", "2024-01-31")
    write_snapshot(frame(spark, 1), out, "t", "2024-02-29")
    write_snapshot(frame(spark, 2, "new"), out, "t", "2024-01-31")
    assert {r.tag for r in spark.read.parquet(f"{out}/t/2024-01-31").collect()} == {"new"}
    assert spark.read.parquet(f"{out}/t/2024-02-29").count() == 1


def test_optional_write(spark, workdir):
    assert write_snapshot_optional(None, f"{workdir}/o", "t", "2024-01-31") is None
    assert not fs.exists(spark, f"{workdir}/o")
    write_snapshot_optional(frame(spark, 0), f"{workdir}/o", "t", "2024-01-31")
    assert fs.is_committed(spark, f"{workdir}/o/t/2024-01-31")
    assert spark.read.parquet(f"{workdir}/o/t/2024-01-31").count() == 0


def test_report_format(spark, workdir):
    rows = [ReportRow("t", 9, 10), ReportRow("a", 0, 0), ReportRow("n", 12, 10)]
    assert report_lines(rows) == [REPORT_HEADER, "a;0;0;0;0.0", "n;12;10;-2;-0.19999999999999996",
                                  "t;9;10;1;0.09999999999999998"]
    assert plain_decimal(1e-05) == "0.00001" and plain_decimal(0.0) == "0.0"
    path = write_report(spark, rows, f"{workdir}/logs", "2024-01-31", "north")
    write_report(spark, rows[:1], f"{workdir}/logs", "2024-01-31", "north")
    visible = [f for f in os.listdir(path) if not f.startswith(".")]
    assert len(visible) == 1
    assert open(f"{path}/{visible[0]}").read().splitlines() == [REPORT_HEADER, "t;9;10;1;0.09999999999999998"]


def landing_of(spark, tables):
    """A made-up landing store: sidecars and files for the given {(source, table): [(name, lines)]}."""
    metas, files, lines = [], [], []
    fid, lid = 0, 0
    for (source, table), content in tables.items():
        sidecar, data = content
        metas.append((f"r/{source}/{table}/{table}.meta", "r", source, table, f"{table}.meta", sidecar))
        for name, body in data:
            fid += 1
            files.append((fid, "r", source, table, name, dt.datetime(2024, 1, 1), None))
            for no, text in enumerate(body, start=1):
                lid += 1
                lines.append((lid, fid, no, text))
    return Landing(
        spark.createDataFrame(metas, "meta_path string, root string, source string, table_name string, file_name string, content string"),
        spark.createDataFrame(files, "file_id bigint, root string, source string, table_name string, file_name string, received_at timestamp_ntz, removed_at timestamp_ntz"),
        spark.createDataFrame(lines, "line_id bigint, file_id bigint, line_no bigint, line string"),
    )


def test_batch_skip_reload_and_multi_source(spark, workdir):
    sidecar = "ID|Long\nLINE_TYPE|String\n"
    land = landing_of(spark, {
        ("a", "t"): (sidecar, [("one.csv", ["1;X", "2;X", "bad", ""]), ("skip.CSV", ["9;X"]), ("empty.csv", [])]),
        ("b", "t"): (sidecar, [("two.csv", ["3;X", "4; X"])]),
    })
    req = BatchRequest("r/a", "out/a", "logs", dt.date(2024, 1, 31), dt.datetime(2024, 2, 1), filter_name="R3")
    first = run_batch(spark, land, req, workdir)
    assert first.decisions == [("t", "load")]
    assert [r.as_tuple() for r in first.report] == [("t", 2, 4, 2, 0.5)]
    # A partial folder of another date is reloaded cleanly; today's committed one is skipped.
    again = run_batch(spark, land, req, workdir)
    assert again.decisions == [("t", "skip")] and again.report == first.report
    os.makedirs(f"{workdir}/out/a/t/2024-02-29")
    open(f"{workdir}/out/a/t/2024-02-29/part-stale.parquet", "w").write("junk")
    later = BatchRequest("r/a", "out/a", "logs", dt.date(2024, 2, 29), dt.datetime(2024, 3, 1))
    reload = run_batch(spark, land, later, workdir)
    assert reload.decisions == [("t", "load")] and reload.report[0].parquet == 2
    assert not os.path.exists(f"{workdir}/out/a/t/2024-02-29/part-stale.parquet")
    everything = BatchRequest("r/*", "out/all", "logs", dt.date(2024, 1, 31), dt.datetime(2024, 2, 1))
    both = run_batch(spark, land, everything, workdir)
    assert [r.as_tuple() for r in both.report] == [("t", 4, 6, 2, 1 - 4 / 6)]
    assert os.path.isdir(f"{workdir}/logs/2024-01-31/all")


def test_stopped_run_writes_no_report(spark, workdir):
    sidecar = "ID|Long\n"
    land = landing_of(spark, {("a", "t1"): (sidecar, [("x.csv", ["1"])]), ("a", "t2"): (sidecar, [("y.csv", ["2"])])})
    req = BatchRequest("r/a", "out/a", "logs", dt.date(2024, 1, 31), None, stop_after=1)
    res = run_batch(spark, land, req, workdir)
    assert not res.finished and res.decisions == [("t1", "load"), ("t2", "load")]
    assert fs.is_committed(spark, f"{workdir}/out/a/t1/2024-01-31")
    assert not fs.exists(spark, f"{workdir}/out/a/t2/2024-01-31")
    assert not fs.exists(spark, f"{workdir}/logs")
