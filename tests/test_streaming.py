"""Streams over a store that other writers extend while they run. All rows here are made up for the tests."""

import datetime as dt
import os
from functools import partial

import pytest

from landfall.plans import jobs
from landfall.sources.landing import Landing
from landfall.streaming import files as stream

FILES = stream.ARRIVAL_SCHEMA
LINES = "line_id bigint, file_id bigint, line_no bigint, line string"
DAY = dt.datetime(2024, 1, 1)


def declare(spark, store, table, content):
    """Another writer adds a table folder with its sidecar."""
    meta = [(f"land/007/{table}/{table}.meta", "land", "007", table, f"{table}.meta", content, DAY)]
    columns = "meta_path string, root string, source string, table_name string, file_name string, content string, modified_at timestamp_ntz"
    spark.createDataFrame(meta, columns).write.mode("append").parquet(f"{store}/meta_files.parquet")


def land(spark, store, file_id, lines, table="t"):
    """Another writer adds a file: its lines first, then its arrival."""
    rows = [(file_id * 100 + i, file_id, i, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, LINES).write.mode("append").parquet(f"{store}/data_lines.parquet")
    row = (file_id, "land", "007", table, f"f{file_id}.csv", None, DAY, None)
    spark.createDataFrame([row], FILES).write.mode("append").parquet(f"{store}/data_files.parquet")


@pytest.fixture()
def growing_store(spark, workdir):
    store = f"{workdir}/store"
    declare(spark, store, "t", "ID_RP_PERS\nNAME|String\nD|Date|YYYY-MM-DD\n")
    land(spark, store, 1, ["1;a;2024-01-01"])
    return store


def run_once(spark, store, handler, workdir):
    stream.run(stream.arrivals(spark, f"{store}/data_files.parquet"), handler, f"{workdir}/checkpoint").awaitTermination()


def test_lines_landed_after_the_start_are_read(spark, growing_store, workdir):
    landing = Landing.from_store(spark, growing_store)
    handler = stream.ingest_handler(landing, jobs.folder_spec(landing, "land/007/t"), f"{workdir}/out")
    run_once(spark, growing_store, handler, workdir)
    land(spark, growing_store, 2, ["2;b;2024-01-02", "3;c;2024-02-30"])
    run_once(spark, growing_store, handler, workdir)
    rows = sorted((r.file_name, r.id_rp_pers, r.name, r.d) for r in stream.read_output(spark, f"{workdir}/out").collect())
    assert rows == [
        ("f1.csv", 1, "a", dt.date(2024, 1, 1)), ("f2.csv", 2, "b", dt.date(2024, 1, 2)), ("f2.csv", 3, "c", dt.date(2024, 3, 1)),
    ]


def test_a_batch_that_fails_after_its_write_is_not_doubled(spark, growing_store, workdir):
    landing = Landing.from_store(spark, growing_store)
    handler = stream.raw_count_handler(landing, f"{workdir}/out")

    def failing(batch, batch_id):
        handler(batch, batch_id)
        raise RuntimeError("lost after the write")

    with pytest.raises(Exception, match="lost after the write"):
        run_once(spark, growing_store, failing, workdir)
    land(spark, growing_store, 2, ["2;b;2024-01-02", "3;c;2024-02-30"])
    run_once(spark, growing_store, handler, workdir)
    totals = stream.raw_count_totals(spark, f"{workdir}/out").collect()
    assert [(r.source, r.files, r.lines) for r in totals] == [("007", 2, 3)]


def test_sources_named_like_numbers_stay_text(spark, growing_store, workdir, monkeypatch):
    monkeypatch.setattr(jobs, "_landing_classified", partial(jobs._landing_classified, roots=("land",)))
    land(spark, growing_store, 3, ["only one field", "1;a;2024-01-01;extra"])
    found = jobs.malformed_lines(spark, growing_store, output=f"{workdir}/out").collect()
    assert sorted((r.source, r.n_fields) for r in found) == [("007", 1), ("007", 4)]
    assert os.path.isdir(f"{workdir}/out/_malformed/source=007/table_name=t")


def test_quarantine_sees_folders_that_appear_while_it_runs(spark, growing_store, workdir):
    handler = stream.quarantine_handler(Landing.from_store(spark, growing_store), f"{workdir}/out", ["land"])
    land(spark, growing_store, 2, ["only one field", "1;a;2024-01-01;extra", "", "2;b;2024-01-02"])
    run_once(spark, growing_store, handler, workdir)
    declare(spark, growing_store, "late", "A|String\nB|String\n")
    land(spark, growing_store, 3, ["1;2", "1;2;3"], table="late")
    run_once(spark, growing_store, handler, workdir)
    found = {tuple(r) for r in stream.read_output(spark, f"{workdir}/out").collect()}
    assert found == {
        (200, "007", "t", "f2.csv", 0, 1, 3, "only one field"), (201, "007", "t", "f2.csv", 1, 4, 3, "1;a;2024-01-01;extra"),
        (301, "007", "late", "f3.csv", 1, 3, 2, "1;2;3"),
    }


def test_conversion_failures_add_up_over_batches(spark, growing_store, workdir):
    landing = Landing.from_store(spark, growing_store)
    spec = jobs.folder_spec(landing, "land/007/t")
    handler = stream.failure_count_handler(landing, spec, f"{workdir}/out")
    run_once(spark, growing_store, handler, workdir)
    land(spark, growing_store, 2, ["x;b;2024-01-02", "2; ;n/a", "3;c;", "too;few"])
    run_once(spark, growing_store, handler, workdir)
    totals = [tuple(r) for r in stream.failure_count_totals(spark, f"{workdir}/out", spec).collect()]
    assert totals == [("id_rp_pers", "long", 4, 1), ("name", "string", 3, 0), ("d", "date", 3, 1)]
