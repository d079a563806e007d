"""Reports on missing monthly files against a plain look at all arrivals."""

import datetime as dt

import pandas as pd

from landfall.streaming import deliveries
from landfall.streaming import files as stream

MONTHS = deliveries.due_times("2024-01", "2024-06")


def known_columns(schema):
    return [column.split()[0] for column in schema.split(", ")]


def test_months_fall_due_when_the_next_begins():
    assert MONTHS["2024-01"] == dt.datetime(2024, 2, 1) and MONTHS["2024-06"] == dt.datetime(2024, 7, 1) and len(MONTHS) == 6
    assert deliveries.due_times("2023-12", "2023-12") == {"2023-12": dt.datetime(2024, 1, 1)}


def test_late_files_of_a_store(spark, any_store, workdir):
    files = pd.read_parquet(f"{any_store}/data_files.parquet").sort_values("received_at")
    folders = {*files[["root", "source", "table_name"]].itertuples(index=False, name=None), ("landing", "east", "never")}
    expected = {}
    for folder in folders:
        own = files[(files.root == folder[0]) & (files.source == folder[1]) & (files.table_name == folder[2]) & files.file_name.str.endswith(".csv")]
        for period, due in MONTHS.items():
            came = own[own.period == period].received_at.min()
            if pd.isna(came) or came >= due:
                expected[(*folder, period)] = (due, None if pd.isna(came) else came.to_pydatetime())

    start = dt.datetime(2024, 1, 1)
    known = [(None, *f, "x.meta", None, start, None) for f in folders]
    rows = [tuple(r) for r in spark.read.parquet(f"{any_store}/data_files.parquet").select(*known_columns(stream.ARRIVAL_SCHEMA)).orderBy("received_at").collect()]
    third = len(rows) // 3
    parts = [known + rows[:third], rows[third : 2 * third], rows[2 * third :], [(None,) * 6 + (dt.datetime(2024, 7, 1, 2), None)]]
    log, seen = f"{workdir}/log", []
    for part in parts:  # every part ends with a stop and a restart
        spark.createDataFrame(part, stream.ARRIVAL_SCHEMA).coalesce(1).write.mode("append").parquet(log)
        reports = deliveries.late_files(stream.arrivals(spark, log), "2024-01", "2024-06")
        stream.run(reports, stream.append_handler(f"{workdir}/out"), f"{workdir}/checkpoint").awaitTermination()
        seen.append(spark.read.parquet(f"{workdir}/out").count())
    told = stream.read_output(spark, f"{workdir}/out")
    assert told.count() == told.distinct().count() and seen[0] < seen[-1]
    never = told.filter("table_name = 'never'")
    assert never.count() == len(MONTHS)
    found = deliveries.latest_reports(told).collect()
    assert len(found) == len(expected) and {tuple(r)[:4]: (r.due_at, r.came_at) for r in found} == expected
