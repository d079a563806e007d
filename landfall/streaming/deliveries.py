"""Watches the log of arrivals for monthly files that do not come.

Every folder named in the log owes one data file for each month, due when the next month begins. The log's own time is the
clock: any arrival moves it on for all folders, and so a file is reported as missing without a further one in its folder. A
row without a folder does nothing but tell the time, which helps in quiet weeks. Folders that may never get a file are made
known by logging their sidecar.
"""

from __future__ import annotations

import calendar
import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from landfall.sources.landing import is_data_file

FOLDER = ["root", "source", "table_name"]
REPORT = "root string, source string, table_name string, period string, due_at timestamp_ntz, came_at timestamp_ntz"
#: Earliest arrival for each month, in microseconds, and how many months have been judged.
STATE = "came array<bigint>, judged int"
NEVER = 2**62


def due_times(first_month: str, last_month: str) -> dict[str, dt.datetime]:
    """The months from first to last, written yyyy-MM, and when the file of each is due."""
    month, due = dt.datetime.strptime(first_month, "%Y-%m"), {}
    while (period := month.strftime("%Y-%m")) <= last_month:
        month = (month + dt.timedelta(days=32)).replace(day=1)
        due[period] = month
    return due


def utc(at: Column) -> Column:
    """A time without a zone as the instant that it would be in UTC, whatever the zone of the session."""
    return F.timestamp_seconds(F.unix_date(F.to_date(at)).cast("long") * 86_400 + F.hour(at) * 3600 + F.minute(at) * 60 + F.second(at))


def late_files(arrivals: DataFrame, first_month: str, last_month: str, disorder: str = "1 hour") -> DataFrame:
    """A stream of reports on files that were not there when due, made of the stream of arrivals.

    A month is reported once when it is due, with ``came_at`` null or the first arrival since, and again when its file
    comes after all. Arrivals may be logged out of order by up to ``disorder``; reports wait for so long.
    """
    due = due_times(first_month, last_month)
    known = F.when(is_data_file(F.col("file_name")) & F.col("period").isin(*due), F.col("period"))
    rows = arrivals.select(*(F.coalesce(c, F.lit("")).alias(c) for c in FOLDER), known.alias("period"), "received_at", utc(F.col("received_at")).alias("clock"))
    return rows.withWatermark("clock", disorder).groupBy(*FOLDER).applyInPandasWithState(
        folder_watch(due), REPORT, STATE, "append", GroupStateTimeout.EventTimeTimeout
    )


def folder_watch(due: dict[str, dt.datetime]) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """What one folder does with new arrivals, or when its timer goes off."""
    months, times = list(due), list(due.values())
    seconds = [calendar.timegm(t.timetuple()) for t in times]

    def watch(folder: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known, judged = state.get if state.exists else ([NEVER] * len(months), 0)
        came = [int(at) for at in known]
        for frame in frames:
            files = frame.dropna(subset=["period"])
            for period, at in files.groupby("period")["received_at"].min().items():
                place = months.index(period)
                came[place] = min(came[place], pd.Timestamp(at).value // 1000)
        if folder == ("", "", ""):
            return
        passed = sum(s * 1000 <= state.getCurrentWatermarkMs() for s in seconds)
        late = [
            (*folder, months[i], times[i], None if came[i] == NEVER else pd.Timestamp(came[i], unit="us"))
            for i in range(passed) if came[i] >= seconds[i] * 1_000_000 and (i >= judged or came[i] != known[i])
        ]
        state.update((came, passed))
        if passed < len(months):
            state.setTimeoutTimestamp(seconds[passed] * 1000)
        if late:
            report = pd.DataFrame(late, columns=[*FOLDER, "period", "due_at", "came_at"])
            yield report.astype({"due_at": "datetime64[us]", "came_at": "datetime64[us]"})

    return watch


def latest_reports(reports: DataFrame) -> DataFrame:
    """One row for each folder and month that was ever reported, with the time at which its file came after all."""
    return reports.groupBy(*FOLDER, "period", "due_at").agg(F.min("came_at").alias("came_at"))
