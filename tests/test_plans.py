"""Plan checks: the load is one stage with no shuffle, no Python UDF, one field split per line."""

import datetime as dt

from landfall.plans import jobs
from landfall.plans.ingest import clean_table, table_lines
from landfall.sources.delimited import parse_lines
from landfall.sources.landing import FILE_RANGES, Landing, file_ranges, matches


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_table_load_plan(spark, store):
    landing = Landing.from_store(spark, store)
    spec = jobs.folder_spec(landing, "landing/north/vSEJOUR")
    typed = clean_table(parse_lines(table_lines(landing, spec, dt.datetime(2024, 7, 1))), spec, "R3")
    plan = plan_text(typed)
    assert "Exchange hashpartitioning" not in plan and "Exchange SinglePartition" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert plan.count("regexp_extract_all") == 1
    assert "GreaterThanOrEqual(file_id" in plan.split("PushedFilters: ", 1)[1]
    # Only the columns the load needs are read from the lines table.
    assert "ReadSchema: struct<file_id:bigint,line:string>" in plan


def test_ranges_leave_out_other_files(spark):
    # Two groups of made-up file ids with a wide gap, however many files each holds.
    files = spark.range(1000).selectExpr("IF(id < 500, id, id + 1000000) AS file_id", "'t' AS table_name")
    ranges = file_ranges(files)["t"]
    assert len(ranges) <= FILE_RANGES
    assert not any(first <= 500_000 <= last for first, last in ranges)
    assert all(any(first <= f <= last for first, last in ranges) for f in (0, 250, 499, 1_000_500, 1_000_999))


def test_named_filters_share_one_scan(spark, store):
    df = jobs.filter_named_job(spark, store)
    assert plan_text(df).count("data_lines.parquet") == 1


def test_names_and_patterns():
    names = ["vSEJOUR", "vS", "vs", "avS", "vMEDIC", "vACTE", "v.CTE", "vS\n", "v[MS]"]
    found = {p: [n for n in names if matches(n, p)] for p in ("vS*", "v[MS]*", "v?CTE", "v.CTE", "vS", "v[MS", "*")}
    assert found == {
        "vS*": ["vSEJOUR", "vS", "vS\n"], "v[MS]*": ["vSEJOUR", "vS", "vMEDIC", "vS\n"], "v?CTE": ["vACTE", "v.CTE"], "v.CTE": ["v.CTE"],
        "vS": ["vS"], "v[MS": [], "*": names,
    }
