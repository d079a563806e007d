"""Jobs compared with their DuckDB reference SQL over the same Parquet tables."""

import duckdb
import pytest

from landfall.plans import jobs, jobs_sql

CASES = [
    (jobs.catalog_discover, jobs_sql.SIDECAR_DISCOVERY_SQL),
    (jobs.catalog_columns, jobs_sql.SIDECAR_COLUMN_SPECS_SQL),
    (jobs.catalog_type_overrides, jobs_sql.SIDECAR_TYPE_OVERRIDES_SQL),
    (jobs.output_schema, jobs_sql.SIDECAR_OUTPUT_SCHEMA_SQL),
    (jobs.catalog_validate, jobs_sql.SIDECAR_PROBLEMS_SQL),
    (jobs.sidecar_conflicts, jobs_sql.SIDECAR_CONFLICTS_SQL),
    (jobs.input_file_listing, jobs_sql.REQUEST_FILE_LISTING_SQL),
    (jobs.timestamp_to_date_job, jobs_sql.FILE_DAYS_SQL),
    (jobs.resent_lines, jobs_sql.RESENT_LINES_SQL),
    (jobs.iso_string_to_date_job, jobs_sql.RUN_DATE_TEXT_SQL),
]


def duck(store, sql):
    con = duckdb.connect()
    for t in ("meta_files", "data_files", "data_lines", "run_requests", "stray_folders"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{store}/{t}.parquet')")
    return con.execute(sql).fetchall()


def canon(rows):
    return sorted((tuple(r) for r in rows), key=repr)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["store", "odd_store"])
def test_job_matches_sql(spark, request, which, job, sql):
    store = request.getfixturevalue(which)
    got = canon(job(spark, store).collect())
    assert got == canon(duck(store, sql))
