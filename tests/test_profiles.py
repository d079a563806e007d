"""Column profiles against counts over all cells."""

import datetime as dt
from collections import Counter, defaultdict

from landfall.operators.profiles import profile_of
from landfall.plans import jobs
from tests import brute
from tests.stores import first_specs, load


def cells_by_column(store, first, last):
    files, lines, metas = load(store)
    specs, by_file, cells = first_specs(metas), dict(list(lines.groupby("file_id"))), defaultdict(list)
    for f in files[files.file_name.str.endswith(".csv") & (files.root == "landing")].itertuples():
        names = specs.get((f.root, f.source, f.table_name))
        if names is None or f.file_id not in by_file or not first <= f.received_at.date() <= last:
            continue
        for line in map(brute.strip_cr, by_file[f.file_id].line):
            raw = [] if brute.is_blank(line) else brute.split_fields(line, "|" if f.source == "west" else ";")
            if len(raw) == len(names):
                for i, text in enumerate(raw, 1):
                    cells[f.source, f.table_name, i].append(brute.normalize(brute.value(text)))
    return cells


def test_profiles_of_a_store(spark, any_store, workdir):
    first, last = dt.date(2024, 2, 10), dt.date(2024, 4, 20)
    cells = cells_by_column(any_store, first, last)
    types = {(r.source, r.table_name, r.ordinal): r.type for r in jobs.column_type_fit(spark, any_store).collect()}
    found = {(r.source, r.table_name, r.ordinal): r for r in jobs.column_profiles(spark, any_store, output=f"{workdir}/daily").collect()}
    assert found.keys() == types.keys() and any(cells.values())
    for key, row in found.items():
        texts = [t for t in cells[key] if t is not None]
        counts = Counter(texts)
        assert (row.rows, row.nulls) == (len(cells[key]), len(cells[key]) - len(texts))
        assert abs(row.distinct_values - len(counts)) <= 0.05 * len(counts)
        assert {t for t, n in counts.items() if n > 0.02 * len(texts)} <= set(row.frequent) <= {t for t, n in counts.items() if n >= 0.01 * len(texts)}
        parse = {"long": brute.parse_long, "integer": brute.parse_long, "double": brute.parse_double}.get(types[key], lambda _: None)
        numbers = [float(v) for v in map(parse, texts) if v is not None and v == v]
        if not numbers:
            assert row.median is None
            continue
        assert row.median in numbers
        assert max(sum(v < row.median for v in numbers), sum(v > row.median for v in numbers)) <= 0.52 * len(numbers)


def test_stored_profiles_answer_for_other_days(spark, store, workdir):
    jobs.column_profiles(spark, store, output=f"{workdir}/daily")
    daily = spark.read.parquet(f"{workdir}/daily")
    columns = daily.select("root", "source", "table_name", "ordinal").distinct().selectExpr("*", "'c' AS column")
    for first, last in ((dt.date(2024, 3, 1), dt.date(2024, 3, 31)), (dt.date(2024, 1, 1), dt.date(2024, 12, 31))):
        rows = profile_of(daily.filter(daily.day.between(first, last)), columns).collect()
        expected = cells_by_column(store, first, last)
        assert {(r.source, r.table_name, r.ordinal): r.rows for r in rows if r.rows} == {k: len(v) for k, v in expected.items()}
