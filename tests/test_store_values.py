"""Jobs on whole tables compared value by value with the plain-Python rules over the raw lines."""

import collections
import datetime as dt

import pytest

from landfall.plans import jobs
from tests import brute
from tests.test_plans import plan_text
from tests.stores import current_files, first_specs, load

CURRENT = dt.datetime(2024, 7, 1)


def raw_records(store, sources, table, at=CURRENT):
    """Source and raw fields of every well-formed line, by line id."""
    files, lines, metas = load(store)
    specs = first_specs(metas)
    width = len(next(specs["landing", s, table] for s in sources if ("landing", s, table) in specs))
    f = current_files(files, at)
    f = f[(f.root == "landing") & f.source.isin(sources) & (f.table_name == table)]
    source = dict(zip(f.file_id, f.source))
    found = {}
    for r in lines[lines.file_id.isin(source)].itertuples():
        text, sep = brute.strip_cr(r.line), "|" if sources == ["west"] else ";"
        fields = brute.split_fields(text, sep)
        if not brute.is_blank(text) and len(fields) == width:
            found[r.line_id] = (source[r.file_id], [brute.value(x) for x in fields])
    assert found
    return found


def test_same_tables_of_all_sources_are_read_as_one(spark, any_store):
    expected = {i: (s, *v) for i, (s, v) in raw_records(any_store, ["north", "south"], "vSEJOUR").items()}
    assert {r.line_id: tuple(r)[1:] for r in jobs.multi_source_scan(spark, any_store).collect()} == expected


def test_normalized_columns(spark, any_store):
    expected = {i: tuple(map(brute.normalize, v)) for i, (_, v) in raw_records(any_store, ["north"], "vSEJOUR").items()}
    assert {r.line_id: tuple(r)[1:] for r in jobs.normalize_columns_job(spark, any_store).collect()} == expected


def test_typed_columns(spark, any_store):
    # The date column declares a format that is not known, so all its cells are null.
    kinds = [brute.parse_long] * 3 + [str, str, lambda text: None, brute.parse_long]
    expected = {}
    for i, (_, values) in raw_records(any_store, ["north"], "vETAB").items():
        cells = map(brute.normalize, values)
        expected[i] = tuple(None if c is None else kind(c) for kind, c in zip(kinds, cells, strict=True))
    got = jobs.typed_projection_job(spark, any_store)
    assert [t for _, t in got.dtypes] == ["bigint"] * 4 + ["string", "string", "date", "bigint"]
    assert {r.line_id: tuple(r)[1:] for r in got.collect()} == expected


def test_conversion_failures_of_a_load(spark, any_store):
    kinds = {"id_rp_pers": brute.parse_long, "id_rp_ej": brute.parse_long, "duree": brute.parse_long,
             "tarif": brute.parse_double, "date_entree": brute.parse_date, "date_sortie": brute.parse_date}
    records = raw_records(any_store, ["north"], "vSEJOUR", dt.datetime(2024, 1, 31, 6)).values()
    names = first_specs(load(any_store)[2])["landing", "north", "vSEJOUR"]
    expected = {}
    for at, name in enumerate(n.lower() for n in names):
        texts = [t for _, v in records if (t := brute.normalize(v[at])) is not None]
        expected[name] = (len(texts), sum(kinds.get(name, str)(t) is None for t in texts))
    got = jobs.conversion_failure_counts(spark, any_store).collect()
    assert {r.column: (r.non_null_text, r.failures) for r in got} == expected


def test_which_types_columns_would_bear(spark, any_store):
    got = collections.defaultdict(dict)
    for r in jobs.column_type_fit(spark, any_store).collect():
        got[r.source, r.table_name][r.ordinal] = (r.filled, r.as_long, r.as_double, r.as_date)
        assert r.as_long <= r.as_double <= r.filled
    for source, table in (("north", "vSEJOUR"), ("west", "vACTE"), ("north", "vPATIENT")):
        columns = list(zip(*(v for _, v in raw_records(any_store, [source], table).values())))
        for ordinal, column in enumerate(columns, 1):
            texts = [t for t in map(brute.normalize, column) if t is not None]
            fits = (sum(f(t) is not None for t in texts) for f in (brute.parse_long, brute.parse_double, brute.parse_date))
            assert got[source, table][ordinal] == (len(texts), *fits), (source, table, ordinal)


@pytest.mark.parametrize("request_id", [5120, 5001, 5008])
def test_line_loss_of_a_request(spark, store, request_id):
    request = jobs.request(spark, store, request_id)
    source = request.input_root.split("/")[1]
    files, lines, metas = load(store)
    specs, present = first_specs(metas), current_files(files, request.instant)
    expected = {}
    for (root, folder_source, table), names in specs.items():
        if root != "landing" or source not in ("*", folder_source) or request.tables and table not in request.tables:
            continue
        expected.setdefault(table, collections.Counter())
        ids = present[(present.root == root) & (present.source == folder_source) & (present.table_name == table)].file_id
        for line in lines[lines.file_id.isin(ids)].line:
            text = brute.strip_cr(line)
            fields = brute.split_fields(text, request.col_sep or ";")
            if brute.is_blank(text):
                status = "blank"
            elif len(fields) != len(names):
                status = "malformed"
            elif request.filter_name == "R3" and brute.value(fields[names.index("LINE_TYPE")]) != "X":
                status = "filtered"
            else:
                status = "loaded"
            expected[table].update([status, "lines"])
    got = jobs.line_loss_breakdown(spark, store, request_id)
    assert plan_text(got).count("data_lines.parquet") == 1
    statuses = ("lines", "blank", "malformed", "filtered", "loaded")
    assert {r.table_name: tuple(r)[1:] for r in got.collect()} == {t: tuple(c[s] for s in statuses) for t, c in expected.items()}
