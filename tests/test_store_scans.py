"""Scan-based jobs checked against the plain-Python scanner over the whole small stores."""

import collections

from landfall.plans import jobs
from tests import brute
from tests.stores import current_files, first_specs, load


def expected_counts(store):
    files, lines, metas = load(store)
    specs = first_specs(metas)
    f = current_files(files)
    f = f[f.root == "landing"]
    counts = collections.Counter()
    per_file = collections.defaultdict(collections.Counter)
    malformed = {}
    for _, fr in f.iterrows():
        key = (fr.root, fr.source, fr.table_name)
        if key not in specs:
            continue
        sep = "|" if fr.source == "west" else ";"
        n = len(specs[key])
        per_file[fr.file_id]["lines"] += 0
        for _, lr in lines[lines.file_id == fr.file_id].iterrows():
            text = brute.strip_cr(lr.line)
            per_file[fr.file_id]["lines"] += 1
            if brute.is_blank(text):
                status = "blank"
            elif len(brute.split_fields(text, sep)) != n:
                status = "malformed"
                malformed[lr.line_id] = len(brute.split_fields(text, sep))
            else:
                status = "kept"
            counts[(fr.source, fr.table_name, status)] += 1
            per_file[fr.file_id][status] += 1
    return counts, per_file, malformed


def test_drop_malformed_and_file_breakdown(spark, any_store):
    counts, per_file, malformed = expected_counts(any_store)
    got = jobs.csv_drop_malformed(spark, any_store).collect()
    for r in got:
        for status in ("blank", "malformed", "kept"):
            assert getattr(r, status) == counts[(r.source, r.table_name, status)], (r, status)
    files = {r.file_id: r for r in jobs.file_loss_breakdown(spark, any_store).collect()}
    assert set(files) == set(per_file)
    for fid, c in per_file.items():
        r = files[fid]
        assert (r.lines, r.blank, r.malformed, r.kept) == (c["lines"], c["blank"], c["malformed"], c["kept"])
        assert r.lines == r.blank + r.malformed + r.kept
    quarantined = {r.line_id: r.n_fields for r in jobs.malformed_lines(spark, any_store).collect()}
    assert quarantined == malformed


def test_csv_scan_values(spark, any_store):
    files, lines, metas = load(any_store)
    specs = first_specs(metas)
    names = specs[("landing", "south", "vMEDIC")]
    f = current_files(files)
    ids = set(f[(f.source == "south") & (f.table_name == "vMEDIC")].file_id)
    expect = {}
    for _, lr in lines[lines.file_id.isin(ids)].iterrows():
        text = brute.strip_cr(lr.line)
        if brute.is_blank(text):
            continue
        raw = brute.split_fields(text, ";")
        if len(raw) == len(names):
            expect[lr.line_id] = tuple(brute.value(x) for x in raw)
    got = {r.line_id: tuple(r)[1:] for r in jobs.csv_scan(spark, any_store).collect()}
    assert got == expect


def test_normalize_and_parse_jobs(spark, any_store):
    norm = {r.line_id: r for r in jobs.normalize_columns_job(spark, any_store).collect()}
    for r in jobs.parse_long_job(spark, any_store).collect():
        assert r.text == norm[r.line_id].DUREE and r.value == brute.parse_long(r.text)
    for r in jobs.parse_date_job(spark, any_store).collect():
        assert r.value == brute.parse_date(r.text), r
    for r in jobs.parse_double_job(spark, any_store).collect():
        b = brute.parse_double(r.text)
        assert r.value == b or (r.value != r.value and b != b), r
    for r in jobs.trim_text_job(spark, any_store).collect():
        assert r.trimmed == brute.java_trim(r.raw)
    for r in jobs.blank_to_null_job(spark, any_store).collect():
        assert r.result == (None if r.raw is None or brute.java_trim(r.raw) == "" else r.raw)


def test_filter_line_type_is_exact(spark, any_store):
    scan = jobs.csv_scan(spark, any_store, folder="landing/south/vSEJOUR")
    kept = jobs.filter_line_type_job(spark, any_store)
    assert {r.line_id for r in kept.collect()} == {r.line_id for r in scan.collect() if r.LINE_TYPE == "X"}
    named = jobs.filter_named_job(spark, any_store)
    kept = collections.defaultdict(set)
    for r in named.collect():
        kept[r.filter_name].add(r.line_id)
    scanned = jobs.csv_scan(spark, any_store).collect()
    all_ids, typed_x = {r.line_id for r in scanned}, {r.line_id for r in scanned if r.LINE_TYPE == "X"}
    assert kept == {"none": all_ids, "r3": all_ids, "R4": all_ids, "R3": typed_x} and 0 < len(typed_x) < len(all_ids)


def kept_records(store):
    """(line_id, source, table, sidecar content lines, trimmed values) of every record that a load keeps."""
    files, lines, metas = load(store)
    specs = first_specs(metas)
    f = current_files(files)
    folders = {r.file_id: (r.root, r.source, r.table_name) for r in f[f.root == "landing"].itertuples()}
    for r in lines[lines.file_id.isin(folders)].itertuples():
        key, text = folders[r.file_id], brute.strip_cr(r.line)
        if key in specs and not brute.is_blank(text):
            raw = brute.split_fields(text, "|" if key[1] == "west" else ";")
            if len(raw) == len(specs[key]):
                yield r.line_id, key, specs[key], [brute.java_trim(brute.value(x)) for x in raw]


def date_columns(metas):
    """For each folder the places of its date columns with the one known format, and their names."""
    found = {}
    for m in metas.sort_values("meta_path").itertuples():
        columns = [line.rstrip("|").split("|") for line in m.content.split("\n") if brute.java_trim(line) != "" and not line.startswith("#")]
        fields = [[brute.java_trim(x) for x in c] for c in columns]
        found.setdefault((m.root, m.source, m.table_name), [
            (i, c[0].lower()) for i, c in enumerate(fields) if len(c) > 2 and c[1].lower() == "date" and c[2] == "YYYY-MM-DD"
        ])
    return found


def test_header_and_lenient_audits(spark, any_store):
    dates = date_columns(load(any_store)[2])
    headers, lenient = set(), set()
    for line_id, key, names, values in kept_records(any_store):
        if values == names:
            headers.add(line_id)
        for at, column in dates[key]:
            text = brute.normalize(values[at])
            day = brute.parse_date(text)
            if day is not None and text != day.isoformat():
                lenient.add((line_id, column, text, day))
    assert {r.line_id for r in jobs.header_lines_loaded(spark, any_store).collect()} == headers and headers
    found = {(r.line_id, r.column, r.text, r.value) for r in jobs.lenient_date_audit(spark, any_store).collect()}
    assert found == lenient and lenient
