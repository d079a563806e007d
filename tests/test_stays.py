"""Repaired records and stays in time against plain loops, over whole small stores and made-up rows."""

import datetime as dt
import random
import re

import pytest

from landfall.operators import stays
from landfall.plans import jobs
from tests import brute
from tests.stores import current_files, first_specs, load

CLOSED = re.compile(r'"(?:[^"]|"")*+"')


def plain_repair(lines, sep, n_columns):
    """(line_id, number of lines, values) of every repaired record of one file, going down its lines."""
    texts = [(line_id, brute.strip_cr(line)) for line_id, line in lines]

    def is_open(text):
        last = brute.split_fields(text, sep)[-1]
        return last.startswith('"') and not CLOSED.match(last)

    found, at = [], 0
    while at < len(texts):
        end, joined = at, texts[at][1]
        while is_open(joined) and end + 1 < len(texts):
            end += 1
            joined += "\n" + texts[end][1]
        fields = brute.split_fields(joined, sep)
        whole = all("\n" not in f or CLOSED.fullmatch(f) for f in fields)
        if end > at and not is_open(joined) and len(fields) == n_columns and whole:
            found.append((texts[at][0], end - at + 1, [brute.value(f) for f in fields]))
            at = end
        at += 1
    return found


def test_repaired_records_of_a_store(spark, any_store):
    files, lines, metas = load(any_store)
    specs, expected = first_specs(metas), {}
    by_file = dict(list(lines.sort_values(["line_no", "line_id"]).groupby("file_id")))
    for f in current_files(files)[lambda f: f.root == "landing"].itertuples():
        if f.file_id in by_file and (key := (f.root, f.source, f.table_name)) in specs:
            own = by_file[f.file_id]
            for line_id, n, values in plain_repair(zip(own.line_id, own.line), "|" if f.source == "west" else ";", len(specs[key])):
                expected[line_id] = (f.source, f.table_name, n, values)
    found = {r.line_id: (r.source, r.table_name, r.lines, r.fields) for r in jobs.repaired_records(spark, any_store).collect()}
    assert found == expected and expected


DAY = dt.date(2024, 1, 1)


def made_up_stays(n=500):
    rng = random.Random(2)
    days = [None, *(DAY + dt.timedelta(days=d) for d in (-40_000, -1, *range(40), 182, 9000))]
    return [(rng.choice([0, 1, 2, 3, None, *range(10, 40)]), rng.choice([None, "", "É", "a", *map(str, range(30))]), rng.choice(days), rng.choice(days)) for _ in range(n)]


def test_acts_find_their_latest_stay(spark):
    rows = made_up_stays()
    acts = [(i, person, day) for i, (person, _, day, _) in enumerate(made_up_stays(800)[::-1])]
    expected = {}
    for i, person, day in acts:
        began = [(-s[2].toordinal(), s[1] is None, (s[1] or "").encode(), s) for s in rows if person and day and s[0] == person and s[2] and s[2] <= day]
        stay = min(began, key=lambda b: b[:3])[3] if began else (None,) * 4
        expected[i] = (person, day, stay[2], stay[1])
    found = stays.act_stays(
        spark.createDataFrame(acts, "line_id long, id_rp_pers long, date_acte date"),
        spark.createDataFrame(rows, "id_rp_pers long, num_sejour string, date_entree date, date_sortie date"),
    ).collect()
    assert len(found) == len(acts) and {r.line_id: tuple(r)[1:] for r in found} == expected


def test_overlaps_and_beds_equal_plain_loops(spark):
    rows = made_up_stays()
    frame = spark.createDataFrame(rows, "id_rp_pers long, num_sejour string, date_entree date, date_sortie date")
    full = {r for r in rows if None not in r}
    pairs = {
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a in full for b in full if a[0] == b[0] != 0 and a[1].encode() < b[1].encode() and max(a[2], b[2]) < min(a[3], b[3])
    }
    found = [tuple(r) for r in stays.overlapping_stays(frame).collect()]
    assert len(found) == len(pairs) > 50 and set(found) == pairs
    last = dt.date(2024, 6, 30)
    days = [DAY + dt.timedelta(days=d) for d in range((last - DAY).days + 1)]
    beds = {(e, d): sum(s[0] == e and s[2] <= d < s[3] for s in full) for e in {s[0] for s in full} for d in days}
    used = {e for (e, _), n in beds.items() if n}
    census = stays.bed_census(frame.withColumnRenamed("id_rp_pers", "id_rp_ej"), DAY, last).collect()
    assert len(census) == len(used) * 182 and {(r.id_rp_ej, r.day): r.stays for r in census} == {k: n for k, n in beds.items() if k[0] in used}


def test_stay_jobs_read_every_source(spark, any_store):
    acts = jobs.act_stays(spark, any_store)
    counts = {(r.source, r.table_name): r.kept for r in jobs.csv_drop_malformed(spark, any_store).collect()}
    assert acts.count() == sum(n for (_, table), n in counts.items() if table == "vACTE")
    landing = jobs.landing_store(spark, any_store)
    rows = jobs.typed_records(landing, "vSEJOUR", ["id_rp_pers", "num_sejour", "date_entree", "date_sortie"]).drop("line_id").collect()
    full = {r for r in map(tuple, rows) if None not in r and r[0]}
    expected = {
        (a[0], a[1], b[1], max(a[2], b[2]), min(a[3], b[3]))
        for a in full for b in full if a[0] == b[0] and a[1].encode() < b[1].encode() and max(a[2], b[2]) < min(a[3], b[3])
    }
    assert {tuple(r) for r in jobs.overlapping_stays(spark, any_store).collect()} == expected
    assert jobs.bed_census(spark, any_store).columns == ["id_rp_ej", "day", "stays"]
