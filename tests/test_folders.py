import datetime as dt
import os

from landfall.plans.ingest import BatchRequest, load_table, run_batch, table_files, table_lines
from landfall.sources.catalog import table_specs
from landfall.sources.landing import InputRoot, Landing, file_ranges


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text)


def test_load_from_live_folders(spark, workdir):
    # A made-up landing tree: one table in two sources, an ignored '.CSV' file and an empty file.
    base = f"{workdir}/landing_tree"
    write(f"{base}/land/a/t/t.meta", "#ids\nID_RP_PERS\nNAME|String\nD|Date|YYYY-MM-DD\n")
    write(f"{base}/land/a/t/one.csv", '000000000012;" x ";2024-02-30\r\nbad\n\n1;"a;b";2024-01-01\n')
    write(f"{base}/land/a/t/old.CSV", "9;z;2024-01-01\n")
    write(f"{base}/land/a/t/empty.csv", "")
    write(f"{base}/land/b/t/t.meta", "ID_RP_PERS\nNAME|String\nD|Date|YYYY-MM-DD\n")
    write(f"{base}/land/b/t/two.csv", "2;y;24-1-1\n")
    landing = Landing.from_folders(spark, base)
    req = BatchRequest("land/a", "out/a", "logs", dt.date(2024, 3, 1))
    res = run_batch(spark, landing, req, f"{workdir}/wh")
    assert [r.as_tuple() for r in res.report] == [("t", 2, 4, 2, 0.5)]
    rows = sorted(tuple(r) for r in spark.read.parquet(res.loads["t"].path).collect())
    assert rows == [(1, "a;b", dt.date(2024, 1, 1)), (12, "x", dt.date(2024, 3, 1))]
    both = run_batch(spark, landing, BatchRequest("land/*", "out/all", "logs", dt.date(2024, 3, 1)), f"{workdir}/wh")
    assert [r.as_tuple()[:3] for r in both.report] == [("t", 3, 5)]


def test_a_table_reads_only_its_own_files(spark, workdir):
    # A made-up tree; the files of the other table vanish after the tree is opened, so that reading them would fail.
    base = f"{workdir}/tree"
    for table in ("kept one", "other+1"):
        write(f"{base}/land/a/{table}/t.meta", "N|Long\nM|String\n")
        write(f"{base}/land/a/{table}/a%20b.csv", "1\tx\n2\ty")
        write(f"{base}/land/a/{table}/.hidden.csv", "3\tz\n")
        write(f"{base}/land/a/{table}/old/older.csv", "4\tz\n")
    landing = Landing.from_folders(spark, base)
    spec = table_specs(landing.catalog(), InputRoot("land", "a"), ["kept one"])[0]
    ranges = file_ranges(table_files(landing, spec))["kept one"]
    os.remove(f"{base}/land/a/other+1/a%20b.csv")
    lines = table_lines(landing, spec, ranges=ranges).select("line_id", "line").collect()
    assert sorted(r.line for r in lines) == ["1\tx", "2\ty"] and len({r.line_id for r in lines}) == 2
    loaded = load_table(spark, landing, spec, f"{workdir}/out", "2024-01-01", sep="\\t", ranges=ranges)
    assert sorted(map(tuple, spark.read.parquet(loaded.path).collect())) == [(1, "x"), (2, "y")]


def test_lines_of_one_file_are_loaded_by_several_tasks(spark, workdir):
    base = f"{workdir}/tree"
    write(f"{base}/land/a/t/t.meta", "N|Long\n")
    write(f"{base}/land/a/t/1.csv", "".join(f"{n}\n" for n in range(1000)))
    landing = Landing.from_folders(spark, base)
    spec = table_specs(landing.catalog(), InputRoot("land", "a"), ["t"])[0]
    joined = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few lines together again
    spark.conf.set(joined, "false")
    try:
        loaded = load_table(spark, landing, spec, f"{workdir}/out", "2024-01-01")
    finally:
        spark.conf.unset(joined)
    rows = spark.read.parquet(loaded.path)
    assert sorted(r.n for r in rows.collect()) == list(range(1000))
    assert len(rows.inputFiles()) > 1
