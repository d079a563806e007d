import datetime as dt

import pytest
from pyspark.sql import functions as F

from landfall.sources import catalog
from landfall.sources.catalog import SidecarCatalog, SidecarError, table_specs
from landfall.sources.landing import InputRoot

GOLDEN = "#comment\nA|String\nB|Integer\nC|Long\nD|DATE|YYYY-MM-DD\nE|Double\nI_UNIQ_KPI|String\n#comment"


def sidecars(spark, items):
    rows = []
    for path, content in items:
        root, source, table, name = path.split("/")[-4:]
        rows.append((path, root, source, table, name, content))
    return spark.createDataFrame(rows, "meta_path string, root string, source string, table_name string, "
                                       "file_name string, content string")


def test_golden_sidecar(spark):
    sc = sidecars(spark, [("r/s/T/T.meta", GOLDEN)])
    got = [(r.name, r.type, r.date_format) for r in catalog.catalog_columns(sc).orderBy("ordinal").collect()]
    assert got == [("A", "string", None), ("B", "integer", None), ("C", "long", None), ("D", "date", "yyyy-MM-dd"),
                   ("E", "double", None), ("I_UNIQ_KPI", "long", None)]
    schema = [(r.read_name, r.output_name, r.output_type) for r in catalog.output_schema(sc).orderBy("ordinal").collect()]
    assert schema == [("A", "a", "string"), ("B", "b", "bigint"), ("C", "c", "bigint"), ("D", "d", "date"),
                      ("E", "e", "double"), ("I_UNIQ_KPI", "i_uniq_kpi", "bigint")]


def test_table_name_keeps_case(spark):
    sc = sidecars(spark, [("hdfs://datas//di/vDCRAM/file.meta", "A|String")])
    assert catalog.discover(sc).first().table_name == "vDCRAM"


def test_dirty_sidecar_lines(spark):
    content = "N1|Decimal\nN2|int\n N3 | LONG |note\nID_RP_GA\nid_rp_ga|String\nD1|Date|DD/MM/YYYY\r\n\r\n  #x|String\nP.Q|Double"
    sc = sidecars(spark, [("r/s/T/T.meta", content)])
    got = [(r.name, r.type, r.date_format, r.valid) for r in catalog.catalog_columns(sc).orderBy("ordinal").collect()]
    assert got == [("N1", "string", None, True), ("N2", "string", None, True), ("N3", "long", None, True),
                   ("ID_RP_GA", "long", None, True), ("id_rp_ga", "string", None, True), ("D1", "date", None, True),
                   ("#x", "string", None, True), ("P.Q", "double", None, True)]
    issues = {(r.line_no, r.issue) for r in catalog.validate(sc).collect()}
    assert issues == {(1, "unknown_type"), (2, "unknown_type"), (6, "unknown_date_format"), (9, "dot_in_name")}


def test_a_line_of_bars_has_no_name(spark):
    got = catalog.catalog_columns(sidecars(spark, [("r/s/T/T.meta", "A|String\n|\n||\n|String")])).orderBy("ordinal").collect()
    assert [(r.name, r.type, r.valid) for r in got] == [("A", "string", True), (None, None, False), (None, None, False), ("", "string", True)]


@pytest.mark.parametrize("line,issue", [("D|Date", "missing_date_format"), ("N", "missing_type")])
def test_broken_sidecar_refuses_to_load(spark, line, issue):
    sc = sidecars(spark, [("r/s/T/T.meta", f"A|String\n{line}\n")])
    assert [r.issue for r in catalog.validate(sc).collect()] == [issue]
    with pytest.raises(SidecarError, match=r"r/s/T/T.meta, line 2"):
        table_specs(SidecarCatalog.collect(sc), InputRoot.parse("r/s"))


def test_store_catalog(spark, store):
    from landfall.plans import jobs

    disc = jobs.catalog_discover(spark, store)
    firsts = disc.filter("is_first").groupBy("root", "source", "table_name").count()
    assert firsts.filter("count != 1").count() == 0
    assert disc.count() == spark.read.parquet(f"{store}/meta_files.parquet").count()
    conflicts = jobs.sidecar_conflicts(spark, store).collect()
    assert all(r.n_sidecars >= 2 for r in conflicts)
    overrides = jobs.catalog_type_overrides(spark, store)
    assert overrides.filter(F.col("type") != "long").count() == 0


def test_conflicts_and_drift(spark):
    sc = sidecars(spark, [
        ("r/a/T/T.meta", "ID|Long\nNAME|String\n"),
        ("r/a/T/T_old.meta", "ID|Long\n"),
        ("r/b/T/T.meta", "ID|Long\nNAME|Integer\nEXTRA|String\n"),
        ("r/c/T/T.meta", "ID|long\nNAME|STRING\n"),
        ("r/a/U/U.meta", "A|String\n"),
    ])
    conflicts = [tuple(r) for r in catalog.sidecar_conflicts(sc).collect()]
    assert conflicts == [("r", "a", "T", 2, "r/a/T/T.meta", True)]
    drift = sorted(tuple(r) for r in catalog.schema_drift(sc, "r").collect())
    assert drift == [("T", "b", 2, "NAME", "string", "NAME", "integer"), ("T", "b", 3, None, None, "EXTRA", "string")]
