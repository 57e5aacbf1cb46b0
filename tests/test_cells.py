"""Cell tables: versions, deletes, pivots and keyed updates."""

from __future__ import annotations


from tablewright.operators import cells as C


def test_delete_reveals_previous_version(spark):
    cells = spark.createDataFrame(
        [("1", "i", "age", "22", 1), ("1", "i", "age", "23", 2), ("1", "i", "name", "x", 1),
         ("2", "i", "age", "a", 5), ("2", "i", "age", "b", 5)],
        C.CELL_SCHEMA,
    )
    req = "rowkey string, family string, qualifier string, requested_at string"

    def current(rows, requests):
        left = C.delete_newest(rows, spark.createDataFrame(requests, req))
        return {(r.rowkey, r.qualifier): r.value for r in C.current_cells(left).collect()}

    assert current(cells, [])[("1", "age")] == "23"
    assert current(cells, [])[("2", "age")] == "b"
    one = [("1", "i", "age", "t1")]
    assert current(cells, one)[("1", "age")] == "22"
    assert current(cells, one + one) [("1", "age")] == "22"
    two = one + [("1", "i", "age", "t2")]
    assert ("1", "age") not in current(cells, two)
    three = two + [("1", "i", "age", "t3"), ("9", "i", "age", "t1"), ("1", "zz", "age", "t1")]
    got = current(cells, three)
    assert ("1", "age") not in got and got[("1", "name")] == "x"
    assert ("2", "age") not in current(cells, [("2", "i", "age", "t")])


def test_rows_to_cells_and_back(spark):
    df = spark.createDataFrame([(1, "ann", 20), (2, None, 30), (None, "bob", 1)], "id long, name string, age int")
    cells = C.rows_to_cells(df, "id", "cf")
    assert sorted(tuple(r) for r in cells.collect()) == [
        ("1", "cf", "age", "20"), ("1", "cf", "name", "ann"), ("2", "cf", "age", "30")]
    back = C.cells_to_rows(C.with_version(cells, 1), "cf", ["name", "age"])
    assert sorted(tuple(r) for r in back.collect()) == [("1", "ann", "20"), ("2", None, "30")]


def test_column_scan_parts(spark):
    cells = spark.createDataFrame(
        [("k1", "cf", "q", "a,,b,,", 1), ("k2", "cf", "q", "", 1), ("k3", "cf", "q", ",,", 1),
         ("k4", "cf", "other", "x", 1), ("k5", "xx", "q", "y", 1)],
        C.CELL_SCHEMA,
    )
    got = {r.rowkey: (r.value, r.parts) for r in C.column_scan(cells, "cf", "q").collect()}
    assert got == {"k1": ("a,,b,,", ["a", "", "b"]), "k2": ("", [""]), "k3": (",,", []), "k4": (None, None)}


def test_create_cell_table_only_if_absent(spark, tmp_path):
    location = str(tmp_path / "cells")
    assert C.create_cell_table(spark, "cells_once", location, ["cf", "xx"]) is True
    rows = spark.createDataFrame([("1", "cf", "age", "22", 1)], C.CELL_SCHEMA)
    rows.select(*spark.table("cells_once").columns).write.insertInto("cells_once")
    assert C.create_cell_table(spark, "cells_once", location, ["cf", "xx", "yy"]) is False
    props = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES cells_once").collect()}
    assert props["cell.families"] == "cf,xx"
    assert [tuple(r) for r in C.read_cells(spark, location).collect()] == [("1", "cf", "age", "22", 1)]


def test_empty_family_is_a_name(spark, tmp_path):
    rows = [("1", "", "age", "22", 1), ("1", "cf", "age", "23", 1), ("1", "", "", "", 2)]
    C.put_cells(spark.createDataFrame(rows, C.CELL_SCHEMA), str(tmp_path / "cells"))
    stored = C.read_cells(spark, str(tmp_path / "cells"))
    assert sorted(tuple(r) for r in stored.collect()) == sorted(rows)
    one_family = stored.where("family = 'cf'")
    assert [r.value for r in one_family.collect()] == ["23"]
    scan = one_family._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [(coalesce(family" in scan


def test_family_names_may_hold_quotes(spark, tmp_path):
    families = ["o'x", "back\\slash", "cf"]
    assert C.create_cell_table(spark, "cells_quoted", f"{tmp_path}/it's here", families)
    properties = {r.key: r.value for r in spark.sql("SHOW TBLPROPERTIES cells_quoted").collect()}
    assert properties["cell.families"] == ",".join(families)
