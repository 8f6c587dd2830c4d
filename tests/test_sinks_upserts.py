"""Result folders per run, versioned upserts: reruns replace, repeats change nothing."""

import os

from pyspark.sql import functions as F

from cellvet.operators.sinks import VersionedTable, read_failures, read_results, save_failures, save_results
from cellvet.operators.upserts import _fingerprints, merge_result_history, upsert_verdicts
from cellvet.plans.campaign import Campaign, Check
from cellvet.sources.cells import CELL_SCHEMA


def cells_of(spark, rows):
    return spark.createDataFrame([(k, "d", q, bytearray(v.encode()), t) for k, q, v, t in rows], CELL_SCHEMA)


def test_rerun_replaces_only_its_run(spark, scratch_dir):
    dest = os.path.join(scratch_dir, "results")
    a = cells_of(spark, [("crm:Site", "listOfIds_1_5_2", "List(a, b)", 5)])
    save_results(a, dest, "crm:Site", 5, "c1")
    save_results(a, dest, "crm:Site", 5, "c1")
    save_results(a.limit(0), dest, "crm:Site", 6, "c1")
    save_results(a, dest, "crm:Site", 7, "c1")
    got = read_results(spark, dest).groupBy("run_ms").count().collect()
    assert {r.run_ms: r["count"] for r in got} == {5: 1, 7: 1}
    # rerunning run 7 with no failure clears it
    save_results(a.limit(0), dest, "crm:Site", 7, "c1")
    assert read_results(spark, dest).count() == 1


def test_a_clean_rerun_leaves_no_failure_rows(spark, scratch_dir):
    fails = spark.createDataFrame([("a", "d:x", "1"), ("b", "d:x", "2")], "row_key string, field string, check_id string")
    save_failures(fails, scratch_dir, "crm:Site", 5, "c1")
    assert read_failures(spark, scratch_dir).count() == 2
    save_failures(fails.limit(0), scratch_dir, "crm:Site", 5, "c1")
    assert read_failures(spark, scratch_dir).count() == 0


def test_an_unfinished_snapshot_is_ignored(spark, scratch_dir):
    t = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    t.commit(spark.range(8))
    # made up: what a job leaves that stopped while its files were moved into place
    spark.range(1).write.parquet(f"{t.root}/v=2/attempt=stopped")
    assert t.latest_version() == 1 and t.read().count() == 8
    assert t.commit(spark.range(9)) == 2 and t.read().count() == 9


def test_versioned_table(spark, scratch_dir):
    t = VersionedTable(spark, os.path.join(scratch_dir, "t"))
    assert t.latest_version() is None and t.read() is None
    assert t.commit(spark.range(3)) == 1
    assert t.commit(spark.range(5)) == 2
    assert t.read().count() == 5 and t.read(1).count() == 3


def result(check, run, keys):
    return ("crm:Site", f"listOfIds_{check}_{run}_{len(keys)}", f"List({', '.join(keys)})", run)


def test_history_merge_is_repeatable(spark, scratch_dir):
    rows = [result("1", 1000, ["a"]), result("1", 4000, ["a"]), result("1", 90000, ["b"]), result("2", 1000, [])]
    root = os.path.join(scratch_dir, "h")
    full = sorted(tuple(r) for r in merge_result_history(spark, root, cells_of(spark, rows)).collect())
    assert [(r[1], r[2], r[5]) for r in full] == [("1", 1000, 1), ("1", 90000, 0), ("2", 1000, 0)]
    again = sorted(tuple(r) for r in merge_result_history(spark, root, cells_of(spark, rows)).collect())
    part = sorted(tuple(r) for r in merge_result_history(spark, root, cells_of(spark, rows[1:2])).collect())
    assert again == full and part == full
    # a copy arriving before its original still folds into it
    root2 = os.path.join(scratch_dir, "h2")
    merge_result_history(spark, root2, cells_of(spark, rows[1:]))
    late = sorted(tuple(r) for r in merge_result_history(spark, root2, cells_of(spark, rows[:1])).collect())
    assert late == full


def test_verdict_upsert_matches_full_evaluation(spark, scratch_dir):
    camp = Campaign("c", "HBase", "t", (Check("d:n", "1", "regex", "[0-9]+"), Check("d:m", "2", "regex", "x")))
    rows = [("a", "n", "12", 10), ("b", "n", "zz", 10), ("c", "m", "x", 10), ("a", "n", "bad", 5000), ("b", "n", "7", 3)]
    cells = cells_of(spark, rows)
    root = os.path.join(scratch_dir, "v")
    upsert_verdicts(spark, root, cells.where(F.col("ts") <= 100).where(F.col("ts") != 3), camp)
    merged = upsert_verdicts(spark, root, cells, camp)
    got = {(r.row_key, r.check_id): (r.passed, r.changed_ms) for r in merged.collect()}
    # late cell (ts 3) on b is picked up although older than the first load's newest version
    assert got[("b", "1")] == (False, 10)
    assert got[("a", "1")] == (False, 5000)
    assert got[("c", "2")] == (True, 10)
    assert len(got) == 6
    again = {(r.row_key, r.check_id): (r.passed, r.changed_ms) for r in upsert_verdicts(spark, root, cells, camp).collect()}
    assert again == got


def test_verdict_upsert_of_odd_rows_and_after_a_stop(spark, scratch_dir):
    camp = Campaign("c", "HBase", "t", (Check("d:n", "1", "regex", "[0-9]+"),))
    first = [("a", "n", "12", 10), ("a", "n", "12", 10), ("b", "other", "x", 20), (None, "n", "5", 10), ("e", "n", "7", 5)]
    later = [("a", "other", "y", 30), ("b", "n", "5", 7), ("e", "n", "7", 5)]
    merge = lambda rows: sorted(map(tuple, upsert_verdicts(spark, scratch_dir, cells_of(spark, rows), camp).collect()))
    assert merge(first) == [("a", "d:n", "1", True, 10), ("b", "d:n", "1", False, 20), ("e", "d:n", "1", True, 5)]
    want = [("a", "d:n", "1", True, 30), ("b", "d:n", "1", True, 20), ("e", "d:n", "1", True, 5)]
    assert merge(first + later) == want
    for name in ("rows", "verdicts"):  # made up: what a merge leaves that stopped between its two tables
        table = VersionedTable(spark, os.path.join(scratch_dir, name))
        table.commit(table.read().limit(0))
        assert merge(first + later) == want


def test_fingerprints_take_each_cell_once(spark):
    cells = cells_of(spark, [("a", "n", "12", 10), ("a", "n", "12", 10), ("a", "n", "12", 11), ("b", "n", "", 1)])
    prints = _fingerprints(cells)
    assert {r.row_key: (r.n_cells, r.changed_ms) for r in prints.collect()} == {"a": (2, 11), "b": (1, 1)}
    want = cells.distinct().groupBy("row_key").agg(F.sum(F.xxhash64("family", "qualifier", "value", "ts").cast("decimal(38,0)")))
    assert sorted(map(tuple, prints.select("row_key", "fp").collect())) == sorted(map(tuple, want.collect()))
    assert "Expand" not in prints._jdf.queryExecution().toString()  # which would shuffle each cell twice
