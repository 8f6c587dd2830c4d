"""Streams over several files, stopped and restarted, give the batch results exactly once."""

import os

from pyspark.sql import functions as F

from cellvet.operators import history as H
from cellvet.operators.audit import audit_failures
from cellvet.operators.summary import failure_counts
from cellvet.plans.campaign import Campaign, Check
from cellvet.sources.cells import CELL_SCHEMA, read_cells
from cellvet.streaming.common import KEY_GROUPS
from cellvet.streaming.current_audit import current_counts, start_current_audit
from cellvet.streaming.history_ingest import ingested_history, start_history_ingest
from cellvet.streaming.site_disagreements import current_disagreements, start_site_disagreements
from cellvet.streaming.window_failures import start_window_failures, window_counts


def write_parts(df, folder, n):
    """Split a table into ``n`` files in ``folder`` (a stream then reads one per batch)."""
    df = df.withColumn("_part", F.abs(F.xxhash64("row_key", "qualifier", "ts")) % n)
    for i in range(n):
        df.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i}")


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_history_ingest_restart(spark, sf_small, scratch_dir):
    src = read_cells(spark, f"{sf_small}/result_cells.parquet")
    stage = os.path.join(scratch_dir, "src")
    write_parts(src.unionByName(src.limit(5)), stage + "/a", 2)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run(start_history_ingest(spark, stage + "/a/*", out, ck))
    write_parts(src.limit(10), stage + "/b", 2)
    run(start_history_ingest(spark, stage + "/*/*", out, ck))
    got = sorted(tuple(r) for r in ingested_history(spark, out).collect())
    want = sorted(tuple(r)[:6] for r in H.parse_results(src).drop("value", "ts").collect())
    assert got == want


SITE_RULES = Campaign(
    "site",
    "HBase",
    "crm:Site",
    (
        Check("d:Siret", "1", "regex", "[0-9]{14}"),
        Check("d:tGerance", "2", "regex", "ORION|LYRA"),
        Check("d:tSupprime", "3", "regex", "true|false"),
        Check("d:IdSite", "4", "regex", "[0-9]{15}"),
    ),
)


def test_current_audit_equals_batch(spark, sf_small, scratch_dir):
    cells = read_cells(spark, f"{sf_small}/site_cells.parquet")
    stage = os.path.join(scratch_dir, "src")
    write_parts(cells, stage + "/a", 2)
    write_parts(cells, stage + "/b", 3)  # repeats every cell again in later batches
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    # stop after the first folder, then restart on both with the same checkpoint
    run(start_current_audit(spark, stage + "/a/*", SITE_RULES, out, ck))
    run(start_current_audit(spark, stage + "/*/*", SITE_RULES, out, ck))
    got = {r.check_id: r.n_failed for r in current_counts(spark, out).collect()}
    want = {r.check_id: r.n_failed for r in failure_counts(audit_failures(cells, SITE_RULES)).collect()}
    assert got == want


def test_window_failures_equal_batch_counts(spark, sf_small, scratch_dir):
    cells = read_cells(spark, f"{sf_small}/site_cells.parquet")
    stage = os.path.join(scratch_dir, "src")
    write_parts(cells, stage, 1)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run(start_window_failures(spark, stage + "/*", SITE_RULES, out, ck))
    got = window_counts(spark, out)
    assert got.agg(F.sum("n_cells")).first()[0] == cells.where(
        F.concat_ws(":", "family", "qualifier").isin("d:Siret", "d:tGerance", "d:tSupprime", "d:IdSite")
    ).count()


def test_window_drops_cells_later_than_the_delay(spark, scratch_dir):
    from cellvet.sources.cells import CELL_SCHEMA

    day = 86_400_000
    # made-up cells: a first file at day 20, then a file holding a cell 19 days late (dropped)
    # and one 5 days late (counted)
    first = [("r1", "d", "Siret", bytearray(b"12345678901234"), 20 * day)]
    late = [("r2", "d", "Siret", bytearray(b"x"), 1 * day), ("r3", "d", "Siret", bytearray(b"y"), 15 * day)]
    stage = os.path.join(scratch_dir, "src")
    spark.createDataFrame(first, CELL_SCHEMA).coalesce(1).write.parquet(stage + "/p0")
    spark.createDataFrame(late, CELL_SCHEMA).coalesce(1).write.parquet(stage + "/p1")
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    run(start_window_failures(spark, stage + "/p0/*", SITE_RULES, out, ck))
    run(start_window_failures(spark, stage + "/*/*", SITE_RULES, out, ck))
    got = sorted((r.window_start.day, r.n_cells, r.n_failed) for r in window_counts(spark, out).collect())
    assert got == [(16, 1, 1), (21, 1, 0)]


def test_streams_keep_many_row_keys_in_one_state_entry(spark, scratch_dir):
    # made-up cells of more row keys than there are groups; every third contact differs from its site
    keys = spark.range(3 * KEY_GROUPS).selectExpr("cast(id as string) row_key", "if(id % 3 = 0, 'LYRA', 'ORION') system")
    cells = lambda field, value: keys.selectExpr("row_key", "'d' family", f"'{field}' qualifier", f"cast({value} as binary) value", "5L ts")
    sites, contacts, out = (os.path.join(scratch_dir, name) for name in ("sites", "contacts", "out"))
    cells("tGerance", "'ORION'").coalesce(1).write.parquet(sites)
    cells("tGerance", "system").union(cells("IdSite", "row_key")).coalesce(1).write.parquet(contacts)
    audit = start_current_audit(spark, contacts, SITE_RULES, f"{out}/audit", f"{scratch_dir}/ck1")
    run(audit)
    live = start_site_disagreements(spark, contacts, sites, f"{out}/live", f"{scratch_dir}/ck2", placeholder="none")
    run(live)
    for query in (audit, live):
        assert all(s["numRowsTotal"] <= KEY_GROUPS for p in query.recentProgress for s in p["stateOperators"])
    n = 3 * KEY_GROUPS
    assert {r.check_id: r.n_failed for r in current_counts(spark, f"{out}/audit").collect()} == {"1": n, "3": n, "4": n}
    assert current_disagreements(spark, f"{out}/live").count() == KEY_GROUPS
