"""The cell store: merges in any order, and audits from it."""

import os
import random

import pytest

from cellvet.jobs import audits
from cellvet.operators.audit import audit_failures
from cellvet.operators.cell_store import CellStore
from cellvet.operators.current import current_cells
from cellvet.plans.campaign import load_campaign
from cellvet.sources.cells import default_catalog

CELLS = "row_key string, family string, qualifier string, value binary, ts long"


def needed_by_hand(cells, from_ms):
    best = {}
    for key, family, qualifier, value, ts in cells:
        group = (key, family, qualifier, ts if ts > from_ms else None)
        best[group] = max(best.get(group, (-1, b"")), (ts, value))
    return sorted((*g[:3], v, ts) for g, (ts, v) in best.items())


def test_portions_in_any_order_give_the_same_store(spark, scratch_dir):
    rng = random.Random(4)
    cells = [(str(rng.randrange(9)), "d", rng.choice("ab"), rng.randbytes(1), rng.randrange(20)) for _ in range(400)]
    want = needed_by_hand(cells, 8)
    for run in range(2):
        rng.shuffle(cells)
        store = CellStore(spark, f"{scratch_dir}/{run}", 8, buckets=3)
        assert store.cells() is None
        for start in (0, 150, 100):  # portions overlap
            store.merge(spark.createDataFrame(cells[start : start + 250], CELLS))
        before = store.cells()
        store.merge(spark.createDataFrame(cells[:50], CELLS))
        for held in (before, store.cells()):
            assert sorted((*r[:3], bytes(r.value), r.ts) for r in held.collect()) == want


def test_a_stopped_merge_changes_nothing(spark, scratch_dir):
    store = CellStore(spark, scratch_dir, 0, buckets=2)
    store.merge(spark.createDataFrame([("1", "d", "a", b"x", 5)], CELLS))
    broken = spark.createDataFrame([("2", "d", "a", b"y", 6)], CELLS).selectExpr("if(ts = 6, raise_error('stop'), row_key) as row_key", "family", "qualifier", "value", "ts")
    with pytest.raises(Exception, match="stop"):
        store.merge(broken)
    assert [r.row_key for r in store.cells().collect()] == ["1"]


def test_sites_audited_from_the_store(spark, sf_small, scratch_dir):
    moment = 1780000000000
    for _ in range(2):  # the second call finds the folders of the first
        cells = audits.site_cell_store(spark, sf_small, f"{scratch_dir}/store", f"{scratch_dir}/results", moment)
    export = default_catalog(sf_small).cells_for(spark, "crm:Site")
    camp = load_campaign(default_catalog(sf_small).docs(spark), audits.SITE_FORMAT)
    for as_of in (moment, moment + 10**9, None):
        assert sorted(current_cells(cells, as_of).collect()) == sorted(current_cells(export, as_of).collect())
        fails = audit_failures(cells, camp, as_of_ms=as_of)
        assert sorted(fails.collect()) == sorted(audit_failures(export, camp, as_of_ms=as_of).collect())
    assert "Exchange" not in fails._jdf.queryExecution().toString().split("Physical Plan")[1]
    assert os.path.isdir(f"{scratch_dir}/results/failures") and os.path.isdir(f"{scratch_dir}/results/cells")
