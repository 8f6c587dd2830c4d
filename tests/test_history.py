"""Saved results: parsing, retry copies (chained), trends and key-level history."""

import pytest

from cellvet.operators import history as H
from cellvet.sources.cells import CELL_SCHEMA


def cell(table, check, run, keys, n=None):
    n = len(keys) if n is None else n
    return (table, "d", f"listOfIds_{check}_{run}_{n}", bytearray(f"List({', '.join(keys)})".encode()), run)


@pytest.fixture(scope="module")
def results(spark):
    # made-up result cells: a retry chain, an exact repeat and two cells of the wrong form
    rows = [
        cell("crm:Site", "1", 1000, ["b", "a"]),
        cell("crm:Site", "1", 6000, ["b", "a"]),  # retry copy of 1000
        cell("crm:Site", "1", 15000, ["b", "a"]),  # copy of the copy (chain)
        cell("crm:Site", "1", 15000, ["b", "a"]),  # exact repeat
        cell("crm:Site", "1", 100000, ["c"]),
        cell("crm:Site", "1", 200000, []),
        cell("crm:Site", "my_check", 100000, ["x"]),
        ("crm:Site", "d", "notAResult", bytearray(b"List(a)"), 1),
        ("crm:Site", "d", "listOfIds_2_5_1", bytearray(b"garbage"), 1),
    ]
    return spark.createDataFrame(rows, CELL_SCHEMA)


def test_parse_and_quarantine(results):
    p = {(r.check_id, r.run_ms): (r.n_failed, r.keys) for r in H.parse_results(results).collect()}
    assert p[("1", 1000)] == (2, ["a", "b"])
    assert p[("1", 200000)] == (0, [])
    assert p[("my_check", 100000)] == (1, ["x"])
    assert len(p) == 6
    assert H.unparsed_results(results).count() == 2


def test_retry_chains(results):
    obs = {(r.check_id, r.run_ms): r.n_copies for r in H.observations(H.parse_results(results)).collect()}
    assert obs == {("1", 1000): 2, ("1", 100000): 0, ("1", 200000): 0, ("my_check", 100000): 0}


def test_trend_new_fixed_and_keys(results):
    obs = H.observations(H.parse_results(results))
    trend = {r.run_ms: r.delta for r in H.failure_trend(obs).where("check_id = '1'").collect()}
    assert trend == {1000: None, 100000: -1, 200000: -1}
    nf = sorted((r.row_key, r.status) for r in H.new_and_fixed(obs).where("check_id = '1'").collect())
    assert nf == [("c", "fixed")]
    kh = {r.row_key: (r.n_results, r.first_run_ms) for r in H.key_history(obs).collect()}
    assert kh["a"] == (1, 1000) and kh["x"] == (1, 100000)


def test_long_chains_and_the_edge_of_the_retry_window(spark):
    # made-up cells: a long chain of copies 7 s apart, then gaps of exactly 10 s and just above
    runs = [i * 7_000 for i in range(300)] + [9_000_000, 9_010_000, 9_020_001]
    rows = [cell("crm:User", "9", r, ["a", "b"]) for r in runs]
    obs = H.observations(H.parse_results(spark.createDataFrame(rows, CELL_SCHEMA)))
    assert {r.run_ms: r.n_copies for r in obs.collect()} == {0: 299, 9_000_000: 1, 9_020_001: 0}


def test_one_result_under_two_versions_is_one_observation(spark):
    first = cell("crm:User", "9", 1000, ["a"])
    cells = spark.createDataFrame([first, (*first[:4], 2000)], CELL_SCHEMA)
    assert H.observations(H.parse_results(cells)).count() == 1


def test_cells_with_a_trailing_newline_are_skipped(spark):
    good = cell("crm:User", "9", 1000, ["a"])
    rows = [(*good[:2], good[2] + "\n", *good[3:]), (*good[:3], good[3] + b"\n", good[4])]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    assert H.parse_results(cells).count() == 0 and H.unparsed_results(cells).count() == 2
