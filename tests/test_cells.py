"""Versioned cells: newest version wins, ties by bytes, invalid UTF-8 repaired, rows kept."""

import pytest

from cellvet.operators.audit import audit_failures
from cellvet.operators.current import cells_to_records, cells_to_wide, current_cells
from cellvet.operators.summary import failure_summary
from cellvet.plans.campaign import Campaign, Check
from cellvet.sources.cells import CELL_SCHEMA

# Made-up cells for the test; ("d", b"a\xff") is deliberately not valid UTF-8.
CELLS = [
    ("a", "d", "code", b"old", 1),
    ("a", "d", "code", b"123", 2),
    ("a", "l", "code", b"x", 1),
    ("b", "d", "other", b"y", 1),
    ("c", "d", "code", b"111", 5),
    ("c", "d", "code", b"222", 5),
    ("c", "d", "code", b"222", 5),
    ("d", "d", "code", b"a\xff", 1),
    ("e", "d", "code", b"", 3),
]


@pytest.fixture(scope="module")
def cells(spark):
    return spark.createDataFrame([(k, f, q, bytearray(v), t) for k, f, q, v, t in CELLS], CELL_SCHEMA)


def test_current_values(cells):
    got = {(r.row_key, r.field): (r.value, r.ts) for r in current_cells(cells).collect()}
    assert got[("a", "d:code")] == ("123", 2)
    assert got[("a", "l:code")] == ("x", 1)
    assert got[("c", "d:code")] == ("222", 5)
    assert got[("d", "d:code")] == ("a�", 1)
    assert got[("e", "d:code")] == ("", 3)
    assert len(got) == 6


def test_records_and_wide(cells):
    rec = {r.row_key: dict(r.cells) for r in cells_to_records(cells).collect()}
    assert rec["a"] == {"d:code": "123", "l:code": "x"}
    assert rec["b"] == {"d:other": "y"}
    wide = {r.row_key: r.code for r in cells_to_wide(cells, {"d:code": "code"}).collect()}
    assert wide == {"a": "123", "b": None, "c": "222", "d": "a�", "e": ""}


def test_rows_without_checked_fields_fail(cells):
    camp = Campaign("t", "HBase", "x", (Check("d:code", "1", "regex", "[0-9]+"),))
    got = {r.check_id: r.failed_keys for r in failure_summary(audit_failures(cells, camp)).collect()}
    assert got["1"] == ["b", "d", "e"]


def test_as_of_uses_only_older_versions(cells):
    camp = Campaign("t", "HBase", "x", (Check("d:code", "1", "regex", "old"),))
    got = {r.check_id: r.failed_keys for r in failure_summary(audit_failures(cells, camp, as_of_ms=1)).collect()}
    # rows with a cell at ts <= 1: a, b, d; only a holds 'old' then
    assert got["1"] == ["b", "d"]


def test_rules_on_a_misspelt_field_fail_every_user(spark):
    """A thousand users with one management code: rules on a misspelt field fail everyone."""
    rows = [(str(i), "d", "tGerance", bytearray(b"Cloe"), 1) for i in range(1, 1001)]
    cells = spark.createDataFrame(rows, CELL_SCHEMA)
    camp = Campaign(
        "t",
        "HBase",
        "crm:User",
        (
            Check("d:PhoneNumeber", "1", "regex", ".*"),
            Check("d:PhoneNumeber", "2", "regex", ".*"),
            Check("d:PhoneNumeber", "3", "regexWhere", ".*", (("d:tGerance", "Cloé"),)),
            Check("d:tGerance", "4", "regex", "Cloe"),
        ),
    )
    from cellvet.operators.summary import failure_report

    fails = audit_failures(cells, camp)
    assert fails.count() == 3000
    rep = {r.check_id: (r.n_failed, r.sample_keys) for r in failure_report(fails).collect()}
    assert set(rep) == {"1", "2", "3"}
    assert rep["1"] == (1000, ["1", "10", "100", "1000", "101", "102", "103", "104", "105", "106"])


def test_split_scan_gives_the_same_values(cells):
    camp = Campaign("t", "HBase", "x", (Check("d:code", "1", "regex", "[0-9]+"), Check("d:other", "2", "regex", "y")))
    a = sorted(tuple(r) for r in failure_summary(audit_failures(cells, camp)).collect())
    b = sorted(tuple(r) for r in failure_summary(audit_failures(cells, camp, split_scan=True)).collect())
    assert a == b


def test_split_scan_with_a_field_name_lacking_a_family(cells):
    camp = Campaign("t", "HBase", "x", (Check("plain", "0", "regex", ".*"), Check("d:code", "1", "regex", "[0-9]+")))
    a = sorted(tuple(r) for r in failure_summary(audit_failures(cells, camp)).collect())
    b = sorted(tuple(r) for r in failure_summary(audit_failures(cells, camp, split_scan=True)).collect())
    assert a == b and dict((r[0], r[1]) for r in a)["0"] == 5
