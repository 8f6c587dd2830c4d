"""Rule changes, directory runs, failure episodes, repairs and saved history against plain Python."""

import json
import os
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cellvet.jobs import audits, campaigns, history
from cellvet.operators.audit import audit_failures
from cellvet.operators.episodes import failure_episodes
from cellvet.plans.campaign import Campaign
from cellvet.sources.cells import CELL_SCHEMA
from test_bruteforce import current_values
from test_bruteforce import java_like as java_syntax

EXPORTS = {"crm:Site": "site_cells", "crm:Contact": "contact_cells", "crm:User": "user_cells"}


def table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def java_like(pattern):
    """A Java pattern in Python's dialect, which knows no letter class and lets ``{5`` stand for itself."""
    if re.search(r"\{[0-9,]*\Z", pattern):
        raise re.error("unclosed counted closure")
    return java_syntax(pattern.replace(r"\p{L}", "A-Za-zÀ-ÖØ-öø-ÿ"))


def problems_and_checks(body):
    """The problems of a campaign body, its table and its checks, by the declared grammar."""
    try:
        doc = json.loads(body)
    except ValueError:
        return ["json"], None, []
    if not isinstance(doc, dict):
        return ["json"], None, []
    if len(doc) == 1 and "location" not in doc:
        (doc,) = doc.values()
    found, checks = set(), []
    loc = doc.get("location") or {}
    if loc.get("type") != "HBase" or loc.get("table") is None:
        found.add("location")
    for block in doc.get("fieldsChecks") or []:
        if block.get("fieldName") is None:
            found.add("missing")
        for c in block.get("checkes", block.get("checks")) or []:
            checks.append((block.get("fieldName"), c))
            if c.get("type") not in ("regex", "regexWhere"):
                found.add("type")
            if c.get("id") is None or c.get("regex") is None or (c.get("type") == "regexWhere" and c.get("where") is None):
                found.add("missing")
            if c.get("regex") is not None:
                try:
                    java_like(c["regex"])
                except re.error:
                    found.add("pattern")
    if not checks:
        found.add("empty")
    return sorted(found), loc.get("table"), checks


def failing(values, rows, field, check):
    pattern = java_like(check["regex"])
    out = []
    for key in rows:
        value = values.get((key, field))
        passed = value is not None and pattern.fullmatch(value) is not None
        if check["type"] == "regexWhere":
            passed = passed and any(values.get((key, w["field"])) == w["value"] for w in check["where"])
        if not passed:
            out.append(key)
    return out


@pytest.fixture(scope="module")
def current(sf_small):
    return {t: current_values(os.path.join(sf_small, f"{e}.parquet")) for t, e in EXPORTS.items()}


def test_rule_change_impact(spark, sf_small, current):
    versions = []
    for name in ("campaign_docs", "campaign_release"):
        fails = defaultdict(set)
        for d in table(sf_small, name):
            problems, where, checks = problems_and_checks(d["body"])
            if d["file_name"].startswith("edq") and not problems and where in EXPORTS:
                rows, values = current[where]
                for field, c in checks:
                    fails[d["path"], field, c["id"]] |= set(failing(values, rows, field, c))
        versions.append(fails)
    old, new = versions
    want = [
        (*k, len(old.get(k, ())), len(new.get(k, ())), len(new.get(k, set()) - old.get(k, set())),
         len(old.get(k, set()) - new.get(k, set())))
        for k in old.keys() | new.keys()
    ]
    assert rows_of(campaigns.rule_change_impact(spark, sf_small)) == sorted(want, key=repr)


def test_directory_run_outcomes(spark, sf_small, current, tmp_path):
    want = []
    for d in table(sf_small, "campaign_release"):
        if not d["file_name"].startswith("edq"):
            continue
        problems, where, checks = problems_and_checks(d["body"])
        if problems:
            want.append((d["path"], "rejected", problems, None))
        elif where not in EXPORTS:
            want.append((d["path"], "failed", ["table"], None))
        else:
            rows, values = current[where]
            want.append((d["path"], "saved", [], sum(len(failing(values, rows, f, c)) for f, c in checks)))
    dest = str(tmp_path / "results")
    assert rows_of(audits.audit_run_outcomes(spark, sf_small, results_dir=dest)) == sorted(want, key=repr)
    saved = defaultdict(int)
    for r in history.results_folder_history(spark, dest).collect():
        saved[r.campaign] += r.n_rows
        assert r.n_rows == r.n_failed == len(r["keys"])
    assert saved == {path: n for path, status, _, n in want if status == "saved"}


def test_one_failing_campaign_leaves_the_others_running(spark, sf_small, tmp_path, monkeypatch):
    save = audits.save_results

    def fail_for_activity(cells, dest, table, run_ms, campaign):
        if campaign == audits.SITE_ACTIVITY:
            raise OSError("disk full")
        return save(cells, dest, table, run_ms, campaign)

    monkeypatch.setattr(audits, "save_results", fail_for_activity)
    outcomes = audits.run_campaign_directory(spark, sf_small, str(tmp_path / "r"), 3, out=lambda line: None)
    by_path = {o.campaign: (o.status, o.reasons) for o in outcomes}
    assert by_path[audits.SITE_ACTIVITY] == ("failed", ["OSError"])
    assert by_path[audits.SITE_FORMAT] == ("saved", [])


def brute_episodes(cells, rules):
    """Replay every row's versions in time order."""
    rows = defaultdict(list)
    for c in cells:
        rows[c["row_key"]].append((c["ts"], c["value"], f"{c['family']}:{c['qualifier']}"))
    out = []
    for key, versions in rows.items():
        times = sorted({ts for ts, _, _ in versions})
        for field, check_id, pattern in rules:
            newest = {}
            for ts, value, f in versions:
                if f == field:
                    newest[ts] = max(newest.get(ts, b""), value)
            start, value = None, None
            for ts in times:
                value = newest.get(ts, value)
                passed = value is not None and pattern.fullmatch(value.decode("utf-8", "replace")) is not None
                if not passed and start is None:
                    start = ts
                elif passed and start is not None:
                    out.append((key, check_id, start, ts))
                    start = None
            if start is not None:
                out.append((key, check_id, start, None))
    return sorted(out, key=repr)


def site_rules(folder):
    body = next(d["body"] for d in table(folder, "campaign_docs") if d["path"] == audits.SITE_FORMAT)
    return [(field, c["id"], java_like(c["regex"])) for field, c in problems_and_checks(body)[2]]


def test_site_failure_episodes(spark, sf_small):
    got = rows_of(audits.site_failure_episodes(spark, sf_small))
    assert got == brute_episodes(table(sf_small, "site_cells"), site_rules(sf_small))
    lasting = Counter(check for _, check, _, end in got if end is None)
    assert lasting == {r.check_id: r.n_failed for r in audits.site_format_audit(spark, sf_small).collect()}


def test_episodes_across_days_and_ties(spark):
    day = 86_400_000
    cells = [
        ("a", "d", "x", b"bad", 5), ("a", "d", "x", b"bad", day + 1), ("a", "d", "x", b"bad", day + 2),
        ("a", "d", "x", b"1", 3 * day), ("a", "d", "x", b"2", 3 * day), ("a", "d", "x", b"worse", 9 * day),
        ("b", "d", "other", b"", 1), ("b", "d", "x", b"7", 4), ("b", "d", "x", b"7", 4),
        ("c", "d", "x", b"7", 4),
        ("d", "d", "x", b"\xff", 4), ("d", "d", "x", b"7", 4),
    ]
    rule = {"location": {"type": "HBase", "table": "t"},
            "fieldsChecks": [{"fieldName": "d:x", "checks": [{"id": "digits", "type": "regex", "regex": "[0-9]"}]}]}
    got = rows_of(failure_episodes(spark.createDataFrame(cells, CELL_SCHEMA), Campaign.from_dict(rule)))
    assert got == [
        ("a", "digits", 5, 3 * day), ("a", "digits", 9 * day, None), ("b", "digits", 1, 4), ("d", "digits", 4, None),
    ]
    assert failure_episodes(spark.createDataFrame([], CELL_SCHEMA), Campaign.from_dict(rule)).count() == 0


def test_site_format_repairs(spark, sf_small, current, tmp_path):
    _, values = current["crm:Site"]
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    want = []
    for field, _, pattern in site_rules(sf_small):
        for (key, f), old in values.items():
            if f == field and not pattern.fullmatch(old):
                bare = re.sub("[\t-\r ]", "", old)
                tries = [bare, bare.translate(str.maketrans(lower, upper)), bare.translate(str.maketrans(upper, lower))]
                new = next((t for t in tries if pattern.fullmatch(t)), None)
                if new is not None:
                    want.append((key, *field.split(":", 1), old, new, 1782864000000))
    dest = str(tmp_path / "repairs")
    got = rows_of(audits.site_format_repairs(spark, sf_small, dest=dest))
    assert got == sorted(want, key=repr) and got
    # once loaded, exactly these failures are gone
    camp, cells, _ = audits.campaign_and_cells(spark, sf_small, audits.SITE_FORMAT)
    repaired = cells.unionByName(spark.read.schema(CELL_SCHEMA).parquet(dest))
    before = {(r.row_key, r.field) for r in audit_failures(cells, camp).collect()}
    after = {(r.row_key, r.field) for r in audit_failures(repaired, camp).collect()}
    assert before - after == {(r[0], f"{r[1]}:{r[2]}") for r in got} and after <= before


def test_saved_run_history(spark, sf_small):
    last = {}
    for r in table(sf_small, "saved_runs"):
        save = (r["campaign"], r["table_name"], r["run_ms"])
        last[save] = max(last.get(save, 0), r["attempt"])
    cells, n_rows = {}, Counter()
    for c in table(sf_small, "saved_cells"):
        save = (c["campaign"], c["table_name"], c["run_ms"])
        form = re.fullmatch(r"listOfIds_(.+)_(\d+)_(\d+)", c["qualifier"])
        if last.get(save) == c["attempt"] and form:
            keys = c["value"].decode()[len("List("):-1]
            cells[save, form[1]] = (int(form[3]), sorted(keys.split(", ")) if keys else [])
    for f in table(sf_small, "saved_failures"):
        save = (f["campaign"], f["table_name"], f["run_ms"])
        n_rows[save, f["check_id"]] += last.get(save) == f["attempt"]
    found = cells.keys() | {k for k, n in n_rows.items() if n}
    want = [(*save, check, *cells.get((save, check), (0, [])), n_rows[save, check]) for save, check in found]
    want += [(*save, None, 0, [], 0) for save in last if save not in {s for s, _ in found}]
    assert rows_of(history.saved_run_history(spark, sf_small)) == sorted(want, key=repr)
