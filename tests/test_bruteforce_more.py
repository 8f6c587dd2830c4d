"""More queries against plain-Python evaluations: conflicts, estimates, campaigns, history."""

import collections
import json
import math

import pytest

from cellvet.jobs import audits, campaigns, cells, profiles
from test_bruteforce import brute_summary, java_like
from test_bruteforce_profiles import current, load, rows_of


@pytest.fixture(scope="module")
def exports(sf_small):
    return {name: load(sf_small, f"{name}_cells") for name in ("site", "contact", "user")}


def test_version_conflicts(spark, sf_small, exports):
    newest = {}
    for c in exports["site"]:
        k = (c["row_key"], c["family"] + ":" + c["qualifier"])
        newest.setdefault(k, []).append((c["ts"], c["value"]))
    want = []
    for (k, f), versions in newest.items():
        top = max(t for t, _ in versions)
        vals = {v for t, v in versions if t == top}
        if len(vals) >= 2:
            want.append((k, f, top, len(vals), max(vals).decode("utf-8", "replace")))
    assert rows_of(cells.version_conflicts(spark, sf_small)) == sorted(want)


def test_estimates_within_bounds(spark, sf_small, exports):
    distinct = {}
    for src, rows in exports.items():
        per = collections.defaultdict(set)
        for (k, f), (v, _) in current(rows).items():
            per[f].add(v)
        distinct.update({(src, f): len(vs) for f, vs in per.items()})
    got = {(r.source, r.field): r.est_distinct for r in profiles.approx_distinct_values(spark, sf_small).collect()}
    assert set(got) == set(distinct)
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in distinct.items())

    lens = collections.defaultdict(list)
    for (k, f), (v, _) in current(exports["contact"]).items():
        lens[f].append(len(v))
    for r in profiles.approx_value_length_quantiles(spark, sf_small).collect():
        ls = sorted(lens[r.field])
        n = len(ls)
        assert r.n_values == n
        for q, got_len in ((0.5, r.p50), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(ls) if x == got_len]
            assert ranks and min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1

    shares = collections.defaultdict(collections.Counter)
    for (k, f), (v, _) in current(exports["site"]).items():
        shares[f][v] += 1
    got = {(r.field, r.value): r.est_share for r in profiles.approx_top_values(spark, sf_small).collect()}
    for f, cnt in shares.items():
        n = sum(cnt.values())
        for v, c in cnt.items():
            if c / n >= 0.02:
                assert (f, v) in got
            if (f, v) in got:
                assert c / n >= 0.015 and abs(got[(f, v)] - c / n) <= 0.005


def test_anchoring_difference(spark, sf_small, exports):
    cur = {k: v for k, (v, _) in current(exports["site"]).items()}
    rules = [("d:Siret", "1", "[0-9]{14}"), ("d:tGerance", "2", "ORION|LYRA"), ("d:tSupprime", "3", "true|false"), ("d:IdSite", "4", "[0-9]{15}")]
    want = []
    for (k, f), v in cur.items():
        for field, cid, p in rules:
            if f == field:
                whole = java_like(p).fullmatch(v) is not None
                found = java_like(p).search(v) is not None
                if whole != found:
                    want.append((cid, f, k, v, whole, found))
    assert rows_of(audits.anchoring_difference(spark, sf_small)) == sorted(want)


SOUND = [audits.SITE_FORMAT, audits.SITE_ACTIVITY, audits.SITE_ADDRESS, audits.CONTACT_NAMES, audits.USER_PHONE]
TABLE = {audits.SITE_FORMAT: "crm:Site", audits.SITE_ACTIVITY: "crm:Site", audits.SITE_ADDRESS: "crm:Site",
         audits.CONTACT_NAMES: "crm:Contact", audits.USER_PHONE: "crm:User"}
EXPORT = {"crm:Site": "site", "crm:Contact": "contact", "crm:User": "user"}


def test_directory_audit_and_scorecards(spark, sf_small, exports):
    want = []
    for path in SOUND:
        for cid, (n, keys) in brute_summary(sf_small, path).items():
            want.append((path, TABLE[path], cid, n, tuple(keys)))
    assert rows_of(campaigns.campaign_directory_audit(spark, sf_small)) == sorted(want)
    docs = {r["path"]: r["body"] for r in load(sf_small, "campaign_docs")}
    score = []
    for path in SOUND:
        doc = json.loads(docs[path])
        if "location" not in doc:
            (doc,) = doc.values()
        n_rows = len({r["row_key"] for r in exports[EXPORT[TABLE[path]]]})
        fails = brute_summary(sf_small, path)
        declared = [(fc["fieldName"], c["id"]) for fc in doc["fieldsChecks"] for c in fc["checkes"]]
        fields_of_id = collections.defaultdict(set)
        for field, cid in declared:
            fields_of_id[cid].add(field)
        # ids used on one field only: the per-id failures are that field's failures
        for field, cid in set(declared):
            if len(fields_of_id[cid]) == 1:
                n = fails.get(cid, (0, []))[0]
                verdicts = n_rows * declared.count((field, cid))
                score.append((path, field, cid, verdicts, n, 1 - n / verdicts))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in campaigns.campaign_scorecards(spark, sf_small).collect()}
    for row in score:
        g = got[row[:3]]
        assert g[0] == row[3] and g[1] == row[4] and math.isclose(g[2], row[5])


def test_against_last_run(spark, sf_small):
    now = brute_summary(sf_small, audits.SITE_FORMAT)
    saved = {}
    for c in load(sf_small, "result_cells"):
        if c["row_key"] != "crm:Site":
            continue
        cid, run, n = c["qualifier"][len("listOfIds_") :].rsplit("_", 2)
        cand = (int(run), c["value"])
        if cid not in saved or cand > saved[cid][0]:
            text = c["value"].decode()[len("List(") : -1]
            saved[cid] = (cand, int(n), set(text.split(", ")) if text else set())
    want = []
    for cid in set(now) | set(saved):
        now_keys = set(now.get(cid, (0, []))[1])
        old = saved.get(cid, (None, 0, set()))
        want.append((cid, now.get(cid, (0, []))[0], old[1], tuple(sorted(now_keys - old[2])), tuple(sorted(old[2] - now_keys))))
    assert rows_of(audits.audit_against_last_run(spark, sf_small)) == sorted(want)


def test_saved_results_and_bulk_load(spark, sf_small, exports):
    got = rows_of(audits.save_audit_results_cells(spark, sf_small, 1782864000000))
    want = sorted(
        ("crm:Contact", "d", f"listOfIds_{cid}_1782864000000_{n}", "List(" + ", ".join(keys) + ")", 1782864000000)
        for cid, (n, keys) in brute_summary(sf_small, audits.CONTACT_NAMES).items()
    )
    assert got == want
    cur = current(exports["user"])
    want = sorted(
        (k, "d", f[2:], v, 1782864000000)
        for (k, f), (v, _) in cur.items()
        if f in {"d:PhoneNumber", "d:tGerance", "d:Login", "d:Actif"}
    )
    assert rows_of(cells.bulk_load_cells(spark, sf_small, 1782864000000)) == want


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_uncovered_and_misspelt(spark, sf_small, exports):
    stored = {}
    for loc, src in EXPORT.items():
        per = collections.defaultdict(set)
        for c in exports[src]:
            per[c["family"] + ":" + c["qualifier"]].add(c["row_key"])
        stored[loc] = per
    docs = {r["path"]: r["body"] for r in load(sf_small, "campaign_docs") if r["file_name"].startswith("edq")}
    covered = collections.defaultdict(set)
    for path in SOUND:
        doc = json.loads(docs[path])
        if "location" not in doc:
            (doc,) = doc.values()
        covered[TABLE[path]] |= {fc["fieldName"] for fc in doc["fieldsChecks"]}
    want = sorted((t, f, len(ks)) for t, per in stored.items() for f, ks in per.items() if f not in covered[t])
    assert rows_of(campaigns.uncovered_fields(spark, sf_small)) == want
    want = []
    for path, body in docs.items():
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if "location" not in doc and len(doc) == 1:
            (doc,) = doc.values()
        table = (doc.get("location") or {}).get("table")
        if table not in stored:
            continue
        for fc in doc.get("fieldsChecks") or []:
            f = fc.get("fieldName")
            if f is not None and f not in stored[table]:
                best = min((levenshtein(f, s), s) for s in stored[table])
                want.append((path, f, best[1], best[0]))
    assert rows_of(campaigns.misspelt_rule_fields(spark, sf_small)) == sorted(set(want))
