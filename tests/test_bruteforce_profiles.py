"""Profiles, records and contact reports against a plain-Python evaluation of the exports."""

import collections
import json
import os
import re
import unicodedata

import pyarrow.parquet as pq
import pytest

from cellvet.jobs import audits, cells, profiles
from test_bruteforce import java_like

JAVA_SPACE = " \t\n\x0b\x0c\r"


def load(data_dir, export):
    return pq.read_table(os.path.join(data_dir, f"{export}.parquet")).to_pylist()


def current(rows):
    best = {}
    for c in rows:
        k = (c["row_key"], c["family"] + ":" + c["qualifier"])
        if k not in best or (c["ts"], c["value"]) > best[k]:
            best[k] = (c["ts"], c["value"])
    return {k: (v[1].decode("utf-8", "replace"), v[0]) for k, v in best.items()}


def shape(v):
    return re.sub(r"[a-z]", "a", re.sub(r"[A-Z]", "A", re.sub(r"[0-9]", "9", v)))


def rows_of(df):
    return sorted(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.fixture(scope="module")
def exports(sf_small):
    return {name: load(sf_small, f"{name}_cells") for name in ("site", "contact", "user")}


def test_current_values_records_and_wide(spark, sf_small, exports):
    cur = current(exports["site"])
    assert rows_of(cells.current_cell_values(spark, sf_small)) == sorted((k, f, v, t) for (k, f), (v, t) in cur.items())
    ccur = current(exports["contact"])
    rec = {r.row_key: dict(r.cells) for r in cells.contact_records(spark, sf_small).collect()}
    want = collections.defaultdict(dict)
    for (k, f), (v, _) in ccur.items():
        want[k][f] = v
    assert rec == dict(want)
    wide = {r.row_key: tuple(r)[1:] for r in cells.contact_wide(spark, sf_small).collect()}
    names = cells.CONTACT_FIELDS
    assert wide == {k: tuple(want[k].get("d:" + n) for n in names) for k in want}


def test_completeness_shapes_lengths(spark, sf_small, exports):
    comp, lengths = [], []
    for src, rows in exports.items():
        cur = current(rows)
        n_rows = len({r["row_key"] for r in rows})
        by_field = collections.defaultdict(list)
        for (k, f), (v, _) in cur.items():
            by_field[f].append(v)
        for f, vs in by_field.items():
            comp.append((src, f, n_rows, len(vs), sum(v == "" for v in vs), len(vs) / n_rows))
            ls = [len(v) for v in vs]
            lengths.append((src, f, len(vs), min(ls), max(ls), sum(ls) / len(ls), sum(("\n" in v or "\r" in v) for v in vs)))
    assert [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows_of(profiles.field_completeness(spark, sf_small))] == [
        tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in sorted(comp)
    ]
    assert [tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in rows_of(profiles.field_length_stats(spark, sf_small))] == [
        tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in sorted(lengths)
    ]
    ccur = current(exports["contact"])
    shapes = collections.defaultdict(list)
    for (k, f), (v, _) in ccur.items():
        shapes[(f, shape(v))].append(v)
    want = sorted((f, s, len(vs), min(vs)) for (f, s), vs in shapes.items())
    assert rows_of(profiles.field_value_shapes(spark, sf_small)) == want


def test_variants(spark, sf_small, exports):
    case_want, nfc_want = [], []
    for src, rows in exports.items():
        cur = current(rows)
        per = collections.defaultdict(collections.Counter)
        per_nfc = collections.defaultdict(collections.Counter)
        for (k, f), (v, _) in cur.items():
            folded = v.strip(JAVA_SPACE).lower()
            if folded:
                per[(f, folded)][v] += 1
            per_nfc[(f, unicodedata.normalize("NFC", v))][v] += 1
        for (f, folded), cnt in per.items():
            if len(cnt) >= 2:
                case_want.append((src, f, folded, len(cnt), tuple(sorted(cnt)), sum(cnt.values())))
        for (f, n), cnt in per_nfc.items():
            if len(cnt) >= 2:
                nfc_want.append((src, f, n, tuple(sorted(cnt)), sum(cnt.values())))
    assert rows_of(profiles.case_space_variants(spark, sf_small)) == sorted(case_want)
    assert rows_of(profiles.unicode_form_variants(spark, sf_small)) == sorted(nfc_want)


def test_top_values_and_invalid_cells(spark, sf_small, exports):
    cur = current(exports["site"])
    per = collections.defaultdict(collections.Counter)
    for (k, f), (v, _) in cur.items():
        per[f][v] += 1
    want = []
    for f, cnt in per.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        want += [(f, i + 1, v, n) for i, (v, n) in enumerate(ranked)]
    assert rows_of(profiles.field_top_values(spark, sf_small)) == sorted(want)
    bad = collections.Counter()
    for src in ("site", "contact"):
        for c in exports[src]:
            try:
                c["value"].decode("utf-8")
            except UnicodeDecodeError:
                bad[(src, c["row_key"], c["family"] + ":" + c["qualifier"], c["ts"], c["value"])] += 1
    want = sorted((s, k, f, t, v, v.decode("utf-8", "replace"), n) for (s, k, f, t, v), n in bad.items())
    assert rows_of(cells.invalid_utf8_cells(spark, sf_small)) == want


def contact_campaign(sf_small):
    docs = {r["path"]: r["body"] for r in load(sf_small, "campaign_docs")}
    (doc,) = json.loads(docs[audits.CONTACT_NAMES]).values()
    return [(fc["fieldName"], c) for fc in doc["fieldsChecks"] for c in fc["checkes"]]


def test_contact_reports(spark, sf_small, exports):
    cur = {k: v for k, (v, _) in current(exports["contact"]).items()}
    keys = sorted({r["row_key"] for r in exports["contact"]})
    verdicts = []
    for field, c in contact_campaign(sf_small):
        pat = java_like(c["regex"])
        for k in keys:
            v = cur.get((k, field))
            holds = v is not None and pat.fullmatch(v) is not None
            scope = any(cur.get((k, w["field"])) == w["value"] for w in c.get("where") or [])
            passed = holds and scope if c["type"] == "regexWhere" else holds
            scoped = (holds or not scope) if c["type"] == "regexWhere" else holds
            verdicts.append((k, field, c["id"], passed, scoped, v))
    assert rows_of(audits.verdict_table(spark, sf_small)) == sorted((k, f, i, p) for k, f, i, p, _, _ in verdicts)
    fails = collections.defaultdict(list)
    scoped_fails = collections.defaultdict(list)
    for k, f, i, p, s, v in verdicts:
        if not p:
            fails[i].append(k)
        if not s:
            scoped_fails[i].append(k)
    report = rows_of(audits.failure_sample_report(spark, sf_small))
    assert report == sorted((i, len(ks), tuple(sorted(ks)[:10])) for i, ks in fails.items())
    scoped = rows_of(audits.scoped_check_audit(spark, sf_small))
    assert scoped == sorted((i, len(ks), tuple(sorted(ks))) for i, ks in scoped_fails.items())
    per_row = collections.defaultdict(list)
    for k, f, i, p, _, _ in verdicts:
        if not p:
            per_row[k].append(i)
    checked = sorted({f for f, _ in contact_campaign(sf_small)})
    want = sorted(
        (k, len(ids), tuple(sorted(ids)), sum(cur.get((k, f)) is None for f in checked)) for k, ids in per_row.items()
    )
    assert rows_of(audits.row_failure_profile(spark, sf_small)) == want
    top = collections.defaultdict(collections.Counter)
    for k, f, i, p, _, v in verdicts:
        if not p and v is not None:
            top[i][v] += 1
    want = []
    for i, cnt in top.items():
        ranked = sorted(cnt.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        want += [(i, r + 1, v, n) for r, (v, n) in enumerate(ranked)]
    assert rows_of(audits.failing_value_top(spark, sf_small)) == sorted(want)
