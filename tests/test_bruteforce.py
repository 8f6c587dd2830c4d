"""The five campaign audits against a plain-Python evaluation of the same rules.

The brute force reads the exports with pyarrow, keeps the newest version of each field by
(ts, value bytes), decodes with replacement characters and matches with Python's regex engine
set to Java's meaning of ``.`` (no line terminators) and ``\\s`` (ASCII white space).
"""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from cellvet.jobs import audits

JAVA_DOT = "[^\\n\\r\\u0085\\u2028\\u2029]"


def java_like(pattern):
    out, i = [], 0
    in_class = False
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            out.append(pattern[i : i + 2])
            i += 2
            continue
        if ch == "[":
            in_class = True
        elif ch == "]":
            in_class = False
        out.append(JAVA_DOT if ch == "." and not in_class else ch)
        i += 1
    return re.compile("".join(out), re.ASCII)


def current_values(path):
    t = pq.read_table(path).to_pylist()
    best = {}
    for c in t:
        k = (c["row_key"], c["family"] + ":" + c["qualifier"])
        cand = (c["ts"], c["value"])
        if k not in best or cand > best[k]:
            best[k] = cand
    rows = {c["row_key"] for c in t}
    values = {k: v[1].decode("utf-8", "replace") for k, v in best.items()}
    return rows, values


def brute_summary(data_dir, campaign_path):
    docs = {r["path"]: r["body"] for r in pq.read_table(os.path.join(data_dir, "campaign_docs.parquet")).to_pylist()}
    doc = json.loads(docs[campaign_path])
    if "location" not in doc:
        (doc,) = doc.values()
    export = {"crm:Site": "site_cells", "crm:Contact": "contact_cells", "crm:User": "user_cells"}[doc["location"]["table"]]
    rows, values = current_values(os.path.join(data_dir, f"{export}.parquet"))
    fails = {}
    for fc in doc["fieldsChecks"]:
        for c in fc.get("checkes", fc.get("checks", [])):
            pat = java_like(c["regex"])
            for k in rows:
                v = values.get((k, fc["fieldName"]))
                ok = v is not None and pat.fullmatch(v) is not None
                if c["type"] == "regexWhere":
                    ok = ok and any(values.get((k, w["field"])) == w["value"] for w in c.get("where") or [])
                if not ok:
                    fails.setdefault(c["id"], []).append(k)
    return {cid: (len(keys), sorted(keys)) for cid, keys in fails.items()}


@pytest.mark.parametrize(
    "job,path",
    [
        (audits.site_format_audit, audits.SITE_FORMAT),
        (audits.site_activity_audit, audits.SITE_ACTIVITY),
        (audits.site_address_audit, audits.SITE_ADDRESS),
        (audits.contact_name_audit, audits.CONTACT_NAMES),
        (audits.user_phone_audit, audits.USER_PHONE),
    ],
)
def test_audit_matches_brute_force(spark, sf_small, job, path):
    got = {r.check_id: (r.n_failed, r.failed_keys) for r in job(spark, sf_small).collect()}
    assert got == brute_summary(sf_small, path)
