"""Job-level behaviour: saved results parse back exactly, report lines are printed."""

import os

from cellvet.jobs import audits
from cellvet.operators import history as H
from cellvet.operators.sinks import read_failures, read_results


def test_run_audit_round_trip(spark, sf_small, scratch_dir):
    lines = []
    dest = os.path.join(scratch_dir, "results")
    saved = audits.run_audit(spark, sf_small, audits.SITE_FORMAT, dest, 1782864000000, out=lines.append)
    summary = {r.check_id: (r.n_failed, r.failed_keys) for r in audits.site_format_audit(spark, sf_small).collect()}
    assert saved.count() == len(summary)
    parsed = {r.check_id: (r.n_failed, r.keys) for r in H.parse_results(read_results(spark, dest + "/cells")).collect()}
    assert parsed == summary
    rows = read_failures(spark, dest + "/failures").groupBy("check_id").count().collect()
    assert {r.check_id: r["count"] for r in rows} == {k: v[0] for k, v in summary.items()}
    assert len(lines) == len(summary)
    assert all(line.startswith("rule : ") and " number of row : " in line for line in lines)
    # rerunning the same run leaves one copy
    audits.run_audit(spark, sf_small, audits.SITE_FORMAT, dest, 1782864000000, out=lines.append)
    assert read_results(spark, dest + "/cells").count() == len(summary)
    assert read_failures(spark, dest + "/failures").count() == sum(v[0] for v in summary.values())


def test_directory_run_isolates_rejected(spark, sf_small, scratch_dir):
    out = audits.run_campaign_directory(spark, sf_small, os.path.join(scratch_dir, "r"), 7, out=lambda s: None)
    status = {o.campaign: o.status for o in out}
    assert status["/campaigns/site/edq_site_format.json"] == "saved"
    assert status["/campaigns/user/edq_user_postal.json"] == "rejected"
    assert status["/campaigns/contact/edq_contact_broken.json"] == "rejected"


def test_campaigns_from_a_folder_tree(spark, sf_small, scratch_dir):
    import json

    from cellvet.sources import read_campaign_tree

    tree = os.path.join(scratch_dir, "campaigns")
    os.makedirs(os.path.join(tree, "site", "old"))
    body = json.dumps(
        {"location": {"type": "HBase", "table": "crm:Site"},
         "fieldsChecks": [{"fieldName": "d:Siret", "checkes": [{"id": "1", "type": "regex", "regex": "[0-9]{14}"}]}]}
    )
    for name in ("site/edq_siret.json", "site/notes.json", "site/old/edq_siret.json"):
        with open(os.path.join(tree, name), "w") as f:
            f.write(body)
    docs = read_campaign_tree(spark, tree)
    assert docs.count() == 3
    out = audits.run_campaign_directory(
        spark, sf_small, os.path.join(scratch_dir, "r"), 9, out=lambda s: None, campaign_tree=tree
    )
    saved = sorted(o.campaign for o in out if o.status == "saved")
    assert [p.split(tree)[-1] for p in saved] == ["/site/edq_siret.json", "/site/old/edq_siret.json"]
    got = read_results(spark, os.path.join(scratch_dir, "r", "cells")).select("qualifier").distinct().count()
    assert got == 1  # both campaigns hold the same rule and count


def test_results_folder_history(spark, sf_small, scratch_dir):
    from cellvet.jobs.history import results_folder_history

    dest = os.path.join(scratch_dir, "results")
    for run in (100, 200):
        audits.run_audit(spark, sf_small, audits.SITE_FORMAT, dest, run, out=lambda s: None)
    summary = {r.check_id: (r.n_failed, r.failed_keys) for r in audits.site_format_audit(spark, sf_small).collect()}
    hist = results_folder_history(spark, dest).collect()
    assert sorted({r.run_ms for r in hist}) == [100, 200]
    for r in hist:
        assert r.campaign == audits.SITE_FORMAT and r.table_name == "crm:Site"
        assert (r.n_failed, r.keys) == summary[r.check_id] and r.n_rows == r.n_failed
