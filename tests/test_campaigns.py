"""Campaign documents: discovery, unwrapping, flattening and validation."""

import datetime as dt
import json

import pytest

from cellvet.plans.campaign import (
    CampaignError,
    campaign_files,
    campaign_problems,
    campaign_rules,
    load_campaign,
)
from cellvet.sources.cells import CAMPAIGN_DOCS_SCHEMA

GOOD = {
    "location": {"type": "HBase", "table": "crm:Site"},
    "fieldsChecks": [
        {"fieldName": "d:A", "mandatory": True, "checkes": [{"id": "1", "type": "regex", "regex": "[0-9]+"}]},
        {
            "fieldName": "d:B",
            "checks": [
                {"id": "2", "type": "regexWhere", "regex": "x", "where": [{"field": "d:A", "value": "1"}]}
            ],
        },
    ],
}


def doc(path, body):
    d, _, name = path.rpartition("/")
    return (path, d, name, body if isinstance(body, str) else json.dumps(body), dt.datetime(2026, 1, 1))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        doc("/c/edq_good.json", GOOD),
        doc("/c/edq_wrapped", {"Audit": GOOD}),
        doc("/c/notes.json", GOOD),
        doc("/c/EDQ_upper.json", GOOD),
        doc("/c/sub/edq_sub.json", GOOD),
        # made up for the test: a body cut off mid-document, so not JSON
        doc("/c/edq_broken.json", '{"location": {"type": "HBase"'),
        doc("/c/edq_cassandra.json", {**GOOD, "location": {"type": "Cassandra", "table": "crm:Site"}}),
        doc(
            "/c/edq_badcheck.json",
            {
                "location": {"type": "HBase", "table": "crm:Site"},
                "fieldsChecks": [
                    {
                        "fieldName": "d:A",
                        "checkes": [
                            {"id": "1", "type": "range", "regex": "x"},
                            {"id": "2", "type": "regex"},
                            {"id": "3", "type": "regex", "regex": "[0-9]{5"},
                            {"id": "4", "type": "regexWhere", "regex": "x"},
                        ],
                    }
                ],
            },
        ),
        doc("/c/edq_empty.json", {"location": {"type": "HBase", "table": "crm:User"}, "fieldsChecks": []}),
    ]
    return spark.createDataFrame(rows, CAMPAIGN_DOCS_SCHEMA)


def test_discovery(docs):
    sel = {r.path: (r.selected, r.reason) for r in campaign_files(docs).collect()}
    assert sel["/c/edq_good.json"] == (True, None)
    assert sel["/c/notes.json"] == (False, "name")
    assert sel["/c/EDQ_upper.json"] == (False, "name")
    assert sel["/c/sub/edq_sub.json"] == (True, None)


def test_rules_unwrap_and_alias(docs):
    rules = campaign_rules(docs).where("campaign = '/c/edq_wrapped'").orderBy("field_pos", "check_pos").collect()
    assert [(r.field, r.check_id, r.check_type, r.mandatory) for r in rules] == [
        ("d:A", "1", "regex", True),
        ("d:B", "2", "regexWhere", None),
    ]
    assert [tuple(w) for w in rules[1].where_pairs] == [("d:A", "1")]
    assert campaign_rules(docs).where("campaign = '/c/edq_broken.json'").count() == 0


def test_problems(docs):
    got = sorted((r.campaign, r.problem, r.check_id) for r in campaign_problems(docs).collect())
    assert got == [
        ("/c/edq_badcheck.json", "missing", "2"),
        ("/c/edq_badcheck.json", "missing", "4"),
        ("/c/edq_badcheck.json", "pattern", "3"),
        ("/c/edq_badcheck.json", "type", "1"),
        ("/c/edq_broken.json", "json", None),
        ("/c/edq_cassandra.json", "location", None),
        ("/c/edq_empty.json", "empty", None),
    ]


def test_load_campaign(docs):
    camp = load_campaign(docs, "/c/edq_wrapped")
    assert camp.table == "crm:Site" and [c.check_id for c in camp.checks] == ["1", "2"]
    assert camp.fields == ["d:A", "d:B"]
    for bad in ["/c/edq_broken.json", "/c/edq_badcheck.json", "/c/edq_empty.json", "/c/notes.json", "/c/none"]:
        with pytest.raises(CampaignError):
            load_campaign(docs, bad)


def test_only_one_whole_json_value_is_a_campaign(spark):
    from cellvet.plans.campaign import is_one_json_object

    # made-up bodies; the first two are JSON
    bodies = ['{"a": 1}', ' {"a": [1, 2]}\n', "{'a': 1}", '{"a": 1} end', '{"a": 1}{"b": 2}', '{"a": 1}, {"b": 2}', "", None]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    assert [r.i for r in df.where(is_one_json_object(df["body"])).orderBy("i").collect()] == [0, 1]


def test_a_tree_with_a_bad_file_runs_without_other_campaigns(spark, sf_small, tmp_path):
    from cellvet.jobs.audits import run_campaign_directory

    data = tmp_path / "data"
    data.mkdir()
    for name in ("site_cells", "contact_cells", "user_cells"):
        (data / f"{name}.parquet").symlink_to(f"{sf_small}/{name}.parquet")
    tree = tmp_path / "tree"
    tree.mkdir()
    check = '{"id": "1", "type": "regex", "regex": ".*"}'
    good = '{"location": {"type": "HBase", "table": "crm:User"}, "fieldsChecks": [{"fieldName": "d:Login", "checkes": [%s]}]}'
    (tree / "edq_good.json").write_text(good % check)
    (tree / "edq_bad.json").write_text("{'location': 1}")
    said = []
    out = run_campaign_directory(spark, str(data), str(tmp_path / "out"), 5, said.append, str(tree))
    outcome = {o.campaign.rsplit("/", 1)[-1]: (o.status, o.reasons) for o in out}
    assert outcome == {"edq_good.json": ("saved", []), "edq_bad.json": ("rejected", ["json"])}
