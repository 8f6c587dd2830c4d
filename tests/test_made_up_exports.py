"""Queries that find nothing in clean exports, on made-up ones with known faults."""

import json

import pytest

from cellvet.jobs import campaigns, history
from cellvet.sources.cells import CAMPAIGN_DOCS_SCHEMA, CELL_SCHEMA


@pytest.fixture()
def exports(spark, scratch_dir):
    def cell(key, field, value):
        return (key, "d", field, value.encode(), 1)

    contacts = [
        cell("1", "Telephone", "+33 6 12 34 56 78"), cell("2", "Telephone", "06.12.34.56.78"), cell("2", "Email", "A@x.fr "),
        cell("3", "Email", "a@X.fr"), cell("4", "Email", "b@x.fr"), cell("5", "Telephone", "123"), cell("6", "Telephone", "123"),
    ]
    results = [
        ("crm:Site", "d", "listOfIds_a_b_5_2", b"List(1, 2)", 5), ("crm:Site", "d", "listOfIds_a_5", b"List(1)", 5),
        ("crm:Site", "d", "listOfIds_a_5_1", b"1", 5),
    ]
    checks = [{"id": "1", "type": "regex", "regex": ".*"}]
    fields = [{"fieldName": f, "checkes": checks} for f in ("d:Telefone", "d:Email")]
    body = json.dumps({"location": {"type": "HBase", "table": "crm:Contact"}, "fieldsChecks": fields})
    tables = {"contact_cells": contacts, "result_cells": results, "site_cells": [cell("9", "IdSite", "9")], "user_cells": [cell("8", "Login", "x")]}
    for name, rows in tables.items():
        spark.createDataFrame(rows, CELL_SCHEMA).write.parquet(f"{scratch_dir}/{name}.parquet")
    docs = spark.createDataFrame([("/c/edq_a.json", "/c", "edq_a.json", body, None)], CAMPAIGN_DOCS_SCHEMA)
    docs.write.parquet(f"{scratch_dir}/campaign_docs.parquet")
    return scratch_dir


def test_rules_on_a_misspelt_field(spark, exports):
    got = [tuple(r) for r in campaigns.misspelt_rule_fields(spark, exports).collect()]
    assert got == [("/c/edq_a.json", "d:Telefone", "d:Telephone", 2)]


def test_result_cells_of_another_form(spark, exports):
    assert {r.qualifier for r in history.unparsed_result_cells(spark, exports).collect()} == {"listOfIds_a_5", "listOfIds_a_5_1"}
    parsed = history.parse_result_history(spark, exports, f"{exports}/parsed").collect()
    assert [(r.check_id, r.run_ms, r.n_failed, r["keys"]) for r in parsed] == [("a_b", 5, 2, ["1", "2"])]
    history.parse_result_history(spark, exports, f"{exports}/parsed")  # a second call finds the folder
