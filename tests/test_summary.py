"""Summary, report lines and result cells."""

from cellvet.operators.summary import failure_report, failure_summary, report_lines, summary_cells


def test_report_and_cells(spark):
    fails = spark.createDataFrame(
        [("r4", "code", "any"), ("r6", "code", "any")] + [(f"k{i:02d}", "f", "big") for i in range(15)],
        "row_key string, field string, check_id string",
    )
    lines = {r.check_id: r.line for r in report_lines(failure_report(fails)).collect()}
    assert lines["any"] == "rule : any |||||| List(r4, r6) number of row : 2"
    assert lines["big"].endswith("k09) number of row : 15")
    assert lines["big"].count(",") == 9
    cells = {r.qualifier: bytes(r.value) for r in summary_cells(failure_summary(fails), "crm:Site", 1700000000000).collect()}
    assert cells["listOfIds_any_1700000000000_2"] == b"List(r4, r6)"
    assert len(cells) == 2
