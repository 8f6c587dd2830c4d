"""Campaign documents: discovery, flattening into rule rows, validation and loading.

A campaign file is JSON of the form::

    {"location": {"type": "HBase", "table": "crm:Site"},
     "fieldsChecks": [{"fieldName": "d:Siret", "mandatory": true,
                       "checkes": [{"id": "1", "type": "regex", "regex": "[0-9]{14}"},
                                   {"id": "2", "type": "regexWhere", "regex": "...",
                                    "where": [{"field": "d:tGerance", "value": "LYRA"}]}]}]}

possibly wrapped in one named root object (``{"Audit": {...}}``). ``checks`` is accepted as an
alias of ``checkes``. Campaign files are the rows of a documents table whose file name starts
with ``edq`` (case-sensitive, any extension); each folder is its own campaign directory.

Parsing and validation are Spark expressions over the documents table (``from_json`` and a
reflective ``Pattern.compile``), so any number of campaign folders is handled as data. Only the
rule rows of the campaigns being run reach the driver, where they become literal Columns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellvet.functions.regex import compiles

CAMPAIGN_PREFIX = "edq"

# Check types a campaign may declare, and the one location type whose tables we audit.
CHECK_TYPES = ("regex", "regexWhere")
LOCATION_TYPE = "HBase"

_CHECK = "struct<id:string, type:string, regex:string, where:array<struct<field:string, value:string>>>"
_FIELD = f"struct<fieldName:string, mandatory:string, checkes:array<{_CHECK}>, checks:array<{_CHECK}>>"
CAMPAIGN_JSON_SCHEMA = f"struct<location:struct<type:string, table:string>, fieldsChecks:array<{_FIELD}>>"


class CampaignError(ValueError):
    """A campaign that cannot run: raised before any table is scanned."""


@dataclass(frozen=True)
class Check:
    """One format rule on one field."""

    field: str
    check_id: str
    kind: str
    regex: str
    where: tuple[tuple[str, str], ...] = ()
    mandatory: bool | None = None


@dataclass(frozen=True)
class Campaign:
    """A validated campaign: the audited location and its checks in document order."""

    path: str
    location_type: str
    table: str
    checks: tuple[Check, ...]

    @property
    def fields(self) -> list[str]:
        """Every field the checks read: checked fields and ``where`` fields, in first use order."""
        seen: dict[str, None] = {}
        for c in self.checks:
            seen.setdefault(c.field, None)
            for f, _ in c.where:
                seen.setdefault(f, None)
        return list(seen)

    @property
    def checked_fields(self) -> list[str]:
        return list(dict.fromkeys(c.field for c in self.checks))

    @staticmethod
    def from_dict(doc: dict, path: str = "<dict>") -> "Campaign":
        """Build and validate a campaign from a Python dict (same keys as the JSON form)."""
        doc = _unwrap_dict(doc)
        problems = _dict_problems(doc)
        if problems:
            raise CampaignError(f"campaign {path}: " + "; ".join(problems))
        checks = []
        for fc in doc["fieldsChecks"]:
            for c in fc.get("checkes", fc.get("checks")) or []:
                checks.append(
                    Check(
                        field=fc["fieldName"],
                        check_id=str(c["id"]),
                        kind=c["type"],
                        regex=c["regex"],
                        where=tuple((w["field"], w["value"]) for w in c.get("where") or []),
                        mandatory=fc.get("mandatory"),
                    )
                )
        loc = doc["location"]
        return Campaign(path, loc["type"], loc.get("table") or loc["path"], tuple(checks))


def _unwrap_dict(doc: dict) -> dict:
    if len(doc) == 1 and "location" not in doc:
        (inner,) = doc.values()
        if isinstance(inner, dict) and "location" in inner:
            return inner
    return doc


def _dict_problems(doc: dict) -> list[str]:
    out = []
    loc = doc.get("location")
    if not isinstance(loc, dict) or not loc.get("type") or not (loc.get("table") or loc.get("path")):
        out.append("location")
    n = 0
    for fc in doc.get("fieldsChecks") or []:
        if not fc.get("fieldName"):
            out.append("missing fieldName")
        for c in fc.get("checkes", fc.get("checks")) or []:
            n += 1
            if c.get("type") not in CHECK_TYPES:
                out.append(f"type of check {c.get('id')}")
            if c.get("id") is None or c.get("regex") is None:
                out.append(f"missing id or regex in check {c.get('id')}")
            if c.get("type") == "regexWhere" and c.get("where") is None:
                out.append(f"missing where in check {c.get('id')}")
    if n == 0:
        out.append("empty")
    return out


def campaign_files(docs: DataFrame) -> DataFrame:
    """Classify every document: ``selected`` when its file name starts with ``edq``.

    Any extension (or none) is fine; a file in a subfolder belongs to its own folder only.
    Returns ``path, dir_path, selected, reason`` (reason ``name`` when not selected).
    """
    selected = F.col("file_name").startswith(CAMPAIGN_PREFIX)
    return docs.select(
        "path",
        "dir_path",
        selected.alias("selected"),
        F.when(selected, F.lit(None).cast("string")).otherwise(F.lit("name")).alias("reason"),
    )


def _unwrapped_body(body: Column) -> Column:
    """The campaign object: the body itself, or the value of its single named root."""
    top = F.from_json(body, "map<string,string>")
    inner = F.element_at(F.map_values(top), 1)
    inner_keys = F.from_json(inner, "map<string,string>")
    wrapped = (
        (F.size(top) == 1)
        & ~F.map_contains_key(top, "location")
        & F.coalesce(F.map_contains_key(inner_keys, "location"), F.lit(False))
    )
    return F.when(wrapped, inner).otherwise(body)


def is_one_json_object(body: Column) -> Column:
    """Whether the text is one JSON object and nothing else, by the strict grammar.

    Spark's other JSON functions also take single quotes and ignore what follows the first value.
    """
    alone = F.concat(F.lit("["), body, F.lit("]"))
    one = F.try_parse_json(alone).isNotNull() & (F.json_array_length(alone) == 1)
    return F.coalesce(one & body.rlike(r"\A\s*\{"), F.lit(False))


def parsed_campaigns(docs: DataFrame) -> DataFrame:
    """One row per campaign file: ``campaign, dir_path, is_json, doc`` (doc parsed, unwrapped)."""
    body = F.col("body")
    return docs.where(F.col("file_name").startswith(CAMPAIGN_PREFIX)).select(
        F.col("path").alias("campaign"),
        "dir_path",
        is_one_json_object(body).alias("is_json"),
        F.from_json(_unwrapped_body(body), CAMPAIGN_JSON_SCHEMA).alias("doc"),
    )


def _field_checks(fc: Column) -> Column:
    return F.coalesce(fc["checkes"], fc["checks"])


def campaign_rules(docs: DataFrame) -> DataFrame:
    """Flatten campaign files into one rule row per check, in document order.

    Columns: ``campaign, table_name, location_type, field, mandatory, check_id, check_type,
    regex, where_pairs, field_pos, check_pos``. Bodies that are not JSON give no rows; nothing
    is dropped or deduplicated.
    """
    parsed = parsed_campaigns(docs).where("is_json")
    fields = parsed.select(
        "campaign",
        F.col("doc.location.table").alias("table_name"),
        F.col("doc.location.type").alias("location_type"),
        F.posexplode(F.col("doc.fieldsChecks")).alias("field_pos", "fc"),
    )
    checks = fields.select(
        "campaign",
        "table_name",
        "location_type",
        "field_pos",
        F.col("fc.fieldName").alias("field"),
        F.col("fc.mandatory").try_cast("boolean").alias("mandatory"),
        F.posexplode(_field_checks(F.col("fc"))).alias("check_pos", "c"),
    )
    return checks.select(
        "campaign",
        "table_name",
        "location_type",
        "field",
        "mandatory",
        F.col("c.id").alias("check_id"),
        F.col("c.type").alias("check_type"),
        F.col("c.regex").alias("regex"),
        F.col("c.where").alias("where_pairs"),
        "field_pos",
        "check_pos",
    )


def campaign_problems(docs: DataFrame) -> DataFrame:
    """Every problem of every campaign file, one row each: ``campaign, problem, check_id``.

    ``json`` body is not JSON (and nothing else is checked); ``location`` location missing, not
    of type HBase or without a table; ``type`` a check type other than regex or regexWhere;
    ``missing`` a check without id or regex, a field without fieldName or a regexWhere without
    where; ``pattern`` a regex that is not a valid Java pattern; ``empty`` no checks at all.
    Sound campaigns give no row. All problems come from one projection over one scan.
    """
    null_id = F.lit(None).cast("string")

    def problem(name: str, check_id: Column | None = None) -> Column:
        return F.struct(F.lit(name).alias("problem"), (null_id if check_id is None else check_id).alias("check_id"))

    doc = F.col("doc")
    loc = doc["location"]
    fields = F.coalesce(doc["fieldsChecks"], F.array().cast(f"array<{_FIELD}>"))

    def checks_of(fc: Column) -> Column:
        return F.coalesce(_field_checks(fc), F.array().cast(f"array<{_CHECK}>"))

    def check_problems(c: Column) -> Column:
        return F.array(
            F.when(~F.coalesce(c["type"].isin(*CHECK_TYPES), F.lit(False)), problem("type", c["id"])),
            F.when(c["id"].isNull() | c["regex"].isNull(), problem("missing", c["id"])),
            F.when((c["type"] == "regexWhere") & c["where"].isNull(), problem("missing", c["id"])),
            F.when(c["regex"].isNotNull() & ~compiles(c["regex"]), problem("pattern", c["id"])),
        )

    per_field = F.flatten(
        F.transform(
            fields,
            lambda fc: F.concat(
                F.array(F.when(fc["fieldName"].isNull(), problem("missing"))),
                F.flatten(F.transform(checks_of(fc), check_problems)),
            ),
        )
    )
    n_checks = F.aggregate(fields, F.lit(0), lambda acc, fc: acc + F.size(checks_of(fc)))
    bad_location = loc.isNull() | F.coalesce(loc["type"] != LOCATION_TYPE, F.lit(True)) | loc["table"].isNull()
    found = F.when(~F.col("is_json"), F.array(problem("json"))).otherwise(
        F.concat(
            F.array(F.when(bad_location, problem("location"))),
            F.array(F.when(n_checks <= 0, problem("empty"))),
            per_field,
        )
    )
    return (
        parsed_campaigns(docs)
        .select("campaign", F.explode(F.array_compact(found)).alias("p"))
        .select("campaign", "p.problem", "p.check_id")
    )


def valid_campaign_paths(docs: DataFrame) -> DataFrame:
    """Paths of campaign files with no problem at all: ``campaign, dir_path``."""
    problems = campaign_problems(docs).select("campaign").distinct()
    return parsed_campaigns(docs).select("campaign", "dir_path").join(problems, "campaign", "left_anti")


def _campaigns_from_rules(rows: list) -> list[Campaign]:
    by_path: dict[str, list] = {}
    for r in rows:
        by_path.setdefault(r["campaign"], []).append(r)
    out = []
    for path, rs in sorted(by_path.items()):
        rs.sort(key=lambda r: (r["field_pos"], r["check_pos"]))
        checks = tuple(
            Check(
                field=r["field"],
                check_id=r["check_id"],
                kind=r["check_type"],
                regex=r["regex"],
                where=tuple((w["field"], w["value"]) for w in (r["where_pairs"] or [])),
                mandatory=r["mandatory"],
            )
            for r in rs
        )
        out.append(Campaign(path, rs[0]["location_type"], rs[0]["table_name"], checks))
    return out


def load_campaign(docs: DataFrame, path: str) -> Campaign:
    """Validate and load one campaign file; raise :class:`CampaignError` before any scan.

    One small job brings this campaign's problems and rule rows (its declared checks) to the
    driver, where they become literal Columns.
    """
    one = docs.where(F.col("path") == path)
    problems = campaign_problems(one).select(
        F.lit("problem").alias("kind"), "problem", F.col("check_id").alias("problem_check")
    )
    rules = campaign_rules(one).withColumn("kind", F.lit("rule"))
    rows = problems.unionByName(rules, allowMissingColumns=True).collect()
    bad = [r for r in rows if r["kind"] == "problem"]
    if bad:
        listed = ", ".join(
            r["problem"] + (f" (check {r['problem_check']})" if r["problem_check"] is not None else "") for r in bad
        )
        raise CampaignError(f"campaign {path} rejected: {listed}")
    if not rows:
        raise CampaignError(f"no campaign file {path!r}")
    (campaign,) = _campaigns_from_rules([r.asDict() for r in rows])
    return campaign


def load_campaigns(docs: DataFrame) -> tuple[list[Campaign], DataFrame]:
    """All sound campaigns of a documents table, and the rejected ones with their problems.

    Returns ``(campaigns, rejected)`` where ``rejected`` is a DataFrame ``campaign, problem,
    check_id``. A rejected campaign never stops the others.
    """
    rejected = campaign_problems(docs)
    valid = valid_campaign_paths(docs).select("campaign")
    rules = campaign_rules(docs).join(valid, "campaign", "left_semi").collect()
    return _campaigns_from_rules([r.asDict() for r in rules]), rejected
