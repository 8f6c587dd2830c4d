"""Jobs over the campaign documents: discovery, flattening, validation and rule coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellvet.functions.text import field_name
from cellvet.operators.audit import audit_many, count_where
from cellvet.operators.current import row_values
from cellvet.operators.summary import failure_summary
from cellvet.plans.campaign import (
    Campaign,
    valid_campaign_paths,
    campaign_files,
    campaign_problems,
    campaign_rules,
    load_campaigns,
    parsed_campaigns,
)
from cellvet.plans.checks import check_column, fields_of, pattern_holds, where_any
from cellvet.sources.cells import DEFAULT_TABLES, Catalog, default_catalog


def discover_campaign_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which files of each campaign folder count as campaigns, and why the others do not."""
    return campaign_files(default_catalog(data_dir).docs(spark))


def parse_campaign_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rule row per declared check, for review and for rule-driven audits."""
    rules = campaign_rules(default_catalog(data_dir).docs(spark))
    return rules.select(
        "campaign", "table_name", "field", "mandatory", "check_id", "check_type", "regex", "where_pairs"
    )


def validate_campaign_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of every campaign file (none for sound campaigns)."""
    return campaign_problems(default_catalog(data_dir).docs(spark))


def duplicate_check_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check ids declared more than once within one campaign (their failures merge)."""
    rules = campaign_rules(default_catalog(data_dir).docs(spark)).where(F.col("check_id").isNotNull())
    return (
        rules.groupBy("campaign", "check_id")
        .agg(F.count(F.lit(1)).alias("n_checks"), F.sort_array(F.collect_list("field")).alias("fields"))
        .where(F.col("n_checks") >= 2)
    )


def _table_names(spark: SparkSession, catalog: Catalog) -> DataFrame:
    return spark.createDataFrame(sorted(catalog.tables.items()), "table_name string, export string")


def _table_fields(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """``table_name, field, n_rows`` for every field stored in every catalogued export."""
    parts = []
    for location, export in sorted(catalog.tables.items()):
        cells = catalog.cells(spark, export)
        per_field = (
            cells.select("row_key", field_name().alias("field"))
            .groupBy("field")
            .agg(F.count_distinct("row_key").alias("n_rows"))
        )
        parts.append(per_field.select(F.lit(location).alias("table_name"), "field", "n_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored_fields(spark: SparkSession, catalog: Catalog) -> DataFrame:
    """``table_name, field`` of every field stored in every catalogued export (names only)."""
    parts = []
    for location, export in sorted(catalog.tables.items()):
        cells = catalog.cells(spark, export)
        names = cells.select("family", "qualifier").distinct().select(F.lit(location).alias("table_name"), field_name().alias("field"))
        parts.append(names)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def uncovered_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored fields that no sound campaign checks, with how many rows hold them."""
    cat = default_catalog(data_dir)
    docs = cat.docs(spark)
    campaigns, _ = load_campaigns(docs)
    covered = [(c.table, f) for c in campaigns for f in c.checked_fields]
    covered_df = spark.createDataFrame(sorted(set(covered)), "table_name string, field string")
    return _table_fields(spark, cat).join(covered_df, ["table_name", "field"], "left_anti")


def misspelt_rule_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule fields that never occur in their table, with the closest stored field name.

    The rule side holds declared field names only (campaign metadata), so it is compared with
    each stored field name of the same table through an equi-join on the table.
    """
    cat = default_catalog(data_dir)
    docs = cat.docs(spark)
    parsed = parsed_campaigns(docs).where("is_json").where(F.col("doc.location.table").isin(*sorted(cat.tables)))
    rule_fields = (
        parsed.select(
            "campaign",
            F.col("doc.location.table").alias("table_name"),
            F.explode(F.col("doc.fieldsChecks.fieldName")).alias("field"),
        )
        .where(F.col("field").isNotNull())
        .distinct()
    )
    stored = _stored_fields(spark, cat).select("table_name", F.col("field").alias("stored"))
    missing = rule_fields.join(
        stored.withColumnRenamed("stored", "field"), ["table_name", "field"], "left_anti"
    )
    pairs = missing.join(stored, "table_name", "left")
    best = pairs.groupBy("campaign", "field").agg(
        F.min(
            F.when(
                F.col("stored").isNotNull(),
                F.struct(F.levenshtein("field", "stored").alias("d"), F.col("stored").alias("s")),
            )
        ).alias("b")
    )
    return best.select(
        "campaign",
        "field",
        F.col("b.s").alias("nearest"),
        F.col("b.d").cast("int").alias("distance"),
    )


def field_rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and field, the sound campaigns and checks that read it (checked or where field).

    ``table_name, field, role, campaign, check_ids, n_rows``: role ``checked`` for the field a
    check is on, ``where`` for a field its where condition compares; ``n_rows`` counts the rows
    of the table holding the field (0 when none does, as for a misspelt field).
    """
    cat = default_catalog(data_dir)
    docs = cat.docs(spark)
    valid = valid_campaign_paths(docs).select("campaign")
    rules = campaign_rules(docs).join(valid, "campaign", "left_semi")
    checked = rules.select("table_name", "field", F.lit("checked").alias("role"), "campaign", "check_id")
    where = rules.select(
        "table_name", F.explode("where_pairs.field").alias("field"), F.lit("where").alias("role"), "campaign", "check_id"
    )
    coverage = (
        checked.unionByName(where)
        .groupBy("table_name", "field", "role", "campaign")
        .agg(F.array_sort(F.collect_set("check_id")).alias("check_ids"))
    )
    stored = _table_fields(spark, cat)
    return coverage.join(stored, ["table_name", "field"], "left").withColumn(
        "n_rows", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint")
    )


def campaign_directory_audit(spark: SparkSession, data_dir: str, campaign_tree: str | None = None) -> DataFrame:
    """Every sound campaign of every folder over its table, one failure summary per campaign.

    Campaigns on the same table share one scan and one shuffle. Rejected campaigns are printed with
    their reasons (see also :func:`rejected_campaigns`) and never stop the others.
    """
    cat = default_catalog(data_dir, campaign_tree)
    campaigns, rejected = load_campaigns(cat.docs(spark))
    for row in rejected.collect():  # one row per problem of a campaign file
        print("rejected :", *row)
    by_table: dict[str, list] = {}
    for c in campaigns:
        if cat.knows(c.table):
            by_table.setdefault(c.table, []).append(c)
    parts = [audit_many(cat.cells_for(spark, t), cs) for t, cs in sorted(by_table.items())]
    if not parts:
        return spark.createDataFrame(
            [], "campaign string, table_name string, check_id string, n_failed bigint, failed_keys array<string>"
        )
    fails = parts[0]
    for p in parts[1:]:
        fails = fails.unionByName(p)
    return failure_summary(fails, by=("campaign", "table_name", "check_id"))


def campaign_rejections(docs: DataFrame, tables) -> DataFrame:
    """``campaign, problem, check_id, table_name`` of the files that will not run; scans no table.

    ``table`` is the problem of a location that names none of the known ``tables``.
    """
    parsed = parsed_campaigns(docs).select("campaign", F.col("doc.location.table").alias("table_name"))
    unknown = parsed.where(F.col("table_name").isNotNull() & ~F.col("table_name").isin(*sorted(tables))).select(
        "campaign", F.lit("table").alias("problem"), F.lit(None).cast("string").alias("check_id")
    )
    found = campaign_problems(docs).unionByName(unknown).join(parsed, "campaign", "left")
    return found.select("campaign", "problem", "check_id", "table_name")


def rejected_campaigns(spark: SparkSession, data_dir: str, campaign_tree: str | None = None) -> DataFrame:
    """Campaign files that will not run, with their reasons and the rows they leave unaudited.

    ``campaign, problem, check_id, table_name, n_rows``: ``n_rows`` is the number of rows of the
    campaign's table (null when the location names no known table), the audit gap it leaves.
    """
    cat = default_catalog(data_dir, campaign_tree)
    sizes = None
    for location, export in sorted(cat.tables.items()):
        n = cat.cells(spark, export).select("row_key").distinct().select(F.lit(location).alias("table_name")).groupBy(
            "table_name"
        ).agg(F.count(F.lit(1)).alias("n_rows"))
        sizes = n if sizes is None else sizes.unionByName(n)
    rejected = campaign_rejections(cat.docs(spark), cat.tables).join(sizes, "table_name", "left")
    return rejected.select("campaign", "problem", "check_id", "table_name", "n_rows")


def _by_known_table(catalog: Catalog, docs: DataFrame) -> dict[str, list[Campaign]]:
    """The sound campaigns of ``docs`` on tables of the catalog, by table."""
    by_table: dict[str, list[Campaign]] = {}
    for c in load_campaigns(docs)[0]:
        if catalog.knows(c.table):
            by_table.setdefault(c.table, []).append(c)
    return by_table


def campaign_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every check of every sound campaign, clean ones included: verdicts, failures, pass rate.

    Per table one scan and one aggregation by row key; the counters of all checks are then
    summed in a single global aggregation (partial per task), never one row per verdict.
    Checks that share field and id give one verdict each.
    """
    cat = default_catalog(data_dir)
    empty = "campaign string, field string, check_id string, n_rows bigint, n_failed bigint"
    out = spark.createDataFrame([], empty)
    for table, camps in sorted(_by_known_table(cat, cat.docs(spark)).items()):
        rv = row_values(cat.cells_for(spark, table), fields_of([c for camp in camps for c in camp.checks]))
        verdicts = {
            (camp.path, c.field, c.check_id, i): {"n_rows": F.lit(True), "n_failed": ~check_column(c, rv.value_of)}
            for camp in camps
            for i, c in enumerate(camp.checks)
        }
        counts = count_where(rv.df, ("campaign", "field", "check_id", "position"), verdicts)
        out = out.unionByName(counts.drop("position"))
    totals = out.groupBy("campaign", "field", "check_id").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_failed").alias("n_failed")
    )
    return totals.withColumn("pass_rate", F.lit(1.0) - F.try_divide("n_failed", "n_rows"))


def rule_change_impact(spark: SparkSession, data_dir: str, release: str = "campaign_release") -> DataFrame:
    """What the next version of the campaigns changes: rows that would newly fail or stop failing.

    ``campaign, field, check_id, n_before, n_after, n_new, n_fixed`` for every check of either
    version, matched by file path. ``release`` names the export of the next campaign tree. Both
    versions are judged on the same rows, from one scan per table.
    """
    cat = default_catalog(data_dir)
    now = _by_known_table(cat, cat.docs(spark))
    then = _by_known_table(cat, cat.docs(spark, release))
    empty = "campaign string, field string, check_id string, n_before bigint, n_after bigint, n_new bigint, n_fixed bigint"
    out = spark.createDataFrame([], empty)
    for table in sorted(now.keys() | then.keys()):
        versions = (now.get(table, []), then.get(table, []))
        checks = [c for camps in versions for camp in camps for c in camp.checks]
        rv = row_values(cat.cells_for(spark, table), fields_of(checks))
        fails: dict[tuple, list[Column]] = {}
        for version, camps in enumerate(versions):
            for camp in camps:
                for c in camp.checks:
                    either = fails.setdefault((camp.path, c.field, c.check_id), [F.lit(False), F.lit(False)])
                    either[version] = either[version] | ~check_column(c, rv.value_of)
        changes = {
            key: {"n_before": old, "n_after": new, "n_new": new & ~old, "n_fixed": old & ~new}
            for key, (old, new) in fails.items()
        }
        out = out.unionByName(count_where(rv.df, ("campaign", "field", "check_id"), changes))
    counts = ("n_before", "n_after", "n_new", "n_fixed")
    return out.groupBy("campaign", "field", "check_id").agg(*[F.sum(n).alias(n) for n in counts])


def where_scope_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each cross-field check: rows inside and outside its where, and failures in each."""
    cat = default_catalog(data_dir)
    campaigns, _ = load_campaigns(cat.docs(spark))
    by_table: dict[str, list] = {}
    for camp in campaigns:
        ws = [c for c in camp.checks if c.kind == "regexWhere"]
        if ws and cat.knows(camp.table):
            by_table.setdefault(camp.table, []).extend((camp.path, c) for c in ws)

    parts = []
    for table, items in sorted(by_table.items()):
        rv = row_values(cat.cells_for(spark, table), fields_of([c for _, c in items]))
        keys = sorted({(p, c.check_id) for p, c in items})
        aggs = [F.count(F.lit(1)).alias("n_all")]
        for i, k in enumerate(keys):
            cs = [c for p, c in items if (p, c.check_id) == k]
            ins = sum((F.when(where_any(c, rv.value_of), 1).otherwise(0) for c in cs), F.lit(0))
            fin = sum(
                (F.when(where_any(c, rv.value_of) & ~pattern_holds(c, rv.value_of), 1).otherwise(0) for c in cs),
                F.lit(0),
            )
            aggs += [F.sum(ins).alias(f"i{i}"), F.sum(fin).alias(f"fi{i}"), F.lit(len(cs)).alias(f"m{i}")]
        totals = rv.df.agg(*aggs)
        stacked = F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(k[0]).alias("campaign"),
                        F.lit(k[1]).alias("check_id"),
                        F.col(f"i{i}").cast("bigint").alias("n_in_scope"),
                        (F.col("n_all") * F.col(f"m{i}") - F.col(f"i{i}")).cast("bigint").alias("n_out_scope"),
                        F.col(f"fi{i}").cast("bigint").alias("n_fail_in_scope"),
                    )
                    for i, k in enumerate(keys)
                ]
            )
        )
        parts.append(totals.select(stacked))
    if not parts:
        return spark.createDataFrame(
            [],
            "campaign string, check_id string, n_in_scope bigint, n_out_scope bigint, "
            "n_fail_in_scope bigint, n_fail_out_scope bigint",
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("n_fail_out_scope", F.col("n_out_scope"))


__all__ = [
    "DEFAULT_TABLES",
    "campaign_directory_audit",
    "campaign_scorecards",
    "discover_campaign_files",
    "duplicate_check_ids",
    "misspelt_rule_fields",
    "parse_campaign_docs",
    "rejected_campaigns",
    "rule_change_impact",
    "uncovered_fields",
    "validate_campaign_docs",
    "where_scope_counts",
]


# Expected-result SQL (DuckDB): campaign files are those whose name starts with edq.
DISCOVER_CAMPAIGN_FILES_SQL = r"""
SELECT path, dir_path, starts_with(file_name, 'edq') AS selected,
       CASE WHEN starts_with(file_name, 'edq') THEN NULL ELSE 'name' END AS reason
FROM campaign_docs
"""


# Expected-result SQL (DuckDB) for the scope counts of the three cross-field checks of the sound
# campaigns (site activity check 2 on the deleted flag, contact check 7 on civility, user check
# 2 on the precomposed management code).
WHERE_SCOPE_COUNTS_SQL = r"""
WITH sc AS (
  SELECT row_key, family || ':' || qualifier AS field, try(decode(value)) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM site_cells) WHERE rn = 1),
st AS (
  SELECT k.row_key,
         max(CASE WHEN field = 'l:Act_' THEN v END) AS act,
         max(CASE WHEN field = 'd:tSupprime' THEN v END) AS supprime
  FROM (SELECT DISTINCT row_key FROM site_cells) k LEFT JOIN sc USING (row_key) GROUP BY k.row_key),
cc AS (
  SELECT row_key, family || ':' || qualifier AS field, try(decode(value)) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM contact_cells) WHERE rn = 1),
c AS (
  SELECT k.row_key,
         max(CASE WHEN field = 'd:Telephone' THEN v END) AS phone,
         max(CASE WHEN field = 'd:Civilite' THEN v END) AS civ
  FROM (SELECT DISTINCT row_key FROM contact_cells) k LEFT JOIN cc USING (row_key) GROUP BY k.row_key),
uc AS (
  SELECT row_key, family || ':' || qualifier AS field, decode(value) AS v FROM (
    SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, value DESC) AS rn
    FROM user_cells) WHERE rn = 1),
u AS (
  SELECT k.row_key,
         max(CASE WHEN field = 'd:PhoneNumeber' THEN v END) AS phone,
         max(CASE WHEN field = 'd:tGerance' THEN v END) AS gerance
  FROM (SELECT DISTINCT row_key FROM user_cells) k LEFT JOIN uc USING (row_key) GROUP BY k.row_key),
s AS (
  SELECT '/campaigns/site/edq_site_activity' AS campaign, '2' AS check_id,
         coalesce(supprime = 'false', false) AS in_scope,
         coalesce(regexp_full_match(act, 'true'), false) AS holds FROM st
  UNION ALL
  SELECT '/campaigns/contact/edq_contact_names.json', '7',
         coalesce(civ IN ('M', 'MME'), false) AS in_scope,
         coalesce(regexp_full_match(phone, '0[1-9][0-9]{8}'), false) AS holds FROM c
  UNION ALL
  SELECT '/campaigns/user/edq_user_phone.json', '2', coalesce(gerance = 'Lyr' || chr(225), false),
         coalesce(regexp_full_match(phone, '0[67][0-9]{8}'), false) FROM u)
SELECT campaign, check_id,
       count(*) FILTER (WHERE in_scope) AS n_in_scope, count(*) FILTER (WHERE NOT in_scope) AS n_out_scope,
       count(*) FILTER (WHERE in_scope AND NOT holds) AS n_fail_in_scope,
       count(*) FILTER (WHERE NOT in_scope) AS n_fail_out_scope
FROM s GROUP BY campaign, check_id
"""
