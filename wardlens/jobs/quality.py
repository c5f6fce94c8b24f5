"""Data-quality jobs over the delivery and the discharge star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.jobs.cleaning import FACT_COLUMNS, FACT_CONTENT
from wardlens.jobs.common import delivery, table, tables
from wardlens.jobs.sqltext import DISTINCT_LINES, FIELDS, missing, money, trim, trunc_int
from wardlens.operators import quality
from wardlens.operators.cleaning import MEDIAN_FIELDS, parse_ints, parse_money
from wardlens.sources.delivery import distinct_lines
from wardlens.sources.tables import DIMENSION_TABLES


def null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per delivered field: NULLs, blanks and 'nan' tokens."""
    return quality.missing_value_counts(delivery(spark, data_dir), FIELDS)


NULL_CHECK_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL)::BIGINT AS null_count,
  count(*) FILTER (WHERE {f} IS NOT NULL AND {trim(f)} = '')::BIGINT AS blank_count,
  count(*) FILTER (WHERE lower({trim(f)}) = 'nan')::BIGINT AS nan_count,
  count(*) FILTER (WHERE {missing(f)})::BIGINT AS missing,
  count(*) FILTER (WHERE {missing(f)}) / count(*) AS missing_rate FROM discharge_delivery"""
    for f in FIELDS
)


def quality_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs per column of the discharge fact table."""
    return quality.null_report(table(spark, data_dir, "discharge_fact"), FACT_COLUMNS)


QUALITY_NULLS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) / nullif(count(*), 0) AS null_rate FROM discharge_fact"
    for c in FACT_COLUMNS
)

# Allowed values of the delivered domain fields: rule -> (field, allowed values).
DELIVERY_DOMAINS = {
    "gender": ("Gender", ["M", "F"]),
    "age_group": ("Age_Group", ["0-17", "18-29", "30-49", "50-69", "70 or Older"]),
    "ed_flag": ("Emergency_Department_Indicator", ["Y", "N"]),
    "severity": ("APR_Severity_of_Illness_Description", ["Minor", "Moderate", "Major", "Extreme"]),
}


def quality_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered values outside the allowed lists of gender, age group, emergency flag and severity."""
    lines = distinct_lines(delivery(spark, data_dir), [field for field, _ in DELIVERY_DOMAINS.values()])
    return quality.rule_report(lines, quality.domain_rules(DELIVERY_DOMAINS))


QUALITY_DOMAINS_SQL = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, count(*) FILTER (WHERE {f} IS NULL OR {trim(f)} NOT IN ({", ".join(f"'{v}'" for v in vals)}))::BIGINT AS violations,
  count(*) FILTER (WHERE {f} IS NULL OR {trim(f)} NOT IN ({", ".join(f"'{v}'" for v in vals)})) = 0 AS passed
  FROM {DISTINCT_LINES}"""
    for rule, (f, vals) in DELIVERY_DOMAINS.items()
)


def range_rules():
    los, ch, co, bw = (F.col(c) for c in ["length_of_stay", "total_charges", "total_costs", "birth_weight"])
    return {
        "los_negative": los < 0,
        "los_over_365": los > 365,
        "charges_negative": ch < 0,
        "costs_negative": co < 0,
        "charges_over_10m": ch > 10000000,
        "birth_weight_range": (bw < 0) | (bw > 20000),
    }


_RANGE_SQL = {
    "los_negative": "length_of_stay < 0",
    "los_over_365": "length_of_stay > 365",
    "charges_negative": "total_charges < 0",
    "costs_negative": "total_costs < 0",
    "charges_over_10m": "total_charges > 10000000",
    "birth_weight_range": "(birth_weight < 0 OR birth_weight > 20000)",
}


def quality_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discharge records whose numbers fall outside plausible ranges, per rule."""
    return quality.rule_report(table(spark, data_dir, "discharge_fact"), range_rules())


QUALITY_RANGES_SQL = " UNION ALL ".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE {c})::BIGINT AS violations, "
    f"count(*) FILTER (WHERE {c}) = 0 AS passed FROM discharge_fact"
    for r, c in _RANGE_SQL.items()
)



def quality_delivery_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines whose numbers fall outside plausible ranges, per rule, before anything is loaded."""
    lines = distinct_lines(delivery(spark, data_dir), MEDIAN_FIELDS)
    parsed = parse_money(parse_ints(lines, ["Length_of_Stay", "Birth_Weight"]), ["Total_Charges", "Total_Costs"], strip="$,¥")
    return quality.rule_report(parsed, range_rules())


QUALITY_DELIVERY_RANGES_SQL = f"""
WITH l AS (SELECT {trunc_int('Length_of_Stay')} AS length_of_stay, {trunc_int('Birth_Weight')} AS birth_weight,
                  {money('Total_Charges', '$,¥')} AS total_charges, {money('Total_Costs', '$,¥')} AS total_costs FROM {DISTINCT_LINES})
""" + " UNION ALL ".join(
    f"SELECT '{r}' AS rule, count(*) FILTER (WHERE {c})::BIGINT AS violations, count(*) FILTER (WHERE {c}) = 0 AS passed FROM l"
    for r, c in _RANGE_SQL.items()
)

# Business key of a delivered line.
DELIVERY_BUSINESS_KEY = ["Permanent_Facility_Id", "Age_Group", "Gender", "Race", "Ethnicity", "Zip_Code_3digits",
                         "CCSR_Diagnosis_Code", "APR_DRG_Code", "Length_of_Stay", "Total_Charges", "Total_Costs"]


def quality_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of delivered lines repeating the eleven-field business key."""
    return quality.duplicate_groups(distinct_lines(delivery(spark, data_dir), DELIVERY_BUSINESS_KEY), DELIVERY_BUSINESS_KEY)


QUALITY_DUPLICATE_GROUPS_SQL = f"""
WITH g AS (SELECT count(*) AS c FROM {DISTINCT_LINES} GROUP BY {", ".join(DELIVERY_BUSINESS_KEY)} HAVING count(*) > 1)
SELECT count(*)::BIGINT AS groups, coalesce(sum(c - 1), 0)::BIGINT AS surplus FROM g
"""

REQUIRED_FIELDS = ["Permanent_Facility_Id", "CCSR_Diagnosis_Code", "APR_DRG_Code", "Payment_Typology_1"]


def quality_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered lines missing each required key field."""
    return quality.required_report(distinct_lines(delivery(spark, data_dir), REQUIRED_FIELDS), REQUIRED_FIELDS)


QUALITY_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{f}' AS field, count(*) FILTER (WHERE {missing(f)})::BIGINT AS missing FROM {DISTINCT_LINES}"
    for f in REQUIRED_FIELDS
)


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count and rate, distinct values and five samples of every delivered field."""
    return quality.field_profile(delivery(spark, data_dir), FIELDS, 5)


FIELD_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{f}' AS field, count(*) FILTER (WHERE {f} IS NULL OR {trim(f)} = '')::BIGINT AS missing,
  count(*) FILTER (WHERE {f} IS NULL OR {trim(f)} = '') / count(*) AS missing_rate,
  count(DISTINCT CASE WHEN {trim(f)} <> '' THEN {trim(f)} END)::BIGINT AS distinct_values,
  (SELECT coalesce(list(v ORDER BY v), []) FROM (SELECT DISTINCT {trim(f)} COLLATE "binary" AS v FROM discharge_delivery
     WHERE {trim(f)} <> '' ORDER BY v LIMIT 5)) AS samples
  FROM discharge_delivery"""
    for f in FIELDS
)


def quality_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referential integrity of every fact key against its dimension."""
    t = tables(spark, data_dir)
    dims = {key: (t[name], key) for name, key in DIMENSION_TABLES.items()}
    return quality.foreign_key_report(t["discharge_fact"], dims)


QUALITY_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{key}' AS key_column, count(*) FILTER (WHERE f.{key} IS NULL)::BIGINT AS nulls,
  count(*) FILTER (WHERE f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM {name} WHERE {key} IS NOT NULL))::BIGINT AS orphans,
  count(DISTINCT CASE WHEN f.{key} IS NOT NULL AND f.{key} NOT IN (SELECT {key} FROM {name} WHERE {key} IS NOT NULL) THEN f.{key} END)::BIGINT AS orphan_keys
  FROM discharge_fact f"""
    for name, key in DIMENSION_TABLES.items()
)

# Allowed values of the warehouse domain attributes: rule -> (column, allowed values).
STAR_DOMAINS = {
    "gender_domain": ("gender", ["M", "F"]),
    "age_group_domain": ("age_group", ["0-17", "18-29", "30-49", "50-69", "70 or Older"]),
    "ed_flag_domain": ("emergency_department_indicator", ["Y", "N"]),
    "severity_domain": ("apr_severity_description", ["Minor", "Moderate", "Major", "Extreme"]),
}
STAR_REQUIRED = ["permanent_facility_id", "ccsr_diagnosis_code", "apr_drg_code", "payment_typology_1"]
STAR_DUPLICATE_KEY = ["hospital_id", "patient_demo_id", "diagnosis_id", "drg_id", "length_of_stay", "total_charges",
                      "total_costs"]


def health_check_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed data-health rules over the star: failing rows per rule and an overall verdict."""
    t = tables(spark, data_dir)
    fact = t["discharge_fact"]
    attrs = {
        "dim_patient": ["gender", "age_group"],
        "dim_drg": ["apr_severity_description", "apr_drg_code"],
        "dim_hospital": ["permanent_facility_id"],
        "dim_diagnosis": ["ccsr_diagnosis_code"],
        "dim_payment": ["payment_typology_1"],
    }
    rows = fact
    for name, cols in attrs.items():
        key = DIMENSION_TABLES[name]
        rows = rows.join(t[name].select(key, *cols), key, "left")
    rules = quality.domain_rules(STAR_DOMAINS, trim=False)
    rules.update(range_rules())
    rules["required_null"] = F.lit(False)
    for c in STAR_REQUIRED:
        rules["required_null"] = rules["required_null"] | F.col(c).isNull()
    per_rule = quality.rule_report(rows, rules, "failing")
    dups = quality.duplicate_groups(fact, STAR_DUPLICATE_KEY).select(
        F.lit("duplicate_groups").alias("rule"), F.col("groups").alias("failing"), (F.col("groups") == 0).alias("passed")
    )
    return quality.scorecard(per_rule.unionByName(dups), "failing")


def _health_sql() -> str:
    conds = {r: f"{c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)})" for r, (c, vals) in STAR_DOMAINS.items()}
    conds.update(_RANGE_SQL)
    conds["required_null"] = " OR ".join(f"{c} IS NULL" for c in STAR_REQUIRED)
    j = """SELECT f.*, p.gender, p.age_group, d.apr_severity_description, d.apr_drg_code, h.permanent_facility_id,
             g.ccsr_diagnosis_code, y.payment_typology_1
           FROM discharge_fact f LEFT JOIN dim_patient p USING (patient_demo_id) LEFT JOIN dim_drg d USING (drg_id)
           LEFT JOIN dim_hospital h USING (hospital_id) LEFT JOIN dim_diagnosis g USING (diagnosis_id)
           LEFT JOIN dim_payment y USING (payment_id)"""
    parts = [f"SELECT '{r}' AS rule, (SELECT count(*) FROM j WHERE {c})::BIGINT AS failing" for r, c in conds.items()]
    parts.append(
        f"SELECT 'duplicate_groups', (SELECT count(*) FROM (SELECT 1 FROM discharge_fact GROUP BY "
        f"{', '.join(STAR_DUPLICATE_KEY)} HAVING count(*) > 1))::BIGINT"
    )
    return (f"WITH j AS ({j}), r AS ({' UNION ALL '.join(parts)}) "
            "SELECT rule, failing, failing = 0 AS passed FROM r "
            "UNION ALL SELECT 'all', count(*) FILTER (WHERE failing > 0)::BIGINT, count(*) FILTER (WHERE failing > 0) = 0 FROM r")


HEALTH_CHECK_SCORECARD_SQL = _health_sql()


def acceptance_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-over acceptance checks of the fact table, each with a value and a verdict."""
    t = tables(spark, data_dir)
    fact, hosp = t["discharge_fact"], t["dim_hospital"]
    known = hosp.select("hospital_id").distinct().withColumn("_known", F.lit(True))
    marked = fact.join(known, "hospital_id", "left")
    head = marked.agg(
        F.count(F.lit(1)).alias("non_empty"),
        F.count_if(F.col("_known").isNull()).alias("facility_known"),
        F.count_if(F.col("total_charges").isNull()).alias("charges_present"),
        F.count_distinct("discharge_year").alias("years_present"),
    )
    distinct_rows = fact.select(*FACT_CONTENT).distinct().agg(F.count(F.lit(1)).alias("_distinct"))
    row = head.crossJoin(distinct_rows).withColumn("no_full_duplicates", F.col("non_empty") - F.col("_distinct"))
    checks = [("non_empty", "gt0"), ("no_full_duplicates", "eq0"), ("facility_known", "eq0"),
              ("charges_present", "eq0"), ("years_present", "gt0")]
    structs = [
        F.struct(F.lit(name).alias("check"), F.col(name).cast("long").alias("value"),
                 (F.col(name) > 0 if rule == "gt0" else F.col(name) == 0).alias("passed"))
        for name, rule in checks
    ]
    return row.select(F.explode(F.array(*structs)).alias("c")).select("c.*")


ACCEPTANCE_CHECKS_SQL = f"""
WITH v AS (
  SELECT 'non_empty' AS "check", (SELECT count(*) FROM discharge_fact)::BIGINT AS value
  UNION ALL SELECT 'no_full_duplicates', ((SELECT count(*) FROM discharge_fact)
       - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(FACT_CONTENT)} FROM discharge_fact)))::BIGINT
  UNION ALL SELECT 'facility_known', (SELECT count(*) FROM discharge_fact WHERE hospital_id IS NULL
       OR hospital_id NOT IN (SELECT hospital_id FROM dim_hospital WHERE hospital_id IS NOT NULL))::BIGINT
  UNION ALL SELECT 'charges_present', (SELECT count(*) FROM discharge_fact WHERE total_charges IS NULL)::BIGINT
  UNION ALL SELECT 'years_present', (SELECT count(DISTINCT discharge_year) FROM discharge_fact)::BIGINT
)
SELECT "check", value, CASE WHEN "check" IN ('non_empty', 'years_present') THEN value > 0 ELSE value = 0 END AS passed
FROM v
"""
