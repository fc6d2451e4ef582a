"""Named measures over the reporting star schema, and the report datasets built from them.

A measure is an aggregate Column bound to one fact table. ``evaluate_measures`` evaluates
any set of measures at any grain: filters on a dimension are carried to each fact table by
semi-joins along the schema's relationships, grouping columns of related tables are brought
in by key lookups, each fact table is aggregated on its own (so facts never multiply one
another) and the per-fact results are joined on the group keys.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.functions.exprs import count_if, money_avg, money_sum, safe_div
from carelake.functions.ranking import top_ranks


@dataclass(frozen=True)
class Relationship:
    """``many.many_key`` refers to ``one.one_key``; one-to-one links filter both ways."""
    many: str
    many_key: str
    one: str
    one_key: str
    one_to_one: bool = False


@dataclass(frozen=True)
class Measure:
    name: str
    table: str
    build: Callable[[], Column]
    description: str = ""


@dataclass
class StarSchema:
    tables: dict[str, DataFrame]
    relationships: list[Relationship]
    measures: dict[str, Measure] = field(default_factory=dict)

    def _edges(self, src: str) -> list[tuple[str, str, str]]:
        """Hops a filter can travel *from* ``src``'s perspective: (next table, src key, next key)."""
        out = []
        for r in self.relationships:
            if r.many == src:
                out.append((r.one, r.many_key, r.one_key))
            if r.one_to_one and r.one == src:
                out.append((r.many, r.one_key, r.many_key))
        return out

    def path(self, fact: str, target: str) -> list[tuple[str, str, str, str]]:
        """Shortest chain of lookups from ``fact`` to ``target``: (from, key, to, key) hops.

        Raises when ``target`` cannot be reached, or is reached by two different shortest
        paths (an ambiguous filter).
        """
        if fact == target:
            return []
        prev: dict[str, tuple[str, str, str]] = {fact: ("", "", "")}
        count: dict[str, int] = {fact: 1}
        depth = {fact: 0}
        queue = deque([fact])
        while queue:
            node = queue.popleft()
            for nxt, k_from, k_to in self._edges(node):
                if nxt not in depth:
                    depth[nxt] = depth[node] + 1
                    prev[nxt] = (node, k_from, k_to)
                    count[nxt] = count[node]
                    queue.append(nxt)
                elif depth[nxt] == depth[node] + 1:
                    count[nxt] += count[node]
        if target not in depth:
            raise ValueError(f"no relationship path from {fact} to {target}")
        if count[target] > 1:
            raise ValueError(f"ambiguous relationship path from {fact} to {target}")
        hops = []
        node = target
        while node != fact:
            p, k_from, k_to = prev[node]
            hops.append((p, k_from, node, k_to))
            node = p
        return list(reversed(hops))

    def filtered(self, fact: str, filters: Sequence[tuple[str, Column]]) -> DataFrame:
        """The fact table restricted by every filter, each carried along its path."""
        df = self.tables[fact]
        for table, predicate in filters:
            if table == fact:
                df = df.where(predicate)
                continue
            hops = self.path(fact, table)
            keys = self.tables[table].where(predicate)
            for src, k_from, dst, k_to in reversed(hops):
                allowed = keys.select(F.col(k_to).alias("_k")).where(F.col("_k").isNotNull())
                base = df if src == fact else self.tables[src]
                keys = base.join(allowed, base[k_from] == allowed["_k"], "left_semi")
            df = keys
        return df

    def with_columns(self, fact: str, df: DataFrame, by: Sequence[tuple[str, str]]) -> DataFrame:
        """Bring grouping columns of related tables to the fact rows by key lookups."""
        for table, column in by:
            if table == fact:
                continue
            hops = self.path(fact, table)
            key_col = None
            for i, (src, k_from, dst, k_to) in enumerate(hops):
                last = i == len(hops) - 1
                right = self.tables[dst]
                carry = [column] if last else [hops[i + 1][1]]
                look = right.select(F.col(k_to).alias(f"_lk{i}"), *[F.col(c).alias(f"_lv{i}_{c}") for c in carry])
                look = look.dropDuplicates([f"_lk{i}"])
                left_key = F.col(k_from) if key_col is None else F.col(key_col)
                df = df.join(look, left_key == F.col(f"_lk{i}"), "left").drop(f"_lk{i}")
                key_col = f"_lv{i}_{carry[0]}"
            df = df.withColumnRenamed(key_col, f"{table}.{column}")
        return df


def _group_name(fact: str, table: str, column: str) -> str:
    return column if table == fact else f"{table}.{column}"


def evaluate_measures(model: StarSchema, measures: Sequence[str], by: Sequence[tuple[str, str]] = (),
                      filters: Sequence[tuple[str, Column]] = ()) -> DataFrame:
    """Evaluate named measures grouped by ``(table, column)`` pairs under dimension filters.

    Output columns are the grouping column names followed by the measures. Group keys are
    matched null-safely across facts, so NULL members form one group.
    """
    per_fact: dict[str, list[Measure]] = {}
    for name in measures:
        m = model.measures[name]
        per_fact.setdefault(m.table, []).append(m)
    out_keys = [c for _, c in by]
    result = None
    for fact, ms in per_fact.items():
        df = model.filtered(fact, filters)
        df = model.with_columns(fact, df, by)
        group = [F.col(f"`{_group_name(fact, t, c)}`").alias(c) for t, c in by]
        aggs = [m.build().alias(m.name) for m in ms]
        agg = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
        if result is None:
            result = agg
        elif out_keys:
            cond = [result[k].eqNullSafe(agg[k]) for k in out_keys]
            joined = result.join(agg, cond, "full")
            result = joined.select(*[F.coalesce(result[k], agg[k]).alias(k) for k in out_keys],
                                   *[result[c] for c in result.columns if c not in out_keys],
                                   *[agg[c] for c in agg.columns if c not in out_keys])
        else:
            # Both are one-row results: attach the new measures as scalar subqueries.
            result = result.select("*", *[agg.select(c).scalar().alias(c) for c in agg.columns])
    return result.select(*out_keys, *measures)


# Headline measures: name -> (fact table, builder). Rates are fractions.
def _t(c: str) -> Column:
    return F.col(c)


def headline_measures() -> dict[str, Measure]:
    E, R, F_, P, U = "gold_encounter_summary", "gold_readmissions", "gold_financial", "gold_population_health", "gold_ed_utilization"
    inpatient_los = F.when((_t("encounter_type") == "Inpatient") & (_t("length_of_stay_days") > 0), _t("length_of_stay_days"))
    denied = _t("claim_status") == "Denied"
    defs = [
        Measure("total_encounters", E, lambda: F.count(F.lit(1)), "Encounters"),
        Measure("total_patients", E, lambda: F.countDistinct("patient_id"), "Distinct patients with an encounter"),
        Measure("ed_visits", E, lambda: count_if(_t("encounter_type") == "ED"), "Emergency visits"),
        Measure("inpatient_admissions", E, lambda: count_if(_t("encounter_type") == "Inpatient"), "Inpatient stays"),
        Measure("avg_length_of_stay", E, lambda: F.avg(inpatient_los), "Mean LOS of inpatient stays of 1+ days"),
        Measure("total_index_admissions", R, lambda: F.count(F.lit(1)), "Index stays"),
        Measure("total_readmissions", R, lambda: count_if(_t("was_readmitted")), "Readmitted index stays"),
        Measure("readmission_rate", R, lambda: F.coalesce(safe_div(count_if(_t("was_readmitted")), F.count(F.lit(1))), F.lit(0.0)), "Readmitted / index stays"),
        Measure("avg_days_to_readmission", R, lambda: F.avg(F.when(_t("was_readmitted"), _t("days_to_readmission"))), "Mean gap of readmissions"),
        Measure("total_revenue", F_, lambda: money_sum("paid_amount"), "Collected"),
        Measure("total_billed", F_, lambda: money_sum("claim_amount"), "Billed"),
        Measure("collection_rate", F_, lambda: F.coalesce(safe_div(money_sum("paid_amount"), money_sum("claim_amount")), F.lit(0.0)), "Collected / billed"),
        Measure("denial_rate", F_, lambda: F.coalesce(safe_div(count_if(denied), F.count(F.lit(1))), F.lit(0.0)), "Denied claims / claims"),
        Measure("revenue_lost_to_denials", F_, lambda: money_sum(F.when(denied, _t("claim_amount"))), "Billed amount of denied claims"),
        Measure("patients_with_multimorbidity", P, lambda: F.countDistinct(F.when(_t("chronic_condition_count") >= 3, _t("patient_id"))), "Patients with 3+ chronic conditions"),
        Measure("diabetes_prevalence", P, lambda: F.coalesce(safe_div(count_if(_t("has_diabetes")), F.count(F.lit(1))), F.lit(0.0)), "Diabetic share of patients"),
        Measure("total_claims", F_, lambda: F.count(F.lit(1)), "Claims"),
        Measure("denied_claims", F_, lambda: count_if(denied), "Denied claims"),
        Measure("avg_charges_per_encounter", E, lambda: money_avg("total_charges"), "Mean charges per encounter"),
        Measure("total_denied_amount", F_, lambda: money_sum("denied_amount"), "Denied amount"),
        Measure("frequent_flyer_patients", U, lambda: F.countDistinct(F.when(_t("is_frequent_flyer"), _t("patient_id"))), "Patients with 4+ ED visits in a year"),
        Measure("facility_count", E, lambda: F.countDistinct("facility_name"), "Facilities"),
    ]
    return {m.name: m for m in defs}


KPI_MEASURES = [
    "total_encounters", "total_patients", "ed_visits", "inpatient_admissions", "avg_length_of_stay",
    "total_index_admissions", "total_readmissions", "readmission_rate", "avg_days_to_readmission",
    "total_revenue", "total_billed", "collection_rate", "denial_rate", "revenue_lost_to_denials",
    "patients_with_multimorbidity", "diabetes_prevalence",
]


def reporting_model(patients: DataFrame, summary: DataFrame, readmits: DataFrame, financial_df: DataFrame,
                    pop_health: DataFrame, ed_util: DataFrame | None = None, chronic: DataFrame | None = None) -> StarSchema:
    """The reporting star schema: facts keyed to patients, claims one-to-one with encounters."""
    tables = {
        "silver_patients": patients,
        "gold_encounter_summary": summary,
        "gold_readmissions": readmits,
        "gold_financial": financial_df,
        "gold_population_health": pop_health,
    }
    rels = [
        Relationship("gold_encounter_summary", "patient_id", "silver_patients", "patient_id"),
        Relationship("gold_readmissions", "patient_id", "silver_patients", "patient_id"),
        Relationship("gold_population_health", "patient_id", "silver_patients", "patient_id", one_to_one=True),
        Relationship("gold_financial", "encounter_id", "gold_encounter_summary", "encounter_id", one_to_one=True),
    ]
    if ed_util is not None:
        tables["gold_ed_utilization"] = ed_util
        rels.append(Relationship("gold_ed_utilization", "patient_id", "silver_patients", "patient_id"))
    if chronic is not None:
        tables["gold_chronic_conditions"] = chronic
        rels.append(Relationship("gold_chronic_conditions", "patient_id", "silver_patients", "patient_id"))
    return StarSchema(tables, rels, headline_measures())


def kpi_measures(model: StarSchema) -> DataFrame:
    return evaluate_measures(model, KPI_MEASURES)


def denial_rate_by_insurance(model: StarSchema) -> DataFrame:
    """Denial rate by the patient's insurance type, through the encounter summary."""
    r = evaluate_measures(model, ["total_claims", "denied_claims", "denial_rate"],
                          by=[("gold_encounter_summary", "insurance_type")])
    return r.select("insurance_type", "total_claims", "denied_claims",
                    safe_div("denied_claims", "total_claims").alias("denial_rate"))


def kpi_status(readmits: DataFrame, encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Traffic-light status of five headline KPIs (values in percent or days)."""
    r = readmits.agg(safe_div(count_if(F.col("was_readmitted")) * 100, F.count(F.lit(1))).alias("v"))
    los = encounters.agg(F.avg(F.when((F.col("encounter_type") == "Inpatient") & (F.col("length_of_stay_days") > 0),
                                      F.col("length_of_stay_days"))).alias("v"))
    c = claims.agg(safe_div(count_if(F.col("claim_status") == "Denied") * 100, F.count(F.lit(1))).alias("denial"),
                   safe_div(money_sum("paid_amount") * 100, money_sum("claim_amount")).alias("collection"))
    monthly = encounters.where(F.col("encounter_date").isNotNull()).groupBy(
        F.trunc("encounter_date", "month").alias("m")).agg(count_if(F.col("encounter_type") == "ED").alias("ed"))
    latest = monthly.agg(F.max("m").alias("m"))
    cur = monthly.join(latest, "m").select(F.col("m"), F.col("ed").alias("cur"))
    prev = monthly.select(F.add_months("m", 1).alias("m"), F.col("ed").alias("prev"))
    growth = latest.join(cur, "m", "left").join(prev, "m", "left").select(
        safe_div((F.col("cur") - F.col("prev")) * 100, F.col("prev")).alias("v"))
    values = (r.select(F.lit("readmission_rate").alias("kpi"), "v")
              .unionByName(los.select(F.lit("avg_length_of_stay").alias("kpi"), "v"))
              .unionByName(c.select(F.lit("denial_rate").alias("kpi"), F.col("denial").alias("v")))
              .unionByName(c.select(F.lit("collection_rate").alias("kpi"), F.col("collection").alias("v")))
              .unionByName(growth.select(F.lit("ed_growth").alias("kpi"), "v")))
    status = None
    for kpi, (lo, hi, good) in codes.KPI_BANDS.items():
        below, above = ("green", "red") if good == "low" else ("red", "green")
        s = (F.when(F.col("v").isNull(), F.lit(None)).when(F.col("v") < lo, below)
             .when(F.col("v") > hi, above).otherwise("yellow"))
        status = F.when(F.col("kpi") == kpi, s) if status is None else status.when(F.col("kpi") == kpi, s)
    return values.select("kpi", F.col("v").cast("double").alias("value"), status.alias("status"))


def _encounter_counts(df: DataFrame) -> list[Column]:
    t = F.col("encounter_type")
    return [
        F.count(F.lit(1)).alias("total_encounters"),
        count_if(t == "ED").alias("ed_visits"),
        count_if(t == "Inpatient").alias("inpatient_admissions"),
        F.avg(F.when((t == "Inpatient") & (F.col("length_of_stay_days") > 0), F.col("length_of_stay_days"))).alias("avg_length_of_stay"),
    ]


def volume_report(summary: DataFrame) -> DataFrame:
    """Encounter volume by month and type, facility and type, weekday, and in total, in one
    pass with grouping sets."""
    m, f, t, d = F.col("encounter_month"), F.col("facility_name"), F.col("encounter_type"), F.col("day_of_week")
    g = summary.groupingSets([[m, t], [f, t], [d], []], m, f, t, d).agg(
        F.grouping_id().alias("_gid"), *_encounter_counts(summary))
    name = (F.when(F.col("_gid") == 5, "month_type").when(F.col("_gid") == 9, "facility_type")
            .when(F.col("_gid") == 14, "weekday").otherwise("total"))
    return g.select(name.alias("grouping_set"), "encounter_month", "facility_name", "encounter_type", "day_of_week",
                    "total_encounters", "ed_visits", "inpatient_admissions", "avg_length_of_stay")


def quality_report(readmits: DataFrame) -> DataFrame:
    """Readmission counts and rate overall and by diagnosis, facility and disposition."""
    dg, fc, dp = F.col("index_diagnosis"), F.col("index_facility"), F.col("index_disposition")
    g = readmits.groupingSets([[], [dg], [fc], [dp]], dg, fc, dp).agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("total_index_admissions"),
        count_if(F.col("was_readmitted")).alias("total_readmissions"),
    )
    dim = (F.when(F.col("_gid") == 7, "overall").when(F.col("_gid") == 3, "diagnosis")
           .when(F.col("_gid") == 5, "facility").otherwise("disposition"))
    member = (F.when(F.col("_gid") == 3, dg).when(F.col("_gid") == 5, fc).when(F.col("_gid") == 6, dp))
    return g.select(dim.alias("dimension"), member.alias("member"), "total_index_admissions", "total_readmissions",
                    safe_div("total_readmissions", "total_index_admissions").alias("readmission_rate"))


PAYER_COLUMNS = [("Medicare", "medicare"), ("Medicaid", "medicaid"), ("Commercial", "commercial"), ("Self-Pay", "self_pay")]


def collection_matrix(financial_df: DataFrame) -> DataFrame:
    """Collection rate with facilities as rows and payer types as columns (one pass)."""
    aggs = []
    for value, name in PAYER_COLUMNS:
        cell = F.col("payer_type") == value
        aggs += [money_sum(F.when(cell, F.col("paid_amount"))).alias(f"_p_{name}"),
                 money_sum(F.when(cell, F.col("claim_amount"))).alias(f"_b_{name}")]
    g = financial_df.groupBy("facility_name").agg(*aggs)
    return g.select("facility_name", *[safe_div(f"_p_{n}", f"_b_{n}").alias(n) for _, n in PAYER_COLUMNS])


def prevalence_by_segment(pop_health: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients with each chronic condition, rolled up over age group, gender and insurance."""
    j = pop_health.join(patients.select("patient_id", "age_group", "gender", "insurance_type"), "patient_id", "left")
    g = j.rollup("age_group", "gender", "insurance_type").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("patients"),
        *[count_if(F.col(flag)).alias(flag[4:]) for flag, _, _ in codes.CHRONIC_FLAGS])
    level = F.when(F.col("_gid") == 7, 0).when(F.col("_gid") == 3, 1).when(F.col("_gid") == 1, 2).otherwise(3)
    return g.select(level.cast("int").alias("level"), "age_group", "gender", "insurance_type", "patients",
                    "diabetes", "heart_failure", "copd", "hypertension", "ckd")


def top_facility_by_los(summary: DataFrame) -> DataFrame:
    """Facilities with the highest mean inpatient LOS (all stays, ties kept)."""
    g = summary.where(F.col("encounter_type") == "Inpatient").groupBy("facility_name").agg(
        F.avg("length_of_stay_days").alias("avg_los"))
    best = g.agg(F.max("avg_los").alias("avg_los"))
    return g.join(best, "avg_los", "left_semi").select("facility_name", "avg_los")


def top_patients_by_encounters(summary: DataFrame, patients: DataFrame, n: int = 3) -> DataFrame:
    """Patients within the top ``n`` ranks by encounter count (ties kept), with names."""
    counts = summary.groupBy("patient_id").agg(F.count(F.lit(1)).alias("encounter_count"))
    top = top_ranks(counts, "encounter_count", n)
    names = patients.select("patient_id", "first_name", "last_name")
    return top.join(names, "patient_id", "left").select("patient_id", "first_name", "last_name", "encounter_count")
