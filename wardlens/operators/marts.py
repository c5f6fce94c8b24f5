"""Tables derived from the whole star: the flat discharge table, stored sums, and case-mix benchmarks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardlens.functions.numbers import safe_ratio


def flat_rows(tables: Mapping[str, DataFrame], dims: Mapping[str, str]) -> DataFrame:
    """Every fact row with the attributes of the dimension rows that its keys name.

    ``dims`` maps dimension tables to their key.  A key without a dimension row gives NULL
    attributes, so no fact row is lost.
    """
    rows = tables["discharge_fact"]
    for name, key in dims.items():
        rows = rows.join(tables[name], key, "left")
    return rows


def aggregate_store(rows: DataFrame, dimensions: Mapping[str, str], by: Mapping[str, str]) -> DataFrame:
    """Sums and divisors per value of each dimension and combination of the ``by`` columns.

    Both mappings go from output name to column.  Each row counts once for every dimension; NULL is a
    value of its own.  Rows are combined before the shuffle, so its size follows the combinations.
    """
    values = F.array(*[F.struct(F.lit(name).alias("dimension"), F.col(c).cast("string").alias("value")) for name, c in dimensions.items()])
    own = [F.col(c).alias(name) for name, c in by.items()]
    each = rows.select(*own, "total_charges", "total_costs", "length_of_stay", F.explode(values).alias("_d"))

    def money(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(22,2)").alias(c)

    return each.groupBy("_d.dimension", "_d.value", *by).agg(
        F.count(F.lit(1)).alias("cases"), F.count("total_charges").alias("charged_cases"), money("total_charges"), money("total_costs"),
        F.count("length_of_stay").alias("stay_cases"), F.coalesce(F.sum("length_of_stay"), F.lit(0.0)).alias("total_stay"))


# Sketches of distinct values have two to this power registers.
SKETCH_BITS = 12
STORE_KEYS = ["dimension", "value", "discharge_year", "region"]


def merged_sums(store: DataFrame) -> DataFrame:
    """One row per key of a store whose folder holds sums of several loads: adding them up gives the sums of all."""
    def total(field: T.StructField) -> Column:
        return F.sum(field.name).cast(field.dataType).alias(field.name)

    return store.groupBy(*STORE_KEYS).agg(*[total(f) for f in store.schema if f.name not in STORE_KEYS])


def top_values(store: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` values of every dimension by five metrics, for each year or all and each region or all.

    Read from the sums of ``aggregate_store`` alone.  Rows without a region count under all regions only.
    Values without discharges, or without any to divide by, have no place.  Of equal amounts the first value
    by code point comes first, NULL before all.
    """
    scopes = store.select(
        "*", F.explode(F.array(F.col("discharge_year"), F.lit(None))).alias("_year"),
    ).withColumn("_region", F.explode(F.array_distinct(F.array("region", F.lit(None)))))
    sums = scopes.groupBy("dimension", "value", F.col("_year").alias("discharge_year"), F.col("_region").alias("region")).agg(
        *[F.sum(c).alias(c) for c in ("cases", "charged_cases", "total_charges", "total_costs", "stay_cases", "total_stay")])
    amounts = {
        "cases": F.col("cases"), "total_charges": F.col("total_charges"), "total_costs": F.col("total_costs"),
        "avg_charges": F.try_divide(F.col("total_charges").cast("double"), F.col("charged_cases")),
        "avg_stay": F.try_divide(F.col("total_stay"), F.col("stay_cases")),
    }
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), a.cast("double").alias("amount")) for m, a in amounts.items()]))
    ranked = sums.where("cases > 0").select("dimension", "discharge_year", "region", "value", each.alias("_m")).select("*", "_m.*").where("amount is not null")
    order = Window.partitionBy("dimension", "metric", "discharge_year", "region").orderBy(F.desc("amount"), F.asc_nulls_first("value"))
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "dimension", "metric", "discharge_year", "region", "rank", "value", "amount")


def charge_change_drivers(rows: DataFrame, unit: str, year: str, case_group: Sequence[str], charges: str) -> DataFrame:
    """Each unit's change in charges against the calendar year before, split by its causes.

    ``volume_effect`` is what the change in the number of rows would have brought at last year's mean charge,
    ``price_effect`` what the change of each case group's own mean brought for this year's rows, and
    ``mix_effect`` the rest.  Units and groups may be NULL.  Only sums per unit, year and group are compared.
    """
    sums = rows.where(F.col(charges).isNotNull()).groupBy(unit, year, *case_group).agg(F.count(F.lit(1)).alias("n"), F.sum(charges).alias("total"))
    none = {"n": F.lit(0).cast("long"), "total": F.lit(0).cast(sums.schema["total"].dataType)}
    # Every sum counts for its own year and, as the one before, for the next.
    now = sums.withColumns({f"_last_{c}": value for c, value in none.items()})
    last = sums.withColumns({f"_last_{c}": F.col(c) for c in none}).withColumns(none | {year: (F.col(year) + 1).cast(sums.schema[year].dataType)})
    groups = now.unionByName(last).groupBy(unit, year, *case_group).agg(*[F.sum(c).alias(c) for c in ("n", "total", "_last_n", "_last_total")])
    rise = F.try_divide(F.col("total").cast("double"), F.col("n")) - F.try_divide(F.col("_last_total").cast("double"), F.col("_last_n"))
    units = groups.withColumn("_price", F.coalesce(F.col("n") * rise, F.lit(0.0))).groupBy(unit, year).agg(
        *[F.sum(c).alias(c) for c in ("n", "total", "_last_n", "_last_total")], F.sum("_price").alias("price_effect"))
    change, mean = F.col("total") - F.col("_last_total"), F.col("_last_total").cast("double") / F.col("_last_n")
    return units.where("n > 0 and _last_n > 0").select(
        unit, year, change.cast("decimal(22,2)").alias("change"), ((F.col("n") - F.col("_last_n")) * mean).alias("volume_effect"), "price_effect",
    ).withColumn("mix_effect", F.col("change").cast("double") - F.col("volume_effect") - F.col("price_effect"))


def bed_census(stays: DataFrame, unit: str, left_at: str, nights: str) -> DataFrame:
    """Patients who arrive, leave and stay overnight per ``unit`` and day, on days with any.

    A patient leaves on the date of ``left_at`` and arrives that many whole ``nights`` earlier.  Rows without a time
    or with nights that are NULL, negative or not finite don't count.  Stays are reduced to arrivals and
    departures per day first, so no night of a single stay is ever a row.
    """
    whole = F.floor(nights).cast("int")
    known = stays.where(F.col(left_at).isNotNull() & (F.col(nights) >= 0) & (F.col(nights) < float("inf")))
    moves = known.select(unit, F.explode(F.array(
        F.struct(F.date_sub(F.to_date(left_at), whole).alias("day"), F.lit(1).alias("arrivals"), F.lit(0).alias("departures")),
        F.struct(F.to_date(left_at).alias("day"), F.lit(0).alias("arrivals"), F.lit(1).alias("departures")))).alias("_m"))
    days = moves.groupBy(unit, "_m.day").agg(F.sum("_m.arrivals").alias("arrivals"), F.sum("_m.departures").alias("departures"))
    by_day = Window.partitionBy(unit).orderBy("day")
    running = days.withColumns({"overnight": F.sum(F.col("arrivals") - F.col("departures")).over(by_day), "_next": F.lead("day").over(by_day)})
    # Days without a move belong to the census as long as someone stays.
    last = F.when(F.col("overnight") > 0, F.date_sub("_next", 1)).otherwise(F.col("day"))
    every = running.withColumn("_day", F.explode(F.sequence("day", last)))
    moved = F.col("_day") == F.col("day")
    return every.select(unit, F.col("_day").alias("day"), *[F.when(moved, F.col(c)).otherwise(F.lit(0)).cast("long").alias(c) for c in ("arrivals", "departures")], "overnight")


def case_mix_benchmark(fact: DataFrame, unit: str, case_group: str, measures: Sequence[str]) -> DataFrame:
    """Per ``unit``: ``cases`` and, for every measure, its sum and the sum expected of the unit's case mix.

    What is expected of a row is the mean of its case group over all units; rows where a measure is NULL
    don't count for it.  Returns columns ``<measure>`` and ``expected_<measure>``, NULL without values.
    Only sums per unit and case group are compared, never single rows.
    """
    sums = fact.groupBy(unit, case_group).agg(
        F.count(F.lit(1)).alias("cases"), *[F.count(m).alias(f"_n_{m}") for m in measures], *[F.sum(m).cast("double").alias(m) for m in measures])
    everywhere = Window.partitionBy(case_group)
    expected = {f"expected_{m}": F.try_divide(F.col(f"_n_{m}") * F.sum(m).over(everywhere), F.sum(f"_n_{m}").over(everywhere)) for m in measures}
    # A unit without values of its own expects nothing.
    own = {name: F.when(F.col(f"_n_{m}") > 0, value) for m, (name, value) in zip(measures, expected.items())}
    return sums.withColumns(own).groupBy(unit).agg(
        F.sum("cases").alias("cases"), *[F.sum(c).alias(c) for m in measures for c in (m, f"expected_{m}")])


def facility_benchmark(fact: DataFrame, hospitals: DataFrame) -> DataFrame:
    """Charges, stays and deaths of every hospital against what its mix of DRGs, severities and risks lets expect."""
    death = F.when(F.col("patient_disposition").isNotNull(), (F.col("patient_disposition") == "Expired").cast("int"))
    rated = case_mix_benchmark(fact.withColumn("death", death), "hospital_id", "drg_id", ["total_charges", "length_of_stay", "death"])
    return rated.join(hospitals.select("hospital_id", "facility_name"), "hospital_id", "left").select(
        "hospital_id", "facility_name", "cases",
        safe_ratio(F.col("total_charges"), F.col("expected_total_charges")).alias("charge_ratio"),
        safe_ratio(F.col("length_of_stay"), F.col("expected_length_of_stay")).alias("stay_ratio"),
        F.coalesce(F.col("death"), F.lit(0)).cast("long").alias("deaths"),
        F.coalesce("expected_death", F.lit(0.0)).alias("expected_deaths"))


def distinct_sketches(rows: DataFrame, by: Sequence[str], counted: Mapping[str, str]) -> DataFrame:
    """A mergeable sketch of the distinct values of each ``counted`` column (name to column) per ``by``; NULLs don't count."""
    return rows.groupBy(*by).agg(*[F.hll_sketch_agg(F.col(c).cast("string"), F.lit(SKETCH_BITS)).alias(name) for name, c in counted.items()])


def distinct_in_spans(sketches: DataFrame, year: str, unit: str, counted: Sequence[str]) -> DataFrame:
    """Distinct values per ``unit`` for every span from one stored year to another, by merging the years' sketches.

    Estimates with a standard error of about 1.6 %.  Rows without a year belong to no span.
    """
    known = sketches.where(F.col(year).isNotNull())
    years = known.agg(F.array_sort(F.collect_set(year)).alias("_years"))
    spans = (
        known.crossJoin(F.broadcast(years))
        .withColumn("from_year", F.explode(F.filter("_years", lambda y: y <= F.col(year))))
        .withColumn("to_year", F.explode(F.filter("_years", lambda y: y >= F.col(year)))))
    return spans.groupBy(unit, "from_year", "to_year").agg(*[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in counted])
