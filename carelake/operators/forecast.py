"""Monthly encounters to expect, for capacity planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HORIZON = 3  # months


def _total(counts: Column, keep) -> Column:
    """The sum of a map's values over the months that ``keep`` accepts."""
    return F.aggregate(F.map_values(F.map_filter(counts, lambda month, _: keep(month))), F.lit(0).cast("long"), lambda a, b: a + b)


def encounter_forecast(encounters: DataFrame) -> DataFrame:
    """Encounters per facility, type and month: a forecast of the next three months, and a back-test on the last three.

    A forecast is the series' mean month of the last year, times the season: how busy that month of the year was, in all whole
    years known and over all series, as one series alone has too few encounters to show it. Forecasts of the back-test know nothing of the
    months tested. A month that is not over yet is left out. Each series is one row with its counts by month.
    """
    def number(day: Column) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    dated = encounters.where("encounter_date IS NOT NULL")
    latest = F.max("encounter_date")
    ends = dated.agg(number(F.date_add(latest, 1)) - 1, number(F.min("encounter_date"))).toDF("last", "first")
    last, first = ends.select("last").scalar(), ends.select("first").scalar()
    monthly = dated.groupBy("facility_id", "encounter_type", number(F.col("encounter_date")).alias("month")).agg(F.count("*").alias("n")).where(F.col("month") <= last)
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "n")))
    everywhere = monthly.groupBy("month").agg(F.sum("n").alias("n")).agg(by_month).scalar()
    series = monthly.groupBy("facility_id", "encounter_type").agg(by_month.alias("counts")).withColumns({"last": last, "first": first, "everywhere": everywhere})

    rows = series.withColumn("number", F.explode(F.sequence(F.col("last") - HORIZON + 1, F.col("last") + HORIZON)))
    tested, month = F.col("number") <= F.col("last"), F.col("number")
    rows = rows.withColumn("known", F.when(tested, F.col("last") - HORIZON).otherwise(F.col("last"))).withColumn("months", F.col("known") - F.col("first") + 1)
    known, year_ago = F.col("known"), F.least("months", F.lit(12))
    whole_years = F.col("months") - F.col("months") % 12
    recent = F.try_divide(_total(F.col("counts"), lambda m: (m > known - year_ago) & (m <= known)), year_ago)
    in_years = lambda m: (m > known - whole_years) & (m <= known)
    season = F.try_divide(12 * _total(F.col("everywhere"), lambda m: in_years(m) & ((month - m) % 12 == 0)), _total(F.col("everywhere"), in_years))
    name = F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)
    return rows.select("facility_id", "encounter_type", name.alias("month"), tested.alias("is_backtest"),
                       F.when(tested, F.coalesce(F.try_element_at("counts", month), F.lit(0))).alias("actual"),
                       F.coalesce(recent * F.coalesce(season, F.lit(1.0)), F.lit(0.0)).alias("forecast"))
