"""The three reports and the bundle that summarises them.

* best year per series: the year whose quarterly values add up to the most;
* population statistics: mean and sample deviation over a range of years;
* series with population: one series' values joined to the population of each year.

Totals are exact: values carry at most three decimals and are summed as whole
thousandths, so equal decimal totals tie exactly. Only a year that holds a value too long
for that is summed in doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almanac.functions.text import clean_text, from_thousandths, thousandths, whole_number_text
from almanac.operators.series import quarterly_rows, series_rows

QUARTERS = ["Q01", "Q02", "Q03", "Q04"]
# Series columns the joined report reads.
SERIES_REPORT_COLUMNS = ["series_id", "year", "period", "value"]


def yearly_sums(observations: DataFrame, periods: list[str] | None = None) -> DataFrame:
    """Per series and year: ``total`` (double, null when every value is null),
    ``total_milli`` (the same in exact thousandths, null when a value is too long for them)
    and ``lines`` (rows summed, nulls included).

    Rows are de-duplicated by line, then summed with partial aggregation so only
    one row per (series, year) and map task crosses the shuffle.
    """
    return sum_rows(quarterly_rows(observations, periods))


def sum_rows(rows: DataFrame) -> DataFrame:
    """Yearly totals of already cleaned, de-duplicated rows (see ``yearly_sums``)."""
    exact = thousandths("value")
    sums = rows.groupBy("series_id", "year").agg(
        F.sum(exact).alias("milli"),
        F.sum("value").alias("rounded"),
        (F.count(exact) == F.count("value")).alias("all_exact"),
        F.count(F.lit(1)).alias("lines"),
    )
    return sums.select(
        "series_id",
        "year",
        F.when(F.col("all_exact"), F.col("milli")).alias("total_milli"),
        F.when(F.col("all_exact"), from_thousandths("milli")).otherwise(F.col("rounded")).alias("total"),
        "lines",
    )


def _rank() -> Column:
    """What yearly totals are compared by: the total, then its exact thousandths."""
    return F.when(F.col("total").isNotNull(), F.struct("total", "total_milli"))


def yearly_quarter_sums(observations: DataFrame) -> DataFrame:
    """Quarterly totals per series and year, the table the best-year report ranks."""
    return yearly_sums(observations).select("series_id", "year", "total", "lines")


def pick_best_year(sums: DataFrame, empty_as_zero: bool = False) -> DataFrame:
    """Top year per series: largest total, null totals last, earliest year on ties.

    ``row_number() == 1`` over a window lets Catalyst insert a partial
    WindowGroupLimit before the shuffle, so only one candidate per series and
    partition is exchanged.
    """
    if empty_as_zero:
        empty = F.col("total").isNull()
        sums = sums.withColumns({"total": F.when(empty, 0.0).otherwise(F.col("total")), "total_milli": F.when(empty, 0).otherwise(F.col("total_milli"))})
    ranked = sums.select("series_id", "year", _rank().alias("rank_total"))
    w = Window.partitionBy("series_id").orderBy(F.col("rank_total").desc_nulls_last(), F.col("year").asc())
    return (
        ranked.withColumn("rn", F.row_number().over(w))
        .where(F.col("rn") == 1)
        .select("series_id", "year", F.col("rank_total.total").alias("value"))
    )


def best_year_per_series(observations: DataFrame, periods: list[str] | None = None, empty_as_zero: bool = False) -> DataFrame:
    """For every series with a quarterly row, the year with the largest total and that total.

    ``periods`` replaces the default rule (period starts with 'Q', so the annual
    Q05 counts) with an exact list; ``empty_as_zero`` lets a year whose values are
    all missing compete as 0.0, as the deployed report did.
    """
    return pick_best_year(yearly_sums(observations, periods), empty_as_zero)


def tied_best_years(observations: DataFrame) -> DataFrame:
    """Series whose largest non-null total is reached in two or more years.

    The series maximum is a window over the yearly totals (one row per year), so
    the totals are exchanged once by series and the grouping after it reuses that
    partitioning.
    """
    sums = yearly_sums(observations).where(F.col("total").isNotNull()).withColumn("rank_total", _rank())
    tied = (
        sums.withColumn("best", F.max("rank_total").over(Window.partitionBy("series_id")))
        .where(F.col("rank_total") == F.col("best"))
        .groupBy("series_id")
        .agg(F.array_sort(F.collect_list("year")).alias("years"), F.first("best").alias("best"))
        .where(F.size("years") >= 2)
    )
    return tied.select("series_id", "years", F.col("best.total").alias("value"))


def series_yearly_change(observations: DataFrame) -> DataFrame:
    """Per series and year with quarterly rows: the total, the previous year present
    for the series, its total, and the change between them (from thousandths where both
    totals have them).

    The window runs over one row per (series, year) after the partial aggregation,
    so a series holds one row per year it covers, however many lines it has.
    """
    sums = yearly_sums(observations)
    w = Window.partitionBy("series_id").orderBy("year")
    previous, previous_milli = F.lag("total").over(w), F.lag("total_milli").over(w)
    return sums.select(
        "series_id",
        "year",
        "total",
        F.lag("year").over(w).alias("previous_year"),
        previous.alias("previous_total"),
        F.coalesce(from_thousandths(F.col("total_milli") - previous_milli), F.col("total") - previous).alias("change"),
    )


def series_linear_trend(observations: DataFrame) -> DataFrame:
    """Least-squares line of yearly quarterly totals against year, per series."""
    sums = yearly_sums(observations).where(F.col("total").isNotNull())
    y = F.col("total")
    x = F.col("year").cast("double")
    return (
        sums.groupBy("series_id")
        .agg(
            F.regr_slope(y, x).alias("slope"),
            F.regr_intercept(y, x).alias("intercept"),
            F.count(F.lit(1)).alias("points"),
            F.count_distinct("year").alias("years"),
        )
        .where(F.col("years") >= 2)
        .select("series_id", "slope", "intercept", "points")
    )


def range_stats(records: DataFrame, lo: int = 2013, hi: int = 2018, value: str = "population", year: str = "year") -> DataFrame:
    """One row: mean and sample deviation of ``value`` over lo <= year <= hi, the
    ascending distinct years (including years whose value is null) and the record count."""
    kept = records.where(F.col(year).between(lo, hi))
    return kept.agg(
        F.avg(value).alias("mean_population"),
        F.stddev_samp(value).alias("std_population"),
        F.array_sort(F.collect_set(year)).alias("years_analyzed"),
        F.count(F.lit(1)).alias("n_records"),
    )


def population_growth(records: DataFrame, value: str = "population", year: str = "year") -> DataFrame:
    """Year-on-year growth of ``value`` in one snapshot's records.

    A year's figure is the mean of its non-null values (a document may repeat a
    year); years without a known figure are left out, so each year is compared
    with the previous year that has one. Columns: year, population, previous_year,
    previous_population, growth, growth_rate (null when the previous figure is 0).

    The records are one document's, so after the per-year aggregate the ordered
    window runs over one row per year of that document.
    """
    per_year = (
        records.where(F.col(year).isNotNull() & F.col(value).isNotNull())
        .groupBy(year)
        .agg(F.avg(value).alias("population"))
    )
    w = Window.orderBy(year)
    previous = F.lag("population").over(w)
    growth = F.col("population") - previous
    return per_year.select(
        F.col(year).alias("year"),
        "population",
        F.lag(year).over(w).alias("previous_year"),
        previous.alias("previous_population"),
        growth.alias("growth"),
        F.when(previous != F.lit(0.0), growth / previous).alias("growth_rate"),
    )


def formatted_stats(stats: DataFrame) -> DataFrame:
    """Mean and deviation as printed: half-to-even whole numbers with thousands separators."""
    return stats.select(
        whole_number_text("mean_population").alias("mean_text"),
        whole_number_text("std_population").alias("std_text"),
    )


def series_population(series: DataFrame, population: DataFrame, series_id: str | None = "PRS30006032", period: str = "Q01") -> DataFrame:
    """Series rows of one period (and one series, unless ``series_id`` is None)
    left-joined on year to population records.

    A year repeated in the population fans out; an unmatched year keeps a null
    Population. The right side is renamed first so ``year`` stays unambiguous.
    The population side is one snapshot's records, so its size is fixed by that
    document, and Catalyst may broadcast it.
    """
    rows = series.where(F.col("period") == F.lit(period))
    if series_id is not None:
        rows = rows.where(F.col("series_id") == F.lit(series_id))
    dim = population.where(F.col("year").isNotNull()).select(
        F.col("year").alias("pop_year"), F.col("population").alias("Population")
    )
    joined = rows.join(dim, rows["year"] == dim["pop_year"], "left")
    return joined.select("series_id", "year", "period", "value", "Population")


def first_rows(df: DataFrame, order: list, row: "F.Column", n: int) -> "F.Column":
    """A one-row frame with the first ``n`` rows of ``df`` by ``order`` as an array of ``row``.

    ``orderBy().limit(n)`` plans as a top-n that keeps only n rows per partition,
    so the array is built from at most n rows whatever the input size.
    """
    key = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)])
    top = df.select(key.alias("key"), row.alias("row")).orderBy("key").limit(n)
    return top.agg(F.transform(F.array_sort(F.collect_list(F.struct("key", "row"))), lambda e: e["row"]).alias("rows"))


def report_bundle(stats: DataFrame, best_years: DataFrame, joined: DataFrame, sample_size: int = 5) -> DataFrame:
    """One row holding the three reports: the statistics, the number of series
    with the first rows by series id, and the joined report's size, coverage and
    first rows by year, value and Population (nulls last).

    Each part is a one-row aggregate; they are stacked with a union and folded
    into one row, each column coming from the one part that sets it.
    """
    best_sample = first_rows(
        best_years, [F.col("series_id")], F.struct("series_id", "year", "value"), sample_size
    ).select(F.col("rows").alias("best_year_sample"))
    report_sample = first_rows(
        joined,
        [
            F.col("year").isNull(), F.col("year"),
            F.col("value").isNull(), F.col("value"),
            F.col("Population").isNull(), F.col("Population"),
        ],
        F.struct("series_id", "year", "period", "value", "Population"),
        sample_size,
    ).select(F.col("rows").alias("report_sample"))
    parts = [
        stats.select("mean_population", "std_population", "years_analyzed"),
        best_years.agg(F.count(F.lit(1)).alias("total_series")),
        best_sample,
        joined.agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count("Population").alias("records_with_population"),
        ),
        report_sample,
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = [
        "mean_population", "std_population", "years_analyzed", "total_series", "best_year_sample",
        "total_records", "records_with_population", "report_sample",
    ]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
