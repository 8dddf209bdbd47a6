"""What the values of a series do over time: missing periods, seasons, and how closely its
yearly totals follow the population."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almanac.operators.reports import QUARTERS, yearly_sums
from almanac.operators.series import dealt_out, series_rows

# Periods in a year of each cycle; other codes, such as annual averages, belong to none.
CYCLES = {"Q": 4, "M": 12, "S": 2, "A": 1}


def series_gaps(observations: DataFrame) -> DataFrame:
    """Each unbroken run of periods without a value between two periods that have one.

    Cycles (quarters, months, half-years, years) are judged on their own. Periods get running
    numbers across years, so a gap is a step of more than one between neighbours. Returns
    series_id, the first and last missing year and period, and missing, their number.
    """
    length = F.create_map(*[F.lit(x) for pair in CYCLES.items() for x in pair])
    codes = [f"{cycle}{i:02d}" for cycle, n in CYCLES.items() for i in range(1, n + 1)]
    rows = series_rows(observations, ["series_id", "year", "period", "value"]).where(F.col("value").isNotNull() & F.col("period").isin(codes))
    cycle = F.left("period", F.lit(1))
    at = F.col("year").cast("long") * length[cycle] + F.substring("period", 2, 2).cast("int") - 1
    # Dealt out by series and cycle, periods stay where they are for the window.
    filled = dealt_out(rows.select("series_id", cycle.alias("cycle"), at.alias("at")), observations.count(), "series_id", "cycle").distinct()
    before = F.lag("at").over(Window.partitionBy("series_id", "cycle").orderBy("at"))
    gaps = filled.withColumn("before", before).where("at - before > 1").withColumn("n", length[F.col("cycle")])

    def year(number):
        return F.floor(number / F.col("n")).cast("int")

    def period(number):
        return F.concat("cycle", F.lpad((F.pmod(number, "n") + 1).cast("string"), 2, "0"))

    first, last = F.col("before") + 1, F.col("at") - 1
    return gaps.select(
        "series_id",
        year(first).alias("first_year"),
        period(first).alias("first_period"),
        year(last).alias("last_year"),
        period(last).alias("last_period"),
        (last - first + 1).alias("missing"),
    )


def seasonal_pattern(observations: DataFrame) -> DataFrame:
    """How far each quarter usually lies above or below the trend of its series.

    The trend is a centred moving average over a year: the quarter, both neighbours, and half
    of each quarter two steps away. It needs all five. Returns series_id, period, quarters (how
    many were compared) and effect, for series in which all four quarters could be compared.
    """
    rows = series_rows(observations, ["series_id", "year", "period", "value"]).where(F.col("value").isNotNull() & F.col("period").isin(QUARTERS))
    values = rows.groupBy("series_id", "year", "period").agg(F.avg("value").alias("value"))
    values = values.withColumn("at", F.col("year").cast("long") * 4 + F.right("period", F.lit(1)).cast("int"))
    # A range over the running number finds neighbours in time, not just in order.
    near = Window.partitionBy("series_id").orderBy("at")
    inner, outer = near.rangeBetween(-1, 1), near.rangeBetween(-2, 2)
    trend = (F.sum("value").over(inner) + F.sum("value").over(outer)) / 8
    compared = values.withColumns({"deviation": F.col("value") - trend, "found": F.count("*").over(outer)}).where("found = 5")
    means = compared.groupBy("series_id", "period").agg(F.count("*").alias("quarters"), F.avg("deviation").alias("mean"))
    series = Window.partitionBy("series_id")
    effects = means.withColumns({"effect": F.col("mean") - F.avg("mean").over(series), "periods": F.count("*").over(series)})
    return effects.where("periods = 4").select("series_id", "period", "quarters", "effect")


def series_population_correlation(observations: DataFrame, population: DataFrame) -> DataFrame:
    """Pearson correlation of each series' yearly quarterly totals with the population.

    ``population`` (year, population) holds one document's records; the largest figure of a
    year counts. Series with fewer than three common years are left out, and a series or
    population that never changes has a null correlation.
    """
    figures = population.where("year is not null and population is not null").groupBy("year").agg(F.max("population").cast("double").alias("figure"))
    totals = yearly_sums(observations).where("total is not null").select("series_id", "year", "total")
    # One row for each year of one document, so the totals needn't be shuffled by year.
    common = totals.join(F.broadcast(figures), "year")
    # The built-in correlation fails where a side never changes.
    moves = (F.min("total") < F.max("total")) & (F.min("figure") < F.max("figure"))
    r = F.try_divide(F.covar_pop("total", "figure"), F.stddev_pop("total") * F.stddev_pop("figure"))
    found = common.groupBy("series_id").agg(F.count("*").alias("years"), moves.alias("moves"), r.alias("r"))
    bounded = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), "r"))
    return found.where("years >= 3").select("series_id", "years", F.when(F.col("moves"), bounded).alias("correlation"))
