"""Child-malnutrition study: country averages and yearly survey estimates.

Tables: ``country_averages`` (one row per country) and ``survey_estimates``
(one row per survey estimate, exact repeats possible).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.functions.scalar import decode_ordinal, trimmed
from statforge.operators import describe
from statforge.operators.ordering import row_index
from statforge.session import read_table

# Labels of the zero-based income class codes 0 to 3, from low to high income.
INCOME_LEVELS = ["Low Income", "Lower Middle Income", "Upper Middle Income", "High Income"]

# Measures, in the order the study lists them.
FIVE_MEASURES = ["SevereWasting", "Wasting", "Overweight", "Stunting", "Underweight"]
FOUR_MEASURES = ["SevereWasting", "Wasting", "Stunting", "Underweight"]
SPREAD_MEASURES = ["Stunting", "Underweight", "Wasting", "Overweight"]
TREND_MEASURES = ["Stunting", "Wasting", "Underweight"]
# Years the yearly trend report covers.
TREND_YEARS = [2010, 2011, 2012, 2013, 2018, 2019]
# Axis limits of the distribution plots, per measure.
PLOT_LIMITS = {
    "Stunting": (0.0, 60.0),
    "Underweight": (0.0, 60.0),
    "Wasting": (0.0, 30.0),
    "Overweight": (0.0, 30.0),
}


def income_label(col: str = "IncomeClass"):
    return decode_ordinal(F.col(col), INCOME_LEVELS)


def income_class_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country with the income-group label of its income class code."""
    ca = read_table(spark, data_dir, "country_averages")
    return ca.select("Country", "IncomeClass", income_label().alias("income_label"))


def measures_long(ca: DataFrame, measures=FOUR_MEASURES) -> DataFrame:
    """Country averages as (Country, income_label, measure, value), nulls dropped."""
    labelled = ca.withColumn("income_label", income_label())
    long = describe.to_long(labelled, ["Country", "income_label"], measures, drop_nulls=True)
    return long.where(F.col("income_label").isNotNull())


def malnutrition_measures_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per country and measure with its income label."""
    return measures_long(read_table(spark, data_dir, "country_averages"))


def malnutrition_world_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """World average of four measures over countries, each on its own non-null rows."""
    ca = read_table(spark, data_dir, "country_averages")
    return describe.column_means(ca, FOUR_MEASURES)


def malnutrition_income_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of four measures per income group, quartiles at n p + 0.5."""
    long = measures_long(read_table(spark, data_dir, "country_averages"))
    return describe.box_stats(long, "value", ["measure", "income_label"], method="hazen")


def malnutrition_income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries beyond the whiskers of their income group, per measure."""
    long = measures_long(read_table(spark, data_dir, "country_averages"))
    out = describe.box_outliers(long, "value", ["measure", "income_label"], method="hazen")
    return out.select("measure", "Country", "income_label", "value", "side")


def malnutrition_mean_sd(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, mean and sample SD of four measures over countries."""
    ca = read_table(spark, data_dir, "country_averages")
    return describe.mean_sd(ca, SPREAD_MEASURES)


def malnutrition_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict and missing-skipping yearly means of three measures, aligned by year."""
    se = read_table(spark, data_dir, "survey_estimates").where(F.col("Year").isin(TREND_YEARS))
    g = describe.group_mean(se, ["Year"], TREND_MEASURES, skip_nulls=True)
    return g.select("measure", "Year", "n_rows", "n_missing", "mean_strict", "mean_skip")


def malnutrition_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each yearly mean from the previous year with data, in points and percent."""
    from pyspark.sql import Window

    se = read_table(spark, data_dir, "survey_estimates")
    long = describe.to_long(se, ["Year"], TREND_MEASURES, drop_nulls=True)
    yearly = long.groupBy("measure", "Year").agg(F.avg("value").alias("mean"))
    w = Window.partitionBy("measure").orderBy("Year")
    out = yearly.withColumn("prev_year", F.lag("Year").over(w)).withColumn(
        "prev_mean", F.lag("mean").over(w)
    )
    change = F.col("mean") - F.col("prev_mean")
    return out.select(
        "measure",
        "Year",
        "mean",
        "prev_year",
        "prev_mean",
        change.alias("change"),
        F.when(F.col("prev_mean") != 0, F.lit(100.0) * change / F.col("prev_mean")).alias("pct_change"),
    )


def malnutrition_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the five measures over countries."""
    ca = read_table(spark, data_dir, "country_averages")
    return describe.correlation_matrix(ca, FIVE_MEASURES)


def _limited_long(ca: DataFrame) -> DataFrame:
    long = describe.to_long(ca, ["Country"], list(PLOT_LIMITS), drop_nulls=True)
    cond = None
    for m, (lo, hi) in PLOT_LIMITS.items():
        c = (F.col("measure") == m) & F.col("value").between(lo, hi)
        cond = c if cond is None else cond | c
    return long.where(cond)


def malnutrition_histogram_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-width density histograms of four measures within the plot limits."""
    long = _limited_long(read_table(spark, data_dir, "country_averages"))
    return describe.histogram_density(long, "value", 1.0, ["measure"])


def malnutrition_kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density curves of four measures on 512 points."""
    long = _limited_long(read_table(spark, data_dir, "country_averages"))
    return describe.kernel_density(long, "value", ["measure"], points=512)


def malnutrition_skew_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population skewness of each measure and whether it leans right or left."""
    ca = read_table(spark, data_dir, "country_averages")
    return describe.skew_direction(ca, FIVE_MEASURES)


def countries_by_income_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries in income order (low to high, unknown last), then by stunting."""
    ca = read_table(spark, data_dir, "country_averages")
    code = F.col("IncomeClass")
    work = ca.select(
        "Country",
        "IncomeClass",
        income_label().alias("income_label"),
        F.col("Stunting").cast("double").alias("Stunting"),
        F.when(code.between(0, 3), code).otherwise(F.lit(4)).alias("_k1"),
        F.when(F.col("Stunting").isNull(), F.lit(1)).otherwise(F.lit(0)).alias("_k2"),
        F.coalesce(F.col("Stunting").cast("double"), F.lit(0.0)).alias("_k3"),
    )
    ranked = row_index(work, ["_k1", "_k2", "_k3", "Country"], out="position")
    return ranked.select("position", "Country", "IncomeClass", "income_label", "Stunting")


def malnutrition_income_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries per income group and their share: the sizes of the income strata."""
    ca = read_table(spark, data_dir, "country_averages").withColumn("income_label", income_label())
    return describe.frequency_table(ca, "income_label").select("income_label", "n", "share")


def malnutrition_country_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares change per year of each trend measure in every country, over the estimates that have it.

    Exact repeats count once.  The slope is null where all values fall in one year.
    """
    estimates = read_table(spark, data_dir, "survey_estimates").select("Idx", "ISO", "Year", *TREND_MEASURES).distinct()

    def trend(measure: str):
        year = F.when(F.col(measure).isNotNull(), F.col("Year"))
        slope = F.when(F.min(year) < F.max(year), F.regr_slope(F.col(measure), F.col("Year")))
        return F.struct(
            F.lit(measure).alias("measure"), F.count(measure).alias("n_estimates"),
            F.min(year).alias("first_year"), F.max(year).alias("last_year"), slope.alias("slope"),
        )

    trends = estimates.groupBy("ISO").agg(F.array(*[trend(m) for m in TREND_MEASURES]).alias("_trends"))
    return trends.select("ISO", F.inline("_trends")).where("n_estimates > 0")


def malnutrition_country_averages_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every measure over each country's survey estimates, beside its published average.

    Countries match by name, whatever its case and the white space around it.  Exact
    repeats of an estimate count once.
    """
    name = F.lower(trimmed("Country")).alias("_name")
    estimates = read_table(spark, data_dir, "survey_estimates").select("Idx", "Country", *FIVE_MEASURES).distinct()
    means = estimates.groupBy(name).agg(
        *[F.struct(F.count(m).alias("n"), F.avg(m).alias("mean")).alias("_" + m) for m in FIVE_MEASURES]
    )
    published = read_table(spark, data_dir, "country_averages").select("Country", name, *FIVE_MEASURES)
    rows = F.array(*[
        F.struct(
            F.lit(m).alias("measure"), F.coalesce(F.col(f"_{m}.n"), F.lit(0)).cast("long").alias("n_estimates"),
            F.col(f"_{m}.mean").alias("estimated_mean"), F.col(m).alias("published_mean"),
            (F.col(f"_{m}.mean") - F.col(m)).alias("difference"),
        )
        for m in FIVE_MEASURES
    ])
    return published.join(means, "_name", "left").select("Country", F.inline(rows))
