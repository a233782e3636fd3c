"""Sampling designs over the malnutrition survey estimates and a stunting bootstrap.

The sampling frame is the distinct survey estimates with a known stunting
value, units identified by ``Idx`` (rows equal in ``Idx`` are copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.operators import describe, sampling
from statforge.operators.ordering import row_index
from statforge.session import read_table

SAMPLE_SIZE = 20
DEFAULT_SEED = 42
BOOTSTRAP_SIZES = (10, 20, 30, 40)
BOOTSTRAP_REPLICATES = 500


def stunting_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct units with non-null Stunting, numbered 1..N by Idx in ``position``."""
    se = read_table(spark, data_dir, "survey_estimates")
    frame = (
        se.where(F.col("Stunting").isNotNull())
        .select("Idx", "IncomeClass", "Stunting")
        .dropDuplicates(["Idx"])
    )
    return row_index(frame, ["Idx"], out="position")


def stunting_sample_srswr(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """20 draws with replacement from the frame, as a multiplicity per drawn unit."""
    frame = stunting_frame(spark, data_dir)
    n_units = frame.count()
    out = sampling.sample_with_replacement(frame, n_units, SAMPLE_SIZE, seed)
    return out.select("Idx", "Stunting", "multiplicity")


def stunting_sample_systematic(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every k-th unit in Idx order from a random start, k = ceil(N / 20)."""
    frame = stunting_frame(spark, data_dir)
    n_units = frame.count()
    out = sampling.sample_systematic(frame, n_units, SAMPLE_SIZE, seed)
    return out.select("Idx", "position", "Stunting")


def population_inclusion_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inclusion probabilities proportional to income class for a sample of 20."""
    frame = stunting_frame(spark, data_dir)
    out = sampling.inclusion_probabilities(frame, "IncomeClass", SAMPLE_SIZE)
    return out.select("Idx", "IncomeClass", "inclusion_prob")


def stunting_sample_pps_systematic(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Systematic unequal-probability sample in Idx order from one random number."""
    frame = stunting_frame(spark, data_dir)
    out = sampling.sample_pps_systematic(frame, "IncomeClass", SAMPLE_SIZE, ["Idx"], seed)
    return out.select("Idx", "Stunting", "inclusion_prob")


def income_allocation(frame: DataFrame, n: int = SAMPLE_SIZE) -> DataFrame:
    counts = frame.groupBy("IncomeClass").agg(F.count(F.lit(1)).alias("n_units"))
    return sampling.allocate_proportional(counts, "IncomeClass", "n_units", n)


def income_proportional_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest-remainder allocation of 20 units to income classes by size."""
    frame = stunting_frame(spark, data_dir)
    return income_allocation(frame).select("IncomeClass", "n_units", "allocation")


def stunting_sample_stratified(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Stratified sample without replacement by income class, proportional sizes."""
    frame = stunting_frame(spark, data_dir)
    alloc = income_allocation(frame)
    out = sampling.sample_stratified(frame, "IncomeClass", alloc, ["Idx"], seed)
    return out.select("Idx", "IncomeClass", "Stunting", "inclusion_prob")


def sampling_designs_comparison(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Box statistics of stunting for the frame and four sample designs, side by side."""
    frame = stunting_frame(spark, data_dir)
    sets = [
        frame.select(F.lit("population").alias("design"), "Stunting"),
        stunting_sample_srswr(spark, data_dir, seed).select(F.lit("simple_random").alias("design"), "Stunting"),
        stunting_sample_systematic(spark, data_dir, seed).select(F.lit("systematic").alias("design"), "Stunting"),
        stunting_sample_pps_systematic(spark, data_dir, seed).select(
            F.lit("systematic_pps").alias("design"), "Stunting"
        ),
        stunting_sample_stratified(spark, data_dir, seed).select(F.lit("stratified").alias("design"), "Stunting"),
    ]
    stacked = sets[0]
    for s in sets[1:]:
        stacked = stacked.unionByName(s)
    return describe.box_stats(stacked, "Stunting", ["design"], method="hazen")


def stunting_bootstrap_means(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Means of 500 resamples with replacement of country stunting, sizes 10 to 40."""
    ca = read_table(spark, data_dir, "country_averages")
    return sampling.bootstrap_means(
        ca, "Stunting", ["Country"], BOOTSTRAP_SIZES, BOOTSTRAP_REPLICATES, seed
    ).select("sample_size", "replicate", "mean")


def stunting_sampling_distribution(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Count, mean and SD of the bootstrap means per resample size."""
    return sampling.sampling_distribution(stunting_bootstrap_means(spark, data_dir, seed))
