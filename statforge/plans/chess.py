"""King-rook-versus-king endgames: geometry features and a regression study.

Table ``krk_positions``: one row per line of the endgame file, ``line_no``
unique.  Positions won in zero to four moves get the area of the triangle
of their three pieces; a position of class c is matched to the position of
class c - 1 with the nearest area, and that area is the regression target.
Five regressor families are then compared on one seeded 50/50 split.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from statforge.functions.scalar import euclidean_distance, map_values, round_half_away, triangle_area_points
from statforge.operators import describe, metrics
from statforge.operators.joins import join_per_key
from statforge.operators.nearest import knn_mean_by_value, nearest_join
from statforge.operators.ordering import distinct_in_order, previous_level
from statforge.operators.regression import bootstrap_forest_predictions, fit_polynomials, tree_predictions
from statforge.operators.sampling import exact_split
from statforge.session import checkpoint_dir, read_table
from statforge.sources.csv import read_csv_named, write_table

DEFAULT_SEED = 42
# Results kept for the regression study, in class order.
KEPT_RESULTS = ["zero", "one", "two", "three", "four"]
# Board files a to h as the numbers 1 to 8.
FILE_NUMBERS = {"a": 1, "b": 2, "c": 3, "d": 4, "e": 5, "f": 6, "g": 7, "h": 8}
# The class one move fewer from mate, for the classes that get a target.
PREVIOUS_CLASS = {"two": "one", "three": "two", "four": "three"}
POLY_DEGREES = [3, 4, 5, 6, 7]
KNN_KS = list(range(1, 10))
FOREST_SIZES = 9

# Columns of the headerless endgame file, in file order.
POSITIONS_SCHEMA = StructType(
    [
        StructField("line_no", LongType()),
        StructField("wking_file", StringType()),
        StructField("wking_rank", IntegerType()),
        StructField("wrook_file", StringType()),
        StructField("wrook_rank", IntegerType()),
        StructField("bking_file", StringType()),
        StructField("bking_rank", IntegerType()),
        StructField("result", StringType()),
    ]
)


def with_geometry(df: DataFrame) -> DataFrame:
    """Add board coordinates, the three piece distances and the triangle area."""
    out = (
        df.withColumn("wking_x", map_values("wking_file", FILE_NUMBERS).cast("int"))
        .withColumn("wrook_x", map_values("wrook_file", FILE_NUMBERS).cast("int"))
        .withColumn("bking_x", map_values("bking_file", FILE_NUMBERS).cast("int"))
    )
    wk = ("wking_x", "wking_rank")
    wr = ("wrook_x", "wrook_rank")
    bk = ("bking_x", "bking_rank")
    return (
        out.withColumn("dist_wrook_wking", euclidean_distance(wr, wk))
        .withColumn("dist_wking_bking", euclidean_distance(wk, bk))
        .withColumn("dist_bking_wrook", euclidean_distance(bk, wr))
        .withColumn("area", triangle_area_points(wk, wr, bk))
    )


def kept_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_table(spark, data_dir, "krk_positions").where(F.col("result").isin(KEPT_RESULTS))
    return with_geometry(df)


def krk_geometry_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates, pairwise distances and triangle area of positions won in 0-4 moves."""
    return kept_positions(spark, data_dir).select(
        "line_no", "result", "wking_x", "wrook_x", "bking_x",
        "dist_wrook_wking", "dist_wking_bking", "dist_bking_wrook", "area",
    )


def krk_result_first_appearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result classes in order of first appearance in the file, with counts."""
    df = read_table(spark, data_dir, "krk_positions")
    out = distinct_in_order(df, "result", "line_no")
    return out.select("result", F.col("first_line_no"), "n", F.col("appearance_rank").cast("int"))


def previous_class_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each position of class two to four with the nearest-area position of the class before."""
    cand = kept_positions(spark, data_dir).where(F.col("area").isNotNull()).select("line_no", "result", "area")
    nxt = F.lit(None).cast("string")
    for cur, prev in PREVIOUS_CLASS.items():
        nxt = F.when(F.col("result") == prev, F.lit(cur)).otherwise(nxt)
    right = cand.withColumn("_cls", nxt).where(F.col("_cls").isNotNull()).select("_cls", "line_no", "area")
    left = cand.where(F.col("result").isin(list(PREVIOUS_CLASS))).withColumn("_cls", F.col("result"))
    right = right.withColumnRenamed("line_no", "true_line_no").withColumnRenamed("area", "true_area")
    joined = nearest_join(left, right, "area", "true_area", "true_line_no", by=["_cls"], prefix="m_")
    return joined.select(
        "line_no", "result", "area", F.col("m_value").alias("true_value"), F.col("m_true_line_no").alias("true_line_no")
    )


def krk_previous_class_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """The regression target: area of the nearest position one move class lower."""
    return previous_class_target(spark, data_dir)


def krk_nearest_draw_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every decided position, the drawn position with the nearest triangle area."""
    g = with_geometry(read_table(spark, data_dir, "krk_positions")).where(F.col("area").isNotNull())
    left = g.where(F.col("result") != "draw").select("line_no", "result", "area")
    right = g.where(F.col("result") == "draw").select(
        F.col("line_no").alias("draw_line_no"), F.col("area").alias("draw_area")
    )
    joined = nearest_join(left, right, "area", "draw_area", "draw_line_no", prefix="m_")
    return joined.select(
        "line_no", "result", "area",
        F.col("m_draw_line_no").alias("draw_line_no"),
        F.col("m_value").alias("draw_area"),
        F.abs(F.col("area") - F.col("m_value")).alias("gap"),
    )


def krk_file_order_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each won class with the class before it in the file, and how closely their areas match.

    Every position meets the nearest-area position of the class that appears just
    before its own.  The first class, ``zero`` and ``one`` have no class before them.
    """
    kept = with_geometry(read_table(spark, data_dir, "krk_positions")).where(F.col("area").isNotNull() & (F.col("result") != "draw"))
    kept = kept.select("line_no", "result", "area")
    checkpoint_dir(spark)
    steps = previous_level(distinct_in_order(kept, "result", "line_no"), "result", "first_line_no").select(
        "result", F.col("appearance_rank").cast("int"), F.when(~F.col("result").isin("zero", "one"), F.col("previous_result")).alias("prev_result")
    ).checkpoint()
    followed = steps.where(F.col("prev_result").isNotNull()).select(F.col("result").alias("_cls"), F.col("prev_result").alias("result"))
    right = join_per_key(kept, followed, ["result"]).select("_cls", F.col("line_no").alias("prev_line_no"), F.col("area").alias("prev_area"))
    pairs = nearest_join(kept.withColumn("_cls", F.col("result")), right, "area", "prev_area", "prev_line_no", by=["_cls"], prefix="m_")
    matches = pairs.groupBy("result").agg(
        F.count(F.lit(1)).alias("n"), F.avg("area").alias("mean_area"),
        F.avg(F.abs(F.col("area") - F.col("m_value"))).alias("mean_gap"), describe.pearson("area", "m_value").alias("r"),
    )
    return steps.join(matches, "result").select("result", "appearance_rank", "prev_result", "n", "mean_area", "mean_gap", "r")


def regression_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return previous_class_target(spark, data_dir).where(F.col("true_value").isNotNull())


def krk_area_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of area and target area."""
    df = regression_rows(spark, data_dir)
    return df.agg(F.count(F.lit(1)).alias("n"), describe.pearson("area", "true_value").alias("r"))


def krk_area_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts on a unit grid of area by target area."""
    df = regression_rows(spark, data_dir)
    return describe.scatter_grid(df, "area", "true_value", 1.0, 1.0, names=("area_low", "target_low"))


def split_rows(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Regression rows with ``split`` 'train' (floor(n / 2) rows) or 'test'."""
    rows = regression_rows(spark, data_dir).select("line_no", "result", "area", "true_value")
    checkpoint_dir(spark)
    rows = rows.checkpoint(eager=True)
    n = rows.count()
    return exact_split(rows, ["line_no"], [("train", n // 2), ("test", n - n // 2)], seed, salt="krk_split")


def krk_train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The seeded 50/50 split shared by every model of the sweep."""
    return split_rows(spark, data_dir, seed).select("line_no", "split")


def _shared_split(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    checkpoint_dir(spark)
    split = split_rows(spark, data_dir, seed).checkpoint(eager=True)
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def polynomial_sweep(train: DataFrame, test: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    fits = fit_polynomials(train, "area", "true_value", POLY_DEGREES)
    x = F.col("area").cast("double")
    aggs = [
        F.sqrt(F.avg(F.pow(F.col("true_value") - fits.predict(x, d), 2))).alias(f"r{d}") for d in POLY_DEGREES
    ]
    row = test.groupBy(*by).agg(*aggs)
    return row.select(
        *by, F.explode(F.array(*[F.struct(F.lit(d).alias("degree"), F.col(f"r{d}").alias("rmse")) for d in POLY_DEGREES])).alias("s")
    ).select(*by, "s.*")


def krk_polynomial_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout RMSE of least-squares polynomials of degree 3 to 7."""
    return polynomial_sweep(*_shared_split(spark, data_dir, seed))


def knn_sweep(train: DataFrame, test: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    preds = knn_mean_by_value(train, test, "area", "true_value", "line_no", max(KNN_KS))
    joined = join_per_key(test.select(*by, F.col("area").cast("double").alias("area"), "true_value"), preds, ["area"])
    return joined.groupBy(*by, "k").agg(metrics.rmse("true_value", "prediction").alias("rmse")).select(
        *by, F.col("k").cast("int"), "rmse"
    )


def krk_knn_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout RMSE of k-nearest-neighbour regression for k = 1 to 9."""
    return knn_sweep(*_shared_split(spark, data_dir, seed))


def tree_rmse(train: DataFrame, test: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    preds = tree_predictions(train, test, "area", "true_value")
    joined = join_per_key(test.select(*by, F.col("area").cast("double").alias("area"), "true_value"), preds, ["area"])
    return joined.groupBy(*by).agg(metrics.rmse("true_value", "prediction").alias("rmse"))


def krk_tree_regression(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout RMSE of a fully grown regression tree."""
    return tree_rmse(*_shared_split(spark, data_dir, seed))


def forest_sweep(train: DataFrame, test: DataFrame, seed: int = DEFAULT_SEED, by: Sequence[str] = ()) -> DataFrame:
    preds = bootstrap_forest_predictions(train, test, "area", "true_value", "line_no", FOREST_SIZES, seed)
    joined = join_per_key(test.select(*by, F.col("area").cast("double").alias("area"), "true_value"), preds, ["area"])
    return joined.groupBy(*by, "n_trees").agg(metrics.rmse("true_value", "prediction").alias("rmse"))


def krk_forest_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout RMSE of bootstrapped forests of 1 to 9 trees."""
    train, test = _shared_split(spark, data_dir, seed)
    return forest_sweep(train, test, seed)


def ingest_positions_csv(spark: SparkSession, csv_path: str, out_path: str) -> DataFrame:
    """Read the headerless endgame CSV with named columns, keep results zero to four, store it."""
    df = read_csv_named(spark, csv_path, POSITIONS_SCHEMA)
    return write_table(df.where(F.col("result").isin(KEPT_RESULTS)), out_path)


# Kernels of the support vector comparison, in report order: name and feature map.
SVR_C = 100.0
SVR_EPSILON = 0.1


def _svr_maps():
    from statforge.operators.kernels import LinearMap, PolyMap1D, RbfMap1D

    return [("rbf", RbfMap1D(gamma=0.1)), ("linear", LinearMap(1)), ("poly", PolyMap1D(degree=3, coef0=1.0))]


def svr_comparison(train: DataFrame, test: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    from statforge.operators.kernels import fit_primal, predict_frame

    # identical (area, target) pairs carry the same loss, so they are fitted once with a count
    pairs = train.groupBy(F.col("area").cast("double").alias("area"), F.col("true_value").cast("double").alias("true_value")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )
    queries = test.select(F.col("area").cast("double").alias("area")).distinct()
    out = None
    for name, fmap in _svr_maps():
        model = fit_primal(pairs, ["area"], "true_value", fmap, "eps", SVR_C, SVR_EPSILON, weight="n")
        preds = predict_frame(queries, ["area"], model, out="prediction")
        joined = test.select(*by, F.col("area").cast("double").alias("area"), "true_value").join(preds, "area", "inner")
        r = joined.groupBy(*by).agg(metrics.rmse("true_value", "prediction").alias("rmse")).select(*by, F.lit(name).alias("kernel"), "rmse")
        out = r if out is None else out.unionByName(r)
    return out


def krk_svr_comparison(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout RMSE of epsilon-insensitive SVR with RBF, linear and cubic kernels."""
    return svr_comparison(*_shared_split(spark, data_dir, seed))


def class_errors(train: DataFrame, test: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout RMSE of every candidate of the five regressor families by the class of the position.

    ``ord`` orders the candidates of a family, and ``n_test`` counts the test rows of the class.
    """
    kernels = {name: i for i, (name, _) in enumerate(_svr_maps())}
    kernel_order = F.create_map(*[F.lit(x) for pair in kernels.items() for x in pair])
    by = ["result"]
    sweeps = {
        "Polynomial": (polynomial_sweep(train, test, by), F.col("degree"), F.col("degree")),
        "K-Neighbour": (knn_sweep(train, test, by), F.col("k"), F.col("k")),
        "Decision Tree": (tree_rmse(train, test, by), F.lit("-"), F.lit(0)),
        "Random Forest": (forest_sweep(train, test, seed, by), F.col("n_trees"), F.col("n_trees")),
        "Support Vector": (svr_comparison(train, test, by), F.col("kernel"), kernel_order[F.col("kernel")]),
    }
    rows = [
        sweep.select(F.lit(family).alias("family"), "result", param.cast("string").alias("param"), order.cast("int").alias("ord"), "rmse")
        for family, (sweep, param, order) in sweeps.items()
    ]
    return reduce(DataFrame.unionByName, rows).join(test.groupBy("result").agg(F.count("*").alias("n_test")), "result")


def regressor_leaderboard(errors: DataFrame) -> DataFrame:
    """Candidates, mean RMSE and best candidate of each family, from the errors by class."""
    whole = F.sqrt(F.sum(F.col("n_test") * F.col("rmse") * F.col("rmse")) / F.sum("n_test"))
    agg = errors.groupBy("family", "param", "ord").agg(whole.alias("rmse")).groupBy("family").agg(
        F.count(F.lit(1)).cast("int").alias("n_candidates"),
        F.avg("rmse").alias("_avg"),
        F.min(F.struct("rmse", "ord", "param")).alias("_best"),
    )
    return agg.select(
        "family", "n_candidates", round_half_away(F.col("_avg"), 4).alias("avg_rmse"),
        F.col("_best.param").alias("best_param"), F.col("_best.rmse").alias("best_rmse"),
    )


def krk_split_rmse_by_class(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Holdout RMSE of each family's best candidate for positions won in two, three and four moves."""
    errors = class_errors(*_shared_split(spark, data_dir, seed), seed).checkpoint()
    best = regressor_leaderboard(errors).select("family", F.col("best_param").alias("param"))
    return errors.join(best, ["family", "param"]).select("family", "result", F.col("param").alias("best_param"), "n_test", "rmse")


def krk_regressor_leaderboard(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Mean holdout RMSE and best parameter of each of five regressor families."""
    return regressor_leaderboard(class_errors(*_shared_split(spark, data_dir, seed), seed))
