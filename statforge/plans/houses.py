"""House listings: feature scaling, exact seeded splits, a neural network and a cubic-kernel SVM.

Table ``house_listings``: ten numeric features and the 0/1 label
``above_median``; rows equal in ``listing_id`` are exact copies.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statforge.operators import metrics
from statforge.operators.sampling import exact_split
from statforge.session import read_table

DEFAULT_SEED = 42
FEATURES = [
    "lot_area", "quality_grade", "condition_grade", "basement_sqft", "full_baths",
    "public_utilities", "bedrooms", "rooms_total", "fireplaces", "garage_sqft",
]
LABEL = "above_median"
NETWORK_LAYERS = [10, 32, 32, 1]
EPOCHS = 100
LEARNING_RATE = 0.01
BATCH = 32
SVC_C = 1.0


def minmax_scale(df: DataFrame, cols, fit_on: DataFrame | None = None) -> DataFrame:
    """Scale each column to [0, 1] by its min and max over ``fit_on``.

    A constant column becomes 0; NULL stays NULL.  Only the 2 x columns
    extremes travel to the driver.
    """
    src = fit_on if fit_on is not None else df
    row = src.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    out = []
    for c in df.columns:
        if c in cols:
            lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
            x = F.col(c).cast("double")
            if lo is None or hi is None:
                out.append(x.alias(c))
            elif hi == lo:
                out.append(F.when(x.isNotNull(), F.lit(0.0)).alias(c))
            else:
                out.append(((x - F.lit(float(lo))) / F.lit(float(hi) - float(lo))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def house_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each of the ten features scaled to [0, 1] over the whole table; one row per input row."""
    df = read_table(spark, data_dir, "house_listings")
    return minmax_scale(df, FEATURES).select("listing_id", *FEATURES, LABEL)


def split_sizes(n: int) -> dict:
    held = math.ceil(0.3 * n)
    test = math.ceil(held / 2)
    return {"train": n - held, "validation": held - test, "test": test}


def distinct_listings(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["listing_id"])


def three_way_split(distinct: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    n = distinct.count()
    sizes = split_sizes(n)
    return exact_split(
        distinct, ["listing_id"], [("train", sizes["train"]), ("validation", sizes["validation"]), ("test", sizes["test"])],
        seed, salt="house_split",
    )


def house_three_way_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Exact 70/15/15 random split of the distinct listings."""
    d = distinct_listings(read_table(spark, data_dir, "house_listings").select("listing_id"))
    return three_way_split(d, seed).select("listing_id", "split")


def house_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and column counts of the whole table, its distinct listings and each split."""
    df = read_table(spark, data_dir, "house_listings")
    counts = df.agg(F.count(F.lit(1)).alias("all"), F.count_distinct("listing_id").alias("distinct")).first()
    sizes = split_sizes(int(counts["distinct"]))
    rows = [("all", int(counts["all"])), ("distinct", int(counts["distinct"]))] + [
        (k, sizes[k]) for k in ("train", "validation", "test")
    ]
    return spark.createDataFrame(
        [(name, n, len(FEATURES), 1) for name, n in rows],
        "set_name string, n_rows bigint, feature_columns int, label_columns int",
    )


def house_preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five listings by listing_id, all columns."""
    return read_table(spark, data_dir, "house_listings").orderBy("listing_id").limit(5)


def _network_rows(spark: SparkSession, data_dir: str, seed: int):
    df = read_table(spark, data_dir, "house_listings")
    scaled = distinct_listings(minmax_scale(df, FEATURES, fit_on=df))
    split = three_way_split(scaled, seed)
    complete = F.lit(True)
    for f in FEATURES:
        complete = complete & F.col(f).isNotNull()
    return split.withColumn("_complete", complete)


def train_house_network(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, epochs: int = EPOCHS):
    from statforge.operators.neural import train_network

    rows = _network_rows(spark, data_dir, seed).cache()
    try:
        counts = {r["split"]: (r["kept"], r["dropped"]) for r in rows.groupBy("split").agg(
            F.count_if("_complete").alias("kept"), F.count_if(~F.col("_complete")).alias("dropped")
        ).collect()}
        net = train_network(
            rows.where("_complete"), FEATURES, LABEL, "listing_id", "split", NETWORK_LAYERS, epochs,
            lr=LEARNING_RATE, batch=BATCH, seed=seed,
        )
    finally:
        rows.unpersist()
    return net, counts


def house_mlp_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Held-out accuracy and loss of the 10-32-32-1 network."""
    net, counts = train_house_network(spark, data_dir, seed)
    test = net.final.get("test", (None, None, 0))
    dropped = sum(v[1] for v in counts.values())
    row = (
        int(counts.get("train", (0, 0))[0]), int(counts.get("validation", (0, 0))[0]), int(counts.get("test", (0, 0))[0]),
        int(dropped), test[1], test[0],
    )
    return spark.createDataFrame(
        [row], "train_rows bigint, validation_rows bigint, test_rows bigint, dropped_rows bigint, test_accuracy double, test_loss double"
    )


def house_training_history(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Training and validation loss and accuracy after each epoch."""
    net, _ = train_house_network(spark, data_dir, seed)
    rows = []
    for h in net.history:
        tr = h.get("train", (None, None, 0))
        va = h.get("validation", (None, None, 0))
        rows.append((int(h["epoch"]), tr[0], tr[1], va[0], va[1]))
    return spark.createDataFrame(
        rows, "epoch int, train_loss double, train_accuracy double, val_loss double, val_accuracy double"
    )


def house_poly_svc_job(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Accuracy on a 30% holdout of a cubic-kernel soft-margin SVM on scaled features."""
    from statforge.operators.kernels import HomogeneousPolyMap, fit_primal, predict_frame

    df = read_table(spark, data_dir, "house_listings")
    scaled = distinct_listings(minmax_scale(df, FEATURES, fit_on=df))
    for f in FEATURES:
        scaled = scaled.where(F.col(f).isNotNull())
    n = scaled.count()
    held = math.ceil(0.3 * n)
    split = exact_split(scaled, ["listing_id"], [("train", n - held), ("test", held)], seed, salt="house_svc_split")
    split = split.withColumn("_y", F.when(F.col(LABEL) == 1, F.lit(1.0)).otherwise(F.lit(-1.0))).cache()
    try:
        train = split.where(F.col("split") == "train")
        test = split.where(F.col("split") == "test")
        long = train.select(F.explode(F.array(*[F.col(f) for f in FEATURES])).alias("v"))
        v = long.agg(F.var_pop("v")).first()[0]
        gamma = 1.0 / (len(FEATURES) * v) if v and v > 0 else 1.0
        model = fit_primal(train, FEATURES, "_y", HomogeneousPolyMap(len(FEATURES), 3, gamma), "hinge", SVC_C,
                           deltas=(0.5, 0.1, 0.02))
        scored = predict_frame(test.select(*FEATURES, LABEL), FEATURES, model, out="decision")
        pred = scored.select(LABEL, F.when(F.col("decision") > 0, 1).otherwise(0).alias("pred"))
        acc = pred.agg(metrics.accuracy(LABEL, "pred").alias("test_accuracy"), F.count(F.lit(1)).alias("n")).first()
        n_train = train.count()
    finally:
        split.unpersist()
    return spark.createDataFrame(
        [(int(n_train), int(acc["n"]), float(acc["test_accuracy"]))], "train_rows bigint, test_rows bigint, test_accuracy double"
    )
