"""The forecasting track: demand features, a next-week label, splits, models and statistics.

Windows run per product ordered by date over one row per product and day, so
"seven rows" are the product's seven adjacent sales days. Models are Spark
ML estimators whose sufficient statistics or tree splits are aggregated
across executors; no training rows are gathered on the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import round_float, safe_div, stable_avg
from pricewise.operators.features import day_on_day_elasticity
from pricewise.operators.ordering import with_global_position, with_running_total
from pricewise.sources.checkpoints import checkpoint_root

FEATURES = ["units_sold", "price", "price_elasticity", "inventory_velocity", "price_gap", "demand_trend"]
LABEL = "units_sold_next_7_days"
DESCRIBED = ["price", "price_elasticity", "inventory_velocity", "price_gap", "demand_trend"]
SAME_PRICE = 1e-12
CORRELATED = DESCRIBED + [LABEL]
# Fixed, since the trees depend on how rows are dealt out and must not change with the cluster.
FOREST_PARTITIONS = 32


def training_dataset(
    daily: DataFrame, competitor_avg: DataFrame, stock_levels: DataFrame, window_rows: int = 7
) -> DataFrame:
    """The rows of ``demand_features`` that have every feature and the label."""
    return demand_features(daily, competitor_avg, stock_levels, window_rows).dropna(subset=FEATURES + [LABEL])


def demand_features(
    daily: DataFrame, competitor_avg: DataFrame, stock_levels: DataFrame, window_rows: int = 7
) -> DataFrame:
    """Six demand features per product and day with next-week units as the label.

    ``price_gap`` uses the all-time competitor average (NULL without one);
    ``inventory_velocity`` is the trailing mean units over current stock
    (stock 0 counts as 1), rounded to 3 decimals; elasticity and demand trend
    are 0 where undefined. A mean price that moves by less than ``SAME_PRICE`` of
    itself did not change; dividing by such a difference would give huge elasticities.
    The label sums the next ``window_rows`` rows and is NULL unless all exist.
    """
    n = window_rows
    w = Window.partitionBy("product_id").orderBy("date")
    trailing = w.rowsBetween(-(n - 1), 0)
    ahead = w.rowsBetween(1, n)
    rows = (
        daily.select("product_id", "date", "units_sold", "price")
        .join(competitor_avg.select("product_id", "competitor_price"), "product_id", "left")
        .join(stock_levels.select("product_id", "current_stock"), "product_id", "left")
    )
    units = F.col("units_sold").cast("double")
    before = F.lag("price").over(w)
    same_price = F.abs(F.col("price") - before) <= F.lit(SAME_PRICE) * before
    stats = rows.select(
        "product_id",
        "date",
        "units_sold",
        "price",
        "competitor_price",
        "current_stock",
        F.avg("units_sold").over(trailing).alias("_r7"),
        F.lag(units).over(w).alias("_u0"),
        F.when(same_price, F.col("price")).otherwise(before).alias("_p0"),
        F.count("units_sold").over(ahead).alias("_ahead_rows"),
        F.sum("units_sold").over(ahead).alias("_ahead_units"),
    )
    stock = F.when(F.col("current_stock") == 0, F.lit(1)).otherwise(F.col("current_stock"))
    with_trend = stats.withColumn("_r7_prev", F.lag("_r7").over(w))
    return with_trend.select(
        "product_id",
        "date",
        "units_sold",
        "price",
        F.coalesce(
            day_on_day_elasticity(units, F.col("price"), F.col("_u0"), F.col("_p0"), None), F.lit(0.0)
        ).alias("price_elasticity"),
        round_float(safe_div(F.col("_r7"), stock.cast("double")), 3).alias("inventory_velocity"),
        (F.col("price") - F.col("competitor_price")).alias("price_gap"),
        F.coalesce(safe_div(F.col("_r7") - F.col("_r7_prev"), F.col("_r7_prev")), F.lit(0.0)).alias(
            "demand_trend"
        ),
        F.when(F.col("_ahead_rows") == n, F.col("_ahead_units")).alias(LABEL),
    )


def ordered_split(df: DataFrame, train_fraction: float = 0.7) -> DataFrame:
    """``split`` = train for the first ``floor(n * fraction)`` rows by date, then product, else test.

    Counts per date say on which date the cut falls; only that date's rows are put in order
    to find the last product before it, so the table itself is never sorted.
    """
    by_date = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    dates = df.groupBy("date").agg(F.count("*").alias("n"))
    size = dates.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    wanted = int(size * train_fraction)
    earlier = dates.withColumn("earlier", F.coalesce(F.sum("n").over(by_date), F.lit(0)))
    cut = earlier.where((F.col("earlier") < wanted) & (F.col("earlier") + F.col("n") >= wanted)).first()
    if cut is None:
        return df.withColumn("split", F.lit("test"))
    ranked = with_global_position(df.where(F.col("date") == F.lit(cut["date"])).select("product_id"), [F.asc("product_id")])
    last = ranked.where(F.col("position") == wanted - cut["earlier"]).first()["product_id"]
    train = (F.col("date") < F.lit(cut["date"])) | ((F.col("date") == F.lit(cut["date"])) & (F.col("product_id") <= F.lit(last)))
    return df.withColumn("split", F.when(train, F.lit("train")).otherwise(F.lit("test")))


def random_split(df: DataFrame, test_fraction: float = 0.2, seed: int = 42, keys=("product_id", "date")) -> DataFrame:
    """``split`` from a seeded hash of the row key: repeatable on any cluster layout."""
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])
    u = h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return df.withColumn("split", F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train")))


def regression_metrics(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: rows, r2 (NULL for a constant label), mean absolute and squared error."""
    y = F.col(label).cast("double")
    err = y - F.col(prediction)
    agg = predictions.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_ss_res"),
        (F.var_pop(y) * F.count(y)).alias("_ss_tot"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )
    return agg.select(
        "rows",
        F.when(F.col("_ss_tot") > 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
        "mae",
        "mse",
    )


def assembled(df: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler

    return VectorAssembler(inputCols=features, outputCol="features").transform(
        df.withColumn(LABEL, F.col(LABEL).cast("double"))
    )


def linear_forecast_model(train: DataFrame, features: list[str] = FEATURES):
    """Ordinary least squares with an intercept, solved from the normal equations."""
    from pyspark.ml.regression import LinearRegression

    lr = LinearRegression(
        featuresCol="features",
        labelCol=LABEL,
        solver="normal",
        regParam=0.0,
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
    )
    return lr.fit(assembled(train, features))


def forest_forecast_model(
    train: DataFrame, features: list[str] = FEATURES, trees: int = 100, seed: int = 42, max_depth: int = 12
):
    """A seeded regression forest; every split considers all features.

    Bagging draws per row in partition order, so the rows are first spread by
    a hash of their key with a fixed order inside each partition: the same
    data then gives the same forest on any run, and every core takes part
    in each tree level's statistics pass. The prepared rows are cached for
    the training passes and released afterwards.
    """
    from pyspark.ml.regression import RandomForestRegressor

    spark = train.sparkSession
    checkpoint_root(spark)
    prepared = assembled(
        train.repartition(FOREST_PARTITIONS, "product_id", "date").sortWithinPartitions("product_id", "date"), features
    ).persist()

    rf = RandomForestRegressor(
        featuresCol="features",
        labelCol=LABEL,
        numTrees=trees,
        featureSubsetStrategy="all",
        maxDepth=max_depth,
        seed=seed,
        cacheNodeIds=True,
    )
    try:
        return rf.fit(prepared)
    finally:
        prepared.unpersist()


def coefficient_ranking(spark, coefficients: list[float], features: list[str] = FEATURES) -> DataFrame:
    """Features by falling absolute coefficient, ties by feature name."""
    rows = spark.createDataFrame(
        list(zip(features, [float(c) for c in coefficients])), "feature string, coefficient double"
    )
    w = Window.orderBy(F.abs("coefficient").desc(), F.col("feature").asc())
    return rows.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "coefficient")


def mean_baseline(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Score of predicting the train mean for every test row."""
    y = F.col(label).cast("double")
    m = split.filter(F.col("split") == "train").agg(F.avg(y).alias("m")).first()["m"]
    test = split.filter(F.col("split") == "test")
    mean = F.lit(m).cast("double")
    agg = test.agg(
        F.sum((y - mean) * (y - mean)).alias("_ss_res"),
        (F.var_pop(y) * F.count(y)).alias("_ss_tot"),
        F.avg(F.abs(y - mean)).alias("mae"),
    )
    return agg.select(
        mean.alias("train_mean"),
        F.when(F.col("_ss_tot") > 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")).alias("r2"),
        "mae",
    )


def standardize(split: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Z-scores from train-row means and population deviations (0 counts as 1).

    The twelve statistics are one aggregate over the train rows, read back as
    literals, so applying them is a narrow projection over all rows.
    """
    train = split.filter(F.col("split") == "train")
    aggs = []
    for f in features:
        aggs += [F.avg(F.col(f).cast("double")).alias(f"m_{f}"), F.stddev_pop(F.col(f).cast("double")).alias(f"s_{f}")]
    stats = train.agg(*aggs).first()
    cols = []
    for f in features:
        mean, dev = stats[f"m_{f}"], stats[f"s_{f}"]
        dev = 1.0 if dev is None or dev == 0 else dev
        cols.append(((F.col(f).cast("double") - F.lit(mean)) / F.lit(dev)).alias(f"z_{f}"))
    return split.select("product_id", "date", "split", *cols)


def _long_format(df: DataFrame, columns: list[str]) -> DataFrame:
    stack = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    return df.select(stack.alias("kv")).select("kv.feature", "kv.value").filter(F.col("value").isNotNull())


def feature_describe(df: DataFrame, columns: list[str] = DESCRIBED) -> DataFrame:
    """Count, mean, sample deviation, extremes and exact linearly interpolated quartiles.

    Equal values are counted before they are put in order, so a value that fills most of a
    column is one row. Running counts over the ordered values then tell which value lies at
    a position, and only the few that quartiles need are joined.
    """
    long = _long_format(df, columns)
    summary = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"),
        stable_avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    counted = long.groupBy("feature", "value").agg(F.count("*").alias("n"))
    running = with_running_total(counted, [F.asc("feature"), F.asc("value")], "n", "upto")
    starts = Window.orderBy("feature").rowsBetween(Window.unboundedPreceding, -1)
    quartiles = F.explode(F.array(*[F.lit(q) for q in (0.25, 0.5, 0.75)])).alias("q")
    wanted = (
        summary.select("feature", "count", F.coalesce(F.sum("count").over(starts), F.lit(0)).alias("start"))
        .select("feature", "count", "start", quartiles)
        .withColumn("h", (F.col("count") - 1) * F.col("q"))
        .withColumn("k", F.floor("h"))
    )
    ends = wanted.select(F.col("feature").alias("of"), "q", (F.col("h") - F.col("k")).alias("frac"), F.explode(F.array(
        F.struct(F.lit("low").alias("end"), (F.col("start") + F.col("k")).alias("at")),
        F.struct(F.lit("high").alias("end"), (F.col("start") + F.least(F.col("k") + 1, F.col("count") - 1)).alias("at")),
    )).alias("e"))
    holds = (F.col("feature") == F.col("of")) & (F.col("e.at") < F.col("upto")) & (F.col("e.at") >= F.col("upto") - F.col("n"))
    found = running.join(F.broadcast(ends), holds).groupBy("feature", "q", "frac").agg(
        F.max(F.when(F.col("e.end") == "low", F.col("value"))).alias("_v_lo"),
        F.max(F.when(F.col("e.end") == "high", F.col("value"))).alias("_v_hi"),
    )
    quantiles = (
        found.select("feature", "q", (F.col("_v_lo") + F.col("frac") * (F.col("_v_hi") - F.col("_v_lo"))).alias("v"))
        .groupBy("feature")
        .agg(
            F.max(F.when(F.col("q") == 0.25, F.col("v"))).alias("p25"),
            F.max(F.when(F.col("q") == 0.5, F.col("v"))).alias("p50"),
            F.max(F.when(F.col("q") == 0.75, F.col("v"))).alias("p75"),
        )
    )
    return summary.join(quantiles, "feature", "left").select(
        "feature", "count", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def feature_quartiles_approx(df: DataFrame, columns: list[str] = DESCRIBED, accuracy: int = 10000) -> DataFrame:
    """Exact counts and approximate quartiles (rank error about 1/accuracy) in one pass."""
    long = _long_format(df, columns)
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_q"),
    ).select("feature", "count", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


def feature_correlation_matrix(df: DataFrame, columns: list[str] = CORRELATED) -> DataFrame:
    """Pearson r for every ordered pair of columns (diagonal included) in one aggregate pass.

    Each unordered pair is computed once and emitted both ways, so the
    matrix is exactly symmetric; r is NULL when either column is constant.
    """
    cast = {c: F.col(c).cast("double") for c in columns}
    aggs = [F.stddev_samp(cast[c]).alias(f"sd_{c}") for c in columns]
    pairs = list(combinations(columns, 2))
    aggs += [F.covar_samp(cast[a], cast[b]).alias(f"cov_{a}__{b}") for a, b in pairs]
    stats = df.agg(*aggs)
    entries = []
    for c in columns:
        sd = F.col(f"sd_{c}")
        entries.append(F.struct(F.lit(c).alias("col_a"), F.lit(c).alias("col_b"), F.when(sd > 0, F.lit(1.0)).alias("r")))
    for a, b in pairs:
        r = F.try_divide(F.col(f"cov_{a}__{b}"), F.col(f"sd_{a}") * F.col(f"sd_{b}"))
        r = F.when((F.col(f"sd_{a}") > 0) & (F.col(f"sd_{b}") > 0), r)
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.alias("r")))
        entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), r.alias("r")))
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.col_a", "e.col_b", "e.r")


def next_week(rows: DataFrame, model, price_change: float = 0.05) -> DataFrame:
    """Forecast for the last sales day of each product, at its price and at a changed one.

    ``rows`` are ``demand_features``. Another price changes the gap to competitors by as
    much and leaves the other features alone. Products whose last day lacks a feature are
    left out. Both forecasts are made on the same row, so the features are computed once.
    """
    last = rows.groupBy("product_id").agg(F.max_by(F.struct("date", *FEATURES), "date").alias("r")).select(
        "product_id", "r.*"
    ).dropna(subset=FEATURES)

    def with_forecast(df: DataFrame, name: str) -> DataFrame:
        return model.transform(assembled(df.withColumn(LABEL, F.lit(0)))).drop("features").withColumnRenamed("prediction", name)

    now = with_forecast(last.withColumn("price_now", F.col("price")), "forecast_units")
    more = F.col("price") * F.lit(price_change)
    changed = now.withColumns({"price": F.col("price") + more, "price_gap": F.col("price_gap") + more})
    return with_forecast(changed, "forecast_units_up").select(
        "product_id", "date", F.col("price_now").alias("price"), "forecast_units", "forecast_units_up"
    )
