"""The forecasting track: training set, splits, models and feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewise.operators import competitors, curves, forecast
from pricewise.plans.repricing import PricingRun
from pricewise.sources.schemas import DERIVED_SCHEMAS, columns

SPLIT_SCHEMA = StructType(DERIVED_SCHEMAS["training_dataset"].fields + columns("split string").fields)
PREDICTION_SCHEMA = columns(
    "product_id string, date date, units_sold_next_7_days bigint, prediction double"
)
NEXT_WEEK = columns(
    "product_id string, date date, price double, forecast_units double, forecast_units_up double"
)
BACKTEST = columns(
    "product_id string, date date, units_sold bigint, prediction double, mean_units double, train_days bigint"
)


class ForecastRun:
    """Staged forecasting tables over one input folder, sharing the pricing chain's daily sales."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.pricing = PricingRun(spark, root)
        self.workspace = self.pricing.workspace
        self._memo: dict[str, DataFrame] = {}

    def training(self) -> DataFrame:
        if "training" not in self._memo:
            i = self.pricing.inputs

            def build():
                return forecast.training_dataset(
                    self.pricing.daily_sales(), competitors.competitor_average(i.competitor_prices), i.stock_levels
                )

            table = self.workspace.stage("training_dataset", build, DERIVED_SCHEMAS["training_dataset"])
            dup = table.groupBy("product_id", "date").count().filter(F.col("count") > 1).limit(1).count()
            if dup:
                raise ValueError("training_dataset holds a product and date twice")
            self._memo["training"] = table
        return self._memo["training"]

    def ordered(self) -> DataFrame:
        if "ordered" not in self._memo:
            self._memo["ordered"] = self.workspace.stage(
                "ordered_split", lambda: forecast.ordered_split(self.training()), SPLIT_SCHEMA
            )
        return self._memo["ordered"]

    def random(self) -> DataFrame:
        return forecast.random_split(self.training())


def forecast_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the training_dataset table."""
    return ForecastRun(spark, root).training()


def forecast_ordered_split(spark: SparkSession, root: str) -> DataFrame:
    return ForecastRun(spark, root).ordered().select("product_id", "date", "split")


def forecast_random_split(spark: SparkSession, root: str) -> DataFrame:
    return ForecastRun(spark, root).random().select("product_id", "date", "split")


def _saved_model(run: ForecastRun, name: str, train: DataFrame, fit, load):
    """The saved model of these inputs; it is fitted and saved if there is none yet."""
    workspace, key = run.workspace, f"models/{name}"
    if not (workspace.reuse and workspace.is_done(key)):
        path = workspace.new_path(key)
        fit(train).save(path)
        workspace.commit(key, path)
    return load(workspace.latest_commit(key)["path"])


def _fit_and_score(run: ForecastRun, split: DataFrame, name: str, fit, load) -> DataFrame:
    """Fit on train rows, save and reload the model, write test predictions and score them."""
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")
    reloaded = _saved_model(run, name, train, fit, load)
    scored = reloaded.transform(forecast.assembled(test)).select(
        "product_id", "date", F.col(forecast.LABEL).cast("long").alias(forecast.LABEL), "prediction"
    )
    predictions = run.workspace.write(f"{name}_predictions", scored, PREDICTION_SCHEMA)
    metrics = forecast.regression_metrics(predictions)
    train_rows = train.count()
    return metrics.select(
        F.lit(train_rows).cast("long").alias("train_rows"),
        F.col("rows").alias("test_rows"),
        "r2",
        "mae",
        "mse",
    )


def forecast_linear_model(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares forecast on the time-ordered split; saved, reloaded and scored."""
    from pyspark.ml.regression import LinearRegressionModel

    run = ForecastRun(spark, root)
    return _fit_and_score(run, run.ordered(), "linear_forecast", forecast.linear_forecast_model, LinearRegressionModel.load)


def next_week_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Units each product sells next week at its price and at one 5% higher, by the saved linear model."""
    from pyspark.ml.regression import LinearRegressionModel

    run = ForecastRun(spark, root)
    train = run.ordered().filter(F.col("split") == "train")
    model = _saved_model(run, "linear_forecast", train, forecast.linear_forecast_model, LinearRegressionModel.load)
    i = run.pricing.inputs
    rows = forecast.demand_features(
        run.pricing.daily_sales(), competitors.competitor_average(i.competitor_prices), i.stock_levels
    )
    return run.workspace.write("next_week_forecast", forecast.next_week(rows, model), NEXT_WEEK)


def demand_curve_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Error per product of curves fitted on earlier sales, over the later sales they never saw."""
    run = PricingRun(spark, root)
    split = forecast.ordered_split(run.daily_sales())
    predictions = run.workspace.write("demand_curve_backtest", curves.predict_later_sales(split), BACKTEST)
    return curves.backtest_report(predictions)


def forecast_forest_model(spark: SparkSession, root: str) -> DataFrame:
    """Seeded random-forest forecast on the hashed random split; saved, reloaded and scored."""
    from pyspark.ml.regression import RandomForestRegressionModel

    run = ForecastRun(spark, root)
    return _fit_and_score(run, run.random(), "forest_forecast", forecast.forest_forecast_model, RandomForestRegressionModel.load)


def coefficient_ranking(spark: SparkSession, root: str) -> DataFrame:
    run = ForecastRun(spark, root)
    model = forecast.linear_forecast_model(run.ordered().filter(F.col("split") == "train"))
    return forecast.coefficient_ranking(spark, list(model.coefficients))


def mean_baseline(spark: SparkSession, root: str) -> DataFrame:
    return forecast.mean_baseline(ForecastRun(spark, root).ordered())


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    return forecast.standardize(ForecastRun(spark, root).ordered())


def feature_describe(spark: SparkSession, root: str) -> DataFrame:
    return forecast.feature_describe(ForecastRun(spark, root).training())


def feature_quartiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return forecast.feature_quartiles_approx(ForecastRun(spark, root).training())


def feature_correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    return forecast.feature_correlation_matrix(ForecastRun(spark, root).training())

