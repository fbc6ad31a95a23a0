"""Revenue impact of a pricing run and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions import round_exact, round_float, safe_div, stable_avg, stable_sum
from pricewise.operators.catalog import category_code
from pricewise.operators.ordering import ranked_top, with_global_position
from pricewise.operators.pricing import weekly_demand
from pricewise.settings import DEFAULT_RULES, PricingRules

DECISIONS = {"increase": "increases", "decrease": "decreases", "hold": "holds"}

IMPACT_COLUMNS = [
    "product_id", "current_price", "optimal_price", "predicted_demand", "optimal_revenue",
    "decision", "demand_signal", "inventory_signal", "competition_signal", "risk_signal",
    "base_demand", "old_revenue", "new_revenue", "revenue_change", "revenue_change_pct",
    "price_change_pct",
]


def revenue_impact(
    recs: DataFrame, latest: DataFrame, curves: DataFrame, rules: PricingRules = DEFAULT_RULES
) -> DataFrame:
    """Old and new weekly revenue per recommended product, and the changes.

    Old revenue prices the rounded current price on the same curve (or
    ``price * base_demand * days`` without one); new revenue is the rounded
    optimal price times the rounded predicted demand. Both come from the
    fitted curve, so the lift is a model estimate, not an observed gain.
    Percentages are rounded NumPy-style to 2 decimals.
    """
    cp = F.col("current_price")
    joined = (
        recs.join(latest.select("product_id", "base_demand"), "product_id", "inner")
        .join(curves.select("product_id", "a", "b", F.lit(True).alias("_has_curve")), "product_id", "left")
    )
    old = F.when(
        F.col("_has_curve").isNotNull(), cp * weekly_demand(cp, F.col("a"), F.col("b"), rules)
    ).otherwise(cp * F.col("base_demand") * F.lit(float(rules.horizon_days)))
    with_rev = joined.withColumns(
        {
            "old_revenue": old,
            "new_revenue": F.col("optimal_price") * F.col("predicted_demand"),
        }
    ).withColumn("revenue_change", F.col("new_revenue") - F.col("old_revenue"))
    old_or_one = F.when(F.col("old_revenue") == 0, F.lit(1.0)).otherwise(F.col("old_revenue"))
    pct = F.col("revenue_change") / old_or_one * F.lit(100.0)
    price_pct = safe_div(F.col("optimal_price") - cp, cp) * F.lit(100.0)
    return with_rev.withColumns(
        {
            "revenue_change_pct": round_float(pct, 2),
            "price_change_pct": round_float(price_pct, 2),
        }
    ).select(*IMPACT_COLUMNS)


def revenue_kpis(impact: DataFrame) -> DataFrame:
    """Headline of a run: revenue before and after, the lift and decision counts.

    Sums are exact and order-independent; the lift is a ratio of sums.
    """
    sums = impact.agg(
        F.count(F.lit(1)).alias("products"),
        stable_sum("old_revenue").alias("old_revenue"),
        stable_sum("new_revenue").alias("new_revenue"),
        F.count_if(F.col("decision") == "increase").alias("increases"),
        F.count_if(F.col("decision") == "decrease").alias("decreases"),
        F.count_if(F.col("decision") == "hold").alias("holds"),
    )
    change = F.col("new_revenue") - F.col("old_revenue")
    return sums.select(
        "products",
        "old_revenue",
        "new_revenue",
        change.alias("revenue_change"),
        F.when(F.col("old_revenue") != 0, change / F.col("old_revenue") * F.lit(100.0)).alias("lift_pct"),
        "increases",
        "decreases",
        "holds",
    )


def decision_distribution(recs: DataFrame) -> DataFrame:
    """Products per decision and their share of all products, largest first."""
    counts = recs.groupBy("decision").agg(F.count(F.lit(1)).alias("products"))
    total = F.sum("products").over(Window.partitionBy())
    return counts.select(
        "decision", "products", (F.col("products") / total).alias("share")
    ).orderBy(F.col("products").desc(), F.col("decision").asc())


def category_impact(impact: DataFrame, catalog_products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Revenue effect and decisions per product category.

    Codes that differ in case, outer white space, or a blank for ``_`` are one category.
    It has its English name where there is one, else its code; products without a code or
    missing from the catalogue are ``uncategorised``. The names are a small fixed table.
    """
    codes = catalog_products.select("product_id", category_code("product_category_name").alias("code"))
    names = category_names.groupBy(category_code("product_category_name").alias("code")).agg(
        F.min("product_category_name_english").alias("name")
    )
    named = impact.join(codes, "product_id", "left").join(F.broadcast(names), "code", "left")
    sums = named.groupBy(F.coalesce("name", "code", F.lit("uncategorised")).alias("category")).agg(
        F.count(F.lit(1)).alias("products"),
        stable_sum("old_revenue").alias("old_revenue"),
        stable_sum("new_revenue").alias("new_revenue"),
        *[F.count_if(F.col("decision") == d).alias(name) for d, name in DECISIONS.items()],
    )
    change = F.col("new_revenue") - F.col("old_revenue")
    return sums.select(
        "category", "products", "old_revenue", "new_revenue", change.alias("revenue_change"),
        (safe_div(change, F.col("old_revenue")) * 100).alias("lift_pct"), *DECISIONS.values(),
    )


def stock_cover(recs: DataFrame, stock_levels: DataFrame, rules: PricingRules = DEFAULT_RULES) -> DataFrame:
    """Whether stock serves the demand that each recommended price is expected to create.

    Everything about stock is NULL where it is unknown; a stock of 0 is known.
    """
    demand, stock = F.col("predicted_demand"), F.col("current_stock")
    short = F.when(stock.isNotNull(), F.greatest(demand - stock, F.lit(0.0)))
    return recs.join(stock_levels.select("product_id", "current_stock"), "product_id", "left").select(
        "product_id", "decision", "optimal_price", "predicted_demand", "current_stock",
        safe_div(rules.horizon_days * stock.cast("double"), demand).alias("days_of_cover"),
        short.alias("short_units"),
        (short * F.col("optimal_price")).alias("revenue_at_risk"),
    )


def recommendation_summary(recs: DataFrame) -> DataFrame:
    """Products priced, mean predicted demand (2 dp) and mean price change in percent."""
    change = safe_div(F.col("optimal_price") - F.col("current_price"), F.col("current_price")) * F.lit(100.0)
    means = recs.agg(
        F.count(F.lit(1)).alias("products"),
        stable_avg("predicted_demand").alias("demand"),
        F.avg(change).alias("avg_price_change_pct"),
    )
    return means.select("products", round_exact("demand", 2).alias("avg_predicted_demand"), "avg_price_change_pct")


def revenue_movers(impact: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` largest revenue changes and the ``k`` lowest, whatever their sign."""
    cols = ["product_id", "current_price", "optimal_price", "price_change_pct", "revenue_change"]
    base = impact.select(*cols)
    gains = ranked_top(base, [F.col("revenue_change").desc(), F.col("product_id").asc()], k)
    losses = ranked_top(base, [F.col("revenue_change").asc(), F.col("product_id").asc()], k)
    out = ["side", "rank"] + cols
    return gains.withColumn("side", F.lit("gain")).select(*out).unionByName(
        losses.withColumn("side", F.lit("loss")).select(*out)
    )


def demand_extremes(recs: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest and ``k`` lowest predicted weekly demands."""
    base = recs.select("product_id", "predicted_demand")
    high = ranked_top(base, [F.col("predicted_demand").desc(), F.col("product_id").asc()], k)
    low = ranked_top(base, [F.col("predicted_demand").asc(), F.col("product_id").asc()], k)
    out = ["side", "rank", "product_id", "predicted_demand"]
    return high.withColumn("side", F.lit("high")).select(*out).unionByName(
        low.withColumn("side", F.lit("low")).select(*out)
    )


def price_change_ranking(impact: DataFrame) -> DataFrame:
    """Every product by rising price change, marked up, down or flat."""
    pct = F.col("price_change_pct")
    direction = F.when(pct > 0, "up").when(pct < 0, "down").otherwise("flat")
    ranked = with_global_position(
        impact.select("product_id", "price_change_pct"),
        [F.col("price_change_pct").asc(), F.col("product_id").asc()],
    )
    return ranked.select("position", "product_id", "price_change_pct", direction.alias("direction"))


REPORT_COLUMNS = [
    "product_id", "current_price", "optimal_price", "price_change_pct", "predicted_demand",
    "optimal_revenue", "old_revenue", "new_revenue", "revenue_change", "revenue_change_pct",
    "decision", "demand_signal", "inventory_signal", "competition_signal", "risk_signal",
]


def impact_report(impact: DataFrame) -> DataFrame:
    """The full impact table by falling revenue change, each product a gain or a loss."""
    outcome = F.when(F.col("revenue_change") >= 0, "gain").otherwise("loss")
    ranked = with_global_position(
        impact.select(*REPORT_COLUMNS),
        [F.col("revenue_change").desc(), F.col("product_id").asc()],
    )
    return ranked.select("position", *REPORT_COLUMNS, outcome.alias("outcome"))


def revenue_loss_check(impact: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Products whose recommended price loses more than ``tolerance`` of weekly revenue."""
    return impact.filter(F.col("revenue_change") < -tolerance).select(
        "product_id", "current_price", "optimal_price", "revenue_change"
    )


DETAIL_COLUMNS = [
    "product_id", "current_price", "optimal_price", "price_change_pct", "predicted_demand",
    "optimal_revenue", "revenue_change", "revenue_change_pct", "demand_signal",
    "inventory_signal", "competition_signal", "risk_signal",
]


def product_detail(impact: DataFrame, chosen: DataFrame) -> DataFrame:
    """Impact rows of the chosen product ids (exact matches only)."""
    ids = chosen.select("product_id").filter(F.col("product_id").isNotNull())
    return impact.join(ids, "product_id", "left_semi").select(*DETAIL_COLUMNS)
