"""Spark schemas of the raw input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
    "boolean": BooleanType(),
}


def columns(spec: str) -> StructType:
    """A schema from ``"name type, name type, ..."`` using the engine's column types."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

# Raw inputs, as delivered by the order, catalogue, scraping and stock feeds.
INPUT_SCHEMAS: dict[str, StructType] = {
    "order_lines": columns(
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double"
    ),
    "purchase_orders": columns(
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
        "recorded_at timestamp_ntz"
    ),
    "catalog_products": columns(
        "product_id string, product_category_name string, product_name string, "
        "product_description string, product_photos_qty bigint, product_weight_g bigint, "
        "listed_at timestamp_ntz"
    ),
    "category_names": columns(
        "product_category_name string, product_category_name_english string"
    ),
    "competitor_prices": columns(
        "intel_id bigint, product_id string, competitor_price double, timestamp timestamp_ntz"
    ),
    "stock_levels": columns(
        "product_id string, current_stock bigint, base_cost double, updated_at timestamp_ntz"
    ),
    "price_requests": columns(
        "request_id bigint, product_id string, current_price double, requested_at timestamp_ntz"
    ),
}

# Tables written by the jobs.
DERIVED_SCHEMAS: dict[str, StructType] = {
    "daily_sales": columns(
        "product_id string, date date, units_sold bigint, price double, promotion_status string"
    ),
    "sales_history": columns(
        "sale_id bigint, date date, product_id string, units_sold bigint, price double, "
        "promotion_status string"
    ),
    "competitor_intelligence": columns(
        "intel_id bigint, product_id string, competitor_price double, timestamp timestamp_ntz"
    ),
    "inventory_cost": columns(
        "product_id string, current_stock bigint, base_cost double"
    ),
    "pricing_base": columns(
        "product_id string, date date, price double, units_sold bigint, "
        "competitor_price double, cost_price double"
    ),
    "demand_curves": columns(
        "product_id string, a double, b double, r2 double, avg_price double, "
        "base_demand double, is_fallback boolean"
    ),
    "pricing_features": columns(
        "product_id string, date date, cost_price double, price double, avg_price double, "
        "base_demand double, price_ratio double, price_elasticity double, price_gap double"
    ),
    "recommendations": columns(
        "product_id string, current_price double, optimal_price double, predicted_demand double, "
        "optimal_revenue double, decision string, demand_signal string, inventory_signal string, "
        "competition_signal string, risk_signal string"
    ),
    "revenue_impact": columns(
        "product_id string, current_price double, optimal_price double, predicted_demand double, "
        "optimal_revenue double, decision string, demand_signal string, inventory_signal string, "
        "competition_signal string, risk_signal string, base_demand double, old_revenue double, "
        "new_revenue double, revenue_change double, revenue_change_pct double, "
        "price_change_pct double"
    ),
    "training_dataset": columns(
        "product_id string, date date, units_sold bigint, price double, price_elasticity double, "
        "inventory_velocity double, price_gap double, demand_trend double, "
        "units_sold_next_7_days bigint"
    ),
}
