"""DuckDB statements that state what the jobs return, used to test them.

Each statement reads the raw input tables registered as views under their own
names (``order_lines``, ``purchase_orders``, ...). Common steps are shared
as CTE fragments. Python-style rounding is ``printf('%.2f', x)::DOUBLE``
(formatting rounds the exact binary value, ties to even) and NumPy-style
rounding is ``round_even(x * 100, 0) / 100``; means of doubles use the
compensated ``fsum`` so they agree with the engine's exactly rounded sums.
"""

from __future__ import annotations

CURRENT_ORDER_TIMES = """
current_orders AS (
    SELECT order_id, order_purchase_timestamp AS purchase_ts
    FROM purchase_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) = 1
)"""

DAILY_SALES_BODY = """
counted_lines AS (
    SELECT DISTINCT order_id, order_item_id, product_id, price
    FROM order_lines
    WHERE product_id IS NOT NULL AND price IS NOT NULL AND price > 0
),
daily_sales AS (
    SELECT l.product_id, CAST(c.purchase_ts AS DATE) AS date,
           count(*)::BIGINT AS units_sold, greatest(min(l.price), least(max(l.price), fsum(l.price ORDER BY l.price) / count(*))) AS price, 'no' AS promotion_status
    FROM counted_lines l JOIN current_orders c USING (order_id)
    WHERE c.purchase_ts IS NOT NULL
    GROUP BY 1, 2
)"""

DAILY_SALES_CTE = CURRENT_ORDER_TIMES + "," + DAILY_SALES_BODY

COMPETITOR_AVERAGE_CTE = """
competitor_average AS (
    SELECT product_id,
           CASE WHEN count(competitor_price) > 0
                THEN greatest(min(competitor_price), least(max(competitor_price), fsum(competitor_price ORDER BY competitor_price) / count(competitor_price))) END AS competitor_price
    FROM competitor_prices GROUP BY product_id
)"""

PRICING_BASE_CTE = DAILY_SALES_CTE + "," + COMPETITOR_AVERAGE_CTE + """,
pricing_base AS (
    SELECT d.product_id, d.date, d.price, d.units_sold,
           coalesce(c.competitor_price, d.price) AS competitor_price,
           coalesce(s.base_cost, d.price * 0.6::DOUBLE) AS cost_price
    FROM daily_sales d
    LEFT JOIN competitor_average c USING (product_id)
    LEFT JOIN stock_levels s USING (product_id)
)"""

PRICING_FEATURES_CTE = PRICING_BASE_CTE + """,
base_means AS (
    SELECT product_id, greatest(min(price), least(max(price), fsum(price ORDER BY price) / count(price))) AS avg_price, avg(units_sold) AS base_demand
    FROM pricing_base GROUP BY product_id
),
base_windows AS (
    SELECT b.*, m.avg_price, m.base_demand,
           lag(b.units_sold::DOUBLE) OVER (PARTITION BY b.product_id ORDER BY b.date) AS u0,
           lag(b.price) OVER (PARTITION BY b.product_id ORDER BY b.date) AS p0
    FROM pricing_base b JOIN base_means m USING (product_id)
),
pricing_features AS (
    SELECT product_id, date, cost_price, price, avg_price, base_demand,
           price / avg_price AS price_ratio,
           CASE WHEN u0 IS NULL OR u0 = 0 OR price = p0 THEN NULL
                ELSE greatest(-10.0::DOUBLE, least(10.0::DOUBLE,
                     ((units_sold - u0) / u0) / ((price - p0) / p0))) END AS price_elasticity,
           price - competitor_price AS price_gap
    FROM base_windows
    WHERE NOT (u0 IS NULL OR u0 = 0 OR price = p0)
)"""

LATEST_FEATURES_CTE = PRICING_FEATURES_CTE + """,
latest_features AS (
    SELECT product_id, max(date) AS date,
           arg_max(cost_price, date) AS cost_price, arg_max(price, date) AS price,
           arg_max(avg_price, date) AS avg_price, arg_max(base_demand, date) AS base_demand,
           arg_max(price_ratio, date) AS price_ratio, arg_max(price_elasticity, date) AS price_elasticity,
           arg_max(price_gap, date) AS price_gap
    FROM pricing_features GROUP BY product_id
)"""

DATED_ORDER_ITEMS_SQL = "WITH " + CURRENT_ORDER_TIMES + """
SELECT l.order_id, l.order_item_id, l.product_id, l.price, CAST(c.purchase_ts AS DATE) AS date
FROM order_lines l JOIN current_orders c USING (order_id)
"""

DAILY_SALES_SQL = "WITH " + DAILY_SALES_CTE + "\nSELECT * FROM daily_sales"

PRODUCT_BASELINES_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT product_id, avg(units_sold) AS base_demand, greatest(min(price), least(max(price), fsum(price ORDER BY price) / count(price))) AS avg_price
FROM daily_sales GROUP BY product_id
"""

COMPETITOR_AVERAGE_SQL = "WITH " + COMPETITOR_AVERAGE_CTE + "\nSELECT * FROM competitor_average"

PRICING_BASE_SQL = "WITH " + PRICING_BASE_CTE + "\nSELECT * FROM pricing_base"

PRICING_FEATURES_SQL = "WITH " + PRICING_FEATURES_CTE + "\nSELECT * FROM pricing_features"

LATEST_FEATURES_SQL = "WITH " + LATEST_FEATURES_CTE + "\nSELECT * FROM latest_features"

PRODUCT_CATALOG_SQL = "WITH " + PRICING_FEATURES_CTE + """
SELECT DISTINCT product_id FROM pricing_features ORDER BY product_id
"""

SIGNAL_AUDIT_SQL = "WITH " + LATEST_FEATURES_CTE + """,
signals AS (
    SELECT product_id, base_demand, price_ratio, price_gap, price_elasticity,
           CASE WHEN base_demand > 90 THEN 'high_demand' WHEN base_demand < 55 THEN 'low_demand'
                ELSE 'normal_demand' END AS demand_signal,
           CASE WHEN price_ratio < 0.93 THEN 'increase_price' WHEN price_ratio > 1.07 THEN 'lower_price'
                ELSE 'hold_price' END AS inventory_signal,
           CASE WHEN price_gap > 3 THEN 'lower_price' WHEN price_gap < -3 THEN 'raise_price'
                ELSE 'maintain' END AS competition_signal,
           CASE WHEN price_elasticity < -1.5 THEN 'high_risk' WHEN price_elasticity < -0.8 THEN 'medium_risk'
                ELSE 'low_risk' END AS risk_signal
    FROM latest_features
),
ranges AS (
    SELECT *,
        greatest(0.80::DOUBLE,
            CASE WHEN demand_signal = 'high_demand' THEN 0.95::DOUBLE ELSE 0.80::DOUBLE END,
            CASE WHEN inventory_signal = 'increase_price' THEN 0.95::DOUBLE ELSE 0.80::DOUBLE END,
            CASE WHEN competition_signal = 'raise_price' THEN 0.95::DOUBLE ELSE 0.80::DOUBLE END,
            CASE WHEN risk_signal = 'high_risk' THEN 0.90::DOUBLE
                 WHEN risk_signal = 'medium_risk' THEN 0.85::DOUBLE ELSE 0.80::DOUBLE END) AS lo0,
        least(1.20::DOUBLE,
            CASE WHEN demand_signal = 'low_demand' THEN 1.05::DOUBLE ELSE 1.20::DOUBLE END,
            CASE WHEN inventory_signal = 'lower_price' THEN 1.00::DOUBLE ELSE 1.20::DOUBLE END,
            CASE WHEN competition_signal = 'lower_price' THEN 1.00::DOUBLE ELSE 1.20::DOUBLE END,
            CASE WHEN risk_signal = 'high_risk' THEN 1.10::DOUBLE
                 WHEN risk_signal = 'medium_risk' THEN 1.15::DOUBLE ELSE 1.20::DOUBLE END) AS hi0
    FROM signals
)
SELECT product_id, base_demand, price_ratio, price_gap, price_elasticity,
       demand_signal, inventory_signal, competition_signal, risk_signal,
       CASE WHEN lo0 >= hi0 THEN 0.97::DOUBLE ELSE printf('%.2f', lo0)::DOUBLE END AS lo,
       CASE WHEN lo0 >= hi0 THEN 1.03::DOUBLE ELSE printf('%.2f', hi0)::DOUBLE END AS hi
FROM ranges
"""

PRICE_LIMITS_SQL = "WITH " + LATEST_FEATURES_CTE + """
SELECT product_id, price, cost_price,
       greatest(cost_price * 1.08::DOUBLE, price * 0.9::DOUBLE) AS floor_price,
       price * 1.2::DOUBLE AS ceiling_price
FROM latest_features
"""

UNKNOWN_REQUESTS_SQL = "WITH " + LATEST_FEATURES_CTE + """
SELECT r.request_id, r.product_id, r.current_price, r.requested_at
FROM price_requests r
WHERE r.product_id IS NULL OR r.product_id NOT IN (SELECT product_id FROM latest_features)
"""

MIN_HISTORY_PRODUCTS_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT product_id, count(DISTINCT date)::BIGINT AS sales_days
FROM daily_sales GROUP BY product_id HAVING count(DISTINCT date) >= 60
"""

TOP_PRODUCTS_BY_UNITS_SQL = "WITH " + DAILY_SALES_CTE + """,
totals AS (
    SELECT product_id, sum(units_sold)::BIGINT AS total_units
    FROM daily_sales GROUP BY product_id HAVING count(DISTINCT date) >= 60
)
SELECT CAST(row_number() OVER (ORDER BY total_units DESC, product_id) AS INTEGER) AS rank,
       product_id, total_units
FROM totals ORDER BY total_units DESC, product_id LIMIT 50
"""

DATASET_SUMMARY_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT count(*)::BIGINT AS rows, count(DISTINCT product_id)::BIGINT AS products,
       min(date) AS first_date, max(date) AS last_date, min(price) AS min_price, max(price) AS max_price,
       min(units_sold) AS min_units, max(units_sold) AS max_units
FROM daily_sales
"""

PRICE_DEMAND_CORRELATION_SQL = "WITH " + DAILY_SALES_CTE + """,
per_product AS (
    SELECT product_id,
           covar_samp(price, units_sold) / nullif(stddev_samp(price) * stddev_samp(units_sold), 0) AS r
    FROM daily_sales GROUP BY product_id
)
SELECT count(*)::BIGINT AS products, count(r)::BIGINT AS defined, avg(r) AS mean_r FROM per_product
"""

POOLED_CORRELATION_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT count(*)::BIGINT AS rows,
       covar_samp(price, units_sold) / nullif(stddev_samp(price) * stddev_samp(units_sold), 0) AS r
FROM daily_sales
"""

ROLLING_UNITS_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT product_id, date, units_sold,
       avg(units_sold) OVER (PARTITION BY product_id ORDER BY date
                             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_units_7
FROM daily_sales
"""

DUPLICATE_AUDIT_SQL = """
WITH repeated AS (
    SELECT (SELECT count(*) FROM order_lines) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines)) AS r
),
groups AS (
    SELECT order_id, order_item_id, count(*)::BIGINT AS copies FROM order_lines GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY copies DESC, order_id, order_item_id) AS INTEGER) AS rank,
       order_id, order_item_id, copies, (SELECT r FROM repeated)::BIGINT AS repeated_rows
FROM groups ORDER BY copies DESC, order_id, order_item_id LIMIT 10
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'order_lines' AS table_name, count(*)::BIGINT AS row_count FROM order_lines
UNION ALL SELECT 'purchase_orders', count(*) FROM purchase_orders
UNION ALL SELECT 'catalog_products', count(*) FROM catalog_products
UNION ALL SELECT 'category_names', count(*) FROM category_names
UNION ALL SELECT 'competitor_prices', count(*) FROM competitor_prices
UNION ALL SELECT 'stock_levels', count(*) FROM stock_levels
UNION ALL SELECT 'price_requests', count(*) FROM price_requests
"""

CATEGORISED_LINES_BODY = """
categorised_order_lines AS (
    SELECT l.order_id, l.order_item_id, l.product_id, l.price, CAST(c.purchase_ts AS DATE) AS date,
           p.product_category_name, n.product_category_name_english
    FROM order_lines l
    JOIN current_orders c USING (order_id)
    JOIN catalog_products p USING (product_id)
    LEFT JOIN category_names n ON n.product_category_name = p.product_category_name
)"""

CATEGORISED_LINES_CTE = CURRENT_ORDER_TIMES + "," + CATEGORISED_LINES_BODY

PRODUCT_PROFILES_BODY = """
product_profiles AS (
    SELECT product_id,
           CASE WHEN count(price) > 0 THEN greatest(min(price), least(max(price), fsum(price ORDER BY price) / count(price))) END AS real_avg_price,
           coalesce(stddev_samp(price),
                    CASE WHEN count(price) > 0 THEN greatest(min(price), least(max(price), fsum(price ORDER BY price) / count(price))) END * 0.10::DOUBLE) AS real_price_std,
           min(price) AS real_min_price, max(price) AS real_max_price,
           count(*)::BIGINT AS total_orders, max(product_category_name_english) AS category
    FROM categorised_order_lines GROUP BY product_id
)"""

PRODUCT_PROFILES_CTE = CATEGORISED_LINES_CTE + "," + PRODUCT_PROFILES_BODY

CATEGORISED_ORDER_LINES_SQL = "WITH " + CATEGORISED_LINES_CTE + "\nSELECT * FROM categorised_order_lines"

PRODUCT_PROFILES_SQL = "WITH " + PRODUCT_PROFILES_CTE + "\nSELECT * FROM product_profiles"

TOP_PRODUCTS_BY_ORDERS_SQL = "WITH " + PRODUCT_PROFILES_CTE + """
SELECT * FROM product_profiles ORDER BY total_orders DESC, product_id LIMIT 30
"""

ORDER_LINE_QUARANTINE_SQL = """
WITH versions AS (
    SELECT order_id, order_purchase_timestamp AS purchase_ts
    FROM purchase_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) = 1
),
keys AS (
    SELECT order_id, order_item_id, any_value(product_id) AS product_id, any_value(price) AS price,
           count(*)::BIGINT AS copies
    FROM order_lines GROUP BY 1, 2
),
checked AS (
    SELECT k.*, CASE
        WHEN k.product_id IS NULL THEN 'null_product'
        WHEN k.price IS NULL OR k.price <= 0 THEN 'bad_price'
        WHEN v.order_id IS NULL THEN 'no_order'
        WHEN v.purchase_ts IS NULL THEN 'no_purchase_time' END AS reason
    FROM keys k LEFT JOIN versions v USING (order_id)
)
SELECT order_id, order_item_id, product_id, price, copies, reason FROM checked WHERE reason IS NOT NULL
"""

COMPETITOR_PRICE_QUARANTINE_SQL = """
WITH firsts AS (
    SELECT product_id, timestamp, competitor_price, min(intel_id) AS first_id
    FROM competitor_prices WHERE competitor_price IS NOT NULL AND timestamp IS NOT NULL
    GROUP BY 1, 2, 3
),
checked AS (
    SELECT c.intel_id, c.product_id, c.competitor_price, c.timestamp, CASE
        WHEN c.competitor_price IS NULL THEN 'null_price'
        WHEN c.competitor_price <= 0 THEN 'bad_price'
        WHEN c.timestamp IS NULL THEN 'null_timestamp'
        WHEN c.product_id NOT IN (SELECT product_id FROM catalog_products) THEN 'unknown_product'
        WHEN c.intel_id > f.first_id THEN 'rescrape' END AS reason
    FROM competitor_prices c
    LEFT JOIN firsts f ON f.product_id = c.product_id AND f.timestamp = c.timestamp
                      AND f.competitor_price = c.competitor_price
)
SELECT * FROM checked WHERE reason IS NOT NULL
"""

ORDER_STATUS_UPSERT_SQL = """
SELECT order_id, customer_id, lower(trim(order_status, ' ' || chr(9) || chr(10) || chr(13))) AS order_status,
       order_purchase_timestamp, order_approved_at, order_delivered_customer_date,
       order_estimated_delivery_date, recorded_at
FROM purchase_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY recorded_at DESC) = 1
"""

MARKET_WIDE_JOIN_SQL = "WITH " + DAILY_SALES_CTE + """
SELECT d.product_id, d.date, d.units_sold, d.price, c.intel_id, c.competitor_price,
       c.timestamp AS competitor_timestamp, s.current_stock, s.base_cost
FROM daily_sales d
LEFT JOIN competitor_prices c USING (product_id)
LEFT JOIN stock_levels s USING (product_id)
"""

COMPETITOR_PANEL_SQL = "WITH " + DAILY_SALES_CTE + """,
baselines AS (SELECT product_id, greatest(min(price), least(max(price), fsum(price ORDER BY price) / count(price))) AS avg_price FROM daily_sales GROUP BY 1),
bounds AS (SELECT min(date) AS d0, max(date) AS d1 FROM daily_sales),
weeks AS (
    SELECT CAST(w AS DATE) AS week_start
    FROM bounds, generate_series(CAST(d0 AS TIMESTAMP), CAST(d1 AS TIMESTAMP), INTERVAL 7 DAY) t(w)
),
factors AS (SELECT * FROM (VALUES (1, 0.90::DOUBLE), (2, 1.00::DOUBLE), (3, 1.10::DOUBLE)) f(competitor_index, factor))
SELECT b.product_id, w.week_start, f.competitor_index::INTEGER AS competitor_index,
       printf('%.2f', b.avg_price * f.factor)::DOUBLE AS competitor_price
FROM baselines b, weeks w, factors f
"""

INVENTORY_ESTIMATE_SQL = "WITH " + PRODUCT_PROFILES_CTE + "," + DAILY_SALES_BODY + """,
baselines AS (SELECT product_id, avg(units_sold) AS base_demand FROM daily_sales GROUP BY 1)
SELECT p.product_id, floor(coalesce(b.base_demand, 10.0) * 60.0)::BIGINT AS current_stock,
       printf('%.2f', p.real_avg_price * 0.575::DOUBLE)::DOUBLE AS base_cost
FROM product_profiles p LEFT JOIN baselines b USING (product_id)
"""

LINEAR_PRICE_SCENARIOS_SQL = "WITH " + PRODUCT_PROFILES_CTE + """,
mults AS (SELECT * FROM (VALUES (0.85::DOUBLE), (0.90::DOUBLE), (0.95::DOUBLE), (1.00::DOUBLE),
                                (1.05::DOUBLE), (1.10::DOUBLE), (1.15::DOUBLE)) m(multiplier)),
rows AS (
    SELECT p.product_id, m.multiplier, p.real_avg_price AS avg,
           CASE WHEN p.real_avg_price > 100 THEN -1.6::DOUBLE WHEN p.real_avg_price > 50 THEN -1.35::DOUBLE
                ELSE -1.1::DOUBLE END AS elasticity,
           greatest(5, floor(p.total_orders / 365.0 * 3.0))::BIGINT AS base,
           greatest(p.real_min_price * 0.90::DOUBLE,
                    least(p.real_max_price * 1.10::DOUBLE, printf('%.2f', p.real_avg_price * m.multiplier)::DOUBLE)) AS price
    FROM product_profiles p, mults m
    WHERE p.real_avg_price IS NOT NULL
)
SELECT product_id, multiplier, elasticity, price,
       greatest(1, floor(base * (1.0 + elasticity * ((price - avg) / nullif(avg, 0)))))::BIGINT AS units_sold
FROM rows
"""

TRAINING_SET_CTE = DAILY_SALES_CTE + "," + COMPETITOR_AVERAGE_CTE + """,
training_windows AS (
    SELECT d.product_id, d.date, d.units_sold, d.price, c.competitor_price, s.current_stock,
           avg(d.units_sold) OVER w7 AS r7,
           lag(d.units_sold::DOUBLE) OVER w AS u0, lag(d.price) OVER w AS p0,
           count(d.units_sold) OVER ahead AS ahead_rows, sum(d.units_sold) OVER ahead AS ahead_units
    FROM daily_sales d
    LEFT JOIN competitor_average c USING (product_id)
    LEFT JOIN stock_levels s USING (product_id)
    WINDOW w AS (PARTITION BY d.product_id ORDER BY d.date),
           w7 AS (PARTITION BY d.product_id ORDER BY d.date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           ahead AS (PARTITION BY d.product_id ORDER BY d.date ROWS BETWEEN 1 FOLLOWING AND 7 FOLLOWING)
),
training_features AS (
    SELECT product_id, date, units_sold, price,
           CASE WHEN u0 IS NULL OR u0 = 0 OR p0 = 0 OR abs(price - p0) <= 1e-12 * p0 THEN 0.0
                ELSE ((units_sold - u0) / u0) / ((price - p0) / p0) END AS price_elasticity,
           round_even(r7 / (CASE WHEN current_stock = 0 THEN 1 ELSE current_stock END)::DOUBLE * 1000, 0) / 1000
               AS inventory_velocity,
           price - competitor_price AS price_gap,
           coalesce((r7 - lag(r7) OVER (PARTITION BY product_id ORDER BY date))
                    / nullif(lag(r7) OVER (PARTITION BY product_id ORDER BY date), 0), 0.0) AS demand_trend,
           CASE WHEN ahead_rows = 7 THEN ahead_units END::BIGINT AS units_sold_next_7_days
    FROM training_windows
),
training_dataset AS (
    SELECT * FROM training_features
    WHERE units_sold IS NOT NULL AND price IS NOT NULL AND price_elasticity IS NOT NULL
      AND inventory_velocity IS NOT NULL AND price_gap IS NOT NULL AND demand_trend IS NOT NULL
      AND units_sold_next_7_days IS NOT NULL
)"""

ORDERED_SPLIT_CTE = TRAINING_SET_CTE + """,
ordered_split AS (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY date, product_id)
                        <= floor((SELECT count(*) FROM training_dataset) * 0.7) THEN 'train' ELSE 'test' END AS split
    FROM training_dataset
)"""

FORECAST_TRAINING_SET_SQL = "WITH " + TRAINING_SET_CTE + "\nSELECT * FROM training_dataset"

FORECAST_ORDERED_SPLIT_SQL = "WITH " + ORDERED_SPLIT_CTE + "\nSELECT product_id, date, split FROM ordered_split"

MEAN_BASELINE_SQL = "WITH " + ORDERED_SPLIT_CTE + """,
m AS (SELECT avg(units_sold_next_7_days::DOUBLE) AS m FROM ordered_split WHERE split = 'train'),
t AS (SELECT units_sold_next_7_days::DOUBLE AS y FROM ordered_split WHERE split = 'test')
SELECT (SELECT m FROM m) AS train_mean,
       1 - sum((y - (SELECT m FROM m)) ^ 2) / nullif(var_pop(y) * count(y), 0) AS r2,
       avg(abs(y - (SELECT m FROM m))) AS mae
FROM t
"""

FEATURE_DESCRIBE_SQL = "WITH " + TRAINING_SET_CTE + """,
long AS (
    UNPIVOT (SELECT price, price_elasticity, inventory_velocity, price_gap, demand_trend FROM training_dataset)
    ON price, price_elasticity, inventory_velocity, price_gap, demand_trend INTO NAME feature VALUE value
)
SELECT feature, count(*)::BIGINT AS count, greatest(min(value), least(max(value), fsum(value ORDER BY value) / count(value))) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long GROUP BY feature
"""

STANDARDIZE_FEATURES_SQL = "WITH " + ORDERED_SPLIT_CTE + """,
stats AS (
    SELECT avg(units_sold::DOUBLE) AS m1, coalesce(nullif(stddev_pop(units_sold::DOUBLE), 0), 1) AS s1,
           avg(price) AS m2, coalesce(nullif(stddev_pop(price), 0), 1) AS s2,
           avg(price_elasticity) AS m3, coalesce(nullif(stddev_pop(price_elasticity), 0), 1) AS s3,
           avg(inventory_velocity) AS m4, coalesce(nullif(stddev_pop(inventory_velocity), 0), 1) AS s4,
           avg(price_gap) AS m5, coalesce(nullif(stddev_pop(price_gap), 0), 1) AS s5,
           avg(demand_trend) AS m6, coalesce(nullif(stddev_pop(demand_trend), 0), 1) AS s6
    FROM ordered_split WHERE split = 'train'
)
SELECT product_id, date, split,
       (units_sold - m1) / s1 AS z_units_sold, (price - m2) / s2 AS z_price,
       (price_elasticity - m3) / s3 AS z_price_elasticity, (inventory_velocity - m4) / s4 AS z_inventory_velocity,
       (price_gap - m5) / s5 AS z_price_gap, (demand_trend - m6) / s6 AS z_demand_trend
FROM ordered_split, stats
"""

FEATURE_CORRELATION_MATRIX_SQL = "WITH " + TRAINING_SET_CTE + """,
long AS (
    SELECT price, price_elasticity, inventory_velocity, price_gap, demand_trend,
           units_sold_next_7_days::DOUBLE AS units_sold_next_7_days
    FROM training_dataset
),
names AS (SELECT * FROM (VALUES ('price'), ('price_elasticity'), ('inventory_velocity'), ('price_gap'),
                                ('demand_trend'), ('units_sold_next_7_days')) n(c)),
pairs AS (SELECT a.c AS col_a, b.c AS col_b FROM names a, names b),
vals AS (
    UNPIVOT (SELECT row_number() OVER () AS rid, * FROM long)
    ON price, price_elasticity, inventory_velocity, price_gap, demand_trend, units_sold_next_7_days
    INTO NAME c VALUE v
)
SELECT p.col_a, p.col_b,
       CASE WHEN stddev_samp(x.v) > 0 AND stddev_samp(y.v) > 0 THEN
            CASE WHEN p.col_a = p.col_b THEN 1.0
                 ELSE covar_samp(x.v, y.v) / (stddev_samp(x.v) * stddev_samp(y.v)) END END AS r
FROM pairs p JOIN vals x ON x.c = p.col_a JOIN vals y ON y.c = p.col_b AND y.rid = x.rid
GROUP BY p.col_a, p.col_b
"""

# Demand curves: the bounded least-squares fit. A 0.01 grid on b picks the best point
# by the projected fit; then passes of 201 points, each 100 times finer, keep the last
# b at which the fit still improves upward (sign of the exact derivative), down to 1e-12.
_MULTIPLIERS = "(0.80::DOUBLE), (0.85::DOUBLE), (0.90::DOUBLE), (0.95::DOUBLE), (1.00::DOUBLE), " \
    "(1.05::DOUBLE), (1.10::DOUBLE), (1.15::DOUBLE), (1.20::DOUBLE)"


def _coarse_pass() -> str:
    return """
pass0_grid AS (
    SELECT s.product_id, -5.0 + i * 0.01 AS b FROM curve_stats s, range(0, 500) t(i)
    WHERE s.fittable AND -5.0 + i * 0.01 <= -0.01 + 1e-12
),
pass0_eval AS (
    SELECT o.product_id, g.b,
           greatest(sum(o.y * pow(o.x / s.xbar, g.b)), 0) AS syu, sum(pow(o.x / s.xbar, 2 * g.b)) AS suu
    FROM curve_obs o JOIN curve_stats s USING (product_id) JOIN pass0_grid g USING (product_id)
    GROUP BY 1, 2
),
pass0 AS (
    SELECT product_id, greatest(-5.0, arg_max(b, syu * syu / suu) - 0.01) AS lo,
           least(-0.01, arg_max(b, syu * syu / suu) + 0.01) AS hi
    FROM pass0_eval GROUP BY 1
)"""


def _sign_pass(k: int) -> str:
    prev = f"pass{k - 1}"
    return f"""
pass{k}_grid AS (
    SELECT product_id, lo + i * (hi - lo) / 200 AS b, (hi - lo) / 200 AS step FROM {prev}, range(0, 201) t(i)
),
pass{k}_eval AS (
    SELECT o.product_id, g.b, g.step,
           sum(o.y * pow(o.x / s.xbar, g.b) * ln(o.x / s.xbar)) * sum(pow(o.x / s.xbar, 2 * g.b))
             > sum(o.y * pow(o.x / s.xbar, g.b)) * sum(pow(o.x / s.xbar, 2 * g.b) * ln(o.x / s.xbar)) AS rising
    FROM curve_obs o JOIN curve_stats s USING (product_id) JOIN pass{k}_grid g USING (product_id)
    GROUP BY 1, 2, 3
),
pass{k} AS (
    SELECT e.product_id,
           coalesce(max(e.b) FILTER (WHERE e.rising), min(e.b)) AS lo,
           least(coalesce(max(e.b) FILTER (WHERE e.rising), min(e.b)) + max(e.step), max(e.b)) AS hi
    FROM pass{k}_eval e GROUP BY 1
)"""


_SIGN_PASSES = 5

DEMAND_CURVES_CTE = PRICING_BASE_CTE + """,
curve_obs AS (SELECT product_id, price AS x, units_sold::DOUBLE AS y FROM pricing_base),
curve_stats AS (
    SELECT product_id, greatest(min(x), least(max(x), fsum(x ORDER BY x) / count(*))) AS xbar, avg(y) AS ybar, min(x) < max(x) AS fittable
    FROM curve_obs GROUP BY 1
),""" + _coarse_pass() + "".join("," + _sign_pass(k) for k in range(1, _SIGN_PASSES + 1)) + f""",
solved AS (SELECT product_id, (lo + hi) / 2 AS b FROM pass{_SIGN_PASSES}),
fitted AS (
    SELECT v.product_id, v.b,
           greatest(sum(o.y * pow(o.x / s.xbar, v.b)), 0) / sum(pow(o.x / s.xbar, 2 * v.b)) * pow(s.xbar, -v.b) AS a
    FROM solved v JOIN curve_obs o USING (product_id) JOIN curve_stats s USING (product_id)
    GROUP BY v.product_id, v.b, s.xbar
),""" + """
fit_quality AS (
    SELECT o.product_id, sum((o.y - f.a * pow(o.x, f.b)) ^ 2) AS ss_res, sum((o.y - s.ybar) ^ 2) AS ss_tot
    FROM curve_obs o JOIN fitted f USING (product_id) JOIN curve_stats s USING (product_id)
    GROUP BY 1
),
demand_curves AS (
    SELECT s.product_id,
           CASE WHEN s.fittable THEN printf('%.4f', f.a)::DOUBLE ELSE s.ybar * s.xbar END AS a,
           CASE WHEN s.fittable THEN printf('%.4f', f.b)::DOUBLE ELSE -1.0 END AS b,
           CASE WHEN NOT s.fittable THEN 0.0
                ELSE printf('%.4f', CASE WHEN q.ss_tot > 0 THEN 1 - q.ss_res / q.ss_tot
                                         WHEN q.ss_res = 0 THEN 1.0 ELSE 0.0 END)::DOUBLE END AS r2,
           CASE WHEN s.fittable THEN printf('%.4f', s.xbar)::DOUBLE ELSE s.xbar END AS avg_price,
           CASE WHEN s.fittable THEN printf('%.4f', s.ybar)::DOUBLE ELSE s.ybar END AS base_demand,
           NOT s.fittable AS is_fallback
    FROM curve_stats s LEFT JOIN fitted f USING (product_id) LEFT JOIN fit_quality q USING (product_id)
)"""

DEMAND_CURVES_SQL = "WITH " + DEMAND_CURVES_CTE + "\nSELECT * FROM demand_curves"

CURVE_FIT_SUMMARY_SQL = "WITH " + DEMAND_CURVES_CTE + """
SELECT count(*)::BIGINT AS products, count_if(NOT is_fallback)::BIGINT AS fitted,
       count_if(is_fallback)::BIGINT AS failed, avg(r2) AS mean_r2, min(r2) AS min_r2, max(r2) AS max_r2,
       avg(b) AS mean_b, min(b) AS min_b, max(b) AS max_b
FROM demand_curves
"""

_SIGNALS_BODY = SIGNAL_AUDIT_SQL.split("WITH " + LATEST_FEATURES_CTE + ",", 1)[1].split("\nSELECT product_id, base_demand", 1)[0]

RECOMMENDATIONS_CTE = LATEST_FEATURES_CTE + "," + DEMAND_CURVES_CTE.split(PRICING_BASE_CTE + ",", 1)[1] + "," + _SIGNALS_BODY + """,
audited AS (
    SELECT r.product_id, r.demand_signal, r.inventory_signal, r.competition_signal, r.risk_signal,
           CASE WHEN r.lo0 >= r.hi0 THEN 0.97::DOUBLE ELSE printf('%.2f', r.lo0)::DOUBLE END AS lo,
           CASE WHEN r.lo0 >= r.hi0 THEN 1.03::DOUBLE ELSE printf('%.2f', r.hi0)::DOUBLE END AS hi,
           l.price, l.cost_price, c.a, c.b
    FROM ranges r JOIN latest_features l USING (product_id) LEFT JOIN demand_curves c USING (product_id)
),
mults AS (SELECT * FROM (VALUES """ + _MULTIPLIERS + """) m(mult)),
in_range AS (SELECT a.product_id, m.mult FROM audited a JOIN mults m ON m.mult >= a.lo AND m.mult <= a.hi),
tried AS (
    SELECT product_id, mult FROM in_range
    UNION ALL
    SELECT product_id, 1.0::DOUBLE FROM audited WHERE product_id NOT IN (SELECT product_id FROM in_range)
),
scored AS (
    SELECT a.product_id, t.mult, c.cand,
           coalesce(greatest(0.0, a.a * pow(c.cand, a.b)), 0.0) * 7.0 AS demand,
           c.cand * (coalesce(greatest(0.0, a.a * pow(c.cand, a.b)), 0.0) * 7.0) AS revenue,
           a.price * (coalesce(greatest(0.0, a.a * pow(a.price, a.b)), 0.0) * 7.0) AS inc_revenue,
           c.cand >= greatest(a.cost_price * 1.08::DOUBLE, a.price * 0.9::DOUBLE) AND c.cand <= a.price * 1.2::DOUBLE AS allowed
    FROM audited a JOIN tried t USING (product_id),
         LATERAL (SELECT printf('%.2f', a.price * t.mult)::DOUBLE AS cand) c
),
winners AS (
    SELECT product_id, cand, demand, revenue FROM scored
    WHERE allowed AND revenue > inc_revenue AND revenue - inc_revenue > 1e-12 * abs(inc_revenue)
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY revenue DESC, mult) = 1
),
recommendations AS (
    SELECT a.product_id,
           printf('%.2f', a.price)::DOUBLE AS current_price,
           printf('%.2f', coalesce(w.cand, a.price))::DOUBLE AS optimal_price,
           printf('%.2f', coalesce(w.demand, coalesce(greatest(0.0, a.a * pow(a.price, a.b)), 0.0) * 7.0))::DOUBLE
               AS predicted_demand,
           printf('%.2f', coalesce(w.revenue,
                  a.price * (coalesce(greatest(0.0, a.a * pow(a.price, a.b)), 0.0) * 7.0)))::DOUBLE AS optimal_revenue,
           CASE WHEN coalesce(w.cand, a.price) > a.price THEN 'increase'
                WHEN coalesce(w.cand, a.price) < a.price THEN 'decrease' ELSE 'hold' END AS decision,
           a.demand_signal, a.inventory_signal, a.competition_signal, a.risk_signal
    FROM audited a LEFT JOIN winners w USING (product_id)
)"""

PRICE_RECOMMENDATIONS_SQL = "WITH " + RECOMMENDATIONS_CTE + "\nSELECT * FROM recommendations"

IMPACT_CTE = RECOMMENDATIONS_CTE + """,
revenue_impact AS (
    SELECT r.*, l.base_demand,
           CASE WHEN c.product_id IS NOT NULL
                THEN r.current_price * (coalesce(greatest(0.0, c.a * pow(r.current_price, c.b)), 0.0) * 7.0)
                ELSE r.current_price * l.base_demand * 7.0 END AS old_revenue,
           r.optimal_price * r.predicted_demand AS new_revenue
    FROM recommendations r JOIN latest_features l USING (product_id) LEFT JOIN demand_curves c USING (product_id)
),
impact AS (
    SELECT product_id, current_price, optimal_price, predicted_demand, optimal_revenue, decision,
           demand_signal, inventory_signal, competition_signal, risk_signal, base_demand, old_revenue, new_revenue,
           new_revenue - old_revenue AS revenue_change,
           round_even((new_revenue - old_revenue) / (CASE WHEN old_revenue = 0 THEN 1.0 ELSE old_revenue END) * 100 * 100, 0)
               / 100 AS revenue_change_pct,
           round_even((optimal_price - current_price) / current_price * 100 * 100, 0) / 100 AS price_change_pct
    FROM revenue_impact
)"""

REVENUE_IMPACT_SQL = "WITH " + IMPACT_CTE + "\nSELECT * FROM impact"

REVENUE_KPIS_SQL = "WITH " + IMPACT_CTE + """,
sums AS (
    SELECT count(*)::BIGINT AS products, fsum(old_revenue ORDER BY old_revenue) AS old_revenue,
           fsum(new_revenue ORDER BY new_revenue) AS new_revenue,
           count_if(decision = 'increase')::BIGINT AS increases, count_if(decision = 'decrease')::BIGINT AS decreases,
           count_if(decision = 'hold')::BIGINT AS holds
    FROM impact
)
SELECT products, old_revenue, new_revenue, new_revenue - old_revenue AS revenue_change,
       CASE WHEN old_revenue <> 0 THEN (new_revenue - old_revenue) / old_revenue * 100 END AS lift_pct,
       increases, decreases, holds
FROM sums
"""

DECISION_DISTRIBUTION_SQL = "WITH " + RECOMMENDATIONS_CTE + """
SELECT decision, count(*)::BIGINT AS products, count(*) / sum(count(*)) OVER () AS share
FROM recommendations GROUP BY decision ORDER BY products DESC, decision
"""

RECOMMENDATION_SUMMARY_SQL = "WITH " + RECOMMENDATIONS_CTE + """
SELECT count(*)::BIGINT AS products, round_even(avg(predicted_demand) * 100, 0) / 100 AS avg_predicted_demand,
       avg(CASE WHEN current_price <> 0 THEN (optimal_price - current_price) / current_price * 100 END)
           AS avg_price_change_pct
FROM recommendations
"""

REVENUE_MOVERS_SQL = "WITH " + IMPACT_CTE + """,
gains AS (SELECT 'gain' AS side, CAST(row_number() OVER (ORDER BY revenue_change DESC, product_id) AS INTEGER) AS rank, *
          FROM impact QUALIFY rank <= 5),
losses AS (SELECT 'loss' AS side, CAST(row_number() OVER (ORDER BY revenue_change, product_id) AS INTEGER) AS rank, *
           FROM impact QUALIFY rank <= 5)
SELECT side, rank, product_id, current_price, optimal_price, price_change_pct, revenue_change FROM gains
UNION ALL
SELECT side, rank, product_id, current_price, optimal_price, price_change_pct, revenue_change FROM losses
"""

DEMAND_EXTREMES_SQL = "WITH " + RECOMMENDATIONS_CTE + """,
high AS (SELECT 'high' AS side, CAST(row_number() OVER (ORDER BY predicted_demand DESC, product_id) AS INTEGER) AS rank, *
         FROM recommendations QUALIFY rank <= 5),
low AS (SELECT 'low' AS side, CAST(row_number() OVER (ORDER BY predicted_demand, product_id) AS INTEGER) AS rank, *
        FROM recommendations QUALIFY rank <= 5)
SELECT side, rank, product_id, predicted_demand FROM high
UNION ALL SELECT side, rank, product_id, predicted_demand FROM low
"""

PRICE_CHANGE_RANKING_SQL = "WITH " + IMPACT_CTE + """
SELECT row_number() OVER (ORDER BY price_change_pct, product_id)::BIGINT AS position, product_id, price_change_pct,
       CASE WHEN price_change_pct > 0 THEN 'up' WHEN price_change_pct < 0 THEN 'down' ELSE 'flat' END AS direction
FROM impact
"""

IMPACT_REPORT_SQL = "WITH " + IMPACT_CTE + """
SELECT row_number() OVER (ORDER BY revenue_change DESC, product_id)::BIGINT AS position, product_id, current_price,
       optimal_price, price_change_pct, predicted_demand, optimal_revenue, old_revenue, new_revenue, revenue_change,
       revenue_change_pct, decision, demand_signal, inventory_signal, competition_signal, risk_signal,
       CASE WHEN revenue_change >= 0 THEN 'gain' ELSE 'loss' END AS outcome
FROM impact
"""

REVENUE_LOSS_CHECK_SQL = "WITH " + IMPACT_CTE + """
SELECT product_id, current_price, optimal_price, revenue_change FROM impact WHERE revenue_change < -1
"""

PRODUCT_DETAIL_SQL = "WITH " + IMPACT_CTE + """
SELECT product_id, current_price, optimal_price, price_change_pct, predicted_demand, optimal_revenue,
       revenue_change, revenue_change_pct, demand_signal, inventory_signal, competition_signal, risk_signal
FROM impact WHERE product_id IN (SELECT product_id FROM price_requests WHERE product_id IS NOT NULL)
"""

END_TO_END_REPRICING_SQL = REVENUE_KPIS_SQL

PRICE_LADDER_SQL = "WITH " + LATEST_FEATURES_CTE + "," + DEMAND_CURVES_CTE.split(PRICING_BASE_CTE + ",", 1)[1] + """,
mults AS (SELECT * FROM (VALUES """ + _MULTIPLIERS + """) m(multiplier)),
priced AS (
    SELECT l.product_id, m.multiplier, printf('%.2f', l.price * m.multiplier)::DOUBLE AS price, c.a, c.b
    FROM latest_features l CROSS JOIN mults m LEFT JOIN demand_curves c USING (product_id)
)
SELECT product_id, multiplier, price, coalesce(greatest(0.0, a * pow(price, b)), 0.0) * 7.0 AS weekly_demand,
       price * (coalesce(greatest(0.0, a * pow(price, b)), 0.0) * 7.0) AS revenue
FROM priced
"""

DEMAND_CURVE_POINTS_SQL = "WITH " + RECOMMENDATIONS_CTE + """,
points AS (
    SELECT r.product_id, i AS point_index,
           CASE WHEN i < 200 THEN 'curve' WHEN i = 200 THEN 'current' ELSE 'optimal' END AS point_kind,
           CASE WHEN i < 200 THEN 0.7 * r.current_price + i * (0.6 * r.current_price) / 199.0
                WHEN i = 200 THEN r.current_price ELSE r.optimal_price END AS price,
           c.a, c.b
    FROM recommendations r JOIN demand_curves c USING (product_id), range(0, 202) t(i)
)
SELECT product_id, point_kind, point_index::INTEGER AS point_index, price,
       coalesce(greatest(0.0, a * pow(price, b)), 0.0) * 7.0 AS weekly_demand,
       price * (coalesce(greatest(0.0, a * pow(price, b)), 0.0) * 7.0) AS revenue
FROM points
"""

PRICE_QUOTE_BATCH_SQL = "WITH " + LATEST_FEATURES_CTE + "," + DEMAND_CURVES_CTE.split(PRICING_BASE_CTE + ",", 1)[1] + """,
requests AS (
    SELECT r.request_id, r.product_id, r.current_price AS override, l.price AS latest_price, l.cost_price,
           l.product_id IS NOT NULL AS known, c.a, c.b,
           CASE WHEN r.current_price IS NULL OR r.current_price = 0 THEN l.price ELSE r.current_price END AS p
    FROM price_requests r LEFT JOIN latest_features l USING (product_id) LEFT JOIN demand_curves c USING (product_id)
),
mults AS (SELECT * FROM (VALUES """ + _MULTIPLIERS + """) m(mult)),
scored AS (
    SELECT q.request_id, m.mult, c.cand,
           coalesce(greatest(0.0, q.a * pow(c.cand, q.b)), 0.0) * 7.0 AS demand,
           c.cand * (coalesce(greatest(0.0, q.a * pow(c.cand, q.b)), 0.0) * 7.0) AS revenue,
           q.p * (coalesce(greatest(0.0, q.a * pow(q.p, q.b)), 0.0) * 7.0) AS inc_revenue,
           c.cand >= greatest(q.cost_price * 1.08::DOUBLE, q.p * 0.9::DOUBLE) AND c.cand <= q.p * 1.2::DOUBLE AS allowed
    FROM requests q CROSS JOIN mults m, LATERAL (SELECT printf('%.2f', q.p * m.mult)::DOUBLE AS cand) c
    WHERE q.known AND NOT coalesce(q.override < 0, false)
),
winners AS (
    SELECT request_id, cand, demand, revenue FROM scored
    WHERE allowed AND revenue > inc_revenue AND revenue - inc_revenue > 1e-12 * abs(inc_revenue)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY revenue DESC, mult) = 1
),
answered AS (
    SELECT q.*, coalesce(w.cand, q.p) AS best,
           coalesce(w.demand, coalesce(greatest(0.0, q.a * pow(q.p, q.b)), 0.0) * 7.0) AS best_demand,
           coalesce(w.revenue, q.p * (coalesce(greatest(0.0, q.a * pow(q.p, q.b)), 0.0) * 7.0)) AS best_revenue,
           CASE WHEN NOT q.known THEN 'unknown_product' WHEN q.override < 0 THEN 'invalid_price' ELSE 'ok' END AS status
    FROM requests q LEFT JOIN winners w USING (request_id)
)
SELECT request_id, product_id, status,
       CASE WHEN status = 'ok' THEN printf('%.2f', p)::DOUBLE END AS current_price,
       CASE WHEN status = 'ok' THEN printf('%.2f', best)::DOUBLE END AS optimal_price,
       CASE WHEN status = 'ok' THEN printf('%.2f', best_demand)::DOUBLE END AS predicted_demand,
       CASE WHEN status = 'ok' THEN printf('%.2f', best_revenue)::DOUBLE END AS optimal_revenue,
       CASE WHEN status = 'ok' THEN CASE WHEN best > p THEN 'increase' WHEN best < p THEN 'decrease' ELSE 'hold' END END
           AS decision,
       CASE WHEN status = 'ok' THEN printf('%.2f', (printf('%.2f', best)::DOUBLE - p) / p * 100)::DOUBLE END
           AS price_change_pct,
       CASE WHEN status = 'ok' THEN printf('%.4f', b)::DOUBLE END AS elasticity
FROM answered
"""

PRICE_GAP_PERCENTAGE_SQL = "WITH " + DAILY_SALES_CTE + "," + COMPETITOR_AVERAGE_CTE + """
SELECT d.product_id, d.date, d.price, c.competitor_price, d.price - c.competitor_price AS price_gap,
       round_even((d.price - c.competitor_price) / nullif(c.competitor_price, 0) * 100 * 100, 0) / 100
           AS price_gap_percentage
FROM daily_sales d LEFT JOIN competitor_average c USING (product_id)
"""
