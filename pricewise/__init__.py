"""pricewise: retail price optimisation as Spark DataFrame jobs.

From marketplace order lines, competitor price scrapes and stock/cost data the
library builds daily sales histories and pricing features, fits a power-law
demand curve per product, applies business rules and margin limits, searches
for the revenue-maximising price and reports the expected effect. A second,
older track builds forecasting features and trains regression models.

Layout:
    functions/  column expressions (rounding, safe division, stable means)
    sources/    declared schemas, table readers and writers
    operators/  DataFrame -> DataFrame building blocks
    plans/      whole jobs over a folder of input tables, (spark, root) -> DataFrame
    streaming/  incremental and Structured Streaming variants of the loaders
"""

from pricewise.settings import PricingRules, DEFAULT_RULES

__all__ = ["PricingRules", "DEFAULT_RULES"]
