"""Serving layer: named views over silver and gold, answered with Spark SQL.

Dashboards query ``silver``, ``production_daily``, ``mix_daily`` and
``accuracy_daily`` by name. Queries may take named parameters
(``:country``), which Spark binds as literals, so user input never becomes
SQL text.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

# A dashboard summary: per area and month, published production and forecast
# quality next to the number of cleansed readings behind them.
DASHBOARD_SUMMARY = """
WITH prod AS (
  SELECT trunc(date, 'MM') AS month, country_code, count(DISTINCT date) AS days,
         sum(total_actual_mw) AS production_mw
  FROM (SELECT DISTINCT * FROM production_daily) GROUP BY 1, 2
), acc AS (
  SELECT trunc(date, 'MM') AS month, country_code, avg(mape) AS mean_mape, avg(bias) AS mean_bias
  FROM (SELECT DISTINCT * FROM accuracy_daily) GROUP BY 1, 2
), sil AS (
  SELECT trunc(date, 'MM') AS month, country_code, count(*) AS readings FROM silver GROUP BY 1, 2
)
SELECT coalesce(p.month, a.month, s.month) AS month,
       coalesce(p.country_code, a.country_code, s.country_code) AS country_code,
       p.days, p.production_mw, a.mean_mape, a.mean_bias, s.readings
FROM prod p
FULL OUTER JOIN acc a ON a.month = p.month AND a.country_code <=> p.country_code
FULL OUTER JOIN sil s ON s.month = coalesce(p.month, a.month)
                     AND s.country_code <=> coalesce(p.country_code, a.country_code)
"""


def register(views: dict[str, DataFrame]) -> list[str]:
    """Register each DataFrame as a temporary view under its name."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return sorted(views)


def answer(spark: SparkSession, query: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run dashboard SQL over the registered views, with bound parameters."""
    return spark.sql(query, args=args) if args else spark.sql(query)
