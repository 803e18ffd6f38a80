"""Check SQL (DuckDB dialect) for the exact analytic reports in ``analytics.py``."""

from feedtally.plans.recharge_sql import RECHARGE_FACTS_CTE

HOURLY_VOLUME_ANOMALIES_SQL = RECHARGE_FACTS_CTE + """
, h AS (SELECT hour, count(*) AS orders FROM f GROUP BY hour),
s AS (SELECT substr(hour, 9, 2) AS hod, avg(orders) AS mean_orders, stddev_pop(orders) AS sd_orders
      FROM h GROUP BY 1)
SELECT h.hour, h.orders, s.mean_orders, s.sd_orders, (h.orders - s.mean_orders) / s.sd_orders AS z
FROM h JOIN s ON substr(h.hour, 9, 2) = s.hod
WHERE s.sd_orders > 0 AND abs((h.orders - s.mean_orders) / s.sd_orders) > 3
"""
