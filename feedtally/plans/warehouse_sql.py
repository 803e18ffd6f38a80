"""Check SQL (DuckDB dialect) for the jobs in ``warehouse.py``."""

from feedtally.plans.recharge_sql import RECHARGE_FACTS_CTE
from feedtally.plans.sales_sql import IP_RANGES_CTE, ORDER_FACTS_CTE
from feedtally.plans.topups_sql import NORMALIZED_DAY, TOPUP_FACTS_CTE

_REQUEST_DAY = "CASE WHEN regexp_full_match(day, '[0-9]{8}') THEN CAST(try_strptime(day, '%Y%m%d') AS DATE) END"
_WITHOUT_DICTIONARY = RECHARGE_FACTS_CTE.replace("LEFT JOIN dict d ON d.code = c.provinceCode", "LEFT JOIN dict d ON false")

FACT_WAREHOUSE_JOB_SQL = f"""
SELECT 'recharge' AS source, * FROM ({_WITHOUT_DICTIONARY}
  SELECT {_REQUEST_DAY} AS day, count(*) AS records, CAST(sum(amount) AS DECIMAL(38,2)) AS amount FROM f GROUP BY 1)
UNION ALL SELECT 'topup', * FROM ({TOPUP_FACTS_CTE}
  SELECT {NORMALIZED_DAY} AS day, count(*), CAST(sum(money) AS DECIMAL(38,2)) FROM f GROUP BY 1)
UNION ALL SELECT 'order', * FROM ({ORDER_FACTS_CTE}
  SELECT day, count(*), CAST(sum(money) AS DECIMAL(38,2)) FROM f GROUP BY day)
"""

REGION_MART_JOB_SQL = f"""
SELECT day, province, CAST(sum(recharges) AS BIGINT) AS recharges, CAST(sum(fees) AS DECIMAL(38,2)) AS fees,
       CAST(sum(orders) AS BIGINT) AS orders, CAST(sum(sales) AS BIGINT) AS sales
FROM (
  SELECT * FROM ({RECHARGE_FACTS_CTE}
    SELECT {_REQUEST_DAY} AS day, province, 1 AS recharges, amount AS fees, 0 AS orders, 0 AS sales FROM f)
  UNION ALL SELECT * FROM ({ORDER_FACTS_CTE.rstrip()}, {IP_RANGES_CTE.replace("WITH lines", "lines", 1)}
    SELECT f.day, coalesce(r.province, '查找失败'), 0, 0, 1, money FROM f LEFT JOIN ranges r ON f.ip_num BETWEEN r.lo AND r.hi))
GROUP BY day, province
"""

CHANNEL_SETTLEMENT_JOB_SQL = f"""{_WITHOUT_DICTIONARY}
, s AS (
  SELECT *, CAST(timezone('UTC', record_ts) AS DATE) AS booked_day FROM f WHERE success = 1
  QUALIFY row_number() OVER (PARTITION BY requestId ORDER BY record_ts, topic, part_no, record_offset) = 1)
SELECT booked_day, channelCode, count(*) AS recharges, CAST(sum(amount) AS DECIMAL(38,2)) AS fees,
       count(*) FILTER (WHERE day <> strftime(booked_day, '%Y%m%d')) AS other_day
FROM s GROUP BY booked_day, channelCode
"""
