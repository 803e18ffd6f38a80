"""Check SQL (DuckDB dialect) for the final state of the jobs in ``jobs.py``.

A stream job's final state must equal the batch report over the whole table,
so these reuse the report SQL.
"""

from feedtally.plans.recharge_sql import RECHARGE_FACTS_CTE, RECHARGE_HOURLY_SQL
from feedtally.plans.sales_sql import ORDER_FACTS_CTE, IP_RANGES_CTE
from feedtally.plans.text_sql import WORD_COUNT_SQL
from feedtally.plans.topups_sql import TOPUP_FACTS_CTE

RECHARGE_HOURLY_JOB_SQL = RECHARGE_HOURLY_SQL

RECHARGE_HOURLY_UPSERT_JOB_SQL = RECHARGE_HOURLY_SQL

RECHARGE_HOURLY_BACKFILL_JOB_SQL = RECHARGE_FACTS_CTE + """
SELECT substr(hour, 1, 8) AS day, hour, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM f GROUP BY hour
"""

RECHARGE_CONTROL_COUNTERS_JOB_SQL = RECHARGE_FACTS_CTE + """
SELECT '订单数' AS field, CAST(count(*) AS DECIMAL(38,2)) AS value FROM f
UNION ALL SELECT '充值金额', CAST(sum(amount) AS DECIMAL(38,2)) FROM f
UNION ALL SELECT '充值成功数', CAST(sum(success) AS DECIMAL(38,2)) FROM f
UNION ALL SELECT day, CAST(count(*) AS DECIMAL(38,2)) FROM f GROUP BY day
"""

TOPUP_COUNTERS_JOB_SQL = TOPUP_FACTS_CTE + """
SELECT 'phone-topup' AS hash, day AS field, CAST(sum(money) AS DECIMAL(38,2)) AS value
FROM f GROUP BY day
UNION ALL
SELECT month, phone, CAST(sum(trunc(money)) AS DECIMAL(38,2)) FROM f GROUP BY month, phone
"""

ORDER_SALES_COUNTERS_JOB_SQL = ORDER_FACTS_CTE.rstrip() + "," + \
    IP_RANGES_CTE.replace("WITH lines", " lines", 1) + """
, located AS (
  SELECT f.*, coalesce(r.province, '查找失败') AS province
  FROM f LEFT JOIN ranges r ON f.ip_num BETWEEN r.lo AND r.hi
)
SELECT '问题1' AS hash, '总成交量' AS field, CAST(sum(money) AS BIGINT) AS value FROM located
UNION ALL SELECT '问题2', category, CAST(sum(money) AS BIGINT) FROM located GROUP BY category
UNION ALL SELECT '问题3', province, CAST(sum(money) AS BIGINT) FROM located GROUP BY province
"""

WORD_COUNT_JOB_SQL = WORD_COUNT_SQL

TOPIC_TAP_JOB_SQL = """
SELECT DISTINCT topic, part_no, record_offset, value FROM recharge_feed
"""

FEED_ARCHIVE_JOB_SQL = """
SELECT DISTINCT topic, part_no, record_offset, timezone('UTC', record_ts) AS record_ts,
       CAST(timezone('UTC', record_ts) AS DATE) AS day, value
FROM (SELECT * FROM recharge_feed UNION ALL SELECT * FROM topup_feed UNION ALL SELECT * FROM order_feed)
"""

PUBLISH_LINES_JOB_SQL = """
SELECT 'chat-lines' AS topic, value FROM chat_lines
"""

RECHARGE_RESUME_JOB_SQL = RECHARGE_FACTS_CTE.replace("LEFT JOIN dict d ON d.code = c.provinceCode", "LEFT JOIN dict d ON false") + """
, starts AS (
  SELECT topic, part_no, arg_max(next_offset, (saved_ts, next_offset)) AS start_offset
  FROM stream_positions WHERE group_id = 'recharge-monitor' GROUP BY topic, part_no)
SELECT hour, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM f LEFT JOIN starts s USING (topic, part_no) WHERE record_offset >= coalesce(start_offset, record_offset) GROUP BY hour
"""

LIVE_PUBLISHING_JOB_SQL = f"""
SELECT 'reports' AS store, u.name, u.hour AS field, u.value FROM (
  UNPIVOT (SELECT hour, CAST(orders AS DECIMAL(38,2)) AS orders, amount FROM ({RECHARGE_HOURLY_SQL.replace("LEFT JOIN dict d ON d.code = c.provinceCode", "LEFT JOIN dict d ON false")}))
  ON orders, amount INTO NAME name VALUE value) u
UNION ALL SELECT 'counters', 'recharge', field, value FROM ({RECHARGE_CONTROL_COUNTERS_JOB_SQL.replace("LEFT JOIN dict d ON d.code = c.provinceCode", "LEFT JOIN dict d ON false")})
UNION ALL SELECT 'counters', hash, field, value FROM ({TOPUP_COUNTERS_JOB_SQL})
UNION ALL SELECT 'counters', hash, field, CAST(value AS DECIMAL(38,2)) FROM ({ORDER_SALES_COUNTERS_JOB_SQL})
"""
