"""Check SQL (DuckDB dialect) for the feed bookkeeping reports in ``positions.py``."""

from feedtally.plans.recharge_sql import RECHARGE_FACTS_CTE
from feedtally.plans.sales_sql import ORDER_FACTS_CTE
from feedtally.plans.topups_sql import TOPUP_FACTS_CTE

_RECORDS = """
WITH rec AS (
  SELECT topic, part_no, record_offset, record_ts FROM recharge_feed
  UNION ALL SELECT topic, part_no, record_offset, record_ts FROM topup_feed
  UNION ALL SELECT topic, part_no, record_offset, record_ts FROM order_feed
), parts AS (
  SELECT topic, part_no, min(record_offset) AS first_offset, max(record_offset) AS last_offset
  FROM rec GROUP BY topic, part_no
), saved AS (
  SELECT group_id, topic, part_no, arg_max(next_offset, (saved_ts, next_offset)) AS start_offset
  FROM stream_positions GROUP BY group_id, topic, part_no
), known AS (
  SELECT DISTINCT g.group_id, p.topic, p.part_no
  FROM (SELECT DISTINCT group_id, topic FROM stream_positions) g JOIN parts p ON p.topic = g.topic
  UNION
  SELECT group_id, topic, part_no FROM saved
), resume AS (
  SELECT k.group_id, k.topic, k.part_no, coalesce(s.start_offset, p.first_offset) AS start_offset,
         s.start_offset IS NOT NULL AS saved
  FROM known k LEFT JOIN saved s USING (group_id, topic, part_no)
  LEFT JOIN parts p USING (topic, part_no)
)
"""

CONSUMED_POSITIONS_SQL = _RECORDS + """
SELECT topic, part_no, max(record_offset) + 1 AS next_offset, count(DISTINCT record_offset) AS records
FROM rec GROUP BY topic, part_no
"""

DUPLICATE_DELIVERIES_SQL = _RECORDS + """
SELECT topic, part_no, record_offset, count(*) AS copies FROM rec
GROUP BY topic, part_no, record_offset HAVING count(*) > 1
"""

FEED_ARRIVAL_PER_MINUTE_SQL = _RECORDS + """
, d AS (SELECT DISTINCT topic, part_no, record_offset, record_ts FROM rec)
SELECT topic, timezone('UTC', date_trunc('minute', record_ts)) AS minute, count(*) AS records,
       count(DISTINCT part_no) AS partitions
FROM d GROUP BY 1, 2
"""

RESUME_POSITIONS_SQL = _RECORDS + """
SELECT group_id, topic, part_no, start_offset, saved FROM resume
"""

CONSUMER_LAG_SQL = _RECORDS + """
, d AS (SELECT DISTINCT topic, part_no, record_offset FROM rec)
SELECT r.group_id, r.topic, r.part_no, r.start_offset, p.last_offset + 1 AS end_offset,
       (SELECT count(*) FROM d WHERE d.topic = r.topic AND d.part_no = r.part_no
          AND d.record_offset >= r.start_offset) AS pending
FROM resume r LEFT JOIN parts p USING (topic, part_no)
"""

FEED_QUALITY_SUMMARY_SQL = """
SELECT topic, outcome, count(*) AS records FROM (
  SELECT * FROM (""" + RECHARGE_FACTS_CTE + """ SELECT topic, outcome FROM cls)
  UNION ALL SELECT * FROM (""" + TOPUP_FACTS_CTE + """ SELECT topic, outcome FROM cls)
  UNION ALL SELECT * FROM (""" + ORDER_FACTS_CTE + """ SELECT topic, outcome FROM cls)
) GROUP BY topic, outcome
"""

FEED_FIELD_PROFILE_SQL = """
WITH feed AS (
  SELECT DISTINCT topic, part_no, record_offset, record_ts, value
  FROM (SELECT * FROM recharge_feed UNION ALL SELECT * FROM topup_feed)
), objects AS (
  SELECT topic, part_no, record_offset, record_ts, value::JSON AS v FROM feed
  WHERE CASE WHEN value IS NOT NULL AND json_valid(value) THEN json_type(value::JSON) = 'OBJECT' ELSE false END
), fields AS (
  SELECT o.topic, o.part_no, o.record_offset, o.record_ts, e.key AS field, e.type AS t FROM objects o, json_each(o.v) e
), kinds AS (
  SELECT DISTINCT * REPLACE (CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
                             WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS t) FROM fields
)
SELECT topic, field, t AS kind, count(*) AS records, timezone('UTC', min(record_ts)) AS first_seen,
       timezone('UTC', max(record_ts)) AS last_seen
FROM kinds GROUP BY topic, field, t
"""
