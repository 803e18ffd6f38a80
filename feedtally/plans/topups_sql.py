"""Check SQL (DuckDB dialect) for the top-up reports in ``topups.py``."""

#: Decoded, classified, distinct top-up records and their facts.
TOPUP_FACTS_CTE = r"""
WITH feed AS (
  SELECT DISTINCT topic, part_no, record_offset, record_ts, value FROM topup_feed
), dec AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value)
                 THEN json_type(value::JSON) = 'OBJECT' ELSE false END AS ok
  FROM feed
), fields AS (
  SELECT *,
    CASE WHEN ok THEN json_extract_string(value, '$.phoneNum') END AS phoneNum,
    CASE WHEN ok THEN json_extract_string(value, '$.money') END AS money,
    CASE WHEN ok THEN json_extract_string(value, '$.date') END AS date
  FROM dec
), cls AS (
  SELECT *, CASE
    WHEN NOT ok THEN 'unparsable'
    WHEN phoneNum IS NULL THEN 'no_phone'
    WHEN NOT coalesce(regexp_full_match(trim(money), '[+-]?[0-9]+([.][0-9]+)?'), false)
      THEN 'bad_money'
    WHEN date IS NULL OR length(date) < 10 THEN 'bad_date'
    ELSE 'fact' END AS outcome
  FROM fields
), f AS (
  SELECT topic, part_no, record_offset, phoneNum AS phone,
         CAST(trim(money) AS DECIMAL(18,2)) AS money,
         substr(date, 1, 10) AS day, substr(date, 1, 7) AS month, date
  FROM cls WHERE outcome = 'fact'
)
"""

NORMALIZED_DAY = r"""
CASE WHEN regexp_matches(date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( |$)') THEN
  CAST(try_strptime(regexp_extract(date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( |$)', 1) || '-'
       || lpad(regexp_extract(date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( |$)', 2), 2, '0') || '-'
       || lpad(regexp_extract(date, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})( |$)', 3), 2, '0'),
       '%Y-%m-%d') AS DATE) END
"""

TOPUP_REJECTS_SQL = TOPUP_FACTS_CTE + """
SELECT topic, part_no, record_offset, outcome AS reason, value FROM cls WHERE outcome <> 'fact'
"""

TOPUP_FACTS_SQL = TOPUP_FACTS_CTE + """
SELECT topic, part_no, record_offset, phone, money, day, month FROM f
"""

TOPUP_NORMALIZED_DAY_SQL = TOPUP_FACTS_CTE + """
SELECT topic, part_no, record_offset, date AS raw_date, """ + NORMALIZED_DAY + """ AS day
FROM fields WHERE ok AND date IS NOT NULL
"""

TOPUP_DAILY_TOTAL_SQL = TOPUP_FACTS_CTE + """
SELECT day, CAST(sum(money) AS DECIMAL(38,2)) AS amount FROM f GROUP BY day
"""

TOPUP_DAILY_NORMALIZED_TOTAL_SQL = TOPUP_FACTS_CTE + """
SELECT """ + NORMALIZED_DAY + """ AS day, count(*) AS topups,
       CAST(sum(money) AS DECIMAL(38,2)) AS amount
FROM f GROUP BY 1
"""

TOPUP_MONTHLY_SUM_SQL = TOPUP_FACTS_CTE + """
SELECT month, phone, CAST(sum(trunc(money)) AS BIGINT) AS amount FROM f GROUP BY month, phone
"""

TOPUP_MONTHLY_AVG_SQL = TOPUP_FACTS_CTE + """
SELECT month, phone, CAST(sum(money) AS DOUBLE) / count(*) AS avg_amount
FROM f GROUP BY month, phone
"""

TOPUP_TOP_PHONES_MONTHLY_SQL = TOPUP_FACTS_CTE + """
, mp AS (SELECT month, phone, CAST(sum(money) AS DECIMAL(38,2)) AS amount, count(*) AS topups
         FROM f GROUP BY month, phone),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY amount DESC, phone) AS INTEGER)
                AS rank_no FROM mp)
SELECT month, rank_no, phone, amount, topups FROM r WHERE rank_no <= 10
"""

TOPUP_SESSIONS_SQL = TOPUP_FACTS_CTE + """
, t AS (
  SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S') AS ts FROM f
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), t2 AS (
  SELECT *, CASE WHEN lag(ts) OVER w IS NULL
                   OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS st
  FROM t WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY phone ORDER BY ts, topic, part_no, record_offset)
), t3 AS (
  SELECT *, sum(st) OVER (PARTITION BY phone ORDER BY ts, topic, part_no, record_offset
                          ROWS UNBOUNDED PRECEDING) AS sid
  FROM t2
)
SELECT phone, min(ts) AS session_start, max(ts) AS session_end, count(*) AS topups,
       CAST(sum(money) AS DECIMAL(38,2)) AS amount
FROM t3 GROUP BY phone, sid
"""

TOPUP_HOURLY_TOTAL_SQL = TOPUP_FACTS_CTE + """
SELECT substr(date, 1, 13) AS hour, count(*) AS topups, CAST(sum(money) AS DECIMAL(38,2)) AS amount
FROM f GROUP BY 1
"""

TOPUP_DOUBLE_CHARGES_SQL = TOPUP_FACTS_CTE + """
, t AS (
  SELECT DISTINCT f.*, cls.value, epoch(try_strptime(f.date, '%Y-%m-%d %H:%M:%S')) AS secs
  FROM f JOIN cls USING (topic, part_no, record_offset)
  WHERE regexp_full_match(f.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
), p AS (
  SELECT *, secs - lag(secs) OVER w AS gap, value = lag(value) OVER w AS same_message
  FROM t WHERE secs IS NOT NULL
  WINDOW w AS (PARTITION BY phone, money ORDER BY secs, topic, part_no, record_offset)
)
SELECT topic, part_no, record_offset, phone, money, CAST(gap AS BIGINT) AS gap_seconds, same_message FROM p WHERE gap <= 300
"""
