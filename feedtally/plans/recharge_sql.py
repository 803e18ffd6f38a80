"""Check SQL (DuckDB dialect) for the recharge reports.

Each constant states, in plain SQL over the stored tables registered as views
under their own names, what the matching report in ``recharge.py`` returns.
The test suite runs both and compares the rows.
"""

#: Decoded, classified, distinct recharge records and their facts.
RECHARGE_FACTS_CTE = r"""
WITH feed AS (
  SELECT DISTINCT topic, part_no, record_offset, record_ts, value FROM recharge_feed
), dec AS (
  SELECT *, CASE WHEN value IS NOT NULL AND json_valid(value)
                 THEN json_type(value::JSON) = 'OBJECT' ELSE false END AS ok
  FROM feed
), fields AS (
  SELECT *,
    CASE WHEN ok THEN json_extract_string(value, '$.serviceName') END AS serviceName,
    CASE WHEN ok THEN json_extract_string(value, '$.bussinessRst') END AS bussinessRst,
    CASE WHEN ok THEN json_extract_string(value, '$.chargefee') END AS chargefee,
    CASE WHEN ok THEN json_extract_string(value, '$.provinceCode') END AS provinceCode,
    CASE WHEN ok THEN json_extract_string(value, '$.requestId') END AS requestId,
    CASE WHEN ok THEN json_extract_string(value, '$.receiveNotifyTime') END AS receiveNotifyTime,
    CASE WHEN ok THEN json_extract_string(value, '$.channelCode') END AS channelCode,
    CASE WHEN ok THEN json_extract_string(value, '$.phoneno') END AS phoneno,
    CASE WHEN ok THEN json_extract_string(value, '$.retMsg') END AS retMsg
  FROM dec
), cls AS (
  SELECT *, CASE
    WHEN NOT ok THEN 'unparsable'
    WHEN serviceName IS NULL THEN 'no_service'
    WHEN serviceName <> 'reChargeNotifyReq' THEN 'filtered'
    WHEN bussinessRst IS NULL THEN 'no_result'
    WHEN requestId IS NULL OR length(requestId) < 10 THEN 'bad_request_id'
    WHEN bussinessRst = '0000'
         AND NOT coalesce(regexp_full_match(trim(chargefee), '[+-]?[0-9]+([.][0-9]+)?'), false)
      THEN 'bad_fee'
    ELSE 'fact' END AS outcome
  FROM fields
), dict AS (
  SELECT DISTINCT code, province FROM province_codes
), facts AS (
  SELECT c.topic, c.part_no, c.record_offset, c.record_ts, c.requestId, c.receiveNotifyTime,
         c.provinceCode, c.channelCode, c.phoneno, c.retMsg,
         substr(c.requestId, 1, 8) AS day, substr(c.requestId, 1, 10) AS hour,
         coalesce(d.province, '无') AS province,
         CASE WHEN c.bussinessRst = '0000' THEN CAST(trim(c.chargefee) AS DECIMAL(18,2))
              ELSE CAST(0 AS DECIMAL(18,2)) END AS amount
  FROM cls c LEFT JOIN dict d ON d.code = c.provinceCode
  WHERE c.outcome = 'fact'
), f AS (
  SELECT *, CASE WHEN amount <> 0 THEN 1 ELSE 0 END AS success,
         CASE WHEN regexp_full_match(substr(requestId, 1, 17), '[0-9]{17}')
              THEN epoch_ms(try_strptime(substr(requestId, 1, 14), '%Y%m%d%H%M%S'))
                   + CAST(substr(requestId, 15, 3) AS BIGINT) END AS request_ms,
         CASE WHEN regexp_full_match(substr(receiveNotifyTime, 1, 17), '[0-9]{17}')
              THEN epoch_ms(try_strptime(substr(receiveNotifyTime, 1, 14), '%Y%m%d%H%M%S'))
                   + CAST(substr(receiveNotifyTime, 15, 3) AS BIGINT) END AS notify_ms
  FROM facts
)
"""

RECHARGE_DECODE_SQL = RECHARGE_FACTS_CTE + """
SELECT topic, part_no, record_offset, ok, serviceName, bussinessRst, chargefee, provinceCode,
       requestId, receiveNotifyTime FROM fields
"""

RECHARGE_REJECTS_SQL = RECHARGE_FACTS_CTE + """
SELECT topic, part_no, record_offset, outcome AS reason, value FROM cls
WHERE outcome NOT IN ('fact', 'filtered')
"""

RECHARGE_FACTS_SQL = RECHARGE_FACTS_CTE + """
SELECT topic, part_no, record_offset, day, hour, province, amount, success FROM f
"""

RECHARGE_MEASURES_SQL = RECHARGE_FACTS_CTE + """
SELECT day, hour, province, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(sum(success) AS BIGINT) AS successes
FROM f GROUP BY day, hour, province
"""

RECHARGE_TOTALS_SQL = RECHARGE_FACTS_CTE + """
SELECT count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS amount,
       CAST(coalesce(sum(success), 0) AS BIGINT) AS successes
FROM f
"""

RECHARGE_DAILY_ORDERS_SQL = RECHARGE_FACTS_CTE + """
SELECT day, count(*) AS orders FROM f GROUP BY day
"""

RECHARGE_FAILURES_SQL = RECHARGE_FACTS_CTE + """
SELECT hour, province, CAST(count(*) - sum(success) AS BIGINT) AS failures
FROM f GROUP BY hour, province
"""

_PROVINCE_SUCCESS = """
, ps AS (
  SELECT province, count(*) AS orders, sum(success) AS s FROM f GROUP BY province
)
"""

PROVINCE_SUCCESS_SQL = RECHARGE_FACTS_CTE + _PROVINCE_SUCCESS + """
SELECT province, orders,
       CAST(((2000 * s + orders) // (2 * orders)) / 10 AS DECIMAL(4,1)) AS success_pct
FROM ps
"""

PROVINCES_BY_VOLUME_SQL = RECHARGE_FACTS_CTE + _PROVINCE_SUCCESS + """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, province ASC) AS INTEGER) AS rank_no,
       province, orders,
       CAST(((2000 * s + orders) // (2 * orders)) / 10 AS DECIMAL(4,1)) AS success_pct
FROM ps
"""

TOP_PROVINCES_SQL = "SELECT * FROM (" + PROVINCES_BY_VOLUME_SQL + ") WHERE rank_no <= 10"

RECHARGE_HOURLY_SQL = RECHARGE_FACTS_CTE + """
SELECT hour, count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM f GROUP BY hour
"""

RECHARGE_DAILY_PROVINCE_SQL = RECHARGE_FACTS_CTE + """
SELECT day, province, count(*) AS orders, CAST(sum(success) AS BIGINT) AS successes,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(((2000 * sum(success) + count(*)) // (2 * count(*))) / 10 AS DECIMAL(4,1)) AS success_pct
FROM f GROUP BY day, province
"""

PROVINCE_HOURLY_RANK_SQL = RECHARGE_FACTS_CTE + """
, hp AS (SELECT hour, province, count(*) AS orders FROM f GROUP BY hour, province)
SELECT hour,
       CAST(row_number() OVER (PARTITION BY hour ORDER BY orders DESC, province)
            AS INTEGER) AS rank_no,
       province, orders
FROM hp
"""

RECHARGE_FAILURE_ALERTS_SQL = RECHARGE_FACTS_CTE + """
, hp AS (SELECT hour, province, count(*) AS orders, CAST(count(*) - sum(success) AS BIGINT) AS failures
         FROM f GROUP BY hour, province)
SELECT hour, province, orders, failures,
       CAST(((2000 * failures + orders) // (2 * orders)) / 10 AS DECIMAL(4,1)) AS failure_pct
FROM hp WHERE orders >= 10 AND 100 * failures >= 25 * orders
"""

UNKNOWN_PROVINCE_CODES_SQL = RECHARGE_FACTS_CTE + """
SELECT provinceCode AS code, count(*) AS orders FROM f
WHERE provinceCode IS NULL OR provinceCode NOT IN (SELECT code FROM dict)
GROUP BY provinceCode
"""

RECHARGE_LATENCY_SQL = RECHARGE_FACTS_CTE + """
SELECT topic, part_no, record_offset, hour, province, notify_ms - request_ms AS latency_ms FROM f
"""

RECHARGE_LATENCY_BY_HOUR_SQL = RECHARGE_FACTS_CTE + """
SELECT hour, count(*) AS facts, avg(notify_ms - request_ms) AS avg_ms,
       min(notify_ms - request_ms) AS min_ms, max(notify_ms - request_ms) AS max_ms
FROM f WHERE notify_ms - request_ms IS NOT NULL GROUP BY hour
"""

_DELAY = """
, dl AS (SELECT *, epoch_us(record_ts) - request_ms * 1000 AS delay_us FROM f)
"""

LATE_NOTIFICATIONS_SQL = RECHARGE_FACTS_CTE + _DELAY + """
SELECT topic, part_no, record_offset, hour, province,
       CAST(floor(delay_us / 1000000.0) AS BIGINT) AS lag_seconds
FROM dl WHERE floor(delay_us / 1000000.0) > 3600
"""

LATENESS_PROFILE_SQL = RECHARGE_FACTS_CTE + _DELAY + """
SELECT CASE WHEN delay_us IS NULL THEN 'unparsed' WHEN delay_us < 0 THEN 'negative'
            WHEN delay_us < 60000000 THEN 'under_1m' WHEN delay_us < 3600000000 THEN '1m_to_1h'
            WHEN delay_us < 86400000000 THEN '1h_to_1d' ELSE 'over_1d' END AS band,
       count(*) AS facts
FROM dl GROUP BY 1
"""

DUPLICATE_REQUEST_IDS_SQL = RECHARGE_FACTS_CTE + """
SELECT requestId, count(*) AS records, timezone('UTC', min(record_ts)) AS first_offset_ts
FROM f GROUP BY requestId HAVING count(*) >= 2
"""

RECHARGE_SLIDING_VOLUME_SQL = RECHARGE_FACTS_CTE + """
, t AS (SELECT *, request_ms // 300000 AS slot FROM f WHERE request_ms IS NOT NULL),
w AS (SELECT slot AS s, * FROM t UNION ALL SELECT slot - 1 AS s, * FROM t)
SELECT make_timestamp(s * 300000 * 1000) AS window_start,
       make_timestamp((s * 300000 + 600000) * 1000) AS window_end,
       count(*) AS orders, CAST(sum(success) AS BIGINT) AS successes,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount
FROM w GROUP BY s
"""

RECHARGE_CHANNEL_SUCCESS_SQL = RECHARGE_FACTS_CTE + """
SELECT channelCode, count(*) AS orders, CAST(sum(success) AS BIGINT) AS successes,
       CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       CAST(((2000 * sum(success) + count(*)) // (2 * count(*))) / 10 AS DECIMAL(4,1)) AS success_pct
FROM f GROUP BY channelCode
"""

RECHARGE_FAILURE_MESSAGES_SQL = RECHARGE_FACTS_CTE + """
SELECT retMsg, province, count(*) AS failures FROM f WHERE success = 0 GROUP BY retMsg, province
"""

RECHARGE_HOUR_REVISIONS_SQL = RECHARGE_FACTS_CTE.replace("LEFT JOIN dict d ON d.code = c.provinceCode", "LEFT JOIN dict d ON false") + """
, h AS (SELECT *, epoch_us(try_strptime(hour, '%Y%m%d%H')) + 3600000000 AS end_us FROM f
        WHERE regexp_full_match(hour, '[0-9]{10}'))
SELECT hour, count(*) FILTER (WHERE epoch_us(record_ts) < end_us) AS orders_at_end,
       CAST(coalesce(sum(amount) FILTER (WHERE epoch_us(record_ts) < end_us), 0) AS DECIMAL(38,2)) AS amount_at_end,
       count(*) AS orders, CAST(sum(amount) AS DECIMAL(38,2)) AS amount,
       timezone('UTC', max(record_ts)) AS last_arrival
FROM h WHERE end_us IS NOT NULL GROUP BY hour
"""

RECHARGE_CHANNEL_OUTAGES_SQL = RECHARGE_FACTS_CTE.replace("LEFT JOIN dict d ON d.code = c.provinceCode", "LEFT JOIN dict d ON false") + """
, runs AS (
  SELECT *, coalesce(sum(success) OVER (PARTITION BY channelCode ORDER BY requestId, success, topic, part_no, record_offset
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS run FROM f)
SELECT channelCode, min(requestId) AS first_request, max(requestId) AS last_request, count(*) AS failures
FROM runs WHERE success = 0 GROUP BY channelCode, run HAVING count(*) >= 5
"""

RECHARGE_RECOVERY_SQL = RECHARGE_FACTS_CTE.replace("LEFT JOIN dict d ON d.code = c.provinceCode", "LEFT JOIN dict d ON false") + """
, t AS (SELECT * FROM f WHERE request_ms IS NOT NULL AND phoneno IS NOT NULL),
r AS (
  SELECT day, channelCode, phoneno, EXISTS (
    SELECT 1 FROM t s WHERE s.success = 1 AND s.phoneno = t.phoneno AND s.request_ms BETWEEN t.request_ms AND t.request_ms + 86400000) AS recovered
  FROM t WHERE success = 0)
SELECT day, channelCode, count(*) AS failures, count(*) FILTER (WHERE recovered) AS recovered,
       count(DISTINCT phoneno) FILTER (WHERE NOT recovered) AS lost_phones
FROM r GROUP BY day, channelCode
"""
