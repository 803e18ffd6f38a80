"""Check SQL (DuckDB dialect) for the order and IP range reports in ``sales.py``."""

#: Split, classified, distinct order lines and their facts.
ORDER_FACTS_CTE = r"""
WITH feed AS (
  SELECT DISTINCT topic, part_no, record_offset, record_ts, value FROM order_feed
), sp AS (
  SELECT *, CASE WHEN value IS NULL THEN NULL
                 WHEN value = '' THEN ['']
                 WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(value, ' '), ' ') END AS fs
  FROM feed
), q AS (
  SELECT *, fs[2] AS ip_text,
         regexp_full_match(coalesce(fs[2], ''), '[0-9]+[.][0-9]+[.][0-9]+[.][0-9]+') AS quad
  FROM sp
), cls AS (
  SELECT *, CASE
    WHEN value IS NULL THEN 'no_value'
    WHEN len(fs) < 5 THEN 'too_few_fields'
    WHEN NOT (regexp_full_match(fs[5], '-?[0-9]+') AND TRY_CAST(fs[5] AS BIGINT) IS NOT NULL)
      THEN 'bad_money'
    WHEN NOT quad
      OR TRY_CAST(string_split(ip_text, '.')[1] AS BIGINT) IS NULL
      OR TRY_CAST(string_split(ip_text, '.')[1] AS BIGINT) > 255
      OR TRY_CAST(string_split(ip_text, '.')[2] AS BIGINT) IS NULL
      OR TRY_CAST(string_split(ip_text, '.')[2] AS BIGINT) > 255
      OR TRY_CAST(string_split(ip_text, '.')[3] AS BIGINT) IS NULL
      OR TRY_CAST(string_split(ip_text, '.')[3] AS BIGINT) > 255
      OR TRY_CAST(string_split(ip_text, '.')[4] AS BIGINT) IS NULL
      OR TRY_CAST(string_split(ip_text, '.')[4] AS BIGINT) > 255
      THEN 'bad_ip'
    ELSE 'fact' END AS outcome
  FROM q
), f AS (
  SELECT topic, part_no, record_offset, ip_text AS ip,
         CAST(string_split(ip_text, '.')[1] AS BIGINT) * 16777216
           + CAST(string_split(ip_text, '.')[2] AS BIGINT) * 65536
           + CAST(string_split(ip_text, '.')[3] AS BIGINT) * 256
           + CAST(string_split(ip_text, '.')[4] AS BIGINT) AS ip_num,
         fs[3] AS category, CAST(fs[5] AS BIGINT) AS money,
         CASE WHEN regexp_full_match(fs[1], '-?[0-9]+') AND TRY_CAST(fs[1] AS BIGINT) IS NOT NULL
              THEN DATE '1970-01-01' + CAST(floor(CAST(fs[1] AS BIGINT) / 86400000.0) AS INTEGER)
              END AS day
  FROM cls WHERE outcome = 'fact'
)
"""

#: Parsed range lines, candidates, overlap flags and the checked range table.
IP_RANGES_CTE = r"""
WITH lines AS (SELECT DISTINCT line FROM ip_ranges),
p AS (
  SELECT line, string_split(line, '|') AS fs FROM lines
), pp AS (
  SELECT line, len(fs) AS n,
         CASE WHEN regexp_full_match(fs[3], '[0-9]+') THEN TRY_CAST(fs[3] AS BIGINT) END AS lo,
         CASE WHEN regexp_full_match(fs[4], '[0-9]+') THEN TRY_CAST(fs[4] AS BIGINT) END AS hi,
         fs[7] AS province
  FROM p
), st AS (
  SELECT *, CASE WHEN n < 7 THEN 'too_few_fields'
                 WHEN lo IS NULL OR hi IS NULL THEN 'bad_number'
                 WHEN lo > hi THEN 'reversed' ELSE 'candidate' END AS status
  FROM pp
), cand AS (
  SELECT DISTINCT lo, hi, province FROM st WHERE status = 'candidate'
), flagged AS (
  SELECT c.*, EXISTS (
    SELECT 1 FROM cand o
    WHERE o.lo <= c.hi AND c.lo <= o.hi
      AND (o.lo <> c.lo OR o.hi <> c.hi OR o.province IS DISTINCT FROM c.province)) AS is_overlap
  FROM cand c
), ranges AS (
  SELECT lo, hi, province FROM flagged WHERE NOT is_overlap
)
"""

ORDER_REJECTS_SQL = ORDER_FACTS_CTE + """
SELECT topic, part_no, record_offset, outcome AS reason, value FROM cls WHERE outcome <> 'fact'
"""

ORDER_FACTS_SQL = ORDER_FACTS_CTE + """
SELECT topic, part_no, record_offset, ip, ip_num, category, money FROM f
"""

IP_RANGE_TABLE_SQL = IP_RANGES_CTE + """
SELECT lo, hi, province FROM ranges
"""

IP_RANGE_REJECTS_SQL = IP_RANGES_CTE + """
SELECT line, status AS reason FROM st WHERE status <> 'candidate'
UNION ALL
SELECT s.line, 'overlap' AS reason FROM st s JOIN flagged g
  ON s.lo = g.lo AND s.hi = g.hi AND s.province IS NOT DISTINCT FROM g.province
WHERE s.status = 'candidate' AND g.is_overlap
"""

IP_RANGE_CONSOLIDATION_SQL = IP_RANGES_CTE + """
, h AS (
  SELECT r.*, CASE WHEN EXISTS (SELECT 1 FROM ranges o WHERE o.province IS NOT DISTINCT FROM r.province
                                AND o.hi + 1 = r.lo) THEN 0 ELSE 1 END AS head
  FROM ranges r
), c AS (SELECT *, sum(head) OVER (ORDER BY lo ROWS UNBOUNDED PRECEDING) AS chain FROM h)
SELECT min(lo) AS lo, max(hi) AS hi, province, count(*) AS ranges FROM c GROUP BY chain, province
"""

_ORDERS_WITH_RANGES = ORDER_FACTS_CTE.rstrip() + "," + IP_RANGES_CTE.replace("WITH lines", " lines", 1) + """
, located AS (
  SELECT f.*, coalesce(r.province, '查找失败') AS province
  FROM f LEFT JOIN ranges r ON f.ip_num BETWEEN r.lo AND r.hi
)
"""

ORDER_IP_PROVINCE_SQL = _ORDERS_WITH_RANGES + """
SELECT topic, part_no, record_offset, ip_num, province FROM located
"""

SALES_TOTAL_SQL = ORDER_FACTS_CTE + """
SELECT CAST(coalesce(sum(money), 0) AS BIGINT) AS amount FROM f
"""

SALES_BY_CATEGORY_SQL = ORDER_FACTS_CTE + """
SELECT category, CAST(sum(money) AS BIGINT) AS amount FROM f GROUP BY category
"""

SALES_BY_PROVINCE_SQL = _ORDERS_WITH_RANGES + """
SELECT province, CAST(sum(money) AS BIGINT) AS amount FROM located GROUP BY province
"""

SALES_BY_PROVINCE_CATEGORY_SQL = _ORDERS_WITH_RANGES + """
SELECT province, category, count(*) AS orders, CAST(sum(money) AS BIGINT) AS amount
FROM located GROUP BY province, category
"""

TOP_CATEGORIES_PER_PROVINCE_SQL = _ORDERS_WITH_RANGES + """
, pc AS (SELECT province, category, CAST(sum(money) AS BIGINT) AS amount
         FROM located GROUP BY province, category),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY province ORDER BY amount DESC, category)
                AS INTEGER) AS rank_no FROM pc)
SELECT province, rank_no, category, amount FROM r WHERE rank_no <= 3
"""

SALES_DAILY_BY_CATEGORY_SQL = ORDER_FACTS_CTE + """
SELECT day, category, count(*) AS orders, CAST(sum(money) AS BIGINT) AS amount
FROM f GROUP BY day, category
"""

ORDER_HOT_ADDRESSES_SQL = _ORDERS_WITH_RANGES + """
, a AS (SELECT ip_num, any_value(province) AS province, count(*) AS orders,
               CAST(sum(money) AS BIGINT) AS amount FROM located GROUP BY ip_num),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY orders DESC, ip_num) AS INTEGER) AS rank_no FROM a)
SELECT rank_no, ip_num,
       CAST(ip_num // 16777216 AS VARCHAR) || '.' || CAST((ip_num // 65536) % 256 AS VARCHAR) || '.'
       || CAST((ip_num // 256) % 256 AS VARCHAR) || '.' || CAST(ip_num % 256 AS VARCHAR) AS ip,
       province, orders, amount
FROM r WHERE rank_no <= 20
"""

UNMATCHED_IP_BLOCKS_SQL = _ORDERS_WITH_RANGES + """
SELECT ip_num // 65536 AS block,
       CAST(ip_num // 16777216 AS VARCHAR) || '.' || CAST((ip_num // 65536) % 256 AS VARCHAR)
       || '.0.0' AS block_start,
       count(*) AS orders, CAST(sum(money) AS BIGINT) AS amount
FROM located WHERE province = '查找失败' GROUP BY 1, 2
"""
