"""Check SQL (DuckDB dialect) for the word-count reports in ``text.py``."""

_TOKENS = r"""
WITH t AS (
  SELECT received_ts,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM chat_lines
), w AS (SELECT received_ts, unnest(toks) AS word FROM t)
"""

WORD_TOKENS_SQL = _TOKENS + "SELECT word FROM w"

WORD_COUNT_SQL = _TOKENS + "SELECT word, count(*) AS count FROM w GROUP BY word"

CHAT_WORD_COUNT_HOURLY_SQL = _TOKENS + """
SELECT timezone('UTC', date_trunc('hour', received_ts)) AS hour_start, word, count(*) AS count
FROM w GROUP BY 1, 2
"""
