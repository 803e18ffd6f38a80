"""feedtally: recharge, top-up and order-sales monitoring on Spark.

The package decodes raw topic records (JSON notifications, space-delimited
order lines, text lines), checks and enriches them from lookup tables
(province codes, IP ranges) and computes the monitoring reports, either over
stored tables in one batch run or continuously with Structured Streaming.
"""

__version__ = "0.1.0"
