"""Schemas of the raw inputs and the names of their record keys."""

from __future__ import annotations

from pyspark.sql import types as T

#: A record is identified by its topic, partition and offset.
RECORD_KEY = ["topic", "part_no", "record_offset"]

#: One record read from a topic, value still undecoded.
FEED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("record_offset", T.LongType()),
    T.StructField("record_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

PROVINCE_CODES_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("province", T.StringType()),
])

IP_RANGES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])

CHAT_LINES_SCHEMA = T.StructType([
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

STREAM_POSITIONS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("next_offset", T.LongType()),
    T.StructField("saved_ts", T.TimestampType()),
])

#: Fields of a recharge notification that the reports read, all as text.
RECHARGE_FIELDS = ["serviceName", "bussinessRst", "chargefee", "provinceCode",
                   "requestId", "receiveNotifyTime"]
#: Extra notification field read only by the success model.
RECHARGE_EXTRA_FIELDS = ["channelCode"]

TOPUP_FIELDS = ["phoneNum", "money", "date"]

TABLE_SCHEMAS = {
    "recharge_feed": FEED_SCHEMA,
    "topup_feed": FEED_SCHEMA,
    "order_feed": FEED_SCHEMA,
    "province_codes": PROVINCE_CODES_SCHEMA,
    "ip_ranges": IP_RANGES_SCHEMA,
    "chat_lines": CHAT_LINES_SCHEMA,
    "stream_positions": STREAM_POSITIONS_SCHEMA,
}

#: Topic names of the three feeds and the consumer group of each job.
RECHARGE_TOPIC = "recharge-notify"
TOPUP_TOPIC = "phone-topup"
ORDER_TOPIC = "order-log"
