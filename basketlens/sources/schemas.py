"""Declared schemas of the input tables and of the typed log.

Inputs are read with these schemas rather than inferred ones, so a file with
a drifted type fails loudly at the edge instead of deep inside a report.
"""

from pyspark.sql import types as T

LOG_COLUMNS = (
    "user_id",
    "item_id",
    "cat_id",
    "seller_id",
    "brand_id",
    "time_stamp",
    "action_type",
)

USER_LOG = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("cat_id", T.LongType()),
        T.StructField("seller_id", T.LongType()),
        T.StructField("brand_id", T.LongType()),
        T.StructField("time_stamp", T.StringType()),
        T.StructField("action_type", T.IntegerType()),
    ]
)

USER_INFO = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("age_range", T.IntegerType()),
        T.StructField("gender", T.IntegerType()),
    ]
)

TRAIN_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
    ]
)

TEST_PAIRS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("prob", T.DoubleType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "user_log": USER_LOG,
    "user_info": USER_INFO,
    "train_pairs": TRAIN_PAIRS,
    "test_pairs": TEST_PAIRS,
    "log_lines": LOG_LINES,
}
