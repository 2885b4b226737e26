"""Layouts, names and fixed values of the trade and forest-fire data."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten positional fields of a transaction line, in file order.
TRADE_FIELDS = [
    "country",
    "year",
    "commodity_code",
    "commodity",
    "flow",
    "price",
    "weight",
    "unit",
    "amount",
    "category",
]
TEXT_FIELDS = ["country", "commodity_code", "commodity", "flow", "unit", "category"]
NUMBER_FIELDS = ["price", "weight", "amount"]
TRADE_WIDTH = len(TRADE_FIELDS)

TYPED_TRADE_SCHEMA = T.StructType(
    [
        T.StructField("country", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("commodity_code", T.StringType()),
        T.StructField("commodity", T.StringType()),
        T.StructField("flow", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("category", T.StringType()),
    ]
)

# Landed transaction lines, one row per physical line of a delivered file.
TRADE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Lines of the cleaned store.
CLEANED_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("src_file", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("cleaned_at", T.TimestampType()),
    ]
)

# Sentinels the cleaning writes for missing values.
MISSING_TEXT = "Unknown"
MISSING_NUMBER = "-1"

# Valid years of the cleaning, inclusive.
YEAR_MIN = 1900
YEAR_MAX = 2100

# Cleaning outcomes, in the order the checks apply.
EMPTY = "EMPTY"
SKIPPED_HEADER = "SKIPPED_HEADER"
PARSE_ERROR = "PARSE_ERROR"
BAD_YEAR = "BAD_YEAR"
EMITTED = "EMITTED"
STATUSES = [EMPTY, SKIPPED_HEADER, PARSE_ERROR, BAD_YEAR, EMITTED]

# Lower-case spellings that mean Brazil.
BRAZIL_ALIASES = ["brazil", "brasil"]

# Trade flows as exact text.
FLOWS = ["Export", "Import", "Re-Export", "Re-Import"]

# Commodity code of aggregate rows.
TOTAL_CODE = "TOTAL"

# Report labels of the 2016 Brazil price extremes.
CHEAPEST_LABEL = "CheapestTransaction2016_Brazil"
DEAREST_LABEL = "MostExpensiveTransaction2016_Brazil"

# Forest-fire observation layout: 13 comma-separated fields.
FIRE_FIELDS = [
    "x",
    "y",
    "month",
    "day",
    "ffmc",
    "dmc",
    "dc",
    "isi",
    "temp",
    "rh",
    "wind",
    "rain",
    "area",
]
FIRE_INT_FIELDS = ["x", "y", "rh"]
FIRE_TEXT_FIELDS = ["month", "day"]
FIRE_WIDTH = len(FIRE_FIELDS)
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]
