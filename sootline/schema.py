"""The fixed measurement schema: 28 feed item fields plus the collection stamp.

Every column is stored as nullable text exactly as the feed sends it; numbers and
times are read from the text at query time (see ``sootline.functions.values``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 item fields of a feed response, in feed order.
ITEM_COLUMNS = [
    "stationName", "mangName", "sidoName", "dataTime",
    "so2Value", "coValue", "o3Value", "no2Value",
    "pm10Value", "pm10Value24", "pm25Value", "pm25Value24",
    "khaiValue", "khaiGrade",
    "so2Grade", "coGrade", "o3Grade", "no2Grade",
    "pm10Grade", "pm25Grade", "pm10Grade1h", "pm25Grade1h",
    "so2Flag", "coFlag", "o3Flag", "no2Flag", "pm10Flag", "pm25Flag",
]

# The collection stamp added to every row of a poll: UTC+9 wall time, 'yyyy-MM-dd HH:mm:ss'.
STAMP_COLUMN = "collected_at"

# All 29 measurement-table columns in table order.
READING_COLUMNS = ITEM_COLUMNS + [STAMP_COLUMN]

# The nine numeric value columns and the nine grade columns.
VALUE_COLUMNS = [
    "so2Value", "coValue", "o3Value", "no2Value",
    "pm10Value", "pm10Value24", "pm25Value", "pm25Value24", "khaiValue",
]
GRADE_COLUMNS = [
    "khaiGrade", "so2Grade", "coGrade", "o3Grade", "no2Grade",
    "pm10Grade", "pm25Grade", "pm10Grade1h", "pm25Grade1h",
]

# The five columns of a manual export.
MANUAL_COLUMNS = ["stationName", "dataTime", "pm10Value", "pm25Value", "sidoName"]

# The six pollutants correlated with each other, in report order, with their source columns.
POLLUTANTS = [
    ("so2", "so2Value"),
    ("co", "coValue"),
    ("o3", "o3Value"),
    ("no2", "no2Value"),
    ("pm10", "pm10Value"),
    ("pm25", "pm25Value"),
]

READING_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in READING_COLUMNS])
ITEM_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in ITEM_COLUMNS])
