"""Schemas of the data the jobs read and write."""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# One tick as the ingest jobs write it: the rate stays text until the roll-up.
TICK = StructType(
    [
        StructField("currency", StringType()),
        StructField("rate", StringType()),
        StructField("ts", TimestampType()),
    ]
)

HOUR_KEYS = ["year", "month", "day", "hour"]

# A tick as read from the lake: the hour keys come from the directory names.
LAKE_TICK = StructType(TICK.fields + [StructField(k, IntegerType()) for k in HOUR_KEYS])

# A snapshot payload: currency code to rate text.
RATES_MAP = MapType(StringType(), StringType())

# Raw feed response of the rates endpoint, and of the single-pair spot endpoint.
FEED_ENVELOPE = StructType(
    [
        StructField(
            "data",
            StructType(
                [
                    StructField("rates", RATES_MAP),
                    StructField("base", StringType()),
                    StructField("amount", StringType()),
                ]
            ),
        )
    ]
)

# Records of the snapshot topic, as the topic source delivers them.
TOPIC_RECORD = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# Hourly statistics as the roll-up produces them.
HOUR_STATS = StructType(
    [
        StructField("hour_start", TimestampNTZType()),
        StructField("currency", StringType()),
        StructField("average_rate", DoubleType()),
        StructField("min_rate", FloatType()),
        StructField("max_rate", FloatType()),
    ]
)

# Rows of the stored statistics table.
STORED_STATS = StructType(
    [StructField("id", LongType())]
    + HOUR_STATS.fields
    + [StructField("insert_date", TimestampNTZType())]
)

# The progress ledger: each value is the next local hour to process.
LEDGER = StructType([StructField("insert_timestamp", TimestampNTZType())])

# Rows of the raw rates table.
RAW_TICK = StructType(
    [
        StructField("currency", StringType()),
        StructField("rate", FloatType()),
        StructField("ts", TimestampType()),
    ]
)

# The raw rates table itself; the table assigns the id.
RAW_TABLE = StructType([StructField("id", LongType())] + RAW_TICK.fields)

# The newest rate of each currency, with the topic record that gave it.
LATEST_RATE = StructType(
    [
        StructField("currency", StringType()),
        StructField("rate", FloatType()),
        StructField("updated_at", TimestampType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
    ]
)

# The SQL statistics table, whose columns hold 32-bit floats, and the rows it would refuse.
REFUSED_STATS = StructType(
    [
        StructField("currency", StringType()),
        StructField("ts", TimestampNTZType()),
        StructField("average_rate", FloatType()),
        StructField("min_rate", FloatType()),
        StructField("max_rate", FloatType()),
        StructField("insert_date", TimestampNTZType()),
    ]
)
SQL_STATS = StructType([StructField("id", LongType())] + REFUSED_STATS.fields)

# Lines of the files in the landing folder.
TICK_LINE = StructType(
    [
        StructField("file_name", StringType()),
        StructField("file_modified", TimestampType()),
        StructField("line_no", IntegerType()),
        StructField("value", StringType()),
    ]
)
