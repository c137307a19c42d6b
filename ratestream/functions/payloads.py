"""JSON payloads: topic snapshots and raw feed responses."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from ratestream.schemas import FEED_ENVELOPE, RATES_MAP


def decode_payload(records: DataFrame) -> DataFrame:
    """Topic records reduced to their payload as text; key, offsets and broker time are dropped."""
    return records.select(F.col("value").cast("string").alias("value"))


# Strict JSON: double quotes only, and no bare NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _single_object(text: Column, schema: MapType | StructType) -> Column:
    """The text parsed as one JSON object; null for anything else, also for text after the object.

    Spark's parser stops after the first value. So the text is read as the
    first of two elements of an array; the second holds a hash of the text,
    which is only found there if the text is exactly one value.
    """
    text = text.cast("string")
    mark = F.xxhash64(text).cast("string")
    pair = F.concat(F.lit("["), text, F.lit(',{"data":{"base":"'), mark, F.lit('"}}]'))
    elements = F.from_json(pair, ArrayType(schema), STRICT)
    last = F.get(elements, F.lit(1))["data"]
    found = last["base"] == mark if isinstance(schema, StructType) else last == F.concat(F.lit('{"base":"'), mark, F.lit('"}'))
    whole = text.rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size(elements) == 2) & found
    return F.when(whole, F.get(elements, F.lit(0)))


def parse_snapshot(payload: Column) -> Column:
    """A snapshot payload (text or bytes) as a map of currency code to rate text.

    JSON strings are kept as they are, numbers become their text, nested
    values their JSON text and JSON null a null rate. Malformed text, arrays
    and null payloads give a null map; ``{}`` gives an empty map. A code that
    repeats in one object keeps both entries.
    """
    return _single_object(payload, RATES_MAP)


def is_json_object(text: Column) -> Column:
    """True when the text parses as one JSON object; null when the text is null."""
    return F.when(text.isNotNull(), _single_object(text, RATES_MAP).isNotNull())


def _envelope(body: Column) -> Column:
    return _single_object(body, FEED_ENVELOPE)


def extract_rates(body: Column) -> Column:
    """The object at ``data.rates`` of a feed response, as a rates map.

    Null when the body is not a JSON object or holds no object there; an
    empty object gives an empty map.
    """
    return _envelope(body)["data"]["rates"]


def extract_spot(body: Column) -> Column:
    """``struct<currency, rate>`` from ``data.base`` and ``data.amount`` of a spot quote."""
    data = _envelope(body)["data"]
    return F.struct(data["base"].alias("currency"), data["amount"].alias("rate"))


def encode_snapshot(rates: Column) -> Column:
    """A rates map as the UTF-8 JSON bytes of one topic record."""
    return F.encode(F.to_json(rates), "UTF-8")
