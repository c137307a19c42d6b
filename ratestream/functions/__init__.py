"""Column functions shared by batch and streaming jobs."""

from ratestream.functions.clock import (
    dir_hour,
    floor_hour,
    hour_keys,
    hour_label,
    hour_path,
    instant,
    local_ntz,
    ntz,
    utc_ntz,
)
from ratestream.functions.lines import clean_line, line_fields, tick_time
from ratestream.functions.payloads import (
    encode_snapshot,
    extract_rates,
    extract_spot,
    is_json_object,
    parse_snapshot,
)
from ratestream.functions.rates import float_rate

__all__ = [
    "clean_line",
    "dir_hour",
    "encode_snapshot",
    "extract_rates",
    "extract_spot",
    "float_rate",
    "floor_hour",
    "hour_keys",
    "hour_label",
    "hour_path",
    "instant",
    "is_json_object",
    "line_fields",
    "local_ntz",
    "ntz",
    "parse_snapshot",
    "tick_time",
    "utc_ntz",
]
