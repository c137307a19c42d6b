import datetime as dt
import json
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratestream.functions import (
    encode_snapshot,
    extract_rates,
    extract_spot,
    float_rate,
    hour_label,
    hour_path,
    local_ntz,
    parse_snapshot,
    tick_time,
)
from ratestream.functions.clock import floor_hour, instant, ntz
from ratestream.operators.ticks import snapshot_ticks, split_tick_lines


def one(spark, col, data, schema="v string"):
    return [r[0] for r in spark.createDataFrame(data, schema).select(col.alias("x")).collect()]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("0.1", 0.10000000149011612),
        ("16777217", 16777216.0),
        (" 1.5 ", 1.5),
        ("1e-50", 0.0),
        ("1e39", math.inf),
        ("-1e39", -math.inf),
        ("Infinity", math.inf),
        ("-iNfInItY", -math.inf),
        ("2.118557e-01", 0.2118557035923004),
        (".5", 0.5),
        ("5.", 5.0),
        ("0.000000000000000000000000000000000000000001", 1.401298464324817e-45),
        ("abc", None),
        ("1,5", None),
        ("", None),
        ("n/a", None),
        ("-", None),
        ("0x1F", None),
        ("1.5f", None),
        ("1.2.3", None),
        ("inf", None),
        ("١٫٥", None),
        ("NULL", None),
        (None, None),
    ],
)
def test_float_rate(spark, text, expected):
    got = one(spark, float_rate(F.col("v")), [(text,)])[0]
    if expected is None:
        assert got is None
    else:
        assert got == pytest.approx(expected, rel=1e-7) or got == expected


@pytest.mark.parametrize("text", ["NaN", "nan", "-NaN", "+nan"])
def test_float_rate_nan(spark, text):
    assert math.isnan(one(spark, float_rate(F.col("v")), [(text,)])[0])


def test_float_rate_rounds_once_to_nearest_float(spark):
    import struct

    texts = ["0.1", "3.4028235e38", "1.00000005960464477539062499", "7.0000005", "123456.789"]
    got = one(spark, float_rate(F.col("v")), [(t,) for t in texts])
    for text, value in zip(texts, got):
        assert value == struct.unpack("f", struct.pack("f", float(text)))[0]


PAYLOADS = [
    ('{"EUR":"0.5","ILS":"3.5"}', [("EUR", "0.5"), ("ILS", "3.5")]),
    ('{"EUR":0.75,"JPY":140}', [("EUR", "0.75"), ("JPY", "140")]),
    ('{"EUR":null}', [("EUR", None)]),
    ('{"EUR":"1","EUR":"2"}', [("EUR", "1"), ("EUR", "2")]),
    ("{}", []),
    ('{"EUR":"0.5"', []),
    ("not json", []),
    ('[{"EUR":"1"}]', []),
    ('{"data":{"rates":{}}}', [("data", '{"rates":{}}')]),
    ('{"A":0.0000361,"B":1e39,"C":1.50}', [("A", "3.61E-5"), ("B", "1.0E39"), ("C", "1.5")]),
    ('{"\\u20ac":"1"}', [("€", "1")]),
    (None, []),
]


@pytest.mark.parametrize("payload,expected", PAYLOADS)
def test_snapshot_explodes_to_ticks(spark, payload, expected):
    records = spark.createDataFrame(
        [(1, 7, None if payload is None else bytearray(payload.encode()))], "partition int, offset bigint, value binary"
    )
    rows = snapshot_ticks(records).collect()
    assert sorted((r.currency, r.rate) for r in rows) == sorted(expected, key=lambda t: (t[0], t[1] or ""))


def test_parse_snapshot_is_null_for_non_objects(spark):
    got = one(spark, parse_snapshot(F.col("v")), [("[1]",), ("x",), (None,), ("{}",)])
    assert got[:3] == [None, None, None] and got[3] == {}


def test_feed_envelopes(spark):
    bodies = [
        ('{"data":{"rates":{"EUR":"0.5"},"other":1}}',),
        ('{"data":{"base":"BTC","amount":"26000.5"}}',),
        ('{"EUR":"0.5"}',),
        ('{"data":{"base":"BTC","amount":26000.5}}',),
        (None,),
    ]
    rates = one(spark, extract_rates(F.col("v")), bodies)
    spots = one(spark, extract_spot(F.col("v")), bodies)
    assert rates == [{"EUR": "0.5"}, None, None, None, None]
    assert [tuple(s) for s in spots] == [(None, None), ("BTC", "26000.5"), (None, None), ("BTC", "26000.5"), (None, None)]


def test_encode_then_parse_returns_the_map(spark):
    maps = [({"EUR": "0.5", "Xé": None, "Q": '"quoted"'},), ({},)]
    df = spark.createDataFrame(maps, "m map<string,string>")
    back = df.select(parse_snapshot(encode_snapshot(F.col("m"))).alias("b"), "m").collect()
    for row in back:
        assert row.b == row.m
    raw = df.select(encode_snapshot(F.col("m"))).first()[0]
    assert json.loads(bytes(raw).decode("utf-8"))["EUR"] == "0.5"


@pytest.mark.parametrize(
    "utc,path",
    [
        ("2023-03-23 23:30:00", "2023/3/24/1"),
        ("2023-03-24 00:30:00", "2023/3/24/3"),
        ("2023-10-28 22:30:00", "2023/10/29/1"),
        ("2023-10-28 23:30:00", "2023/10/29/1"),
        ("2023-12-31 22:00:00", "2024/1/1/0"),
    ],
)
def test_local_hour_path(spark, utc, path):
    got = spark.range(1).select(hour_path(local_ntz(instant(utc), "Asia/Jerusalem"))).first()[0]
    assert got == path


def test_local_time_ignores_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = spark.range(1).select(local_ntz(instant("2023-10-28 22:30:00"), "Asia/Jerusalem")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == dt.datetime(2023, 10, 29, 1, 30)


def test_hour_label_round_trip(spark):
    row = spark.range(1).select(floor_hour(ntz("2023-06-18 18:45:12")).alias("h")).select(
        "h", hour_label(F.col("h")).alias("label")
    ).first()
    assert row.label == "2023-06-18 18:00:00"
    assert spark.range(1).select(F.lit(row.label).cast("timestamp_ntz")).first()[0] == row.h


@pytest.mark.parametrize(
    "line,expected",
    [
        ("EUR,0.5,2023-06-18 13:00:00", ("EUR", "0.5", dt.datetime(2023, 6, 18, 13))),
        ("EUR,0.5,2023-06-18T16:00:00+03:00", ("EUR", "0.5", dt.datetime(2023, 6, 18, 13))),
        ("EUR,abc,2023-06-18 13:00:00", ("EUR", "abc", dt.datetime(2023, 6, 18, 13))),
        ("EUR,0.5,2023-06-18T13:00:00.123456Z", ("EUR", "0.5", dt.datetime(2023, 6, 18, 13, 0, 0, 123456))),
        ("\ufeffEUR,0.5,2023-06-18 13:00:00.5\r", ("EUR", "0.5", dt.datetime(2023, 6, 18, 13, 0, 0, 500000))),
        (" EUR , 0.5 ,2023-06-18 13:00:00", (" EUR ", " 0.5 ", dt.datetime(2023, 6, 18, 13))),
        ("EUR,0.5", None),
        ("EUR,0.5,2023-06-18 13:00:00,x", None),
        ("EUR,0,5,2023-06-18 13:00:00", None),
        ("EUR,0.5,soon", None),
        ('"EUR","0.5","2023-06-18 13:00:00"', None),
        ("currency,rate,ts", None),
        ("", None),
        ("EUR,0.5,2023-02-30 13:00:00", None),
        ("EUR,0.5,2023-06-18", None),
    ],
)
def test_tick_lines(spark, line, expected):
    df = spark.createDataFrame([(line,)], "value string")
    row = split_tick_lines(df).first()
    if expected is None:
        assert not row.is_tick
    else:
        assert row.is_tick
        ts = row.ts.replace(tzinfo=None) if row.ts.tzinfo else row.ts
        assert (row.currency, row.rate) == expected[:2]
        got_utc = spark.range(1).select(F.date_format(F.lit(row.ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")).first()[0]
        assert got_utc == expected[2].strftime("%Y-%m-%d %H:%M:%S.%f")


def test_tick_time_without_zone_is_utc(spark):
    got = spark.range(1).select(F.unix_micros(tick_time(F.lit("1970-01-01 00:00:01")))).first()[0]
    assert got == 1_000_000


def test_parse_hour_label(spark):
    from ratestream.functions.clock import parse_hour_label

    got = one(spark, parse_hour_label(F.col("v")), [("2023-06-18 16:00:00",), ("2023-06-18 16:45:00",), ("soon",), (None,)])
    assert got == [dt.datetime(2023, 6, 18, 16), None, None, None]


def test_every_line_is_a_tick_or_a_reject(spark):
    from ratestream.operators.ticks import parse_tick_lines

    lines = [("f", i, v) for i, v in enumerate(["EUR,1,2023-06-18 13:00:00", "", "x,y", "EUR,n/a,2023-06-18T13:00:00Z", None])]
    df = spark.createDataFrame(lines, "file_name string, line_no int, value string")
    ticks, rejects = parse_tick_lines(df)
    assert ticks.columns == ["file_name", "line_no", "currency", "rate", "ts"]
    assert sorted(r.line_no for r in ticks.collect()) == [0, 3]
    assert sorted(r.line_no for r in rejects.collect()) == [1, 2, 4]


def test_stats_rules_split_rows(spark):
    from ratestream.operators.conform import conform_stats, split_stats
    from ratestream.schemas import HOUR_STATS

    rows = [
        (dt.datetime(2023, 6, 18, 16), "EUR", 0.75, 0.5, 1.0),
        (dt.datetime(2023, 6, 18, 16), "XXX", None, None, None),
        (dt.datetime(2023, 6, 18, 16), "ABCDEFGHIJK", 1.0, 1.0, 1.0),
        (dt.datetime(2023, 6, 18, 16), None, 1.0, 1.0, 1.0),
    ]
    stats = spark.createDataFrame(rows, HOUR_STATS)
    ok, bad = split_stats(stats)
    assert [r.currency for r in ok.collect()] == ["EUR"]
    assert bad.count() == 3
    marked = conform_stats(stats).collect()
    assert all(r.ts == r.hour_start for r in marked)
    assert len({r.insert_date for r in marked}) == 1


def test_raw_rules(spark):
    from ratestream.operators.conform import conform_raw, split_raw
    from ratestream.schemas import TICK

    rows = [("EUR", "0.5", None), (None, "1", None), ("ABCDEFGHIJK", "1", None), ("EUR", "abc", None), ("ＢＴＣ", "NaN", None)]
    ticks = spark.createDataFrame(rows, TICK)
    marked = conform_raw(ticks).collect()
    assert [r.accepted for r in marked] == [True, False, False, False, True]
    assert marked[0].ts is not None
    ok, bad = split_raw(ticks)
    assert ok.count() == 2 and bad.count() == 3


def nearest_float32(text):
    """The float32 nearest to a decimal text, ties to even, found exactly with fractions."""
    from fractions import Fraction

    import numpy as np

    exact = Fraction(text)
    if abs(float(exact)) >= 3.4e38:
        return math.inf
    guess = np.float32(float(exact))
    candidates = {guess, np.nextafter(guess, np.float32(np.inf)), np.nextafter(guess, np.float32(-np.inf))}
    finite = [c for c in candidates if np.isfinite(c)]
    best = min(finite, key=lambda c: (abs(Fraction(float(c)) - exact), int(np.float32(c).view(np.int32)) & 1))
    return float(best)


@settings(max_examples=60, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=0, max_value=10**12),
            st.integers(min_value=0, max_value=10**12),
            st.integers(min_value=-40, max_value=30),
            st.sampled_from(["", " ", "  "]),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_float_rate_is_nearest_float32(spark, parts):
    texts = [f"{pad}{a}.{b}e{e}{pad}" for a, b, e, pad in parts]
    got = one(spark, float_rate(F.col("v")), [(t,) for t in texts])
    for text, value in zip(texts, got):
        want = nearest_float32(text.strip())
        if abs(want) < 3.4e38:
            assert value == want, text
