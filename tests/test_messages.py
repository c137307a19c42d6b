"""Payload reports against brute-force Python over the same rows."""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ratestream.plans import feed_reports, topic_reports

SCALES = ["sf0.001", "odd"]


def strict_object(text):
    """The JSON object a payload holds, or None; duplicate keys kept in order."""
    try:
        pairs = json.loads(text, object_pairs_hook=lambda kv: kv)
    except (ValueError, TypeError):
        return None
    return pairs if isinstance(pairs, list) and (not pairs or isinstance(pairs[0], tuple)) else None


def table(data_dir, scale, name):
    return pq.read_table(os.path.join(data_dir, scale, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("scale", SCALES)
def test_bad_messages_are_exactly_the_non_objects(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = {}
    for r in table(data_dir, scale, "rate_messages"):
        if r["value"] is None:
            want[(r["partition"], r["offset"])] = "null_value"
        elif strict_object(r["value"].decode("utf-8")) is None and not r["value"].decode("utf-8").strip() == "{}":
            want[(r["partition"], r["offset"])] = "not_object"
    got = {(r.partition, r.offset): r.reason for r in topic_reports.bad_messages(spark, folder).collect()}
    assert got == want


def comparable(rate, parsed):
    """A rate as text from Spark and its value from Python's parser, reduced to one comparable form."""
    if parsed is None:
        return rate is None
    if isinstance(parsed, str):
        return rate == parsed
    if isinstance(parsed, bool):
        return rate == str(parsed).lower()
    if isinstance(parsed, (int, float)):
        return rate is not None and float(rate) == float(parsed)
    return rate is not None and json.loads(rate, object_pairs_hook=lambda kv: kv) == parsed


@pytest.mark.parametrize("scale", SCALES)
def test_snapshot_ticks_match_entries_of_each_object(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    want = {}
    for r in table(data_dir, scale, "rate_messages"):
        obj = None if r["value"] is None else strict_object(r["value"].decode("utf-8"))
        if obj:
            want[(r["partition"], r["offset"])] = sorted(obj, key=lambda kv: (kv[0], json.dumps(kv[1])))
    got = {}
    for r in topic_reports.snapshot_to_ticks(spark, folder).collect():
        got.setdefault((r.partition, r.offset), []).append((r.currency, r.rate))
    assert set(got) == set(want)
    for key, entries in want.items():
        mine = got[key]
        assert len(mine) == len(entries)
        assert sorted(c for c, _ in mine) == sorted(c for c, _ in entries)
        for code in {c for c, _ in entries}:
            theirs = [v for c, v in entries if c == code]
            ours = [v for c, v in mine if c == code]
            for value in theirs:
                match = next(i for i, rate in enumerate(ours) if comparable(rate, value))
                ours.pop(match)


@pytest.mark.parametrize("scale", SCALES)
def test_parse_snapshot_agrees_with_the_ticks(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    maps = {(r.partition, r.offset): r.rates for r in topic_reports.parse_snapshot(spark, folder).collect()}
    ticks = Counter((r.partition, r.offset) for r in topic_reports.snapshot_to_ticks(spark, folder).collect())
    for key, rates in maps.items():
        assert len(rates or {}) <= ticks.get(key, 0) or rates is None
        if rates is not None:
            assert ticks.get(key, 0) >= len(rates)


@pytest.mark.parametrize("scale", SCALES)
def test_feed_rates_spots_and_topic_records(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    polls = {r["poll_id"]: r for r in table(data_dir, scale, "feed_polls")}
    rates = {r.poll_id: r.rates for r in feed_reports.extract_rates(spark, folder).collect()}
    spots = {r.poll_id: (r.currency, r.rate) for r in feed_reports.extract_spot(spark, folder).collect()}
    topic = {r.poll_id: r.value for r in feed_reports.feed_to_topic(spark, folder).collect()}
    encoded = {r.poll_id: bytes(r.value) for r in feed_reports.encode_snapshot(spark, folder).collect()}
    for pid, poll in polls.items():
        try:
            body = json.loads(poll["body"]) if poll["body"] is not None else None
        except ValueError:
            body = None
        data = body.get("data") if isinstance(body, dict) else None
        want_rates = data.get("rates") if isinstance(data, dict) and isinstance(data.get("rates"), dict) else None
        if want_rates is None:
            assert rates[pid] is None
        else:
            assert set(rates[pid]) == set(want_rates)
            assert all((rates[pid][k] is None) == (v is None) for k, v in want_rates.items())
            assert json.loads(encoded[pid].decode("utf-8")) == rates[pid]
        if want_rates is not None and poll["status"] == 200:
            assert json.loads(topic[pid]) == rates[pid]
        else:
            assert pid not in topic
        want_spot = (data.get("base"), data.get("amount")) if isinstance(data, dict) else (None, None)
        assert spots[pid] == tuple(None if v is None else str(v) for v in want_spot)


def test_replayed_messages_brute_force(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    rows = sorted((r for r in table(data_dir, "odd", "rate_messages") if r["value"] is not None), key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    first = {}
    want = set()
    for r in rows:
        if r["value"] in first:
            want.add((r["partition"], r["offset"]) + first[r["value"]])
        else:
            first[r["value"]] = (r["partition"], r["offset"])
    got = {tuple(r) for r in topic_reports.replayed_messages(spark, folder).collect()}
    assert got == want
