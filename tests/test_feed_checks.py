"""Feed checks and subscriptions on small made-up inputs, against brute force."""

import random

import pytest
from pyspark.sql import functions as F

from feed_times import utc
from tickwindow.operators import feed_quality as FQ
from tickwindow.schema import RECORD_SCHEMA

TRADE = '{"TYPE":"0","M":"Coinbase","FSYM":"BTC","TSYM":"USD","F":"2","P":1.0,"TOTAL":1.0}'


def test_arrival_lateness_matches_brute_force(spark):
    # (partition, offset, second): times run behind earlier offsets in places; offsets span chunks
    layout = [(0, 1, 10.0), (0, 2, 8.5), (0, 3, 12.0), (0, 4, 11.9995), (0, 7, 30.0), (0, 9, 1.0),
              (1, 5, 3.0), (1, 6, 4.0), (2, 1, 5.0)]
    rows = [(None, bytearray(b"{}"), "crypto-trade", p, o, utc(s), 0) for p, o, s in layout]
    rows.append(rows[1])                                   # a record read twice
    records = spark.createDataFrame(rows, RECORD_SCHEMA)
    got = {r["partition"]: (r["records"], r["late_records"], r["max_lateness_ms"])
           for r in FQ.arrival_lateness(records, chunk=4).collect()}
    want = {}
    for p in {p for p, _, _ in layout}:
        seq = sorted((o, s) for q, o, s in layout if q == p)
        late = []
        for i, (_, s) in enumerate(seq):
            ahead = max([x for _, x in seq[:i]], default=None)
            late.append(max(0.0, ahead - s) if ahead is not None else 0.0)
        want[p] = (len(seq), sum(1 for x in late if x > 0), int(max(late) * 1000 + 1e-9) // 1)
    assert {p: (a, b) for p, (a, b, _) in got.items()} == {p: (a, b) for p, (a, b, _) in want.items()}
    assert got[0][2] == 29000 and got[1][2] == 0 and got[2][2] == 0


def test_lateness_drops_match_brute_force(spark):
    rng = random.Random(4)
    layout = [(p, o, 100 + o * 3 - rng.choice([0, 0, 1, 7, 40, 400]), rng.choice(["valid", "valid", "malformed"]))
              for p in range(2) for o in range(120)]
    rows = spark.createDataFrame([("t", p, o, utc(s), status) for p, o, s, status in layout],
                                 "topic string, partition int, offset long, timestamp timestamp, status string")
    base, before = int(utc(0).timestamp()), None
    for delay in (0, 5, 60):
        want = {}
        for size in (300, 10):
            for p, o, s, status in layout:
                clock = max([x for q, i, x, _ in layout if q == p and i < o], default=None)
                for start in range((s + base) // 5 * 5 - size + 5, s + base + 1, 5) if status == "valid" else ():
                    counts = want.setdefault((size, start), [0, 0])
                    counts[0] += 1
                    counts[1] += clock is not None and start + size + delay <= clock + base
        got = {(r["window_seconds"], int(r["window_start"].timestamp())): [r["messages"], r["left_out"]]
               for r in FQ.lateness_drops(rows, delay=delay, chunk=16).collect()}
        assert got == {key: counts for key, counts in want.items() if counts[1]}
        dropped = sum(left_out for _, left_out in got.values())
        assert before is None or dropped <= before
        before = dropped


def test_lost_numbers_match_brute_force(spark):
    rng = random.Random(6)
    markets = [("A", "BTC", "USD"), ("A", "BTC", "usd"), ("B", "BTC", "USD")]
    held = {m: set(rng.sample(range(-40, 200), 150)) | {1000 * i} for i, m in enumerate(markets)}
    rows = [(*m, seq) for m, numbers in held.items() for seq in numbers for _ in range(rng.randint(1, 2))]
    rows += [("A", None, "USD", 5000), ("A", "BTC", "USD", None)]
    want = set()
    for m, numbers in held.items():
        ordered = sorted(numbers)
        want |= {(*m, a + 1, b - 1, b - a - 1) for a, b in zip(ordered, ordered[1:]) if b - a > 1}
    trades = spark.createDataFrame(rows, "M string, FSYM string, TSYM string, CCSEQ long")
    for span in (7, 1 << 16):  # with short ranges most gaps touch or cover a border
        assert sorted(map(tuple, FQ.lost_numbers(trades, span).collect())) == sorted(want)


def test_delays_match_sorted_lists(spark):
    rng = random.Random(8)
    rows = [(rng.choice(["A", "A", "B", None]), 1_700_000_000 + i // 9, rng.choice([None, 0, 999_999_999]),
             rng.choice([-300, 0, 1, 1, 250_000, 7_000_400, 2 ** 33])) for i in range(900)]
    trades = spark.createDataFrame(rows, "M string, TS long, TSNS long, us long").withColumn(
        "arrival_ts", F.timestamp_micros(F.col("TS") * 1_000_000 + F.col("us")))
    trades = trades.unionByName(trades.limit(1).withColumn("TS", F.lit(None).cast("long")))
    delays = {}
    for m, _, ns, us in rows:
        delays.setdefault(m, []).append((us * 1000 - (ns or 0)) // 1_000_000)
    want = {m: (len(d), sorted(d)[-(-len(d) // 2) - 1], sorted(d)[-(-99 * len(d) // 100) - 1], max(d)) for m, d in delays.items()}
    assert {r["M"]: tuple(r)[1:] for r in FQ.delays(trades).collect()} == want


def test_quiet_slots(spark):
    times = spark.createDataFrame([(utc(1),), (utc(4),), (utc(17),), (utc(31),)], "arrival_ts timestamp")
    got = sorted(int(r["slot_start"].timestamp()) for r in FQ.quiet_slots(times).collect())
    base = int(utc(0).timestamp())
    assert got == [base + 5, base + 10, base + 20, base + 25]
