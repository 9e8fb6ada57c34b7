"""The key/value store: latest values, upserts and replayed writes."""

from datetime import datetime

from tickwindow.operators.latest import latest_values, latest_values_at, upsert
from tickwindow.streaming.sinks import TableStore


def test_latest_value_per_key_and_at_cutoff(spark):
    rows = [("k1", "1", datetime(2026, 1, 1, 0, 0, 5)), ("k1", "2", datetime(2026, 1, 1, 0, 0, 10)),
            ("k2", "x", datetime(2026, 1, 1, 0, 0, 7))]
    results = spark.createDataFrame(rows, "key string, value string, window_end timestamp")
    assert {r["key"]: r["value"] for r in latest_values(results).collect()} == {"k1": "2", "k2": "x"}
    at = {r["key"]: (r["value"], r["as_of"]) for r in latest_values_at(results, "2026-01-01 00:00:07").collect()}
    assert at == {"k1": ("1", datetime(2026, 1, 1, 0, 0, 5)), "k2": ("x", datetime(2026, 1, 1, 0, 0, 7))}


def test_upsert_keeps_near_copies_and_other_keys(spark):
    store = spark.createDataFrame([("BTC-USD-SELL", "1"), ("BTC-USD-SELL ", "2"), ("btc-usd-sell", "3"),
                                   ("dash:title", "Trades")], "key string, value string")
    updates = spark.createDataFrame([("BTC-USD-SELL", "95"), ("BTC-USD-SELL-P", "0.0")], "key string, value string")
    got = {r["key"]: r["value"] for r in upsert(store, updates).collect()}
    assert got == {"BTC-USD-SELL": "95", "BTC-USD-SELL ": "2", "btc-usd-sell": "3", "dash:title": "Trades",
                   "BTC-USD-SELL-P": "0.0"}


def test_table_store_versions_and_replays(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    assert store.read().count() == 0
    store.load(spark.createDataFrame([("a", "1"), ("b", "2")], "key string, value string"))
    store.set_values(spark.createDataFrame([("a", "10")], "key string, value string"), version=3)
    store.set_values(spark.createDataFrame([("c", "5")], "key string, value string"), version=4)
    # a replay of write 3 rebuilds it from the versions before it and leaves later ones in place
    store.set_values(spark.createDataFrame([("a", "10")], "key string, value string"), version=3)
    assert {r["key"]: r["value"] for r in store.read().collect()} == {"a": "10", "b": "2", "c": "5"}
    assert store.current_version() == 4
