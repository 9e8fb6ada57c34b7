"""Ready-to-run jobs over a folder of feed tables.

Each job takes a Spark session and the folder holding the tables
(``feed_records``, ``trade_ticks``, ``captured_frames``, ``channel_subs``,
``window_settings``, ``metric_store``, ``broker_records``, one Parquet file each) and returns its
result as a DataFrame. Jobs with side effects (result tables, console lines,
the key/value store) write into a fresh folder under the cluster's shared
checkpoint folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwindow.functions.text import console_line, double_text
from tickwindow.functions.trades import is_trade
from tickwindow.operators import feed_quality as FQ
from tickwindow.operators import latest as L
from tickwindow.operators import metrics as MX
from tickwindow.plans import field_census as FC
from tickwindow.plans import monitor as MON
from tickwindow.plans import records as R
from tickwindow.plans import redundant_feeds as RF
from tickwindow.plans import revisions as REV
from tickwindow.plans import subscriptions as SUB
from tickwindow.plans import sweep as SW
from tickwindow.settings import MonitorSettings
from tickwindow.sources import feed
from tickwindow.streaming.sinks import TableStore, print_lines
from tickwindow.work import materialize, run_dir

DEFAULT_CUTOFF = "2026-03-02 16:00:00+00:00"
MAIN_CONSUMER = "monitor-main"


def _records(spark, tables_dir):
    return feed.spread(feed.read_table(spark, tables_dir, "feed_records"))


def _broker_records(spark, tables_dir):
    return feed.spread(feed.read_table(spark, tables_dir, "broker_records"))


def _frames(spark, tables_dir):
    return feed.spread(feed.read_table(spark, tables_dir, "captured_frames"))


def _ticks(spark, tables_dir):
    return feed.read_table(spark, tables_dir, "trade_ticks")


def _tick_inputs(spark, tables_dir, settings=MonitorSettings()):
    return feed.tick_metric_inputs(_ticks(spark, tables_dir), settings)


# Metrics of typed messages ------------------------------------------------

def avg_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving average trade volume (300 s every 5 s) of the typed message archive."""
    return MX.avg_volume(_tick_inputs(spark, tables_dir))


def avg_volume_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same average volume through Spark's window(), which copies rows into each window."""
    return MX.avg_volume(_tick_inputs(spark, tables_dir), plan="direct")


def max_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moving maximum price (10 s every 5 s), never below zero."""
    return MX.max_price(_tick_inputs(spark, tables_dir))


def avg_volume_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average volume merged from per-5-second partial counts and sums."""
    inputs = _tick_inputs(spark, tables_dir)
    partials = MX.slot_partials(inputs, 5)
    return MX.label_avg_volume(MX.rollup_windows(partials, 5, 300, 5), "BTC-USD-SELL")


def max_price_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max price merged from per-5-second partial maxima."""
    inputs = _tick_inputs(spark, tables_dir)
    partials = MX.slot_partials(inputs, 5)
    return MX.label_max_price(MX.rollup_windows(partials, 5, 10, 5), "BTC-USD-SELL-P")


def slide_partials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 5-second slot: messages, qualifying trades, volume sum and maximum price."""
    partials = MX.slot_partials(_tick_inputs(spark, tables_dir), 5)
    start = F.timestamp_micros(F.col("slot") * F.lit(5_000_000))
    return partials.select(start.alias("slot_start"),
                           (start + F.expr("INTERVAL 5 SECONDS")).alias("slot_end"),
                           "messages", "trades", "volume_sum", "price_max")


def tumbling_avg_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average volume per fixed one-minute period."""
    return MX.avg_volume(_tick_inputs(spark, tables_dir), size=60, slide=60)


def gapped_max_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Max price over 5 s windows starting every 10 s; rows in the gaps belong to no window."""
    return MX.max_price(_tick_inputs(spark, tables_dir), size=5, slide=10)


def uneven_avg_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average volume over 12 s windows every 5 s."""
    return MX.avg_volume(_tick_inputs(spark, tables_dir), size=12, slide=5)


def metrics_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both metrics in one table, each value as the text the store receives."""
    return MON.tick_results(_ticks(spark, tables_dir))


def value_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct price of the archive with its text form."""
    p = _ticks(spark, tables_dir).select("P").where(F.col("P").isNotNull() & ~F.isnan("P")).distinct()
    return p.select(F.col("P").alias("p"), double_text(F.col("P")).alias("p_text"))


def latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each metric key's value from its latest-ending window."""
    return L.latest_values(MON.tick_results(_ticks(spark, tables_dir)))


def latest_values_at_cutoff(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """The store at ``cutoff`` (UTC): each key's value from its latest window ended by then."""
    return L.latest_values_at(MON.tick_results(_ticks(spark, tables_dir)), cutoff)


def console_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``(key,value)`` line of every metric result; the lines are also printed."""
    results = MON.tick_results(_ticks(spark, tables_dir))
    lines = results.select("window_start", "window_end", "key",
                           console_line(F.col("key"), F.col("value")).alias("line"))
    print_lines(results)
    return lines


def kafka_publish_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed messages published again as unkeyed JSON records, to a table that stands in for the topic."""
    return materialize(R.publish_rows(_ticks(spark, tables_dir)), f"{run_dir(spark, 'publish')}/topic")


# Settings -----------------------------------------------------------------

def settings_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which metric configurations can run, and why not."""
    return SW.settings_check(feed.read_table(spark, tables_dir, "window_settings"))


def settings_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every runnable configured metric over the typed message archive; settings that cannot run are written beside it."""
    work, settings = run_dir(spark, "settings_sweep"), feed.read_table(spark, tables_dir, "window_settings")
    SW.settings_check(settings).where("not runnable").write.parquet(f"{work}/rejected_settings")
    return SW.sweep_results(_ticks(spark, tables_dir), settings, work)


def settings_store_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The key/value store after setting the newest value of every configured key."""
    work = run_dir(spark, "settings_store_update")
    results = SW.sweep_results(_ticks(spark, tables_dir), feed.read_table(spark, tables_dir, "window_settings"),
                               work)
    store = TableStore(spark, f"{work}/store")
    store.load(feed.read_table(spark, tables_dir, "metric_store"))
    store.set_values(SW.newest_per_label(results))
    return store.read()


# Topic records ------------------------------------------------------------

def kafka_source_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The topic's records, each (partition, offset) once."""
    return R.source_rows(_records(spark, tables_dir))


def decode_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.decode_messages(_records(spark, tables_dir))


def message_validity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.message_validity(_records(spark, tables_dir))


def bad_message_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid records with their reason, from a quarantine table; the valid ones go on to the metrics."""
    work = run_dir(spark, "quarantine")
    good, bad = R.split_records(_records(spark, tables_dir))
    MON.publish_results(spark, MON.tick_results(good), work, print_results=False)
    return materialize(bad, f"{work}/quarantine")


def coerce_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.coerce_fields(_records(spark, tables_dir))


def trade_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.trade_messages(_records(spark, tables_dir))


def qualifying_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.qualifying_trades(_records(spark, tables_dir))


def window_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.window_assignment(_records(spark, tables_dir))


def repeated_trade_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.repeated_trade_payloads(_records(spark, tables_dir))


def arrival_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FQ.arrival_lateness(_records(spark, tables_dir))


def stream_lateness_drops(spark: SparkSession, tables_dir: str, delay: int = 5) -> DataFrame:
    """Windows of both metrics that a live stream waiting ``delay`` seconds would close before all messages are read."""
    return FQ.lateness_drops(R.record_statuses(_records(spark, tables_dir)), delay=delay)


def lost_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of sequence numbers of each market that no trade on the topic holds, to fetch these trades again."""
    return FQ.lost_numbers(R.valid_messages(_records(spark, tables_dir)).where(is_trade(F.col("TYPE"))))


def trade_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exchange how long after their exchange time trades reach the topic."""
    return FQ.delays(R.valid_messages(_records(spark, tables_dir)).where(is_trade(F.col("TYPE"))))


def quiet_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-second slots without a valid message between the first and the last one."""
    times = R.valid_messages(_records(spark, tables_dir)).select("arrival_ts")
    return FQ.quiet_slots(times, 5)


def avg_volume_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average volume from raw topic records; invalid records open no window."""
    inputs = MON.monitor_inputs(_records(spark, tables_dir))
    return MX.avg_volume(inputs, dedup_keys=MON.RECORD_KEY)


def max_price_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    inputs = MON.monitor_inputs(_records(spark, tables_dir))
    return MX.max_price(inputs, dedup_keys=MON.RECORD_KEY)


def rebalanced_max_price(spark: SparkSession, tables_dir: str, partitions: int = 0) -> DataFrame:
    """Max price after spreading the records round-robin over the cluster's cores."""
    n = partitions or spark.sparkContext.defaultParallelism
    spread = feed.read_table(spark, tables_dir, "feed_records").repartition(n)
    return MX.max_price(MON.monitor_inputs(spread), dedup_keys=MON.RECORD_KEY)


def trade_monitor_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch trade monitor: metric table, printed lines and the store's newest values."""
    work = run_dir(spark, "backfill")
    store = TableStore(spark, f"{work}/store")
    return MON.run_backfill(spark, _records(spark, tables_dir), work, store)


def latest_values_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_values(MON.monitor_results(_records(spark, tables_dir)))


def store_final_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing store after the monitor's newest values were set into it."""
    work = run_dir(spark, "store_final_state")
    store = TableStore(spark, f"{work}/store")
    store.load(feed.read_table(spark, tables_dir, "metric_store"))
    MON.run_backfill(spark, _records(spark, tables_dir), work, store, print_results=False)
    return store.read()


def monitor_entry_point(spark: SparkSession, tables_dir: str, argv: list[str] | None = None) -> DataFrame:
    """The monitor started from named run arguments; by default an ETH run with other windows and keys."""
    if argv is None:
        argv = ["--window_long", "60", "--window_short", "20", "--slide", "10", "--base", "ETH",
                "--volume_key", "ETH-USD-BUY", "--price_key", "ETH-USD-BUY-P"]
    settings = MonitorSettings.from_args(argv)
    work = run_dir(spark, "entry_point")
    store = TableStore(spark, f"{work}/store")
    return MON.run_backfill(spark, _records(spark, tables_dir), work, store, settings)


def processing_time_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Literal mode: every record takes the clock time at which the job processes it."""
    records = _records(spark, tables_dir).withColumn("timestamp", F.current_timestamp())
    return MON.monitor_results(records)


def strict_trade_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor that fails on the first invalid record instead of setting it aside."""
    work = run_dir(spark, "strict")
    return MON.run_strict(spark, _records(spark, tables_dir), work, TableStore(spark, f"{work}/store"))


def archive_replay_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed message archive published to the topic again, and the monitor over the published records."""
    work = run_dir(spark, "archive_replay")
    good, bad = R.split_records(R.published_records(_ticks(spark, tables_dir), work))
    materialize(bad, f"{work}/quarantine")
    return MON.publish_results(spark, MON.tick_results(good), work, TableStore(spark, f"{work}/store"))


def redundant_feed_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor over two redundant topics, each trade counted once, beside the main topic's own result."""
    work = run_dir(spark, "redundant_feeds")
    results = materialize(RF.redundant_results(_broker_records(spark, tables_dir), work), f"{work}/compared")
    merged = results.where("value is not null").drop("main_value")
    MON.publish_results(spark, merged, work, TableStore(spark, f"{work}/store"))
    return results


def window_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor's windows as published every hour, with the corrections that late records made."""
    return REV.published_revisions(spark, _records(spark, tables_dir), run_dir(spark, "revisions"))


def message_field_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that messages of each type carry, with its JSON types, to notice new or changed ones."""
    repeats, before = "spark.sql.variant.allowDuplicateKeys", spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    spark.conf.set(repeats, "true")
    try:
        return materialize(FC.field_census(_records(spark, tables_dir)), f"{run_dir(spark, 'field_census')}/fields")
    finally:
        spark.conf.set(repeats, before)


# Subscriptions ------------------------------------------------------------

def subscription_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUB.subscription_filter(_records(spark, tables_dir), feed.read_table(spark, tables_dir, "channel_subs"))


def subscription_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SUB.subscription_usage(_records(spark, tables_dir), feed.read_table(spark, tables_dir, "channel_subs"))


def subscribed_trade_monitor(spark: SparkSession, tables_dir: str, consumer: str = MAIN_CONSUMER) -> DataFrame:
    """The monitor over one consumer's subscribed channels only."""
    work = run_dir(spark, "subscribed")
    results = SUB.consumer_results(_records(spark, tables_dir),
                                   feed.read_table(spark, tables_dir, "channel_subs"),
                                   consumer=consumer).drop("consumer")
    return MON.publish_results(spark, results, work, TableStore(spark, f"{work}/store"))


def consumer_monitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor once per consumer, each over its own channels, in one job."""
    return SUB.consumer_results(_records(spark, tables_dir), feed.read_table(spark, tables_dir, "channel_subs"))


def subscription_history_monitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monitor once per consumer, over what it was subscribed to at each moment."""
    return SUB.history_results(_broker_records(spark, tables_dir))


# Captured frames ----------------------------------------------------------

def frame_parse_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FQ.frame_parse_split(_frames(spark, tables_dir))


def end_to_end_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both metrics straight from the captured frames, as published on receipt."""
    work = run_dir(spark, "end_to_end")
    results = MON.frame_results(_frames(spark, tables_dir))
    return MON.publish_results(spark, results, work, TableStore(spark, f"{work}/store"))
