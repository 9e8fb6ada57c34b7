"""Reference SQL for DuckDB, stating what the jobs return.

Each statement reads the tables as views under their own names and is written
the plain way: payloads are read with DuckDB's own JSON functions, every
message is crossed with the windows it falls into and the windows are grouped
directly. Tests run it next to the Spark jobs and compare the rows. Metric
text follows the store's notation: decimal longs, and doubles with the
shortest digits, plain between 0.001 and 10^7 and as ``d.dddE<exp>`` outside.
"""

from __future__ import annotations

TOPIC = "crypto-trade"


def java_double_text(x: str) -> str:
    """SQL text of double ``x`` in the store's notation, built from DuckDB's shortest digits."""
    r = f"CAST(abs({x}) AS VARCHAR)"
    mant = f"split_part({r}, 'e', 1)"
    ex = f"(CASE WHEN contains({r}, 'e') THEN CAST(split_part({r}, 'e', 2) AS INTEGER) ELSE 0 END)"
    ip = f"split_part({mant}, '.', 1)"
    fp = f"split_part({mant}, '.', 2)"
    sig = f"coalesce(nullif(rtrim(ltrim({ip} || {fp}, '0'), '0'), ''), '0')"
    exp10 = (f"(CASE WHEN ltrim({ip}, '0') <> '' THEN length(ltrim({ip}, '0')) - 1 + {ex} "
             f"ELSE {ex} - (length({fp}) - length(ltrim({fp}, '0'))) - 1 END)")
    sign = f"(CASE WHEN {x} < 0 THEN '-' ELSE '' END)"
    sci = (f"{sign} || substr({sig}, 1, 1) || '.' || (CASE WHEN length({sig}) > 1 THEN substr({sig}, 2) "
           f"ELSE '0' END) || 'E' || CAST({exp10} AS VARCHAR)")
    return (f"(CASE WHEN {x} = 0 OR (abs({x}) >= 0.001 AND abs({x}) < 10000000) THEN CAST({x} AS VARCHAR) "
            f"ELSE {sci} END)")


def qualifies_sql(base="BTC", quote="USD", flag="2", reversed_flag="10") -> str:
    """A message qualifies: a trade on the pair with the side flag, direct or reversed."""
    return (f"coalesce(\"TYPE\" = '0' AND ((FSYM = '{base}' AND TSYM = '{quote}' AND \"F\" = '{flag}') "
            f"OR (FSYM = '{quote}' AND TSYM = '{base}' AND \"F\" = '{reversed_flag}')), false)")


# Volume as aggregated: TOTAL truncated toward zero, 0 when null, NaN or beyond a long.
VOLUME = ("CASE WHEN TOTAL IS NULL OR isnan(TOTAL) OR TOTAL >= 9.223372036854775807e18 "
          "OR TOTAL < -9.223372036854775808e18 THEN 0 ELSE CAST(trunc(TOTAL) AS BIGINT) END")
PRICE = "CASE WHEN P IS NULL OR isnan(P) THEN 0.0 ELSE P END"

RECORD_SOURCE = f"""
  SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp", "timestampType"
  FROM feed_records WHERE topic = '{TOPIC}'
"""
FRAME_SOURCE = f"""
  SELECT NULL::BLOB AS "key", encode(payload) AS "value", '{TOPIC}' AS topic, NULL::INTEGER AS "partition",
         frame_seq AS "offset", received_at AS "timestamp", 0 AS "timestampType"
  FROM captured_frames
"""


def _number(field: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{field}') IN ('DOUBLE', 'UBIGINT', 'BIGINT', 'VARCHAR') "
            f"THEN try_cast(json_extract_string(o, '$.{field}') AS DOUBLE) END")


def _integer(field: str) -> str:
    return (f"CASE WHEN json_type(o, '$.{field}') IN ('UBIGINT', 'BIGINT') "
            f"THEN try_cast(json_extract(o, '$.{field}') AS BIGINT) END")


def decoded_sql(source: str = RECORD_SOURCE, base="BTC", quote="USD", flag="2", reversed_flag="10") -> str:
    """Each record once with its status, message fields, ``qualifying``, ``volume`` and ``price``."""
    texts = ", ".join(f"json_extract_string(o, '$.{n}') AS \"{n}\"" for n in ("TYPE", "M", "FSYM", "TSYM", "F", "ID"))
    ints = ", ".join(f"{_integer(n)} AS \"{n}\"" for n in ("TS", "RTS", "CCSEQ", "TSNS", "RTSNS"))
    nums = ", ".join(f"{_number(n)} AS \"{n}_raw\"" for n in ("Q", "P", "TOTAL"))
    return f"""
    WITH r AS ({source}),
    j AS (SELECT *, try_cast(decode("value") AS JSON) AS j FROM r),
    f AS (SELECT *, CASE WHEN j IS NOT NULL AND json_type(j) = 'OBJECT' THEN j END AS o FROM j),
    d AS (SELECT "partition", "offset", "timestamp", "value", o, {texts}, {ints}, {nums} FROM f),
    s AS (
      SELECT *,
        CASE WHEN o IS NULL THEN 'malformed'
             WHEN json_type(o, '$.TYPE') IS NULL THEN 'missing_field'
             WHEN coalesce("TYPE" = '0', false) AND (json_type(o, '$.FSYM') IS NULL OR json_type(o, '$.TSYM') IS NULL)
               THEN 'missing_field'
             WHEN coalesce("TYPE" = '0' AND ((FSYM = '{base}' AND TSYM = '{quote}')
                                             OR (FSYM = '{quote}' AND TSYM = '{base}')), false)
                  AND json_type(o, '$.F') IS NULL THEN 'missing_field'
             ELSE 'valid' END AS status,
        CASE WHEN isnan("Q_raw") THEN NULL ELSE "Q_raw" END AS "Q",
        CASE WHEN isnan("P_raw") THEN NULL ELSE "P_raw" END AS "P",
        CASE WHEN isnan("TOTAL_raw") THEN NULL ELSE "TOTAL_raw" END AS "TOTAL"
      FROM d)
    SELECT *, {qualifies_sql(base, quote, flag, reversed_flag)} AS qualifying, {VOLUME} AS volume, {PRICE} AS price
    FROM s
    """


def _window_rows(messages: str, size: int, slide: int, group: str = "") -> str:
    """(group, k, q, vol, price) for every message and window holding it; ``messages`` has us, q, vol, price."""
    span = -(-size // slide)
    g = f"{group}, " if group else ""
    return f"""
    SELECT {g}k, q, vol, price FROM (
      SELECT {g}(us // {slide * 1_000_000}) - i AS k, us, q, vol, price
      FROM ({messages}) AS m CROSS JOIN range(0, {span}) AS r(i))
    WHERE us >= k * {slide * 1_000_000} AND us < k * {slide * 1_000_000} + {size * 1_000_000}
    """


def _avg(rows: str, size: int, slide: int, key: str, text: bool, group: str = "") -> str:
    value = ("CAST(CASE WHEN count(*) FILTER (WHERE q) > 0 THEN CAST(trunc(CAST(sum(vol) FILTER (WHERE q) AS HUGEINT)"
             " / count(*) FILTER (WHERE q)) AS BIGINT) ELSE 0 END AS BIGINT)")
    if text:
        value = f"CAST({value} AS VARCHAR)"
    g = f"{group}, " if group else ""
    return (f"SELECT {g}to_timestamp(k * {slide}) AS window_start, to_timestamp(k * {slide} + {size}) AS window_end, "
            f"'{key}' AS key, {value} AS value FROM ({rows}) GROUP BY {g}k")


def _max(rows: str, size: int, slide: int, key: str, text: bool, group: str = "") -> str:
    value = "greatest(0.0, coalesce(max(price) FILTER (WHERE q), 0.0))"
    if text:
        value = java_double_text(value)
    g = f"{group}, " if group else ""
    return (f"SELECT {g}to_timestamp(k * {slide}) AS window_start, to_timestamp(k * {slide} + {size}) AS window_end, "
            f"'{key}' AS key, {value} AS value FROM ({rows}) GROUP BY {g}k")


TICK_MESSAGES = (f"SELECT epoch_us(arrival_ts) AS us, {qualifies_sql()} AS q, {VOLUME} AS vol, {PRICE} AS price "
                 "FROM trade_ticks")


def _valid_messages(decoded: str, group: str = "") -> str:
    g = f"{group}, " if group else ""
    return (f"SELECT {g}epoch_us(\"timestamp\") AS us, qualifying AS q, volume AS vol, price FROM ({decoded}) "
            "WHERE status = 'valid'")


def avg_volume_sql(size: int = 300, slide: int = 5, key: str = "BTC-USD-SELL") -> str:
    return _avg(_window_rows(TICK_MESSAGES, size, slide), size, slide, key, text=False)


def max_price_sql(size: int = 10, slide: int = 5, key: str = "BTC-USD-SELL-P") -> str:
    return _max(_window_rows(TICK_MESSAGES, size, slide), size, slide, key, text=False)


def metrics_union_sql() -> str:
    return (_avg(_window_rows(TICK_MESSAGES, 300, 5), 300, 5, "BTC-USD-SELL", True) + " UNION ALL "
            + _max(_window_rows(TICK_MESSAGES, 10, 5), 10, 5, "BTC-USD-SELL-P", True))


def monitor_sql(source: str = RECORD_SOURCE, window_long=300, window_short=10, slide=5, base="BTC", quote="USD",
                flag="2", reversed_flag="10", volume_key="BTC-USD-SELL", price_key="BTC-USD-SELL-P") -> str:
    """Both metrics with text values from topic records (or frames), invalid records set aside."""
    msgs = _valid_messages(decoded_sql(source, base, quote, flag, reversed_flag))
    return (_avg(_window_rows(msgs, window_long, slide), window_long, slide, volume_key, True) + " UNION ALL "
            + _max(_window_rows(msgs, window_short, slide), window_short, slide, price_key, True))


def raw_avg_volume_sql() -> str:
    return _avg(_window_rows(_valid_messages(decoded_sql()), 300, 5), 300, 5, "BTC-USD-SELL", False)


def raw_max_price_sql() -> str:
    return _max(_window_rows(_valid_messages(decoded_sql()), 10, 5), 10, 5, "BTC-USD-SELL-P", False)


def latest_sql(results: str) -> str:
    return f"SELECT key, arg_max(value, window_end) AS value FROM ({results}) GROUP BY key"


def consumer_monitor_sql(consumer: str | None = None) -> str:
    """Both metrics per consumer over the messages on its subscribed channels."""
    subs = "SELECT DISTINCT consumer, channel FROM channel_subs WHERE channel IS NOT NULL AND channel <> ''"
    if consumer is not None:
        subs += f" AND consumer = '{consumer}'"
    joined = (f"SELECT s.consumer, m.* FROM (SELECT *, concat_ws('~', \"TYPE\", \"M\", FSYM, TSYM) AS channel "
              f"FROM ({decoded_sql()}) WHERE status = 'valid') AS m JOIN ({subs}) AS s ON m.channel = s.channel")
    msgs = (f"SELECT consumer, epoch_us(\"timestamp\") AS us, qualifying AS q, volume AS vol, price "
            f"FROM ({joined})")
    both = (_avg(_window_rows(msgs, 300, 5, "consumer"), 300, 5, "BTC-USD-SELL", True, "consumer") + " UNION ALL "
            + _max(_window_rows(msgs, 10, 5, "consumer"), 10, 5, "BTC-USD-SELL-P", True, "consumer"))
    if consumer is None:
        return both
    return f"SELECT window_start, window_end, key, value FROM ({both})"


def broker_source(topic: str) -> str:
    return (f'SELECT DISTINCT "key", "value", topic, "partition", "offset", "timestamp", "timestampType" '
            f"FROM broker_records WHERE topic = '{topic}'")


def redundant_monitor_sql() -> str:
    """The monitor over two topics with each trade's earliest copy only, beside the main topic's result."""
    return f"""
    WITH m AS (SELECT 0 AS backup, * FROM ({decoded_sql(broker_source(TOPIC))}) WHERE status = 'valid'
               UNION ALL SELECT 1, * FROM ({decoded_sql(broker_source(TOPIC + "-b"))}) WHERE status = 'valid'),
    c AS (SELECT *, "TYPE" = '0' AND "M" IS NOT NULL AND FSYM IS NOT NULL AND TSYM IS NOT NULL AND "ID" IS NOT NULL AS named,
                 row_number() OVER (PARTITION BY "TYPE", "M", FSYM, TSYM, "ID"
                                    ORDER BY "timestamp", backup, "partition", "offset") AS copy FROM m),
    u AS (SELECT epoch_us("timestamp") AS us, qualifying AS q, volume AS vol, price FROM c
          WHERE copy = 1 OR NOT coalesce(named, false)),
    a AS ({_avg(_window_rows("SELECT * FROM u", 300, 5), 300, 5, "BTC-USD-SELL", True)}
          UNION ALL {_max(_window_rows("SELECT * FROM u", 10, 5), 10, 5, "BTC-USD-SELL-P", True)}),
    b AS ({monitor_sql(broker_source(TOPIC))})
    SELECT window_start, window_end, key, a.value, b.value AS main_value
    FROM a FULL JOIN b USING (window_start, window_end, key)"""


def history_monitor_sql() -> str:
    """Both metrics per consumer over the messages whose channel its latest request by then had added."""
    received = f"""
    WITH q AS (SELECT decode("key") AS consumer, "timestamp", "partition", "offset", try_cast(decode("value") AS JSON) AS j
               FROM ({broker_source("feed-requests")}) WHERE "key" IS NOT NULL),
    e AS (SELECT consumer, "timestamp", "partition", "offset", json_extract_string(j, '$.action') AS action,
                 unnest(json_extract(j, '$.subs[*]')) AS sub FROM q),
    r AS (SELECT *, json_extract_string(sub, '$') AS channel FROM e
          WHERE json_type(sub) = 'VARCHAR' AND action IN ('SubAdd', 'SubRemove')),
    m AS (SELECT *, concat_ws('~', "TYPE", "M", FSYM, TSYM) AS channel
          FROM ({decoded_sql(broker_source(TOPIC))}) WHERE status = 'valid')
    SELECT r.consumer, epoch_us(m."timestamp") AS us, any_value(qualifying) AS q, any_value(volume) AS vol, any_value(price) AS price
    FROM m JOIN r ON m.channel = r.channel AND r.channel <> '' AND r."timestamp" <= m."timestamp"
    GROUP BY r.consumer, m."partition", m."offset", m."timestamp"
    HAVING arg_max(action, (r."timestamp", r."partition", r."offset")) = 'SubAdd'"""
    return (_avg(_window_rows(received, 300, 5, "consumer"), 300, 5, "BTC-USD-SELL", True, "consumer") + " UNION ALL "
            + _max(_window_rows(received, 10, 5, "consumer"), 10, 5, "BTC-USD-SELL-P", True, "consumer"))


def field_census_sql() -> str:
    """Fields and JSON types per message type; of a name repeated in one object, the last value counts."""
    return f"""
    WITH d AS (SELECT "partition", "offset", "timestamp", o,
                      CASE WHEN json_type(o, '$.TYPE') NOT IN ('ARRAY', 'OBJECT') THEN "TYPE" END AS message_type
               FROM ({decoded_sql()}) WHERE status <> 'malformed'),
    f AS (SELECT d."partition", d."offset", d."timestamp", message_type, e.key AS field, arg_max(e.type, e.id) AS type
          FROM d, json_each(d.o) AS e GROUP BY ALL)
    SELECT message_type, field,
           CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'ARRAY' THEN 'list'
                     WHEN 'OBJECT' THEN 'object' WHEN 'DOUBLE' THEN 'decimal' ELSE 'integer' END AS json_type,
           count(*) AS messages, min("timestamp") AS first_ts, max("timestamp") AS last_ts
    FROM f GROUP BY ALL"""


def archive_replay_sql() -> str:
    """Both metrics of the typed archive without the rows whose records lack a field that the monitor needs."""
    complete = ("""SELECT * FROM (SELECT *, FSYM || '-' || TSYM IN ('BTC-USD', 'USD-BTC') AS on_pair FROM trade_ticks) WHERE "TYPE" IS NOT NULL """
                """AND ("TYPE" <> '0' OR (FSYM IS NOT NULL AND TSYM IS NOT NULL AND ("F" IS NOT NULL OR NOT on_pair)))""")
    number = "CASE WHEN isinf({0}) THEN NULL ELSE {0} END AS {0}"
    finite = f"SELECT * REPLACE ({number.format('P')}, {number.format('TOTAL')}) FROM ({complete})"
    messages = TICK_MESSAGES.replace("FROM trade_ticks", f"FROM ({finite})")
    return (_avg(_window_rows(messages, 300, 5), 300, 5, "BTC-USD-SELL", True) + " UNION ALL "
            + _max(_window_rows(messages, 10, 5), 10, 5, "BTC-USD-SELL-P", True))


def market_bars_sql() -> str:
    """Minute and hour bars per market, each straight from its trades."""
    order = '("timestamp", "partition", "offset")'
    return f"""
    SELECT "M", FSYM, TSYM, CAST(s AS INTEGER) AS bar_seconds, to_timestamp(epoch_us("timestamp") // (s * 1000000) * s) AS bar_start,
           arg_min("P", {order}) AS open, max("P") AS high, min("P") AS low, arg_max("P", {order}) AS close,
           sum(coalesce("Q", 0.0)) AS volume, count(*) AS trades
    FROM ({decoded_sql()}) CROSS JOIN (VALUES (60::BIGINT), (3600::BIGINT)) AS v(s)
    WHERE status = 'valid' AND "TYPE" = '0' AND "M" IS NOT NULL AND FSYM IS NOT NULL AND TSYM IS NOT NULL AND "P" IS NOT NULL
    GROUP BY ALL"""


def upsert_sql(store: str, updates: str) -> str:
    return (f"SELECT key, value FROM ({store}) WHERE key NOT IN (SELECT key FROM ({updates})) "
            f"UNION ALL SELECT key, value FROM ({updates})")


def sweep_sql() -> str:
    """Every runnable setting's metric over the typed archive, values as text."""
    return f"""
    WITH s AS (
      SELECT setting_id, metric, label, base, quote, flag, reversed_flag,
             CAST(window_seconds AS BIGINT) AS window_seconds, CAST(slide_seconds AS BIGINT) AS slide_seconds
      FROM window_settings
      WHERE metric IN ('avg_volume', 'max_price') AND window_seconds > 0 AND slide_seconds > 0),
    m AS (SELECT epoch_us(arrival_ts) AS us, "TYPE", FSYM, TSYM, "F", {VOLUME} AS vol, {PRICE} AS price
          FROM trade_ticks),
    w AS (
      SELECT s.setting_id, s.metric, s.label, s.window_seconds AS size, s.slide_seconds AS slide,
             (m.us // (s.slide_seconds * 1000000)) - r.i AS k, m.us, m.vol, m.price,
             coalesce(m."TYPE" = '0' AND ((m.FSYM = s.base AND m.TSYM = s.quote AND m."F" = s.flag)
                      OR (m.FSYM = s.quote AND m.TSYM = s.base AND m."F" = s.reversed_flag)), false) AS q
      FROM m CROSS JOIN s
      CROSS JOIN LATERAL range(0, (s.window_seconds + s.slide_seconds - 1) // s.slide_seconds) AS r(i)),
    x AS (SELECT * FROM w WHERE us >= k * slide * 1000000 AND us < k * slide * 1000000 + size * 1000000),
    g AS (
      SELECT setting_id, metric, label, size, slide, k,
             CAST(CASE WHEN count(*) FILTER (WHERE q) > 0
                       THEN CAST(trunc(CAST(sum(vol) FILTER (WHERE q) AS HUGEINT) / count(*) FILTER (WHERE q)) AS BIGINT)
                       ELSE 0 END AS BIGINT) AS avg_value,
             greatest(0.0, coalesce(max(price) FILTER (WHERE q), 0.0)) AS max_value
      FROM x GROUP BY setting_id, metric, label, size, slide, k)
    SELECT setting_id, to_timestamp(k * slide) AS window_start, to_timestamp(k * slide + size) AS window_end,
           label AS key,
           CASE WHEN metric = 'avg_volume' THEN CAST(avg_value AS VARCHAR) ELSE {java_double_text('max_value')} END
             AS value
    FROM g
    """


SLIDE_PARTIALS_SQL = f"""
SELECT to_timestamp((epoch_us(arrival_ts) // 5000000) * 5) AS slot_start,
       to_timestamp((epoch_us(arrival_ts) // 5000000) * 5 + 5) AS slot_end,
       count(*) AS messages,
       count(*) FILTER (WHERE {qualifies_sql()}) AS trades,
       coalesce(sum({VOLUME}) FILTER (WHERE {qualifies_sql()}), 0) AS volume_sum,
       greatest(0.0, coalesce(max({PRICE}) FILTER (WHERE {qualifies_sql()}), 0.0)) AS price_max
FROM trade_ticks GROUP BY epoch_us(arrival_ts) // 5000000
"""

VALUE_TEXT_SQL = f"""
SELECT DISTINCT P AS p, {java_double_text('P')} AS p_text FROM trade_ticks WHERE P IS NOT NULL AND NOT isnan(P)
"""

ARRIVAL_LATENESS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", epoch_us("timestamp") AS t
           FROM feed_records WHERE topic = '{TOPIC}'),
l AS (SELECT "partition", greatest(coalesce(max(t) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - t, 0), 0) AS late FROM r)
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE late > 0) AS late_records,
       max(late) // 1000 AS max_lateness_ms
FROM l GROUP BY "partition"
"""

FRAME_PARSE_SPLIT_SQL = "SELECT frame_seq, try_cast(payload AS JSON) IS NOT NULL AS parses FROM captured_frames"

FEED_PUBLISH_SQL = f"""
SELECT frame_seq, NULL::BLOB AS "key", encode(payload) AS "value", '{TOPIC}' AS topic FROM captured_frames
"""

SETTINGS_RUNNABLE_SQL = """
SELECT setting_id,
       coalesce(metric IN ('avg_volume', 'max_price') AND window_seconds > 0 AND slide_seconds > 0, false)
         AS runnable
FROM window_settings
"""


def reference_sql() -> dict[str, str]:
    """Reference SQL per query name."""
    dec = decoded_sql()
    valid = f"SELECT * FROM ({dec}) WHERE status = 'valid'"
    message_cols = ('"partition", "offset", "TYPE", "M", FSYM, TSYM, "F", "ID", "TS", "Q", "P", "TOTAL", "RTS", '
                    'CCSEQ, TSNS, RTSNS, "timestamp" AS arrival_ts')
    channels = f"SELECT *, concat_ws('~', \"TYPE\", \"M\", FSYM, TSYM) AS channel FROM ({valid})"
    subs = "SELECT DISTINCT consumer, channel FROM channel_subs WHERE channel IS NOT NULL AND channel <> ''"
    backfill = monitor_sql()
    metrics = metrics_union_sql()
    sweep = sweep_sql()
    return {
        "avg_volume": avg_volume_sql(),
        "avg_volume_direct": avg_volume_sql(),
        "avg_volume_rollup": avg_volume_sql(),
        "max_price": max_price_sql(),
        "max_price_rollup": max_price_sql(),
        "tumbling_avg_volume": avg_volume_sql(60, 60),
        "gapped_max_price": max_price_sql(5, 10),
        "uneven_avg_volume": avg_volume_sql(12, 5),
        "slide_partials": SLIDE_PARTIALS_SQL,
        "metrics_union": metrics,
        "value_text": VALUE_TEXT_SQL,
        "latest_values": latest_sql(metrics),
        "latest_values_at_cutoff": (
            "SELECT key, arg_max(value, window_end) AS value, max(window_end) AS as_of FROM ("
            + metrics + ") WHERE window_end <= TIMESTAMPTZ '2026-03-02 16:00:00+00' GROUP BY key"),
        "console_lines": (f"SELECT window_start, window_end, key, '(' || key || ',' || value || ')' AS line "
                          f"FROM ({metrics})"),
        "avg_volume_raw": raw_avg_volume_sql(),
        "max_price_raw": raw_max_price_sql(),
        "rebalanced_max_price": raw_max_price_sql(),
        "trade_monitor_backfill": backfill,
        "strict_trade_monitor": backfill,
        "latest_values_raw": latest_sql(backfill),
        "store_final_state": upsert_sql("SELECT key, value FROM metric_store", latest_sql(backfill)),
        "end_to_end_monitor": monitor_sql(FRAME_SOURCE),
        "monitor_entry_point": monitor_sql(window_long=60, window_short=20, slide=10, base="ETH",
                                           volume_key="ETH-USD-BUY", price_key="ETH-USD-BUY-P"),
        "subscribed_trade_monitor": consumer_monitor_sql("monitor-main"),
        "consumer_monitors": consumer_monitor_sql(),
        "subscription_history_monitors": history_monitor_sql(),
        "redundant_feed_monitor": redundant_monitor_sql(),
        "archive_replay_monitor": archive_replay_sql(),
        "message_field_census": field_census_sql(),
        "settings_sweep": sweep,
        "settings_store_update": upsert_sql(
            "SELECT key, value FROM metric_store",
            f"SELECT key, arg_max(value, (window_end, setting_id)) AS value FROM ({sweep}) GROUP BY key"),
        "message_validity": f'SELECT "partition", "offset", status FROM ({dec})',
        "decode_messages": f"SELECT {message_cols} FROM ({dec}) WHERE status <> 'malformed'",
        "bad_message_quarantine": (f'SELECT "partition", "offset", status, "timestamp", "value" FROM ({dec}) '
                                   "WHERE status <> 'valid'"),
        "coerce_fields": (f'SELECT "partition", "offset", "TYPE" AS type_text, "F" AS flag_text, price, volume '
                          f"FROM ({valid})"),
        "trade_messages": f'SELECT "partition", "offset", "M", FSYM, TSYM, "F" FROM ({valid}) WHERE "TYPE" = \'0\'',
        "qualifying_trades": (f'SELECT "partition", "offset", "timestamp" AS arrival_ts, price, volume '
                              f"FROM ({valid}) WHERE qualifying"),
        "kafka_source_rows": RECORD_SOURCE,
        "quiet_slots": f"""
            WITH v AS (SELECT DISTINCT epoch_us("timestamp") // 5000000 AS slot FROM ({valid})),
            b AS (SELECT min(slot) AS lo, max(slot) AS hi FROM v),
            a AS (SELECT g.generate_series AS slot FROM b, generate_series(b.lo, b.hi) AS g)
            SELECT to_timestamp(slot * 5) AS slot_start, to_timestamp(slot * 5 + 5) AS slot_end
            FROM a WHERE slot NOT IN (SELECT slot FROM v)""",
        "arrival_lateness": ARRIVAL_LATENESS_SQL,
        "frame_parse_split": FRAME_PARSE_SPLIT_SQL,
        "subscription_usage": f"""
            WITH c AS (SELECT channel, count(*) AS messages FROM ({channels}) GROUP BY channel)
            SELECT s.sub_id, s.consumer, s.channel, coalesce(c.messages, 0) AS messages
            FROM channel_subs s LEFT JOIN c ON s.channel = c.channel""",
        "subscription_filter": (f'SELECT s.consumer, m."partition", m."offset", m.channel FROM ({channels}) AS m '
                                f"JOIN ({subs}) AS s ON m.channel = s.channel"),
        "repeated_trade_payloads": (f'SELECT "value", count(*) AS copies, min("timestamp") AS first_ts, '
                                    f'max("timestamp") AS last_ts FROM ({valid}) WHERE "TYPE" = \'0\' '
                                    'GROUP BY "value" HAVING count(*) > 1'),
        "window_assignment": f"""
            WITH v AS (SELECT "partition", "offset", epoch_us("timestamp") AS us FROM ({valid})),
            k AS (SELECT v.*, w.window_seconds, (us // 5000000) - i AS k
                  FROM v CROSS JOIN (VALUES (300), (10)) AS w(window_seconds) CROSS JOIN range(0, 60) AS r(i)
                  WHERE i < w.window_seconds // 5)
            SELECT "partition", "offset", CAST(window_seconds AS INTEGER) AS window_seconds,
                   to_timestamp(k * 5) AS window_start, to_timestamp(k * 5 + window_seconds) AS window_end
            FROM k""",
    }
