"""Run settings of the trade monitor.

The monitor is started from named ``--name value`` arguments. Every argument
has a default, so a bare start computes the standard pair of metrics: the
average trade volume over 300 s and the maximum price over 10 s, both sliding
every 5 s, for BTC/USD buy trades.
"""

from __future__ import annotations

import argparse
from dataclasses import dataclass, fields, replace

# Default run arguments of the monitor: window sizes and slide in seconds,
# broker, consumer group, topic and key/value store address.
DEFAULT_WINDOW_LONG = 300
DEFAULT_WINDOW_SHORT = 10
DEFAULT_SLIDE = 5
DEFAULT_BOOTSTRAP_SERVERS = "localhost:9092"
DEFAULT_GROUP_ID = "test"
DEFAULT_TOPIC = "crypto-trade"
DEFAULT_STORE_HOST = "127.0.0.1"
DEFAULT_STORE_PORT = 6379

# The selected trades and the store keys of the two metrics. Flag "2" is a buy
# and "10" a buy on the reversed pair; the keys keep their historical SELL
# names although buys are what is selected.
DEFAULT_BASE = "BTC"
DEFAULT_QUOTE = "USD"
DEFAULT_FLAG = "2"
DEFAULT_REVERSED_FLAG = "10"
DEFAULT_VOLUME_KEY = "BTC-USD-SELL"
DEFAULT_PRICE_KEY = "BTC-USD-SELL-P"


@dataclass(frozen=True)
class MonitorSettings:
    """Everything one monitor run needs to know, with the standard defaults."""

    window_long: int = DEFAULT_WINDOW_LONG
    window_short: int = DEFAULT_WINDOW_SHORT
    slide: int = DEFAULT_SLIDE
    kafka_bootstrap_servers: str = DEFAULT_BOOTSTRAP_SERVERS
    kafka_group_id: str = DEFAULT_GROUP_ID
    kafka_topic: str = DEFAULT_TOPIC
    redis_host: str = DEFAULT_STORE_HOST
    redis_port: int = DEFAULT_STORE_PORT
    base: str = DEFAULT_BASE
    quote: str = DEFAULT_QUOTE
    flag: str = DEFAULT_FLAG
    reversed_flag: str = DEFAULT_REVERSED_FLAG
    volume_key: str = DEFAULT_VOLUME_KEY
    price_key: str = DEFAULT_PRICE_KEY

    def __post_init__(self) -> None:
        for name in ("window_long", "window_short", "slide"):
            value = getattr(self, name)
            if not isinstance(value, int) or value <= 0:
                raise ValueError(f"{name} must be a positive number of seconds, got {value!r}")

    def with_overrides(self, **overrides) -> "MonitorSettings":
        return replace(self, **overrides)

    @classmethod
    def from_args(cls, argv: list[str] | None = None) -> "MonitorSettings":
        """Parse ``--name value`` arguments; ``--topic`` is accepted for ``--kafka_topic``."""
        parser = argparse.ArgumentParser(description="Sliding-window trade monitor")
        for f in fields(cls):
            flag_names = [f"--{f.name}"]
            if f.name == "kafka_topic":
                flag_names.append("--topic")
            parser.add_argument(*flag_names, dest=f.name, type=int if f.type in (int, "int") else str,
                                default=f.default)
        parsed = parser.parse_args(argv or [])
        return cls(**vars(parsed))
