"""Run arguments, window settings and the configured sweep."""

import pytest
from tickwindow.settings import MonitorSettings

SETTINGS_DDL = ("setting_id long, metric string, window_seconds int, slide_seconds int, base string, quote string, "
                "flag string, reversed_flag string, label string")


def test_defaults_and_named_arguments():
    s = MonitorSettings.from_args([])
    assert (s.window_long, s.window_short, s.slide, s.kafka_topic, s.redis_port) == (300, 10, 5, "crypto-trade", 6379)
    assert (s.base, s.quote, s.flag, s.reversed_flag) == ("BTC", "USD", "2", "10")
    t = MonitorSettings.from_args(["--window_long", "60", "--slide", "10", "--base", "ETH", "--topic", "other",
                                   "--redis_port", "7000", "--price_key", "ETH-P"])
    assert (t.window_long, t.slide, t.base, t.kafka_topic, t.redis_port, t.price_key) == \
        (60, 10, "ETH", "other", 7000, "ETH-P")
    with pytest.raises(ValueError):
        MonitorSettings(slide=0)
