"""Late records over several micro-batches, the order of store writes and windows that close by the clock. All input is made up."""

import time

from feed_times import utc
from tickwindow.settings import MonitorSettings
from tickwindow.streaming.clock_windows import closed_windows, window_clock
from tickwindow.streaming.sinks import TableStore, WriteLog

BUY = '{"TYPE":"0","FSYM":"BTC","TSYM":"USD","F":"2","P":%d,"TOTAL":%d}'


def test_a_repeated_batch_repeats_its_own_writes(spark, scratch):
    store = TableStore(spark, f"{scratch}/store")
    log = WriteLog(f"{scratch}/writes", store)
    batches = [[("a", 10, "1"), ("a", 5, "0"), ("b", 5, "7")], [("a", 20, "3"), ("a", 15, "2")]]
    for batch_id in (0, 1, 1):
        rows = [(key, utc(end), value) for key, end, value in batches[batch_id]]
        log(spark.createDataFrame(rows, "key string, window_end timestamp, value string"), batch_id)
    written = {(r["key"], r["write_no"], r["value"]) for r in spark.read.parquet(f"{scratch}/writes").collect()}
    assert written == {("a", 1, "0"), ("a", 2, "1"), ("a", 3, "2"), ("a", 4, "3"), ("b", 1, "7")}
    assert {r["key"]: r["value"] for r in store.read().collect()} == {"a": "3", "b": "7"}


def test_windows_that_closed_since_the_last_look():
    slots = {20: (2, 1, 7, 3.0), 21: (1, 0, 0, 0.0), 24: (1, 1, 5, 9.0)}  # slots of 5 seconds: 100, 105 and 120
    assert closed_windows(slots, (10, 5), 5, 5, 104, 115) == [
        (10, 95, 2, 1, 7, 3.0), (10, 100, 3, 1, 7, 3.0), (10, 105, 1, 0, 0, 0.0), (5, 100, 2, 1, 7, 3.0), (5, 105, 1, 0, 0, 0.0)]
    assert closed_windows(slots, (10, 5), 5, 5, 115, 119) == []


class Clock:
    """A state with a clock that the test sets."""

    exists, hasTimedOut, get, now, timer = False, True, None, 0, None

    def getCurrentProcessingTimeMs(self):
        return self.now * 1000

    def update(self, value):
        self.exists, self.get = True, value

    def remove(self):
        self.exists = False

    def setTimeoutDuration(self, milliseconds):
        self.timer = milliseconds


def test_timers_run_until_the_last_window_is_out():
    import pandas as pd

    clock, run = Clock(), window_clock(MonitorSettings(window_long=10, window_short=5))
    sums = pd.DataFrame({"messages": [2, 1], "trades": [1, 0], "volume_sum": [4, 0], "price_max": [8.0, 0.0]})
    clock.now, clock.hasTimedOut = 1003, False
    assert next(run((0,), iter([sums]), clock)).empty and clock.timer == 2000
    clock.hasTimedOut, out = True, []
    for clock.now in (1005, 1010):
        out += [(r.is_long, int(r.window_end.timestamp()), r.messages, r.price_max) for r in next(run((0,), iter([]), clock)).itertuples()]
    assert out == [(True, 1005, 3, 8.0), (False, 1005, 3, 8.0), (True, 1010, 3, 8.0)] and not clock.exists
