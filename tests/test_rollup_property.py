"""The slot roll-up, Spark's window() plan and a plain-Python model agree for any input."""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feed_times import EPOCH, utc
from tickwindow.operators import metrics as MX
from tickwindow.schema import TICK_SCHEMA

SIDES = [("BTC", "USD", "2"), ("USD", "BTC", "10"), ("BTC", "USD", "1"), ("ETH", "USD", "2"), (None, "USD", "2")]

message = st.tuples(
    st.integers(min_value=-40, max_value=400),          # arrival second
    st.integers(min_value=0, max_value=999_999),        # microseconds
    st.sampled_from(["0", "999", None]),
    st.sampled_from(SIDES),
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.just(float("nan"))),
    st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), st.just(float("nan"))),
)


def model(rows, size, slide):
    """Brute force: every window of every message, then the two values."""
    acc = defaultdict(lambda: [0, 0, 0, None])
    for sec, us, typ, (fsym, tsym, flag), p, total in rows:
        t = (EPOCH + sec) * 1_000_000 + us
        ok = typ == "0" and ((fsym, tsym, flag) in (("BTC", "USD", "2"), ("USD", "BTC", "10")))
        k = t // (slide * 1_000_000)
        while k * slide * 1_000_000 + size * 1_000_000 > t:
            if k * slide * 1_000_000 <= t:
                a = acc[k]
                a[0] += 1
                if ok:
                    a[1] += 1
                    a[2] += 0 if total is None or total != total else int(total)
                    price = 0.0 if p is None or p != p else p
                    a[3] = price if a[3] is None else max(a[3], price)
            k -= 1
    vol = {k: (int(a[2] / a[1]) if a[1] else 0) for k, a in acc.items()}
    price = {k: max(0.0, a[3] if a[3] is not None else 0.0) for k, a in acc.items()}
    return vol, price


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(message, min_size=1, max_size=25),
       window=st.sampled_from([(300, 5), (10, 5), (12, 5), (5, 10), (60, 60), (9, 6)]),
       parts=st.integers(min_value=1, max_value=5))
def test_plans_equal_model(spark, rows, window, parts):
    size, slide = window
    names = [f.name for f in TICK_SCHEMA.fields]
    data = []
    for sec, us, typ, (fsym, tsym, flag), p, total in rows:
        rec = {n: None for n in names}
        rec.update({"TYPE": typ, "FSYM": fsym, "TSYM": tsym, "F": flag, "P": p, "TOTAL": total,
                    "arrival_ts": utc(sec).replace(microsecond=us)})
        data.append(tuple(rec[n] for n in names))
    from tickwindow.sources import feed
    inputs = feed.tick_metric_inputs(spark.createDataFrame(data, TICK_SCHEMA).repartition(parts))
    want_vol, want_price = model(rows, size, slide)

    def keyed(df):
        return {int(r["window_start"].timestamp() * 1_000_000) // (slide * 1_000_000): r["value"]
                for r in df.collect()}

    for plan in ("rollup", "direct"):
        assert keyed(MX.avg_volume(inputs, size, slide, plan=plan)) == want_vol
        assert keyed(MX.max_price(inputs, size, slide, plan=plan)) == want_price
