"""Decoding payloads: validity, typed fields, coercion and text forms. All payloads are made up."""

from pyspark.sql import functions as F

from feed_times import utc
from tickwindow.functions import messages as M
from tickwindow.functions.text import double_text
from tickwindow.operators.feed_quality import frame_parse_split
from tickwindow.schema import RECORD_SCHEMA
from tickwindow.sources import feed

BAD_INPUT = [
    ("not json", "malformed"),
    ("", "malformed"),
    ("[1]", "malformed"),
    ("42", "malformed"),
    ("null", "malformed"),
    ("{'TYPE':'0'}", "malformed"),
    ('{"TYPE":"0"} trailing', "malformed"),
    ('{"TYPE":"0"}{"TYPE":"0"}', "malformed"),
    ('{"TYPE":"0","M":"Coinba', "malformed"),
    ('{"TYPE":"0","P":NaN}', "malformed"),
    ("{}", "missing_field"),
    ('{"type":"0"}', "missing_field"),
    ('{"TYPE":"0","FSYM":"ETH"}', "missing_field"),
    ('{"TYPE":"0","FSYM":"BTC","TSYM":"USD"}', "missing_field"),
    ('{"TYPE":"0","FSYM":"USD","TSYM":"BTC"}', "missing_field"),
    ('{"TYPE":"0","FSYM":"ETH","TSYM":"USD"}', "valid"),
    ('{"TYPE":null}', "valid"),
    ('{"TYPE":"0","FSYM":null,"TSYM":"USD"}', "valid"),
    ('{"TYPE":"0","FSYM":"BTC","TSYM":"USD","F":null}', "valid"),
    ('{"TYPE":"0","FSYM":"BTC","TSYM":"USD","F":2.0}', "valid"),
    ('{"TYPE":"0","FSYM":"BTC","TSYM":"USD","F":"2","P":"abc","TOTAL":null}', "valid"),
    ('  {\n  "TYPE": "999"\n}  ', "valid"),
    ('{"TYPE":"999","MESSAGE":"HEARTBEAT"}', "valid"),
]


def decoded(spark, payloads):
    """Decoded records by position; payloads are bytes."""
    rows = [(None, bytearray(payload), "crypto-trade", 0, i, utc(i), 0) for i, payload in enumerate(payloads)]
    return {r["offset"]: r for r in feed.decode_records(spark.createDataFrame(rows, RECORD_SCHEMA)).collect()}


def test_bytes_that_are_not_utf8_are_malformed(spark):
    rows = decoded(spark, [b'{"TYPE":"999","M":"\xff\xfe"}', '{"TYPE":"999","M":"\u00e9"}'.encode()])
    assert (rows[0]["status"], rows[1]["status"], rows[1]["M"]) == ("malformed", "valid", "\u00e9")


def test_a_payload_cannot_end_itself(spark):
    forged = '{"TYPE":"1"},{"TYPE":"end of payload"}] junk'
    rows = decoded(spark, [forged.encode(), f'{forged}{{"TYPE":"1"}}'.encode(), b'{"TYPE":"1"}] , ['])
    assert {r["status"] for r in rows.values()} == {"malformed"}


def test_numbers_in_text_fields_keep_their_own_characters(spark):
    numbers = ["1.10", "1e2", "-0", "0", "2", "2.0", "12E+3", "-1.50e-2"]
    inside = r'{"TYPE" : 1.10 ,"M":"say \"F\":1.10, \\","F": 1.20}'
    rows = decoded(spark, [f'{{"TYPE":{n},"F":\n{n}}}'.encode() for n in numbers] + [inside.encode(), b'{"TYPE":01}', b'{"TYPE":1.}'])
    assert [(rows[i]["TYPE"], rows[i]["F"]) for i in range(len(numbers))] == [(n, n) for n in numbers]
    assert (rows[8]["TYPE"], rows[8]["M"], rows[8]["F"]) == ("1.10", 'say "F":1.10, \\', "1.20")
    assert rows[9]["status"] == rows[10]["status"] == "malformed"


def test_frames_parse_any_complete_json_value(spark):
    frames = spark.createDataFrame(
        [(1, "[1]"), (2, "null"), (3, ' "x" '), (4, ""), (5, "plain text"), (6, "[ ] pong"),
         (7, '{"TYPE":"0","M":"Co'), (8, "{'a':1}"), (9, '{"weird":{"x":[1,2]}}'), (10, "1, 2")],
        "frame_seq long, payload string")
    frames = frames.withColumn("received_at", F.current_timestamp())
    got = {r["frame_seq"]: r["parses"] for r in frame_parse_split(frames).collect()}
    assert got == {1: True, 2: True, 3: True, 4: False, 5: False, 6: False, 7: False, 8: False, 9: True,
                   10: False}


def test_double_text_notation(spark):
    values = [95.0, 14000.0, 1.0e7, 7.0e-5, 1.4652e-05, 0.001, 9999999.0, -2.5, 0.0, 68210.55, 0.052]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got == ["95.0", "14000.0", "1.0E7", "7.0E-5", "1.4652E-5", "0.001", "9999999.0", "-2.5", "0.0",
                   "68210.55", "0.052"]


def test_text_after_a_stray_bracket_is_no_object(spark):
    # made-up payloads
    texts = {'{"TYPE":"999"}': True, ' {"TYPE":"999"} ': True, '{"TYPE":"999"}] junk': False, '{"TYPE":"999"}]': False,
             '{"TYPE":"1"},{"TYPE":"2"}] junk': False, '{"TYPE":"1"},{"TYPE":"2"}': False, "[]": False, "": False, "5": False}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", M.is_json_object(M.parse_payload(F.col("text"))).alias("object"),
                     M.parses_as_json(F.col("text")).alias("json")).collect()
    assert {r["text"]: r["object"] for r in rows} == texts
    assert {r["text"] for r in rows if r["json"]} == {t for t, ok in texts.items() if ok} | {"[]", "5"}
