"""Values reach a Redis server by SET, sent together per partition."""

import glob
import os
import uuid

from tickwindow.streaming.sinks import RedisStore


def test_values_are_set(spark, scratch):
    class FileClient:
        """Made up for the test: writes down what a server would be sent."""

        def __init__(self, host, port):
            self.lines = [f"{host}:{port}"]

        def pipeline(self):
            return self

        def set(self, key, value):
            self.lines.append(f"{key}={value}")

        def execute(self):
            with open(os.path.join(scratch, uuid.uuid4().hex), "w", encoding="utf-8") as file:
                file.write("\n".join(self.lines))

    values = spark.createDataFrame([("BTC-USD-SELL", 7), ("BTC-USD-SELL-P", 0)], "key string, value long")
    RedisStore("store", 1234, FileClient).set_values(values)
    sent = [line for path in glob.glob(f"{scratch}/*") for line in open(path, encoding="utf-8").read().split("\n")]
    assert set(sent) == {"store:1234", "BTC-USD-SELL=7", "BTC-USD-SELL-P=0"}
