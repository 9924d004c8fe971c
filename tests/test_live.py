"""Live jobs: messages, all made up for the tests, arrive while the job runs."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone
from logwatch.sources.store import KeyValueTable, set_keys

SOON = {"processingTime": "0 seconds"}


def catch_up(queries) -> None:
    for q in queries:
        q.processAllAvailable()
        q.processAllAvailable()  # the first may end with a look that began before the newest file


def stop(queries) -> None:
    for q in queries:
        q.stop()


class FakeClient:
    """Stands in for a Redis client and its pipelines."""

    def __init__(self):
        self.held, self.waiting, self.sent = {}, [], 0

    def pipeline(self, transaction):
        return self

    def set(self, key, value, pxat=None):
        self.waiting.append((key, (value, pxat)))

    def execute(self):
        self.held.update(self.waiting)
        self.sent, self.waiting = self.sent + 1, []


def test_late_older_hot_list_does_not_replace_a_newer_one(spark):
    client, table = FakeClient(), KeyValueTable(spark, tempfile.mkdtemp(prefix="kv-", dir="/tmp"))
    for batch, (value, second) in enumerate([("/new#-#", 20), ("/old#-#", 10)]):
        version = datetime.fromtimestamp(second, timezone.utc)
        rows = spark.createDataFrame([("hoturl", value, None, version)], "key string, value string, expires_at timestamp, v timestamp")
        table.upsert(rows, str(batch), "v", publish=lambda rows: set_keys(client, rows.collect()))
    assert client.held == {"hoturl": ("/new#-#", None)}


def test_commands_are_sent_in_parts():
    client, expiry = FakeClient(), datetime.fromtimestamp(5, timezone.utc)
    set_keys(client, ({"key": f"k{i}", "value": "yes", "expires_at": expiry} for i in range(2500)))
    assert client.sent == 3 and len(client.held) == 2500 and client.held["k7"] == ("yes", 5000)
