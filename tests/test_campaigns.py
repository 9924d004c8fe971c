"""Attack campaigns against merging all linked pairs of made-up warnings."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from logwatch.operators import campaigns as camp
from logwatch.plans import logins


def _warnings(rng):
    rows, t = [], 50_000
    for i in range(300):
        t += rng.choice([0, 1, 30, 60, 119, 120, 121])
        rows.append((rng.randrange(2), i, t, rng.randrange(12), f"10.0.0.{rng.randrange(12)}"))
    for i in range(300, 340):  # a long chain: each shares the account with one neighbour and the address with the other
        rows.append((0, i, 900_000 + 100 * i, 1000 + i // 2, f"10.1.0.{(i + 1) // 2}"))
    rows += [(1, 400, 2_000_000, 1, ""), (1, 401, 2_000_119, 2, ""), (1, 402, 2_000_239, 2, "")]
    rng.shuffle(rows)
    return rows


def test_campaigns(spark):
    rows = _warnings(random.Random(21))
    group = {r: {r} for r in rows}
    for a in rows:
        for b in rows:
            if abs(a[2] - b[2]) < 120 and (a[3] == b[3] or a[4] == b[4]) and group[a] is not group[b]:
                group[a] |= group[b]
                for r in group[b]:
                    group[r] = group[a]
    want = set()
    for members in {id(g): g for g in group.values()}.values():
        s, offset, kpart = min((r[2], r[1], r[0]) for r in members)
        want.add((kpart, offset, s, max(r[2] for r in members), len(members), len({r[3] for r in members}), len({r[4] for r in members})))
    df = spark.createDataFrame(rows, "kpart int, offset bigint, s bigint, user_id bigint, fail_ip string").withColumn("last_fail_ts", F.timestamp_seconds("s"))
    found = camp.campaigns(camp.warning_campaigns(df.drop("s")))
    got = found.select("first_kpart", "first_offset", F.unix_seconds("campaign_start"), F.unix_seconds("campaign_end"), "warnings", "accounts", "addresses")
    got = [tuple(r) for r in got.collect()]
    assert len(got) == len(want) and set(got) == want
    assert max(w[4] for w in want) >= 40
    assert camp.campaigns(camp.warning_campaigns(df.drop("s").limit(0))).count() == 0


def test_every_warning_in_one_campaign(spark, small_dir):
    found = logins.attack_campaigns(spark, small_dir)
    assert found.agg(F.sum("warnings")).first()[0] == logins.login_warnings(spark, small_dir).count()
