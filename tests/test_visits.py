"""Sessions, page moves and takeovers against plain walks over made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logwatch.operators import visits as vis
from logwatch.plans import visits as plans

GAP = 1800
FAR = 9_000_000_000_000  # seconds, far beyond any real time


@pytest.fixture(scope="module")
def requests():
    rng = random.Random(11)
    rows, t = [], defaultdict(lambda: 10_000)
    for i in range(700):
        user = rng.choice([0, 0, 0, 1, 2, -1])
        t[user] += rng.choice([0, 1, 100, 299, 1799, 1800, 1801, 4000])
        rows.append((rng.randrange(2), i, t[user], user, f"10.0.0.{rng.randrange(2)}", rng.choice(["/", "/a", "/A", ""])))
    rows += [(0, 900, FAR, 1, "10.0.0.1", "/"), (0, 901, -FAR, 1, "10.0.0.1", "/"), (0, 902, FAR + 1800, 1, "10.0.0.1", "/a")]
    return rows


def _frame(spark, rows):
    df = spark.createDataFrame(rows, "kpart int, offset bigint, s bigint, user_id int, ip string, req_uri string")
    return df.withColumn("ts", F.timestamp_seconds("s")).drop("s")


def test_sessions(spark, requests):
    want = []
    for user in {r[3] for r in requests}:
        own, session = sorted((r[2], r[5]) for r in requests if r[3] == user), []
        for row in [*own, (10 * FAR, None)]:
            if session and row[0] - session[-1][0] > GAP:
                want.append((user, session[0][0], session[-1][0], len(session), len({p for _, p in session})))
                session = []
            session.append(row)
    found = vis.sessions(_frame(spark, requests))
    got = found.select("user_id", F.unix_seconds("session_start"), F.unix_seconds("session_end"), "requests", "pages").collect()
    assert sorted(map(tuple, got)) == sorted(want)


def test_moves(spark, requests):
    moves, visitors = Counter(), defaultdict(set)
    for who in {r[3:5] for r in requests}:
        own = sorted((r[2], r[1], r[0], r[5]) for r in requests if r[3:5] == who)
        for a, b in zip(own, own[1:]):
            if b[0] - a[0] <= GAP:
                moves[a[3], b[3]] += 1
                visitors[a[3], b[3]].add(who)
    total = Counter()
    for (a, _), n in moves.items():
        total[a] += n
    got = {tuple(r)[:4]: r.share for r in vis.transitions(_frame(spark, requests), ["user_id", "ip"]).collect()}
    assert got == pytest.approx({(a, b, n, len(visitors[a, b])): n / total[a] for (a, b), n in moves.items()})


def _visits(requests):
    """Each visitor's visits, as lists of ``s, offset, kpart, uri, event``."""
    for who in {r[3:5] for r in requests}:
        visit = []
        for row in sorted((r[2], r[1], r[0], *r[5:]) for r in requests if r[3:5] == who):
            if visit and row[0] - visit[-1][0] > GAP:
                yield who, visit
                visit = []
            visit.append(row)
        yield who, visit


def test_landing_pages(spark, requests):
    rng = random.Random(13)
    rows = [(*r, rng.choice(["view", "view", "cart", "buy", "Buy"])) for r in requests]
    want = defaultdict(lambda: [0, 0, 0])
    for _, visit in _visits(rows):
        events = [r[4] for r in visit]
        first_cart = events.index("cart") if "cart" in events else len(events)
        for i, n in enumerate([1, "cart" in events, "buy" in events[first_cart:]]):
            want[visit[0][3]][i] += n
    df = spark.createDataFrame(rows, "kpart int, offset bigint, s bigint, user_id int, ip string, req_uri string, event string")
    got = vis.landing_pages(df.withColumn("ts", F.timestamp_seconds("s")), ["user_id", "ip"]).collect()
    assert {r.landing_uri: [r.visits, r.carts, r.purchases] for r in got} == dict(want)
    assert all(r.conversion == r.purchases / r.visits for r in got)


TERMS = {
    "/search?q=Caf%C3%A9++Table": "café table",
    "/search?q=cafe%CC%81%20table": "café table",
    "/s?a=1&q=CAFÉ+table&q=other#x": "café table",
    "/s?q=50%25%2B": "50%+",
    "/s?q=50%+Off": "50%+off",
    "/s?q=%FF+A": "%ff+a",
    "/s?q=a=b?c": "a=b?c",
    "/s?q=%0A+%E2%98%95": "☕",
    "/s?q=+": None,
    "/s?q": None,
    "/s?q&q=late": None,
    "/s?Q=x": None,
    "/s#?q=x": None,
    "/q=x": None,
}


def test_search_terms(spark, requests):
    rng = random.Random(14)
    rows = [(*r[:5], rng.choice([*TERMS, "/"])) for r in requests]
    want = defaultdict(lambda: [0, set(), 0])
    for who, visit in _visits(rows):
        for row in visit:
            if term := TERMS.get(row[3]):
                want[term][0] += 1
                want[term][1].add(who)
                want[term][2] += row is visit[-1]
    got = vis.search_terms(_frame(spark, rows), ["user_id", "ip"]).collect()
    assert {r.term: (r.searches, r.visitors, r.dead_ends) for r in got} == {t: (n, len(who), dead) for t, (n, who, dead) in want.items()}


def test_takeovers(spark, requests):
    rng = random.Random(12)
    logins, t = [], 10_000
    for i in range(600):
        t += rng.choice([1, 5, 9, 14, 119, 120, 300])
        logins.append((rng.randrange(2), i, t, rng.choice([0, 0, 0, 1]), "10.9.9.9", rng.choice(["fail", "fail", "fail", "fail", "success", "locked"])))
    want = []
    for user in (0, 1):
        own = sorted((r[2], r[1], r[0], r[5]) for r in logins if r[3] == user)
        for i, (s, offset, kpart, outcome) in enumerate(own):
            run = 0
            while run < i and own[i - 1 - run][3] == "fail":
                run += 1
            if outcome == "success" and run >= 3 and own[i - 1][0] - own[i - 3][0] < 30 and s - own[i - 1][0] < 120:
                last, visit = s, []
                for q in sorted(r[2] for r in requests if r[3] == user and r[2] >= s):
                    if q - last > GAP:
                        break
                    visit.append(q)
                    last = q
                want.append((kpart, offset, s, user, run, len(visit), visit[-1] if visit else None))
    df = spark.createDataFrame(logins, "kpart int, offset bigint, s bigint, user_id bigint, ip string, outcome string")
    found = plans.takeovers_of(df.withColumn("ts", F.timestamp_seconds("s")), _frame(spark, requests))
    got = found.select("kpart", "offset", F.unix_seconds("login_ts"), "user_id", "failures", "requests", F.unix_seconds("last_request_ts")).collect()
    assert len(want) > 5 and any(w[5] for w in want)
    assert sorted(map(tuple, got)) == sorted(want)
