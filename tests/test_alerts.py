"""Rule alerts with keyed state; the messages are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import models
import pytest
from test_live import  stop
from logwatch.streaming import alerts


def test_streaks_match_the_sequential_model():
    rng = random.Random(3)
    for _ in range(300):
        duration, most = rng.choice([-3, 0, 4, 30]), rng.choice([-1, 0, 1, 3])
        rows = sorted((rng.randrange(60), i, rng.random() < 0.7) for i in range(rng.randrange(1, 25)))
        want = models.alerts([("g", t, i, fail, duration, most) for t, i, fail in rows])
        waiting = [(t, i, 0, 7, fail, t + duration, most) for t, i, fail in rows]
        streak, got = None, set()
        for upto in sorted(rng.sample(range(100), 3)) + [1000]:
            now, waiting = [r for r in waiting if r[0] <= upto], [r for r in waiting if r[0] > upto]
            streak, alerted = alerts.advance(streak, now, upto)
            got |= {("g", s.first[1], s.count, s.last_us) for s in alerted}
        assert got == want
