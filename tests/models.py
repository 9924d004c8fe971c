"""Small sequential models of the ordered operators, for property tests."""

from __future__ import annotations

from collections import defaultdict


def matches(rows, n, within):
    """rows: (key, ts, seq, fail). Returns the seqs of rows completing a match."""
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    out = set()
    for rs in by.values():
        rs.sort(key=lambda r: (r[1], r[2]))
        for i in range(n - 1, len(rs)):
            run = rs[i - n + 1 : i + 1]
            if all(r[3] for r in run) and rs[i][1] - run[0][1] < within:
                out.add(rs[i][2])
    return out


def streaks(rows):
    """rows: (group, ts, seq, fail, dur, max_times). Yields per-group streak dicts."""
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    out = []
    for g, rs in by.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        cur = None
        for r in rs:
            if r[3]:
                if cur is None:
                    cur = {"group": g, "first": r, "fails": [], "reset": None}
                cur["fails"].append(r)
            elif cur is not None:
                cur["reset"] = r[1]
                out.append(cur)
                cur = None
        if cur is not None:
            out.append(cur)
    return out


def alerts(rows):
    """Alerts judged at each streak's deadline: (group, first_seq, count, last_ts)."""
    got = set()
    for s in streaks(rows):
        first = s["first"]
        d = first[1] + first[4]
        if s["reset"] is not None and s["reset"] <= d:
            continue
        inside = [f for f in s["fails"] if f[1] <= d]
        if len(inside) > first[5]:
            got.add((s["group"], first[2], len(inside), max((f[1] for f in inside), default=None)))
    return got


def reference_like(rows, grace):
    """Alerts at every deadline d + grace, reading the group's current streak: (group, d, first_ts, count)."""
    by = defaultdict(list)
    for r in rows:
        by[r[0]].append(r)
    got = []
    for s in streaks(rows):
        first = s["first"]
        d = first[1] + first[4]
        c = d + grace
        rs = sorted(by[s["group"]], key=lambda r: (r[1], r[2]))
        seen = [r for r in rs if r[1] <= c]
        cur = []
        for r in seen:
            cur = cur + [r] if r[3] else []
        if cur and len(cur) > cur[0][5]:
            got.append((s["group"], d, cur[0][1], len(cur)))
    return sorted(got)
