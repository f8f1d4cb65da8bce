"""Brute-force, row-at-a-time models of the ordered collector metrics, used as
test oracles for the distributed implementations."""

from __future__ import annotations

from collections import defaultdict

HOUR_US = 3_600_000_000


def _us(ts):
    import datetime as dt

    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - epoch) // dt.timedelta(microseconds=1)


def report_timeline(rows, n, timeout_us, start_us):
    """rows: (t_us, source, seq, rank, length) of one collector. Returns report tuples.

    Each report is (report_us, trigger, total, d, i, w, e, u, last_hour, min, max, avg).
    """
    rows = sorted(rows, key=lambda r: (r[0], r[1], r[2]))
    prefix = []  # snapshot counters after each position
    counts = [0] * 5
    lsum, mn, mx = 0, None, None
    for t, _, _, rank, length in rows:
        counts[rank] += 1
        lsum += length
        mn = length if mn is None else min(mn, length)
        mx = length if mx is None else max(mx, length)
        prefix.append((tuple(counts), lsum, mn, mx))
    arrivals = defaultdict(int)
    expiries = defaultdict(int)
    for r in rows:
        arrivals[r[0]] += 1
        expiries[r[0] + HOUR_US + 1] += 1
    instants = sorted(set(arrivals) | set(expiries))

    def snap(a, x):
        if a == 0:
            return (0, 0, 0, 0, 0, 0, a - x, 0, 0, 0.0)
        c, s, lo, hi = prefix[a - 1]
        return (a, *c, a - x, lo, hi, s / a)

    out = []
    r_time, saved = start_us, (0, 0)
    a = x = 0
    for tau in instants:
        while r_time + timeout_us < tau and (a, x) != saved:
            r_time += timeout_us
            saved = (a, x)
            out.append((r_time, "timeout", *snap(a, x)))
        x += expiries.get(tau, 0)
        for _ in range(arrivals.get(tau, 0)):
            a += 1
            if a % n == 0:
                r_time, saved = tau, (a, x)
                out.append((tau, "count", *snap(a, x)))
        if r_time + timeout_us <= tau and (a, x) != saved:
            r_time, saved = tau, (a, x)
            out.append((tau, "timeout", *snap(a, x)))
    while (a, x) != saved:
        r_time += timeout_us
        saved = (a, x)
        out.append((r_time, "timeout", *snap(a, x)))
    return out


LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "UNKNOWN")


def _ascii_upper(text):
    return "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in text)


def parse_line(line):
    """(level, message_length) of a valid formatted line, else None."""
    if not line:
        return None
    c1 = line.find("]")
    if c1 < 0:
        return None
    o2 = line.find("[", c1 + 1)
    if o2 < 0:
        return None
    c2 = line.find("]", o2 + 1)
    if c2 < 0:
        return None
    level = _ascii_upper(line[o2 + 1:c2])
    if level not in LEVELS:
        return None
    body = line[c2 + 1:].lstrip(" \t")
    return level, len(body.encode("utf-8", "surrogatepass"))


def frame(chunks):
    """chunks: (source, seq, data bytes). Returns {source: [line bytes, ...]} of terminated non-empty lines."""
    by_source = defaultdict(list)
    for source, seq, data in chunks:
        by_source[source].append((seq, data))
    out = {}
    for source, parts in by_source.items():
        stream = b"".join(d for _, d in sorted(parts))
        pieces = stream.split(b"\n")[:-1]
        out[source] = [p for p in pieces if p]
    return out
