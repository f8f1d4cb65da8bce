"""Connection losses and rebuilt messages against models that read byte by byte and line by line."""

import random

import pytest

from logloom.operators.connections import connection_losses, rebuild_messages
from logloom.sources.frames import frame_lines

# log text made up for the tests
TEXTS = [b"[t] [INFO] started", b"[t] [ERROR] failed", b"  at module.run", b"", b"caused by: x", b"[broken", b"[t] [TRACE] odd", b"\r", "[t] [debug] é世".encode(), b"x" * 90, b"[t] [INFO] " + b"y" * 95]


def connection(rng, lines):
    data = b"".join(rng.choice(TEXTS) + b"\n" for _ in range(lines)) + rng.choice([b"", b"unfinished", b"z" * 130])
    out, seq = [], 0
    while data:
        size = rng.randint(1, 40)
        out.append((seq, data[:size]))
        data, seq = data[size:], seq + rng.randint(1, 3)
    return out


@pytest.fixture(scope="module")
def connections():
    rng = random.Random(11)
    out = {f"s{i}": connection(rng, rng.randint(0, 40)) for i in range(12)}
    return {source: chunks for source, chunks in out.items() if chunks} | {"lf": [(0, b"\n"), (1, b"\n\n")], "one": [(5, b"a")]}


@pytest.fixture(scope="module")
def chunks(spark, connections):
    rows = [(source, seq, None, data) for source, own in connections.items() for seq, data in own]
    return spark.createDataFrame(rows, "source string, seq long, arrival_ts timestamp, data binary").repartition(3).cache()


def is_valid(line):
    parts = line.decode(errors="replace").split("]", 1)
    level = parts[1].split("[", 1)[-1].split("]", 1) if len(parts) == 2 and "[" in parts[1] else []
    return len(level) == 2 and level[0].upper() in ("DEBUG", "INFO", "WARNING", "ERROR", "UNKNOWN")


@pytest.mark.parametrize("limit", [60, 100, 65536])
def test_connection_losses(chunks, connections, limit):
    want = set()
    for source, own in connections.items():
        pending, kept, lines, closed = b"", 0, [], None
        for seq, data in own:
            if len(pending) > limit:
                closed = seq
                break
            for byte in data:
                pending += bytes([byte])
                if byte == 10:
                    kept += len(pending)
                    lines.append(pending[:-1])
                    pending = b""
        lines = [line for line in lines if line]
        total = sum(len(data) for _, data in own)
        want.add((source, total, len(lines), sum(map(is_valid, lines)), closed, total - kept))
    assert {tuple(r) for r in connection_losses(chunks, limit).collect()} == want


def test_rebuilt_messages(chunks, connections):
    want, aside = [], set()
    for source, own in connections.items():
        lines = [x for x in b"".join(data for _, data in own).split(b"\n")[:-1] if x]
        message = None
        for number, line in enumerate(lines, 1):
            if len(line) > 100 or (line.startswith(b"[") and not is_valid(line)):
                message = None
                aside.add((source, number))
            elif is_valid(line):
                message = [source, number, line.split(b"[")[2].split(b"]")[0].decode().upper(), line.split(b"] ", 2)[2].decode(), 1]
                want.append(message)
            elif message is None:
                aside.add((source, number))
            else:
                message[3] += "\n" + line.decode()
                message[4] += 1
    messages, apart = rebuild_messages(frame_lines(chunks), max_bytes=100)
    found = {(r.source, r.line_no, r.level, r.message, r.lines) for r in messages.collect()}
    assert found == {tuple(m) for m in want}
    assert all(r.message_length == len(r.message.encode()) for r in messages.collect())
    assert {(r.source, r.line_no) for r in apart.collect()} == aside
