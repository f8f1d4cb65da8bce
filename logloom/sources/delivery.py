"""Delivering lines from executors to receivers outside the cluster.

``forward_lines`` ships each partition over one connection. A failed send
reconnects once and resends the whole line; a second failure fails the task,
so Spark may retry it (at-least-once delivery). ``write_custom`` hands lines to
a user-supplied sink object with ``open``/``is_open``/``write``/``close``.
Both run as ``foreachPartition``; inside a streaming query call them from
``foreachBatch``.
"""

from __future__ import annotations

import socket
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# executors receive these helpers by value, so the package need not be installed there
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TIMEOUT_S = 3.0


class SocketConnection:
    """A TCP connection that sends whole lines, failing after ``timeout_s`` without progress."""

    def __init__(self, host: str, port: int, timeout_s: float = DEFAULT_TIMEOUT_S):
        self._sock = socket.create_connection((host, int(port)), timeout=timeout_s)
        self._sock.settimeout(timeout_s)

    def send(self, data: bytes) -> None:
        self._sock.sendall(data)

    def close(self) -> None:
        self._sock.close()


def socket_connector(host: str, port: int, timeout_s: float = DEFAULT_TIMEOUT_S) -> Callable[[], SocketConnection]:
    """A picklable factory of TCP connections for ``forward_lines``."""
    if not host or not (0 < int(port) < 65536):
        raise ValueError("a host and a port in 1..65535 are required")
    if timeout_s < 1:
        raise ValueError("the send timeout must be at least one second")

    def connect():
        return SocketConnection(host, port, timeout_s)

    return connect


def _forward_partition(rows, connect, col):
    conn = connect()
    sent = 0
    try:
        for row in rows:
            payload = (row[col] + "\n").encode("utf-8", "surrogatepass")
            try:
                conn.send(payload)
            except OSError:
                # reconnect once and resend the whole line; a second failure fails the task
                try:
                    conn.close()
                except OSError:
                    pass
                conn = connect()
                conn.send(payload)
            sent += 1
    finally:
        conn.close()
    return sent


def forward_lines(lines: DataFrame, connect: Callable, col: str = "line") -> None:
    """Send every non-NULL line, LF-terminated, over one connection per partition."""
    if connect is None:
        raise ValueError("a connection factory is required")
    rows = lines.select(col).filter(F.col(col).isNotNull())
    rows.foreachPartition(lambda it: _forward_partition(it, connect, col))


def _sink_partition(rows, sink_factory, col):
    sink = sink_factory()
    if sink is None:
        raise ValueError("the sink factory returned no sink")
    sink.open()
    if not sink.is_open():
        raise RuntimeError("the sink did not open")
    try:
        for row in rows:
            sink.write(row[col])
    finally:
        sink.close()


def require_sink(sink_factory: Callable) -> None:
    """Refuse a missing factory, a missing sink, and one that does not open."""
    if sink_factory is None:
        raise ValueError("a sink factory is required")
    sink = sink_factory()
    if sink is None:
        raise ValueError("the sink factory returned no sink")
    sink.open()
    if not sink.is_open():
        raise ValueError("the sink did not open")
    sink.close()


def write_custom(lines: DataFrame, sink_factory: Callable, col: str = "line") -> None:
    """Deliver lines to a user-defined sink; refuse a missing factory or an unopened sink."""
    require_sink(sink_factory)
    rows = lines.select(col).filter(F.col(col).isNotNull())
    rows.foreachPartition(lambda it: _sink_partition(it, sink_factory, col))
