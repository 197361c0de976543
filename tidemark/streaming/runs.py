"""Running a streaming query until it has caught up, a time is over or someone asks it to stop."""

from __future__ import annotations

import signal
import threading
import time

from pyspark.sql.streaming import StreamingQuery


class StopRequest:
    """A request to end a stream after its current batch; safe to make from any thread."""

    def __init__(self):
        self._made = threading.Event()

    def make(self) -> None:
        self._made.set()

    def clear(self) -> None:
        self._made.clear()

    def is_made(self) -> bool:
        return self._made.is_set()

    def on_signals(self) -> StopRequest:
        """Lets SIGTERM and SIGINT make this request.  Call it from the main thread."""
        for name in (signal.SIGTERM, signal.SIGINT):
            signal.signal(name, lambda *_: self.make())
        return self


def await_end(query: StreamingQuery, stop: StopRequest, until_caught_up: bool, timeout_seconds: float | None = None) -> str:
    """Waits for the query's end, a stop request, the timeout or, if asked for, until all is read.

    Returns ``finished``, ``stopped`` or ``timed_out``; the query may still run its current batch."""
    end = None if timeout_seconds is None else time.monotonic() + timeout_seconds
    caught_up = threading.Event()
    if until_caught_up:

        def watch() -> None:
            try:
                query.processAllAvailable()
            except Exception:  # the query's own error is raised by awaitTermination below
                return
            caught_up.set()

        threading.Thread(target=watch, daemon=True).start()
    while not query.awaitTermination(0.2):
        if caught_up.is_set():
            return "finished"
        if stop.is_made():
            return "stopped"
        if end is not None and time.monotonic() >= end:
            return "timed_out"
    return "finished"
