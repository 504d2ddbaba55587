"""The queue of one host: first tries and retries, one request at a time, politely apart.

A retry that is due goes first, as it has waited longest; otherwise the try that is due
earliest does. So few retries wait at any time, and first tries are read as a stream:
a host of any size needs little memory.
"""

from __future__ import annotations

import heapq
import itertools
import queue
import threading
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

SECOND = 1_000_000
BACKOFF_CAP_S = 32


@dataclass
class Try:
    """A request to make: when it is due in microseconds, and the row that it comes from."""

    due: int
    url: str
    attempt: int
    row: dict


@dataclass
class Answer:
    """What came back; status 0 if nothing did."""

    status: int = 0
    content_type: str | None = None
    body: bytes | None = None
    error: str | None = None
    duration_us: int = 0


def work_off(first: Iterator[Try], free: int, delay: int, ask: Callable[[Try], Answer], wait: Callable[[int], int],
             max_attempts: int, until: int | None = None) -> Iterator[tuple[Try, int, Answer]]:
    """Makes the tries of one host, and retries those that fail, as (try, start, answer).

    ``first`` is in order of ``due``. The host may be asked from ``free`` on, and then every
    ``delay`` microseconds. ``wait`` is told when a request may start, and returns when it does.
    Nothing starts after ``until``.
    """
    retries: list[tuple[int, str, Try]] = []
    following = next(first, None)
    while following or retries:
        if retries and (following is None or retries[0][0] <= max(free, following.due)):
            _, _, now = heapq.heappop(retries)
        else:
            now, following = following, next(first, None)
        if until is not None and max(now.due, free) > until:
            return
        start = wait(max(now.due, free))
        answer = ask(now)
        yield now, start, answer
        free = start + delay
        if answer.status != 200 and now.attempt + 1 < max_attempts:
            due = start + answer.duration_us + min(2 ** now.attempt, BACKOFF_CAP_S) * SECOND
            heapq.heappush(retries, (due, now.url, Try(due, now.url, now.attempt + 1, now.row)))


def by_host(rows: Iterable[dict]) -> Iterator[tuple[dict, Iterator[Try]]]:
    """The tries of each host with its first row; ``rows`` are sorted by host and ``due``."""
    for _, some in itertools.groupby(rows, key=lambda r: r["host"]):
        head = next(some)
        yield head, (Try(r["due"], r["url"], r["attempt"], r) for r in itertools.chain([head], some))


def in_parallel(jobs: Iterator[Iterator], threads: int) -> Iterator:
    """The results of all jobs, as many at a time as there are threads; none may run far ahead of the reader."""
    results: queue.Queue = queue.Queue(2 * threads)
    lock, ended = threading.Lock(), object()

    def work() -> None:
        try:
            while True:
                with lock:
                    job = next(jobs, None)
                if job is None:
                    break
                for result in job:
                    results.put((result, None))
        except BaseException as error:
            results.put((None, error))
        results.put((ended, None))

    for _ in range(threads):
        threading.Thread(target=work, daemon=True).start()
    for _ in range(threads):
        while (found := results.get())[0] is not ended:
            if found[1] is not None:
                raise found[1]
            yield found[0]
