"""Per-worker rate limiting for a shared tokens-per-minute model quota, and the clocks it uses.

Workers cannot coordinate at runtime, so each minute's tokens are allocated in advance. A worker's
token bucket is filled with its allocation at the start of the minute, and unused tokens expire at
the end of it. Total usage therefore never exceeds the quota, however late or slow any worker is.

Minutes are numbered from the clock's epoch.
"""

from __future__ import annotations

import time
from collections import Counter
from dataclasses import dataclass
from datetime import timedelta
from math import ceil
from typing import Protocol

from trailwatch.models import MAX_ATTEMPTS, Model, Request, call_once

TOKENS_PER_MINUTE = 10_000
MAX_BACKOFF_MINUTES = 16
# No call starts this close to the end of a minute, since the model might count it towards the next.
_WINDOW_END_MARGIN_SECONDS = 2
_TOO_MANY_REQUESTS = 429


class QuotaExceeded(Exception):
    """Raised when a model rate-limits a request, with an optional retry delay in seconds.

    Any other exception with ``status_code`` 429, such as an HTTP client error, is handled the same.
    """

    status_code = _TOO_MANY_REQUESTS

    def __init__(self, retry_after: float = 0) -> None:
        super().__init__(retry_after)
        self.retry_after = retry_after


class Clock(Protocol):
    """A time source in seconds. It must be picklable, as every worker gets a copy."""

    def now(self) -> float:
        """Return the current time."""

    def wait_until(self, timestamp: float) -> None:
        """Block until ``timestamp``, or return immediately if it has passed."""


class SystemClock:
    """Wall-clock time. Worker clocks should be synchronised to within a second."""

    def now(self) -> float:
        return time.time()

    def wait_until(self, timestamp: float) -> None:
        while (remaining := timestamp - time.time()) > 0:
            time.sleep(remaining)


@dataclass
class FakeClock:
    """A simulated clock that advances instantly instead of sleeping."""

    seconds: float = 0

    def now(self) -> float:
        return self.seconds

    def wait_until(self, timestamp: float) -> None:
        self.seconds = max(self.seconds, timestamp)


class RateLimitedFakeModel:
    """A fake model that rejects requests over a per-minute token quota, tracked per instance."""

    def __init__(self, quota: int = TOKENS_PER_MINUTE) -> None:
        self._quota = quota
        self._spent = Counter()

    def __call__(self, request: Request) -> str:
        if self._spent[request.minute] + request.tokens > self._quota:
            raise QuotaExceeded()
        self._spent[request.minute] += request.tokens
        return f"{request.kind}:{request.subject}:{request.total_rows}"


@dataclass
class ScheduledRequest:
    """A request and its state. ``minute`` is when it is due, was completed, or may be retried."""

    request: Request
    minute: int
    failures: int = 0
    answer: str | None = None
    error_text: str | None = None

    @property
    def is_settled(self) -> bool:
        """Whether it has succeeded or exhausted its attempts. Throttling is not a failure."""
        return self.answer is not None or self.error_text is not None


def get_backoff_minutes(consecutive_throttles: int) -> int:
    """Return the exponential backoff in minutes: 1, 2, 4, ... up to ``MAX_BACKOFF_MINUTES``."""
    return (
        min(2 ** (consecutive_throttles - 1), MAX_BACKOFF_MINUTES)
        if consecutive_throttles
        else 0
    )


def process_requests(
    requests: list[ScheduledRequest], model: Model, clock: Clock, time_limit: timedelta
) -> None:
    """Send one worker's requests, given highest priority first, and record the outcomes in place.

    The worker's budget for a minute is the total tokens of its requests due in that minute. A
    request that was throttled, failed once or missed its minute is sent before lower-priority
    requests of later minutes. The caller must handle any still pending after the last minute.
    """
    token_budgets = Counter()
    for scheduled in requests:
        token_budgets[scheduled.minute] += scheduled.request.tokens
    pending, consecutive_throttles, resume_at = requests, 0, 0
    for minute, tokens_left in sorted(token_budgets.items()):
        if minute < resume_at:
            continue
        clock.wait_until(60 * minute)
        for scheduled in pending:
            if (
                not tokens_left
                or clock.now() > 60 * (minute + 1) - _WINDOW_END_MARGIN_SECONDS
            ):
                break
            if scheduled.request.tokens > tokens_left:
                continue
            tokens_left -= scheduled.request.tokens
            if (retry_after := _send(scheduled, minute, model, time_limit)) is not None:
                consecutive_throttles += 1
                resume_at = max(
                    minute + get_backoff_minutes(consecutive_throttles),
                    ceil((clock.now() + retry_after) / 60),
                )
                break
            consecutive_throttles = 0
        pending = [scheduled for scheduled in pending if not scheduled.is_settled]
    for scheduled in pending:
        scheduled.minute = max(resume_at, ceil(clock.now() / 60))


def _send(
    scheduled: ScheduledRequest, minute: int, model: Model, time_limit: timedelta
) -> float | None:
    """Call the model once. Return the retry delay in seconds if throttled, otherwise ``None``."""
    scheduled.minute = minute
    request = scheduled.request._replace(attempt=scheduled.failures + 1, minute=minute)
    try:
        scheduled.answer = call_once(model, request, time_limit)
    except Exception as error:
        if getattr(error, "status_code", None) == _TOO_MANY_REQUESTS:
            return float(getattr(error, "retry_after", None) or 0)
        scheduled.failures += 1
        if scheduled.failures >= MAX_ATTEMPTS:
            scheduled.error_text = repr(error)
    return None
