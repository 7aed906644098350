"""The language model interface, and two stub implementations for running without a real model.

A model is any picklable callable that maps a ``Request`` to text. It runs on the executors, so it
should initialize its client lazily. A call that raises or times out is retried once.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable
from concurrent.futures import Future, wait
from datetime import timedelta
from threading import Thread
from typing import NamedTuple

MAX_ATTEMPTS = 2
CALL_TIMEOUT = timedelta(seconds=120)


class Request(NamedTuple):
    """A model request. A real model needs only the prompts and ``max_tokens``; the rest is metadata.

    When a quota applies, ``tokens`` is the call's token cost and ``minute`` is when it is sent.
    """

    system_prompt: str
    user_prompt: str
    max_tokens: int
    kind: str
    subject: str
    total_rows: int
    attempt: int = 1
    tokens: int = 0
    minute: int = 0

    def evidence(self) -> list[dict]:
        """Parse the JSON evidence from the last line of the user prompt."""
        return json.loads(self.user_prompt.rpartition("\n")[2])


class Reply(NamedTuple):
    """The result of a request: either an answer or an error, never both."""

    attempts: int
    answer: str | None
    error_text: str | None


Model = Callable[[Request], str]


def ask(model: Model, request: Request, time_limit: timedelta = CALL_TIMEOUT) -> Reply:
    """Call the model, retrying once on failure. Errors are returned in the reply, not raised."""
    for attempt in range(1, MAX_ATTEMPTS + 1):
        try:
            answer = call_once(model, request._replace(attempt=attempt), time_limit)
            return Reply(attempt, answer, None)
        except Exception as error:
            last_error = repr(error)
    return Reply(MAX_ATTEMPTS, None, last_error)


def call_once(model: Model, request: Request, time_limit: timedelta) -> str:
    """Return the model's answer as UTF-8-safe text. Raises on error, timeout or a non-string."""
    answer = _call_with_timeout(time_limit, model, request)
    if not isinstance(answer, str):
        raise TypeError(f"the model returned {type(answer).__name__}, not text")
    return answer.encode(errors="replace").decode()


def unreliable_stand_in(request: Request) -> str:
    """Simulate outages: always fail if ``total_rows`` is divisible by 7, and fail once if by 3."""
    if request.total_rows % 7 == 0 or (
        request.total_rows % 3 == 0 and request.attempt == 1
    ):
        raise ConnectionError("rehearsed outage")
    return f"{request.kind}:{request.subject}:{request.total_rows}"


def template_stand_in(request: Request) -> str:
    """Summarize the top evidence with citations, using a fixed template instead of a model."""
    evidence = request.evidence()
    if not evidence:
        return "There is no evidence to go on."
    detection_counts = Counter(
        item.get("detection_name") or _heuristic_label(item) for item in evidence
    )
    top_evidence = list({item["record_id"]: item for item in evidence}.values())[:3]
    lines = [
        f"{request.subject}: the evidence is mostly {detection_counts.most_common(1)[0][0]}."
    ]
    lines += [
        f"At {item['event_time']}, {item['user_name'] or 'an unnamed user'} worked on "
        f"{item['object_name'] or 'an unnamed object'} [record {item['record_id']}]."
        for item in top_evidence
    ]
    return "\n".join([*lines, f"Events to review in all: {request.total_rows}."])


def _call_with_timeout(time_limit: timedelta, model: Model, request: Request) -> str:
    """Call the model in a daemon thread. A timed-out call cannot be cancelled and keeps running."""
    future = Future()

    def run_model() -> None:
        try:
            future.set_result(model(request))
        except Exception as error:
            future.set_exception(error)

    Thread(target=run_model, daemon=True).start()
    if not wait([future], time_limit.total_seconds()).done:
        raise TimeoutError(f"no answer within {time_limit.total_seconds():g} s")
    return future.result()


def _heuristic_label(item: dict) -> str:
    """Infer a detection name for an evidence item whose label is withheld."""
    statement = item["statement"].upper()
    label_conditions = {
        "Break-glass account used": item["is_break_glass"],
        "Failed login burst": "FAILED" in item["action_name"],
        "Query volume anomaly": item["events_in_5_minutes"] >= 20,
        "Permission escalation": "GRANT" in statement or "MEMBER" in statement,
        "Suspicious DELETE on financial object": "DELETE" in statement,
        "DBA after-hours sensitive access": item["is_privileged_user"]
        and item["is_after_hours"],
    }
    return next(
        (label for label, is_match in label_conditions.items() if is_match),
        "Out-of-role data access",
    )
