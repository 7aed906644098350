"""Time arithmetic in UTC, independent of the session time zone and the system clock."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    dayofweek,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    trunc,
    unix_micros,
)

from trailwatch.functions.columns import ColumnOrName, column

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(days=7)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        moment.replace(tzinfo=UTC) if moment.tzinfo is None else moment.astimezone(UTC)
    )


def timestamp_literal(moment: datetime) -> Column:
    """Convert a datetime to a timestamp literal."""
    return lit(as_utc(moment))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(moment: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return to_micros(as_utc(moment) - _EPOCH)


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_micros(duration)} microseconds"


def bucket_start(
    bucket_size: timedelta, time_col: ColumnOrName = "event_time"
) -> Column:
    """Return the start of the half-open, epoch-aligned bucket containing the timestamp."""
    micros = unix_micros(time_col)
    return timestamp_micros(micros - pmod(micros, to_micros(bucket_size)))


def steps_since(
    origin: datetime, step: timedelta, time_col: ColumnOrName = "event_time"
) -> Column:
    """Return the number of steps since the origin, rounded down and negative before the origin."""
    elapsed = unix_micros(time_col) - epoch_micros(origin)
    return ((elapsed - pmod(elapsed, to_micros(step))) / to_micros(step)).cast("int")


def utc_date(time_col: ColumnOrName = "event_time") -> Column:
    """Return the UTC calendar date."""
    return date_from_unix_date(steps_since(_EPOCH, DAY, time_col))


def utc_hour(time_col: ColumnOrName = "event_time") -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_micros(time_col), to_micros(DAY)) / to_micros(HOUR)).cast("int")


def utc_day_of_week(time_col: ColumnOrName = "event_time") -> Column:
    """Return the UTC day of the week, with Sunday as 0."""
    return dayofweek(utc_date(time_col)) - 1


def utc_week_start(time_col: ColumnOrName = "event_time") -> Column:
    """Return the date of the Monday that starts the UTC week."""
    return trunc(utc_date(time_col), "week")


def format_utc_timestamp(time_col: ColumnOrName = "event_time") -> Column:
    """The time cut to seconds, written like 2025-03-01T10:00:00Z."""
    second_of_day = floor(
        pmod(unix_micros(time_col), to_micros(DAY)) / to_micros(SECOND)
    )
    time_parts = (
        floor(second_of_day / 3600),
        floor(second_of_day / 60) % 60,
        second_of_day % 60,
    )
    return format_string(
        "%sT%02d:%02d:%02dZ", utc_date(time_col).cast("string"), *time_parts
    )


def is_at_or_after(start: datetime, time_col: ColumnOrName = "event_time") -> Column:
    """Check whether the timestamp is at or after ``start``."""
    return column(time_col) >= timestamp_literal(start)


def is_within_lookback(
    lookback: timedelta, as_of: datetime, time_col: ColumnOrName = "event_time"
) -> Column:
    """Check whether the timestamp is in ``(as_of - lookback, as_of]``."""
    time_col = column(time_col)
    return (time_col > timestamp_literal(as_utc(as_of) - lookback)) & (
        time_col <= timestamp_literal(as_of)
    )


def time_range_conditions(
    cutoffs: Iterable[datetime], time_col: ColumnOrName
) -> list[Column]:
    """Build a predicate per half-open range split at the cutoffs; a timestamp matches exactly one."""
    at_or_after = [
        lit(True),
        *(is_at_or_after(cutoff, time_col) for cutoff in sorted(cutoffs)),
        lit(False),
    ]
    return [start & ~end for start, end in pairwise(at_or_after)]


@dataclass(frozen=True)
class BaselineSplit:
    """A lookback period split into a recent window and the baseline it is compared against."""

    as_of: datetime
    recent: timedelta = DAY
    lookback: timedelta = WEEK

    @property
    def start(self) -> datetime:
        """The inclusive start of the baseline window."""
        return as_utc(self.as_of) - self.lookback

    def is_recent(self) -> Column:
        """Check whether the event is in ``(as_of - recent, as_of]``."""
        return is_within_lookback(self.recent, self.as_of)

    def is_baseline(self) -> Column:
        """Check whether the event is in ``[as_of - lookback, as_of - recent]``."""
        end = as_utc(self.as_of) - self.recent
        return col("event_time").between(
            timestamp_literal(self.start), timestamp_literal(end)
        )


@dataclass(frozen=True)
class TimeGrid:
    """A sequence of consecutive, fixed-width, half-open time slots."""

    start: datetime
    step: timedelta
    points: int

    @classmethod
    def ending(cls, as_of: datetime, step: timedelta, duration: timedelta) -> TimeGrid:
        """Build an epoch-aligned grid over ``duration``, ending at ``as_of`` rounded up to a step."""
        end = as_utc(as_of) + (_EPOCH - as_utc(as_of)) % step
        num_slots = duration // step
        if num_slots < 1:
            raise ValueError("the span must hold at least one step")
        return cls(end - num_slots * step, step, num_slots)

    def covers(self) -> Column:
        """Check whether the event falls within the grid."""
        end = as_utc(self.start) + self.points * self.step
        return is_at_or_after(self.start) & ~is_at_or_after(end)

    def slot(self) -> Column:
        """Return the index of the slot containing the event."""
        return steps_since(self.start, self.step)

    def slot_start(self, slot_index: ColumnOrName) -> Column:
        """Return the start timestamp of the slot at the given index."""
        offset = column(slot_index).cast("long") * to_micros(self.step)
        return timestamp_micros(offset + epoch_micros(self.start))
