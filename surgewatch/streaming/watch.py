"""What one rule remembers from one closed window to the next, and how a visit changes that.

The rules of the game are stated in `operators.detection`, whose results this state reproduces. Events are not
part of it: a watch only says from which time on they are held, and looks them up in `Ticks`.
"""

from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BREACH_TRACKER_SCHEMA = (
    "episode_no int, top_level int, breach_start bigint, written_ms bigint, hold_from_ms bigint, "
    "opened_ms bigint, opened_window_ms bigint"
)


class Level(NamedTuple):
    """One level of a rule."""

    level_no: int
    event_count: int
    duration_ms: int


class FiredLevel(NamedTuple):
    """A level that fired."""

    episode_no: int
    level_no: int
    event_count: int
    start_ms: int
    end_ms: int
    breach_start: int
    detected_ms: int


class TimestampCounts:
    """A rule's events as ascending `times`, each with its number of `copies`.

    `ranks` counts the events before each tick. Where it is given, ticks may be missing, and a run that would
    end in a missing one is not found.
    """

    def __init__(
        self, times: np.ndarray, copies: np.ndarray, ranks: np.ndarray | None = None
    ) -> None:
        self.times = times
        self.ranks = np.cumsum(copies) - copies if ranks is None else ranks
        self._next_ranks = self.ranks + copies
        self._runs: dict[Level, tuple[list[int], list[int]]] = {}

    def run_ends(self, starts: np.ndarray, count: int) -> np.ndarray:
        """The tick in which the `count` events from each of the ticks `starts` end, or -1."""
        last = self.ranks[starts] + (count - 1)
        ends = self.ranks.searchsorted(last, "right") - 1
        return np.where(last < self._next_ranks[ends], ends, -1)

    def runs(self, level: Level) -> tuple[np.ndarray, np.ndarray]:
        """The first and the last tick of every run that meets a level."""
        ends = self.run_ends(np.arange(len(self.times)), level.event_count)
        starts = np.flatnonzero(
            (ends >= 0) & (self.times[ends] - self.times <= level.duration_ms)
        )
        return starts, ends[starts]

    def earliest_run(
        self, level: Level, from_ms: int, before_ms: int
    ) -> tuple[int, int] | None:
        """The first and last time of the earliest run that meets a level within a span of time."""
        if level not in self._runs:
            self._runs[level] = tuple(
                self.times[ticks].tolist() for ticks in self.runs(level)
            )
        starts, ends = self._runs[level]
        run = bisect_left(starts, from_ms)
        return (
            (starts[run], ends[run])
            if run < len(starts) and ends[run] < before_ms
            else None
        )

    def nth_time(self, from_ms: int, count: int) -> int | None:
        """The time of the `count`-th event from a time on, if there are that many."""
        first = self.times.searchsorted(from_ms)
        end = self.run_ends(first, count) if first < len(self.times) else -1
        return int(self.times[end]) if end >= 0 else None


@dataclass
class BreachTracker:
    """One rule's state.

    `written_ms` is when it was armed or last fired. Its latest breach opened at `opened_ms`, in the window that
    ends at `opened_window_ms`; both outlive that breach, whose control may still be open.
    """

    episode_no: int = 0
    top_level: int = -1
    breach_start: int | None = None
    written_ms: int | None = None
    hold_from_ms: int = 0
    opened_ms: int | None = None
    opened_window_ms: int | None = None

    def is_live(self, now_ms: int, ttl_ms: int | None) -> bool:
        """Whether the state has been written within its time to live. It then outranks the control tables."""
        return self.written_ms is not None and (
            ttl_ms is None or now_ms - self.written_ms < ttl_ms
        )

    def expire(self, before_ms: int) -> None:
        """Forget a breach, if there is one, and with it the events before a time."""
        if self.breach_start is not None:
            self.breach_start, self.top_level, self.hold_from_ms = None, -1, before_ms
        self.written_ms = None

    def arm(
        self,
        window_start_ms: int,
        window_end_ms: int,
        now_ms: int,
        control_is_open: bool,
    ) -> bool:
        """For a state that is not live: say whether a window is judged. An open control loses it its events."""
        self.expire(window_start_ms)
        if control_is_open:
            self.hold_from_ms = window_end_ms
        else:
            self.written_ms = now_ms
        return not control_is_open

    def visit(
        self,
        ticks: TimestampCounts,
        levels: Sequence[Level],
        window_end_ms: int,
        now_ms: int,
    ) -> list[FiredLevel]:
        """Try the remaining levels on the held events up to the end of a closed window."""
        fired = []
        for level in levels[self.top_level + 1 :]:
            run = ticks.earliest_run(level, self.hold_from_ms, window_end_ms)
            if level.level_no == 0:
                if run is None:
                    self.hold_from_ms = max(
                        self.hold_from_ms, window_end_ms - level.duration_ms
                    )
                    return []
                self.episode_no, self.breach_start = self.episode_no + 1, run[0]
                self.opened_ms, self.opened_window_ms = now_ms, window_end_ms
            elif (
                run is None
                or run[0] != ticks.times[ticks.times.searchsorted(self.hold_from_ms)]
            ):
                continue
            self.top_level, self.written_ms = level.level_no, now_ms
            fired.append(
                FiredLevel(
                    self.episode_no, *level[:2], *run, self.breach_start, window_end_ms
                )
            )
        self.hold_from_ms = self.breach_start
        return fired
