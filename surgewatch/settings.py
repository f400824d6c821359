"""Configuration for breach detection."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from surgewatch.functions.times import MINUTE_MS

DEFAULT_WINDOW_MS = 10 * MINUTE_MS


@dataclass(frozen=True)
class Settings:
    """Windowing, state TTL and scheduling settings for a detection job.

    Attributes:
        window_ms: Size of the event-time windows, also used as the watermark delay for late events.
        ttl_ms: Time after a breach's last alert at which its state expires and the rule can fire again.
            None retains breach state indefinitely.
        ttl_clock: Time domain in which a stream measures `ttl_ms`: window end times ("event"), arrival times of
            the events that close the windows ("arrival") or wall-clock time ("processing"). The first two make
            replays deterministic.
        refresh_ms: Interval at which a stream reloads rules and controls, in arrival time if `ttl_clock` is
            "arrival" and in wall-clock time otherwise. None loads them once at startup.
        trigger_ms: Interval between micro-batches; 0 triggers one as soon as input is available.
        shards: Bus shards whose minimum watermark closes the windows, so that one shard's clock running ahead
            causes no data loss. If empty, the watermark follows the global maximum event time.
    """

    window_ms: int = DEFAULT_WINDOW_MS
    ttl_ms: int | None = None
    ttl_clock: Literal["event", "arrival", "processing"] = "event"
    refresh_ms: int | None = None
    trigger_ms: int = 0
    shards: Sequence[str] = ()

    def __post_init__(self) -> None:
        if self.window_ms < 1:
            raise ValueError(f"window_ms must be positive, got {self.window_ms}")
        if self.ttl_clock not in ("event", "arrival", "processing"):
            raise ValueError(
                f"ttl_clock must be 'event', 'arrival' or 'processing', got {self.ttl_clock!r}"
            )
        if self.ttl_ms is not None and self.ttl_ms <= (self.refresh_ms or 0):
            raise ValueError(
                "ttl_ms must be positive and exceed refresh_ms, "
                "or a rule would arm again before its own open control has been loaded"
            )

    def open_from(self, event_time_ms: int) -> int:
        """Return the start of the oldest window still open once event time has reached `event_time_ms`."""
        return (event_time_ms // self.window_ms - 1) * self.window_ms
