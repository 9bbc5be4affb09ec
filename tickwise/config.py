"""Strategy and report settings.

The defaults are the ones the jobs are specified with: a 10/50 crossover,
extra chart averages of 5, 10, 20, 25, 50, 100 and 200 bars, a 729-day price
lookback and a 91-day event horizon.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Moving-average windows drawn on every chart, in bars.
DEFAULT_EXTRA_WINDOWS = (5, 10, 20, 25, 50, 100, 200)
# The crossover pair that decides BUY / SELL / HOLD.
DEFAULT_SHORT_WINDOW = 10
DEFAULT_LONG_WINDOW = 50
# Trailing price history used by the scan, in calendar days.
DEFAULT_LOOKBACK_DAYS = 729
# Default agenda horizon in days; the interactive agenda uses a year.
DEFAULT_HORIZON_DAYS = 91
YEAR_HORIZON_DAYS = 365

# Trigger interval of the deployed live decision stream.
LIVE_POLL_INTERVAL = "60 seconds"

# Fixed instants the packaged jobs are run with.
SCAN_AS_OF = dt.datetime(2025, 7, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
AGENDA_AS_OF = dt.datetime(2025, 6, 30, 15, 0, 0, tzinfo=dt.timezone.utc)
POINT_IN_TIME = dt.datetime(2025, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


@dataclass(frozen=True)
class SignalConfig:
    """Crossover pair plus the extra averages to compute.

    Windows count rows (bars), not days.  Any positive windows are accepted;
    nothing requires ``short < long``.
    """

    short: int = DEFAULT_SHORT_WINDOW
    long: int = DEFAULT_LONG_WINDOW
    extra: tuple[int, ...] = field(default=DEFAULT_EXTRA_WINDOWS)

    def __post_init__(self) -> None:
        for w in (self.short, self.long, *self.extra):
            if int(w) < 1:
                raise ValueError(f"moving-average windows must be positive, got {w}")

    @property
    def windows(self) -> list[int]:
        """Sorted distinct union of the extra and the signal windows."""
        return sorted({int(w) for w in (*self.extra, self.short, self.long)})

    @property
    def lookback(self) -> int:
        """Rows before a bar that any signal column at that bar depends on.

        The previous bar's long average reaches ``max(window)`` rows back from
        the previous bar, so one more than the widest window.
        """
        return max(self.windows) + 1
