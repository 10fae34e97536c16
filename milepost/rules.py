"""Road constants and enforcement thresholds shared by every job."""

from dataclasses import dataclass

# Road layout: 100 one-mile segments, with an entry ramp, three travel lanes and an exit ramp.
METRES_PER_MILE = 1609
FIRST_SEG = 0
LAST_SEG = 99
LAST_POS_M = (LAST_SEG + 1) * METRES_PER_MILE - 1
ENTRY_LANE = 0
TRAVEL_LANES = (1, 2, 3)
EXIT_LANE = 4
EASTBOUND = 0
WESTBOUND = 1

# Feed timing: a vehicle's reporting interval, and the maximum gap between reports within one trip.
REPORT_INTERVAL_S = 30
MAX_REPORT_GAP_S = 120

# Speed thresholds: the legal limit, the maximum plausible speed, and the mean below which traffic is congested.
SPEED_LIMIT_MPH = 90
MAX_PLAUSIBLE_MPH = 150
JAM_MPH = 40

# Travel time estimates assume a minimum speed in congestion and free-flow speed in segments with no reports.
CREEP_MPH = 5
FREE_FLOW_MPH = 60

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400


@dataclass(frozen=True)
class Zone:
    """An inclusive range of segments over which average speed is enforced."""

    first_seg: int = 52
    last_seg: int = 56
    limit_mph: int = 60

    def __post_init__(self) -> None:
        if self.first_seg >= self.last_seg:
            raise ValueError(
                f"a zone must end after it begins, got segments {self.first_seg} to {self.last_seg}"
            )
        if self.limit_mph <= 0:
            raise ValueError(f"a zone's limit must be positive, got {self.limit_mph}")

    @property
    def miles(self) -> int:
        return self.last_seg - self.first_seg + 1

    @property
    def start_m(self) -> int:
        return self.first_seg * METRES_PER_MILE

    @property
    def end_m(self) -> int:
        """The zone's exclusive end position, in metres."""
        return (self.last_seg + 1) * METRES_PER_MILE

    @property
    def min_legal_s(self) -> float:
        """The time to cross the whole zone at exactly the speed limit, in seconds."""
        return HOUR_S * self.miles / self.limit_mph


@dataclass(frozen=True)
class SlidingWindow:
    """Half-open event-time windows that start at every multiple of `slide_s`."""

    length_s: int = 120
    slide_s: int = 30

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.length_s:
            raise ValueError(
                f"the slide must be from 1 to the length {self.length_s}, got {self.slide_s}"
            )


@dataclass(frozen=True)
class AccidentRule:
    """An accident is detected when a vehicle is stationary at one position for `n_reports` consecutive reports."""

    n_reports: int = 4
    interval_s: int = REPORT_INTERVAL_S

    def __post_init__(self) -> None:
        if self.n_reports < 2 or self.interval_s < 1:
            raise ValueError(
                "an accident takes at least two reports, at least a second apart"
            )

    @property
    def span_s(self) -> int:
        """The time between the first and last of the `n_reports` reports, in seconds."""
        return (self.n_reports - 1) * self.interval_s

    @property
    def window(self) -> SlidingWindow:
        """The sliding window that holds exactly `n_reports` reports from a vehicle reporting every `interval_s`."""
        return SlidingWindow(self.n_reports * self.interval_s, self.interval_s)


CONTROL_ZONE = Zone()
TRAFFIC_WINDOW = SlidingWindow()
ACCIDENT_RULE = AccidentRule()


@dataclass(frozen=True)
class Enforcement:
    """The rule configuration for a traffic analysis."""

    speed_limit_mph: int = SPEED_LIMIT_MPH
    zone: Zone = CONTROL_ZONE
    accident: AccidentRule = ACCIDENT_RULE


ENFORCEMENT = Enforcement()
