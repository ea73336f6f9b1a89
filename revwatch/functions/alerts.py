"""The alert rule, which matches readings with high speed, high rpm and the wrong gear."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPEED_PER_GEAR = 30

# Enriched record fields required by the rule.
RULE_FIELDS = ("speed", "rpm", "gear", "expected_gear")


def expected_gear(
    speed: Column | None = None, speed_per_gear: int = SPEED_PER_GEAR
) -> Column:
    """Return `speed / speed_per_gear` rounded half away from zero, without clamping to 1-7.

    Adding 0.5 and truncating matches Spark's `round` without allocating a decimal per row.
    """
    speed = F.col("speed") if speed is None else speed
    return (speed / speed_per_gear + F.signum(speed) / 2).cast("int")


def wrong_gear(expected: Column | None = None) -> Column:
    """Check whether `gear` differs from `expected`, which is derived from `speed` by default."""
    return F.col("gear") != (expected_gear() if expected is None else expected)


@dataclass(frozen=True)
class AlertRule:
    """Alert conditions with inclusive thresholds. A condition is null if a required input is."""

    min_speed: int = 120
    min_rpm: int = 6000

    def fast(self) -> Column:
        return F.col("speed") >= self.min_speed

    def high_rpm(self) -> Column:
        return F.col("rpm") >= self.min_rpm

    def matches(self) -> Column:
        """Return the predicate for raw readings. Both thresholds push down to the Parquet scan."""
        return self.fast() & self.high_rpm() & wrong_gear()

    def matches_enriched(self) -> Column:
        """Return the predicate for enriched records, using their precomputed `expected_gear`."""
        return self.fast() & self.high_rpm() & wrong_gear(F.col("expected_gear"))


STANDARD_RULE = AlertRule()
