"""Threshold rules for detecting anomalous readings."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, when

from airtally.functions.shapes import any_of
from airtally.functions.values import flag_to_int


@dataclass(frozen=True)
class Rule:
    """A bound on one metric, checked with a strict inequality. NaN violates all upper bounds but no lower bounds."""

    name: str
    metric: str
    bound: float
    upper: bool = True

    def is_broken(self) -> Column:
        value = col(self.metric)
        return value > self.bound if self.upper else value < self.bound


Rules = Sequence[Rule]

# Alert thresholds for the sensor fleet.
DEFAULT_RULES: Rules = (
    Rule("hot", "temperature", 38.0),
    Rule("cold", "temperature", -5.0, upper=False),
    Rule("humidity", "humidity", 92.0),
    Rule("co2", "co2_ppm", 1000.0),
    Rule("pm2_5", "pm2_5", 50.0),
    Rule("aqi", "aqi", 150.0),
)


def override_rule_bounds(**bounds: float) -> Rules:
    """Return the default rules with the given bounds overridden, e.g. `override_rule_bounds(hot=35)`."""
    unknown = set(bounds) - {rule.name for rule in DEFAULT_RULES}
    if unknown:
        raise ValueError(f"no such rule: {', '.join(sorted(unknown))}")
    return tuple(
        replace(rule, bound=bounds.get(rule.name, rule.bound)) for rule in DEFAULT_RULES
    )


def parse_bounds(text: str) -> Rules:
    """Parse bound overrides such as `hot=35,co2=900` and apply them to the default rules."""
    pairs = (entry.split("=") for entry in text.split(","))
    return override_rule_bounds(**{name.strip(): float(bound) for name, bound in pairs})


def is_anomalous(rules: Rules = DEFAULT_RULES) -> Column:
    """Return true if any rule is violated; otherwise null if a checked metric is null, else false."""
    return any_of(rule.is_broken() for rule in rules)


def anomaly_flag(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the anomaly flag in its stored form: 1 if any rule is violated, else 0."""
    return flag_to_int(is_anomalous(rules))


def violated_rule_names(rules: Rules = DEFAULT_RULES) -> Column:
    """Return the comma-separated names of the violated rules, in the order of `rules`."""
    return concat_ws(",", *(when(rule.is_broken(), rule.name) for rule in rules))
