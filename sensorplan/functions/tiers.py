"""Investment tiers on maximum cost (kroner), for buildings and for single units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Building tier labels, highest first, with their lower bounds (≥), then the > 0 tier and none.
BUILDING_TIERS = (
    ("Meget høj (100.000+ kr)", 100000),
    ("Høj (50.000-100.000 kr)", 50000),
    ("Medium (20.000-50.000 kr)", 20000),
)
# Unit tier labels, highest first, with their lower bounds (≥).
UNIT_TIERS = (
    ("Høj (50.000+ kr)", 50000),
    ("Medium (20.000-50.000 kr)", 20000),
)
LOW_TIER = "Lav (< 20.000 kr)"
NO_TIER = "Ingen"

BUILDING_TIER_LABELS = tuple(label for label, _ in BUILDING_TIERS) + (LOW_TIER, NO_TIER)
UNIT_TIER_LABELS = tuple(label for label, _ in UNIT_TIERS) + (LOW_TIER, NO_TIER)


def _tier(cost_max: Column, bounds) -> Column:
    expr = None
    for label, bound in bounds:
        cond = cost_max >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(cost_max > F.lit(0), F.lit(LOW_TIER)).otherwise(F.lit(NO_TIER))


def building_tier(cost_max: Column | str = "cost_max") -> Column:
    cost_max = F.col(cost_max) if isinstance(cost_max, str) else cost_max
    return _tier(cost_max, BUILDING_TIERS)


def unit_tier(cost_max: Column | str = "cost_max") -> Column:
    cost_max = F.col(cost_max) if isinstance(cost_max, str) else cost_max
    return _tier(cost_max, UNIT_TIERS)
