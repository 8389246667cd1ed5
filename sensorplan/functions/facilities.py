"""Facility counts and the sizing area that drive sensor quantities.

The counting status texts are the register's own wording and must match
exactly (case and white space count):
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Toilet status texts under which the reported toilet count stands.
FLUSH_TOILET_TEXTS = ("Vandskyllende toilet i enheden", "Vandskyllende toilet uden for enheden")
# Kitchen status texts that count as one kitchen.
KITCHEN_TEXTS = ("Eget køkken med afløb", "Adgang til fælles køkken")

#: Area a unit with no recorded area is sized as (m²).
DEFAULT_SIZING_AREA = 100


def toilets(reported: Column | str = "toilets_reported", status: Column | str = "toilet_status") -> Column:
    """Reported toilets, NULL as 0; 0 when a status is given and is no flush-toilet text.

    A NULL status keeps the count.
    """
    reported = F.col(reported) if isinstance(reported, str) else reported
    status = F.col(status) if isinstance(status, str) else status
    return (
        F.when(status.isNotNull() & ~status.isin(*FLUSH_TOILET_TEXTS), F.lit(0))
        .otherwise(F.coalesce(reported, F.lit(0)))
        .cast("int")
    )


def bathrooms(reported: Column | str = "bathrooms_reported") -> Column:
    reported = F.col(reported) if isinstance(reported, str) else reported
    return F.coalesce(reported, F.lit(0)).cast("int")


def kitchens(status: Column | str = "kitchen_status") -> Column:
    status = F.col(status) if isinstance(status, str) else status
    return F.when(status.isin(*KITCHEN_TEXTS), F.lit(1)).otherwise(F.lit(0)).cast("int")


def sizing_area(area: Column | str = "area_m2") -> Column:
    area = F.col(area) if isinstance(area, str) else area
    return F.coalesce(area, F.lit(DEFAULT_SIZING_AREA)).cast("int")


def rule_quantity(basis: Column, toilets_c: Column, bathrooms_c: Column, kitchens_c: Column, area_c: Column) -> Column:
    """How many sensors one rule asks for, by its basis.

    ``unit`` → 1; a facility basis → max(count, 1); ``area_100`` / ``area_500``
    → max(ceil(area / N), 1); any other or NULL basis → 1.  Every applicable
    rule asks for at least one sensor.
    """
    one = F.lit(1)
    return (
        F.when(basis == "toilet", F.greatest(toilets_c, one))
        .when(basis == "bathroom", F.greatest(bathrooms_c, one))
        .when(basis == "kitchen", F.greatest(kitchens_c, one))
        .when(basis == "area_100", F.greatest(F.ceil(area_c / F.lit(100)).cast("int"), one))
        .when(basis == "area_500", F.greatest(F.ceil(area_c / F.lit(500)).cast("int"), one))
        .otherwise(one)
        .cast("int")
    )
