"""Joins: enrichment and resolving the fact's foreign keys (the star join)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import bounded_broadcast, bounded_broadcasts


def role_side(dim: DataFrame, fact_key: str, dim_key: str, columns: Mapping[str, str]) -> DataFrame:
    """The dimension columns one role needs, keyed for the join."""
    return dim.select(F.col(dim_key).alias(f"__{fact_key}_key"),
                      *[F.col(c).alias(n) for c, n in columns.items()])


def resolve(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, columns: Mapping[str, str],
    proven: bool = False,
) -> DataFrame:
    """Left-join one dimension role, adding ``columns`` ({dimension column: new name}).

    With ``proven`` the dimension side is already size-checked (see
    ``bounded_broadcasts``) and used as given.
    """
    side = dim if proven else bounded_broadcast(role_side(dim, fact_key, dim_key, columns))
    return fact.join(side, fact[fact_key] == side[f"__{fact_key}_key"], "left").drop(
        f"__{fact_key}_key")


# Roles of the star join: fact key -> (dimension, dimension key, {column: output name}).
STAR_ROLES = {
    "birth_country_code": ("dim_country", "code", {"name": "birth_country_name"}),
    "residence_country_code": ("dim_country", "code", {
        "name": "residence_country_name", "avg_temp_cels": "residence_avg_temp_cels"}),
    "us_airport_code": ("dim_us_airport", "local_code", {"name": "us_airport_name"}),
    "us_state_code": ("dim_us_state", "us_state_code", {"us_state_name": "us_state_name"}),
    "arrival_type_id": ("dim_arrival_type", "id", {"name": "arrival_type_name"}),
    "visa_mode_id": ("dim_visa_mode", "id", {"name": "visa_mode_name"}),
    "visa_type_code": ("dim_visa_type", "code", {"mode": "visa_type_mode"}),
    "arrival_date": ("dim_date", "date", {
        "year": "arrival_year", "month": "arrival_month", "day_of_week": "arrival_day_of_week"}),
}


def star_join(fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Denormalise the fact: every key resolved, country twice, date for arrival.

    Each role is a left join, so no fact row is lost; with unique dimension
    keys none is repeated. The role sides are stored and size-checked
    first; small ones are broadcast, and one beyond the bound is
    shuffle-joined, with adaptive execution splitting hot ports.
    """
    sides = bounded_broadcasts({
        key: role_side(tables[dim], key, dim_key, columns)
        for key, (dim, dim_key, columns) in STAR_ROLES.items()})
    out = fact
    for key, (dim, dim_key, columns) in STAR_ROLES.items():
        out = resolve(out, sides[key], key, dim_key, columns, proven=True)
    return out.select(
        "id", "report_year", "report_month", "birth_country_name", "residence_country_name",
        "residence_avg_temp_cels", "us_airport_name", "us_state_name", "arrival_type_name",
        "visa_mode_name", "visa_type_mode", "arrival_year", "arrival_month",
        "arrival_day_of_week", "stay_days")
