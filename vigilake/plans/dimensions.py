"""Add members to a stored dimension without invalidating foreign keys in fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vigilake.operators.keys import get_new_members
from vigilake.sources.zones import Zone


def extend_dimension(
    zone: Zone, table_name: str, members: DataFrame, key: str
) -> DataFrame:
    """Insert missing `members` into a stored dimension and return it, preserving existing keys."""
    dimension = zone.read(table_name)
    new_members = get_new_members(dimension, members, key)
    return (
        dimension
        if new_members.isEmpty()
        else zone.replace(table_name, dimension.unionByName(new_members))
    )
