"""Helpers for adding columns while avoiding name collisions and join skew."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from loanmart.sources.scratch import materialize

MAX_BROADCAST_KEYS = 1_000_000
_SALTS = 256


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def collect_salts(salt_by: Column | str) -> Column:
    """Aggregate a group's distinct salts into the `salts` column required by `salted_join`."""
    return collect_set(_salt(salt_by)).alias("salts")


def salted_join(
    rows: DataFrame, key: Column, salt_by: Column | str, lookup: DataFrame
) -> DataFrame:
    """Left join `rows` to `lookup`, which contains `key`, `salts` and the value columns to add.

    Each lookup row is replicated once per salt in its group, spreading a hot key over many tasks.
    The replicated rows are materialized first, so Spark knows their size and can broadcast them
    instead if they are small. The join is null-safe.
    """
    value_cols = [name for name in lookup.columns if name not in ("key", "salts")]
    salted = materialize(
        lookup.select("key", explode("salts").alias("salt"), *value_cols), "groups"
    )
    struct_name = unique_column_name(rows, "group")
    lookup_struct = col(struct_name)
    join_condition = key.eqNullSafe(lookup_struct["key"]) & (
        _salt(salt_by) == lookup_struct["salt"]
    )
    joined = rows.join(
        salted.select(struct("*").alias(struct_name)), join_condition, "left"
    )
    return joined.withColumns({name: lookup_struct[name] for name in value_cols}).drop(
        struct_name
    )


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Broadcast `keys` if it is small, to avoid shuffling the text side of a join.

    Triggers a count, and assumes fixed-width keys so that the row count reflects their size.
    """
    return broadcast(keys) if keys.count() <= MAX_BROADCAST_KEYS else keys


def _salt(salt_by: Column | str) -> Column:
    return pmod(xxhash64(salt_by), lit(_SALTS))
