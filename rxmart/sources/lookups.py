"""Curated drug lookups: free-text drug label → ingredient, and ingredient → category.

The lookups are user input (CSV seeds maintained by the data team). Loading is
additive: a key already present keeps its current value, so curated corrections
are never overwritten by a later seed.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxmart.functions import labels as L

ALIAS_COLUMNS = ("drug", "ingredient")
CATEGORY_COLUMNS = ("ingredient", "category")


def named_columns(rows: DataFrame, columns: Iterable[str], path: str) -> DataFrame:
    """The given columns of a file in any order of its header; an error when the header lacks one."""
    found = {c.strip().strip("\ufeff"): c for c in rows.columns}
    if missing := [c for c in columns if c not in found]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    return rows.select(*[F.col(f"`{found[c]}`").alias(c) for c in columns])


def read_seed_csv(spark: SparkSession, path: str, columns: tuple[str, ...]) -> DataFrame:
    """The named ``columns`` of a UTF-8 CSV seed, found by its header; everything is text."""
    return named_columns(spark.read.csv(path, header=True, encoding="UTF-8", quote='"', escape='"'), columns, path)


def load_lookup(existing: DataFrame | None, seed: DataFrame, key: str) -> DataFrame:
    """Add seed rows whose key is new; existing keys keep their value.

    Repeated keys inside the seed keep one row (the smallest value, so the choice
    does not depend on file order).
    """
    value_cols = [c for c in seed.columns if c != key]
    first = seed.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct(*value_cols)).alias("_v")).select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
    if existing is None:
        return first
    fresh = first.join(existing.select(key), key, "left_anti")
    return existing.unionByName(fresh.select(*existing.columns))


def normalise_alias_seed(seed: DataFrame) -> DataFrame:
    """Alias keys normalised like drug labels, so they match the mart's drug texts."""
    return seed.select(L.normalized_drug("drug").alias("drug"), F.trim("ingredient").alias("ingredient"))
