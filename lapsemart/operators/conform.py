"""Conform source columns to a declared schema by name."""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names and replace spaces with underscores; raise on collisions."""
    names = [name.strip().lower().replace(" ", "_") for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"Column names collide once normalised: {', '.join(collisions)}"
        )
    return df.toDF(*names)


def conform_columns(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Cast ``df`` to ``schema``, filling missing columns with null and dropping extra ones."""
    source_exprs = {
        name: f"`{name}`" if name in df.columns else "NULL" for name in schema
    }
    return df.selectExpr(
        *(
            f"CAST({source_exprs[name]} AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        )
    )
