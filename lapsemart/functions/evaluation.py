"""Helpers to prevent Spark from re-evaluating expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so later filters don't recompute it.

    Predicate pushdown inlines a projected column's expression into the filter. Spark cannot push
    the filter past a generator, so the expression is evaluated once per row.
    """
    return explode(array(expr))
