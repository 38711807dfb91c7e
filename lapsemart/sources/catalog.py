"""Register warehouse tables and views as persistent views in a Spark catalog database.

Each view references the files of one published load. The warehouse tracks the views it registers,
so that every later load, from any session or application, replaces all of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby
from posixpath import basename, dirname

from pyspark.sql import SparkSession

from lapsemart.tables import Table


def quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def replace_views(
    spark: SparkSession,
    database: str,
    tables: Mapping[str, str],
    views: Mapping[str, str],
) -> None:
    """Create or replace a view for each table's query, and the ``views`` over those tables.

    Each of ``views`` inlines its table queries as CTEs, so readers never see a mix of two loads.
    """
    queries = dict(tables)
    for name, query in views.items():
        ctes = ", ".join(
            f"{table} AS ({sql})" for table, sql in tables.items() if table in query
        )
        queries[name] = f"WITH {ctes} {query}"
    for name, query in queries.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW {quote_identifier(database)}.{name} AS {query}"
        )


def build_table_query(
    table: Table, rows: Sequence[str], upserts: Sequence[Sequence[str]]
) -> str:
    """Build SQL that reads the table from the ``rows`` folders and applies pending upserts."""
    query = _scan(table, rows)
    for changes in (_scan(table, folders) for folders in upserts):
        unchanged = f"({query}) ANTI JOIN ({changes}) USING ({', '.join(table.key)})"
        query = (
            f"SELECT {', '.join(table.columns)} FROM {unchanged} UNION ALL {changes}"
        )
    return query


def _scan(table: Table, folders: Sequence[str]) -> str:
    """Build SQL that reads the Parquet folders, combining consecutive siblings into one scan."""
    casts = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in table.columns.items()
    )
    nulls = ", ".join(f"NULL AS {name}" for name in table.columns)
    sources = [
        "parquet."
        + quote_identifier(parent + "/{" + ",".join(map(basename, paths)) + "}")
        for parent, paths in groupby(folders, dirname)
    ] or [f"(SELECT {nulls} LIMIT 0)"]
    return " UNION ALL ".join(f"SELECT {casts} FROM {source}" for source in sources)
