"""DuckDB SQL equivalent of the sorted client export."""

SORTED_CLIENTS = """
    SELECT row_number() OVER (ORDER BY province NULLS LAST, income DESC NULLS FIRST, client_id)
               AS sort_position,
           client_id, name, income, province
    FROM dim_clients
"""
