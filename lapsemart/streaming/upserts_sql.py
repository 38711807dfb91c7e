"""DuckDB reference SQL for the streaming upserts. New surrogate keys assume a single batch."""

from lapsemart.plans.dimensions_sql import (
    UPSERTED_CLIENTS,
    latest_clients,
    latest_products,
    upserted_products,
)
from lapsemart.plans.runs_sql import in_landing_order
from lapsemart.plans.staging_sql import PRODUCT_RECORDS

_LANDED_PRODUCTS = in_landing_order(PRODUCT_RECORDS)

STREAMED_CLIENTS = f"""
    SELECT clients.*, seq AS last_seq
    FROM ({UPSERTED_CLIENTS}) AS clients LEFT JOIN ({latest_clients()}) USING (client_id)
"""

STREAMED_PRODUCTS = f"""
    SELECT products.*, file_id AS source_file_id
    FROM ({upserted_products(_LANDED_PRODUCTS)}) AS products
    LEFT JOIN ({latest_products(_LANDED_PRODUCTS)}) USING (product_code)
"""
