"""Input schemas, readers and writers for the shop's tables."""

from shoplytics.sources.schemas import (
    CAMPAIGN_AUDIENCE_SCHEMA,
    CAMPAIGN_PRODUCTS_SCHEMA,
    CAMPAIGNS_SCHEMA,
    ORDER_LINES_SCHEMA,
    STAFF_RULES_SCHEMA,
)
from shoplytics.sources.tables import ShopTables, read_csv_table, read_table
from shoplytics.sources.sinks import fresh_folder, scratch_root, write_table

__all__ = [
    "CAMPAIGN_AUDIENCE_SCHEMA",
    "CAMPAIGN_PRODUCTS_SCHEMA",
    "CAMPAIGNS_SCHEMA",
    "ORDER_LINES_SCHEMA",
    "STAFF_RULES_SCHEMA",
    "ShopTables",
    "read_csv_table",
    "read_table",
    "fresh_folder",
    "scratch_root",
    "write_table",
]
