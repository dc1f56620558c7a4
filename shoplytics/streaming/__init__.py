"""Structured Streaming versions of the incremental jobs over the order export."""

from shoplytics.streaming.exports import (
    daily_orders_from,
    export_stream,
    run_campaign_conversions_stream,
    run_daily_orders_stream,
    run_transaction_master_stream,
    stored_transaction_master,
)
from shoplytics.streaming.state import StreamState, compact_state

__all__ = [
    "StreamState",
    "compact_state",
    "daily_orders_from",
    "export_stream",
    "run_campaign_conversions_stream",
    "run_daily_orders_stream",
    "run_transaction_master_stream",
    "stored_transaction_master",
]
