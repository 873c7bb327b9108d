"""Structured Streaming jobs: totals, report, arrivals and baskets kept current, and CSV drop verdicts."""

from dailygrid.streaming.arrivals import stream_arrivals
from dailygrid.streaming.baskets import stream_baskets, streamed_baskets
from dailygrid.streaming.intake import stream_drop_verdicts, streamed_verdicts
from dailygrid.streaming.totals import (
    sales_file_stream,
    stream_daily_totals,
    streamed_report,
    streamed_totals,
)

__all__ = [
    "sales_file_stream",
    "stream_arrivals",
    "stream_baskets",
    "stream_daily_totals",
    "stream_drop_verdicts",
    "streamed_baskets",
    "streamed_report",
    "streamed_totals",
    "streamed_verdicts",
]
