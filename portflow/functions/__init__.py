"""Column expressions shared by the jobs; all JVM-side except ``nfc``."""

from portflow.functions.dates import month_index, month_from_index, parse_month, utc_date
from portflow.functions.shares import presence_label, share_band, share_of

__all__ = [
    "month_from_index",
    "month_index",
    "parse_month",
    "presence_label",
    "share_band",
    "share_of",
    "utc_date",
]
