"""String cleaning of courier extracts: canonical statuses, ids and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical shipment statuses and their rank; the last two are terminal.
STATUS_RANKS = {"unknown": 0, "picked_up": 1, "in_transit": 2, "delivered": 3, "returned": 4}
TERMINAL_STATUSES = ("delivered", "returned")
KNOWN_STATUSES = ("picked_up", "in_transit", "delivered", "returned")

# Separator runs that become one underscore: feeds treat spaces, hyphens and
# underscores alike; tracking scans fold spaces and hyphens only.
FEED_SEPARATORS = "[ _-]+"
SCAN_SEPARATORS = "[ -]+"


def canonical_status(raw: Column, separators: str = FEED_SEPARATORS) -> Column:
    """Trim, lower-case, fold separator runs to '_', map anything else to 'unknown'."""
    s = F.regexp_replace(F.lower(F.trim(raw)), separators, "_")
    return F.when(s.isin(*KNOWN_STATUSES), s).otherwise(F.lit("unknown"))


def status_rank(status: Column) -> Column:
    expr = F.lit(0)
    for name, rank in STATUS_RANKS.items():
        if rank:
            expr = F.when(status == name, F.lit(rank)).otherwise(expr)
    return expr.cast("int")


def is_terminal(status: Column) -> Column:
    return status.isin(*TERMINAL_STATUSES)


def parse_order_number(raw: Column) -> Column:
    """Trimmed text of 1 to 18 ASCII digits as bigint, else null."""
    s = F.trim(raw)
    return F.when(s.rlike("^[0-9]{1,18}$"), s.try_cast("bigint"))


def major_text_to_minor(raw: Column) -> Column:
    """'72.50' or ' 65 ' (major units) to exact minor units; anything else null."""
    s = F.trim(raw)
    ok = s.rlike("^[0-9]+([.][0-9]{1,2})?$")
    return F.when(ok, (s.try_cast("decimal(38,2)") * F.lit(100)).try_cast("bigint"))
