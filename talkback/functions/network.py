"""IPv4 text to number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Exactly four dot-separated groups of one to three ASCII digits, without leading zeros.
IPV4_PATTERN = r"^(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\.(0|[1-9][0-9]{0,2})\z"


def ipv4_number(ip: Column | str) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a valid dotted IPv4 address, else null.

    Valid means four groups of 1 to 3 ASCII digits, each at most 255 and
    without leading zeros, and nothing else (no spaces).
    """
    c = F.col(ip) if isinstance(ip, str) else ip
    parts = [F.regexp_extract(c, IPV4_PATTERN, i).try_cast("bigint") for i in range(1, 5)]
    valid = c.rlike(IPV4_PATTERN)
    for p in parts:
        valid = valid & (p <= 255)
    number = parts[0] * 16777216 + parts[1] * 65536 + parts[2] * 256 + parts[3]
    return F.when(valid, number)
