"""Outlet host and domain of an event's source URL.

The host is read with one regular expression (JVM-side, no Python): an
``http``, ``https`` or ``ftp`` scheme in any case, optional user info, then
the host up to the port, path, query or fragment. Numeric or empty ports
are dropped; a non-numeric port, a missing or other scheme, free text and
null give a null host. Host case is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Host pattern; group 1 is the host. ``\s`` and ``\d`` are ASCII in Java regex.
HOST_PATTERN = (
    r"^\s*(?i:https?|ftp)://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:@]*)(?::\d*)?(?:[/?#]|\s*$)"
)


def source_host(url: Column) -> Column:
    """Host of ``url`` with surrounding white space trimmed; null when unreadable."""
    raw = F.regexp_extract(url, HOST_PATTERN, 1)
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(url.isNotNull(), F.nullif(trimmed, F.lit("")))


def outlet_domain(host: Column) -> Column:
    """Lookup domain of a host: every literal 'www.' removed, left to right."""
    return F.replace(host, F.lit("www."), F.lit(""))
