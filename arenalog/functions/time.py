"""Reading the zone-less ISO time text of events.

Event times are text such as ``2026-08-03T01:02:35.061821`` in UTC; the fraction is left
out when zero and a few carry a trailing ``Z``. Parsing appends an explicit ``Z`` so the
result does not depend on the session time zone, and uses ``try_`` functions so a bad
value becomes null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_WITH_ZONE = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: Column | str) -> Column:
    """UTC instant of ISO text with an optional fraction; a trailing ``Z`` is ignored."""
    base = F.regexp_replace(_col(text), "Z$", "")
    return F.try_to_timestamp(F.concat(base, F.lit("Z")), F.lit(_ISO_WITH_ZONE))


def iso_text(instant: Column | str) -> Column:
    """Event time text of an instant, in the session's time zone; no fraction if it is zero."""
    c = _col(instant)
    whole = F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss")
    return F.when(F.date_trunc("second", c) == c, whole).otherwise(
        F.concat(whole, F.date_format(c, ".SSSSSS")))


def text_date(text: Column | str) -> Column:
    """Date written in the first 10 characters (``yyyy-MM-dd``), null if not valid."""
    return F.try_to_date(F.substring(_col(text), 1, 10), "yyyy-MM-dd")


def text_hour(text: Column | str) -> Column:
    """UTC timestamp of the hour written in the first 13 characters (``yyyy-MM-ddTHH``)."""
    head = F.substring(_col(text), 1, 13)
    return F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit("yyyy-MM-dd'T'HHXXX"))


def text_second(text: Column | str) -> Column:
    """True when the first 19 characters are a valid ``yyyy-MM-ddTHH:mm:ss``."""
    head = F.substring(_col(text), 1, 19)
    parsed = F.try_to_timestamp(F.concat(head, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    return parsed.isNotNull() & (F.length(head) == 19)
