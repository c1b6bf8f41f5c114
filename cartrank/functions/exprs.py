"""Column expressions shared by the operators. All are Spark built-ins, so they stay
inside whole-stage code generation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with Unicode's White_Space property at either end.
_EDGE_WHITESPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round6(c: str | Column) -> Column:
    """Round half up to 6 decimals: floor(x * 1e6 + 0.5) / 1e6."""
    return F.floor(col(c) * F.lit(1e6) + F.lit(0.5)).cast("double") / F.lit(1e6)


def micro_units(c: str | Column) -> Column:
    """Rounded value as an exact count of millionths, so means can be summed exactly."""
    return F.floor(col(c) * F.lit(1e6) + F.lit(0.5))


def mean_of_micro(c: str | Column) -> Column:
    """Mean of values given in millionths, rounded half up to 6 decimals."""
    return F.floor(F.avg(col(c)) + F.lit(0.5)).cast("double") / F.lit(1e6)


def trim_unicode(c: str | Column) -> Column:
    """Strip leading and trailing white space of any kind (tabs, line breaks, NBSP...)."""
    return F.regexp_replace(col(c), _EDGE_WHITESPACE, "")


def product_key(feed_id: str | Column) -> Column:
    """Storefront product id: 'prd_' and the feed id zero-padded to 10 digits."""
    return F.format_string("prd_%010d", col(feed_id))


def weight_of(event_type: str | Column, weights: Mapping[str, float], default: float | None) -> Column:
    """Weight of an event type from a literal map, with a default for other types."""
    expr = None
    for name, w in weights.items():
        cond = col(event_type) == F.lit(name)
        expr = F.when(cond, F.lit(float(w))) if expr is None else expr.when(cond, F.lit(float(w)))
    fallback = F.lit(default).cast("double") if default is not None else F.lit(None).cast("double")
    return fallback if expr is None else expr.otherwise(fallback)


def near_equal(a: Column, b: Column, rel: float = 1e-9) -> Column:
    """Relative closeness test, as math.isclose with its default tolerance."""
    return F.abs(a - b) <= F.lit(rel) * F.greatest(F.abs(a), F.abs(b))


def utc_instant(text: str) -> Column:
    """A timestamp literal from ISO-8601 text with a zone."""
    return F.to_timestamp(F.lit(text))


def utc_day(text: str) -> str:
    """The UTC calendar day (YYYY-MM-DD) of an ISO-8601 instant."""
    from datetime import datetime, timezone

    instant = datetime.fromisoformat(text.replace("Z", "+00:00"))
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc).strftime("%Y-%m-%d")
