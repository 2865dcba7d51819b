"""Column helpers: exact rounding, time differences, band ladders, top-k per group."""

from fleetlens.functions.columns import (
    DELETED,
    any_contains,
    any_like,
    first_chars,
    ladder,
    live,
    micros_between,
    pct,
    round_half_away,
    round_ratio,
    secs_between,
    top_global,
    top_per,
    trimmed_int,
)

__all__ = [
    "DELETED", "any_contains", "any_like", "first_chars", "ladder", "live", "micros_between",
    "pct", "round_half_away", "round_ratio", "secs_between", "top_global", "top_per", "trimmed_int",
]
