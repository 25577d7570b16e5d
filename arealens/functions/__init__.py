"""Scalar Column expressions: name keys, strict parsing, geometry and row arithmetic."""

from arealens.functions.geo import bbox_midpoint, commute_minutes, haversine_km
from arealens.functions.numeric import (
    guarded_cagr,
    row_mean,
    row_sum,
    suppressed_rate,
    years_before,
)
from arealens.functions.parse import (
    coerce_date,
    coerce_number,
    coerce_timestamp,
    round_half_away,
    round_half_even_long,
)
from arealens.functions.text import (
    canonical_name,
    clean_postcode,
    simple_name_key,
    strip_code_prefix,
    strip_ws,
)

__all__ = [
    "bbox_midpoint",
    "canonical_name",
    "clean_postcode",
    "coerce_date",
    "coerce_number",
    "coerce_timestamp",
    "commute_minutes",
    "guarded_cagr",
    "haversine_km",
    "round_half_away",
    "round_half_even_long",
    "row_mean",
    "row_sum",
    "simple_name_key",
    "strip_code_prefix",
    "strip_ws",
    "suppressed_rate",
    "years_before",
]
