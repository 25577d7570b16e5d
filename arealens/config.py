"""Parameters of the scoring pipeline and their default values.

Every constant the pipeline depends on lives here as a frozen dataclass field, so a
job can be re-run for another region, budget or date without touching code.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RegionParams:
    """Which boundary records are in scope: a state code and a lat/lon box, edges included."""

    state: str = "1"
    lat_min: float = -34.20
    lat_max: float = -33.40
    lon_min: float = 150.50
    lon_max: float = 151.45
    # Qualifier removed from official names when building the join key.
    qualifier: str = " (nsw)"


@dataclass(frozen=True)
class SalesParams:
    """Validation and look-back window for property sales."""

    nature: str = "R"
    min_price: float = 1000.0  # exclusive
    history_years: int = 5


@dataclass(frozen=True)
class GrowthParams:
    """Recent and base windows for the median price and compound growth rate."""

    recent_years: int = 1
    base_start_years: int = 5
    base_end_years: int = 4
    min_sales: int = 3
    exponent_years: float = 5.0


@dataclass(frozen=True)
class OffenceParams:
    """How the wide monthly offence table is summed and turned into a rate."""

    n_labels: int = 3
    months: int = 12
    min_population: int = 500
    per: float = 1000.0


@dataclass(frozen=True)
class CommuteParams:
    """Great-circle commute proxy to a city anchor."""

    anchor_lat: float = -33.8731
    anchor_lon: float = 151.2069
    radius_km: float = 6371.0088
    minutes_per_km: float = 1.5


@dataclass(frozen=True)
class Weights:
    """Pillar weights: affordability, commute, lifestyle, growth."""

    aff: float = 0.35
    com: float = 0.20
    lif: float = 0.25
    gro: float = 0.20

    def as_tuple(self) -> tuple[float, float, float, float]:
        return (self.aff, self.com, self.lif, self.gro)


@dataclass(frozen=True)
class ShortlistParams:
    """Filters applied after ranking, and the shortlist length."""

    under_budget: bool = True
    budget: float = 1_200_000.0
    min_pop: int = 500
    k: int = 20


@dataclass(frozen=True)
class FactParams:
    """Budget used by the affordability pillar and the clip quantiles of the 0-100 scores."""

    budget: float = 1_200_000.0
    clip_low: float = 0.01
    clip_high: float = 0.99


# Default reporting date; jobs take it as an argument and never read the clock.
DEFAULT_AS_OF = dt.date(2026, 7, 1)

# Pillar columns in the order composites sum them.
PILLARS = ("affordability_norm", "commute_norm", "lifestyle_norm", "growth_norm")


@dataclass(frozen=True)
class PipelineParams:
    """All parameters of one refresh of the fact."""

    as_of: dt.date = DEFAULT_AS_OF
    region: RegionParams = field(default_factory=RegionParams)
    sales: SalesParams = field(default_factory=SalesParams)
    growth: GrowthParams = field(default_factory=GrowthParams)
    offences: OffenceParams = field(default_factory=OffenceParams)
    commute: CommuteParams = field(default_factory=CommuteParams)
    fact: FactParams = field(default_factory=FactParams)
