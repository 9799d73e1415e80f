"""Analysis parameters: one frozen object shared by every operator."""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from decimal import Decimal


@dataclass(frozen=True)
class Params:
    """Knobs of one analysis run.

    ``as_of`` closes the analysis period; it is the only clock the package
    reads, so a run is reproducible.  The period is ``[as_of - days_back
    days, as_of]`` with both ends included.
    """

    as_of: datetime
    days_back: int = 90
    source: str = "demo"
    # Discontinuation: bottom percentile of active SKUs by composite score.
    zombie_percentile: int = 20
    # Revenue, profit and units weights of the composite score.
    score_weights: tuple[Decimal, Decimal, Decimal] = (Decimal("0.4"), Decimal("0.4"), Decimal("0.2"))
    # True ranks each measure from the largest value down, so best sellers score lowest.
    literal_scoring: bool = False
    annualization: int = 12
    # Slow movers: days of supply from which stock counts as slow.
    slow_days: int = 180
    # Restocking: days of supply under which a product is about to sell out.
    fast_days: int = 30
    # Cannibalization: Jaccard overlap of buyer sets from which a pair is flagged.
    overlap_threshold: float = 0.85
    consolidation_saving: Decimal = Decimal("0.20")
    # New products: launch windows in days; the longest one defines "new".
    launch_windows: tuple[int, ...] = (30, 60, 90)
    launch_weights: tuple[float, float] = (0.6, 0.4)
    # Bundles: co-view correlation from which a pair is a bundle opportunity.
    bundle_threshold: float = 0.70
    bundle_conversion: Decimal = Decimal("0.15")
    bundle_discount: Decimal = Decimal("0.10")
    # Margin: share of returned money that is lost.
    return_loss: Decimal = Decimal("0.5")
    # Platform fees charged per storefront order line.
    fee_rate: Decimal = Decimal("0.029")
    fee_fixed: Decimal = Decimal("0.30")
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def period_start(self) -> datetime:
        return self.as_of - timedelta(days=self.days_back)

    @property
    def launch_start(self) -> datetime:
        return self.as_of - timedelta(days=max(self.launch_windows))

    def with_(self, **changes) -> "Params":
        return replace(self, **changes)
