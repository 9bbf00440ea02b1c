"""Split a lookup table of any size into frequent entries to broadcast and rare entries to join.

Key frequencies in text are highly skewed, so a fixed number of the most frequent entries resolves
nearly all lookups map-side. The join for the rest is small and has no hot keys: each remaining key
is at most about as frequent as a broadcast key.
"""

from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Each entry takes 16 bytes.
MAX_BROADCAST_ENTRIES = 2**21

# Four tiers per doubling of frequency, giving at most 256 tiers.
_FREQUENCY_TIER = "floor(4 * log2(uses))"


@dataclass(frozen=True)
class Entries:
    """An in-memory lookup table backed by parallel key and value arrays, sorted by key."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Entries":
        keys = table["key"].to_numpy()
        order = np.argsort(keys)
        return cls(keys[order], table["value"].to_numpy()[order])

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``keys`` (0 if not found) and a boolean mask of missing keys."""
        values = np.zeros(len(keys))
        missing = np.ones(len(keys), bool)
        if len(self.keys):
            order = np.argsort(keys)
            indices = np.minimum(
                self.keys.searchsorted(keys[order]), len(self.keys) - 1
            )
            missing[order] = self.keys[indices] != keys[order]
            values[order] = np.where(missing[order], 0, self.values[indices])
        return values, missing


def split_by_frequency(
    lookup_df: DataFrame, limit: int = MAX_BROADCAST_ENTRIES
) -> tuple[Entries, DataFrame]:
    """Return up to ``limit`` most frequent entries and a ``key``/``value`` DataFrame of the rest.

    ``lookup_df`` must be materialized, with a ``value`` and a positive ``uses`` count per ``key``.
    """
    tiered = lookup_df.selectExpr("key", "value", f"{_FREQUENCY_TIER} AS tier")
    tier_counts = dict(sorted(tiered.groupBy("tier").count().collect(), reverse=True))
    tiers_over_limit = (
        tier
        for tier, total in zip(tier_counts, accumulate(tier_counts.values()))
        if total > limit
    )
    cutoff_tier = next(tiers_over_limit, -1)
    frequent = tiered.where(f"tier > {cutoff_tier}").drop("tier")
    return Entries.of(frequent.toArrow()), tiered.where(f"tier <= {cutoff_tier}").drop(
        "tier"
    )
