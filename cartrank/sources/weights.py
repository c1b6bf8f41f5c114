"""Hybrid weight configurations.

The weights are parameters of the ranker, not data: the table holds one row per
named configuration, so it is read into plain numbers (after a bound check) and
the ranker's expressions carry them as literals that Catalyst folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from cartrank.params import HYBRID_SIGNALS

MAX_CONFIGS = 1_000


def hybrid_configs(weights: DataFrame) -> list[tuple[str, bool, dict[str, float]]]:
    """(config_name, selected, weights) for every configuration, by name."""
    rows = weights.limit(MAX_CONFIGS + 1).collect()
    if len(rows) > MAX_CONFIGS:
        raise ValueError(f"more than {MAX_CONFIGS} hybrid weight configurations")
    out = []
    for r in sorted(rows, key=lambda r: r["config_name"]):
        out.append((r["config_name"], bool(r["selected"]), {s: float(r[s]) for s in HYBRID_SIGNALS}))
    return out


def selected_weights(weights: DataFrame) -> dict[str, float]:
    """The weights of the one configuration marked selected."""
    chosen = [w for _, sel, w in hybrid_configs(weights) if sel]
    if len(chosen) != 1:
        raise ValueError(f"expected exactly one selected hybrid configuration, found {len(chosen)}")
    return chosen[0]
