"""Betting formulas on columns: probabilities, fair odds, edge, stakes, confidence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paddock.functions.columns import clip, col


def implied_prob(odds: Column | str) -> Column:
    """1/o for decimal odds above 1, else NULL."""
    o = col(odds)
    return F.when(o > 1, 1.0 / o)


def fair_odds(prob: Column | str) -> Column:
    """1/p for p > 0, +infinity for p = 0 (or below), NULL for a missing p."""
    p = col(prob)
    return F.when(p.isNull(), F.lit(None).cast("double")).when(p > 0, 1.0 / p).otherwise(F.lit(float("inf")))


def expected_value(prob: Column | str, odds: Column | str) -> Column:
    """Edge per unit staked at the quoted (raw) odds: p * o - 1."""
    return col(prob) * col(odds) - 1.0


def kelly_stake(prob: Column | str, odds: Column | str, fraction: float = 1.0, cap: float = 0.10) -> Column:
    """Fractional Kelly share of bankroll, clamped to [0, cap] after scaling.

    Missing odds stake nothing; a missing probability gives NULL.
    """
    p = col(prob)
    b = col(odds) - 1.0
    f = F.when(b > 0, (b * p - (1.0 - p)) / b).otherwise(F.lit(0.0))
    f = F.when(col(odds).isNull(), F.lit(0.0)).otherwise(f)
    scaled = F.greatest(f, F.lit(0.0)) * fraction
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(F.least(F.greatest(scaled, F.lit(0.0)), F.lit(cap)))


def confidence_score(prob, market_prob, field_size, horse_runs=None) -> Column:
    """0-100 blend of conviction over a uniform pick, agreement with the market and experience.

    NULL when any given input is NULL; without ``horse_runs`` experience counts fully.
    """
    p = col(prob)
    m = col(market_prob)
    n = col(field_size)
    u = 1.0 / F.when(n.isNotNull(), F.greatest(n, F.lit(2)))
    conviction = clip((p - u) / (1.0 - u + 1e-9), 0.0, 1.0)
    # greatest() skips missing values, so a missing price must not reach it.
    ratio = clip(p / F.when(m.isNotNull(), F.greatest(m, F.lit(1e-6))), 1e-3, 1e3)
    agreement = F.exp(-F.abs(F.log(ratio)) / 1.5)
    experience = F.lit(1.0) if horse_runs is None else clip(col(horse_runs) / 10.0, 0.2, 1.0)
    raw = 100.0 * (0.55 * conviction + 0.30 * agreement + 0.15 * experience)
    return clip(raw, 0.0, 100.0)
