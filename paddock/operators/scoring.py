"""The transparent rule model: signed z-scores within each race, weighted into a score.

All race-level statistics are windows over ``race_id`` sharing one partition
spec, so Spark evaluates them in a single sort of each race.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _race() -> Window:
    return Window.partitionBy("race_id")

# The rule model's signals and their direction: +1 when higher is better, -1
# when lower is better (recent finishing position, weight, draw, rest days).
SIGNALS = [
    ("horse_win_rate", 1),
    ("horse_place_rate", 1),
    ("horse_form_win_3", 1),
    ("horse_form_pos_3", -1),
    ("rating_vs_field", 1),
    ("jockey_win_rate", 1),
    ("jockey_form_win_20", 1),
    ("trainer_win_rate", 1),
    ("weight_vs_field", -1),
    ("draw_norm", -1),
    ("horse_days_since", -1),
]

# Readable labels of the signals, used in explanations.
SIGNAL_LABELS = {
    "horse_win_rate": "horse win rate",
    "horse_place_rate": "horse place rate",
    "horse_form_win_3": "recent wins (last 3)",
    "horse_form_pos_3": "recent finishing position (last 3)",
    "rating_vs_field": "rating against the field",
    "jockey_win_rate": "jockey win rate",
    "jockey_form_win_20": "jockey recent wins (last 20)",
    "trainer_win_rate": "trainer win rate",
    "weight_vs_field": "weight against the field",
    "draw_norm": "barrier draw",
    "horse_days_since": "days since last run",
}

MIN_STD = 1e-12


def signal_zscores(features: DataFrame, signals=SIGNALS) -> DataFrame:
    """Add ``z_<signal>``: sign * (x - race mean) / race population std; 0 for a flat race."""
    cols = {}
    for name, sign in signals:
        x = F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        mean = F.avg(x).over(_race())
        std = F.stddev_pop(x).over(_race())
        z = F.when(std >= MIN_STD, (x - mean) / std).otherwise(F.lit(0.0))
        cols[f"z_{name}"] = z * float(sign)
    return features.withColumns(cols)


def rule_contributions(zscored: DataFrame, signals=SIGNALS, weights: dict[str, float] | None = None) -> DataFrame:
    """Add ``contrib_<signal>`` = weight * z and ``rule_raw``, their sum (equal weights by default)."""
    names = [n for n, _ in signals]
    weights = weights or {n: 1.0 / len(names) for n in names}
    contribs = {f"contrib_{n}": F.lit(float(weights[n])) * F.col(f"z_{n}") for n in names}
    out = zscored.withColumns(contribs)
    total = None
    for n in names:
        total = F.col(f"contrib_{n}") if total is None else total + F.col(f"contrib_{n}")
    return out.withColumn("rule_raw", total)


def rule_score(df: DataFrame) -> DataFrame:
    """0-100 percentile of ``rule_raw`` (rounded to 9 decimals) within the race."""
    key = F.round("rule_raw", 9)
    r = F.rank().over(Window.partitionBy("race_id").orderBy(key))
    n = F.count(F.lit(1)).over(_race())
    return df.withColumn(
        "rule_score", F.when(n > 1, 100.0 * (r - 1) / (n - 1)).otherwise(F.lit(0.0))
    )


def race_softmax(df: DataFrame, score_col: str = "rule_raw", out_col: str = "rule_prob", temperature: float = 1.0) -> DataFrame:
    """exp(score / T) normalised over the race, shifted by the race maximum for stability."""
    s = F.col(score_col) / temperature
    e = F.exp(s - F.max(s).over(_race()))
    return df.withColumn(out_col, e / F.sum(e).over(_race()))


def score_rules(features: DataFrame) -> DataFrame:
    """z-scores, contributions, ``rule_raw``, ``rule_score`` and ``rule_prob`` in one pass per race."""
    return features.transform(signal_zscores).transform(rule_contributions).transform(rule_score).transform(race_softmax)


def top_signals(df: DataFrame, k: int = 3, signals=SIGNALS) -> DataFrame:
    """Add ``top_signals``: the k largest |contribution| as (signal, contribution), ties by name.

    Sizes are compared at 12 decimals, so contributions equal up to floating
    point noise count as ties and the name decides, on any engine.
    """
    items = [
        F.struct(
            (-F.round(F.abs(F.col(f"contrib_{n}")), 12)).alias("key"),
            F.lit(n).alias("signal"),
            F.col(f"contrib_{n}").alias("contribution"),
        )
        for n, _ in signals
    ]
    ordered = F.slice(F.sort_array(F.array(*items)), 1, k)
    return df.withColumn(
        "top_signals",
        F.transform(ordered, lambda e: F.struct(e["signal"].alias("signal"), e["contribution"].alias("contribution"))),
    )
