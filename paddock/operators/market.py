"""Market pricing: book margin, margin-free probabilities and the priced runner table.

The power and Shin methods need one root per race. Each race's book is first
reduced to its distinct prices with multiplicities (a grouped count, combined
map-side), so the array solved per race is bounded by the number of distinct
prices and not by the number of rows, however often a race repeats. The root
is found with Newton steps inside one SQL higher-order expression per race,
starting from the bracket end that makes the iteration monotone for these
convex functions, and the race's normaliser is joined back to its runners.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions import odds as fo

def _race() -> Window:
    return Window.partitionBy("race_id")
CLIP_LO, CLIP_HI = 1e-9, 1 - 1e-9
POWER_BRACKET = (0.5, 5.0)
SHIN_BRACKET = (1e-6, 0.5)
NEWTON_STEPS = 60
METHODS = ("multiplicative", "power", "shin")


def with_implied_prob(df: DataFrame, odds_col: str = "win_odds") -> DataFrame:
    return df.withColumn("implied_prob", fo.implied_prob(odds_col))


def book_margin(df: DataFrame, odds_col: str = "win_odds") -> DataFrame:
    """Per race: book sum of implied probabilities (0 when none), overround and priced runners."""
    r = fo.implied_prob(odds_col)
    return df.groupBy("race_id").agg(
        F.coalesce(F.sum(r), F.lit(0.0)).alias("booksum"),
        F.count(r).alias("priced_runners"),
    ).select("race_id", "booksum", ((F.col("booksum") - 1.0) * 100.0).alias("overround_pct"), "priced_runners")


def _raw_r(odds_col: str):
    return F.coalesce(fo.implied_prob(odds_col), F.lit(0.0))


def devig_multiplicative(df: DataFrame, odds_col: str = "win_odds") -> DataFrame:
    """fair_market_prob = r / race sum of r; a race without valid odds gets 0 everywhere."""
    r = _raw_r(odds_col)
    total = F.sum(r).over(_race())
    return df.withColumn("fair_market_prob", F.when(total > 0, r / total).otherwise(F.lit(0.0)))


def _book_arrays(df: DataFrame, odds_col: str) -> DataFrame:
    """Per race: raw book sum, row count and the array of (clipped r, count, raw r) over distinct prices."""
    r = _raw_r(odds_col)
    priced = df.select("race_id", r.alias("r"))
    distinct = priced.groupBy("race_id", "r").agg(F.count(F.lit(1)).alias("c"))
    rc = F.least(F.greatest(F.col("r"), F.lit(CLIP_LO)), F.lit(CLIP_HI))
    return distinct.groupBy("race_id").agg(
        F.sum(F.col("r") * F.col("c")).alias("raw_sum"),
        F.sum("c").alias("n"),
        F.sum(rc * F.col("c")).alias("clip_sum"),
        F.collect_list(F.struct(rc.alias("r"), F.col("c").cast("double").alias("c"), F.col("r").alias("raw"))).alias("book"),
    )


def _newton(f: str, df_: str, lo: float, hi: float, var: str) -> str:
    """SQL for a Newton iteration on ``f``/``df_`` (in variable ``var``) clamped to [lo, hi]."""
    step = (
        f"greatest({lo}D, least({hi}D, {var} - CASE WHEN ({df_}) = 0D THEN 0D ELSE ({f}) / ({df_}) END))"
    )
    start = f"CASE WHEN f_lo > 0D THEN {lo}D ELSE {hi}D END"
    return f"aggregate(sequence(1, {NEWTON_STEPS}), {start}, ({var}, i) -> {step})"


def _solve_power(books: DataFrame) -> DataFrame:
    lo, hi = POWER_BRACKET

    def f_at(x: str) -> str:
        return f"aggregate(book, 0D, (a, e) -> a + e.c * power(e.r, {x})) - 1D"

    f_k = "aggregate(book, 0D, (a, e) -> a + e.c * power(e.r, k)) - 1D"
    d_k = "aggregate(book, 0D, (a, e) -> a + e.c * power(e.r, k) * ln(e.r))"
    solved = books.withColumns({"f_lo": F.expr(f_at(f"{lo}D")), "f_hi": F.expr(f_at(f"{hi}D"))})
    solved = solved.withColumn("fallback", ~(F.col("f_lo") * F.col("f_hi") <= 0))
    solved = solved.withColumn(
        "k", F.when(~F.col("fallback"), F.expr(_newton(f_k, d_k, lo, hi, "k")))
    )
    norm = F.when(
        F.col("fallback"), F.col("clip_sum")
    ).otherwise(F.expr("aggregate(book, 0D, (a, e) -> a + e.c * power(e.r, k))"))
    return solved.withColumn("norm", norm).select(*books.columns, "k", "fallback", "norm")


def _solve_shin(books: DataFrame) -> DataFrame:
    lo, hi = SHIN_BRACKET

    def h(x: str) -> str:
        return (
            f"aggregate(book, 0D, (a, e) -> a + e.c * sqrt({x} * {x} + 4D * (1D - {x}) * e.r * e.r / clip_sum))"
            f" - 2D - (n - 2D) * {x}"
        )

    dh = (
        "aggregate(book, 0D, (a, e) -> a + e.c * (2D * z - 4D * e.r * e.r / clip_sum)"
        " / (2D * sqrt(z * z + 4D * (1D - z) * e.r * e.r / clip_sum))) - (n - 2D)"
    )
    solved = books.withColumn("n", F.col("n").cast("double"))
    solved = solved.withColumns({"f_lo": F.expr(h(f"{lo}D")), "f_hi": F.expr(h(f"{hi}D"))})
    solved = solved.withColumn(
        "fallback", ~((F.col("f_lo") * F.col("f_hi") <= 0) & (F.col("clip_sum") > 1))
    )
    solved = solved.withColumn("z", F.when(~F.col("fallback"), F.expr(_newton(h("z"), dh, lo, hi, "z"))))
    m_sum = (
        "aggregate(book, 0D, (a, e) -> a + e.c * (sqrt(z * z + 4D * (1D - z) * e.r * e.r / clip_sum) - z)"
        " / (2D * (1D - z)))"
    )
    norm = F.when(F.col("fallback"), F.col("clip_sum")).otherwise(F.expr(m_sum))
    return solved.withColumn("norm", norm).select(*books.columns, "z", "fallback", "norm")


def devig_power(df: DataFrame, odds_col: str = "win_odds") -> DataFrame:
    """Power de-vig: solve sum(r^k) = 1 for k in [0.5, 5] per race; fallback to clipped r / sum."""
    solved = _solve_power(_book_arrays(df, odds_col)).select("race_id", "raw_sum", "k", "fallback", "norm")
    rc = F.least(F.greatest(_raw_r(odds_col), F.lit(CLIP_LO)), F.lit(CLIP_HI))
    val = F.when(F.col("fallback"), rc).otherwise(F.pow(rc, F.col("k"))) / F.col("norm")
    out = df.join(solved, on="race_id", how="left")
    return out.withColumn("fair_market_prob", F.when(F.col("raw_sum") > 0, val).otherwise(F.lit(0.0))).drop(
        "raw_sum", "norm"
    )


def devig_shin(df: DataFrame, odds_col: str = "win_odds") -> DataFrame:
    """Shin de-vig: solve sum m(z) = 1 for z in [1e-6, 0.5] per race; fallback as for power."""
    solved = _solve_shin(_book_arrays(df, odds_col)).select("race_id", "raw_sum", "clip_sum", "z", "fallback", "norm")
    rc = F.least(F.greatest(_raw_r(odds_col), F.lit(CLIP_LO)), F.lit(CLIP_HI))
    z = F.col("z")
    m = (F.sqrt(z * z + 4.0 * (1.0 - z) * rc * rc / F.col("clip_sum")) - z) / (2.0 * (1.0 - z))
    val = F.when(F.col("fallback"), rc).otherwise(m) / F.col("norm")
    out = df.join(solved, on="race_id", how="left")
    return out.withColumn("fair_market_prob", F.when(F.col("raw_sum") > 0, val).otherwise(F.lit(0.0))).drop(
        "raw_sum", "norm", "clip_sum"
    )


def method_gaps(df: DataFrame, odds_col: str = "win_odds") -> DataFrame:
    """Per race: runners with odds and the largest gap between the three methods' probabilities for one runner.

    Runners at the same price have the same probabilities, so each race's
    distinct prices are compared and no runner row is joined. Gaps below 1e-6
    are given as 0, as are races without odds.
    """
    solved = _solve_power(_book_arrays(df, odds_col)).withColumnsRenamed({"fallback": "flat_power", "norm": "power_norm"})
    solved = _solve_shin(solved)
    gap = F.expr("""
        aggregate(transform(book, e -> named_struct(
            'm', e.raw / raw_sum,
            'p', CASE WHEN flat_power THEN e.r ELSE power(e.r, k) END / power_norm,
            's', CASE WHEN fallback THEN e.r
                 ELSE (sqrt(z * z + 4D * (1D - z) * e.r * e.r / clip_sum) - z) / (2D * (1D - z)) END / norm)),
            0D, (a, e) -> greatest(a, greatest(e.m, e.p, e.s) - least(e.m, e.p, e.s)))""")
    priced = F.expr("aggregate(book, 0D, (a, e) -> a + CASE WHEN e.raw > 0 THEN e.c ELSE 0D END)").cast("long")
    found = solved.select("race_id", priced.alias("priced_runners"), F.when(F.col("raw_sum") > 0, gap).alias("gap"))
    return found.select("race_id", "priced_runners", F.when(F.col("gap") >= 1e-6, F.col("gap")).otherwise(0.0).alias("max_gap"))


def devig(df: DataFrame, method: str = "multiplicative", odds_col: str = "win_odds") -> DataFrame:
    if method == "multiplicative":
        return devig_multiplicative(df, odds_col)
    if method == "power":
        return devig_power(df, odds_col).drop("k", "fallback")
    if method == "shin":
        return devig_shin(df, odds_col).drop("z", "fallback")
    raise ValueError(f"unknown de-vig method {method!r}; choose one of {', '.join(METHODS)}")


RISK_FLAGS = ["thin_edge", "longshot", "low_history", "model_market_divergence", "large_field"]


def risk_flags(prob="model_prob", odds="win_odds", market="fair_market_prob", runs="horse_runs", field="field_size"):
    """The five warning flags as a dict of columns; a flag with a NULL input is false."""
    p, o, m = F.col(prob), F.col(odds), F.col(market)
    edge = fo.expected_value(p, o)
    return {
        "thin_edge": F.coalesce((edge > 0) & (edge < 0.05), F.lit(False)),
        "longshot": F.coalesce(o >= 15, F.lit(False)),
        "low_history": F.coalesce(F.col(runs) < 4, F.lit(False)),
        "model_market_divergence": F.coalesce(m.isNotNull() & (p / F.greatest(m, F.lit(1e-6)) > 2.5), F.lit(False)),
        "large_field": F.coalesce(F.col(field) >= 14, F.lit(False)),
    }


PRICED_COLUMNS = [
    "race_id", "horse_no", "horse_id", "date", "win_odds", "model_prob", "implied_prob",
    "fair_market_prob", "model_fair_odds", "edge", "ev_per_unit", "kelly_stake", "confidence",
    "is_value", *RISK_FLAGS,
]


def price_races(
    df: DataFrame,
    prob_col: str = "model_prob",
    odds_col: str = "win_odds",
    method: str = "multiplicative",
    kelly_fraction: float = 0.25,
    kelly_cap: float = 0.10,
    keep: list[str] | None = None,
    persist: bool = False,
) -> DataFrame:
    """Price every runner: market probability, fair odds, edge, stake, confidence, verdict, flags.

    ``df`` needs race_id, horse_no, horse_id, date, the odds and probability
    columns, ``field_size`` and, for experience, ``horse_runs``.
    """
    if method not in METHODS:
        raise ValueError(f"unknown de-vig method {method!r}; choose one of {', '.join(METHODS)}")
    base = df if prob_col == "model_prob" else df.withColumn("model_prob", F.col(prob_col))
    if odds_col != "win_odds":
        base = base.withColumn("win_odds", F.col(odds_col))
    priced = devig(base, method)
    runs = F.col("horse_runs") if "horse_runs" in priced.columns else None
    edge = fo.expected_value("model_prob", "win_odds")
    priced = priced.withColumns(
        {
            "implied_prob": fo.implied_prob("win_odds"),
            "model_fair_odds": fo.fair_odds("model_prob"),
            "edge": edge,
            "ev_per_unit": edge,
            "kelly_stake": fo.kelly_stake("model_prob", "win_odds", kelly_fraction, kelly_cap),
            "confidence": fo.confidence_score("model_prob", "fair_market_prob", "field_size", runs),
            "is_value": F.coalesce(edge > 0, F.lit(False)),
        }
    )
    if runs is None:
        priced = priced.withColumn("horse_runs", F.lit(None).cast("long"))
    priced = priced.withColumns(risk_flags())
    extra = [c for c in (keep or []) if c not in PRICED_COLUMNS]
    out = priced.select(*PRICED_COLUMNS, *extra)
    if persist:
        out = out.persist(StorageLevel.MEMORY_AND_DISK)
    return out
