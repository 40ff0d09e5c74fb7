"""Runner features: race-relative attributes, market features and the model-ready matrix.

Race-level values are windows over ``race_id``; a runner table built by
:func:`paddock.operators.cleaning.load_tables` is already partitioned by race
after its join, so these windows add no shuffle of their own.
"""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.operators.history import COPY, all_history, with_copy_number

def _race() -> Window:
    return Window.partitionBy("race_id")

NUMERIC_FEATURES = [
    "horse_runs", "horse_win_rate", "horse_place_rate", "horse_form_win_3", "horse_form_pos_3",
    "horse_days_since", "is_debut", "jockey_runs", "jockey_win_rate", "jockey_form_win_20",
    "trainer_runs", "trainer_win_rate", "trainer_form_win_20", "draw", "draw_norm", "field_size",
    "actual_weight", "weight_vs_field", "distance", "is_sprint", "is_route", "horse_age",
    "horse_rating", "rating_vs_field",
]
CATEGORICAL_FEATURES = ["venue", "going", "config", "horse_type", "horse_country", "surface"]
MARKET_FEATURES = ["log_win_odds", "mkt_implied_raw", "mkt_fav_rank"]

HISTORY_INPUTS = [
    "race_id", "horse_no", "horse_id", "jockey_id", "trainer_id", "date", "won", "result",
]


def draw_norm(df: DataFrame) -> DataFrame:
    return df.withColumn("draw_norm", F.col("draw") / F.greatest(F.col("field_size"), F.lit(1)))


def field_relative(df: DataFrame) -> DataFrame:
    """Weight and rating minus the race mean (the row itself included, NULLs skipped)."""
    return df.withColumns(
        {
            "weight_vs_field": F.col("actual_weight") - F.avg("actual_weight").over(_race()),
            "rating_vs_field": F.col("horse_rating") - F.avg("horse_rating").over(_race()),
        }
    )


def distance_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "is_sprint": F.when(F.col("distance") <= 1200, 1).otherwise(0).cast("int"),
            "is_route": F.when(F.col("distance") >= 1800, 1).otherwise(0).cast("int"),
        }
    )


def market_features(df: DataFrame) -> DataFrame:
    """Log odds and raw implied probability from ``max(win_odds, 1.01)``; NULL odds stay NULL."""
    o = F.when(F.col("win_odds").isNotNull(), F.greatest(F.col("win_odds"), F.lit(1.01)))
    return df.withColumns({"log_win_odds": F.log(o), "mkt_implied_raw": 1.0 / o})


def favourite_rank(df: DataFrame) -> DataFrame:
    """1 + number of runners of the race with strictly shorter odds; NULL odds get NULL."""
    ranked = F.rank().over(Window.partitionBy("race_id").orderBy(F.asc_nulls_last("win_odds")))
    return df.withColumn("mkt_fav_rank", F.when(F.col("win_odds").isNotNull(), ranked).cast("long"))


def debut_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("is_debut", (F.col("horse_runs") == 0).cast("int"))


def feature_inputs(table: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The columns of a runner table that features need, and ``keep``; its rows are numbered for the histories."""
    needed = set(HISTORY_INPUTS) | {
        "draw", "field_size", "actual_weight", "distance", "horse_age", "horse_rating",
        *CATEGORICAL_FEATURES, "win_odds", COPY, *(keep or []),
    }
    return with_copy_number(table.select(*[c for c in table.columns if c in needed]))


def feature_frame(
    table: DataFrame,
    history: str = "row",
    include_market: bool = False,
    drop_no_history: bool = False,
    keep: list[str] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Features per runner row, zero-filled, with ``y`` and any ``keep`` columns passed through.

    The input is narrowed to the columns the features need before the three
    entity shuffles, which have ``tasks`` tasks each if given.
    """
    keep = list(keep or [])
    feats = (
        feature_inputs(table, keep).transform(lambda d: all_history(d, mode=history, tasks=tasks))
        .transform(debut_flag)
        .transform(draw_norm)
        .transform(field_relative)
        .transform(distance_flags)
    )
    numeric = list(NUMERIC_FEATURES)
    if include_market:
        feats = feats.transform(market_features).transform(favourite_rank)
        numeric += MARKET_FEATURES
    if drop_no_history:
        feats = feats.filter(F.col("is_debut") == 0)
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numeric}
    filled["y"] = F.coalesce(F.col("won"), F.lit(0)).cast("int")
    feats = feats.withColumns(filled)
    fixed = ["race_id", "horse_no", "horse_id", "date", *numeric, *CATEGORICAL_FEATURES, "y"]
    return feats.select(*fixed, *[c for c in keep if c not in fixed])


def feature_matrix(
    table: DataFrame, history: str = "row", include_market: bool = False, drop_no_history: bool = False
) -> DataFrame:
    """The model-ready table: numeric features, categorical attributes and the label ``y``."""
    return feature_frame(table, history, include_market, drop_no_history)


def categorical_text(c: str) -> Column:
    return F.col(c).cast("string")


def fit_category_indexers(train: DataFrame, columns: list[str] | None = None):
    """Fit one ``StringIndexer`` per categorical column on training rows.

    Vocabularies are sorted ascending by code point; NULL or unseen values map
    to the vocabulary size.
    """
    columns = CATEGORICAL_FEATURES if columns is None else columns
    prepared = train.select(*[categorical_text(c).alias(f"{c}_text") for c in columns])
    indexer = StringIndexer(
        inputCols=[f"{c}_text" for c in columns],
        outputCols=[f"{c}_idx" for c in columns],
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return indexer.fit(prepared)


def apply_category_indexers(model, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = CATEGORICAL_FEATURES if columns is None else columns
    prepared = df.withColumns({f"{c}_text": categorical_text(c) for c in columns})
    out = model.transform(prepared)
    return out.withColumns({f"{c}_idx": F.col(f"{c}_idx").cast("long") for c in columns}).drop(
        *[f"{c}_text" for c in columns]
    )
