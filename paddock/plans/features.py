"""Jobs that build point-in-time features, the split and the leakage audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import audit, features, history
from paddock.plans.workspace import Workspace

IDS = ["race_id", "horse_no", "horse_id"]
HISTORY_COLS = ["race_id", "horse_no", "horse_id", "jockey_id", "trainer_id", "date", "won", "result"]


def _history_input(spark, data_dir):
    return Workspace.of(spark, data_dir).runner_table().select(*HISTORY_COLS)


def _career_columns(prefixes=("horse", "jockey", "trainer")):
    return [f"{p}_{s}" for p in prefixes for s in ("runs", "win_rate", "place_rate")]


def prior_career(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career runs, win and place rates of horse, jockey and trainer from all earlier rows."""
    df = history.prior_career(_history_input(spark, data_dir), mode="row")
    return df.select(*IDS, "jockey_id", "trainer_id", *_career_columns())


def prior_career_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career runs and rates from strictly earlier races only."""
    df = history.prior_career(_history_input(spark, data_dir), mode="race")
    return df.select(*IDS, "jockey_id", "trainer_id", *_career_columns())


def prior_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean won and mean finishing position over each entity's last few earlier rows."""
    df = history.prior_form(_history_input(spark, data_dir))
    return df.select(
        *IDS, "jockey_id", "trainer_id", "horse_form_win_3", "horse_form_pos_3", "jockey_form_win_20",
        "jockey_form_pos_20", "trainer_form_win_20", "trainer_form_pos_20",
    )


def days_since_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since the horse's previous row; 9999 at a debut or with an unknown date."""
    df = history.entity_history(
        _history_input(spark, data_dir), "horse_id", "horse", career=False, days_since=True
    )
    return df.select(*IDS, "horse_days_since")


def debut_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 for a horse's first row, else 0."""
    table = Workspace.of(spark, data_dir).runner_table().select(*HISTORY_COLS, "field_size")
    df = history.entity_history(table, "horse_id", "horse").transform(features.debut_flag)
    return df.select(*IDS, "field_size", "is_debut")


def draw_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Barrier draw divided by the field size."""
    table = Workspace.of(spark, data_dir).runner_table()
    return features.draw_norm(table).select(*IDS, "draw", "field_size", "draw_norm")


def field_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight and rating relative to the race mean."""
    table = Workspace.of(spark, data_dir).runner_table()
    return features.field_relative(table).select(*IDS, "weight_vs_field", "rating_vs_field")


def distance_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sprint (<= 1200 m) and route (>= 1800 m) flags."""
    table = Workspace.of(spark, data_dir).runner_table()
    return features.distance_flags(table).select(*IDS, "distance", "is_sprint", "is_route")


def market_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log odds and raw implied probability."""
    table = Workspace.of(spark, data_dir).runner_table()
    return features.market_features(table).select(*IDS, "win_odds", "log_win_odds", "mkt_implied_raw")


def favourite_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank in the race's betting market, shortest odds first."""
    table = Workspace.of(spark, data_dir).runner_table()
    return features.favourite_rank(table).select(*IDS, "win_odds", "mkt_fav_rank")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready feature table with default options (row history, no market features)."""
    ff = Workspace.of(spark, data_dir).feature_frame("row")
    return ff.select(
        *IDS, "date", *features.NUMERIC_FEATURES, *features.CATEGORICAL_FEATURES, "y"
    )


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological train/test split at the date reached by 70% of rows."""
    return Workspace.of(spark, data_dir).split_rows(0.7).select(*IDS, "date", "cut_date", "split")


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six categorical attributes indexed by their sorted training vocabulary."""
    rows = Workspace.of(spark, data_dir).split_rows(0.7)
    model = features.fit_category_indexers(rows.filter(F.col("split") == "train"))
    out = features.apply_category_indexers(model, rows)
    return out.select(*IDS, *[f"{c}_idx" for c in features.CATEGORICAL_FEATURES])


def audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role and leak verdict of every input column of the feature table; a leak is an error."""
    inputs = [c for c in feature_matrix(spark, data_dir).columns if c not in (*IDS, "date", "y")]
    audit.assert_no_leakage(inputs)
    return audit.audit_columns(spark, inputs)


def audit_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute correlation of each numeric feature with the label."""
    return audit.audit_correlation(feature_matrix(spark, data_dir))


def audit_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronology, non-emptiness and race-disjointness of the split."""
    return audit.audit_split(Workspace.of(spark, data_dir).split_rows(0.7))


def relevance_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graded relevance: field size minus finishing position, clamped to 0..31."""
    from paddock.operators.learning import relevance

    table = Workspace.of(spark, data_dir).runner_table()
    return table.select(*IDS, relevance().alias("rel"))
