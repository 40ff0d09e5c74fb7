"""Jobs that score runners with the rule model and price them against the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions import odds as fo
from paddock.operators import audit, cleaning, market, merge, scoring
from paddock.operators.market import PRICED_COLUMNS
from paddock.plans.workspace import Workspace
from paddock.session import work_path
from paddock.sources.named import open_tables, store_tables
from paddock.sources.tables import write_parquet

IDS = ["race_id", "horse_no", "horse_id"]
SIGNAL_NAMES = [n for n, _ in scoring.SIGNALS]


def _table(spark, data_dir):
    return Workspace.of(spark, data_dir).runner_table()


def _priced(spark, data_dir):
    return Workspace.of(spark, data_dir).priced("row", "multiplicative")


def signal_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule model's eleven signals standardised within each race, signed so higher is better."""
    scored = Workspace.of(spark, data_dir).rule_scores("row")
    return scored.select(*IDS, *[f"z_{n}" for n in SIGNAL_NAMES])


def rule_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted contribution of each signal and their sum ``rule_raw``."""
    scored = Workspace.of(spark, data_dir).rule_scores("row")
    return scored.select(*IDS, *[f"contrib_{n}" for n in SIGNAL_NAMES], "rule_raw")


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 percentile of the rule total within the race."""
    return Workspace.of(spark, data_dir).rule_scores("row").select(*IDS, "rule_raw", "rule_score")


def race_softmax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule totals turned into win probabilities summing to 1 per race."""
    return Workspace.of(spark, data_dir).rule_scores("row").select(*IDS, "rule_raw", "rule_prob")


def top_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three signals that moved each runner's rule score most."""
    scored = Workspace.of(spark, data_dir).rule_scores("row")
    return scoring.top_signals(scored).select(*IDS, "top_signals")


def implied_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw implied probability of every runner's win odds."""
    return _table(spark, data_dir).select(*IDS, "win_odds", fo.implied_prob("win_odds").alias("implied_prob"))


def book_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book sum, overround and priced runners per race."""
    return market.book_margin(_table(spark, data_dir))


def devig_multiplicative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin-free probabilities by proportional scaling."""
    df = market.devig_multiplicative(_table(spark, data_dir).select(*IDS, "win_odds"))
    return df.select(*IDS, "win_odds", "fair_market_prob")


def devig_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin-free probabilities by the power method, one exponent per race."""
    df = market.devig_power(_table(spark, data_dir).select(*IDS, "win_odds"))
    return df.select(*IDS, "win_odds", "k", "fallback", "fair_market_prob")


def devig_shin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margin-free probabilities by Shin's model, one parameter per race."""
    df = market.devig_shin(_table(spark, data_dir).select(*IDS, "win_odds"))
    return df.select(*IDS, "win_odds", "z", "fallback", "fair_market_prob")


def devig_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race, how far the three margin-free methods disagree at most: books where the choice matters."""
    return market.method_gaps(_table(spark, data_dir))


def _rule_rows(spark, data_dir):
    return _priced(spark, data_dir).withColumn("p", F.col("model_prob"))


def fair_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair decimal odds of the rule model's probability."""
    return _rule_rows(spark, data_dir).select(*IDS, "p", "model_fair_odds")


def expected_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge per unit staked at the quoted odds."""
    return _rule_rows(spark, data_dir).select(*IDS, "p", "win_odds", "edge")


def kelly_stake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-Kelly stake capped at 10% of bankroll."""
    return _rule_rows(spark, data_dir).select(*IDS, "p", "win_odds", "kelly_stake")


def confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-100 confidence from conviction, market agreement and experience."""
    return _priced(spark, data_dir).select(*IDS, "confidence")


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge and the five warning flags per runner."""
    return _priced(spark, data_dir).select(*IDS, "edge", *market.RISK_FLAGS)


def price_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """The priced table: every runner priced with the rule model's probability."""
    return _priced(spark, data_dir).select(*PRICED_COLUMNS)


CARD_COLUMNS = ["race_id", "date", "venue", "race_no", "horse_no", "horse_id", "win_odds", "model_prob", "fair_market_prob", "edge",
                "kelly_stake", "confidence", "is_value"]


def price_card(spark: SparkSession, data_dir: str, card_date: str, root: str) -> DataFrame:
    """Price the races dated on or after ``card_date`` from what is known before them, and store the card under its date.

    The provider's feeds are merged into the tables first. Outcomes from the card date on are hidden from everything that
    follows, so the card can't know them even where the tables do. ``root`` is a shared folder; storing the card of a date
    again replaces it.
    """
    ws = Workspace.of(spark, data_dir)
    races = merge.upsert_races(cleaning.clean_races(ws.table("races")), cleaning.clean_race_feed(ws.table("race_feed")))
    runs = merge.upsert_runners(cleaning.clean_runs(ws.table("runs")), cleaning.clean_runner_feed(ws.table("runner_feed")))
    table = cleaning.load_tables(races, runs, persist=False)
    # Written and read again: the plans that follow then start at a file instead of repeating the merge each time they read it.
    path = work_path(spark, "card-runners")
    write_parquet(audit.hide_outcomes(table, card_date), path)
    table = spark.read.parquet(path)
    priced = ws.priced_table(table).where(F.col("date") >= F.lit(card_date).cast("date"))
    numbers = table.where(F.col("date") >= F.lit(card_date).cast("date")).select("race_id", "race_no").distinct()
    store_tables(spark, root, f"card-{card_date}", {"card": priced.join(numbers, "race_id").select(*CARD_COLUMNS)})
    return open_tables(spark, root, f"card-{card_date}")["card"]


def race_day_card(spark: SparkSession, data_dir: str, card_date: str = "2019-08-21") -> DataFrame:
    """The priced card of the coming races: every runner's chance, edge and stake."""
    return price_card(spark, data_dir, card_date, work_path(spark, "race-cards"))
