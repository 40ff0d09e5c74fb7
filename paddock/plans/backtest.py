"""Jobs that evaluate the rule model and backtest betting strategies on the priced table."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import audit, evaluation, ledger, market, scoring
from paddock.plans.workspace import Workspace
from paddock.session import work_path
from paddock.sources.tables import write_parquet

EDGE_THRESHOLD = 0.05
FLAT_STAKE = 1.0
BANKROLL = 1000.0


def _priced(spark, data_dir):
    return Workspace.of(spark, data_dir).priced("row", "multiplicative")


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-1, top-3 and mean reciprocal rank of the winner under the rule model."""
    return evaluation.ranking_metrics(_priced(spark, data_dir))


def probability_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log loss and Brier score of the rule model's probabilities over runner rows."""
    return evaluation.probability_metrics(_priced(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted against observed win rate in exact deciles of predicted probability."""
    return evaluation.calibration_table(_priced(spark, data_dir))


def calibration_table_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration in approximate deciles, for inputs too large to sort exactly."""
    return evaluation.calibration_table_approx(_priced(spark, data_dir))


def bets_model_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """A flat bet on each race's top-rated runner."""
    return ledger.bets_model_top(_priced(spark, data_dir), FLAT_STAKE)


def bets_value_flat(spark: SparkSession, data_dir: str) -> DataFrame:
    """A flat bet on every runner with enough edge."""
    return ledger.bets_value_flat(_priced(spark, data_dir), EDGE_THRESHOLD, FLAT_STAKE)


def bets_value_kelly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kelly-sized bets on every runner with enough edge."""
    return ledger.bets_value_kelly(_priced(spark, data_dir), EDGE_THRESHOLD, BANKROLL)


def bets_favourite(spark: SparkSession, data_dir: str) -> DataFrame:
    """A flat bet on each race's market favourite."""
    return ledger.bets_favourite(_priced(spark, data_dir), FLAT_STAKE)


def _settled(spark, data_dir):
    ws = Workspace.of(spark, data_dir)
    return ws._stage(
        ("settled",),
        lambda: ledger.settle_bets(
            ledger.all_bets(_priced(spark, data_dir), EDGE_THRESHOLD, FLAT_STAKE, BANKROLL)
        ).persist(StorageLevel.MEMORY_AND_DISK),
    )


def settle_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns and profit of every bet of the four strategies."""
    return _settled(spark, data_dir)


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running profit per strategy, one point per bet in chronological order."""
    return ledger.equity_curve(_settled(spark, data_dir))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest fall of each strategy's equity from its running peak."""
    return ledger.max_drawdown(_settled(spark, data_dir))


def strategy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals of the four strategies."""
    return ledger.strategy_summary(_settled(spark, data_dir))


def compare_strategies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strategies side by side, rounded for reporting."""
    return ledger.compare_strategies(ledger.strategy_summary(_settled(spark, data_dir)))


def value_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-value runners across all races."""
    return ledger.value_picks(_priced(spark, data_dir), EDGE_THRESHOLD, 10)


def _test_period(spark, data_dir) -> tuple[DataFrame, DataFrame]:
    """The priced runners of the test period and the settled bets on them, both stored.

    Features use history by race on all rows; rules score only test rows (the
    split never cuts a race).
    """
    ws = Workspace.of(spark, data_dir)

    def build():
        cut = audit.cut_date_frame(ws.feature_inputs(), 0.7)
        test = ws.feature_frame("race").crossJoin(F.broadcast(cut)).filter(F.col("date") >= F.col("cut_date")).drop("cut_date")
        scored = scoring.score_rules(test).withColumns({"draw": F.col("draw_raw"), "distance": F.col("distance_raw")})
        base = work_path(spark, "rule-backtest")
        write_parquet(market.price_races(scored, prob_col="rule_prob", method="multiplicative", keep=["won"]), f"{base}/priced")
        priced = spark.read.parquet(f"{base}/priced")
        bets = ledger.all_bets(priced, EDGE_THRESHOLD, FLAT_STAKE, BANKROLL)
        write_parquet(ledger.settle_bets(bets), f"{base}/ledger")
        return priced, spark.read.parquet(f"{base}/ledger")

    return ws._stage(("test_period",), build)


def rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period strategies priced from the rule model with leak-free race history, compared and stored."""
    path = work_path(spark, "rule-backtest-comparison")
    write_parquet(ledger.compare_strategies(ledger.strategy_summary(_test_period(spark, data_dir)[1])), path)
    return spark.read.parquet(path)


def strategy_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """When an edge appeared or vanished: the rule backtest's strategies month by month."""
    priced, settled = _test_period(spark, data_dir)
    return ledger.strategy_by_month(settled, priced)


def roi_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill or luck: a 95% interval of every strategy's return in the rule backtest."""
    return ledger.roi_intervals(_test_period(spark, data_dir)[1])


def forecast_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule model against the three margin-free market forecasts, on races with full odds and one winner."""
    rows = Workspace.of(spark, data_dir).rule_scores("race").select("race_id", "win_odds", "won", F.col("rule_prob").alias("rule_model"))
    fit = rows.groupBy("race_id").agg(
        (F.count("win_odds") == F.count(F.lit(1))).alias("all_priced"), F.count_if(F.col("won") == 1).alias("winners"))
    rows = rows.join(fit.where("all_priced AND winners = 1").select("race_id"), "race_id")
    for method in market.METHODS:
        rows = market.devig(rows, method).withColumnRenamed("fair_market_prob", method)
    return evaluation.forecast_scoreboard(rows, ["rule_model", *market.METHODS])
