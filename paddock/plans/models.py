"""Jobs that fit, store, load and apply the learned models, and the learned backtest."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import audit, evaluation, learning, ledger, market, scoring
from paddock.operators.cleaning import dataset_counts
from paddock.operators.features import MARKET_FEATURES, favourite_rank, market_features
from paddock.plans.workspace import Workspace
from paddock.session import work_path
from paddock.sources.tables import write_parquet

IDS = ["race_id", "horse_no", "horse_id"]


@dataclass(frozen=True)
class Options:
    """What a learned backtest can vary.

    ``include_market`` adds log odds, implied probability and favourite rank to
    the model inputs; ``train_frac`` is the share of rows before the test period.
    """

    objective: str = "ranking"
    include_market: bool = False
    devig_method: str = "multiplicative"
    edge_threshold: float = 0.05
    train_frac: float = 0.7

    def __post_init__(self):
        if self.objective not in ("ranking", "classification"):
            raise ValueError(f"unknown objective {self.objective!r}; choose ranking or classification")
        if self.devig_method not in market.METHODS:
            raise ValueError(f"unknown de-vig method {self.devig_method!r}; choose one of {', '.join(market.METHODS)}")

    @property
    def fit(self) -> tuple:
        """The options that change the fitted model."""
        return self.objective, self.include_market, self.train_frac


DEFAULT = Options()


def _split_features(spark, data_dir, options: Options = DEFAULT) -> DataFrame:
    """Features with race history on all rows, marked train or test by the time split."""
    ws = Workspace.of(spark, data_dir)

    def build():
        feats = ws.feature_frame("race")
        if options.include_market:
            feats = feats.transform(market_features).transform(favourite_rank).fillna(0, MARKET_FEATURES)
        cut = audit.cut_date_frame(ws.feature_inputs(), options.train_frac).persist(StorageLevel.MEMORY_AND_DISK)
        split = F.when(F.col("date").isNull() | F.col("cut_date").isNull(), F.lit(None).cast("string")).when(
            F.col("date") < F.col("cut_date"), "train").otherwise("test")
        rows = feats.crossJoin(F.broadcast(cut)).withColumn("split", split).withColumn(
            "rel", learning.relevance("field_size", "result")
        )
        # Without market features this is a projection of the persisted feature table, not worth a second copy.
        return rows.persist(StorageLevel.MEMORY_AND_DISK) if options.include_market else rows

    return ws._stage(("split_features", options.include_market, options.train_frac), build)


def _train(spark, data_dir, options: Options = DEFAULT):
    return _split_features(spark, data_dir, options).filter(F.col("split") == "train")


def _test(spark, data_dir, options: Options = DEFAULT):
    return _split_features(spark, data_dir, options).filter(F.col("split") == "test")


def fitted_model(spark: SparkSession, data_dir: str, options: Options = DEFAULT) -> learning.RaceRanker | learning.WinClassifier:
    """The model fitted on this folder's training rows (once per session and set of options)."""
    kind = learning.RaceRanker if options.objective == "ranking" else learning.WinClassifier
    extra = tuple(MARKET_FEATURES) if options.include_market else ()
    return Workspace.of(spark, data_dir)._stage(
        ("model", *options.fit), lambda: kind(extra_inputs=extra).fit(_train(spark, data_dir, options)))


def ranker(spark: SparkSession, data_dir: str) -> learning.RaceRanker:
    return fitted_model(spark, data_dir)


def classifier(spark: SparkSession, data_dir: str) -> learning.WinClassifier:
    return fitted_model(spark, data_dir, Options("classification"))


def fit_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """LambdaRank boosted trees fitted on training rows; scores of the test rows."""
    return ranker(spark, data_dir).score(_test(spark, data_dir)).select(*IDS, "score")


def fit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted win classifier fitted on training rows; win probabilities of the test rows."""
    return classifier(spark, data_dir).score(_test(spark, data_dir)).select(*IDS, "p_win")


def _win_probs(spark, data_dir, options: Options = DEFAULT) -> DataFrame:
    """Test rows with the model's win probability, summing to 1 per race."""
    by_race = learning.softmax_by_race if options.objective == "ranking" else learning.normalise_by_race
    return Workspace.of(spark, data_dir)._stage(("win_probs", *options.fit), lambda: by_race(
        fitted_model(spark, data_dir, options).score(_test(spark, data_dir, options))
    ).persist(StorageLevel.MEMORY_AND_DISK))


def predict_win_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranker scores turned into win probabilities summing to 1 per race."""
    return _win_probs(spark, data_dir).select(*IDS, "model_prob")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the ranker's split importance per model input."""
    return ranker(spark, data_dir).feature_importance(spark)


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the fitted ranker, load it back and score the test rows with the loaded copy."""
    path = work_path(spark, "ranker-model")
    ranker(spark, data_dir).save(path)
    loaded = learning.RaceRanker.load(path)
    return learning.softmax_by_race(loaded.score(_test(spark, data_dir))).select(*IDS, "model_prob")


def _priced(spark, data_dir, options: Options, path: str) -> DataFrame:
    """The test rows priced with the model's probabilities, stored under ``path``."""
    probs = _win_probs(spark, data_dir, options).withColumns({"draw": F.col("draw_raw"), "distance": F.col("distance_raw")})
    write_parquet(market.price_races(probs, prob_col="model_prob", method=options.devig_method, keep=["won"]), path)
    return spark.read.parquet(path)


def _split_sizes(spark, data_dir, options: Options) -> DataFrame:
    return _split_features(spark, data_dir, options).agg(
        F.count(F.when(F.col("split") == "train", 1)).alias("n_train"),
        F.count(F.when(F.col("split") == "test", 1)).alias("n_test"),
    )


def learned_backtest(spark: SparkSession, data_dir: str, options: Options = DEFAULT) -> DataFrame:
    """Load, features, split, fit, score, price, evaluate and compare strategies; one summary row."""
    base = work_path(spark, "learned-backtest")
    fitted_model(spark, data_dir, options).save(f"{base}/model")
    priced = _priced(spark, data_dir, options, f"{base}/priced")
    bets = ledger.all_bets(priced, options.edge_threshold)
    write_parquet(ledger.compare_strategies(ledger.strategy_summary(ledger.settle_bets(bets))), f"{base}/comparison")
    return (
        dataset_counts(Workspace.of(spark, data_dir).feature_inputs())
        .crossJoin(_split_sizes(spark, data_dir, options))
        .withColumn("objective", F.lit(options.objective))
        .crossJoin(evaluation.ranking_metrics(priced))
        .crossJoin(evaluation.probability_metrics(priced).drop("n_rows"))
    )


def learned_backtest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned backtest with the boosted classifier; its row stacks under the ranker's."""
    return learned_backtest(spark, data_dir, Options("classification"))


def backtest_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each option of the learned backtest changes: the default run and one run per changed option."""
    changes = {"objective": "classification", "include_market": True, "devig_method": "shin",
               "edge_threshold": 0.07, "train_frac": 0.8}
    runs = {"default": DEFAULT} | {name: replace(DEFAULT, **{name: value}) for name, value in changes.items()}
    base = work_path(spark, "backtest-options")
    rows = []
    for name, options in runs.items():
        priced = _priced(spark, data_dir, options, f"{base}/{name}")
        value = ledger.settle_bets(ledger.bets_value_flat(priced, options.edge_threshold)).agg(
            F.count(F.lit(1)).alias("value_bets"), F.coalesce(F.sum("profit"), F.lit(0.0)).alias("value_profit"))
        rows.append(
            _split_sizes(spark, data_dir, options)
            .withColumns({"run": F.lit(name)} | {k: F.lit(v) for k, v in asdict(options).items()})
            .crossJoin(evaluation.ranking_metrics(priced))
            .crossJoin(evaluation.probability_metrics(priced))
            .crossJoin(value)
            .crossJoin(priced.agg(F.count_if("model_market_divergence").alias("divergent")))
            .select("run", *asdict(options), "n_train", "n_test", "races_scored", "top1_hit_rate", "log_loss",
                    "value_bets", "value_profit", "divergent"))
    return reduce(DataFrame.unionByName, rows)


def calibrate_win_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule model's test-period win probabilities corrected with the outcomes of the training period.

    The log loss before and after is written beside the result.
    """
    rows = scoring.score_rules(_split_features(spark, data_dir)).withColumn("rule_prob", F.round("rule_prob", 9))
    calibrated = learning.calibrate(rows.where("split = 'train'"), rows.where("split = 'test'"), "rule_prob")
    base = work_path(spark, "calibration")
    write_parquet(calibrated.select(*IDS, "rule_prob", "calibrated_prob", "won"), f"{base}/rows")
    calibrated = spark.read.parquet(f"{base}/rows")
    losses = [evaluation.probability_metrics(calibrated, c).select(F.lit(c).alias("forecast"), "log_loss")
              for c in ("rule_prob", "calibrated_prob")]
    write_parquet(reduce(DataFrame.unionByName, losses), f"{base}/log_loss")
    return calibrated.drop("won")


def _fold_summary(priced: DataFrame) -> DataFrame:
    """Ranking metrics, log loss and returns of three strategies on one fold's priced test rows."""
    returns = ledger.strategy_summary(ledger.settle_bets(ledger.all_bets(priced))).agg(*[
        F.max(F.when((F.col("strategy") == name) & (F.col("staked") > 0), F.col("profit") / F.col("staked"))).alias(column)
        for name, column in (("model_top_flat", "model_top_roi"), ("value_flat", "value_flat_roi"), ("market_favourite", "favourite_roi"))])
    ranking = evaluation.ranking_metrics(priced).select("races_scored", "top1_hit_rate", "mean_reciprocal_rank")
    return ranking.crossJoin(evaluation.probability_metrics(priced).select("log_loss")).crossJoin(returns)


def walk_forward_backtest(spark: SparkSession, data_dir: str, rounds: int = 12) -> DataFrame:
    """One row per calendar year after the first: a ranker of ``rounds`` trees fitted on all earlier years, tested and bet on that year.

    Features are built once; they look back only, so later years can't reach earlier folds. The priced test rows of all
    folds are written beside the result, one folder per year.
    """
    rows = Workspace.of(spark, data_dir).feature_frame("race").where("date IS NOT NULL")
    rows = rows.withColumns({"rel": learning.relevance("field_size", "result"), "year": F.year("date")})
    sizes = {r["year"]: r["n"] for r in rows.groupBy("year").agg(F.count(F.lit(1)).alias("n")).orderBy("year").collect()}
    base, folds = work_path(spark, "walk-forward"), []
    for year in list(sizes)[1:]:
        model = learning.RaceRanker(rounds=rounds).fit(rows.where(F.col("year") < year))
        probs = learning.softmax_by_race(model.score(rows.where(F.col("year") == year)))
        probs = probs.withColumns({"draw": F.col("draw_raw"), "distance": F.col("distance_raw")})
        write_parquet(market.price_races(probs, prob_col="model_prob", method="multiplicative", keep=["won"]), f"{base}/test_year={year}")
        earlier = sum(n for y, n in sizes.items() if y < year)
        counts = spark.range(1).select(F.lit(year).alias("test_year"), F.lit(earlier).cast("long").alias("n_train"), F.lit(sizes[year]).cast("long").alias("n_test"))
        folds.append(counts.crossJoin(_fold_summary(spark.read.parquet(f"{base}/test_year={year}"))))
    return reduce(DataFrame.unionByName, folds) if folds else spark.createDataFrame([], WALK_FORWARD)


WALK_FORWARD = ("test_year int, n_train long, n_test long, races_scored long, top1_hit_rate double, mean_reciprocal_rank double, "
                "log_loss double, model_top_roi double, value_flat_roi double, favourite_roi double")
