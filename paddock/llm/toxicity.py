"""Toxicity by a chain of classifiers.

Categories are predicted one after another. Each category has a linear model
over telling words of the text and the probabilities of the categories before
it. While training, those earlier probabilities come from models that did not
see the row (out-of-fold), so that a later model doesn't trust them more than it
may when scoring.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.shared import broadcast_up_to, stored
from paddock.sources.tables import read_table


@dataclass
class ChainSettings:
    #: Categories in the order of the chain; the last one decides.
    categories: tuple[str, ...] = ("quality", "toxic")
    #: Labelled documents to fit on, at most about so many; the sample is fixed by doc_id.
    max_training_rows: int = 20_000
    #: A word is an input if its log-likelihood ratio against any category reaches this: chance alone
    #: does so for about one word in a million.
    min_evidence: float = 24.0
    folds: int = 3
    penalty: float = 0.0005
    threshold: float = 0.5


@dataclass
class Chain:
    settings: ChainSettings
    vocabulary: CountVectorizerModel | None
    models: list[LogisticRegressionModel | None]


def _tokens(text: Column) -> Column:
    """Runs of letters, lower-cased, each once; an empty text has one empty token, which no vocabulary holds."""
    return F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}]+"))


def _telling_words(rows: DataFrame, settings: ChainSettings) -> list[str]:
    """Words that go with a category (or its absence) far more often than chance explains."""
    flags = [f"_{c}" for c in settings.categories]
    totals = rows.agg(F.count("*"), *[F.sum(c) for c in flags]).first()
    counts = rows.select(F.explode("_tokens").alias("word"), *flags).groupBy("word").agg(
        F.count("*").alias("n"), *[F.sum(c).alias(c) for c in flags])

    def term(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0)

    evidence = F.lit(0.0)
    for i, flag in enumerate(flags):
        have = F.col("n") / totals[0]
        yes, no = F.lit(float(totals[i + 1] or 0)), F.lit(float(totals[0] - (totals[i + 1] or 0)))
        with_yes, with_no = F.col(flag), F.col("n") - F.col(flag)
        evidence = F.greatest(evidence, term(with_yes, yes * have) + term(with_no, no * have)
                              + term(yes - with_yes, yes * (1 - have)) + term(no - with_no, no * (1 - have)))
    best = counts.withColumn("evidence", evidence).where((F.col("evidence") >= settings.min_evidence) & (F.col("word") != ""))
    return [r["word"] for r in best.orderBy(F.desc("evidence"), "word").collect()]


def _with_probability(rows: DataFrame, model: LogisticRegressionModel, before: list[str], name: str) -> DataFrame:
    inputs = VectorAssembler(inputCols=["_words", *before], outputCol="_inputs")
    scored = model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_p").transform(inputs.transform(rows))
    return scored.withColumn(name, vector_to_array("_p")[1]).drop("_inputs", "_p")


def fit_chain(docs: DataFrame, labels: DataFrame, settings: ChainSettings | None = None) -> Chain:
    """Fit the chain on labelled documents.

    ``labels`` has a doc_id and a 0/1 column per category; rows with a NULL
    among them are left out. A category of which only one class occurs has no
    model, and neither has any if no word tells them apart.
    """
    settings = settings or ChainSettings()
    names = list(settings.categories)
    known = labels.select("doc_id", *[F.col(c).cast("double").alias(f"_{c}") for c in names]).dropna()
    share = settings.max_training_rows / max(known.count(), 1)
    if share < 1:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    known = broadcast_up_to(stored(known, "labels"), 2 * settings.max_training_rows)
    rows = docs.select("doc_id", _tokens(F.col("text")).alias("_tokens")).join(known, "doc_id")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(settings.folds)).alias("_fold")
    rows = stored(rows.select("_tokens", fold, *[f"_{c}" for c in names]), "training")
    telling = _telling_words(rows, settings)
    if not telling:
        return Chain(settings, None, [None] * len(names))
    words = CountVectorizerModel.from_vocabulary(telling, inputCol="_tokens", outputCol="_words").setBinary(True)
    # The sample is bounded and each row is now a few word numbers: few partitions keep the many passes short.
    rows = words.transform(rows).drop("_tokens").coalesce(4).cache()
    models: list[LogisticRegressionModel | None] = []
    before: list[str] = []
    for i, name in enumerate(names):
        if rows.agg(F.count_distinct(f"_{name}")).first()[0] < 2:
            models.append(None)
            continue
        inputs = VectorAssembler(inputCols=["_words", *before], outputCol="_inputs")
        learner = LogisticRegression(featuresCol="_inputs", labelCol=f"_{name}", maxIter=50, regParam=settings.penalty,
                                     standardization=False)
        ready = inputs.transform(rows)
        models.append(learner.fit(ready))
        if i + 1 < len(names):
            parts = []
            for k in range(settings.folds):
                model = learner.fit(ready.where(F.col("_fold") != k))
                parts.append(_with_probability(rows.where(F.col("_fold") == k), model, before, name))
            unseen = parts[0]
            for part in parts[1:]:
                unseen = unseen.unionByName(part)
            unseen = unseen.cache()
            unseen.count()
            rows.unpersist()
            rows = unseen
            before.append(name)
    rows.unpersist()
    return Chain(settings, words, models)


def score_chain(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with a struct column _toxicity: one probability per category (NULL without a model) and ``rejected``.

    Whole texts are scored where they are read; nothing is shuffled. NULL and
    empty texts are scored as texts without known words.
    """
    settings, names = chain.settings, list(chain.settings.categories)
    columns = [F.col(f"`{c}`") for c in docs.columns]
    rows = docs.select(F.struct(*columns).alias("_row"), _tokens(F.col("text")).alias("_tokens"))
    before: list[str] = []
    if chain.vocabulary is not None:
        rows = chain.vocabulary.transform(rows)
    for name, model in zip(names, chain.models, strict=True):
        if model is None:
            rows = rows.withColumn(name, F.lit(None).cast("double"))
        else:
            rows = _with_probability(rows, model, before, name)
            before.append(name)
    rejected = F.coalesce(F.col(names[-1]) >= settings.threshold, F.lit(False)).alias("rejected")
    return rows.select("_row.*", F.struct(*names, rejected).alias("_toxicity"))


def toxicity(docs: DataFrame, labels: DataFrame, settings: ChainSettings | None = None) -> DataFrame:
    """Fit on the labelled documents and score all of them: see :func:`fit_chain` and :func:`score_chain`."""
    return score_chain(docs, fit_chain(docs, labels, settings))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: the probability of each category and whether the document is toxic."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = toxicity(docs.select("doc_id", "text"), labels)
    return found.select("doc_id", F.col("_toxicity.quality").alias("quality_probability"),
                        F.col("_toxicity.toxic").alias("toxic_probability"), F.col("_toxicity.rejected").alias("toxic"))
