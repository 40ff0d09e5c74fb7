"""Jobs that narrate priced races and answer questions about them."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators import answers, narration, questions, scoring, search
from paddock.operators.ledger import value_picks as pick_values
from paddock.plans.workspace import Workspace
from paddock.session import work_path
from paddock.sources.named import open_tables, store_tables
from paddock.sources.tables import read_table, write_parquet

IDS = ["race_id", "horse_no", "horse_id"]
RUNNER_PROMPT_SYSTEM = (
    "You explain horse-race pricing. Use only the facts given; do not invent form, news or tips."
)
RACE_PROMPT_SYSTEM = "You brief a bettor on one race. Use only the facts given and mention that races are variable."
COMPARE_PROMPT_SYSTEM = "You compare named horses in one race using only the facts given."
RAG_PROMPT_SYSTEM = "You answer questions about past races using only the cited race cards."


def _priced(spark, data_dir):
    return Workspace.of(spark, data_dir).priced("row", "multiplicative")


def _routed(spark, data_dir) -> DataFrame:
    ws = Workspace.of(spark, data_dir)
    return ws._stage(
        ("routed",),
        lambda: questions.route_questions(questions.parse_questions(ws.table("questions"))).persist(
            StorageLevel.MEMORY_AND_DISK
        ),
    )


def runner_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded facts per runner with its raised flags."""
    return narration.runner_facts(_priced(spark, data_dir))


def explain_runners(spark: SparkSession, data_dir: str) -> DataFrame:
    """A plain-language explanation of every runner's price and value."""
    priced = scoring.top_signals(_priced(spark, data_dir))
    return narration.explain_runners(narration.runner_facts(priced, extra=("top_signals",)))


def race_briefings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A briefing per race: conditions, favourite, value runners and a caution."""
    return narration.race_briefings(_priced(spark, data_dir))


def route_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The route of every question and the race and horses it names."""
    return _routed(spark, data_dir).select("question_id", "route", "race_id", "horse_ids")


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """For compare questions: the named horses of the race, best model chance first."""
    routed = _routed(spark, data_dir).filter(F.col("route") == "compare")
    return narration.head_to_head(routed, _priced(spark, data_dir))


def race_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """One searchable text card per race."""
    ws = Workspace.of(spark, data_dir)
    return ws._stage(
        ("cards",),
        lambda: narration.race_cards(ws.runners_once()).persist(StorageLevel.MEMORY_AND_DISK),
    )


INDEX_NAME = "race-cards"


def store_index(spark: SparkSession, data_dir: str, root: str, name: str) -> dict[str, DataFrame]:
    """Fit the retrieval index over the race cards and store it under ``name`` in ``root``: documents, vocabulary and vectors."""
    cards = race_cards(spark, data_dir)
    base = work_path(spark, "retrieval-index")
    write_parquet(search.tfidf_vocabulary(cards), f"{base}/vocabulary")
    vocabulary = spark.read.parquet(f"{base}/vocabulary")
    write_parquet(search.tfidf_vectors(cards, vocabulary), f"{base}/vectors")
    vectors = spark.read.parquet(f"{base}/vectors")
    counts = vectors.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_terms"))
    documents = cards.join(counts, "doc_id", "left").select(
        "doc_id", "text", "meta", F.coalesce(F.col("n_terms"), F.lit(0).cast("long")).alias("n_terms")
    )
    store_tables(spark, root, name, {"documents": documents, "vocabulary": vocabulary, "vectors": vectors})
    return open_tables(spark, root, name)


def _index(spark, data_dir) -> dict:
    ws = Workspace.of(spark, data_dir)
    return ws._stage(("index",), lambda: store_index(spark, data_dir, work_path(spark, "indexes"), INDEX_NAME))


def index_prompts(spark: SparkSession, asked: DataFrame, root: str, name: str) -> DataFrame:
    """A prompt for every retrieval question in ``asked``, with the evidence that a stored index holds for it.

    ``asked`` has question_id and text. Nothing is fitted: cards, vocabulary and vectors are those stored under ``name``.
    """
    index = open_tables(spark, root, name)
    routed = questions.route_questions(questions.parse_questions(asked)).where("route = 'retrieval'").select("question_id", "text")
    routed = routed.persist(StorageLevel.MEMORY_AND_DISK)
    hits = search.search_sparse(routed.where("text IS NOT NULL"), index["vectors"], index["vocabulary"], index["documents"])
    cards = hits.join(index["documents"].select("doc_id", F.col("text").alias("card")), "doc_id")
    line = F.struct("rank", "doc_id", F.concat(F.lit("["), F.col("doc_id"), F.lit("] "), F.col("card")).alias("line"))
    found = cards.groupBy("question_id").agg(F.array_sort(F.collect_list(line)).alias("found"))
    known = F.coalesce("found", F.array().cast(found.schema["found"].dataType))
    prompt = F.concat(
        F.lit(f"{RAG_PROMPT_SYSTEM} If they don't hold the answer, say so.\n\nQUESTION: "), F.coalesce("text", F.lit("")),
        F.lit("\n\nRACE CARDS:\n"), F.array_join(F.transform(known, lambda x: x["line"]), "\n"))
    return routed.join(found, "question_id", "left").select(
        "question_id", F.transform(known, lambda x: x["doc_id"]).alias("doc_ids"), prompt.alias("prompt"), F.lit(600).alias("max_tokens"))


def stored_index_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the index, then open it by name in a session of its own and write the prompts of all retrieval questions."""
    root = work_path(spark, "indexes")
    store_index(spark, data_dir, root, INDEX_NAME)
    later = spark.newSession()
    return index_prompts(later, read_table(later, data_dir, "questions"), root, INDEX_NAME)


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retrieval vocabulary over the race cards with inverse document frequencies."""
    return search.tfidf_vocabulary(race_cards(spark, data_dir))


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every race card as a normalised TF-IDF vector."""
    cards = race_cards(spark, data_dir)
    return search.tfidf_vectors(cards, search.tfidf_vocabulary(cards))


def build_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store documents, vocabulary and vectors; return the stored documents."""
    return _index(spark, data_dir)["documents"]


def dense_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race cards embedded by a batch embedding function (a hashed bag of tokens by default)."""
    return search.dense_vectors(race_cards(spark, data_dir), search.hashed_embedding(64))


def _search_hits(spark, data_dir) -> DataFrame:
    ws = Workspace.of(spark, data_dir)

    def build():
        idx = _index(spark, data_dir)
        qs = questions.parse_questions(ws.table("questions")).filter(F.col("text").isNotNull())
        return search.search_sparse(qs.select("question_id", "text"), idx["vectors"], idx["vocabulary"],
                                    idx["documents"]).persist(StorageLevel.MEMORY_AND_DISK)

    return ws._stage(("hits",), build)


def search_sparse(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every question, the five most similar race cards by TF-IDF cosine."""
    return _search_hits(spark, data_dir)


def search_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stored embedding, its five nearest other embeddings by cosine."""
    return search.search_dense(Workspace.of(spark, data_dir).table("embeddings"))


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieved cards and scored evidence for every retrieval question."""
    routed = _routed(spark, data_dir).filter(F.col("route") == "retrieval")
    return answers.retrieve_context(routed, _search_hits(spark, data_dir), race_cards(spark, data_dir))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """An answer for every question through its route."""
    routed = _routed(spark, data_dir)
    priced = _priced(spark, data_dir)
    comparisons = narration.head_to_head(routed.filter(F.col("route") == "compare"), priced)
    briefings = narration.race_briefings(priced)
    picks = pick_values(priced, 0.05, 10)
    contexts = retrieve_context(spark, data_dir)
    return answers.answer_questions(routed, comparisons, briefings, picks, contexts)


# An unknown fact is stated as null, so that a model doesn't guess it.
NULLS_TOO = {"ignoreNullFields": "false"}


def grounded_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model prompts grounded in computed facts; nothing is sent anywhere."""
    priced = _priced(spark, data_dir)
    facts = narration.runner_facts(priced)
    runner = facts.select(
        F.lit("runner").alias("kind"),
        F.concat(F.col("race_id").cast("string"), F.lit("-"), F.col("horse_id").cast("string")).alias("subject"),
        F.lit(RUNNER_PROMPT_SYSTEM).alias("system"),
        F.concat(F.lit("Explain this runner's rating and price.\nFACTS: "), F.to_json(F.struct(*facts.columns), NULLS_TOO)).alias("prompt"),
        F.lit(250).alias("max_tokens"),
    )
    summaries = narration.race_summaries(priced)
    race = summaries.select(
        F.lit("race").alias("kind"), F.col("race_id").cast("string").alias("subject"),
        F.lit(RACE_PROMPT_SYSTEM).alias("system"),
        F.concat(F.lit("Brief this race.\nFACTS: "), F.to_json(F.struct(
            "race_id", "venue", F.date_format("date", "yyyy-MM-dd").alias("date"), "distance", "going", "race_class",
            "favourite_horse_id", "top_runners", "value_runners",
        ), NULLS_TOO)).alias("prompt"),
        F.lit(500).alias("max_tokens"),
    )
    comparisons = head_to_head(spark, data_dir)
    compare = comparisons.select(
        F.lit("compare").alias("kind"), F.col("question_id").cast("string").alias("subject"),
        F.lit(COMPARE_PROMPT_SYSTEM).alias("system"),
        F.concat(F.lit("Compare these horses.\nFACTS: "), F.to_json(F.struct("race_id", "entries"), NULLS_TOO)).alias("prompt"),
        F.lit(400).alias("max_tokens"),
    )
    asked = _routed(spark, data_dir).select("question_id", F.col("text").alias("question"))
    contexts = retrieve_context(spark, data_dir).join(asked, "question_id")
    rag = contexts.select(
        F.lit("rag").alias("kind"), F.col("question_id").cast("string").alias("subject"),
        F.lit(RAG_PROMPT_SYSTEM).alias("system"),
        F.concat(F.lit("Answer from these race cards.\nQUESTION: "), F.coalesce("question", F.lit("")),
                 F.lit("\nFACTS: "), F.to_json(F.struct("context", "evidence"), NULLS_TOO)).alias("prompt"),
        F.lit(600).alias("max_tokens"),
    )
    return runner.unionByName(race).unionByName(compare).unionByName(rag)
