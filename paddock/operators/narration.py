"""Text over tables: runner facts, explanations, race briefings, comparisons, race cards, prompts.

Every text is built by Spark string functions from rounded facts; a missing
number prints as '?'. Per-race lists are cut to a few entries by window limits
before they are gathered, so no list grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import fmt_plain, text_or_q
from paddock.operators.market import RISK_FLAGS
from paddock.operators.scoring import SIGNAL_LABELS

FLAG_TEXT = {
    "thin_edge": "thin edge",
    "longshot": "long shot",
    "low_history": "little race history",
    "model_market_divergence": "model far from market",
    "large_field": "large field",
}
VARIANCE_CAUTION = "Single races are highly variable: treat these figures as probabilities, not certainties."


def runner_facts(priced: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rounded facts per runner and the names of its raised flags, in flag order."""
    flags = F.array_compact(F.array(*[F.when(F.col(f), F.lit(f)) for f in RISK_FLAGS]))
    return priced.select(
        "race_id", "horse_no", "horse_id", F.col("draw").cast("long").alias("draw"),
        F.round("model_prob", 3).alias("model_prob"),
        F.round("fair_market_prob", 3).alias("fair_market_prob"),
        F.round("implied_prob", 3).alias("implied_prob"),
        F.round("win_odds", 3).alias("win_odds"),
        F.round("edge", 3).alias("edge"),
        F.round("confidence", 1).alias("confidence"),
        "is_value",
        flags.alias("flags"),
        *extra,
    )


def _pct(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.lit("?")).otherwise(F.format_string("%.1f%%", F.round(F.col(c) * 100.0, 1)))


def _signed(c: Column | str, decimals: int) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isNull() | F.isnan(c), F.lit("?")).otherwise(F.format_string(f"%+.{decimals}f", F.round(c, decimals)))


def explain_runners(facts: DataFrame) -> DataFrame:
    """One short explanation per runner row: price, value verdict, top signals and flags.

    ``facts`` is :func:`runner_facts` output that also carries ``top_signals``.
    """
    labels = F.create_map(*[x for k, v in SIGNAL_LABELS.items() for x in (F.lit(k), F.lit(v))])
    signal_text = F.array_join(
        F.transform(
            "top_signals",
            lambda s: F.concat(
                F.coalesce(labels[s["signal"]], s["signal"]), F.lit(" "), _signed(s["contribution"], 3)
            ),
        ),
        ", ",
    )
    flag_text = F.array_join(F.transform("flags", lambda f: F.coalesce(F.create_map(
        *[x for k, v in FLAG_TEXT.items() for x in (F.lit(k), F.lit(v))])[f], f)), ", ")
    verdict = F.when(F.col("is_value"), F.lit("Value: the price beats the model's fair odds")).otherwise(
        F.lit("No value at this price")
    )
    text = F.concat(
        F.lit("Horse "), text_or_q("horse_id"), F.lit(" (draw "), text_or_q("draw"), F.lit("): model "),
        _pct("model_prob"), F.lit(" against a fair market "), _pct("fair_market_prob"),
        F.lit(" at odds "), fmt_plain("win_odds", 2), F.lit(". "), verdict, F.lit(", edge "),
        _signed("edge", 3), F.lit(". Top signals: "),
        F.when(F.size("top_signals") > 0, signal_text).otherwise(F.lit("none")), F.lit("."),
        F.when(F.size("flags") > 0, F.concat(F.lit(" Flags: "), flag_text, F.lit("."))).otherwise(F.lit("")),
    )
    return facts.select("race_id", "horse_no", "horse_id", text.alias("explanation"))


def _race_order() -> list[Column]:
    return [F.asc_nulls_last("horse_no"), F.asc("horse_id")]


def race_summaries(priced: DataFrame, top_runners: int = 4, top_values: int = 3) -> DataFrame:
    """Per race: conditions, favourite, the top runners by model_prob and the top value runners."""
    by_prob = Window.partitionBy("race_id").orderBy(F.desc_nulls_last("model_prob"), *_race_order())
    by_edge = Window.partitionBy("race_id").orderBy(F.desc_nulls_last("edge"), *_race_order())
    ranked = priced.withColumns(
        {"_prob_rank": F.row_number().over(by_prob), "_value_rank": F.row_number().over(
            Window.partitionBy("race_id", "is_value").orderBy(F.desc_nulls_last("edge"), *_race_order()))}
    )
    del by_edge
    entry = F.struct(
        F.col("horse_id"), F.round("model_prob", 3).alias("model_prob"), F.col("win_odds"),
        F.round("edge", 3).alias("edge"), F.col("is_value"),
    )
    top = ranked.filter((F.col("_prob_rank") <= top_runners) | (F.col("is_value") & (F.col("_value_rank") <= top_values)))
    return top.groupBy("race_id").agg(
        F.min("venue").alias("venue"), F.min("date").alias("date"), F.min("distance").alias("distance"),
        F.min("going").alias("going"), F.min("race_class").alias("race_class"),
        F.max(F.when(F.col("_prob_rank") == 1, F.col("horse_id"))).alias("favourite_horse_id"),
        F.max(F.when(F.col("_prob_rank") == 1, F.col("model_prob"))).alias("favourite_prob"),
        F.array_sort(F.collect_list(F.when(F.col("_prob_rank") <= top_runners, F.struct(
            F.col("_prob_rank").alias("rank"), entry.alias("e"))))).alias("_top"),
        F.array_sort(F.collect_list(F.when(F.col("is_value") & (F.col("_value_rank") <= top_values), F.struct(
            F.col("_value_rank").alias("rank"), entry.alias("e"))))).alias("_values"),
    ).withColumns(
        {"top_runners": F.transform("_top", lambda x: x["e"]), "value_runners": F.transform("_values", lambda x: x["e"])}
    ).drop("_top", "_values")


def race_briefings(priced: DataFrame) -> DataFrame:
    """One briefing per race: conditions, the model favourite, value runners and a caution."""
    s = race_summaries(priced)
    header = F.concat(
        F.lit("Race "), text_or_q("race_id"), F.lit(" at "), text_or_q("venue"), F.lit(" on "),
        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("?")), F.lit(", "), text_or_q("distance"),
        F.lit("m, going "), text_or_q("going"), F.lit(", class "), text_or_q("race_class"), F.lit(". "),
    )
    favourite = F.concat(
        F.lit("Model favourite: horse "), text_or_q("favourite_horse_id"), F.lit(" ("), _pct("favourite_prob"),
        F.lit("). "),
    )
    value_items = F.array_join(
        F.transform("value_runners", lambda e: F.concat(
            F.lit("horse "), e["horse_id"].cast("string"), F.lit(" (edge "), _signed(e["edge"], 3),
            F.lit(", odds "), F.coalesce(F.format_string("%.2f", e["win_odds"]), F.lit("?")), F.lit(")"),
        )),
        "; ",
    )
    values = F.when(F.size("value_runners") > 0, F.concat(F.lit("Value runners: "), value_items, F.lit(". "))).otherwise(
        F.lit("No runner offers value at the current prices. ")
    )
    return s.select(
        "race_id", "favourite_horse_id",
        F.transform("value_runners", lambda e: e["horse_id"]).alias("value_horse_ids"),
        F.concat(header, favourite, values, F.lit(VARIANCE_CAUTION)).alias("briefing"),
    )


def head_to_head(compare_questions: DataFrame, priced: DataFrame) -> DataFrame:
    """For each compare question, its race's named horses by rounded model_prob, best first."""
    asks = compare_questions.select("question_id", "race_id", "horse_ids")
    rows = asks.join(priced.select("race_id", "horse_id", "model_prob", "win_odds", "edge", "is_value"), "race_id")
    rows = rows.filter(F.array_contains("horse_ids", F.col("horse_id")))
    key_prob = F.round("model_prob", 3)
    item = F.struct(
        (-F.coalesce(key_prob, F.lit(-1.0))).alias("k1"), F.col("horse_id").alias("k2"),
        F.struct(
            F.col("horse_id"), key_prob.alias("model_prob"), F.col("win_odds"), F.round("edge", 3).alias("edge"),
            F.col("is_value"),
        ).alias("e"),
    )
    grouped = rows.groupBy("question_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    out = asks.join(grouped, "question_id", "left").withColumn(
        "entries",
        F.coalesce(
            F.transform("_items", lambda x: x["e"]),
            F.array().cast("array<struct<horse_id:bigint,model_prob:double,win_odds:double,edge:double,is_value:boolean>>"),
        ),
    )
    lines = F.array_join(
        F.transform("entries", lambda e: F.concat(
            F.lit("horse "), e["horse_id"].cast("string"), F.lit(": "),
            F.when(e["model_prob"].isNull(), F.lit("?")).otherwise(F.format_string("%.1f%%", F.round(e["model_prob"] * 100, 1))),
            F.lit(" at odds "), F.coalesce(F.format_string("%.2f", e["win_odds"]), F.lit("?")),
            F.lit(", edge "), _signed(e["edge"], 3), F.when(e["is_value"], F.lit(" [value]")).otherwise(F.lit("")),
        )),
        "; ",
    )
    comparison = F.when(F.size("entries") == 0, F.concat(
        F.lit("None of the named horses run in race "), text_or_q("race_id"), F.lit(".")
    )).otherwise(F.concat(F.lit("Race "), text_or_q("race_id"), F.lit(", best model chance first: "), lines, F.lit(".")))
    return out.select("question_id", "race_id", "entries", comparison.alias("comparison"))


def race_cards(table: DataFrame) -> DataFrame:
    """One searchable card per race: conditions, field size and the first three finishers.

    Placed rows (result 1, 2 or 3) are ranked inside their race by result, horse number, horse, draw and odds, so
    even exact copies of a runner print in one fixed order; only the first three reach the per-race aggregate.
    """
    placed = F.col("result").isin(1, 2, 3)
    w = Window.partitionBy("race_id").orderBy(
        F.when(placed, 0).otherwise(1), F.asc_nulls_last("result"), F.asc_nulls_last("horse_no"),
        F.asc_nulls_last("horse_id"), F.asc_nulls_last("draw"), F.asc_nulls_last("win_odds"),
    )
    ranked = table.withColumn("_pos", F.when(placed, F.row_number().over(w)))
    item = F.concat(
        text_or_q("result"), F.lit(": horse "), text_or_q("horse_id"), F.lit(" (draw "), text_or_q("draw"),
        F.lit(", odds "), fmt_plain("win_odds", 1), F.lit(")"),
    )
    cards = ranked.withColumn("_placed", F.when(F.col("_pos") <= 3, F.struct(F.col("_pos"), item.alias("t"))))
    grouped = cards.groupBy("race_id").agg(
        F.min("venue").alias("venue"), F.min("date").alias("date"), F.min("distance").alias("distance"),
        F.min("going").alias("going"), F.min("race_class").alias("race_class"), F.count(F.lit(1)).alias("n"),
        F.array_sort(F.collect_list("_placed")).alias("_items"),
    )
    placings = F.when(F.size("_items") > 0, F.concat(F.array_join(F.transform("_items", lambda x: x["t"]), "; "), F.lit("."))).otherwise(
        F.lit("none.")
    )
    text = F.concat(
        F.lit("Race "), text_or_q("race_id"), F.lit(" at "), text_or_q("venue"), F.lit(" on "),
        F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("?")), F.lit(": "), text_or_q("distance"),
        F.lit("m, going "), text_or_q("going"), F.lit(", class "), text_or_q("race_class"), F.lit(", "),
        F.col("n").cast("string"), F.lit(" runners. Placings: "), placings,
    )
    return grouped.select(
        F.concat(F.lit("race-"), F.col("race_id").cast("string")).alias("doc_id"),
        text.alias("text"),
        F.struct("race_id", "venue", "distance", "going", "date").alias("meta"),
    )
