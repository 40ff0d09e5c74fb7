"""Point-in-time history of horses, jockeys and trainers.

An entity's history is its rows ordered by date (nulls last), race_id,
horse_no (nulls last) and horse_id; repeated rows follow their copy number. Every value here uses only rows that come
earlier in that order (``mode="row"``) or that belong to strictly earlier races
(``mode="race"``, which never lets runners of one race see each other).

Scale design: an entity's rows meet in one window, ordered by time, unless the
entity is busy: one jockey can ride a tenth of all runs, which would be one long
task. Entities with over ``BUSY_SHARE`` of the rows are therefore split into
blocks of one day each. Running counts are computed inside a block and shifted
by an offset taken from a small table of block totals, whose own window per
entity holds at most one row per calendar day. Sliding-window form needs the
last ``w`` rows before a block; each block hands on at most ``w`` tail rows, so
the carried state is bounded by ``w * w`` values.

Where all three histories are added, each is computed on its few columns. What
is sent back to the rows are counts, which pack better than rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.session import deal

# The day number of rows without a date: after all days.
UNDATED = 2**31 - 1
# Share of all rows from which an entity is split into days; at most 1 / BUSY_SHARE entities have it.
BUSY_SHARE = 0.01
BLOCK_DATE = "_block_date"
COPY = "_copy"


def with_copy_number(df: DataFrame) -> DataFrame:
    """Number the rows of every race once, so that every entity's history has them in the same order.

    They are ordered by horse number and horse, then outcome, jockey and trainer, nulls last, and then the other columns
    by name; so repeated keys give the same history in every run. Race and number identify a row. A runner table is
    partitioned by race already, so numbering it adds no shuffle. Rows that have their numbers keep them.
    """
    if COPY in df.columns:
        return df
    row = [F.asc_nulls_last("horse_no"), F.asc("horse_id"), F.asc_nulls_last("result"), F.asc_nulls_last("won")]
    people = [c for c in ("jockey_id", "trainer_id") if c in df.columns]
    named = {"race_id", "horse_no", "horse_id", "date", "result", "won", *people}
    others = [F.asc_nulls_last(c) for c in people] + [F.asc(c) for c in sorted(set(df.columns) - named)]
    return df.withColumn(COPY, F.row_number().over(Window.partitionBy("race_id").orderBy(*row, *others, F.asc("date"))))


def _win_flag() -> Column:
    return F.coalesce((F.col("won") == 1).cast("long"), F.lit(0).cast("long"))


def _place_flag() -> Column:
    return F.coalesce(F.col("result").between(1, 3).cast("long"), F.lit(0).cast("long"))


def _busy_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row with an array per key column: all values with over ``BUSY_SHARE`` of the rows, and maybe some others."""
    found = df.select(*[F.col(k).cast("long").alias(k) for k in keys]).stat.freqItems(keys, BUSY_SHARE)
    return found.select(*[F.col(f"{k}_freqItems").alias(f"_busy_{k}") for k in keys])


def _counts(df: DataFrame, busy: DataFrame, key: str, w: int | None, mode: str, career: bool, days_since: bool,
            tasks: int | None = None) -> DataFrame:
    """Add ``_found``, a struct of what each row's entity did before: runs, wins and places when ``career``, the sums and
    numbers of the last ``w`` wins and positions, and the days since its last row when ``days_since``."""
    is_busy = F.coalesce(F.array_contains(f"_busy_{key}", F.col(key).cast("long")), F.lit(False))
    # Rows without a key have no history; they are spread by race and masked at the end.
    df = df.crossJoin(F.broadcast(busy.select(f"_busy_{key}"))).withColumns({
        "_kk": F.coalesce(F.col(key).cast("long"), F.col("race_id").cast("long"), F.lit(0).cast("long")),
        "_kn": F.col(key).isNull(),
        "_day": F.coalesce(F.unix_date(F.col("date").cast("date")), F.lit(UNDATED)),
        "_is_busy": is_busy,
    }).withColumn(BLOCK_DATE, F.when(F.col("_is_busy"), F.col("_day")).otherwise(F.lit(0))).drop(f"_busy_{key}")
    part = ["_kk", "_kn", BLOCK_DATE]
    df = deal(df, tasks, *part)
    in_order = Window.partitionBy(*part).orderBy("_day", "race_id", COPY)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    number = F.row_number().over(in_order) - 1

    local = {"_j": number}
    if career:
        local |= {"_wins": F.coalesce(F.sum(_win_flag()).over(before), F.lit(0).cast("long")),
                  "_places": F.coalesce(F.sum(_place_flag()).over(before), F.lit(0).cast("long"))}
    if w:
        slide = in_order.rowsBetween(-w, -1)
        for c in ("won", "result"):
            local |= {f"_{c}_sum": F.coalesce(F.sum(c).over(slide).cast("double"), F.lit(0.0)), f"_{c}_n": F.count(c).over(slide)}
    rows = df.withColumns(local | ({"_last_day": F.lag("_day").over(in_order)} if days_since else {}))
    if mode == "race":
        # All runners of a race know what its first one knows.
        same_race = Window.partitionBy(*part, "_day", "race_id").orderBy(COPY)
        rows = rows.withColumns({c: F.first(c).over(same_race) for c in local})

    totals = df.where("_is_busy")
    sums = [F.count(F.lit(1)).alias("_b_n"), F.sum(_win_flag()).alias("_b_wins"), F.sum(_place_flag()).alias("_b_places")]
    if w:
        totals = totals.withColumns({"_j": number, "_n_block": F.count(F.lit(1)).over(Window.partitionBy(*part))})
        tail = F.when(F.col("_j") >= F.col("_n_block") - w, F.struct("_j", "won", "result"))
        sums.append(F.array_sort(F.collect_list(tail)).alias("_b_tail"))
    by_day = Window.partitionBy("_kk", "_kn").orderBy(BLOCK_DATE)
    earlier = by_day.rowsBetween(Window.unboundedPreceding, -1)
    offsets = {f"_off_{c}": F.sum(f"_b_{c}").over(earlier) for c in ("n", "wins", "places")}
    offsets["_off_day"] = F.lag(BLOCK_DATE).over(by_day)
    if w:
        carried = F.flatten(F.collect_list("_b_tail").over(by_day.rowsBetween(-w, -1)))
        offsets["_carry"] = F.slice(carried, F.greatest(F.size(carried) - w + 1, F.lit(1)), w)
    blocks = totals.groupBy(*part).agg(*sums).withColumns(offsets).select(*part, *offsets)

    rows = rows.join(blocks, part, "left")
    has_key = ~F.col("_kn")
    found = {}
    if career:
        for name, inside, offset in (("runs", "_j", "_off_n"), ("wins", "_wins", "_off_wins"), ("places", "_places", "_off_places")):
            found[name] = F.when(has_key, F.col(inside) + F.coalesce(offset, F.lit(0))).otherwise(0).cast("long")
    if w:
        need = F.lit(w) - F.least(F.col("_j"), F.lit(w))
        rows = rows.withColumn("_carried", F.slice("_carry", F.greatest(F.size("_carry") - need + 1, F.lit(1)), need))
        for c in ("won", "result"):
            earlier_rows = F.filter(F.col(f"_carried.{c}"), F.isnotnull)
            total = F.aggregate(earlier_rows, F.lit(0.0), lambda sum_, x: sum_ + x.cast("double"))
            has_carry = F.col("_carried").isNotNull()
            found[f"{c}_sum"] = F.when(has_key, F.col(f"_{c}_sum") + F.when(has_carry, total).otherwise(0.0))
            found[f"{c}_n"] = F.when(has_key, F.col(f"_{c}_n") + F.when(has_carry, F.size(earlier_rows)).otherwise(0))
    if days_since:
        gap = F.col("_day") - F.coalesce("_last_day", "_off_day")
        found["days"] = F.when(has_key & (F.col("_day") != UNDATED), gap)
    return rows.withColumn("_found", F.struct(*[value.alias(name) for name, value in found.items()]))


def _history_columns(found: str, prefix: str, w: int | None, career: bool, days_since: bool) -> dict[str, Column]:
    """The history columns of an entity from the struct of :func:`_counts`."""
    out = {}
    if career:
        out[f"{prefix}_runs"] = F.col(f"{found}.runs")
        for rate, count in (("win_rate", "wins"), ("place_rate", "places")):
            out[f"{prefix}_{rate}"] = F.coalesce(F.try_divide(F.col(f"{found}.{count}"), F.col(f"{found}.runs")), F.lit(0.0))
    if w:
        for form, c in (("form_win", "won"), ("form_pos", "result")):
            out[f"{prefix}_{form}_{w}"] = F.try_divide(F.col(f"{found}.{c}_sum"), F.col(f"{found}.{c}_n"))
    if days_since:
        out[f"{prefix}_days_since"] = F.coalesce(F.col(f"{found}.days"), F.lit(9999)).cast("int")
    return out


def entity_history(
    df: DataFrame,
    key: str,
    prefix: str,
    form_window: int | None = None,
    mode: str = "row",
    career: bool = True,
    days_since: bool = False,
) -> DataFrame:
    """Add history columns for entity ``key`` to every row of ``df``.

    Adds ``{prefix}_runs``, ``_win_rate`` and ``_place_rate`` when ``career``;
    ``{prefix}_form_win_{w}`` and ``_form_pos_{w}`` when ``form_window`` is set;
    ``{prefix}_days_since`` when ``days_since``. Rows with a NULL key belong to
    no history: career values are 0, form is NULL, and they count for no one.
    ``df`` needs ``date``, ``race_id``, ``horse_no``, ``horse_id``, ``won``,
    ``result`` and ``key``.
    """
    if mode not in ("row", "race"):
        raise ValueError(f"unknown history mode {mode!r}; use 'row' or 'race'")
    rows = with_copy_number(df)
    found = _counts(rows, _busy_keys(df, [key]), key, form_window, mode, career, days_since)
    out = _history_columns("_found", prefix, form_window, career, days_since)
    return found.select(*df.columns, *[value.alias(name) for name, value in out.items()])


ENTITIES = [("horse_id", "horse", 3), ("jockey_id", "jockey", 20), ("trainer_id", "trainer", 20)]


def _with_histories(df: DataFrame, mode: str, career: bool = True, form: bool = True, days_since: bool = False,
                    tasks: int | None = None) -> DataFrame:
    """Add the history of horse, jockey and trainer.

    Each history is computed on the few columns that it needs. The rows and their three histories then meet by race, so
    the other columns are shuffled once and the result is partitioned by race. Each shuffle has ``tasks`` tasks if given.
    """
    if mode not in ("row", "race"):
        raise ValueError(f"unknown history mode {mode!r}; use 'row' or 'race'")
    rows = with_copy_number(df)
    cols = [c for c in df.columns if c != COPY]
    busy = _busy_keys(df, [key for key, _, _ in ENTITIES])
    parts = rows.select("race_id", COPY, F.struct(*[c for c in cols if c != "race_id"]).alias("_row"))
    out = {}
    for key, prefix, w in ENTITIES:
        options = (w if form else None, career, days_since and prefix == "horse")
        needed = rows.select(*dict.fromkeys(["race_id", COPY, "date", "won", "result", key]))
        found = _counts(needed, busy, key, options[0], mode, *options[1:], tasks)
        parts = parts.unionByName(found.select("race_id", COPY, F.col("_found").alias(f"_{prefix}")), allowMissingColumns=True)
        out |= _history_columns(f"_{prefix}", prefix, *options)
    whole = parts.repartition(*[tasks] if tasks else [], "race_id").groupBy("race_id", COPY).agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("_row", *[f"_{prefix}" for _, prefix, _ in ENTITIES])])
    return whole.select(*[F.col(c) if c == "race_id" else F.col(f"_row.{c}") for c in cols],
                        *[value.alias(name) for name, value in out.items()])


def prior_career(df: DataFrame, mode: str = "row") -> DataFrame:
    """Career runs, win rate and place rate of horse, jockey and trainer before each row."""
    return _with_histories(df, mode, form=False)


def prior_form(df: DataFrame, mode: str = "row") -> DataFrame:
    """Mean won and mean result over each entity's previous rows (3 for horses, 20 otherwise)."""
    return _with_histories(df, mode, career=False)


def all_history(df: DataFrame, mode: str = "row", tasks: int | None = None) -> DataFrame:
    """Career, form and days since the horse's last run."""
    return _with_histories(df, mode, days_since=True, tasks=tasks)
