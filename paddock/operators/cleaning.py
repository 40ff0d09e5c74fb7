"""Cleaning and joining the race and runner tables.

Every operator here is a narrow projection or filter, except the race
deduplication (one aggregate keyed by race) and the runner-to-race join.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.functions.columns import parse_double, parse_long, trim_ws
from paddock.schema import (
    ID_COLUMNS,
    RACE_ALIASES,
    RACE_FEED_DOUBLE,
    RACE_FEED_LONG,
    RACE_PRE_RACE,
    RUNNER_ALIASES,
    RUNNER_FEED_DOUBLE,
    RUNNER_FEED_LONG,
    TABLE_COLUMNS,
)
from paddock.session import deal

DATE_PATTERNS = [(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"), (r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", "yyyy/MM/dd")]


def canonical_columns(df: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Rename provider columns to canonical names; unmapped columns pass through.

    Names match exactly (case matters); a mapping whose source is absent is ignored.
    """
    mapping = RUNNER_ALIASES if mapping is None else mapping
    present = {src: dst for src, dst in mapping.items() if src in df.columns}
    return df.withColumnsRenamed(present) if present else df


def coerce_numeric(df: DataFrame, long_cols=None, double_cols=None) -> DataFrame:
    """Parse text columns into numbers; unparseable text becomes NULL and the row stays."""
    long_cols = RUNNER_FEED_LONG if long_cols is None else long_cols
    double_cols = RUNNER_FEED_DOUBLE if double_cols is None else double_cols
    changes: dict[str, Column] = {}
    for c in long_cols:
        if c in df.columns:
            changes[c] = parse_long(c)
    for c in double_cols:
        if c in df.columns:
            changes[c] = parse_double(c)
    return df.withColumns(changes) if changes else df


def parse_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` or ``yyyy/MM/dd`` text with a real calendar day; else NULL."""
    t = trim_ws(c)
    out = None
    for pattern, fmt in DATE_PATTERNS:
        branch = F.try_to_date(t, fmt)
        out = F.when(t.rlike(pattern), branch) if out is None else out.when(t.rlike(pattern), branch)
    return out


def parse_dates(feed: DataFrame) -> DataFrame:
    """Keep the raw race id and date text beside the parsed date."""
    return feed.select(
        F.col("raceId").alias("race_id_text"),
        F.col("date").alias("date_text"),
        parse_date("date").alias("date"),
        "received_at",
    )


def typed_table(df: DataFrame, name: str) -> DataFrame:
    """The races or runs table read as text, with the columns and types it has elsewhere.

    Provider spellings are renamed. An empty field and an unreadable number or date are NULL; other text stays exactly
    as it is. Missing columns are NULL, except ``won``, which cleaning derives; without its ids a table is an error.
    """
    df = canonical_columns(df, RACE_ALIASES | RUNNER_ALIASES)
    missing = [c for c in ID_COLUMNS[name] if c not in df.columns]
    if missing:
        raise ValueError(f"table '{name}' has no column {', '.join(missing)}")
    columns = []
    for column, kind in (part.split() for part in TABLE_COLUMNS[name].split(", ")):
        if column == "won" and column not in df.columns:
            continue
        if column not in df.columns:
            value = F.lit(None)
        elif kind == "date":
            value = parse_date(column)
        elif kind == "string":
            value = F.nullif(F.col(column), F.lit(""))
        else:
            value = F.nanvl(parse_double(column), F.lit(None).cast("double")) if kind == "double" else parse_long(column)
        columns.append(value.cast(kind).alias(column))
    return df.select(*columns)


def first_row_per_key(df: DataFrame, keys: list[str], order: list[str] | None = None) -> DataFrame:
    """One row per key: the first when the key's rows are sorted by ``order`` ascending, nulls last.

    ``order`` defaults to every column in table order, so exact copies collapse
    to one row and the choice among differing copies is deterministic. It runs
    as a grouped ``min`` over a struct that sorts NULLs last; partial
    aggregation collapses copies before the shuffle, so a key repeated very
    often costs no more than one row per map task.
    """
    order = list(df.columns) if order is None else order
    rest = [c for c in df.columns if c not in order and c not in keys]
    parts = []
    for i, c in enumerate(order):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    if rest:
        parts.append(F.struct(*[F.col(c) for c in rest]).alias("rest"))
    packed = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("_first"))
    out = []
    for c in df.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in order:
            out.append(F.col(f"_first.v{order.index(c)}").alias(c))
        else:
            out.append(F.col(f"_first.rest.{c}").alias(c))
    return packed.select(*out)


def clean_races(races: DataFrame) -> DataFrame:
    """Drop races without an id; keep one row per race (the first by all columns)."""
    kept = races.filter(F.col("race_id").isNotNull())
    return first_row_per_key(kept, ["race_id"]).select(*races.columns)


def clean_runs(runs: DataFrame) -> DataFrame:
    """Drop runner rows without a race or horse id; repeated rows are kept."""
    return runs.filter(F.col("race_id").isNotNull() & F.col("horse_id").isNotNull())


def clean_outcomes(runs: DataFrame) -> DataFrame:
    """Blank out non-positive finishing positions; derive ``won`` only when absent.

    99 (not placed) stays. A table with its own ``won`` keeps it as given.
    """
    out = runs.withColumn("result", F.when(F.col("result") > 0, F.col("result")))
    if "won" not in runs.columns:
        out = out.withColumn("won", F.when(F.col("result") == 1, 1).otherwise(0).cast("int"))
    return out


def valid_odds(c: Column | str) -> Column:
    """Decimal odds in (1, 999]; NaN, <= 1 and > 999 become NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c) & (c > 1) & (c <= 999), c)


def clean_odds(runs: DataFrame) -> DataFrame:
    changes = {c: valid_odds(c) for c in ("win_odds", "place_odds") if c in runs.columns}
    return runs.withColumns(changes)


def clean_runner_rows(runs: DataFrame) -> DataFrame:
    """``clean_runs``, then ``clean_outcomes`` and ``clean_odds``."""
    return runs.transform(clean_runs).transform(clean_outcomes).transform(clean_odds)


def runner_table(runs: DataFrame, races: DataFrame, keep_run_columns: bool = True) -> DataFrame:
    """Left-join cleaned runners to their cleaned race's pre-race columns.

    Runners of unknown races keep NULL race columns. Result and settlement
    columns of the race are never joined. The join runs on ``race_id`` and
    lets AQE choose the strategy; the race table grows with the data, so it is
    never forced into a broadcast.
    """
    race_cols = races.select("race_id", *[c for c in RACE_PRE_RACE if c in races.columns])
    joined = runs.join(race_cols, on="race_id", how="left")
    cols = runs.columns if keep_run_columns else ["race_id", "horse_no", "horse_id"]
    return joined.select(*cols, *[c for c in RACE_PRE_RACE if c in races.columns])


def with_field_size(df: DataFrame) -> DataFrame:
    """Add ``field_size``: the number of rows sharing the row's ``race_id``."""
    return df.withColumn("field_size", F.count(F.lit(1)).over(Window.partitionBy("race_id")))


def field_size(runs: DataFrame) -> DataFrame:
    """Runners per race after cleaning, repeated rows counted as often as they occur."""
    return clean_runs(runs).groupBy("race_id").agg(F.count(F.lit(1)).alias("field_size"))


def dataset_counts(table: DataFrame) -> DataFrame:
    """Distinct races and rows of the cleaned runner table."""
    return table.agg(
        F.count_distinct("race_id").alias("n_races"),
        F.count(F.lit(1)).alias("n_runs"),
    )


def load_tables(races: DataFrame, runs: DataFrame, persist: bool = True, tasks: int | None = None) -> DataFrame:
    """The cleaned runner table: cleaned runners with race columns and field size, dealt by race over ``tasks`` if given."""
    table = runner_table(deal(clean_runner_rows(runs), tasks, "race_id"), clean_races(deal(races, tasks, "race_id"))).transform(with_field_size)
    if persist:
        table = table.persist(StorageLevel.MEMORY_AND_DISK)
    return table


def clean_runner_feed(feed: DataFrame) -> DataFrame:
    """Typed, cleaned runner feed rows: renamed, parsed, keyed, outcomes and odds cleaned.

    Every version and repeated row is kept, with ``received_at`` as given.
    """
    typed = feed.transform(canonical_columns).transform(coerce_numeric)
    cleaned = typed.transform(clean_runs).transform(clean_outcomes).transform(clean_odds)
    return cleaned.select(
        "race_id", "horse_no", "horse_id", "jockey_id", "trainer_id", "draw",
        "actual_weight", "declared_weight", "win_odds", "place_odds", "result", "won",
        "finish_time", "received_at",
    )


def clean_race_feed(feed: DataFrame) -> DataFrame:
    """Typed race feed rows: renamed, numbers and dates parsed, rows without an id dropped."""
    typed = canonical_columns(feed, RACE_ALIASES)
    typed = coerce_numeric(typed, RACE_FEED_LONG, RACE_FEED_DOUBLE)
    typed = typed.withColumn("date", parse_date("date"))
    return typed.filter(F.col("race_id").isNotNull()).select(
        "race_id", "date", "venue", "race_no", "config", "surface", "distance", "going",
        "race_class", "prize", "received_at",
    )
