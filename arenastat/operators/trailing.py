"""Trailing 30/60/90/180-day hero statistics and win rates.

A published row is in window N when the date of (match_date - 7 hours), taken as
midnight, lies between ``as_of + 7 hours - N days`` and ``as_of + 7 hours``, both ends
included.  Because the left side is always a midnight, the test reduces to comparing
one date column against per-window date bounds worked out once on the driver; the
date column is computed once per row and every window is a conditional sum in one
aggregation (map-side partial aggregation absorbs hot heroes and maps).

Groups with no row in any window still get a row of zeros, so no date pre-filter is
applied before grouping.

The statistics also take day sums (``hero_day_sums``, ``winrate_day_sums``) in place of the
published rows.  These are kept beside the table, so that a snapshot needn't read all players.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arenastat.functions.rounding import ratio_half_up_2
from arenastat.functions.timeparse import as_timestamp

WINDOWS = (30, 60, 90, 180)
SHIFT = dt.timedelta(hours=7)

HERO_STATS_KEY = ["heroname", "mapname", "metric"]
WINRATE_KEY = ["toonhandle", "heroname", "mapname", "game_type", "gameversion"]


def window_day_bounds(as_of: dt.datetime | dt.date | str, days: int) -> tuple[dt.date, dt.date]:
    """First and last shifted match day inside the ``days``-long window ending at ``as_of``."""
    hi = as_timestamp(as_of) + SHIFT
    lo = hi - dt.timedelta(days=days)
    first = lo.date() if lo.time() == dt.time() else lo.date() + dt.timedelta(days=1)
    return first, hi.date()


def shifted_day(match_date: Column) -> Column:
    """Date of ``match_date - 7 hours``."""
    return F.to_date(match_date - F.expr("INTERVAL 7 HOURS"))


def in_window(day: Column, as_of, days: int) -> Column:
    """Boolean: the shifted day lies in the window; NULL day gives False."""
    first, last = window_day_bounds(as_of, days)
    return F.coalesce(day.between(F.lit(first), F.lit(last)), F.lit(False))


def _day_sums(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Value and number of the rows of each key, shifted day and match month."""
    day, month = shifted_day(F.col("match_date")).alias("day"), F.date_format("match_date", "yyyy-MM").alias("month")
    return rows.groupBy(*keys, day, month).agg(F.sum(F.coalesce("value", F.lit(0))).alias("value"), F.count(F.lit(1)).alias("day_rows"))


def hero_day_sums(table: DataFrame) -> DataFrame:
    """What ``hero_trailing_stats`` needs of the published player stats."""
    return _day_sums(table, HERO_STATS_KEY)


def winrate_day_sums(table: DataFrame) -> DataFrame:
    """What ``player_trailing_winrates`` needs of the published player stats."""
    return _day_sums(table.filter("metric = 'match_won'"), ["toonhandle", "heroname", "mapname", "gametype", "gameversion", "metric"])


def _window_sums(rows: DataFrame, keys: list[str], as_of, windows, value_name: str, count_name: str):
    """Sums and row counts per window, of published rows or of day sums."""
    summed = "day_rows" in rows.columns
    day = F.col("_day")
    known = ["day_rows", F.col("day").alias("_day")] if summed else [shifted_day(F.col("match_date")).alias("_day")]
    staged = rows.select(*keys, "value", *known)
    aggs = []
    for n in windows:
        hit = in_window(day, as_of, n)
        count = F.sum(F.when(hit, F.col("day_rows")).otherwise(0)) if summed else F.count_if(hit)
        aggs.append(F.sum(F.when(hit, F.coalesce(F.col("value"), F.lit(0))).otherwise(0)).cast("bigint").alias(f"{value_name}_l{n}"))
        aggs.append(count.cast("bigint").alias(f"{count_name}_l{n}"))
    return staged.groupBy(*keys).agg(*aggs)


def hero_trailing_stats(table: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Per hero, map and metric: metric_lN, games_lN (table rows) and mpg_lN per window."""
    keyed = table.filter(
        F.col("heroname").isNotNull() & F.col("mapname").isNotNull() & F.col("metric").isNotNull()
    )
    sums = _window_sums(keyed, HERO_STATS_KEY, as_of, windows, "metric", "games")
    return sums.select(
        *HERO_STATS_KEY,
        *[ratio_half_up_2(F.col(f"metric_l{n}"), F.col(f"games_l{n}")).alias(f"mpg_l{n}") for n in windows],
        *[F.col(f"games_l{n}") for n in windows],
        *[F.col(f"metric_l{n}") for n in windows],
    )


def player_trailing_winrates(table: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Per account, hero, map, game type and version: wins, games and win rate per window."""
    won = table.filter(
        (F.col("metric") == "match_won")
        & F.col("toonhandle").isNotNull()
        & F.col("heroname").isNotNull()
        & F.col("mapname").isNotNull()
        & F.col("gametype").isNotNull()
    ).withColumnRenamed("gametype", "game_type")
    sums = _window_sums(won, WINRATE_KEY, as_of, windows, "wins", "games")
    return sums.select(
        *WINRATE_KEY,
        *[ratio_half_up_2(F.col(f"wins_l{n}"), F.col(f"games_l{n}")).alias(f"winrate_l{n}") for n in windows],
        *[F.col(f"games_l{n}") for n in windows],
        *[F.col(f"wins_l{n}") for n in windows],
    )


def player_hero_trailing_stats(table: DataFrame, as_of) -> DataFrame:
    """Per account, hero and metric: totals and table-row counts over 30 and 90 days."""
    keys = ["toonhandle", "heroname", "metric"]
    keyed = table.filter(
        F.col("toonhandle").isNotNull() & F.col("heroname").isNotNull() & F.col("metric").isNotNull()
    )
    sums = _window_sums(keyed, keys, as_of, (30, 90), "total", "games")
    return sums.select(*keys, "total_l30", "games_l30", "total_l90", "games_l90")


def hero_trailing_winrates(winrates: DataFrame) -> DataFrame:
    """Per hero and map: account win rates summed over accounts, game types and versions."""
    sums = winrates.groupBy("heroname", "mapname").agg(
        *[F.sum(f"{m}_l{n}").cast("bigint").alias(f"{m}_l{n}") for n in (30, 90) for m in ("wins", "games")]
    )
    return sums.select(
        "heroname",
        "mapname",
        "wins_l30",
        "games_l30",
        ratio_half_up_2(F.col("wins_l30"), F.col("games_l30")).alias("winrate_l30"),
        "wins_l90",
        "games_l90",
        ratio_half_up_2(F.col("wins_l90"), F.col("games_l90")).alias("winrate_l90"),
    )


def top_players_per_hero(winrates: DataFrame, top: int = 10, min_games: int = 20) -> DataFrame:
    """The ``top`` accounts per hero by 90-day win rate among those with ``min_games`` games.

    The ranking window partitions by hero after the per-account aggregation, so each
    task ranks one hero's qualifying accounts, never the whole table.
    """
    per_account = (
        winrates.groupBy("heroname", "toonhandle")
        .agg(F.sum("games_l90").cast("bigint").alias("games"), F.sum("wins_l90").cast("bigint").alias("wins"))
        .filter(F.col("games") >= min_games)
        .withColumn("winrate", (F.col("wins") / F.col("games")).cast("double"))
    )
    order = Window.partitionBy("heroname").orderBy(
        F.col("winrate").desc(), F.col("games").desc(), F.col("toonhandle").asc()
    )
    return (
        per_account.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top)
        .select("heroname", F.col("rank").cast("int"), "toonhandle", "games", "wins", "winrate")
    )


def daily_series_30(batches: DataFrame, start, end) -> DataFrame:
    """The 30-day hero stats snapshot as of the end of each day start..end, in one job.

    ``batches`` are daily player stats batches, as ``player_stats_entries``.  A table row
    exists at the end of day d once some batch with process_date <= d wrote its key, and
    its value is the sum of those batches.  With as_of = d + 1 day, a row with shifted
    day s lies in the 30-day window exactly when d is in [s - 1, s + 28].

    Player rows are first summed per hero, map, metric, shifted day and upload day; a table
    row counts as a game on the first upload day that wrote its key.  Only these sums are
    copied to the days d in [max(process_date, s - 1), s + 28] within the range.  The earliest
    sum of each hero, map and metric is copied to all later days, so that a snapshot has its
    row of zeros when the window is empty.
    """
    from arenastat.functions.timeparse import as_date
    from arenastat.operators.player_stats import first_written_entries

    first, last = as_date(start), as_date(end)
    lo_probe, hi_probe = window_day_bounds(dt.datetime.combine(first, dt.time()) + dt.timedelta(days=1), 30)
    before, after = (first - lo_probe).days, (hi_probe - first).days  # window = [d - before, d + after]
    written = first_written_entries(batches.filter(F.col("process_date") <= F.lit(last)))
    sums = (
        written.select(*HERO_STATS_KEY, "process_date", shifted_day(F.col("match_date")).alias("_day"), "value", "games")
        .groupBy(*HERO_STATS_KEY, "process_date", "_day")
        .agg(F.sum("value").alias("value"), F.sum("games").alias("games"))
    )
    lo = F.greatest(F.col("process_date"), F.date_sub("_day", after), F.lit(first))
    hi = F.least(F.date_add("_day", before), F.lit(last))
    earliest = F.row_number().over(Window.partitionBy(*HERO_STATS_KEY).orderBy("process_date", "_day")) == 1
    since = F.sequence(F.greatest(F.col("process_date"), F.lit(first)), F.lit(last))
    spread = sums.select("*", lo.alias("_lo"), hi.alias("_hi"), earliest.alias("_earliest")).select(
        "*", F.explode(F.when(F.col("_earliest"), since).when(F.col("_lo") <= F.col("_hi"), F.sequence("_lo", "_hi"))).alias("as_of_day")
    )
    inside = F.col("as_of_day").between(F.col("_lo"), F.col("_hi"))
    total = lambda c: F.sum(F.when(inside, F.col(c)).otherwise(0)).cast("bigint")
    snapshots = spread.groupBy("as_of_day", *HERO_STATS_KEY).agg(total("value").alias("metric_l30"), total("games").alias("games_l30"))
    return snapshots.select(
        "as_of_day",
        *HERO_STATS_KEY,
        ratio_half_up_2(F.col("metric_l30"), F.col("games_l30")).alias("mpg_l30"),
        "games_l30",
        "metric_l30",
    )


# Reference SQL (DuckDB) for the trailing snapshots as of 2026-07-01 00:00 over the full
# player stats table.  {history} is the table's SQL.
def _window_sql(n: int) -> str:
    return (
        "CAST(CAST(match_date - INTERVAL 7 HOUR AS DATE) AS TIMESTAMP) BETWEEN "
        f"TIMESTAMP '2026-07-01 07:00:00' - INTERVAL {n} DAY AND TIMESTAMP '2026-07-01 07:00:00'"
    )


def _ratio_sql(num: str, den: str) -> str:
    return (
        f"CAST(CASE WHEN {den} = 0 THEN {num} ELSE (200 * {num}::HUGEINT + {den}) // (2 * {den}) / 100.0 END AS DECIMAL(38,2))"
    )


def hero_trailing_stats_sql(history: str) -> str:
    sums = ",\n".join(
        f"CAST(sum(CASE WHEN {_window_sql(n)} THEN coalesce(value, 0) ELSE 0 END) AS BIGINT) AS metric_l{n}, "
        f"CAST(sum(CASE WHEN {_window_sql(n)} THEN 1 ELSE 0 END) AS BIGINT) AS games_l{n}"
        for n in WINDOWS
    )
    ratios = ", ".join(f"{_ratio_sql(f'metric_l{n}', f'games_l{n}')} AS mpg_l{n}" for n in WINDOWS)
    return f"""WITH t AS ({history}),
s AS (SELECT heroname, mapname, metric, {sums} FROM t
      WHERE heroname IS NOT NULL AND mapname IS NOT NULL AND metric IS NOT NULL GROUP BY ALL)
SELECT heroname, mapname, metric, {ratios},
       {", ".join(f"games_l{n}" for n in WINDOWS)}, {", ".join(f"metric_l{n}" for n in WINDOWS)}
FROM s"""


def player_trailing_winrates_sql(history: str) -> str:
    sums = ",\n".join(
        f"CAST(sum(CASE WHEN {_window_sql(n)} THEN coalesce(value, 0) ELSE 0 END) AS BIGINT) AS wins_l{n}, "
        f"CAST(sum(CASE WHEN {_window_sql(n)} THEN 1 ELSE 0 END) AS BIGINT) AS games_l{n}"
        for n in WINDOWS
    )
    ratios = ", ".join(f"{_ratio_sql(f'wins_l{n}', f'games_l{n}')} AS winrate_l{n}" for n in WINDOWS)
    return f"""WITH t AS ({history}),
s AS (SELECT toonhandle, heroname, mapname, gametype AS game_type, gameversion, {sums} FROM t
      WHERE metric = 'match_won' AND toonhandle IS NOT NULL AND heroname IS NOT NULL
        AND mapname IS NOT NULL AND gametype IS NOT NULL GROUP BY ALL)
SELECT toonhandle, heroname, mapname, game_type, gameversion, {ratios},
       {", ".join(f"games_l{n}" for n in WINDOWS)}, {", ".join(f"wins_l{n}" for n in WINDOWS)}
FROM s"""
