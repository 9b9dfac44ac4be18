"""The one-pass player-day totals equal a plain two-branch construction of the same rows.

The plain version builds every long row (raw metric rows joined to the identity map, and
per-participant outcome and duration rows joined back to their appearance facts) and
groups them; the library version pre-aggregates per appearance and multiplies by how
often each identity row is stored.  Both run over whole tables.
"""

import pytest
from pyspark.sql import functions as F

from arenastat.operators.enrich import resolve_player_ids
from arenastat.operators.outcomes import participant_outcomes
from arenastat.operators.player_stats import PLAYER_DAY_LONG_GRAIN, player_day_long
from arenastat.plans.jobs import _raw, enriched_rows
from tests.helpers import spark_rows


def player_day_long_plain(base, lookup):
    raw = resolve_player_ids(
        base.select(
            "process_date", "heroname", "mapname", "gameversion", "gametype", "toonhandle",
            "battletag", "name", "metric", "match_date", "value",
        ),
        lookup,
    )
    who = ["process_date", "replayid", "team", "heroname"]
    facts = base.select(
        *who, "mapname", "gameversion", "gametype", "toonhandle", "battletag", "name", "match_date"
    ).distinct()
    outcome_cols = [
        "process_date", "heroname", "mapname", "gameversion", "gametype", "value", "metric",
        "toonhandle", "battletag", "player_id", "name", "match_date",
    ]
    derived = (
        resolve_player_ids(participant_outcomes(base).join(facts, who), lookup)
        .select(*outcome_cols)
        .distinct()
    )
    return raw.unionByName(derived).groupBy(
        "process_date",
        *[F.to_date("match_date").alias("match_date") if c == "match_date" else F.col(c) for c in PLAYER_DAY_LONG_GRAIN],
    ).agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("games"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_player_day_long_equals_plain_construction(spark, data_dir, folder):
    raw = _raw(spark, f"{data_dir}/{folder}")
    rows = enriched_rows(raw, None, None)
    assert spark_rows(player_day_long(rows, raw.lookup)) == spark_rows(player_day_long_plain(rows, raw.lookup))
