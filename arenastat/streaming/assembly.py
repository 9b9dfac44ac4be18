"""Assemble matches from their four kinds of upload as they stream in.

Uploads of one match arrive in any order and any time apart.  Keyed state holds what each match
has so far, so a micro-batch costs as much as its own rows, and no upload is read again.  State is
part of the checkpoint: after a restart it goes on where it stood.  It lives as long as its match
may still get uploads, which is for good, so use Spark's RocksDB state store on a large stream.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from arenastat.functions.json_text import parse_object
from arenastat.schemas import GENERALSTATS, PLAYERS, REPLAYINFO, TEAMGENERALSTATS
from arenastat.session import configure, scratch_path
from arenastat.sinks.store import TableStore
from arenastat.streaming.jobs import _stream, _write_batch

TEAMS_NEEDED = 2
PARTICIPANTS_NEEDED = 5

STATUS = "replayid string, has_match boolean, team_rows bigint, matched bigint, stats_only bigint, result_only bigint, complete boolean"
# finished marks the one update in which a match became complete.
UPDATE = f"{STATUS}, finished boolean"
LANDED_UPDATE = f"{UPDATE}, batch_id bigint"
# Participants are held as "team/hero".
PARTS = "has_match boolean, teams array<string>, stats array<string>, results array<string>, complete boolean"


def _parts(uploads: DataFrame, kind: str) -> DataFrame:
    """(replayid, kind, part) of each upload; kind is null where the document is no JSON object."""
    readable = parse_object(F.col("doc")).isNotNull()
    team = F.col("team").cast("string") if "team" in uploads.columns else F.lit("")
    part = F.concat_ws("/", team, "heroname") if "heroname" in uploads.columns else team
    return uploads.select("replayid", F.when(readable, F.lit(kind)).alias("kind"), part.alias("part"))


def is_complete(has_match: bool, teams: set[str], matched: set[str]) -> bool:
    """Whether the match is known and enough teams have their own row and enough participants."""
    members = Counter(who.split("/", 1)[0] for who in matched)
    return has_match and sum(members[team] >= PARTICIPANTS_NEEDED for team in teams) >= TEAMS_NEEDED


def _assemble(key: tuple, uploads: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a match's new uploads to what it has; gives its status."""
    has_match, *held, was_complete = state.get if state.exists else (False, [], [], [], False)
    teams, stats, results = map(set, held)
    for batch in uploads:
        parts = batch.groupby("kind")["part"].unique()  # leaves out null kinds
        has_match = has_match or "match" in parts
        for kind, known in (("team", teams), ("stats", stats), ("result", results)):
            known.update(parts.get(kind, ()))
    complete = bool(was_complete or is_complete(has_match, teams, stats & results))
    state.update((bool(has_match), sorted(teams), sorted(stats), sorted(results), complete))
    counts = len(teams), len(stats & results), len(stats - results), len(results - stats)
    yield pd.DataFrame([(*key, has_match, *counts, complete, complete and not was_complete)], columns=[c.split()[0] for c in UPDATE.split(", ")])


def complete_matches(store: TableStore) -> DataFrame:
    """(replayid, batch_id): each complete match once, with the micro-batch that handed it on."""
    return store.read_folder("assembly", LANDED_UPDATE).filter("finished").select("replayid", "batch_id")


def match_assembly_stream(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """What each match has and lacks once all uploads present are read; one row per replay id.

    A participant counts as matched when both its stats and its result are there.  Repeated
    uploads change nothing; a document that is no JSON object only makes its replay id known.
    Run it again with the same ``root`` to read what arrived since.  ``max_files`` limits the
    files that a micro-batch takes from each table.
    """
    configure(spark)
    store = TableStore(spark, root or scratch_path(spark, "match_assembly"))
    tables = {
        "match": ("replayinfo", REPLAYINFO),
        "team": ("teamgeneralstats", TEAMGENERALSTATS),
        "stats": ("generalstats", GENERALSTATS),
        "result": ("players", PLAYERS),
    }
    uploads = reduce(DataFrame.unionByName, (_parts(_stream(spark, base, *table, max_files), kind) for kind, table in tables.items()))
    updates = uploads.groupBy("replayid").applyInPandasWithState(_assemble, UPDATE, PARTS, "update", GroupStateTimeout.NoTimeout)
    query = (
        updates.writeStream.outputMode("update")
        .foreachBatch(lambda rows, batch_id: _write_batch(rows, f"{store.root}/assembly", batch_id))
        .option("checkpointLocation", f"{store.root}/checkpoints/assembly")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    columns = [c.split()[0] for c in STATUS.split(", ")][1:]
    latest = store.read_folder("assembly", LANDED_UPDATE).groupBy("replayid").agg(F.max_by(F.struct(*columns), "batch_id").alias("status"))
    return latest.select("replayid", "status.*")
