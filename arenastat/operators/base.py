"""The enriched metric rows every player job starts from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from arenastat.operators.enrich import (
    IDENTITY_FIELDS,
    PARTICIPANT_KEY,
    REPLAY_FIELDS,
    enrich_metric_rows,
    parse_participants,
    parse_replays,
    with_person_lists,
    with_persons,
)
from arenastat.operators.unpivot import pack_metrics, unpivot_metrics, upload_slice
from arenastat.sources.raw import RawTables

# What all rows of one player in one match share, in every player table.
PLAYER_MATCH = ["match_date", "toonhandle", "name", "mapname", "gameversion", "gametype", "heroname"]
# What a day's batches of every player table have in common.  Few tasks share a day, so it has few files.
HERO_UPLOADS = ["process_date", "heroname"]


def enriched_rows(
    raw: RawTables,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    generalstats: DataFrame | None = None,
    participants_only: bool = False,
) -> DataFrame:
    """Valid metric rows uploaded on days start..end (all days when start is None),
    joined to every parse of their replay and every participant row, with process_date.

    participants_only: one row per upload day and participant with a valid metric instead,
    without the metrics.

    The stat documents are joined whole and unpivoted last, since their metric rows take many
    times the room.
    """
    stats, replays, people = _parsed(raw, start, end, generalstats)
    if participants_only:
        metrics = unpivot_metrics(stats).select("process_date", *PARTICIPANT_KEY).distinct()
        return enrich_metric_rows(metrics, replays, people)
    # Dealt by participant, so that groupings of a participant's metrics needn't move them.
    return unpivot_metrics(stats.join(_facts(replays, people), PARTICIPANT_KEY).repartition(*PARTICIPANT_KEY))


def enriched_documents(raw: RawTables, start: dt.date | str | None = None, end: dt.date | str | None = None) -> DataFrame:
    """``enriched_rows`` with the metrics of a document in one row, as the array ``metrics``, and the
    persons of its account in another, ``persons``.

    Documents are dealt by upload day and hero, so that a day's player-day facts are summed where they are.
    """
    stats, replays, people = _parsed(raw, start, end)
    facts = with_person_lists(_facts(replays, people), raw.lookup)
    return pack_metrics(stats.join(facts, PARTICIPANT_KEY).repartition(*HERO_UPLOADS))


def person_documents(
    raw: RawTables, start: dt.date | str | None = None, end: dt.date | str | None = None, dealt_by: list[str] = PLAYER_MATCH
) -> DataFrame:
    """``enriched_documents`` as a row for each person of the account, with ``player_id`` and ``copies``.

    Documents are dealt by player and match, or by some of these columns, so that the player stats
    are summed, and folded over days, where they are.  HERO_UPLOADS suit batches that are only summed.
    """
    stats, replays, people = _parsed(raw, start, end)
    facts = with_persons(_facts(replays, people), raw.lookup)
    return pack_metrics(stats.join(facts, PARTICIPANT_KEY).repartition(*dealt_by))


def _parsed(raw: RawTables, start, end, generalstats: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stat documents of days start..end, and the parsed matches and participants they may need."""
    stats = upload_slice(raw.generalstats if generalstats is None else generalstats, start, end)
    replays, players = raw.replayinfo, raw.players
    if start is not None:  # parse only the documents of replays that these days uploaded
        uploaded = stats.select("replayid").distinct()
        replays, players = (t.join(uploaded, "replayid", "left_semi") for t in (replays, players))
    return stats, parse_replays(replays), parse_participants(players)


def _facts(replays: DataFrame, people: DataFrame) -> DataFrame:
    """Every participant row with every parse of its replay."""
    return people.select(*PARTICIPANT_KEY, *IDENTITY_FIELDS).join(replays.select("replayid", *REPLAY_FIELDS), "replayid")
