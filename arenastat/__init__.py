"""arenastat: daily match-statistics jobs for team-game telemetry, built on Spark DataFrames.

Raw uploads (per-participant stat documents, match documents, participant documents,
team documents) are unpivoted into a long metric table, enriched with match and
identity facts, aggregated per player and per player-day, rolled into trailing
30/60/90/180-day hero statistics and win rates, and counted into ban tables.
"""

__version__ = "0.1.0"
