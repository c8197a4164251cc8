"""Declared schemas of the raw tables and the JSON fields each endpoint maps.

Every table is read with its declared ``StructType``; nothing is inferred.
The field maps drive both document validation and flattening, so the two can
never disagree about which fields a load reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


MATCH_RECORDS = _struct(
    ("id", L), ("competition_code", S), ("competition_name", S), ("season_id", L),
    ("season_start_date", D), ("season_end_date", D), ("utc_date", TS), ("status", S),
    ("matchday", I), ("stage", S), ("group_name", S), ("home_team_id", L), ("home_team_name", S),
    ("away_team_id", L), ("away_team_name", S), ("home_score", I), ("away_score", I),
    ("winner", S), ("raw_payload", S), ("extracted_at", TS),
)

TEAM_RECORDS = _struct(
    ("id", L), ("competition_code", S), ("name", S), ("short_name", S), ("tla", S),
    ("crest_url", S), ("address", S), ("website", S), ("founded", I), ("club_colors", S),
    ("venue", S), ("raw_payload", S), ("extracted_at", TS),
)

STANDING_RECORDS = _struct(
    ("id", L), ("competition_code", S), ("season_id", L), ("stage", S), ("group_name", S),
    ("position", I), ("team_id", L), ("team_name", S), ("played_games", I), ("won", I),
    ("draw", I), ("lost", I), ("points", I), ("goals_for", I), ("goals_against", I),
    ("goal_difference", I), ("raw_payload", S), ("extracted_at", TS),
)

SCORER_RECORDS = _struct(
    ("id", L), ("competition_code", S), ("season_id", L), ("player_id", L), ("player_name", S),
    ("player_nationality", S), ("team_id", L), ("team_name", S), ("goals", I), ("assists", I),
    ("penalties", I), ("raw_payload", S), ("extracted_at", TS),
)

LOAD_AUDIT = _struct(
    ("id", L), ("competition_code", S), ("endpoint", S), ("records_loaded", I), ("status", S),
    ("error_message", S), ("extracted_at", TS),
)

SNAPSHOT_FILES = _struct(
    ("file_path", S), ("competition_code", S), ("extraction_date", D), ("endpoint", S),
    ("fetched_at", TS), ("landed_at", TS), ("body", S),
)

# The columns that later documents update; all others keep the values of a row's first load.
MATCH_UPDATE_COLS = ["status", "home_score", "away_score", "winner", "raw_payload"]
TEAM_UPDATE_COLS = ["name", "raw_payload"]

# The load that brought a value, where loads apply one after the other.
LOADED = _struct(("number", L))

# Where in the landed documents a value stands: later documents, then later elements, win.
OBSERVED = _struct(("extraction_date", D), ("fetched_at", TS), ("file_path", S), ("position", I))

# Matches merged from documents in any order, with the places of their frozen and of their updated values. Both are NULL
# on rows that no document has touched, and the first also where the values were there before any document.
STREAMED_MATCHES = T.StructType([*MATCH_RECORDS.fields, T.StructField("first_seen", OBSERVED),
                                 T.StructField("last_seen", OBSERVED)])

# Storage names of the tables below a root folder, and their schemas.
TABLES = {
    "match_records": MATCH_RECORDS,
    "team_records": TEAM_RECORDS,
    "standing_records": STANDING_RECORDS,
    "scorer_records": SCORER_RECORDS,
    "load_audit": LOAD_AUDIT,
    "snapshot_files": SNAPSHOT_FILES,
    "streamed_matches": STREAMED_MATCHES,
}

# The five raw tables by their logical names.
RAW_TABLE_NAMES = {
    "matches": "match_records",
    "teams": "team_records",
    "standings": "standing_records",
    "scorers": "scorer_records",
    "extraction_log": "load_audit",
}

# Endpoints in the order a load applies them within one competition.
ENDPOINTS = ["matches", "teams", "standings", "scorers"]

# Match status values the model tests accept.
ACCEPTED_STATUSES = ["SCHEDULED", "LIVE", "IN_PLAY", "PAUSED", "FINISHED", "POSTPONED",
                     "CANCELLED", "SUSPENDED", "TIMED"]
ACCEPTED_RESULTS = ["WIN", "DRAW", "LOSS"]


@dataclass(frozen=True)
class Field:
    """One mapped JSON field: target column, path inside the element, kind, length limit."""

    column: str
    path: str
    kind: str  # long, int, text, date, timestamp
    limit: int | None = None
    zero_fill: bool = False


# The list key and element fields each endpoint maps. Paths are relative to the
# list element; standings entries are relative to a group's table entry, with
# the group fields listed separately.
MATCH_FIELDS = [
    Field("id", "$.id", "long"),
    Field("competition_name", "$.competition.name", "text", 100),
    Field("season_id", "$.season.id", "long"),
    Field("season_start_date", "$.season.startDate", "date"),
    Field("season_end_date", "$.season.endDate", "date"),
    Field("utc_date", "$.utcDate", "timestamp"),
    Field("status", "$.status", "text", 30),
    Field("matchday", "$.matchday", "int"),
    Field("stage", "$.stage", "text", 50),
    Field("group_name", "$.group", "text", 50),
    Field("home_team_id", "$.homeTeam.id", "long"),
    Field("home_team_name", "$.homeTeam.name", "text", 100),
    Field("away_team_id", "$.awayTeam.id", "long"),
    Field("away_team_name", "$.awayTeam.name", "text", 100),
    Field("home_score", "$.score.fullTime.home", "int"),
    Field("away_score", "$.score.fullTime.away", "int"),
    Field("winner", "$.score.winner", "text", 20),
]

TEAM_FIELDS = [
    Field("id", "$.id", "long"),
    Field("name", "$.name", "text", 100),
    Field("short_name", "$.shortName", "text", 50),
    Field("tla", "$.tla", "text", 10),
    Field("crest_url", "$.crest", "text"),
    Field("address", "$.address", "text"),
    Field("website", "$.website", "text"),
    Field("founded", "$.founded", "int"),
    Field("club_colors", "$.clubColors", "text", 100),
    Field("venue", "$.venue", "text", 100),
]

STANDING_GROUP_FIELDS = [
    Field("stage", "$.stage", "text", 50),
    Field("group_name", "$.group", "text", 50),
]

STANDING_ENTRY_FIELDS = [
    Field("position", "$.position", "int"),
    Field("team_id", "$.team.id", "long"),
    Field("team_name", "$.team.name", "text", 100),
    Field("played_games", "$.playedGames", "int"),
    Field("won", "$.won", "int"),
    Field("draw", "$.draw", "int"),
    Field("lost", "$.lost", "int"),
    Field("points", "$.points", "int"),
    Field("goals_for", "$.goalsFor", "int"),
    Field("goals_against", "$.goalsAgainst", "int"),
    Field("goal_difference", "$.goalDifference", "int"),
]

SCORER_FIELDS = [
    Field("player_id", "$.player.id", "long"),
    Field("player_name", "$.player.name", "text", 100),
    Field("player_nationality", "$.player.nationality", "text", 100),
    Field("team_id", "$.team.id", "long"),
    Field("team_name", "$.team.name", "text", 100),
    Field("goals", "$.goals", "int", zero_fill=True),
    Field("assists", "$.assists", "int", zero_fill=True),
    Field("penalties", "$.penalties", "int", zero_fill=True),
]

# Envelope field read by standings and scorers documents.
ENVELOPE_SEASON = Field("season_id", "$.season.id", "long")

LIST_KEYS = {"matches": "$.matches", "teams": "$.teams", "standings": "$.standings",
             "scorers": "$.scorers"}
