"""Table schemas, input document schemas and fixed vocabulary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# First day of the 2026 regular season; the season backfill starts here.
OPENING_DAY = dt.date(2026, 3, 26)
# Last day of the 2026 regular season.
SEASON_END = dt.date(2026, 9, 27)

# The schedule partition a range ingest reads: major-league regular season.
SPORT_ID = 1
GAME_TYPE = "R"

# Leaderboard scope defaults: season, level and game type of the files read.
LEADERBOARD_YEAR = 2026
LEADERBOARD_LEVEL = "mlb"
LEADERBOARD_GAME_TYPE = "regular"

# The four leaderboard challenge types, in the order they are pulled.
CHALLENGE_TYPES = ("batter", "batting-team", "catcher", "pitcher")

# Leaderboard columns kept after header normalisation, in table order.
LEADERBOARD_COLUMNS = (
    "entity_name",
    "team_abbr",
    "n_challenges",
    "n_overturns",
    "n_confirms",
    "rate_overturns",
    "total_vs_expected",
    "net_for",
    "net_against",
    "n_strikeouts_flip",
    "n_walks_flip",
    "n_challenges_against",
    "n_overturns_against",
    "rate_overturns_against",
)
LEADERBOARD_TEXT = ("entity_name", "team_abbr")
LEADERBOARD_COUNTS = (
    "n_challenges",
    "n_overturns",
    "n_confirms",
    "n_strikeouts_flip",
    "n_walks_flip",
    "n_challenges_against",
    "n_overturns_against",
)
LEADERBOARD_FIGURES = (
    "rate_overturns",
    "total_vs_expected",
    "net_for",
    "net_against",
    "rate_overturns_against",
)

# Cell texts that mean "no value" in a leaderboard CSV (compared after trimming).
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "null", "None")

# Challenger roles, in the report's order.
ROLES = ("batter", "catcher", "pitcher")


_LONG, _INT, _STR, _DBL, _BOOL, _DATE, _TS = (
    T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(), T.BooleanType(),
    T.DateType(), T.TimestampNTZType(),
)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


def _array(element: T.DataType) -> T.ArrayType:
    return T.ArrayType(element, True)


GAMES = _struct(
    ("game_pk", _LONG), ("game_date", _DATE), ("home_team_id", _LONG), ("away_team_id", _LONG),
    ("home_team", _STR), ("away_team", _STR), ("collected_at", _TS),
)

CHALLENGES = _struct(
    ("game_pk", _LONG), ("at_bat_index", _INT), ("pitch_index", _INT), ("game_date", _DATE),
    ("inning", _INT), ("half_inning", _STR), ("batter_id", _LONG), ("batter_name", _STR),
    ("pitcher_id", _LONG), ("pitcher_name", _STR), ("challenging_team", _LONG),
    ("challenger_id", _LONG), ("challenger_name", _STR), ("original_call", _STR),
    ("is_overturned", _BOOL), ("px", _DBL), ("pz", _DBL), ("sz_top", _DBL), ("sz_bot", _DBL),
    ("zone", _INT), ("pitch_type", _STR),
)
CHALLENGE_KEY = ("game_pk", "at_bat_index", "pitch_index")
CHALLENGE_COLUMNS = tuple(f.name for f in CHALLENGES.fields)
# The twenty fields a feed gives; game_date comes from the schedule.
EXTRACTED_COLUMNS = tuple(c for c in CHALLENGE_COLUMNS if c != "game_date")

LEADERBOARD = _struct(
    ("pulled_date", _DATE), ("challenge_type", _STR), ("entity_name", _STR), ("team_abbr", _STR),
    ("n_challenges", _INT), ("n_overturns", _INT), ("n_confirms", _INT),
    ("rate_overturns", _DBL), ("total_vs_expected", _DBL), ("net_for", _DBL),
    ("net_against", _DBL), ("n_strikeouts_flip", _INT), ("n_walks_flip", _INT),
    ("n_challenges_against", _INT), ("n_overturns_against", _INT),
    ("rate_overturns_against", _DBL),
)
LEADERBOARD_KEY = ("pulled_date", "challenge_type", "entity_name")

GAME_REJECTS = _struct(
    ("game_pk", _LONG), ("game_date", _DATE), ("n_landings", _INT), ("reason", _STR),
    ("rejected_at", _TS),
)
FEED_REJECTS = _struct(
    ("feed_id", _LONG), ("game_pk", _LONG), ("landed_at", _TS), ("reason", _STR), ("rejected_at", _TS),
)
FILE_REJECTS = _struct(
    ("file_id", _LONG), ("pulled_date", _DATE), ("challenge_type", _STR), ("reason", _STR),
    ("detail", _STR), ("rejected_at", _TS),
)

# Play-by-play document, reduced to the fields the ingest reads. Declared
# types are enforced: a value of another type makes the document invalid.
# reviewDetails and count stay raw JSON text: a review counts by its number of
# keys whatever they are, and counts are only read by a few reports.
_PERSON = _struct(("id", _LONG), ("fullName", _STR))
_DESCRIBED = _struct(("description", _STR))
_EVENT = _struct(
    ("type", _STR),
    ("index", _INT),
    ("details", _struct(("call", _DESCRIBED), ("type", _DESCRIBED))),
    ("count", _STR),
    ("pitchData", _struct(
        ("strikeZoneTop", _DBL), ("strikeZoneBottom", _DBL), ("zone", _INT),
        ("coordinates", _struct(("pX", _DBL), ("pZ", _DBL))),
    )),
    ("reviewDetails", _STR),
)
_PLAY = _struct(
    ("atBatIndex", _INT),
    ("about", _struct(("inning", _INT), ("halfInning", _STR))),
    ("matchup", _struct(("batter", _PERSON), ("pitcher", _PERSON))),
    ("count", _STR),
    ("playEvents", _array(_EVENT)),
)
FEED = _struct(("allPlays", _array(_PLAY)))
# The document's text fields alone, as raw values that keep their own types.
_RAW = T.VariantType()
_RAW_NAME = _struct(("fullName", _RAW))
_RAW_DESCRIBED = _struct(("description", _RAW))
FEED_TEXTS = _struct(("allPlays", _array(_struct(
    ("about", _struct(("halfInning", _RAW))),
    ("matchup", _struct(("batter", _RAW_NAME), ("pitcher", _RAW_NAME))),
    ("playEvents", _array(_struct(
        ("type", _RAW),
        ("details", _struct(("call", _RAW_DESCRIBED), ("type", _RAW_DESCRIBED))),
        ("reviewDetails", _struct(("player", _RAW_NAME))),
    ))),
))))
REVIEW = _struct(
    ("challengeTeamId", _LONG), ("isOverturned", _BOOL), ("player", _PERSON), ("_corrupt", _STR)
)
PITCH_COUNT = _struct(("balls", _INT), ("strikes", _INT))

# Schedule page, reduced to the listing fields.
_SIDE = _struct(("team", _struct(("id", _LONG), ("name", _STR))))
_LISTED_GAME = _struct(
    ("gamePk", _LONG),
    ("status", _struct(("detailedState", _STR))),
    ("teams", _struct(("home", _SIDE), ("away", _SIDE))),
)
SCHEDULE = _struct(("dates", _array(_struct(("date", _STR), ("games", _array(_LISTED_GAME))))))

JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt",
                "allowSingleQuotes": "false"}
