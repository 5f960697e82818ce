"""Joining the leaderboard's names to stored challenges.

The leaderboard names players as 'Last, First' with no id; the challenge
table names them 'First Last' with an id. Names are matched on a key that
rewrites the stored name surname-first, lower-cases it and folds accented
Latin letters to their base letter; the team abbreviation breaks ties
between namesakes. Every stored spelling of an id is a candidate, so a
player whose name changed still links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import challenger_role, signed_edge_distance, surname_first

# Accented Latin letters and the base letters they fold to, position by position.
ACCENTED = "àáâãäåāăąçćčďèéêëēėęěìíîïīįıñńňòóôõöøōőřśšşťùúûüūůűųýÿžźżß"
FOLDED = "aaaaaaaaacccdeeeeeeeeiiiiiiinnnoooooooorssstuuuuuuuuyyzzzs"

PLAYER_TYPES = ("batter", "pitcher", "catcher")


def name_key(name: Column) -> Column:
    """Lower-cased, accent-folded, inner white space collapsed."""
    lowered = F.lower(F.trim(F.regexp_replace(name, r"\s+", " ")))
    return F.translate(lowered, ACCENTED, FOLDED)


def _candidates(challenges: DataFrame, teams: DataFrame, ledger: DataFrame) -> DataFrame:
    """Stored players per role, with each spelling and each team seen.

    Challengers come with the team they challenged for; batters and pitchers
    of every stored challenge with their side's team (the visitors bat in the
    top half), taken from the ledger.
    """
    def person(role: Column, who: str, team: Column, side: Column) -> Column:
        """One player of a challenge, with the team or else the game and side that tell it."""
        return F.struct(
            role.alias("role"), F.col(f"{who}_id").alias("player_id"), F.col(f"{who}_name").alias("player_name"),
            team.cast("long").alias("team_id"), F.when(side.isNotNull(), F.col("game_pk")).alias("game_pk"), side.alias("side"))

    top, none = F.col("half_inning") == F.lit("top"), F.lit(None)
    batting, fielding = (F.when(top, x).otherwise(y) for x, y in (("away", "home"), ("home", "away")))
    people = F.array(person(challenger_role(), "challenger", F.col("challenging_team"), none.cast("string")),
                     person(F.lit("batter"), "batter", none, batting),
                     person(F.lit("pitcher"), "pitcher", none, fielding))
    # One scan; a game's players are told apart before the ledger names their teams.
    seen = challenges.select(F.inline(people)).where(
        F.col("player_id").isNotNull() & F.col("player_name").isNotNull()).distinct()
    sides = ledger.select("game_pk", "home_team_id", "away_team_id")
    team = F.when(F.col("side") == "home", F.col("home_team_id")).when(F.col("side") == "away", F.col("away_team_id"))
    per = seen.join(sides, "game_pk", "left").select(
        "role", "player_id", "player_name", F.coalesce("team_id", team).alias("team_id")).distinct()
    abbr = teams.select("team_id", F.col("abbreviation").alias("team_abbr"))
    # The team dimension is one row per club: broadcast.
    return per.join(F.broadcast(abbr), "team_id", "left").select(
        "role", "player_id", "team_abbr", surname_first("player_name").alias("as_listed"),
    ).withColumn("key", name_key(F.col("as_listed")))


def leaderboard_player_link(latest: DataFrame, challenges: DataFrame, teams: DataFrame,
                            ledger: DataFrame) -> DataFrame:
    """Each player row of the latest leaderboard with the stored id it names.

    match is 'exact' (same text and team), 'team' (same folded name and
    team), 'name' (same folded name, one id), 'ambiguous' (namesakes left
    after all tie-breaks; player_id NULL) or 'none'.
    """
    board = latest.where(F.col("challenge_type").isin(*PLAYER_TYPES)).select(
        "challenge_type", "entity_name", F.col("team_abbr").alias("board_team"),
        name_key(F.col("entity_name")).alias("key"),
    )
    cands = _candidates(challenges, teams, ledger)
    pairs = board.join(
        cands, (board.challenge_type == cands.role) & (board.key == cands.key), "left"
    ).select(
        "challenge_type", "entity_name", "board_team", "player_id",
        # A missing team says nothing about the name.
        (F.coalesce((F.col("as_listed") == F.col("entity_name")).cast("int"), F.lit(0)) +
         F.coalesce((F.col("team_abbr") == F.col("board_team")).cast("int"), F.lit(0)) * 2).alias("score"),
    )
    per_id = pairs.groupBy("challenge_type", "entity_name", "board_team", "player_id").agg(
        F.max(F.coalesce(F.col("score"), F.lit(0))).alias("score"))
    best = Window.partitionBy("challenge_type", "entity_name", "board_team")
    ranked = per_id.withColumn("top", F.max("score").over(best)).where(F.col("score") == F.col("top"))
    out = ranked.groupBy("challenge_type", "entity_name", "board_team", "top").agg(
        F.count("player_id").alias("n_candidates"),
        F.min("player_id").alias("any_id"),
    )
    match = (
        F.when(F.col("n_candidates") == 0, F.lit("none"))
        .when(F.col("n_candidates") > 1, F.lit("ambiguous"))
        .when(F.col("top") == 3, F.lit("exact"))
        .when(F.col("top") >= 2, F.lit("team"))
        .otherwise(F.lit("name"))
    )
    return out.select(
        "challenge_type", "entity_name", F.col("board_team").alias("team_abbr"),
        F.when(F.col("n_candidates") == 1, F.col("any_id")).alias("player_id"),
        match.alias("match"), F.col("n_candidates").cast("int").alias("n_candidates"),
    )


def expected_overturns_estimate(challenges: DataFrame, latest: DataFrame,
                                half_width: float = 0.83) -> DataFrame:
    """Overturns above expectation per challenger, beside the leaderboard's figure.

    A challenge's expected chance is the overturn rate of all resolved stored
    challenges in its cell: umpire's call by one-inch band of signed
    distance to the zone edge (pitches without a location have a cell of
    their own). Summing chances per challenger gives expected overturns;
    total_vs_expected is actual minus expected, as the leaderboard reports.
    """
    resolved = challenges.where(F.col("is_overturned").isNotNull())
    d = signed_edge_distance("px", "pz", "sz_top", "sz_bot", half_width)
    band = F.floor(d * 12)
    cells = resolved.withColumn("band", band)
    rates = cells.groupBy(F.col("original_call").alias("r_call"), F.col("band").alias("r_band")).agg(
        F.avg(F.col("is_overturned").cast("double")).alias("p"))
    # Renamed keys keep the two sides of this self-join apart.
    scored = cells.join(
        rates,
        F.col("original_call").eqNullSafe(F.col("r_call")) & F.col("band").eqNullSafe(F.col("r_band")),
        "left",
    ).drop("r_call", "r_band")
    per = (
        scored.where(F.col("challenger_id").isNotNull())
        .withColumn("challenger_position", challenger_role())
        .groupBy("challenger_position", "challenger_id")
        .agg(F.count(F.lit(1)).alias("n"),
             F.count(F.when(F.col("is_overturned"), F.lit(1))).alias("n_overturned"),
             F.sum("p").alias("expected_overturns"),
             F.max(F.struct(F.col("challenger_name").isNotNull(), "challenger_name")).alias("nm"))
        .select("challenger_position", "challenger_id", "n", "n_overturned", "expected_overturns",
                surname_first(F.col("nm.challenger_name")).alias("name_key"))
        .withColumn("total_vs_expected", F.col("n_overturned") - F.col("expected_overturns"))
    )
    board = latest.where(F.col("challenge_type").isin(*PLAYER_TYPES)).select(
        F.col("challenge_type").alias("challenger_position"), F.col("entity_name").alias("name_key"),
        F.col("total_vs_expected").alias("board_total_vs_expected"))
    return per.join(board, ["challenger_position", "name_key"], "left").select(
        "challenger_position", "challenger_id", "name_key", "n", "n_overturned",
        "expected_overturns", "total_vs_expected", "board_total_vs_expected")
