"""Views over landed play-by-play documents: status, events and challenges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.columns import challenger_role, count_true, ratio
from ..sources.feeds import is_reviewed_pitch, parse_feeds, review_keys, valid_plays
from .challenges import choose_landing, explode_reviews, first_per_key, with_reviews


def landing_status(feeds: DataFrame) -> DataFrame:
    """One row per landing: its status and play count."""
    return parse_feeds(feeds).select("feed_id", "game_pk", "landed_at", "status", "n_plays")


def first_valid_feed_per_game(feeds: DataFrame) -> DataFrame:
    landings = parse_feeds(feeds).select("feed_id", "game_pk", "landed_at", "status")
    return choose_landing(landings, []).select("game_pk", "feed_id", "landed_at", "n_landings", "n_valid")


def play_events(feeds: DataFrame) -> DataFrame:
    """One row per play event of every valid landing."""
    docs = parse_feeds(feeds)
    # Outer explode, filtered on its output: an inferred filter on the input
    # would be pushed below the parse and evaluate it twice.
    plays = docs.select(
        "feed_id", "game_pk", F.posexplode_outer(valid_plays(docs)).alias("play_pos", "play")
    ).where(F.col("play_pos").isNotNull())
    events = plays.select(
        "feed_id", "game_pk", "play_pos", "play",
        F.posexplode(F.col("play.playEvents")).alias("event_pos", "e"),
    )
    return events.select(
        "feed_id", "game_pk",
        F.col("play_pos").cast("int").alias("play_pos"),
        F.col("event_pos").cast("int").alias("event_pos"),
        F.col("play.atBatIndex").alias("at_bat_index"),
        F.col("play.about.inning").alias("inning"),
        F.col("play.about.halfInning").alias("half_inning"),
        F.col("play.matchup.batter.id").alias("batter_id"),
        F.col("play.matchup.pitcher.id").alias("pitcher_id"),
        F.col("e.type").alias("event_type"),
        F.col("e.index").alias("event_index"),
        review_keys(F.col("e.reviewDetails")).alias("review_keys"),
        F.col("e.details.call.description").alias("call"),
        F.col("e.details.type.description").alias("pitch_type"),
    )


EVENT_COLUMNS = ("feed_id", "game_pk", "play_pos", "event_pos", "at_bat_index", "inning",
                 "half_inning", "batter_id", "pitcher_id", "event_type", "event_index",
                 "review_keys")


def play_events_flatten(feeds: DataFrame) -> DataFrame:
    return play_events(feeds).select(*EVENT_COLUMNS)


def pitch_filter(feeds: DataFrame) -> DataFrame:
    """Events whose type is exactly 'pitch'."""
    return (
        play_events(feeds)
        .where(F.col("event_type") == F.lit("pitch"))
        .select("feed_id", "game_pk", "play_pos", "event_pos", "at_bat_index", "event_index",
                "call", "pitch_type")
    )


def review_filter(feeds: DataFrame) -> DataFrame:
    """Pitch events whose review is an object with at least one key."""
    return (
        play_events(feeds)
        .where((F.col("event_type") == F.lit("pitch")) & (F.col("review_keys") > 0))
        .select("feed_id", "game_pk", "play_pos", "event_pos", "at_bat_index", "event_index",
                "review_keys")
    )


def landings_with_reviews(feeds: DataFrame) -> DataFrame:
    """Parsed landings carrying their reviewed pitches as an array (valid ones only)."""
    return with_reviews(parse_feeds(feeds)).drop("doc")


def challenge_extract(feeds: DataFrame) -> DataFrame:
    """Every reviewed pitch of every valid landing, keyed by landing and position."""
    # Reviews are NULL for landings that are not valid, so exploding drops them.
    rows = explode_reviews(landings_with_reviews(feeds), "reviews", ["feed_id", "game_pk"])
    return rows.select("feed_id", "play_pos", "event_pos", "game_pk",
                       *[c for c in S.EXTRACTED_COLUMNS if c != "game_pk"])


def first_landing_reviews(feeds: DataFrame, latest: bool = False, dedupe: bool = True,
                          played: bool = False) -> DataFrame:
    """Per game, the chosen valid landing (``played``: with at least one play) with its reviewed pitches.

    ``dedupe`` keeps the first reviewed pitch per key in document order.
    """
    landed = landings_with_reviews(feeds)
    chosen = choose_landing(landed, ["reviews"], latest=latest, played=played)
    if dedupe:
        chosen = chosen.withColumn("reviews", first_per_key(F.col("reviews")))
    return chosen


def first_row_per_key(feeds: DataFrame) -> DataFrame:
    """One challenge per key across all valid landings: the earliest landing's.

    Candidates are ordered by (landed_at, feed_id, play position, event
    position); the min over that struct is a partial aggregation, so a key
    landed many times is reduced before the shuffle.
    """
    rows = explode_reviews(landings_with_reviews(feeds), "reviews", ["feed_id", "game_pk", "landed_at"])
    payload = [c for c in S.EXTRACTED_COLUMNS if c not in S.CHALLENGE_KEY]
    order = F.struct("landed_at", "feed_id", "play_pos", "event_pos")
    best = rows.groupBy(*S.CHALLENGE_KEY).agg(
        F.min(F.struct(order.alias("o"), F.struct(*payload).alias("v"))).alias("w")
    )
    return best.select(
        F.col("w.o.feed_id").alias("feed_id"), *S.CHALLENGE_KEY,
        *[F.col(f"w.v.{c}").alias(c) for c in payload],
    )


def duplicate_feed_report(feeds: DataFrame) -> DataFrame:
    """Games landed more than once, with distinct bodies compared byte for byte.

    Bodies are compared through a 256-bit digest (sha2), so the distinct
    count never holds whole bodies in an aggregation buffer.
    """
    digest = F.sha2(F.col("body"), 256)
    per_game = feeds.groupBy("game_pk").agg(
        F.count(F.lit(1)).cast("int").alias("n_landings"),
        F.count_distinct(digest).cast("int").alias("n_distinct_bodies"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    return per_game.where(F.col("n_landings") >= 2)


def live_game_state(feeds: DataFrame) -> DataFrame:
    """Latest valid landing per game: plays, last inning and challenge states."""
    parsed = with_reviews(parse_feeds(feeds))
    innings = F.transform(F.col("doc.allPlays"), lambda p: p["about"]["inning"])
    summary = parsed.select(
        "feed_id", "game_pk", "landed_at", "status", "n_plays",
        F.array_max(innings).alias("last_inning"),
        F.array_size(F.col("reviews")).alias("n_challenges"),
        F.array_size(F.filter(F.col("reviews"), lambda c: F.coalesce(c["is_overturned"], F.lit(False))))
        .alias("n_overturned"),
        F.array_size(F.filter(F.col("reviews"), lambda c: c["is_overturned"].isNull())).alias("n_pending"),
    )
    payload = ["n_plays", "last_inning", "n_challenges", "n_overturned", "n_pending"]
    chosen = choose_landing(summary, payload, latest=True)
    return chosen.select("game_pk", "feed_id", "landed_at",
                         *[F.col(c).cast("int").alias(c) for c in payload])


def _rates_by_count(feeds: DataFrame, *by: Column) -> DataFrame:
    """Overturn rate by the ball-strike count on the challenged pitch, and by more columns."""
    rows = explode_reviews(first_landing_reviews(feeds), "reviews", ["game_pk"])
    count = F.from_json(F.col("count_text"), S.PITCH_COUNT)
    return (
        rows.groupBy(*by, count["balls"].alias("balls"), count["strikes"].alias("strikes"))
        .agg(F.count(F.lit(1)).alias("n"), count_true("is_overturned").alias("n_overturned"))
        .withColumn("rate", ratio("n_overturned", "n"))
    )


def challenge_count_context(feeds: DataFrame) -> DataFrame:
    return _rates_by_count(feeds)


def role_success_by_count(feeds: DataFrame) -> DataFrame:
    """When each role should challenge: its overturn rate per ball-strike count."""
    return _rates_by_count(feeds, challenger_role().alias("challenger_position"))


def challenge_revisions(feeds: DataFrame, stored: DataFrame) -> DataFrame:
    """Stored challenges that the game's latest valid landing now reports differently."""
    latest = first_landing_reviews(feeds, latest=True)
    fresh = explode_reviews(latest, "reviews", ["game_pk", "feed_id"]).select(
        "game_pk", "at_bat_index", "pitch_index", "feed_id",
        F.col("is_overturned").alias("fresh_overturned"),
        F.col("original_call").alias("fresh_call"),
    )
    # Stored rows sharing a key are copies, so one row per key remains.
    kept = stored.select(
        *S.CHALLENGE_KEY,
        F.col("is_overturned").alias("stored_overturned"),
        F.col("original_call").alias("stored_call"),
    ).dropDuplicates()
    joined = kept.join(fresh, list(S.CHALLENGE_KEY))
    changed = ~F.col("stored_overturned").eqNullSafe(F.col("fresh_overturned")) | ~F.col(
        "stored_call"
    ).eqNullSafe(F.col("fresh_call"))
    return joined.where(changed).select(
        *S.CHALLENGE_KEY, "stored_overturned", "fresh_overturned", "stored_call", "fresh_call",
        "feed_id",
    )


def leaderboard_rebuild(feeds: DataFrame, teams: DataFrame) -> DataFrame:
    """The challenge leaderboards of players and batting teams, from each game's newest feed.

    A challenge flips a strikeout (walk) when it overturns a call made with two
    strikes (three balls). A batter's challenge counts for the batting team too.
    """
    newest = first_landing_reviews(feeds, latest=True, played=True)
    count = F.from_json(F.col("count_text"), S.PITCH_COUNT)
    challenges = explode_reviews(newest, "reviews", ["game_pk"]).select(
        challenger_role().alias("role"), "challenger_id", "challenger_name", "challenging_team",
        "is_overturned", count.alias("count"))
    player = F.struct(F.col("role").alias("challenge_type"), F.col("challenger_id").alias("entity_id"),
                      F.col("challenger_name").alias("name"))
    team = F.struct(F.lit("batting-team").alias("challenge_type"), F.col("challenging_team").alias("entity_id"),
                    F.lit(None).cast("string").alias("name"))
    entities = F.when(F.col("role") == "batter", F.array(player, team)).otherwise(F.array(player))
    overturned = F.col("is_overturned")
    figures = {
        "n_challenges": F.lit(True),
        "n_overturns": overturned,
        "n_confirms": ~overturned,
        "n_strikeouts_flip": overturned & (F.col("count.strikes") == 2),
        "n_walks_flip": overturned & (F.col("count.balls") == 3),
    }
    by_name = (
        challenges.withColumn("entity", F.explode(entities)).select("*", "entity.*")
        .where(F.col("entity_id").isNotNull())
        .groupBy("challenge_type", "entity_id", "name")
        .agg(*[count_true(c).alias(n) for n, c in figures.items()])
    )
    # The commonest name is the one with the least negated count; ties go to the first in order.
    names = F.min(F.when(F.col("name").isNotNull(), F.struct(-F.col("n_challenges"), "name")))
    board = by_name.groupBy("challenge_type", "entity_id").agg(
        names["name"].alias("player_name"), *[F.sum(n).alias(n) for n in figures])
    clubs = teams.select(F.col("team_id").alias("entity_id"), "team_name")
    return board.join(F.broadcast(clubs), "entity_id", "left").select(
        "challenge_type", "entity_id",
        F.when(F.col("challenge_type") == "batting-team", F.col("team_name"))
        .otherwise(F.col("player_name")).alias("entity_name"),
        "n_challenges", "n_overturns", "n_confirms",
        ratio("n_overturns", "n_challenges").alias("rate_overturns"),
        "n_strikeouts_flip", "n_walks_flip",
    )


# Who may challenge a call: the batting team a strike, the fielding team a ball.
# The away team bats in the top half.
CHALLENGING_SIDES = {
    ("top", "Called Strike"): "away",
    ("top", "Ball"): "home",
    ("bottom", "Called Strike"): "home",
    ("bottom", "Ball"): "away",
}


def is_called_pitch(event: Column) -> Column:
    """A pitch that the umpire called, rather than one that was hit or swung at."""
    return (event["type"] == "pitch") & event["details"]["call"]["description"].isin("Called Strike", "Ball")


def _called_pitches(doc: Column, half_width: float) -> Column:
    """A document's called pitches: half, call, and whether it was wrong and challenged."""
    def per_play(play: Column) -> Column:
        called = F.filter(play["playEvents"], is_called_pitch)
        return F.transform(called, lambda e: F.struct(
            play["about"]["halfInning"].alias("half"),
            e["details"]["call"]["description"].alias("call"),
            wrong_call(e, half_width).alias("wrong"),
            is_reviewed_pitch(e).alias("challenged")))

    return F.flatten(F.transform(doc["allPlays"], per_play))


def wrong_call(event: Column, half_width: float) -> Column:
    """Whether a called strike lay outside the zone, or a ball inside it; false if that is unknown."""
    pitch = event["pitchData"]
    x, z = pitch["coordinates"]["pX"], pitch["coordinates"]["pZ"]
    top, bottom = pitch["strikeZoneTop"], pitch["strikeZoneBottom"]
    located = x.isNotNull() & z.isNotNull() & top.isNotNull() & bottom.isNotNull()
    inside = (F.abs(x) <= half_width) & (z >= bottom) & (z <= top)
    return located & (inside == (event["details"]["call"]["description"] == "Ball"))


def called_pitch_usage(feeds: DataFrame, games: DataFrame, teams: DataFrame,
                       half_width: float = 0.83) -> DataFrame:
    """Per team and call: the calls it could have challenged, how many were wrong, and how many were challenged.

    ``games`` gives each game's home and away team. Pitches are counted inside
    each landing's row, so that only counts are shuffled.
    """
    pitches = parse_feeds(feeds).withColumn(
        "pitches", F.when(F.col("status") == "valid", _called_pitches(F.col("doc"), half_width)))

    def number(half: str, call: str, *flags: str) -> Column:
        def counted(p: Column) -> Column:
            found = (p["half"] == half) & (p["call"] == call)
            for flag in flags:
                found = found & p[flag]
            return found
        return F.coalesce(F.array_size(F.filter("pitches", counted)), F.lit(0)).cast("long")

    cells = F.array(*[
        F.struct(F.lit(side).alias("side"), F.lit(call).alias("original_call"),
                 number(half, call).alias("n_called"), number(half, call, "wrong").alias("n_wrong"),
                 number(half, call, "challenged").alias("n_challenged"),
                 number(half, call, "wrong", "challenged").alias("n_wrong_challenged"))
        for (half, call), side in CHALLENGING_SIDES.items()])
    compact = pitches.select("feed_id", "game_pk", "landed_at", "status", "n_plays", cells.alias("cells"))
    newest = choose_landing(compact, ["cells"], latest=True, played=True)
    team = F.when(F.col("side") == "home", F.col("home_team_id")).otherwise(F.col("away_team_id"))
    counts = ("n_called", "n_wrong", "n_challenged", "n_wrong_challenged")
    per_team = (
        newest.join(games.select("game_pk", "home_team_id", "away_team_id"), "game_pk")
        .select("home_team_id", "away_team_id", F.explode("cells").alias("cell"))
        .select("home_team_id", "away_team_id", "cell.*")
        .groupBy(team.alias("team_id"), "original_call")
        .agg(*[F.sum(c).alias(c) for c in counts])
        .where(F.col("n_called") > 0)
    )
    return per_team.join(F.broadcast(teams.select("team_id", "team_name")), "team_id", "left").select(
        "team_id", "original_call", "team_name", *counts)


def role_counts(challenges: DataFrame) -> DataFrame:
    return (
        challenges.withColumn("challenger_position", challenger_role())
        .groupBy("challenger_position", "is_overturned")
        .agg(F.count(F.lit(1)).alias("n"))
    )
