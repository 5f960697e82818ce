"""Schedule-driven views: listings, new games, the ingest batch and its rejects.

These are the steps of a range ingest before anything is written. The
schedule gives each game its date (the enclosing day of its earliest
listing); the ledger says which games are already collected; the landed
feeds give each new game its document (earliest valid landing).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..sources.feeds import parse_feeds
from ..sources.schedule import (
    GAME_COLUMNS,
    earliest_listing,
    in_range,
    page_counts,
    parse_pages,
    schedule_listings,
)
from .challenges import choose_landing, explode_reviews, first_per_key, with_reviews

# Up to this many game ids (8 bytes each) are broadcast.
BROADCAST_GAMES = 1_000_000


def schedule_scan(pages: DataFrame) -> DataFrame:
    """Dates and listed games per page; an unreadable page fails the job.

    The filter, true of every page, makes a plain count read the pages too.
    """
    return page_counts(parse_pages(pages)).where(F.col("n_games") >= 0)


def schedule_flatten(pages: DataFrame) -> DataFrame:
    return schedule_listings(pages).select(
        "page_id", "date_pos", "game_pos", *GAME_COLUMNS, "status"
    )


def schedule_filter(pages: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct games listed in [start, end], each with its earliest listing."""
    return earliest_listing(in_range(schedule_listings(pages), start, end))


def schedule_relisted_games(pages: DataFrame) -> DataFrame:
    """Games listed under two or more dates (postponements and the like)."""
    per_game = schedule_listings(pages).groupBy("game_pk").agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count_distinct("game_date").cast("int").alias("n_dates"),
        F.count(F.lit(1)).cast("int").alias("n_listings"),
    )
    return per_game.where(F.col("n_dates") >= 2)


def known_games(ledger: DataFrame) -> DataFrame:
    return ledger.select("game_pk")


def new_listings(pages: DataFrame, ledger: DataFrame, start=None, end=None) -> DataFrame:
    """Listings in range whose game is not in the ledger; repeats survive.

    A left anti join on the key only: adaptive execution broadcasts the
    ledger keys when they are small and shuffles both sides otherwise.
    """
    listed = in_range(schedule_listings(pages), start, end)
    return listed.join(known_games(ledger), "game_pk", "left_anti")


def new_games(pages: DataFrame, ledger: DataFrame, start=None, end=None) -> DataFrame:
    return new_listings(pages, ledger, start, end).select(
        "page_id", "date_pos", "game_pos", "game_pk", "game_date"
    )


def landings_of(feeds: DataFrame, games: DataFrame) -> DataFrame:
    """Landings narrowed, where that is cheap, to the given games before any body is parsed.

    The ids are counted and broadcast if they are few enough. Otherwise all
    landings are returned: joining them here would shuffle whole bodies, so
    callers join the games again after reducing each landing to its compact row.
    """
    ids = games.select("game_pk")
    if ids.count() > BROADCAST_GAMES:
        return feeds
    return feeds.join(F.broadcast(ids), "game_pk", "left_semi")


def landing_summary(feeds: DataFrame) -> DataFrame:
    """Per game with landings: counts, validity flags and the chosen document.

    One parse per landing feeds everything a run needs: ``n_landings``,
    ``has_valid``, ``any_invalid`` / ``any_unparsable`` (for the reject
    reason: 'invalid' if some body is a JSON object that fails the rules,
    else 'unparsable' if some body is present, else 'missing'), and the
    earliest valid landing's ``feed_id`` and ``reviews``. The choice is a
    min over (landed_at, feed_id), reduced map-side; queries that only need
    the flags let the optimizer prune the reviews away.
    """
    parsed = with_reviews(parse_feeds(feeds)).drop("doc")
    valid = F.col("status") == "valid"
    order = F.struct(F.col("landed_at"), F.col("feed_id"))
    carried = F.struct(F.col("feed_id"), F.col("reviews"))
    agg = parsed.groupBy("game_pk").agg(
        F.count(F.lit(1)).cast("int").alias("n_landings"),
        F.max(valid.cast("int")).cast("boolean").alias("has_valid"),
        F.max((F.col("status") == "invalid").cast("int")).alias("any_invalid"),
        F.max((F.col("status") == "unparsable").cast("int")).alias("any_unparsable"),
        F.min(F.when(valid, F.struct(order.alias("o"), carried.alias("v")))).alias("w"),
    )
    return agg.select("game_pk", "n_landings", "has_valid", "any_invalid", "any_unparsable",
                      F.col("w.v.feed_id").alias("feed_id"), F.col("w.v.reviews").alias("reviews"))


def game_feed_status(feeds: DataFrame) -> DataFrame:
    """Per game with landings: counts, whether any is valid, and reject flags."""
    return landing_summary(feeds).select("game_pk", "n_landings", "has_valid", "any_invalid",
                                         "any_unparsable")


def _reason():
    return (
        F.when(F.col("any_invalid") == 1, F.lit("invalid"))
        .when(F.col("any_unparsable") == 1, F.lit("unparsable"))
        .otherwise(F.lit("missing"))
    )


def game_rejects(pages: DataFrame, ledger: DataFrame, feeds: DataFrame, start=None,
                 end=None) -> DataFrame:
    """New games in range with no valid landing, and why."""
    games = earliest_listing(new_listings(pages, ledger, start, end)).select("game_pk", "game_date")
    status = game_feed_status(landings_of(feeds, games))
    joined = games.join(status, "game_pk", "left")
    return joined.where(~F.coalesce(F.col("has_valid"), F.lit(False))).select(
        "game_pk", "game_date",
        F.coalesce(F.col("n_landings"), F.lit(0)).cast("int").alias("n_landings"),
        _reason().alias("reason"),
    )


def ledger_gaps(pages: DataFrame, ledger: DataFrame, feeds: DataFrame, as_of) -> DataFrame:
    """Listed games up to as_of still missing from the ledger."""
    games = earliest_listing(new_listings(pages, ledger, None, as_of)).select("game_pk", "game_date")
    status = game_feed_status(landings_of(feeds, games))
    return games.join(status, "game_pk", "left").select(
        "game_pk", "game_date",
        F.coalesce(F.col("n_landings"), F.lit(0)).cast("int").alias("n_landings"),
        F.coalesce(F.col("has_valid"), F.lit(False)).alias("has_valid"),
    )


def late_feed_arrivals(pages: DataFrame, feeds: DataFrame, min_lag: int = 2) -> DataFrame:
    """Landings that arrived at least min_lag days after the game's listed date."""
    games = earliest_listing(schedule_listings(pages)).select("game_pk", "game_date")
    landed = feeds.select("feed_id", "game_pk", "landed_at")
    lag = F.date_diff(F.to_date(F.col("landed_at")), F.col("game_date"))
    return (
        landed.join(games, "game_pk")
        .withColumn("lag_days", lag.cast("int"))
        .where(F.col("lag_days") >= F.lit(min_lag))
        .select("feed_id", "game_pk", "game_date", "landed_at", "lag_days")
    )


def accepted_documents(games: DataFrame, feeds: DataFrame, dedupe: bool) -> DataFrame:
    """For each game of ``games``, its earliest valid landing and reviewed pitches."""
    wanted = landings_of(feeds, games)
    chosen = choose_landing(with_reviews(parse_feeds(wanted)).drop("doc"), ["reviews"])
    if dedupe:
        chosen = chosen.withColumn("reviews", first_per_key(F.col("reviews")))
    return chosen.join(games, "game_pk")


def conformed(rows: DataFrame, *leading: str) -> DataFrame:
    """Challenge rows in the stored table's column order and types."""
    typed = [F.col(f.name).cast(f.dataType).alias(f.name) for f in S.CHALLENGES.fields]
    return rows.select(*leading, *typed)


def challenge_conform(pages: DataFrame, feeds: DataFrame, start=None, end=None) -> DataFrame:
    """Extracted challenges of listed games, typed and dated; repeated keys kept."""
    games = schedule_filter(pages, start, end).select("game_pk", "game_date")
    docs = accepted_documents(games, feeds, dedupe=False)
    rows = explode_reviews(docs, "reviews", ["feed_id", "game_pk", "game_date"])
    return conformed(rows, "feed_id", "play_pos", "event_pos")


def challenges_union(pages: DataFrame, feeds: DataFrame, start=None, end=None) -> DataFrame:
    return challenge_conform(pages, feeds, start, end).select(*S.CHALLENGE_COLUMNS)


def ingest_batch(pages: DataFrame, ledger: DataFrame, feeds: DataFrame, start=None,
                 end=None) -> DataFrame:
    """The challenges a range ingest offers: new games' first valid documents.

    One row per key: a twice-listed game counts once (its earliest listing
    in range), and within a document the first reviewed pitch per key wins.
    """
    games = earliest_listing(new_listings(pages, ledger, start, end)).select("game_pk", "game_date")
    docs = accepted_documents(games, feeds, dedupe=True)
    rows = explode_reviews(docs, "reviews", ["game_pk", "game_date"])
    return conformed(rows)


def accepted_games(pages: DataFrame, ledger: DataFrame, feeds: DataFrame, start=None,
                   end=None) -> DataFrame:
    """New games in range that have a valid landing, with their listing fields."""
    games = earliest_listing(new_listings(pages, ledger, start, end))
    status = game_feed_status(landings_of(feeds, games))
    return games.join(status.where(F.col("has_valid")).select("game_pk"), "game_pk", "left_semi")


def ingest_summary(pages: DataFrame, ledger: DataFrame, feeds: DataFrame, start=None,
                   end=None) -> DataFrame:
    """Listings found, listings new to the ledger, and challenge rows offered."""
    listed = in_range(schedule_listings(pages), start, end).select("game_pk")
    known = known_games(ledger).withColumn("known", F.lit(1))
    found = listed.join(known, "game_pk", "left").agg(
        F.count(F.lit(1)).alias("n_found"),
        F.count(F.when(F.col("known").isNull(), F.lit(1))).alias("n_new"),
    )
    offered = ingest_batch(pages, ledger, feeds, start, end).agg(F.count(F.lit(1)).alias("n_offered"))
    zero = F.lit(0).cast("bigint")
    # Two single-row aggregates stacked and summed into one row.
    both = found.select("n_found", "n_new", zero.alias("n_offered")).unionByName(
        offered.select(zero.alias("n_found"), zero.alias("n_new"), "n_offered")
    )
    return both.agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_found", "n_new", "n_offered")])
