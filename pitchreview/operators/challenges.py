"""From parsed play-by-play documents to challenge rows.

The hot path keeps one row per landing for as long as possible: a landing's
reviewed pitches are gathered into a small array inside its own row, the
landing a game uses is then chosen by a partial aggregation over compact
rows, and only the winners' arrays are exploded. No body is shuffled and no
body is parsed twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..sources.feeds import is_reviewed_pitch, parse_review, review_keys

# Fields of one extracted challenge, as gathered inside a landing's row.
POSITION_FIELDS = ("play_pos", "event_pos")


def _challenge_struct(play: Column, play_pos: Column, event_pos: Column, event: Column,
                      review: Column) -> Column:
    details = event["details"]
    pitch = event["pitchData"]
    batter = play["matchup"]["batter"]
    pitcher = play["matchup"]["pitcher"]
    return F.struct(
        play["atBatIndex"].alias("at_bat_index"),
        event["index"].alias("pitch_index"),
        play_pos.alias("play_pos"),
        event_pos.alias("event_pos"),
        play["about"]["inning"].alias("inning"),
        play["about"]["halfInning"].alias("half_inning"),
        batter["id"].alias("batter_id"),
        batter["fullName"].alias("batter_name"),
        pitcher["id"].alias("pitcher_id"),
        pitcher["fullName"].alias("pitcher_name"),
        review["challengeTeamId"].alias("challenging_team"),
        review["player"]["id"].alias("challenger_id"),
        review["player"]["fullName"].alias("challenger_name"),
        details["call"]["description"].alias("original_call"),
        review["isOverturned"].alias("is_overturned"),
        pitch["coordinates"]["pX"].alias("px"),
        pitch["coordinates"]["pZ"].alias("pz"),
        pitch["strikeZoneTop"].alias("sz_top"),
        pitch["strikeZoneBottom"].alias("sz_bot"),
        pitch["zone"].alias("zone"),
        details["type"]["description"].alias("pitch_type"),
        event["count"].alias("count_text"),
    )


def reviewed_pitches(doc: Column) -> Column:
    """All reviewed pitches of a document, in document order, as flat structs."""

    def per_play(play: Column, play_pos: Column) -> Column:
        tagged = F.transform(
            play["playEvents"],
            lambda e, j: F.struct(j.alias("event_pos"), e.alias("event")),
        )
        kept = F.filter(tagged, lambda x: is_reviewed_pitch(x["event"]))
        with_review = F.transform(
            kept,
            lambda x: F.struct(
                x["event_pos"].alias("event_pos"),
                x["event"].alias("event"),
                parse_review(x["event"]["reviewDetails"]).alias("review"),
            ),
        )
        return F.transform(
            with_review,
            lambda x: _challenge_struct(play, play_pos, x["event_pos"], x["event"], x["review"]),
        )

    return F.coalesce(
        F.flatten(F.transform(doc["allPlays"], per_play)),
        F.array().cast(F.ArrayType(_element_type())),
    )


def _element_type():
    # The struct type of one gathered challenge.
    from pyspark.sql import types as T

    fields = [("at_bat_index", T.IntegerType()), ("pitch_index", T.IntegerType()),
              ("play_pos", T.IntegerType()), ("event_pos", T.IntegerType())]
    fields += [(f.name, f.dataType) for f in S.CHALLENGES.fields
               if f.name not in ("game_pk", "game_date", "at_bat_index", "pitch_index")]
    fields.append(("count_text", T.StringType()))
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


def first_per_key(reviews: Column) -> Column:
    """Keep the first reviewed pitch per (at_bat_index, pitch_index) in document order.

    The array is sorted by key then document position, and an element is kept
    when its key differs from the one before it. This runs inside the row: a
    landing's duplicates never need a shuffle.
    """
    ordered = F.array_sort(reviews)
    return F.filter(
        ordered,
        lambda x, i: (i == 0)
        | (F.get(ordered, i - 1)["at_bat_index"] != x["at_bat_index"])
        | (F.get(ordered, i - 1)["pitch_index"] != x["pitch_index"]),
    )


def with_reviews(parsed: DataFrame) -> DataFrame:
    """Adds ``reviews``: the landing's reviewed pitches (valid landings only)."""
    return parsed.withColumn(
        "reviews",
        F.when(F.col("status") == "valid", reviewed_pitches(F.col("doc"))),
    )


def choose_landing(landings: DataFrame, payload: list[str], latest: bool = False,
                   played: bool = False) -> DataFrame:
    """One row per game: the earliest (or latest) valid landing, with counts.

    With ``played``, landings without a play count as not valid.

    Ties on ``landed_at`` go to the lower feed_id for the earliest and the
    higher one for the latest. ``payload`` columns travel with the winner.
    Built on min/max of structs, so the hot game with many landings is
    reduced map-side before the shuffle.
    """
    valid = F.col("status") == "valid"
    if played:
        valid = valid & (F.col("n_plays") > 0)
    order = F.struct(F.col("landed_at"), F.col("feed_id"))
    carried = F.struct(F.col("landed_at"), F.col("feed_id"), *[F.col(c) for c in payload])
    pick = F.max if latest else F.min
    chosen = (
        landings.groupBy("game_pk")
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_landings"),
            F.count(F.when(valid, F.lit(1))).cast("int").alias("n_valid"),
            pick(F.when(valid, F.struct(order.alias("o"), carried.alias("v")))).alias("w"),
        )
        .where(F.col("w").isNotNull())
    )
    return chosen.select(
        "game_pk",
        F.col("w.v.feed_id").alias("feed_id"),
        F.col("w.v.landed_at").alias("landed_at"),
        "n_landings",
        "n_valid",
        *[F.col(f"w.v.{c}").alias(c) for c in payload],
    )


def explode_reviews(df: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """One row per element of a gathered reviews array.

    The outer explode plus a filter on its output is deliberate: a plain
    explode makes the optimizer infer a non-empty-array filter and push it
    below the projection that parses the bodies, which would run the parse
    and the gathering twice for every landing.
    """
    return (
        df.select(*keep, F.explode_outer(F.col(column)).alias("c"))
        .where(F.col("c").isNotNull())
        .select(*keep, "c.*")
    )


def extracted_columns(df: DataFrame, *leading: str) -> DataFrame:
    return df.select(*leading, *[c for c in S.EXTRACTED_COLUMNS if c not in leading])
