"""Play-by-play documents: parse, classify and check each landed body.

A landing is one row ``(feed_id, game_pk, landed_at, body)``; the game id
comes from the landing, not from the body. Each body is parsed once with an
explicit schema in permissive mode, so a bad body never fails the job: it is
classified instead.

* ``missing``: the body is NULL.
* ``unparsable``: the body is not one JSON object (empty, an HTML error page,
  truncated text, another JSON value, text or a second object behind it).
* ``invalid``: a JSON object that breaks a rule the ingest relies on: a play
  without an integer ``atBatIndex``, ``about.inning``, ``about.halfInning`` or
  a ``matchup.batter`` / ``matchup.pitcher`` object, a reviewed pitch without
  an integer ``index``, or a declared field holding a value of another type.
* ``valid``: everything else, including ``{}`` and ``{"allPlays": []}``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from .bodies import document_of, is_one_object, is_whole, parse_body


def review_keys(review_text: Column) -> Column:
    """Number of keys of a raw review object; NULL when it is not an object."""
    return F.array_size(F.json_object_keys(review_text))


def is_reviewed_pitch(event: Column) -> Column:
    """A pitch event carrying a review object with at least one key.

    An absent, null or empty review is not a challenge, nor is a review on a
    non-pitch event. What the keys are does not matter.
    """
    return (event["type"] == F.lit("pitch")) & F.coalesce(
        review_keys(event["reviewDetails"]) > 0, F.lit(False)
    )


def parse_review(review_text: Column) -> Column:
    return F.from_json(review_text, S.REVIEW, S.JSON_OPTIONS)


def _play_is_complete(play: Column) -> Column:
    return (
        play["atBatIndex"].isNotNull()
        & play["about"]["inning"].isNotNull()
        & play["about"]["halfInning"].isNotNull()
        & play["matchup"]["batter"].isNotNull()
        & play["matchup"]["pitcher"].isNotNull()
    )


def _bad_review(event: Column) -> Column:
    return is_reviewed_pitch(event) & (
        event["index"].isNull() | parse_review(event["reviewDetails"])["_corrupt"].isNotNull()
    )


def document_checks(doc: Column) -> Column:
    """True when a parsed, well-typed document satisfies the ingest's rules."""
    plays = doc["allPlays"]
    plays_ok = F.coalesce(F.forall(plays, _play_is_complete), F.lit(True))
    reviews_bad = F.coalesce(
        F.exists(plays, lambda p: F.exists(p["playEvents"], _bad_review)), F.lit(False)
    )
    return plays_ok & ~reviews_bad


def _every_text(doc: Column, ok: Callable[[Column], Column],
                challenger_ok: Callable[[Column], Column]) -> Column:
    """Whether all declared text fields of a document pass a test."""
    def event_ok(e: Column) -> Column:
        fields = F.array(e["type"], e["details"]["call"]["description"], e["details"]["type"]["description"])
        return F.forall(fields, ok) & challenger_ok(e["reviewDetails"])

    def play_ok(p: Column) -> Column:
        fields = F.array(p["about"]["halfInning"], p["matchup"]["batter"]["fullName"],
                         p["matchup"]["pitcher"]["fullName"])
        return F.forall(fields, ok) & F.coalesce(F.forall(p["playEvents"], event_ok), F.lit(True))

    return F.coalesce(F.forall(doc["allPlays"], play_ok), F.lit(True))


def _reads_as_text(value: Column) -> Column:
    """False for text that a number, truth value, object or list would also be read as."""
    starts_like_value = F.ascii(value).isin([ord(c) for c in "-0123456789tf{["])
    return ~F.coalesce(starts_like_value & value.rlike(r"^(-?[0-9][0-9.eE+-]*|true|false|[{\[].*)$"), F.lit(False))


def _is_text(value: Column) -> Column:
    """Whether a raw JSON value is a string or absent."""
    return value.isNull() | F.schema_of_variant(value).isin("STRING", "VOID")


def texts_are_strings(doc: Column, body: Column) -> Column:
    """Whether every declared text field holds a string or nothing.

    Parsing to text accepts any JSON value. Where a text could come from
    another value, the body is read again with the fields' own types.
    """
    raw = F.from_json(body, S.FEED_TEXTS, S.JSON_OPTIONS)
    return (
        _every_text(doc, _reads_as_text, lambda review: review.isNull() | _reads_as_text(
            parse_review(review)["player"]["fullName"]))
        | _every_text(raw, _is_text, lambda review: _is_text(review["player"]["fullName"]))
    )


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Parsed landings: feed_id, game_pk, landed_at, doc, status, n_plays.

    ``n_plays`` counts ``allPlays`` entries of bodies that are JSON objects
    (0 when absent) and is NULL for missing and unparsable bodies.

    Only bodies that look wrong are read again.
    """
    body = F.col("body")
    parsed = feeds.select("feed_id", "game_pk", "landed_at", "body", parse_body(body, S.FEED).alias("parsed"))
    doc = document_of(F.col("parsed"))
    corrupt = ~is_whole(F.col("parsed"))
    status = (
        F.when(body.isNull(), F.lit("missing"))
        .when(corrupt & ~is_one_object(body), F.lit("unparsable"))
        .when(corrupt, F.lit("invalid"))
        .when(doc.isNull(), F.lit("unparsable"))
        .when(~document_checks(doc), F.lit("invalid"))
        .when(~texts_are_strings(doc, body), F.lit("invalid"))
        .otherwise(F.lit("valid"))
    )
    n_plays = (
        F.when(F.col("status").isin("missing", "unparsable"), F.lit(None).cast("int"))
        .when(corrupt, F.coalesce(
            F.json_array_length(F.get_json_object(body, "$.allPlays")), F.lit(0)))
        .otherwise(F.coalesce(F.array_size(doc["allPlays"]), F.lit(0)))
    )
    return (
        parsed.withColumn("status", status)
        .withColumn("n_plays", n_plays.cast("int"))
        .select("feed_id", "game_pk", "landed_at", doc.alias("doc"), "status", "n_plays")
    )


def valid_plays(parsed: DataFrame) -> Column:
    """The plays of a valid landing, NULL otherwise.

    Exploding this array drops invalid landings without a filter. A filter
    on the status would be pushed below the parse by the optimizer and make
    every body parse twice (once in the filter, once in the projection).
    """
    return F.when(F.col("status") == F.lit("valid"), F.col("doc.allPlays"))
