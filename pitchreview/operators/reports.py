"""Analytics over the stored challenge table.

Every function takes the challenge table (and, where needed, the ledger or
the team dimension) as DataFrames and returns a DataFrame. Repeated rows
count each time they occur. Aggregations are partial (map-side) first; the
only windows run over already-aggregated rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.columns import (
    challenger_role,
    count_true,
    outcome_stats,
    ratio,
    signed_edge_distance,
)


def with_role(challenges: DataFrame) -> DataFrame:
    """Adds ``challenger_position``: batter, pitcher or catcher."""
    return challenges.withColumn("challenger_position", challenger_role())


def challenger_roles(challenges: DataFrame) -> DataFrame:
    return challenges.select(*S.CHALLENGE_KEY, "challenger_id",
                             challenger_role().alias("challenger_position"))


def outcome_counts(challenges: DataFrame) -> DataFrame:
    """Rows per outcome; a NULL outcome is its own group."""
    return challenges.groupBy("is_overturned").agg(F.count(F.lit(1)).alias("n"))


def _share(counts: DataFrame, *within: str) -> DataFrame:
    # counts holds at most a handful of rows per group, so a window over it is cheap.
    total = F.sum("n").over(Window.partitionBy(*[F.col(c) for c in within]))
    return counts.withColumn("percent", F.col("n") / total * F.lit(100.0))


def outcome_share(challenges: DataFrame) -> DataFrame:
    return _share(outcome_counts(challenges))


def success_rate(challenges: DataFrame) -> DataFrame:
    """Overall overturn percent, rounded half to even to 2 places.

    No row when nothing was overturned, as the report filters the overturned
    group out of the shares.
    """
    return (
        outcome_share(challenges)
        .where(F.col("is_overturned"))
        .select(F.bround(F.col("percent"), 2).alias("rate"))
    )


def role_outcome_counts(challenges: DataFrame) -> DataFrame:
    return (
        with_role(challenges)
        .groupBy("challenger_position", "is_overturned")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def role_outcome_share(challenges: DataFrame) -> DataFrame:
    return _share(role_outcome_counts(challenges), "challenger_position")


def role_outcomes_sorted(challenges: DataFrame) -> DataFrame:
    """Role shares ranked: role ascending, then false, true, NULL."""
    shares = role_outcome_share(challenges)
    # Ordering a handful of rows (roles x outcomes) in one partition.
    order = Window.orderBy(F.col("challenger_position").asc(), F.col("is_overturned").asc_nulls_last())
    return shares.select(
        F.row_number().over(order).cast("int").alias("position"),
        "challenger_position", "is_overturned", "n", "percent",
    )


def role_success_table(challenges: DataFrame) -> DataFrame:
    """The report's table: per role, the overturned share formatted like '66.7%'."""
    rounded = F.bround(F.col("percent"), 1).cast("string")
    text = F.concat(F.regexp_replace(rounded, r"\.0$", ""), F.lit("%"))
    return (
        role_outcome_share(challenges)
        .where(F.col("is_overturned"))
        .select(F.col("challenger_position").alias("Position"), text.alias("Success Rate"))
    )


def role_histogram(challenges: DataFrame, column: str) -> DataFrame:
    """Width-1 bins of an integer column, stacked by role; NULL values dropped."""
    return (
        with_role(challenges)
        .where(F.col(column).isNotNull())
        .groupBy(column, "challenger_position")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def challenge_report(challenges: DataFrame) -> DataFrame:
    """The whole report in one long table, one section per figure.

    Each row counts in up to five cells, one per section, so that one scan and
    one partial aggregation serve all sections.
    """
    role, outcome = F.col("challenger_position"), F.col("is_overturned")
    no_role, no_outcome = F.lit(None).cast("string"), F.lit(None).cast("boolean")

    def cell(section: str, role: Column, outcome: Column, value: Column) -> Column:
        return F.struct(F.lit(section).alias("section"), role.alias("challenger_position"),
                        outcome.alias("is_overturned"), value.cast("int").alias("bin"))

    bins = ("pitch_index", "inning", "at_bat_index")
    cells = F.array(cell("outcome", no_role, outcome, F.lit(None)),
                    cell("role_outcome", role, outcome, F.lit(None)),
                    *[cell(c, role, no_outcome, F.col(c)) for c in bins])
    is_histogram = F.col("section").isin(*bins)
    counts = (
        with_role(challenges).select(F.explode(cells).alias("cell")).select("cell.*")
        .where(~is_histogram | F.col("bin").isNotNull())
        .groupBy("section", "challenger_position", "is_overturned", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return _share(counts, "section", "challenger_position").withColumn(
        "percent", F.when(~is_histogram, F.col("percent")))


def challenger_summary(challenges: DataFrame) -> DataFrame:
    """Per challenger id: name and role most often seen, counts and rate.

    One scan: rows are first counted per (id, name, role); names and roles are
    then ranked over those few rows of each id. Ties go to the first in order.
    """
    seen = (
        with_role(challenges.where(F.col("challenger_id").isNotNull()))
        .groupBy("challenger_id", "challenger_name", "challenger_position")
        .agg(*outcome_stats())
    )
    name_n = F.sum("n").over(Window.partitionBy("challenger_id", "challenger_name"))
    role_n = F.sum("n").over(Window.partitionBy("challenger_id", "challenger_position"))
    ranked = seen.repartition("challenger_id").withColumns({"name_n": name_n, "role_n": role_n})
    named = F.col("challenger_name").isNotNull()
    return (
        ranked.groupBy("challenger_id")
        .agg(
            F.min(F.when(named, F.struct(-F.col("name_n"), "challenger_name")))["challenger_name"]
            .alias("challenger_name"),
            F.min(F.struct(-F.col("role_n"), "challenger_position"))["challenger_position"].alias("role"),
            *[F.sum(c).alias(c) for c in ("n", "n_overturned", "n_unresolved")],
        )
        .withColumn("rate", ratio("n_overturned", "n"))
    )


def team_challenge_summary(challenges: DataFrame, teams: DataFrame) -> DataFrame:
    """Per challenging team and role, with the team's name.

    The team dimension is one row per club (a bounded, small table), so it
    is broadcast to the aggregated side.
    """
    agg = (
        with_role(challenges)
        .groupBy("challenging_team", "challenger_position")
        .agg(*outcome_stats())
    )
    names = teams.select(F.col("team_id").alias("challenging_team"), "team_name")
    return agg.join(F.broadcast(names), "challenging_team", "left").select(
        "challenging_team", "team_name", "challenger_position", "n", "n_overturned",
        "n_unresolved", ratio("n_overturned", "n").alias("rate"),
    )


def team_usage_by_inning(challenges: DataFrame, teams: DataFrame) -> DataFrame:
    """When each team spends its challenges: counts per inning and half, with their share."""
    used = challenges.groupBy("challenging_team", "inning", "half_inning").agg(
        F.count(F.lit(1)).alias("n"), count_true("is_overturned").alias("n_overturned"))
    total = F.sum("n").over(Window.partitionBy("challenging_team"))
    names = teams.select(F.col("team_id").alias("challenging_team"), "team_name")
    return used.withColumn("share", ratio(F.col("n"), total)).join(
        F.broadcast(names), "challenging_team", "left"
    ).select("challenging_team", "inning", "half_inning", "team_name", "n", "n_overturned", "share")


def grouped_rates(challenges: DataFrame, *group: str) -> DataFrame:
    """n, n_overturned, n_unresolved and rate per group (NULLs are groups)."""
    return challenges.groupBy(*group).agg(*outcome_stats()).withColumn(
        "rate", ratio("n_overturned", "n")
    )


def zone_overturn_rates(challenges: DataFrame) -> DataFrame:
    return grouped_rates(challenges, "zone", "original_call")


def pitch_type_overturns(challenges: DataFrame) -> DataFrame:
    return grouped_rates(with_role(challenges), "pitch_type", "challenger_position")


def daily_challenge_trend(challenges: DataFrame) -> DataFrame:
    """Per game day and role, with a seven-calendar-day trailing rate.

    Days are aggregated first, so the trailing window runs over one row per
    (day, role): a season is a few hundred rows per role whatever the volume.
    """
    daily = (
        with_role(challenges.where(F.col("game_date").isNotNull()))
        .groupBy("game_date", "challenger_position")
        .agg(F.count(F.lit(1)).alias("n"), count_true("is_overturned").alias("n_overturned"))
        .withColumn("day_no", F.unix_date(F.col("game_date")))
    )
    trailing = Window.partitionBy("challenger_position").orderBy("day_no").rangeBetween(-6, 0)
    return daily.select(
        "game_date", "challenger_position", "n", "n_overturned",
        ratio("n_overturned", "n").alias("rate"),
        F.sum("n").over(trailing).alias("n_7d"),
        F.sum("n_overturned").over(trailing).alias("n_overturned_7d"),
    ).withColumn("rate_7d", ratio("n_overturned_7d", "n_7d"))


def top_challengers(challenges: DataFrame, k: int = 10, min_n: int = 20) -> DataFrame:
    """The k best overturn rates per role among challengers with min_n challenges.

    The rank filter lets Spark insert a partial per-partition top-k before
    the shuffle, so only k candidates per role and task move.

    One scan: rows are first counted per (role, id, name), and names then follow
    from those few rows of each id. Ties go to the first name in order.
    """
    seen = (
        with_role(challenges.where(F.col("challenger_id").isNotNull()))
        .groupBy("challenger_position", "challenger_id", "challenger_name")
        .agg(F.count(F.lit(1)).alias("n"), count_true("is_overturned").alias("n_overturned"))
    )
    commonest = F.min(F.when(F.col("challenger_name").isNotNull(), F.struct(-F.col("n"), "challenger_name")))
    pairs = (
        seen.groupBy("challenger_position", "challenger_id")
        .agg(commonest["challenger_name"].alias("challenger_name"),
             *[F.sum(c).alias(c) for c in ("n", "n_overturned")])
        .where(F.col("n") >= F.lit(min_n))
        .withColumn("rate", ratio("n_overturned", "n"))
    )
    order = Window.partitionBy("challenger_position").orderBy(
        F.col("rate").desc(), F.col("n").desc(), F.col("challenger_id").asc()
    )
    return pairs.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k).select(
        "challenger_position", "rank", "challenger_id", "challenger_name", "n", "n_overturned", "rate"
    )


def role_rate_differences(challenges: DataFrame) -> DataFrame:
    """How far the roles' overturn rates differ, with a 95% interval.

    Challenges of one game aren't independent, so the error follows from each
    game's part in the difference. One row per pair of roles.
    """
    games = with_role(challenges).groupBy("game_pk").agg(*[
        value.alias(f"{name}_{role}") for role in S.ROLES for name, value in (
            ("n", count_true(F.col("challenger_position") == role)),
            ("overturned", count_true((F.col("challenger_position") == role) & F.col("is_overturned"))))])
    totals = games.agg(F.count(F.lit(1)).alias("games"), *[
        F.sum(c).alias(f"all_{c}") for c in games.columns if c != "game_pk"])

    def part(role: str) -> Column:
        rate = ratio(f"all_overturned_{role}", f"all_n_{role}")
        return (F.col(f"overturned_{role}") - rate * F.col(f"n_{role}")) / F.nullif(f"all_n_{role}", F.lit(0))

    pairs = F.array(*[
        F.struct(F.lit(a).alias("role_a"), F.lit(b).alias("role_b"),
                 ratio(f"all_overturned_{a}", f"all_n_{a}").alias("rate_a"),
                 ratio(f"all_overturned_{b}", f"all_n_{b}").alias("rate_b"), (part(a) - part(b)).alias("u"))
        for a, b in combinations(sorted(S.ROLES), 2)])
    # The totals are one row.
    each = games.join(F.broadcast(totals)).select("games", F.inline(pairs)).where("rate_a IS NOT NULL AND rate_b IS NOT NULL")
    spread = each.groupBy("role_a", "role_b", "rate_a", "rate_b", "games").agg(F.sum(F.col("u") * F.col("u")).alias("squares"))
    scale = F.when(F.col("games") > 1, F.col("games") / F.nullif(F.col("games") - 1, F.lit(0)))
    low, high = (F.col("diff") + sign * 1.96 * F.col("se") for sign in (-1, 1))
    return (
        spread.withColumn("diff", F.col("rate_a") - F.col("rate_b"))
        .withColumn("se", F.sqrt(scale * F.col("squares")))
        .select("role_a", "role_b", "rate_a", "rate_b", "diff", "se", low.alias("low"), high.alias("high"),
                ((low > 0) | (high < 0)).alias("is_clear"))
    )


TIMELINE_CHUNK = 1 << 16


def game_challenge_timeline(challenges: DataFrame, chunk: int = TIMELINE_CHUNK) -> DataFrame:
    """Running challenges, overturns and losses per team through each game.

    One row per stored row with a challenging team. Rows are first reduced
    to one per pitch position (game, team, at-bat, pitch) with its counts, a
    partial aggregation, so repeated rows cost nothing in the shuffle. The
    running window then runs over positions, whose number per game is bounded
    by the game itself, not by how often a row repeats. The output rows are
    regenerated from the counts: a position's rows are numbered 1..cnt
    (overturned first, then lost, then unresolved: rows tied on position
    may come in any order), in chunks of ``chunk`` that are spread across
    tasks before they are expanded, so a position repeated millions of times
    is not expanded by one task.
    """
    rows = challenges.where(F.col("challenging_team").isNotNull())
    positions = rows.groupBy("game_pk", "challenging_team", "at_bat_index", "pitch_index").agg(
        F.count(F.lit(1)).alias("cnt"),
        count_true("is_overturned").alias("c_true"),
        F.count(F.when(~F.col("is_overturned"), F.lit(1))).alias("c_false"),
    )
    before = (
        Window.partitionBy("game_pk", "challenging_team")
        .orderBy("at_bat_index", "pitch_index")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = positions.select(
        "game_pk", "challenging_team", "at_bat_index", "pitch_index", "cnt", "c_true", "c_false",
        F.coalesce(F.sum("cnt").over(before), F.lit(0)).alias("p_n"),
        F.coalesce(F.sum("c_true").over(before), F.lit(0)).alias("p_true"),
        F.coalesce(F.sum("c_false").over(before), F.lit(0)).alias("p_false"),
    )
    size = F.lit(chunk).cast("bigint")
    pieces = offsets.withColumn(
        "piece", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("cnt") - 1) / size)))
    ).repartition("game_pk", "challenging_team", "at_bat_index", "pitch_index", "piece")
    numbered = pieces.withColumn("r", F.explode(F.sequence(
        F.col("piece") * size + 1, F.least(F.col("cnt"), (F.col("piece") + 1) * size))))
    seq = F.col("p_n") + F.col("r")
    overturned = F.col("p_true") + F.least(F.col("r"), F.col("c_true"))
    lost = F.col("p_false") + F.greatest(F.lit(0), F.least(F.col("r") - F.col("c_true"), F.col("c_false")))
    return numbered.select(
        "game_pk", "challenging_team", "at_bat_index", "pitch_index",
        seq.cast("int").alias("seq"),
        seq.cast("int").alias("used_so_far"),
        overturned.cast("int").alias("overturned_so_far"),
        lost.cast("int").alias("lost_so_far"),
    )


def edge_distance_profile(challenges: DataFrame, half_width: float = 0.83) -> DataFrame:
    """Overturn rate by signed distance to the zone's edge, in one-inch bands."""
    located = challenges.where(
        F.col("px").isNotNull() & F.col("pz").isNotNull()
        & F.col("sz_top").isNotNull() & F.col("sz_bot").isNotNull()
    )
    d = signed_edge_distance("px", "pz", "sz_top", "sz_bot", half_width)
    banded = located.withColumn("band", F.floor(d * F.lit(12.0)).cast("int"))
    return (
        banded.groupBy("band", "original_call")
        .agg(F.count(F.lit(1)).alias("n"), count_true("is_overturned").alias("n_overturned"))
        .withColumn("rate", ratio("n_overturned", "n"))
    )


def challenger_name_variants(challenges: DataFrame) -> DataFrame:
    """Challenger ids stored under two or more exact spellings."""
    pairs = (
        challenges.where(F.col("challenger_id").isNotNull() & F.col("challenger_name").isNotNull())
        .groupBy("challenger_id", "challenger_name")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = Window.partitionBy("challenger_id")
    return (
        pairs.withColumn("n_names", F.count(F.lit(1)).over(per_id).cast("int"))
        .where(F.col("n_names") >= 2)
    )


def unresolved_challenges(challenges: DataFrame) -> DataFrame:
    no_outcome = F.col("is_overturned").isNull()
    no_challenger = F.col("challenger_id").isNull()
    missing = (
        F.when(no_outcome & no_challenger, F.lit("both"))
        .when(no_outcome, F.lit("outcome"))
        .otherwise(F.lit("challenger"))
    )
    return challenges.where(no_outcome | no_challenger).select(
        *S.CHALLENGE_KEY, "game_date", missing.alias("missing")
    )


def distinct_challengers_approx(challenges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct challengers per team and role.

    A relative standard deviation of 0.01 keeps every group's estimate inside a
    5% error band while the sketch stays a few kilobytes per group.
    """
    return (
        with_role(challenges)
        .groupBy("challenging_team", "challenger_position")
        .agg(F.approx_count_distinct("challenger_id", rsd).alias("n_challengers"),
             F.count(F.lit(1)).alias("n"))
    )


QUANTILES = (0.05, 0.25, 0.5, 0.75, 0.95)


def location_quantiles_approx(challenges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of pitch height within the zone, per role and outcome.

    ``percentile_approx`` merges fixed-size sketches, so its memory does not
    grow with the group; ``accuracy`` 10000 bounds the rank error at 1/10000
    of the group size.
    """
    v = (F.col("pz") - F.col("sz_bot")) / (F.col("sz_top") - F.col("sz_bot"))
    rows = with_role(
        challenges.where(
            F.col("pz").isNotNull() & F.col("sz_top").isNotNull() & F.col("sz_bot").isNotNull()
            & F.col("is_overturned").isNotNull() & (F.col("sz_top") != F.col("sz_bot"))
        )
    ).withColumn("v", v)
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    agg = rows.groupBy("challenger_position", "is_overturned").agg(
        F.percentile_approx("v", qs, accuracy).alias("values"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "challenger_position", "is_overturned",
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))).alias("i", "z"),
        "n",
    ).select("challenger_position", "is_overturned", F.col("z.q").alias("q"),
             F.col("z.value").alias("value"), "n")


def challenges_per_game(ledger: DataFrame, challenges: DataFrame) -> DataFrame:
    """Stored challenges per collected game, zero included."""
    counts = challenges.groupBy("game_pk").agg(F.count(F.lit(1)).alias("n_challenges"))
    return ledger.select("game_pk", "game_date").join(counts, "game_pk", "left").select(
        "game_pk", "game_date", F.coalesce(F.col("n_challenges"), F.lit(0)).alias("n_challenges")
    )


def home_away_overturns(ledger: DataFrame, challenges: DataFrame) -> DataFrame:
    """Challenges of home and away teams by half inning, counted per game before the ledger is joined."""
    per_game = challenges.groupBy("game_pk", "challenging_team", "half_inning").agg(
        F.count(F.lit(1)).alias("n"), count_true("is_overturned").alias("n_overturned"))
    side = (
        F.when(F.col("challenging_team") == F.col("home_team_id"), F.lit("home"))
        .when(F.col("challenging_team") == F.col("away_team_id"), F.lit("away"))
        .otherwise(F.lit("other"))
    )
    return (
        per_game.join(ledger.select("game_pk", "home_team_id", "away_team_id"), "game_pk")
        .groupBy(side.alias("side"), "half_inning")
        .agg(F.sum("n").alias("n"), F.sum("n_overturned").alias("n_overturned"))
        .withColumn("rate", ratio("n_overturned", "n"))
    )


def team_challenges_per_game(teams: DataFrame, ledger: DataFrame, challenges: DataFrame) -> DataFrame:
    """Per club: games collected, challenges made in them, and the mean per game."""
    sides = ledger.select("game_pk", F.explode(F.array("home_team_id", "away_team_id")).alias("team_id"))
    games = sides.groupBy("team_id").agg(F.count(F.lit(1)).alias("n_games"))
    made = (
        challenges.select("game_pk", F.col("challenging_team").alias("team_id"), "is_overturned")
        .where(F.col("team_id").isNotNull())
        .groupBy("game_pk", "team_id")
        .agg(F.count(F.lit(1)).alias("n_challenges"), count_true("is_overturned").alias("n_overturned"))
        .join(ledger.select("game_pk"), "game_pk", "left_semi")
        .groupBy("team_id")
        .agg(F.sum("n_challenges").alias("n_challenges"), F.sum("n_overturned").alias("n_overturned"))
    )
    out = (
        teams.select("team_id", "team_name")
        .join(games, "team_id", "left")
        .join(made, "team_id", "left")
    )
    return out.select(
        "team_id", "team_name",
        F.coalesce(F.col("n_games"), F.lit(0)).alias("n_games"),
        F.coalesce(F.col("n_challenges"), F.lit(0)).alias("n_challenges"),
        F.coalesce(F.col("n_overturned"), F.lit(0)).alias("n_overturned"),
        ratio(F.coalesce(F.col("n_challenges"), F.lit(0)), F.col("n_games")).alias("per_game"),
    )


def store_integrity_check(ledger: DataFrame, challenges: DataFrame) -> DataFrame:
    """Orphan challenges, collected games without challenges, and date mismatches.

    Challenges are counted per game and date before they meet the ledger. A
    game has at most one finding; a NULL date on either side is a mismatch.
    """
    stored = challenges.groupBy("game_pk", "game_date").agg(F.count(F.lit(1)).alias("n_rows"))
    games = ledger.select("game_pk", F.col("game_date").alias("ledger_date"), F.lit(True).alias("collected"))
    differs = F.coalesce(F.col("game_date") != F.col("ledger_date"), F.lit(True))
    per_game = stored.join(games, "game_pk", "full").groupBy("game_pk").agg(
        F.max("collected").alias("collected"),
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(differs, F.col("n_rows")).otherwise(F.lit(0))).alias("n_differ"),
    )
    kind = (
        F.when(F.col("collected").isNull(), F.lit("orphan_challenge"))
        .when(F.col("n_rows").isNull(), F.lit("empty_game"))
        .when(F.col("n_differ") > 0, F.lit("date_mismatch"))
    )
    n = F.when(kind == "date_mismatch", F.col("n_differ")).otherwise(F.coalesce("n_rows", F.lit(0)))
    return per_game.select(kind.alias("kind"), "game_pk", n.alias("n")).where(F.col("kind").isNotNull())
