"""The warehouse: three keyed tables plus three reject tables, as Parquet folders.

``games`` (the ledger, key game_pk), ``abs_challenges`` (key game_pk,
at_bat_index, pitch_index; partitioned by game_date) and
``savant_leaderboard`` (key pulled_date, challenge_type, entity_name;
partitioned by pulled_date). Parquet has no primary keys, so every append
is insert-if-absent: a left anti join on the key against what is stored,
with one writer at a time. Stored rows are never rewritten.

A batch is compared with stored rows of its own games, files or pull days
only: the rest is left out by its files' statistics or folders, and then by id.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..session import ensure_checkpoint_dir

TABLES: dict[str, tuple[T.StructType, str | None]] = {
    "games": (S.GAMES, None),
    "abs_challenges": (S.CHALLENGES, "game_date"),
    "savant_leaderboard": (S.LEADERBOARD, "pulled_date"),
    "game_rejects": (S.GAME_REJECTS, None),
    "feed_rejects": (S.FEED_REJECTS, None),
    "leaderboard_rejects": (S.FILE_REJECTS, None),
}
KEYS = {
    "games": ("game_pk",),
    "abs_challenges": S.CHALLENGE_KEY,
    "savant_leaderboard": S.LEADERBOARD_KEY,
    "game_rejects": ("game_pk", "n_landings", "reason"),
    "feed_rejects": ("feed_id",),
    "leaderboard_rejects": ("file_id",),
}
# Up to this many games, files or days of a batch are sent to all tasks.
BROADCAST_IDS = 1_000_000


@dataclass
class Warehouse:
    """Table folders under one root path, on any Hadoop-compatible store."""

    spark: SparkSession
    root: str
    adopted: dict[str, DataFrame] = field(default_factory=dict)

    def __post_init__(self) -> None:
        ensure_checkpoint_dir(self.spark)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _create(self, name: str) -> None:
        schema, part = TABLES[name]
        writer = self.spark.createDataFrame([], schema).write.mode("ignore")
        if part:
            writer = writer.partitionBy(part)
        writer.parquet(self.path(name))

    def create_tables(self) -> "Warehouse":
        """Create each missing table, empty and typed; existing data is kept.

        The tables are independent, so their (tiny) write jobs are submitted
        together from a few threads rather than one after another.
        """
        with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
            list(pool.map(self._create, TABLES))
        return self

    def table(self, name: str) -> DataFrame:
        """A table as stored, columns in declared order."""
        schema, rows = TABLES[name][0], self.written(name)
        if name in self.adopted:
            rows = self.adopted[name].select(
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]).unionByName(rows)
        return rows

    def written(self, name: str) -> DataFrame:
        """The rows of a table that were written here, without adopted ones."""
        schema, _ = TABLES[name]
        return self.spark.read.schema(schema).parquet(self.path(name)).select(*[f.name for f in schema.fields])

    def games(self) -> DataFrame:
        return self.table("games")

    def challenges(self) -> DataFrame:
        return self.table("abs_challenges")

    def leaderboard(self) -> DataFrame:
        return self.table("savant_leaderboard")

    def fill(self, name: str, rows: DataFrame) -> None:
        """Write rows with new, unique keys, without comparing them with stored ones."""
        schema, part = TABLES[name]
        typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        if part:
            # Range partitioning on (partition column, key) keeps each task on
            # a few folders while a single hot day is still split by key.
            key = [c for c in KEYS.get(name, ()) if c != part]
            typed = typed.repartitionByRange(part, *key)
        typed.write.mode("append").partitionBy(*([part] if part else [])).parquet(self.path(name))

    def stored_beside(self, name: str, rows: DataFrame) -> DataFrame | None:
        """Keys of the stored rows that share their first key column with ``rows``; None if there are no rows.

        Its range is a plain filter, which skips files and folders. A batch may
        span a wide range, for instance with a relisted game, so that the values
        themselves are compared next, if they are few enough to send to all tasks.
        """
        lead, key = KEYS[name][0], list(KEYS[name])
        offered = rows.select(lead).distinct()
        span = offered.agg(F.min(lead).alias("low"), F.max(lead).alias("high"), F.count(lead).alias("n")).first()
        if not span.n:
            return None
        near = self.table(name).select(*key).where(F.col(lead).between(F.lit(span.low), F.lit(span.high)))
        return near.join(F.broadcast(offered), lead, "left_semi") if 1 < span.n <= BROADCAST_IDS else near

    def insert_new(self, name: str, rows: DataFrame) -> None:
        """Append rows whose key is not stored yet.

        ``rows`` are read more than once, so they should come from a stored table
        or a checkpoint. Rows offered in one call must be unique per key.
        """
        stored = self.stored_beside(name, rows)
        if stored is not None:
            self.fill(name, rows.join(stored, list(KEYS[name]), "left_anti"))

    def load_existing(self, games: DataFrame | None = None,
                      challenges: DataFrame | None = None,
                      leaderboard: DataFrame | None = None) -> "Warehouse":
        """Adopt tables that earlier runs left elsewhere, with unique keys.

        They are read where they are; only new rows are written here.
        """
        self.create_tables()
        given = {"games": games, "abs_challenges": challenges, "savant_leaderboard": leaderboard}
        self.adopted |= {name: rows for name, rows in given.items() if rows is not None}
        return self

    def row_counts(self) -> DataFrame:
        counts = [
            self.table(n).agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(n).alias("table_name"), "n_rows")
            for n in ("games", "abs_challenges", "savant_leaderboard")
        ]
        out = counts[0]
        for c in counts[1:]:
            out = out.unionByName(c)
        return out
