"""A warehouse that takes each Gold version by its changes alone, with keys that last.

Every load has a folder of its own with the coins and times that no earlier load had, and
with the fact rows that the warehouse gains (``copies`` above 0) or loses (below 0). Rows
that stay are not written again. One appended line then names the folder and counts what
changed: without it nothing of a load is read, so one that stops half-way has no effect.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.keys import apply_keys, key_plans
from tidewater.operators.versions import at_version
from tidewater.schema import CALENDAR, FACT_COLUMNS, IDENTITY, MEASURES
from tidewater.sinks.warehouse import COLUMN_TYPES, LoadMismatchError

COUNTS = ["fact_rows", "kept_rows", "added_rows", "removed_rows", "new_coins", "new_times"]
LOADS = f"run_date DATE, {', '.join(f'{c} BIGINT' for c in COUNTS)}, folder STRING"


def _schema(columns: list[str]) -> str:
    return ", ".join(f"`{c}` {COLUMN_TYPES.get(c.upper(), 'DOUBLE')}" for c in columns)


COINS = _schema(["crypto_key", *IDENTITY])
TIMES = f"`timestamp` TIMESTAMP, {_schema(['date_key', *CALENDAR])}"
CHANGES = f"{_schema(FACT_COLUMNS)}, copies BIGINT"


def new_members(version: DataFrame, known: DataFrame, identity: list[str], key: str) -> DataFrame:
    """The members of a version's dimension that are not in ``known``, with their place in the version."""
    rest = [c for c in known.columns if c not in (key, *identity)]
    members = version.groupBy(*identity).agg(F.min(F.struct(F.col(key).alias("place"), *rest)).alias("_first"))
    return members.join(known, identity, "left_anti").select(*identity, "_first.*")


def digest(rows: DataFrame, copies: Column) -> tuple[int, int]:
    """Row count and a sum of row hashes, which do not depend on how copies of a row are split up."""
    hashed = F.xxhash64(*IDENTITY, "timestamp", *MEASURES).cast("decimal(20,0)")
    found = rows.agg(F.sum(copies), F.sum(copies.cast("decimal(15,0)") * hashed)).first()
    return int(found[0] or 0), int(found[1] or 0)


class ChangedWarehouse:
    """The warehouse at ``path``; created where there is none."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        spark.createDataFrame([], LOADS).write.mode("ignore").json(f"{self.path}/loads")

    def loads(self) -> DataFrame:
        """One row per finished load: the version and what it changed."""
        return self.spark.read.schema(LOADS).json(f"{self.path}/loads")

    def _read(self, table: str, schema: str, folders: list[str]) -> DataFrame:
        paths = [f"{self.path}/{folder}/{table}" for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _folders(self) -> list[str]:
        return [r["folder"] for r in self.loads().select("folder").collect()]

    def coins(self) -> DataFrame:
        return self._read("coins", COINS, self._folders())

    def times(self) -> DataFrame:
        return self._read("times", TIMES, self._folders())

    def facts(self) -> DataFrame:
        """The fact rows held now, repeated ones as often as they are held."""
        held = self._read("changes", CHANGES, self._folders()).groupBy(*FACT_COLUMNS).agg(F.sum("copies").alias("copies"))
        return held.where("copies > 0").select(*FACT_COLUMNS, F.explode(F.sequence(F.lit(1).cast("bigint"), "copies"))).drop("col")

    def load(self, coins: DataFrame, times: DataFrame, facts: DataFrame, version: date) -> None:
        """Bring the warehouse to ``version`` of the three Gold tables.

        Fact rows without a coin or time are left out. A version that is loaded already, or
        is older than the last one loaded, changes nothing. Raises when the rows held after
        the load are not those of the version.
        """
        done = self.loads().collect()
        if done and version <= max(r["run_date"] for r in done):
            return
        folders = [r["folder"] for r in done]
        own = f"load-{version.isoformat()}-{uuid.uuid4().hex[:12]}"
        coins, times, facts = (at_version(df, version) for df in (coins, times, facts))

        members = [
            (new_members(coins, self._read("coins", COINS, folders), IDENTITY, "crypto_key"), "coins", "crypto_key", COINS, "new_coins"),
            (new_members(times, self._read("times", TIMES, folders), ["timestamp"], "date_key"), "times", "date_key", TIMES, "new_times"),
        ]
        place = F.col("place").cast("double")
        counts = {}
        for (rows, table, key, schema, count), (n, bounds) in zip(members, key_plans([(m[0], place) for m in members])):
            # Keys have no gaps, so the greatest is the number of members so far.
            greatest = sum(r[count] for r in done)
            order = [F.col(c) for c in ("place", *(IDENTITY if table == "coins" else ["timestamp"]))]
            numbered = apply_keys(rows, order, place, key, bounds).withColumn(key, F.col(key) + greatest)
            columns = self.spark.createDataFrame([], schema).columns
            numbered.select(*columns).write.parquet(f"{self.path}/{own}/{table}")
            counts[count] = n

        known_coins, known_times = self._read("coins", COINS, [*folders, own]), self._read("times", TIMES, [*folders, own])
        own_coins = coins.select(F.col("crypto_key").alias("_coin"), *IDENTITY).join(known_coins, IDENTITY)
        own_times = times.select(F.col("date_key").alias("_time"), "timestamp").join(known_times.select("timestamp", "date_key"), "timestamp")
        rows = (
            facts.select(F.col("crypto_key").alias("_coin"), F.col("date_key").alias("_time"), *MEASURES)
            .join(own_coins, "_coin").join(own_times, "_time")
        )
        held = self._read("changes", CHANGES, folders).withColumn("copies", -F.col("copies"))
        both = rows.select(*FACT_COLUMNS, F.lit(1).cast("bigint").alias("copies")).unionByName(held)
        changed = both.groupBy(*FACT_COLUMNS).agg(F.sum("copies").alias("copies")).where("copies != 0")
        changed.write.parquet(f"{self.path}/{own}/changes")

        now = self._read("changes", CHANGES, [*folders, own])
        found = digest(now.join(known_coins, "crypto_key").join(known_times, "date_key"), F.col("copies"))
        wanted = digest(
            facts.select("crypto_key", "date_key", *MEASURES).join(coins, "crypto_key").join(times, "date_key"), F.lit(1).cast("bigint")
        )
        if found != wanted:
            raise LoadMismatchError(f"the warehouse does not hold the rows of version {version}: {found[0]} for {wanted[0]}")
        written = self._read("changes", CHANGES, [own])
        added = written.agg(F.coalesce(F.sum(F.greatest("copies", F.lit(0))), F.lit(0))).first()[0]
        before = max(done, key=lambda r: r["run_date"])["fact_rows"] if done else 0
        kept = wanted[0] - added
        counts |= {"fact_rows": wanted[0], "kept_rows": kept, "added_rows": added, "removed_rows": before - kept}
        line = [(version, *(counts[c] for c in COUNTS), own)]
        self.spark.createDataFrame(line, LOADS).coalesce(1).write.mode("append").json(f"{self.path}/loads")
