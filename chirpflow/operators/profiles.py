"""Current user profiles merged from periodic snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chirpflow.operators.ranking import top_users

PROFILE_COLUMNS = ["user_id", "screen_name", "name", "followers_count", "friends_count",
                   "lang", "verified", "snapshot_at"]

# Preference among snapshots of one user: latest, then most followers, then the
# smallest handle; the remaining columns only make the order total, so that merging in
# any order or batching gives the same table.
def preference() -> list:
    return [
        F.col("snapshot_at").desc(), F.col("followers_count").desc(),
        F.col("screen_name").asc(), F.col("name").asc_nulls_first(),
        F.col("friends_count").asc(), F.col("lang").asc_nulls_first(), F.col("verified").asc(),
    ]


def latest_profiles(snapshots: DataFrame) -> DataFrame:
    """One row per user: the preferred snapshot. Null fields are kept as they are.

    ``row_number() = 1`` runs as a window group limit, so each map task sends at most
    one row per user, however many snapshots a user has.
    """
    w = Window.partitionBy("user_id").orderBy(*preference())
    return (snapshots.select(*PROFILE_COLUMNS)
            .withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def merge_profiles(current: DataFrame | None, snapshots: DataFrame) -> DataFrame:
    """Upsert a batch of snapshots into a profile table.

    New users are inserted and changed ones updated. Because the preference order is
    total, the result does not depend on batch order and a repeated merge is a no-op.
    """
    rows = snapshots.select(*PROFILE_COLUMNS)
    if current is not None:
        rows = current.select(*PROFILE_COLUMNS).unionByName(rows)
    return latest_profiles(rows)


def top_users_enriched(tweets: DataFrame, snapshots: DataFrame, k: int = 10) -> DataFrame:
    """The top ``k`` authors with handle, name and followers from their current profile.

    Snapshots are first cut to the k users with a broadcast semi-join (k rows).
    """
    top = top_users(tweets, k)
    ids = F.broadcast(top.select("user_id"))
    profiles = latest_profiles(snapshots.join(ids, "user_id", "left_semi"))
    return (top.join(profiles, "user_id", "left")
            .select("user_rank", "user_id", "retweet_count", "screen_name", "name",
                    "followers_count"))


UPSERT_PROFILES_SQL = """
SELECT user_id, screen_name, name, followers_count, friends_count, lang, verified, snapshot_at
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY snapshot_at DESC,
             followers_count DESC, screen_name ASC, name ASC NULLS FIRST, friends_count ASC,
             lang ASC NULLS FIRST, verified ASC) AS rn FROM account_snapshots) WHERE rn = 1"""


class ProfileTable:
    """A profile table kept as numbered versions under one folder.

    ``merge`` writes version N+1 from version N and a batch of snapshots and marks it
    committed only when the write has succeeded, so a stopped merge leaves the current
    version untouched. Readers take the highest committed version.
    """

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        from chirpflow.sinks.fs import glob_paths
        found = glob_paths(self.spark, f"{self.root}/version=*/_SUCCESS")
        return sorted(int(p.rsplit("/", 2)[-2].split("=", 1)[1]) for p in found)

    def current(self) -> DataFrame:
        versions = self._versions()
        if not versions:
            return self.spark.createDataFrame([], ", ".join(
                f"{c} {t}" for c, t in zip(PROFILE_COLUMNS, PROFILE_TYPES)))
        return self.spark.read.parquet(f"{self.root}/version={versions[-1]:06d}").select(
            *PROFILE_COLUMNS)

    def merge(self, snapshots: DataFrame) -> int:
        """Upsert ``snapshots``; returns the new version number."""
        versions = self._versions()
        current = self.current() if versions else None
        version = (versions[-1] + 1) if versions else 1
        merged = merge_profiles(current, snapshots)
        merged.write.mode("overwrite").parquet(f"{self.root}/version={version:06d}")
        return version


PROFILE_TYPES = ["bigint", "string", "string", "bigint", "bigint", "string", "boolean",
                 "timestamp"]
