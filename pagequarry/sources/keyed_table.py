"""Upserts on plain Parquet, for the merge and streaming jobs."""

import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from pagequarry.errors import InputError
from pagequarry.sources import filesystem
from pagequarry.sources.datasets import SUCCESS_MARKER, write_parquet

# Lookups of up to MAX_LISTED_KEYS keys push down at most MAX_KEY_RANGES ranges. Larger ones use a single min/max range.
MAX_LISTED_KEYS = 2048
MAX_KEY_RANGES = 32
# Rewrite the snapshot only once the changes reach this fraction of its size, which bounds write amplification.
COMPACTION_RATIO = 0.25

_CHANGE_FIELDS = [
    StructField("_removed", BooleanType()),
    StructField("_version", LongType()),
]


class _Commit(NamedTuple):
    version: int
    attempt: int
    kind: str
    path: str


class KeyedTable:
    """A merge-on-read table, stored as a snapshot plus one folder of changes per merge.

    A merge writes only the changed keys and never modifies existing files. A commit becomes visible once its success
    marker exists, so an interrupted write leaves the previous version readable. Concurrent writers are not supported.
    After `compact_after` merges, the changes are compacted into one rollup, or into a new snapshot if they are large.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 64,
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_after = compact_after

    def read(self) -> DataFrame:
        """Read the current version. The returned DataFrame is unaffected by later merges."""
        df = self.read_before()
        if df is None:
            raise InputError(f"{self.path} does not hold a table")
        return df

    def read_before(
        self, version: int | None = None, among: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the table as it was before `version` (default: the next one), or return None if no commit precedes it.

        `among` restricts the result to its keys. Files are sorted by key, so the scan skips data outside their ranges.
        """
        commits = self._live_commits(version)
        if not commits:
            return None
        snapshot_df, changes_df = self._open(commits)
        if among is not None:
            range_filter = _in_ranges(
                self.keys[0], _compute_key_ranges(among, self.keys[0])
            )
            snapshot_df = _null_safe_filter_join(
                snapshot_df.filter(range_filter), among, self.keys, "semi"
            )
            changes_df = _null_safe_filter_join(
                changes_df.filter(range_filter), among, self.keys, "semi"
            )
        if len(commits) == 1:
            return snapshot_df
        latest_df = self._latest(changes_df) if len(commits) > 2 else changes_df
        unchanged_df = _null_safe_filter_join(
            snapshot_df, changes_df.select(*self.keys).distinct(), self.keys, "anti"
        )
        return unchanged_df.unionByName(
            latest_df.filter(~col("_removed")).select(*snapshot_df.columns)
        )

    def holds(self, version: int) -> bool:
        """Return whether `version` has been committed."""
        return any(commit.version == version for commit in self._commits())

    def replace(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Replace the table contents with a new snapshot of `df`, and return the rows read back from storage."""
        return self._commit(
            df, self._next_version() if version is None else version, "snapshot"
        )

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> DataFrame:
        """Replace all rows for each key in `df`, delete the keys in `removed`, and return `df` read back from storage.

        Rewriting a version supersedes its earlier attempts, so replaying a micro-batch is idempotent.
        """
        version = self._next_version() if version is None else version
        prior_commits = self._live_commits(before=version)
        if not prior_commits:
            return self.replace(df, version)
        changes_df = df.withColumn("_removed", lit(False))
        if removed is not None:
            tombstones_df = removed.select(*self.keys, lit(True).alias("_removed"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        committed_df = self._commit(
            changes_df.withColumn("_version", lit(version).cast("long")),
            version,
            "changes",
        )
        if len(prior_commits) >= self.compact_after:
            self._compact(version)
        return committed_df.filter(~col("_removed")).select(*df.columns)

    def superseded_folders(self) -> list[str]:
        """Return the folders not needed to read or replay the current version, which a retention policy may delete."""
        current_version = self._next_version() - 1
        required_commits = self._live_commits(before=current_version)
        return [
            commit.path
            for commit in self._commits()
            if commit.version < current_version and commit not in required_commits
        ]

    def _open(self, commits: list[_Commit]) -> tuple[DataFrame, DataFrame]:
        snapshot_df = self.spark.read.parquet(commits[0].path)
        schema = StructType(snapshot_df.schema.fields + _CHANGE_FIELDS)
        return snapshot_df, self.spark.read.schema(schema).parquet(
            *(commit.path for commit in commits[1:])
        )

    def _latest(self, changes_df: DataFrame) -> DataFrame:
        max_versions_df = changes_df.groupBy(*self.keys).agg(
            F.max("_version").alias("_version")
        )
        return _null_safe_filter_join(
            changes_df, max_versions_df, max_versions_df.columns, "semi"
        )

    def _compact(self, version: int) -> None:
        commits = self._live_commits(before=version + 1)
        snapshot_bytes, *change_bytes = (
            filesystem.get_size_bytes(self.spark, commit.path) for commit in commits
        )
        if sum(change_bytes) < COMPACTION_RATIO * snapshot_bytes:
            self._commit(
                self._latest(self._open(commits)[1]).orderBy(*self.keys),
                version,
                "rollup",
            )
        else:
            self.replace(self.read_before(version + 1).orderBy(*self.keys), version)

    def _commit(self, df: DataFrame, version: int, kind: str) -> DataFrame:
        attempt = max(
            (
                commit.attempt + 1
                for commit in self._commits()
                if commit.version == version
            ),
            default=0,
        )
        path = filesystem.join(
            self.path, f"{version:09d}.{attempt}-{kind}-{uuid.uuid4().hex}"
        )
        write_parquet(df.sortWithinPartitions(*self.keys), path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _next_version(self) -> int:
        return max((commit.version for commit in self._commits()), default=-1) + 1

    def _commits(self) -> list[_Commit]:
        commits = []
        for marker in filesystem.find(
            self.spark, self.path, f"*-{{snapshot,rollup,changes}}-*/{SUCCESS_MARKER}"
        ):
            folder = marker.rpartition("/")[0]
            commit_id, kind, _ = folder.rpartition("/")[2].split("-")
            version, _, attempt = commit_id.partition(".")
            commits.append(_Commit(int(version), int(attempt or 0), kind, folder))
        return sorted(commits)

    def _live_commits(self, before: int | None) -> list[_Commit]:
        """Return the latest snapshot, the latest rollup after it (if any), and each later version's latest attempt."""
        latest_attempts = {commit.version: commit for commit in self._commits()}
        live_commits: list[_Commit] = []
        for version, commit in latest_attempts.items():
            if before is None or version < before:
                live_commits = [
                    *{
                        "snapshot": [],
                        "rollup": live_commits[:1],
                        "changes": live_commits,
                    }[commit.kind],
                    commit,
                ]
        return live_commits


def _compute_key_ranges(keys_df: DataFrame, key: str) -> list[tuple]:
    """Return up to `MAX_KEY_RANGES` inclusive ranges that cover all non-null values of `key`."""
    values_df = keys_df.select(key).dropna()
    sorted_keys = sorted(
        values_df.limit(MAX_LISTED_KEYS + 1).toArrow()[key].to_pylist()
    )
    if len(sorted_keys) > MAX_LISTED_KEYS:
        return values_df.agg(F.min(key), F.max(key)).collect()
    step = 1 + len(sorted_keys) // (MAX_KEY_RANGES + 1)
    return [
        (sorted_keys[start], sorted_keys[start : start + step][-1])
        for start in range(0, len(sorted_keys), step)
    ]


def _in_ranges(key: str, ranges: list[tuple]) -> Column:
    condition = col(key).isNull()
    for low, high in ranges:
        condition |= col(key).between(low, high)
    return condition


def _null_safe_filter_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a semi or anti join using null-safe equality on the join keys."""
    renamed_df = right_df.select(
        *(col(name).alias(f"_other_{name}") for name in join_keys)
    )
    return left_df.join(
        renamed_df,
        [col(name).eqNullSafe(col(f"_other_{name}")) for name in join_keys],
        how,
    )
