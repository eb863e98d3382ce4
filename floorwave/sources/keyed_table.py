"""Upserts on plain Parquet, for clusters without a table format that supports MERGE.

Each batch writes only its changed rows, sorted by key, to a versioned directory that becomes visible once its
commit marker exists. Sorting gives each file and page a narrow key range, so lookups can skip irrelevant data.
Reads return the latest version of each key. Committed directories are never modified or deleted, so a
failure at any point leaves the table as of its last commit.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, lit, row_number

from floorwave.runtime import join_hot
from floorwave.settings import Keys
from floorwave.sources.files import FileTree

# Tiered compaction: this many commits at one level are merged into a single commit at the next. Reads then scan
# few directories, and each row is rewritten only a few times over the lifetime of the table.
COMPACTION_INTERVAL = 16

# Maximum number of ranges in the predicate that a lookup pushes down to the scan.
MAX_SCAN_RANGES = 64

_COMMIT_MARKER = "_COMMITTED"


class _Commit(NamedTuple):
    version: int
    since: int
    batch: str

    @property
    def folder(self) -> str:
        return f"{self.version:09d}-{self.since:09d}-{self.batch}"

    @property
    def span(self) -> int:
        """Number of earlier versions this commit supersedes; zero unless it is a compaction."""
        return self.version - self.since


class KeyedTable:
    """A persisted table with one current row per ``key`` and the columns declared in ``schema``.

    An instance sees its own commits and those made before it was opened. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Keys,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.key = list(key)
        self._spark = spark
        self._files = FileTree(spark, path)
        self._compact_every = compact_every
        self._nothing = spark.createDataFrame(
            [], f"{schema}, _version long, _deleted boolean"
        ).limit(0)
        self.columns = self._nothing.columns[:-2]
        commit_fields = (
            marker.split("/")[0].split("-", 2)
            for marker in self._files.find(f"*/{_COMMIT_MARKER}")
        )
        self._commits = [
            _Commit(int(version), int(since), batch_id)
            for version, since, batch_id in commit_fields
        ]

    def batches(self) -> list[str]:
        """Return the committed batch IDs, oldest first."""
        return [commit.batch for commit in self._commits if not commit.span]

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        return self._present(self._newest(self._live_commits()))

    def lookup(self, lookup_df: DataFrame, join_keys: Keys) -> DataFrame:
        """Return the current rows that match ``lookup_df`` on the key columns ``join_keys``.

        A range filter on the first join key, an ID or a timestamp, is pushed down to enable data skipping.
        """
        commits = self._live_commits()
        if not commits:
            return self.read()
        keys_df = (
            lookup_df.select(*join_keys)
            if list(join_keys) == self.key
            else lookup_df.select(*join_keys).distinct()
        )
        matched_df = join_hot(
            self._versions(commits).where(_build_range_filter(lookup_df, join_keys[0])),
            keys_df,
            join_keys,
            "left_semi",
        )
        return self._present(self._newest(commits, matched_df))

    def changes(self, batch_id: str) -> DataFrame:
        """Return the rows upserted by a committed batch."""
        return self._present(
            self._versions(
                [
                    commit
                    for commit in self._commits
                    if commit.batch == batch_id and not commit.span
                ]
            )
        )

    def commit(
        self, batch_id: str, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> DataFrame:
        """Atomically apply ``upserts`` and ``deletes``, whose keys must not overlap.

        Idempotent: an already committed batch is not rewritten. Its :meth:`changes` are returned in either case.
        """
        if batch_id not in self.batches():
            changes_df = upserts.selectExpr(*self.columns, "false AS _deleted")
            if deletes is not None:
                tombstones_df = deletes.selectExpr(*self.key, "true AS _deleted")
                changes_df = changes_df.unionByName(
                    tombstones_df, allowMissingColumns=True
                )
            self._write(batch_id, changes_df)
        self._compact()
        return self.changes(batch_id)

    def _compact(self) -> None:
        recent_commits = self._live_commits()[-self._compact_every :]
        if (
            len(recent_commits) == self._compact_every
            and recent_commits[0].span <= recent_commits[-1].span
        ):
            self._write(
                "compacted", self._newest(recent_commits), since=recent_commits[0].since
            )
            self._compact()

    def _write(
        self, batch_id: str, changes_df: DataFrame, since: int | None = None
    ) -> None:
        version = self._commits[-1].version + 1 if self._commits else 1
        commit = _Commit(version, since or version, batch_id)
        versioned_df = changes_df.withColumn("_version", lit(version)).to(
            self._nothing.schema
        )
        versioned_df.orderBy(*self.key).write.mode("overwrite").parquet(
            f"{self._files.path}/{commit.folder}"
        )
        self._files.mark(f"{commit.folder}/{_COMMIT_MARKER}")
        self._commits.append(commit)

    def _live_commits(self) -> list[_Commit]:
        live_commits = []
        for commit in self._commits:
            live_commits = [
                *(
                    earlier
                    for earlier in live_commits
                    if earlier.version < commit.since
                ),
                commit,
            ]
        return live_commits

    def _versions(self, commits: list[_Commit]) -> DataFrame:
        commit_dirs = [f"{self._files.path}/{commit.folder}" for commit in commits]
        return (
            self._spark.read.schema(self._nothing.schema).parquet(*commit_dirs)
            if commit_dirs
            else self._nothing
        )

    def _newest(
        self, commits: list[_Commit], versions_df: DataFrame | None = None
    ) -> DataFrame:
        versions_df = self._versions(commits) if versions_df is None else versions_df
        if len(commits) <= 1:
            return versions_df
        version_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_version"))
        )
        return (
            versions_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )

    def _present(self, versions_df: DataFrame) -> DataFrame:
        return versions_df.where("NOT _deleted").select(*self.columns)


def _build_range_filter(lookup_df: DataFrame, col_name: str) -> Column:
    """Build a predicate of literal ranges that covers a column's lookup values and skips large gaps between them."""
    encode_fn, decode_fn = (
        ("unix_micros", "timestamp_micros")
        if dict(lookup_df.dtypes)[col_name] == "timestamp"
        else ("", "")
    )
    values_df = lookup_df.selectExpr(f"{encode_fn}({col_name}) AS value")
    bound_exprs = (F.min("value"), F.max("value"))
    min_value, max_value = (bound or 0 for bound in values_df.agg(*bound_exprs).first())
    bucket = floor(
        (col("value") - float(min_value))
        * (MAX_SCAN_RANGES / (max_value - min_value + 1))
    )
    ranges = values_df.dropna().groupBy(bucket).agg(*bound_exprs).collect()
    return expr(
        " OR ".join(
            f"{col_name} BETWEEN {decode_fn}({lower}) AND {decode_fn}({upper})"
            for _, lower, upper in ranges
        )
        or "false"
    )
