"""The profile store: column statistics and value counts saved as Parquet.

Layout under ``root``::

    value_counts/table_name=<t>/profile_id=<p>/...
    column_stats/table_name=<t>/profile_id=<p>/...
    facts/<label>/table_name=<t>/profile_id=<p>/...
    manifest/...            one row per finished version of a profile

A profile consists of one part or, where rows arrived later, of several whose
counts add up.  Facts are further tables about a profile, such as the
distributions of its numbers, saved when first asked for.

Writes only ever add files.  A profile becomes visible when its manifest
row exists, and the manifest row is written after the value counts and the
statistics, so a profile that was half written is simply never read and is
rebuilt on the next registration.  Refreshing a table adds a new profile id
for that table alone; readers take the latest finished profile of each
table, so the old rows of that table are no longer seen and other tables
are not touched.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from column_atlas.operators.profile import merge_stats, merge_value_counts
from column_atlas.schema import (
    STATS_SCHEMA,
    VALUE_COUNTS_SCHEMA,
    ColumnInfo,
)

_COLUMN_STRUCT = T.StructType(
    [
        T.StructField("col_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]
)

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("profile_id", T.StringType(), False),
        T.StructField("written_at", T.TimestampNTZType(), False),
        T.StructField("n_columns", T.IntegerType(), False),
        T.StructField("columns", T.ArrayType(_COLUMN_STRUCT), False),
        T.StructField("version", T.LongType(), True),
        T.StructField("parts", T.ArrayType(T.StringType()), True),
        T.StructField("facts", T.MapType(T.StringType(), T.StringType()), True),
        T.StructField("batches", T.MapType(T.StringType(), T.LongType()), True),
    ]
)

# A profile made of more parts than this is rewritten as one.
MOST_PARTS = 16


def _with_partition(schema: T.StructType) -> T.StructType:
    return T.StructType(schema.fields + [T.StructField("profile_id", T.StringType())])


@dataclass(frozen=True)
class StoredProfile:
    """One finished version of a table's profile.

    ``parts`` names the folders whose statistics and value counts make it up,
    ``facts`` the folder of each further table about it, and ``batches`` the
    last batch of each stream that it includes.
    """

    table_name: str
    profile_id: str
    columns: tuple[ColumnInfo, ...]
    version: int = 1
    parts: tuple[str, ...] = ()
    facts: dict[str, str] = field(default_factory=dict)
    batches: dict[str, int] = field(default_factory=dict)


class ProfileStore:
    """Append-only Parquet store of profiles, partitioned by table and profile id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def stats_path(self) -> str:
        return f"{self.root}/column_stats"

    @property
    def values_path(self) -> str:
        return f"{self.root}/value_counts"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/manifest"

    def facts_path(self, label: str) -> str:
        return f"{self.root}/facts/{label}"

    # -- writing -----------------------------------------------------------

    def write(self, profiles: list[tuple[str, list[ColumnInfo], DataFrame, DataFrame]]) -> dict[str, StoredProfile]:
        """Save several tables' profiles with one write job per profile table.

        ``profiles`` holds (table_name, columns, stats_plan, value_counts_plan).
        The manifest rows that make the profiles visible are written last.
        Returns table -> profile.
        """
        if not profiles:
            return {}
        ids = {name: uuid.uuid4().hex for name, *_ in profiles}
        self._write_parts([(name, ids[name], stats, counts) for name, _, stats, counts in profiles])
        before = self.lookup(list(ids))
        done = {}
        for name, cols, _, _ in profiles:
            version = before[name].version + 1 if name in before else 1
            done[name] = StoredProfile(name, ids[name], tuple(cols), version, (ids[name],))
        self._publish(list(done.values()))
        return done

    def add_rows(
        self, name: str, columns: list[ColumnInfo], stats: DataFrame, counts: DataFrame, stream: str, batch_id: int
    ) -> StoredProfile:
        """Add the statistics and value counts of further rows to a table's profile.

        The rows are batch ``batch_id`` of ``stream``; a batch that the profile
        already includes changes nothing, so it may be sent again after a stop.
        A table without a profile gets one.  Facts about the earlier rows no
        longer hold and are left behind.
        """
        old = self.lookup([name]).get(name)
        if old is not None and old.batches.get(stream, -1) >= batch_id:
            return old
        if old is None:
            old = StoredProfile(name, "", tuple(columns), 0)
        elif [(c.col_name, c.data_type) for c in old.columns] != [(c.col_name, c.data_type) for c in columns]:
            raise ValueError(f"the columns of {name!r} differ from those of its saved profile")
        part = uuid.uuid4().hex
        self._write_parts([(name, part, stats, counts)])
        new = replace(
            old,
            profile_id=part,
            version=old.version + 1,
            parts=(*old.parts, part),
            facts={},
            batches={**old.batches, stream: batch_id},
        )
        if len(new.parts) > MOST_PARTS:
            whole = uuid.uuid4().hex
            self._write_parts([(name, whole, self.stats([new]), self.value_counts([new]))])
            new = replace(new, profile_id=whole, parts=(whole,))
        self._publish([new])
        return new

    def add_facts(self, label: str, profiles: list[StoredProfile], facts: DataFrame) -> dict[str, StoredProfile]:
        """Save a further table about some profiles, one write job for all of them.

        ``facts`` has a ``table_name`` column.  Returns the profiles' new versions.
        """
        fact_id = uuid.uuid4().hex
        facts.withColumn("profile_id", F.lit(fact_id)).write.mode("append").partitionBy(
            "table_name", "profile_id"
        ).parquet(self.facts_path(label))
        new = [replace(p, version=p.version + 1, facts={**p.facts, label: fact_id}) for p in profiles]
        self._publish(new)
        return {p.table_name: p for p in new}

    def _write_parts(self, parts: list[tuple[str, str, DataFrame, DataFrame]]) -> None:
        for path, at in ((self.values_path, 3), (self.stats_path, 2)):
            out = None
            for row in parts:
                part = row[at].withColumn("profile_id", F.lit(row[1]))
                out = part if out is None else out.unionByName(part)
            out.write.mode("append").partitionBy("table_name", "profile_id").parquet(path)

    def _publish(self, profiles: list[StoredProfile]) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [
            (
                p.table_name,
                p.profile_id,
                now,
                len(p.columns),
                [(c.col_name, c.ordinal, c.data_type, c.kind) for c in p.columns],
                p.version,
                list(p.parts),
                p.facts,
                p.batches,
            )
            for p in profiles
        ]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    # -- reading -----------------------------------------------------------

    def _read(self, path: str, schema: T.StructType) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def manifest(self) -> DataFrame:
        """Latest finished profile of each saved table (one row per table).

        The highest version counts, so writers' clocks need not agree; times
        only decide between writers that saved one version at once.
        """
        df = self._read(self.manifest_path, MANIFEST_SCHEMA)
        if df is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        latest = df.groupBy("table_name").agg(
            F.max_by(F.struct(*[c for c in MANIFEST_SCHEMA.names if c != "table_name"]), F.struct(F.coalesce("version", F.lit(0)), "written_at")).alias("m")
        )
        return latest.select("table_name", "m.*")

    def lookup(self, names: list[str]) -> dict[str, StoredProfile]:
        """Latest finished profile of each named table that has one.

        One small job over the manifest, whatever the number of names.
        """
        if not names:
            return {}
        rows = self.manifest().where(F.col("table_name").isin(list(names))).collect()
        out = {}
        for r in rows:
            cols = tuple(
                ColumnInfo(c["col_name"], c["ordinal"], c["data_type"], c["kind"])
                for c in sorted(r["columns"], key=lambda c: c["ordinal"])
            )
            out[r["table_name"]] = StoredProfile(
                r["table_name"],
                r["profile_id"],
                cols,
                r["version"] or 0,
                tuple(r["parts"] or [r["profile_id"]]),
                r["facts"] or {},
                r["batches"] or {},
            )
        return out

    def _select(self, path: str, schema: T.StructType, wanted: list[tuple[str, str]]) -> DataFrame:
        """Rows of the given (table, folder) pairs."""
        empty = self.spark.createDataFrame([], schema)
        if not wanted:
            return empty
        df = self._read(path, _with_partition(schema))
        if df is None:
            return empty
        # A predicate on partition columns only: Spark prunes to these folders.
        picked = df.where(F.concat_ws("/", "table_name", "profile_id").isin([f"{t}/{p}" for t, p in wanted]))
        return picked.select(*schema.names)

    def _merged(self, path: str, schema: T.StructType, profiles: list[StoredProfile], merge) -> DataFrame:
        """Rows of the profiles, those of several parts merged per table."""
        whole = [(p.table_name, p.parts[0]) for p in profiles if len(p.parts) == 1]
        split = [(p.table_name, part) for p in profiles if len(p.parts) > 1 for part in p.parts]
        found = self._select(path, schema, whole)
        if not split:
            return found
        merged = merge(self._select(path, schema, split))
        return found.unionByName(merged) if whole else merged

    def stats(self, profiles: list[StoredProfile]) -> DataFrame:
        return self._merged(self.stats_path, STATS_SCHEMA, profiles, merge_stats)

    def value_counts(self, profiles: list[StoredProfile]) -> DataFrame:
        return self._merged(self.values_path, VALUE_COUNTS_SCHEMA, profiles, merge_value_counts)

    def facts(self, label: str, schema: T.StructType, profiles: list[StoredProfile]) -> DataFrame:
        """The further table called ``label`` of those profiles that have it."""
        return self._select(
            self.facts_path(label), schema, [(p.table_name, p.facts[label]) for p in profiles if label in p.facts]
        )
