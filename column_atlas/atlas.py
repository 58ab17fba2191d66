"""The collection: registered tables, their profiles and the queries over them.

``Atlas(spark)`` keeps profiles as lazy plans over the registered
DataFrames: nothing is written, and a query only profiles the columns it
needs.  ``Atlas(spark, root)`` saves each table's profile under ``root``
once, reuses it on later registrations, and answers every query from the
saved profiles alone; tables profiled earlier join a new collection through
``attach`` without reading their data.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from column_atlas.operators import changes as change_ops
from column_atlas.operators import containment as containment_ops
from column_atlas.operators import dependencies as dependency_ops
from column_atlas.operators import distributions as distribution_ops
from column_atlas.operators import identifiers as identifier_ops
from column_atlas.operators import labels as label_ops
from column_atlas.operators import names as name_ops
from column_atlas.operators import outliers as outlier_ops
from column_atlas.operators import references as reference_ops
from column_atlas.operators import spellings as spelling_ops
from column_atlas.operators import ranges as range_ops
from column_atlas.operators import summary as summary_ops
from column_atlas.operators import text_types as text_type_ops
from column_atlas.operators import values as value_ops
from column_atlas.operators.profile import column_stats_plan, sql_string, value_counts_plan
from column_atlas.schema import (
    COLUMNS_SCHEMA,
    KEY,
    STATS_COLUMNS,
    STATS_SCHEMA,
    STRING,
    TIME,
    VALUE_COUNTS_SCHEMA,
    ColumnInfo,
    check_table_name,
    clean_columns,
    describe_columns,
    normalize_kind,
    parse_ref,
    parse_refs,
)
from column_atlas.sources.store import ProfileStore, StoredProfile


@dataclass
class _Table:
    name: str
    columns: tuple[ColumnInfo, ...]
    frame: DataFrame | None = None
    profile: StoredProfile | None = None
    facts: dict[str, DataFrame] = field(default_factory=dict)

    def column(self, col_name: str) -> ColumnInfo | None:
        for c in self.columns:
            if c.col_name == col_name:
                return c
        return None


class Atlas:
    """A collection of profiled tables and the discovery queries over it."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.store = ProfileStore(spark, root) if root else None
        self._tables: dict[str, _Table] = {}
        self._looked_up: dict[str, _Table] = {}

    # -- collection ---------------------------------------------------------

    @property
    def tables(self) -> list[str]:
        return list(self._tables)

    def _profile_plans(self, name: str, df: DataFrame):
        cols = describe_columns(df.schema)
        return (name, cols, column_stats_plan(df, name), value_counts_plan(df, name))

    def register(self, df: DataFrame, name: str, refresh: bool = False) -> "Atlas":
        """Add a table: clean its names, classify its columns and profile it.

        With a store, an existing finished profile is reused unless
        ``refresh`` is set; otherwise one is written.  Registering a name
        again replaces the earlier entry, so results never repeat.
        """
        self.register_many([(name, df)], refresh=refresh)
        return self

    def register_many(
        self,
        tables: Iterable[tuple[str, DataFrame]],
        refresh: bool = False,
        batch_size: int = 50,
    ) -> list[str]:
        """Register many tables, writing new profiles in batches of ``batch_size``.

        Tables whose finished profile is already saved are not read again,
        so a run that stopped part-way resumes where it left off.  Returns
        the names registered.  Of a name given twice the last table counts.

        Each table is also a temporary SQL view under its name.
        """
        items = list({check_table_name(n): clean_columns(df) for n, df in tables}.items())
        self._looked_up.clear()
        for name, df in items:
            df.createOrReplaceTempView("`" + name.replace("`", "``") + "`")
        if self.store is None:
            for name, df in items:
                self._tables[name] = _Table(name, tuple(describe_columns(df.schema)), frame=df)
            return [n for n, _ in items]
        saved = {} if refresh else self.store.lookup([n for n, _ in items])
        todo = [(n, df) for n, df in items if n not in saved]
        for start in range(0, len(todo), batch_size):
            plans = [self._profile_plans(n, df) for n, df in todo[start : start + batch_size]]
            saved |= self.store.write(plans)
        for name, df in items:
            prof = saved[name]
            self._tables[name] = _Table(name, prof.columns, frame=df, profile=prof)
        return [n for n, _ in items]

    def attach(self, names: Iterable[str]) -> DataFrame:
        """Add already profiled tables from the store, without reading their data.

        Returns one row per distinct requested name: table_name, attached
        (a finished profile exists) and n_columns (NULL when not attached).
        """
        wanted = []
        for n in names:
            if n not in wanted:
                wanted.append(n)
        found = self.store.lookup(wanted) if self.store is not None else {}
        rows = []
        for n in wanted:
            prof = found.get(n)
            if prof is not None:
                self._tables[n] = _Table(n, prof.columns, profile=prof)
            rows.append((n, prof is not None, len(prof.columns) if prof else None))
        return self.spark.createDataFrame(rows, "table_name string, attached boolean, n_columns int")

    def frame(self, name: str) -> DataFrame:
        """The cleaned DataFrame of a table registered in this session."""
        t = self._tables[name]
        if t.frame is None:
            raise LookupError(f"table {name!r} was attached from saved profiles; its data is not loaded")
        return t.frame

    # -- metadata ----------------------------------------------------------

    def _selected(self, tables) -> list[_Table]:
        if tables is None:
            return list(self._tables.values())
        return [self._tables[t] for t in tables if t in self._tables]

    def column_info(self, table: str, col: str) -> ColumnInfo | None:
        t = self._tables.get(table) or self._looked_up.get(table)
        return t.column(col) if t else None

    def _look_up(self, keys: list[tuple[str, str]]) -> None:
        """Find referenced tables that are saved but not part of the collection, in one job."""
        missing = {t for t, _ in keys} - self._tables.keys() - self._looked_up.keys()
        if missing and self.store is not None:
            for name, prof in self.store.lookup(sorted(missing)).items():
                self._looked_up[name] = _Table(name, prof.columns, profile=prof)

    def known(self, refs, kinds=None) -> list[tuple[str, str]]:
        """The distinct references that name a column of the given kinds, in the collection or the store."""
        out = []
        keys = parse_refs(refs)
        self._look_up(keys)
        for t, c in keys:
            info = self.column_info(t, c)
            if info is not None and (kinds is None or info.kind in kinds):
                out.append((t, c))
        return out

    def columns(self, tables=None) -> DataFrame:
        """table_name, col_name, ordinal, data_type, kind of every column."""
        rows = [
            (t.name, c.col_name, c.ordinal, c.data_type, c.kind)
            for t in self._selected(tables)
            for c in t.columns
        ]
        return self.spark.createDataFrame(rows, COLUMNS_SCHEMA)

    def targets(self, keys: list[tuple[str, str]]) -> DataFrame:
        """A small frame of (table_name, col_name) keys built from the caller's list."""
        return self.spark.createDataFrame(keys, "table_name string, col_name string")

    # -- profiles ----------------------------------------------------------

    def _restrict(self, df: DataFrame, keys: list[tuple[str, str]]) -> DataFrame:
        if not keys:
            return df.where(F.lit(False))
        columns: dict[str, list[str]] = {}
        for t, c in keys:
            columns.setdefault(t, []).append(sql_string(c))
        return df.where(
            " OR ".join(f"(table_name = {sql_string(t)} AND col_name IN ({', '.join(cs)}))" for t, cs in columns.items())
        )

    def _union(self, parts: list[DataFrame], schema) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def _plan_scope(self, tables, refs):
        """Per table, the columns a lazily planned query needs (None means all)."""
        chosen = self._selected(tables)
        if refs is None:
            return [(t, None) for t in chosen]
        keys = parse_refs(refs)
        if tables is None:
            self._look_up(keys)
            chosen += [t for name, t in self._looked_up.items() if name not in self._tables]
        scope = []
        for t in chosen:
            cols = [c for tt, c in keys if tt == t.name and t.column(c) is not None]
            if cols:
                scope.append((t, cols))
        return scope

    def _stats_all(self, tables=None, refs=None, kinds=None) -> DataFrame:
        """Statistics of the chosen tables, or of the referenced columns.

        ``kinds`` limits lazily planned statistics to columns of those
        kinds, so a range search reads only numeric or time columns.
        """
        scope = self._plan_scope(tables, refs)
        lazy = []
        saved = []
        for t, cols in scope:
            if t.profile is None:
                if kinds is not None:
                    keep = [c.col_name for c in t.columns if c.kind in kinds]
                    cols = keep if cols is None else [c for c in cols if c in keep]
                    if not cols:
                        continue
                lazy.append(column_stats_plan(t.frame, t.name, cols))
            else:
                saved.append(t.profile)
        parts = lazy
        if saved:
            stored = self.store.stats(saved)
            if refs is not None:
                stored = self._restrict(stored, parse_refs(refs))
            if kinds is not None:
                stored = stored.where(F.col("kind").isin(list(kinds)))
            parts = parts + [stored]
        return self._union(parts, STATS_SCHEMA)

    def column_stats(self, tables=None, refs=None) -> DataFrame:
        """Statistics rows (see schema.STATS_COLUMNS) of the chosen tables or columns."""
        return self._stats_all(tables, refs).select(*STATS_COLUMNS)

    def value_counts(self, refs=None, tables=None) -> DataFrame:
        """Value counts of the chosen string columns (all of them by default).

        For tables held as lazy plans only the requested columns are
        unpivoted; saved value counts are pruned to the table's partition
        and filtered on col_name at the Parquet scan.
        """
        scope = self._plan_scope(tables, refs)
        lazy = []
        saved = []
        for t, cols in scope:
            if t.profile is None:
                lazy.append(value_counts_plan(t.frame, t.name, cols))
            else:
                saved.append(t.profile)
        parts = lazy
        if saved:
            stored = self.store.value_counts(saved)
            if refs is not None:
                stored = self._restrict(stored, [k for k in parse_refs(refs) if k[0] in {p.table_name for p in saved}])
            parts = parts + [stored]
        return self._union(parts, VALUE_COUNTS_SCHEMA)

    def row_counts(self, tables=None) -> DataFrame:
        """table_name, row_count of each chosen table, from its profile where one is saved."""
        scope = self._selected(tables)
        parts = [
            t.frame.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t.name).alias("table_name"), "row_count")
            for t in scope
            if t.profile is None
        ]
        saved = [t.profile for t in scope if t.profile is not None]
        if saved:
            parts.append(self.store.stats(saved).where(F.col("ordinal") == 1).select("table_name", "row_count"))
        return self._union(parts, "table_name string, row_count bigint")

    def _facts(self, label: str, schema, build, tables=None) -> DataFrame:
        """A further table about the chosen tables; ``build(name)`` makes what isn't known yet.

        With a store it is saved for later sessions, in one write job for all tables.
        """
        chosen = self._selected(tables)
        if self.store is None:
            for t in chosen:
                if label not in t.facts:
                    t.facts[label] = build(t.name)
            return self._union([t.facts[label] for t in chosen], schema)
        todo = [t for t in chosen if label not in t.profile.facts]
        if todo:
            facts = self._union([build(t.name) for t in todo], schema)
            saved = self.store.add_facts(label, [t.profile for t in todo], facts)
            for t in todo:
                t.profile = saved[t.name]
        return self.store.facts(label, schema, [t.profile for t in chosen])

    # -- kinds and ranges ----------------------------------------------------

    def columns_of_kind(self, kind: str, tables=None) -> DataFrame:
        """Columns of one kind, or all for 'all'; aliases int, integer, timestamp; any case."""
        wanted = normalize_kind(kind)
        cols = self.columns(tables)
        if wanted is None:
            cols = cols.where(F.lit(False))
        elif wanted != "all":
            cols = cols.where(F.col("kind") == wanted)
        return cols.select("table_name", "col_name", "kind")

    def _bounds(self, kinds, refs=None) -> DataFrame:
        """Bounds of the columns of the given kinds, and of text columns found to hold such values."""
        names = [*KEY, "kind", "num_min", "num_max", "time_min", "time_max"]
        stats = self._stats_all(refs=refs, kinds=kinds).select(*names)
        label = text_type_ops.LABEL
        scope = [t for t, _ in self._plan_scope(None, refs)]
        parts = [t.facts[label] for t in scope if label in t.facts]
        saved = [t.profile for t in scope if t.profile is not None and label in t.profile.facts]
        if saved:
            parts.append(self.store.facts(label, text_type_ops.SCHEMA, saved))
        if not parts:
            return stats
        texts = text_type_ops.as_kinds(self._union(parts, text_type_ops.SCHEMA)).where(F.col("kind").isin(list(kinds)))
        if refs is not None:
            texts = self._restrict(texts, parse_refs(refs))
        return stats.unionByName(texts.select(*names))

    def numeric_columns_within(self, lo, hi) -> DataFrame:
        return range_ops.numeric_columns_within(self._bounds(range_ops.RANGE_KINDS), lo, hi)

    def time_columns_within(self, lo, hi) -> DataFrame:
        return range_ops.time_columns_within(self._bounds([TIME]), lo, hi)

    def numeric_ranges(self, refs) -> DataFrame:
        return range_ops.numeric_ranges(self._bounds(range_ops.RANGE_KINDS, self.known(refs)))

    def numeric_ranges_all(self, tables=None) -> DataFrame:
        """Bounds of every numeric and boolean column of the chosen tables."""
        return range_ops.numeric_ranges(self._stats_all(tables, kinds=range_ops.RANGE_KINDS))

    def time_ranges(self, refs) -> DataFrame:
        return range_ops.time_ranges(self._bounds([TIME], self.known(refs)))

    def _probe(self, ref) -> tuple[str, str]:
        found = self.known([ref])
        if not found:
            raise LookupError(f"no profiled column {'^'.join(parse_ref(ref))}")
        return found[0]

    def similar_numeric_columns(self, ref, threshold: float = 0.0) -> DataFrame:
        """Columns ranked by IoU of their range with the probe column's, best first."""
        probe = self._bounds(range_ops.RANGE_KINDS, [self._probe(ref)])
        return range_ops.similar_to_probe(self._bounds(range_ops.RANGE_KINDS), probe, threshold).orderBy(
            F.desc("iou"), "table_name", "col_name"
        )

    def columns_overlapping(self, lo, hi, threshold: float = 0.0) -> DataFrame:
        return range_ops.columns_overlapping(self._bounds(range_ops.RANGE_KINDS), lo, hi, threshold)

    def similar_numeric_pairs(self, threshold: float = 0.5) -> DataFrame:
        return range_ops.similar_pairs(self._bounds(range_ops.RANGE_KINDS), threshold)

    # -- what columns hold ---------------------------------------------------

    def retype_text_columns(self, share: float = 0.95, tables=None) -> DataFrame:
        """Text columns that hold dates or numbers, with their bounds.

        Afterwards range and time searches also find these columns; with a
        store, later sessions' searches do so too.
        """
        found = self._facts(
            text_type_ops.LABEL,
            text_type_ops.SCHEMA,
            lambda name: text_type_ops.text_types(self.value_counts(tables=[name])),
            tables,
        )
        return text_type_ops.mostly(found, share)

    def distributions(self, tables=None) -> DataFrame:
        """Count, mean, standard deviation and percentiles of every numeric column.

        Percentiles come from quantile sketches, which are saved with the
        profile; a table attached without them needs its data registered.
        """
        return distribution_ops.describe(self._number_sketches(tables))

    def _number_sketches(self, tables) -> DataFrame:
        return self._facts(
            distribution_ops.LABEL,
            distribution_ops.SCHEMA,
            lambda name: distribution_ops.number_sketches(self.frame(name), name),
            tables,
        )

    def similar_distributions(self, distance: float = 0.11, tables=None) -> DataFrame:
        """Pairs of numeric columns whose values are distributed alike, from the sketches of ``distributions``."""
        return distribution_ops.similar_distributions(self._number_sketches(tables), distance)

    def label_columns(self, intervals: dict, dictionary_refs, share: float = 0.8, tables=None) -> DataFrame:
        """Columns most of whose values lie in an interval or occur in a dictionary column.

        ``intervals`` maps a label to (low, high), both excluded; a dictionary
        column labels by its name.  Numeric columns need the tables' data.
        """
        keys = self._string_refs(dictionary_refs)
        dictionary = self.value_counts(keys).select(F.col("col_name").alias("label"), "col_value")
        numbers = self._union(
            [label_ops.interval_shares(self.frame(t.name), t.name, intervals) for t in self._selected(tables)],
            label_ops.SCHEMA,
        )
        texts = label_ops.dictionary_shares(self.value_counts(tables=tables), dictionary)
        return numbers.unionByName(texts).where(F.col("share") >= F.lit(float(share)))

    def column_dependencies(self, share: float = 0.95, tables=None) -> DataFrame:
        """Columns whose value follows from another column of their table; needs the tables' data."""
        return self._union(
            [dependency_ops.dependencies(self.frame(t.name), t.name, share) for t in self._selected(tables)],
            dependency_ops.SCHEMA,
        )

    def key_references(self, share: float = 0.5, key_share: float = 0.1, tables=None) -> DataFrame:
        """Text and whole-number columns that refer to a key column of another table; needs the tables' data."""
        frames = {t.name: self.frame(t.name) for t in self._selected(tables)}
        return reference_ops.key_references(frames, share, key_share)

    def row_identifiers(self, share: float = 0.95, tables=None) -> DataFrame:
        """The smallest sets of columns that tell a table's rows apart; needs the tables' data."""
        return self._union(
            [identifier_ops.row_identifiers(self.frame(t.name), t.name, share) for t in self._selected(tables)],
            identifier_ops.SCHEMA,
        )

    def contained_tables(self, share: float = 0.9, tables=None) -> DataFrame:
        """Tables most of whose rows are also found in another one; needs the tables' data."""
        return containment_ops.contained_tables({t.name: self.frame(t.name) for t in self._selected(tables)}, share)

    def compare_delivery(self, name: str, later: DataFrame) -> DataFrame:
        """What changed between a table's profile and its next delivery, column by column.

        Of the earlier delivery only the profile is read, which may be saved
        and unattached.
        """
        self._look_up([(name, "")])
        if name not in self._tables and name not in self._looked_up:
            raise LookupError(f"table {name!r} has no profile")
        known = self._tables.get(name) or self._looked_up[name]
        refs = [(name, c.col_name) for c in known.columns]
        new = Atlas(self.spark).register(later, name)
        return change_ops.compare_profiles(
            self._stats_all(refs=refs), self.value_counts(refs), new._stats_all(), new.value_counts()
        )

    def spelling_variants(self, tables=None) -> DataFrame:
        """Values that differ from a commoner spelling of their column by case or white space only."""
        return spelling_ops.spelling_variants(self.value_counts(tables=tables))

    def format_breaks(self, share: float = 0.95, tables=None) -> DataFrame:
        """Values that break the one format, such as 99999, that ``share`` of their text column follows."""
        return outlier_ops.format_breaks(self.value_counts(tables=tables), share)

    def outlying_values(self, reach: float = 3.0, tables=None) -> DataFrame:
        """Numbers and times further than ``reach`` quartile distances from the rest; needs the tables' data."""
        parts = [outlier_ops.measured_values(self.frame(t.name), t.name) for t in self._selected(tables)]
        return outlier_ops.outlying_values(self._union(parts, outlier_ops.SCHEMA), reach)

    # -- values ------------------------------------------------------------

    def _string_refs(self, refs) -> list[tuple[str, str]]:
        return self.known(refs, [STRING])

    def cardinality(self, refs) -> DataFrame:
        keys = self._string_refs(refs)
        return value_ops.cardinality(self.value_counts(keys), self.targets(keys))

    def null_counts(self, refs=None, tables=None) -> DataFrame:
        """NULL count of every chosen column, whatever its type."""
        keys = None if refs is None else self.known(refs)
        return self._stats_all(tables=tables, refs=keys).select(*KEY, "null_count")

    def columns_containing(self, refs, required=(), forbidden=()) -> DataFrame:
        keys = self._string_refs(refs)
        return value_ops.columns_containing(self.value_counts(keys), self.targets(keys), required, forbidden)

    def rare_values(self, refs, fraction: float) -> DataFrame:
        keys = self._string_refs(refs)
        rows = self._stats_all(refs=keys).select(*KEY, "row_count")
        return value_ops.rare_values(self.value_counts(keys), rows, fraction)

    def frequent_values(self, refs, n: int) -> DataFrame:
        return value_ops.frequent_values(self.value_counts(self._string_refs(refs)), n)

    def top_values_per_column(self, k: int, refs=None, tables=None) -> DataFrame:
        vc = self.value_counts(tables=tables) if refs is None else self.value_counts(self._string_refs(refs))
        return value_ops.top_values_per_column(vc, k)

    def common_values(self, refs) -> DataFrame:
        """Values in every referenced column; an unknown or non-string reference empties it."""
        keys = parse_refs(refs)
        good = self._string_refs(keys)
        vc = self.value_counts(good)
        if len(good) < len(keys):
            vc = vc.where(F.lit(False))
        return value_ops.common_values(vc, len(keys))

    def all_values(self, refs) -> DataFrame:
        return value_ops.all_values(self.value_counts(self._string_refs(refs)))

    def match_category(self, refs, dictionary_ref) -> DataFrame:
        """Each referenced column against one dictionary column (see match_categories)."""
        return self.match_categories(refs, [dictionary_ref])

    def match_categories(self, refs, dictionary_refs) -> DataFrame:
        keys = self._string_refs(refs)
        dict_keys = self._string_refs(dictionary_refs)
        cols = [c for _, c in dict_keys]
        # Dictionaries of one column name are told apart by their table.
        names = [c if cols.count(c) == 1 else f"{t}^{c}" for t, c in dict_keys]
        category = F.when(F.col("col_name").isin([c for c in cols if cols.count(c) > 1]), F.concat_ws("^", *KEY))
        dict_vc = self.value_counts(dict_keys).select(
            category.otherwise(F.col("col_name")).alias("category"), "col_value"
        )
        if not names:
            return value_ops.match_categories(
                self.value_counts([]), self.targets([]), dict_vc, ["_"]
            ).where(F.lit(False))
        return value_ops.match_categories(self.value_counts(keys), self.targets(keys), dict_vc, names)

    def string_columns(self, tables=None) -> list[tuple[str, str]]:
        return [
            (t.name, c.col_name) for t in self._selected(tables) for c in t.columns if c.kind == STRING
        ]

    def joinable_columns(self, tables=None) -> DataFrame:
        return value_ops.joinable_columns(self.value_counts(tables=tables))

    def duplicate_columns(self, tables=None) -> DataFrame:
        return value_ops.duplicate_columns(self.value_counts(tables=tables))

    # -- names -------------------------------------------------------------

    def column_name_index(self, lexicon: DataFrame, tables=None) -> DataFrame:
        return name_ops.column_name_index(self.columns(tables), lexicon)

    def match_names(self, left: str, right: str, lexicon: DataFrame) -> DataFrame:
        return name_ops.match_names(self.columns([left]), self.columns([right]), lexicon)

    def graded_match_names(
        self, left: str, right: str, lexicon: DataFrame, edges: DataFrame | None = None, threshold: float = 0.5
    ) -> DataFrame:
        return name_ops.graded_match_names(
            self.columns([left]), self.columns([right]), lexicon, edges, threshold
        )

    def search_names(self, keyword: str, lexicon: DataFrame, tables=None) -> DataFrame:
        return name_ops.search_names(self.columns(tables), keyword, lexicon)

    def same_name_columns(self, tables=None) -> DataFrame:
        return name_ops.same_name_columns(self.columns(tables))

    def soundex_name_pairs(self, tables=None, max_edits: int = 2) -> DataFrame:
        return name_ops.soundex_name_pairs(self.columns(tables), max_edits)

    # -- overviews ---------------------------------------------------------

    def kind_summary(self, tables=None) -> DataFrame:
        return summary_ops.kind_summary(self.columns(tables), self.row_counts(tables))

    def null_heavy_columns(self, fraction: float = 0.5, tables=None) -> DataFrame:
        return summary_ops.null_heavy_columns(self._stats_all(tables), fraction)

    def constant_columns(self, tables=None) -> DataFrame:
        return summary_ops.constant_columns(self._stats_all(tables), self.value_counts(tables=tables))

    def collection_report(self, tables=None) -> DataFrame:
        return summary_ops.collection_report(self._stats_all(tables), self.value_counts(tables=tables))

    def column_uniqueness(self, tables=None) -> DataFrame:
        """Exact distinct counts of every scalar column; needs the tables' data."""
        chosen = self._selected(tables)
        counts = self._union(
            [summary_ops.distinct_counts(self.frame(t.name), t.name) for t in chosen],
            "table_name string, col_name string, distinct_count bigint",
        )
        return summary_ops.uniqueness(self._stats_all(tables), counts)
