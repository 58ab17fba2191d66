"""What columns hold and how they depend on each other, against plain counts over the same rows."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import re
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from column_atlas import Atlas
from column_atlas.operators import dependencies, distributions, identifiers, text_types
from column_atlas.plans import contents
from column_atlas.plans.common import CITY_TABLES, DATA_TABLES, PLACE_COLUMNS
from column_atlas.schema import kind_of
from helpers import rows_of


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _columns(spark, folder, table):
    """name -> (Spark type, values) of a table, NaN as the text 'nan' and -0.0 as 0.0."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    found = df.collect()

    def plain(v):
        if isinstance(v, float):
            return "nan" if math.isnan(v) else v + 0.0
        return v

    return {f.name: (f.dataType, [plain(r[i]) for r in found]) for i, f in enumerate(df.schema.fields)}


def test_percentiles_stay_within_their_error(spark, folder):
    got = {(r["table_name"], r["col_name"]): r for r in contents.numeric_distributions(spark, folder).collect()}
    seen = 0
    for table in CITY_TABLES:
        for name, (kind, values) in _columns(spark, folder, table).items():
            if kind_of(kind) != "numeric":
                continue
            seen += 1
            row = got[table, name]
            held = sorted(float(v) for v in values if v is not None and v != "nan" and abs(v) != math.inf)
            assert row["n_values"] == len(held)
            if not held:
                assert set(row[2 + 1 :]) == {None}
                continue
            assert row["mean"] == pytest.approx(math.fsum(held) / len(held))
            if len(held) > 1:
                assert row["stddev"] == pytest.approx(statistics.stdev(held), rel=1e-7, abs=1e-6)
            else:
                assert row["stddev"] is None
            before = held[0]  # percentiles never fall below the one before
            for p, q in distributions.PERCENTILES.items():
                assert sum(v < row[p] for v in held) <= (q + 0.005) * len(held)
                assert sum(v <= row[p] for v in held) >= (q - 0.005) * len(held)
                assert before <= row[p] <= held[-1]
                before = row[p]
    assert seen == len(got)


def test_sketches_of_parts_merge_and_are_saved(spark, scratch):
    numbers = spark.range(100_000).select((F.col("id") * 7919 % 100_003).cast("double").alias("n"), F.lit(None).cast("int").alias("none"))
    parts = [numbers.where(F.col("n") % 3 == i).repartition(5) for i in range(3)]
    merged = distributions.merge_sketches(
        distributions.number_sketches(parts[0], "t")
        .unionByName(distributions.number_sketches(parts[1], "t"))
        .unionByName(distributions.number_sketches(parts[2], "t"))
    )
    whole = {r["col_name"]: r for r in distributions.describe(distributions.number_sketches(numbers, "t")).collect()}
    for r in distributions.describe(merged).collect():
        assert r["n_values"] == whole[r["col_name"]]["n_values"]
        if r["n_values"]:
            assert r["stddev"] == pytest.approx(whole["n"]["stddev"])
            assert abs(r["p25"] - 25_000) < 500 and abs(r["p99"] - 99_000) < 500
    first = Atlas(spark, f"{scratch}/store").register(numbers, "t")
    want = rows_of(first.distributions().collect())
    later = Atlas(spark, f"{scratch}/store")
    later.attach(["t"])
    assert rows_of(later.distributions().collect()) == want


def _dependent(columns, share=0.95):
    for a, (kind_a, xs) in columns.items():
        for b, (kind_b, ys) in columns.items():
            if a == b or "other" in (kind_of(kind_a), kind_of(kind_b)):
                continue
            by_x = defaultdict(Counter)
            for x, y in zip(xs, ys):
                if x is not None and y is not None:
                    by_x[x][y] += 1
            rows = sum(sum(c.values()) for c in by_x.values())
            if not rows or len(by_x) * 2 > rows:
                continue
            kept = sum(max(c.values()) for c in by_x.values())
            top = max(sum(by_x.values(), Counter()).values())
            if kept / rows >= share and top / rows < share:
                yield a, b, len(by_x), kept / rows


def test_dependencies_equal_a_count_of_every_pair(spark, folder):
    want = [(t, *row) for t in CITY_TABLES for row in _dependent(_columns(spark, folder, t))]
    assert want
    assert rows_of(contents.column_dependencies(spark, folder).collect()) == rows_of(want)


def test_a_sample_rules_out_no_dependent_pair(spark, monkeypatch):
    rows = spark.range(40_000).selectExpr(
        "id % 500 AS district",
        "if(id % 25 = 0, 'unknown', concat('town ', id % 500 % 90)) AS town",
        "if(id % 11 = 0, 'unknown', concat('road ', id % 500 % 90)) AS road",
        "uuid() AS ticket",
    )
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", 4000)
    got = {(r["determinant"], r["dependent"]) for r in dependencies.dependencies(rows, "t").collect()}
    assert got == {("district", "town")}


def test_columns_of_many_values_are_ruled_out_before_all_rows_are_counted(spark, monkeypatch):
    rows = spark.range(200_000).selectExpr(
        "cast(id div 4 AS string) AS v0",
        "if(id % 25 = 0, 'unknown', concat('town ', id div 4 % 90)) AS v1",
        "cast(id % 7 AS string) AS v2",
        "cast(NULL AS string) AS v3",
    )
    monkeypatch.setattr(dependencies, "SAMPLE_ROWS", 2000)
    monkeypatch.setattr(dependencies, "SAMPLE_VALUES", 5000, raising=False)
    assert dependencies._likely_pairs(rows, 0.95) == [(0, 1)]


def test_label_shares_equal_a_count_of_all_rows(spark, folder):
    places = _columns(spark, folder, "place_names")
    words = {c: {v for v in places[c][1] if v not in (None, "null")} for c in PLACE_COLUMNS}
    want = []
    for table in DATA_TABLES:
        for name, (kind, values) in _columns(spark, folder, table).items():
            tests = {}
            if kind_of(kind) == "numeric":
                values = [float(v) for v in values if v not in (None, "nan")]
                tests = {k: (lambda v, lo=lo, hi=hi: lo < v < hi) for k, (lo, hi) in contents.COORDINATES.items()}
            elif kind_of(kind) == "string":
                values = [v for v in values if v not in (None, "null")]
                tests = {k: held.__contains__ for k, held in words.items()}
            for label, test in tests.items():
                fitting = sum(map(test, values))
                if values and fitting / len(values) >= 0.8:
                    want.append((table, name, label, len(values), fitting / len(values)))
    assert want
    assert rows_of(contents.label_columns(spark, folder).collect()) == rows_of(want)


def test_references_equal_a_comparison_of_value_sets(spark, folder):
    sets, keys = {}, set()
    for table in contents.KEYED_TABLES:
        columns = _columns(spark, folder, table)
        rows = list(zip(*(values for _, values in columns.values())))
        for i, (name, (kind, values)) in enumerate(columns.items()):
            sort = "text" if kind_of(kind) == "string" else kind.simpleString() in ("tinyint", "smallint", "int", "bigint")
            if not sort:
                continue
            sets[table, name] = (sort, {v for v in values if v is not None})
            held = defaultdict(set)
            for row in set(rows):
                held[row[i]].add(row)
            if None not in held and all(len(same) == 1 for same in held.values()):
                keys.add((table, name))
    want = []
    for key in keys:
        for col, (sort, values) in sets.items():
            key_sort, key_values = sets[key]
            n = len(values & key_values)
            if col[0] != key[0] and sort == key_sort and n and n / len(values) >= 0.5 and n / len(key_values) >= 0.1:
                want.append((*col, *key, len(values), n, n / len(values), n / len(key_values)))
    assert want
    assert rows_of(contents.foreign_key_candidates(spark, folder).collect()) == rows_of(want)


def test_searches_find_retyped_text_columns(spark, scratch):
    """Amounts and days below are made up for the test."""
    rows = spark.createDataFrame(
        [("12", "02/29/2016", "00501"), (" -3.5 ", "2016-01-31", "10001"), ("7", "00/00/0000", "10002"), (None, "", "x")],
        "amount string, day string, zip string",
    )
    Atlas(spark, f"{scratch}/store").register(rows, "t").retype_text_columns()
    later = Atlas(spark, f"{scratch}/store")
    later.attach(["t"])
    assert [tuple(r) for r in later.numeric_columns_within(-10, 100).collect()] == [("t", "amount", -3.5, 12.0)]
    assert later.numeric_ranges(["t^amount", "t^zip"]).count() == 1
    assert later.similar_numeric_columns("t^amount").count() == 1
    assert [r["holds"] for r in later.retype_text_columns(0.6).orderBy("col_name").collect()] == ["number", "date"]
    with pytest.raises(ValueError):
        text_types.mostly(rows, 0.5)


def test_values_that_break_a_format(spark, folder):
    want = []
    for table in CITY_TABLES:
        for name, (kind, values) in _columns(spark, folder, table).items():
            if kind_of(kind) != "string":
                continue
            rows = Counter(v for v in values if v is not None)
            shapes = {v: re.sub("[0-9]", "9", re.sub("[A-Za-z]", "A", v)) for v in rows}
            by_shape = Counter()
            for v, n in rows.items():
                by_shape[shapes[v]] += n
            for usual, n in by_shape.items():
                if n >= 0.95 * rows.total():
                    want += [(table, name, v, usual, rows[v]) for v in rows if shapes[v] != usual]
    assert want
    assert rows_of(contents.format_breaks(spark, folder).collect()) == rows_of(want)


def test_outlying_values_equal_those_of_sorted_columns(spark, folder):
    want = []
    for table in CITY_TABLES:
        for name, (kind, values) in _columns(spark, folder, table).items():
            if kind_of(kind) == "numeric":
                held = sorted(float(v) for v in values if v is not None and v != "nan" and abs(v) != math.inf)
            elif kind_of(kind) == "time":
                held = sorted(dt.datetime(*v.timetuple()[:6], getattr(v, "microsecond", 0)) for v in values if v is not None)
            else:
                continue
            if not held:
                continue
            q1, q3 = held[math.ceil(len(held) / 4) - 1], held[math.ceil(len(held) * 3 / 4) - 1]
            if q1 == q3:
                continue
            low, high = sum(v < q1 for v in held), sum(v <= q3 for v in held)
            sides = [(held[:low], "low", lambda v: q1 - v), (held[high:], "high", lambda v: v - q3)]
            for part, side, away in sides:
                for v, n in Counter(part).items():
                    if away(v) > 3 * (q3 - q1):
                        want.append((table, name, *((v, None) if kind_of(kind) == "numeric" else (None, v)), side, n))
    assert want
    assert rows_of(contents.outlying_values(spark, folder).collect()) == rows_of(want)


def test_clock_times_do_not_depend_on_the_session_zone(spark):
    times = [dt.datetime(2016, 3, 13, 2, 30, 0, 7), *[dt.datetime(2000, 1, 1, 0, i) for i in range(9)]]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [r["time_value"] for r in Atlas(spark).register(rows, "t").outlying_values().collect()] == times[:1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_lookups_reach_saved_tables(spark, folder):
    got = {(r["table_name"], r["col_name"]): r for r in contents.lookup_saved_tables(spark, folder).collect()}
    assert len(got) == 9
    plates = _columns(spark, folder, "parking_tickets")["plate_id"][1]
    row = got["parking_tickets", "plate_id"]
    assert (row["null_count"], row["cardinality"], row["in_search"]) == (plates.count(None), len(set(plates)), False)
    assert got["open_violations", "amount_due"]["in_search"] is True


def test_an_unattached_probe_is_found_at_once(spark, scratch):
    rows = spark.createDataFrame([(1.0,), (9.0,)], "size double")
    Atlas(spark, f"{scratch}/store").register_many([("t", rows), ("u", rows)])
    later = Atlas(spark, f"{scratch}/store")
    later.attach(["u"])
    assert [tuple(r) for r in Atlas(spark, f"{scratch}/store").similar_numeric_columns("t^size").collect()] == []
    assert [tuple(r) for r in later.similar_numeric_columns("t^size").collect()] == [("u", "size", 1.0)]
    with pytest.raises(LookupError):
        later.similar_numeric_columns("t^nothing")


def test_similar_distributions_against_all_values(spark, folder):
    values = {}
    for table in CITY_TABLES:
        for name, (kind, column) in _columns(spark, folder, table).items():
            if kind_of(kind) == "numeric":
                held = [float(v) for v in column if v is not None and v != "nan" and abs(v) != math.inf]
                values |= {(table, name): np.sort(held)} if held else {}
    got = {tuple(r[:4]): r["distance"] for r in contents.similar_distributions(spark, folder).collect()}
    asked = set()
    for a, b in itertools.combinations(sorted(values), 2):
        at = np.concatenate([values[a], values[b]])
        shares = [np.searchsorted(values[x], at, "right") / len(values[x]) for x in (a, b)]
        distance = np.abs(shares[0] - shares[1]).max()
        asked.add((*a, *b))
        assert distance > 0.1 or (*a, *b) in got
        if (*a, *b) in got:
            assert distance <= 0.12
            assert abs(got[(*a, *b)] - distance) <= 0.01
    assert got and got.keys() <= asked


def _identifiers(columns, share=0.95):
    """The smallest identifying sets of named columns, by counting every set."""
    names = list(columns)
    rows = list(set(zip(*columns.values())))
    for size in range(1, len(names) + 1) if rows else ():
        found = []
        for chosen in itertools.combinations(range(len(names)), size):
            part = len({tuple(r[i] for i in chosen) for r in rows}) / len(rows)
            if part >= share:
                found.append((", ".join(names[i] for i in chosen), size, len(rows), part))
        if found:
            return found
    return []


def test_row_identifiers_against_all_sets_of_columns(spark, folder):
    want = []
    for table in CITY_TABLES:
        columns = {n: v for n, (kind, v) in _columns(spark, folder, table).items() if kind_of(kind) != "other"}
        want += [(table, *found) for found in _identifiers(columns)]
    assert rows_of(contents.row_identifiers(spark, folder).collect()) == rows_of(want)


def test_row_identifiers_from_a_sample_and_of_odd_tables(spark, monkeypatch):
    n = F.col("id")
    grid = spark.range(6000).select(
        (n % 20).alias("a"), F.when(n % 17 > 0, n % 17).alias("b"), (n % 19).cast("string").alias("c"), (n % 3).alias("d"), F.lit(1).alias("e")
    )
    columns = {c: [r[i] for r in grid.collect()] for i, c in enumerate(grid.columns)}
    want = rows_of([("t", *found) for found in _identifiers(columns)])
    assert len(want) == 1
    monkeypatch.setattr(identifiers, "SAMPLE_ROWS", 1500)
    monkeypatch.setattr(identifiers, "_SETS_PER_TASK", 2)
    assert rows_of(identifiers.row_identifiers(grid, "t").collect()) == want
    assert rows_of(identifiers.row_identifiers(grid.union(grid.where("a < 3")), "t").collect()) == want
    assert identifiers.row_identifiers(grid.limit(0), "t").count() == 0
    assert identifiers.row_identifiers(grid.select(F.array("a").alias("a")), "t").count() == 0
    assert identifiers.row_identifiers(grid.select("e"), "t").collect()[0][1:] == ("e", 1, 1, 1.0)


def test_contained_tables_compare_shared_columns(spark):
    schema = "k int, v double, w string"
    rows = [(i, float(i % 7), None if i % 5 == 0 else "w") for i in range(100)] + [(100, math.nan, "w"), (101, 0.0, "w")]
    frames = {
        "whole": spark.createDataFrame(rows, schema),
        "part": spark.createDataFrame([*rows[:40], *rows[:9], (100, math.nan, "w"), (101, -0.0, "w")], schema),
        "moved_null": spark.createDataFrame([(k, None, "w") if w is None else (k, v, w) for k, v, w in rows], schema),
        "other_type": spark.createDataFrame(rows, schema.replace("k int", "k bigint")).drop("w"),
        "empty": spark.createDataFrame([], schema),
    }
    atlas = Atlas(spark)
    atlas.register_many(frames.items())
    assert rows_of(atlas.contained_tables(0.9).collect()) == rows_of(
        [("part", "whole", 42, 1.0), *(("other_type", t, 8, 1.0) for t in ("whole", "part", "moved_null"))]
    )
