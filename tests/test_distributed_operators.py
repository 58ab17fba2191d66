"""The custom distributed operators against brute-force versions on generated rows."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from column_atlas.operators.graph import connected_components
from column_atlas.operators.joins import look_up
from column_atlas.operators.names import graded_match_names, path_edge_bound, soundex_name_pairs
from column_atlas.operators.pairs import pairs_sharing
from column_atlas.operators.ranges import similar_pairs
from column_atlas.operators.ranking import rank_within
from column_atlas.operators.values import rare_values, shared_value_pairs

STATS = (
    "table_name string, col_name string, ordinal int, data_type string, kind string, row_count bigint, "
    "null_count bigint, nan_count bigint, num_min double, num_max double, "
    "time_min timestamp_ntz, time_max timestamp_ntz"
)


def _stats_rows(intervals):
    return [
        ("t", f"c{i}", i + 1, "double", "numeric", 1, 0, 0, float(lo), float(hi), None, None)
        for i, (lo, hi) in enumerate(intervals)
    ]


def _brute_pairs(intervals, threshold):
    out = {}
    for i, (a, b) in enumerate(intervals):
        for j, (c, d) in enumerate(intervals):
            if f"c{i}" >= f"c{j}":
                continue
            overlap = min(b, d) - max(a, c)
            if overlap <= 0:
                continue
            iou = overlap / (max(b, d) - min(a, c))
            if iou > threshold:
                out[(f"c{i}", f"c{j}")] = round(iou, 9)
    return out


interval = st.tuples(
    st.floats(-1e6, 1e6, allow_nan=False), st.floats(0, 5e3, allow_nan=False)
).map(lambda p: (p[0], p[0] + p[1]))


@settings(max_examples=8, deadline=None)
@given(st.lists(interval, min_size=2, max_size=40), st.sampled_from([0.3, 0.5, 0.8]))
def test_interval_pairs_match_brute_force(spark, intervals, threshold):
    df = spark.createDataFrame(_stats_rows(intervals), STATS)
    got = {
        (r["left_col"], r["right_col"]): round(r["iou"], 9)
        for r in similar_pairs(df, threshold).collect()
    }
    assert got == _brute_pairs(intervals, threshold)


def test_interval_pairs_on_clustered_ranges(spark):
    rnd = random.Random(7)
    intervals = []
    for _ in range(120):
        base = rnd.choice([0.0, 1000.0, -50.0, 1e5])
        width = rnd.choice([1.0, 2.0, 3.9, 10.0, 1000.0, 0.001])
        lo = base + rnd.uniform(-width, width)
        intervals.append((lo, lo + width * rnd.uniform(0.5, 2.0)))
    intervals += [(0.0, 10.0)] * 5
    df = spark.createDataFrame(_stats_rows(intervals), STATS)
    for t in (0.5, 0.9):
        got = {(r["left_col"], r["right_col"]): round(r["iou"], 9) for r in similar_pairs(df, t).collect()}
        assert got == _brute_pairs(intervals, t)


def test_interval_pairs_among_many_equal_ranges(spark):
    intervals = [(0.0, 1.0)] * 150 + [(0.0, 1.5), (0.1, 1.0), (0.1, 1.0), (-0.0, 1.0), (5.0, 6.0)]
    df = spark.createDataFrame(_stats_rows(intervals), STATS)
    got = [(r["left_col"], r["right_col"], round(r["iou"], 9)) for r in similar_pairs(df, 0.5).collect()]
    assert sorted(got) == sorted((*pair, iou) for pair, iou in _brute_pairs(intervals, 0.5).items())


def test_pairs_sharing_splits_hot_groups(spark):
    rows = [("hot", f"i{i:03d}") for i in range(40)] + [("cold", "i001"), ("cold", "i002"), ("cold", "i002")]
    df = spark.createDataFrame(rows, "g string, item string")
    got = sorted(tuple(r) for r in pairs_sharing(df, ["g"], ["item"], block=4).collect())
    want = sorted(
        {(g, a, b) for g, a in rows for g2, b in rows if g == g2 and a < b}
    )
    assert got == want


def test_pairs_sharing_with_known_group_sizes(spark):
    groups = {"hot": [f"i{i:03d}" for i in range(40)], "cold": ["i001", "i002"], "one": ["i007"]}
    rows = [(g, item, len(items)) for g, items in groups.items() for item in items]
    df = spark.createDataFrame(rows, "g string, item string, m long")
    got = sorted(tuple(r) for r in pairs_sharing(df, ["g"], ["item"], block=4, size="m").collect())
    want = sorted({(g, a, b) for g, items in groups.items() for a in items for b in items if a < b})
    assert got == want


def test_rank_within_equals_row_number(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.randint(0, 50), f"v{i}") for i in range(400)]
    rows += [("hot", 1, f"w{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "g string, x int, v string")
    order = [F.col("x"), F.col("v")]
    got = {(r["g"], r["v"]): r["r"] for r in rank_within(df, ["g"], order, "r").collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r["g"], r["v"]): r["r"] for r in df.withColumn("r", F.row_number().over(w)).collect()}
    assert got == want


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.text("xyz", max_size=2)), st.integers(1, 6)), max_size=30),
    st.sampled_from([0.02, 0.1, 0.25, 0.5, 0.9]),
)
def test_rare_values_match_running_sum(spark, hist, fraction):
    counts = {}
    for col, value, cnt in hist:
        counts[(col, value)] = cnt
    vc_rows = [("t", c, v, n) for (c, v), n in counts.items()]
    vc = spark.createDataFrame(vc_rows, "table_name string, col_name string, col_value string, cnt bigint")
    totals = {}
    for (c, _), n in counts.items():
        totals[c] = totals.get(c, 0) + n
    rows = spark.createDataFrame([("t", c, n + 1) for c, n in totals.items()], "table_name string, col_name string, row_count bigint")
    got = sorted((r["col_name"], r["col_value"] or "\0", r["cnt"]) for r in rare_values(vc, rows, fraction).collect())
    want = []
    for c, total in totals.items():
        budget = round((total + 1) * fraction)
        ordered = sorted(((n, (v is not None, v or "")), v) for (cc, v), n in counts.items() if cc == c)
        running = 0
        for (n, _), v in ordered:
            running += n
            if running >= budget:
                break
            want.append((c, v or "\0", n))
    assert got == sorted(want)


def test_soundex_pairs_match_brute_force(spark):
    names = ["plate", "plates", "plate_id", "state", "State", "stat", "id", "ID", "x", "zip", "zipcode", "boro", "borough", "p^q", "2008"]
    rows = [(f"t{i % 3}", n, "string") for i, n in enumerate(names)]
    cols = spark.createDataFrame(rows, "table_name string, col_name string, kind string")
    got = sorted(tuple(r) for r in soundex_name_pairs(cols, 2).collect())
    brute = spark.createDataFrame(rows, "table_name string, col_name string, kind string")
    l = brute.select(F.col("table_name").alias("left_table"), F.col("col_name").alias("left_col"))
    r = brute.select(F.col("table_name").alias("right_table"), F.col("col_name").alias("right_col"))
    want_df = (
        l.join(r, F.col("left_table") < F.col("right_table"))
        .select("left_table", "left_col", "right_table", "right_col",
                F.levenshtein("left_col", "right_col").alias("edit_distance"),
                (F.soundex("left_col") == F.soundex("right_col")).alias("same_soundex"))
        .where("same_soundex OR edit_distance <= 2")
    )
    assert got == sorted(tuple(x) for x in want_df.collect())


def test_connected_components(spark):
    nodes = spark.createDataFrame([(f"n{i}",) for i in range(12)], "id string")
    edges = spark.createDataFrame(
        [("n1", "n2"), ("n2", "n3"), ("n3", "n4"), ("n4", "n5"), ("n7", "n6"), ("n9", "n9")], "src string, dst string"
    )
    got = {r["id"]: r["component"] for r in connected_components(nodes, edges).collect()}
    assert got["n5"] == "n1" and got["n2"] == "n1"
    assert got["n6"] == "n6" and got["n7"] == "n6"
    assert got["n0"] == "n0" and got["n9"] == "n9"


def _components(n, edges):
    group = list(range(n))

    def root(i):
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        group[high] = low
    return {i: root(i) for i in range(n)}


def test_components_of_random_graphs_chains_and_hubs(spark):
    draw = random.Random(5)
    chain = list(range(900, 1100))
    draw.shuffle(chain)
    edges = [(draw.randrange(400), draw.randrange(400)) for _ in range(230)]
    edges += list(zip(chain, chain[1:]))
    edges += [(1999, i) for i in range(1200, 1999)] + [(1100, 1999)]  # a node with most of the neighbours
    nodes = spark.range(2000)
    got = connected_components(nodes, spark.createDataFrame(edges, "src long, dst long"))
    assert {r["id"]: r["component"] for r in got.collect()} == _components(2000, edges)


def test_frequent_keys_are_not_gathered(spark):
    """Of rows that nearly all have one key, no task after the shuffle holds more than a few."""
    rows = spark.range(20_000, numPartitions=8).select(F.when(F.col("id") % 10 > 0, 7).otherwise(F.col("id")).alias("k"), "id").checkpoint()
    table = spark.range(0, 15_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v")).checkpoint()
    found = look_up(rows, table, "k", 20_000)
    assert found.where("v != 2 * k").count() == 0
    assert found.count() == rows.where("k < 15000").count()
    per_task = found.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_task) <= 20_000 / 8


def _brute_graded(left_names, right_names, senses, parents, threshold):
    """Best 1 / (1 + edges) over every pair of first senses, walking up both sides."""

    def ups(sense):
        dist, frontier, level = {sense: 0}, [sense], 0
        while frontier:
            level += 1
            nxt = []
            for s in frontier:
                for p in parents.get(s, ()):
                    if p not in dist:
                        dist[p] = level
                        nxt.append(p)
            frontier = nxt
        return dist

    def name_senses(name):
        return {senses[t] for t in name.lower().split("_") if t in senses}

    out = {}
    for ln in left_names:
        for rn in right_names:
            best = None
            for a in name_senses(ln):
                for b in name_senses(rn):
                    da, db = ups(a), ups(b)
                    for anc in set(da) & set(db):
                        d = da[anc] + db[anc]
                        best = d if best is None else min(best, d)
            if best is not None and 1.0 / (1 + best) > threshold:
                out[(ln, rn)] = best
    return out


def test_path_edge_bound():
    assert path_edge_bound(0.5) == 0
    assert path_edge_bound(0.3) == 2
    assert path_edge_bound(0.2) == 3
    assert path_edge_bound(1.0) == -1


def test_graded_names_match_brute_force(spark):
    # A made-up sense tree: words map to senses, senses point to their parents.
    senses = {
        "plate": "plate.n.01", "tag": "plate.n.01", "state": "state.n.01", "province": "state.n.01",
        "region": "region.n.01", "street": "street.n.01", "road": "road.n.01", "way": "way.n.01",
        "fee": "fee.n.01", "fine": "fine.n.01", "amount": "amount.n.01", "date": "date.n.01",
    }
    parents = {
        "state.n.01": ["region.n.01"], "region.n.01": ["location.n.01"], "street.n.01": ["road.n.01"],
        "road.n.01": ["way.n.01"], "way.n.01": ["artifact.n.01"], "plate.n.01": ["artifact.n.01"],
        "fee.n.01": ["payment.n.01"], "fine.n.01": ["payment.n.01"], "payment.n.01": ["amount.n.01"],
        "amount.n.01": ["quantity.n.01", "artifact.n.01"],
    }
    left = ["plate", "state", "street_name", "fee_amount", "issue_date", "unknown_word", "Fine"]
    right = ["plate_id", "registration_province", "road", "fine_amount", "region", "way", "tag_date"]
    lexicon = spark.createDataFrame(
        [(w, 1, s) for w, s in senses.items()]
        + [("plate", 2, "plate.v.02"), ("fee", 1, None), ("fee", 1, "fee.n.01")],
        "token string, sense_rank int, sense_id string",
    )
    edges = spark.createDataFrame(
        [(s, p) for s, ps in parents.items() for p in ps], "sense_id string, parent_sense_id string"
    )

    def columns(names, table):
        return spark.createDataFrame([(table, n) for n in names], "table_name string, col_name string")

    for threshold in (0.5, 0.3, 0.2, 0.1):
        got = {
            (r["left_col"], r["right_col"]): (r["path_edges"], r["similarity"])
            for r in graded_match_names(columns(left, "l"), columns(right, "r"), lexicon, edges, threshold).collect()
        }
        want = _brute_graded(left, right, senses, parents, threshold)
        assert {k: v[0] for k, v in got.items()} == want, threshold
        assert all(abs(sim - 1.0 / (1 + d)) < 1e-12 for d, sim in got.values())
    # With no edges only shared senses score, and they score 1.0.
    no_edges = graded_match_names(columns(left, "l"), columns(right, "r"), lexicon, None, 0.2).collect()
    assert {(r["left_col"], r["right_col"]) for r in no_edges} == set(
        _brute_graded(left, right, senses, {}, 0.2)
    )


def test_shared_value_pairs_match_brute_force(spark):
    rng = random.Random(7)
    cols = [("t1", "a"), ("t1", "b"), ("t2", "a"), ("t2", "c"), ("t3", "d"), ("t3", "e")]
    held = {c: set() for c in cols}
    for v in range(300):
        for c in rng.sample(cols, rng.choice([1, 1, 2, 2, 3, 6])):
            held[c].add(f"v{v}")
    for c in cols:
        held[c].add("everywhere")
    rows = [(t, c, v, 1) for (t, c), vals in held.items() for v in vals]
    rows += [(t, c, None, 5) for t, c in cols[:2]]
    vc = spark.createDataFrame(rows, "table_name string, col_name string, col_value string, cnt bigint")
    got = {
        (r["left_table"], r["left_col"], r["right_table"], r["right_col"]): (
            r["n_shared"], r["left_distinct"], r["right_distinct"]
        )
        for r in shared_value_pairs(vc, block=2).collect()
    }
    want = {}
    for i, x in enumerate(cols):
        for y in cols[i + 1 :]:
            both = held[x] & held[y]
            if both:
                want[(*x, *y)] = (len(both), len(held[x]), len(held[y]))
    assert got == want
