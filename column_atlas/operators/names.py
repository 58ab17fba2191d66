"""Column-name discovery over the collection's column list and a lexicon.

A lexicon is any DataFrame of (token, sense_rank, sense_id); without a
sense_rank column every row counts as a first sense.  Column names are
lower-cased and split at '_' into tokens; a token's sense is the sense_id
of its first-sense row (tokens compared lower-cased, NULL sense ids
ignored).  Two names match when they share a token sense.  Path similarity
over a sense graph is 1 / (1 + edges), so two different senses score at
most 0.5 and every pair that scores above 0.5 shares a sense: matching is
an equi-join on sense_id and every score is 1.0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from column_atlas.operators.pairs import pairs_sharing
from column_atlas.schema import KEY


def first_senses(lexicon: DataFrame) -> DataFrame:
    """(token, sense_id) of every lower-cased token's first sense."""
    rank_ok = (F.col("sense_rank") == 1) if "sense_rank" in lexicon.columns else F.lit(True)
    return (
        lexicon.where(rank_ok & F.col("sense_id").isNotNull() & F.col("token").isNotNull())
        .select(F.lower("token").alias("token"), "sense_id")
        .distinct()
    )


def name_tokens(columns: DataFrame) -> DataFrame:
    """One row per column and distinct non-empty token of its lower-cased name."""
    return (
        columns.select(
            *KEY, F.explode(F.array_distinct(F.split(F.lower("col_name"), "_"))).alias("token")
        )
        .where(F.col("token") != "")
    )


def column_name_index(columns: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Each column's tokens with their first sense, NULL for unknown tokens."""
    return name_tokens(columns).join(first_senses(lexicon), "token", "left").select(
        *KEY, "token", "sense_id"
    )


def _sensed(columns: DataFrame, lexicon: DataFrame) -> DataFrame:
    return name_tokens(columns).join(first_senses(lexicon), "token").select(*KEY, "sense_id")


def match_names(left: DataFrame, right: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Pairs of a left and a right column whose names share a token sense.

    ``left`` and ``right`` are column lists (table_name, col_name, ...).
    Adds the edit distance and Soundex equality of the two names in
    their original case.
    """
    lsense = _sensed(left, lexicon).select(F.col("col_name").alias("left_col"), "sense_id")
    rsense = _sensed(right, lexicon).select(F.col("col_name").alias("right_col"), "sense_id")
    pairs = lsense.join(rsense, "sense_id").select("left_col", "right_col").distinct()
    return pairs.select(
        "left_col",
        "right_col",
        F.lit(1.0).alias("similarity"),
        F.levenshtein("left_col", "right_col").cast("int").alias("edit_distance"),
        (F.soundex("left_col") == F.soundex("right_col")).alias("same_soundex"),
    )


def search_names(columns: DataFrame, keyword: str, lexicon: DataFrame) -> DataFrame:
    """Columns whose names hold a token with the first sense of ``keyword``.

    The keyword is looked up whole and lower-cased; no row when it has no sense.
    """
    word = F.lit(keyword)
    senses = first_senses(lexicon)
    wanted = senses.where(F.col("token") == F.lower(word)).select("sense_id")
    hits = _sensed(columns, lexicon).join(wanted, "sense_id", "left_semi").select(*KEY).distinct()
    return hits.select(
        *KEY,
        F.lit(1.0).alias("similarity"),
        F.levenshtein(word, F.col("col_name")).cast("int").alias("edit_distance"),
        (F.soundex(word) == F.soundex("col_name")).alias("same_soundex"),
    )


def _across_tables(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("left_table_name") < F.col("right_table_name")).select(
        F.col("left_table_name").alias("left_table"),
        F.col("left_col_name").alias("left_col"),
        F.col("right_table_name").alias("right_table"),
        F.col("right_col_name").alias("right_col"),
    )


def _by_table(df: DataFrame, key: list[str]) -> DataFrame:
    """Pairs sharing ``key`` from different tables, ordered by table name."""
    return _across_tables(pairs_sharing(df, key, KEY))


def same_name_columns(columns: DataFrame) -> DataFrame:
    """Pairs of columns in different tables whose names are equal apart from case."""
    keyed = columns.select(*KEY, F.lower("col_name").alias("_name"), "kind")
    kinds = columns.select(*KEY, "kind")
    pairs = _by_table(keyed, ["_name"])
    lk = kinds.select(F.col("table_name").alias("left_table"), F.col("col_name").alias("left_col"), F.col("kind").alias("lk"))
    rk = kinds.select(F.col("table_name").alias("right_table"), F.col("col_name").alias("right_col"), F.col("kind").alias("rk"))
    return (
        pairs.join(lk, ["left_table", "left_col"])
        .join(rk, ["right_table", "right_col"])
        .select("left_table", "left_col", "right_table", "right_col", (F.col("lk") == F.col("rk")).alias("kinds_equal"))
    )


def soundex_name_pairs(columns: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of columns in different tables whose names sound alike or are close.

    Candidates come from two equi-joins: on the American Soundex code, and on
    deletion variants (names within ``max_edits`` edits share a variant
    with at most ``max_edits`` deletions each).  Each candidate is then
    scored exactly.
    """
    names = columns.select(*KEY)
    by_code = _by_table(names.withColumn("_code", F.soundex("col_name")), ["_code"])
    variants = names.withColumn("_variant", F.explode(deletion_variants_expr("col_name", max_edits)))
    by_edit = _by_table(variants, ["_variant"])
    cands = by_code.unionByName(by_edit).distinct()
    scored = cands.select(
        "left_table",
        "left_col",
        "right_table",
        "right_col",
        F.levenshtein("left_col", "right_col").cast("int").alias("edit_distance"),
        (F.soundex("left_col") == F.soundex("right_col")).alias("same_soundex"),
    )
    return scored.where(F.col("same_soundex") | (F.col("edit_distance") <= int(max_edits)))


def deletion_variants_expr(col_name: str, max_edits: int):
    """SQL array of all strings made by deleting up to ``max_edits`` characters."""
    level = f"array(`{col_name}`)"
    out = level
    for _ in range(int(max_edits)):
        level = (
            f"array_distinct(flatten(transform({level}, s -> "
            f"transform(sequence(1, greatest(length(s), 1)), i -> "
            f"concat(substr(s, 1, i - 1), substr(s, i + 1))))))"
        )
        out = f"array_distinct(concat({out}, {level}))"
    return F.expr(out)


def path_edge_bound(threshold: float) -> int:
    """The most edges a path may have and still score above ``threshold``.

    Path similarity is 1 / (1 + edges); -1 when no path can score above it.
    Every path scores above 0, so the threshold must do so too.
    """
    if not threshold > 0:
        raise ValueError("the threshold must be above 0")
    edges = -1
    while 1.0 / (edges + 2) > threshold:
        edges += 1
    return edges


def sense_graph(lexicon: DataFrame) -> DataFrame:
    """Hypernym edges (sense_id, parent_sense_id) carried by a lexicon.

    A lexicon that names each sense's parent in a ``parent_sense_id``
    column yields those edges; one without it yields none.
    """
    if "parent_sense_id" not in lexicon.columns:
        return lexicon.sparkSession.createDataFrame([], "sense_id string, parent_sense_id string")
    return (
        lexicon.where(F.col("sense_id").isNotNull() & F.col("parent_sense_id").isNotNull())
        .select("sense_id", "parent_sense_id")
        .distinct()
    )


def sense_ancestors(senses: DataFrame, edges: DataFrame, max_up: int) -> DataFrame:
    """(sense_id, ancestor, up) for each sense and its ancestors up to ``max_up`` levels.

    Every sense is its own ancestor at level 0.  Each level is one join of
    the previous level with the edges; the levels are bounded, so the table
    grows with the senses and the graph's fan-out, never with all pairs.
    """
    level = senses.select("sense_id", F.col("sense_id").alias("ancestor"), F.lit(0).alias("up"))
    levels = [level]
    up_edges = edges.select(F.col("sense_id").alias("ancestor"), F.col("parent_sense_id").alias("_parent"))
    for step in range(1, max_up + 1):
        level = (
            level.join(up_edges, "ancestor")
            .select("sense_id", F.col("_parent").alias("ancestor"), F.lit(step).alias("up"))
            .distinct()
        )
        levels.append(level)
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out.groupBy("sense_id", "ancestor").agg(F.min("up").alias("up"))


def graded_match_names(
    left: DataFrame,
    right: DataFrame,
    lexicon: DataFrame,
    edges: DataFrame | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Pairs of a left and a right column scored by path similarity of name senses.

    Each token takes its first sense.  Two senses are ``d`` edges apart when
    one path runs up the hypernym ``edges`` from each to a shared ancestor
    with ``d`` edges in total; their similarity is 1 / (1 + d).  A pair of
    names scores the best similarity of its token senses and is kept when
    that is above ``threshold``.  Only ancestors a path within the
    threshold can reach are visited, so above one half no edge is read and
    the result is the pairs that share a sense, each scoring 1.0.
    """
    max_edges = path_edge_bound(threshold)
    lsense = _sensed(left, lexicon).select(F.col("col_name").alias("left_col"), "sense_id").distinct()
    rsense = _sensed(right, lexicon).select(F.col("col_name").alias("right_col"), "sense_id").distinct()
    if edges is None:
        edges = sense_graph(lexicon)
    senses = lsense.select("sense_id").unionByName(rsense.select("sense_id")).distinct()
    ancestors = sense_ancestors(senses, edges, max(max_edges, 0))
    la = lsense.join(ancestors, "sense_id").select("left_col", "ancestor", F.col("up").alias("_lu"))
    ra = rsense.join(ancestors, "sense_id").select("right_col", "ancestor", F.col("up").alias("_ru"))
    best = (
        la.join(ra, "ancestor")
        .select("left_col", "right_col", (F.col("_lu") + F.col("_ru")).alias("path_edges"))
        .where(F.col("path_edges") <= F.lit(max_edges))
        .groupBy("left_col", "right_col")
        .agg(F.min("path_edges").alias("path_edges"))
    )
    return best.select(
        "left_col",
        "right_col",
        (F.lit(1.0) / (F.col("path_edges") + 1)).alias("similarity"),
        F.col("path_edges").cast("int").alias("path_edges"),
        F.levenshtein("left_col", "right_col").cast("int").alias("edit_distance"),
        (F.soundex("left_col") == F.soundex("right_col")).alias("same_soundex"),
    ).where(F.col("similarity") > F.lit(float(threshold)))
