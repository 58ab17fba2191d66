"""Golden answers on small invented tables, for every query of the collection."""

import datetime as dt

import pytest

from fixtures import golden_atlas, lexicon


@pytest.fixture(scope="module", params=["lazy", "saved"])
def atlas(request, spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store")) if request.param == "saved" else None
    return golden_atlas(spark, root)


def keys(df):
    return sorted((r["table_name"], r["col_name"]) for r in df.collect())


def test_columns_of_kind(atlas):
    got = keys(atlas.columns_of_kind("numeric", tables=["open"]))
    assert got == [("open", "amount_due"), ("open", "reduction_amount")]
    assert keys(atlas.columns_of_kind("INT", tables=["open"])) == got
    assert keys(atlas.columns_of_kind("Timestamp")) == [("parking", "issue_date")]
    assert atlas.columns_of_kind("no such kind").count() == 0
    assert atlas.columns_of_kind("all").count() == 17


def test_numeric_columns_within(atlas):
    assert keys(atlas.numeric_columns_within(0, 111)) == [
        ("open", "reduction_amount"),
        ("parking", "violation_location"),
    ]
    assert keys(atlas.numeric_columns_within(0, 1)) == []
    assert keys(atlas.numeric_columns_within(-0.1, 1.1)) == [("open", "paid")]
    with pytest.raises(TypeError):
        atlas.numeric_columns_within("0", 1)


def test_time_columns_within(atlas):
    assert keys(atlas.time_columns_within(dt.datetime(1994, 1, 1), dt.datetime(2018, 5, 1))) == [
        ("parking", "issue_date")
    ]
    assert keys(atlas.time_columns_within(dt.datetime(2016, 3, 1), dt.datetime(2018, 5, 1))) == []
    with pytest.raises(TypeError):
        atlas.time_columns_within(1994, 2018)


def test_numeric_ranges(atlas):
    refs = [
        "parking^violation_location",
        "parking^violation_precinct",
        "open^amount_due",
        "open^reduction_amount",
        "open^paid",
        "open^plate",
        "open^missing",
    ]
    got = {(r["col_name"]): (r["num_min"], r["num_max"]) for r in atlas.numeric_ranges(refs).collect()}
    assert got == {
        "violation_location": (10.0, 110.0),
        "violation_precinct": (0.0, 100.0),
        "amount_due": (0.0, 60.0),
        "reduction_amount": (5.0, 5.0),
        "paid": (0.0, 1.0),
    }


def test_time_ranges(atlas):
    (row,) = atlas.time_ranges(["parking^issue_date", "open^plate"]).collect()
    assert (row["time_min"], row["time_max"]) == (dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 10))


def test_similar_numeric_columns(atlas):
    got = {r["col_name"]: round(r["iou"], 9) for r in atlas.similar_numeric_columns("parking^violation_location", 0.1).collect()}
    assert got == {"violation_location": 1.0, "violation_precinct": round(90 / 110, 9), "amount_due": round(50 / 110, 9)}
    assert atlas.similar_numeric_columns("open^reduction_amount", 0).count() == 0
    with pytest.raises(LookupError):
        atlas.similar_numeric_columns("open^nothing", 0.1)
    with pytest.raises(LookupError):
        atlas.similar_numeric_columns("nothing^plate", 0.1)
    assert atlas.similar_numeric_columns("parking^violation_location", 1.0).count() == 0


def test_columns_overlapping(atlas):
    got = {r["col_name"]: round(r["iou"], 9) for r in atlas.columns_overlapping(3, 7).collect()}
    assert got == {"amount_due": round(4 / 60, 9), "violation_precinct": round(4 / 100, 9)}


def test_match_names(atlas, spark):
    rows = sorted(tuple(r) for r in atlas.match_names("open", "parking", lexicon(spark)).collect())
    assert rows == [("plate", "plate_id", 1.0, 3, False), ("state", "registration_state", 1.0, 13, False)]


def test_search_names(atlas, spark):
    lex = lexicon(spark)
    assert [tuple(r) for r in atlas.search_names("state", lex, tables=["open"]).collect()] == [
        ("open", "state", 1.0, 0, True)
    ]
    assert [tuple(r) for r in atlas.search_names("province", lex, tables=["open"]).collect()] == [
        ("open", "state", 1.0, 7, False)
    ]
    assert atlas.search_names("unknownword", lex).count() == 0


def test_match_category(atlas):
    short = {r["col_name"]: (r["has_overlap"], r["matched_values"], r["distinct_values"])
             for r in atlas.match_category(["parking^registration_state", "open^state"], "category^State_short").collect()}
    assert short == {"registration_state": (True, 3, 4), "state": (True, 2, 2)}
    full = {r["col_name"]: (r["has_overlap"], r["matched_values"], r["distinct_values"])
            for r in atlas.match_category(["parking^registration_state", "open^state"], "category^State_full").collect()}
    assert full == {"registration_state": (False, 0, 4), "state": (False, 0, 2)}


def test_cardinality(atlas):
    got = {r["col_name"]: r["cardinality"] for r in atlas.cardinality(["parking^plate_id", "open^plate", "open^plate"]).collect()}
    assert got == {"plate_id": 5, "plate": 3}


def test_null_counts(atlas):
    got = {r["col_name"]: r["null_count"] for r in atlas.null_counts(
        ["parking^violation_county", "parking^violation_location", "parking^registration_state", "parking^nothing"]).collect()}
    assert got == {"violation_county": 3, "violation_location": 1, "registration_state": 0}


def test_columns_containing(atlas):
    cm = ["parking^vehicle_color", "parking^vehicle_make"]
    assert keys(atlas.columns_containing(cm, ["FORD"], ["GREEN"])) == [("parking", "vehicle_make")]
    assert keys(atlas.columns_containing(cm, ["FORD", "TOYOTA"], ["GREEN"])) == []
    plates = ["parking^plate_id", "open^plate"]
    assert keys(atlas.columns_containing(plates, ["DDD3333"], ["GGG777"])) == [("open", "plate")]
    assert keys(atlas.columns_containing(plates, [], [])) == [("open", "plate"), ("parking", "plate_id")]
    assert keys(atlas.columns_containing(plates, ["DDD3333", "DDD3333"], [])) == [("open", "plate"), ("parking", "plate_id")]


def test_rare_values(atlas):
    def rare(fraction):
        return sorted(((r["col_value"] or ""), r["cnt"]) for r in atlas.rare_values(["parking^vehicle_make"], fraction).collect())

    assert rare(0.1) == []
    assert rare(0.25) == [("", 1)]
    assert rare(0.5) == [("", 1), ("HONDA", 1), ("TOYOT", 2)]


def test_frequent_values(atlas):
    got = [tuple(r) for r in atlas.frequent_values(["parking^plate_id", "open^plate"], 3).collect()]
    assert got == [
        ("parking", "plate_id", "DDD3333", 4),
        ("open", "plate", "DDD3333", 3),
        ("parking", "plate_id", "AAA111", 2),
    ]


def test_common_and_all_values(atlas):
    plates = ["parking^plate_id", "open^plate"]
    common = sorted((r["col_value"] or "", r["n_columns"]) for r in atlas.common_values(plates).collect())
    assert common == [("", 2), ("DDD3333", 2)]
    every = sorted((r["col_value"] or "", r["n_columns"]) for r in atlas.all_values(plates).collect())
    assert every == [("", 2), ("AAA111", 1), ("BBB222", 1), ("DDD3333", 2), ("GGG777", 1), ("ZZZ999", 1)]
    assert atlas.common_values(plates + ["parking^violation_location"]).count() == 0
    assert atlas.common_values(plates + ["open^nothing"]).count() == 0
