"""Small invented tables for golden tests.

Every row here is made up for the tests: plates, states and amounts are not
real records.
"""

from __future__ import annotations

import csv
import datetime as dt
import io

PARKING = """plate_id,registration_state,vehicle_make,vehicle_color,violation_county,violation_location,violation_precinct,issue_date
DDD3333,NY,FORD,GREEN,K,10,0,2016-03-01 00:00:00
DDD3333,NY,FORD,GREEN,K,20,20,2016-03-02 00:00:00
DDD3333,NY,FORD,GREEN,Q,30,30,2016-03-03 00:00:00
DDD3333,NY,FORD,GREEN,,,0,2016-03-04 00:00:00
AAA111,NY,FORD,BLACK,K,40,40,2016-03-05 00:00:00
AAA111,NY,FORD,BLACK,,50,50,2016-03-06 00:00:00
BBB222,NJ,TOYOT,WHITE,Q,60,60,2016-03-07 00:00:00
BBB222,NJ,TOYOT,WHITE,,70,70,2016-03-08 00:00:00
GGG777,PA,HONDA,,BX,80,80,2016-03-09 00:00:00
,99,,RED,K,110,100,2016-03-10 00:00:00
"""
PARKING_SCHEMA = (
    "plate_id string, registration_state string, vehicle_make string, vehicle_color string, "
    "violation_county string, violation_location int, violation_precinct int, issue_date timestamp_ntz"
)

OPEN = """plate,state,amount_due,reduction_amount,paid
DDD3333,NY,0.0,5.0,true
DDD3333,NY,60.0,5.0,false
DDD3333,NY,35.0,5.0,false
ZZZ999,CT,10.0,5.0,false
,,,5.0,
"""
OPEN_SCHEMA = "plate string, state string, amount_due double, reduction_amount double, paid boolean"

CATEGORY = """City,State_short,State_full,County
New York,NY,New York,NEW YORK
Newark,NJ,New Jersey,ESSEX
Hartford,CT,Connecticut,HARTFORD
Erie,PA,Pennsylvania,
"""
CATEGORY_SCHEMA = "City string, State_short string, State_full string, County string"

LEXICON = """token,sense_id
plate,plate
state,state
province,state
id,id
text,text
html,text
type,type
kind,type
"""
LEXICON_SCHEMA = "token string, sense_id string"


def _convert(value: str, type_name: str):
    if value == "":
        return None
    if type_name == "int":
        return int(value)
    if type_name == "double":
        return float(value)
    if type_name == "boolean":
        return value == "true"
    if type_name == "timestamp_ntz":
        return dt.datetime.fromisoformat(value)
    return value


def frame(spark, text: str, schema: str):
    """A DataFrame from headered CSV text; an empty field is NULL."""
    types = [part.strip().split(" ")[1] for part in schema.split(",")]
    reader = csv.reader(io.StringIO(text))
    next(reader)
    rows = [tuple(_convert(v, t) for v, t in zip(r, types)) for r in reader if r]
    return spark.createDataFrame(rows, schema)


def golden_atlas(spark, root=None):
    from column_atlas import Atlas

    atlas = Atlas(spark, root)
    atlas.register(frame(spark, PARKING, PARKING_SCHEMA), "parking")
    atlas.register(frame(spark, OPEN, OPEN_SCHEMA), "open")
    atlas.register(frame(spark, CATEGORY, CATEGORY_SCHEMA), "category")
    return atlas


def lexicon(spark):
    return frame(spark, LEXICON, LEXICON_SCHEMA)
