"""Hand-written rows for the decisions that are easy to get wrong.

All listings, callers and dialog turns below are made up for these tests.
"""

import datetime as dt
import json
import os

from reviewlens.plans import business as B
from reviewlens.plans import dialog as D
from reviewlens.plans import reviews as V
from reviewlens.schemas import BUSINESS, CALLER_DIRECTORY, DIALOG_TURN, HOURS
from reviewlens.sources.json_io import json_scan

HOURS_FIELDS = len(HOURS.fields)


def _business(spark, rows):
    """Rows of (business_id, name, city, state, stars, categories, hours) with the other
    columns null; ``hours`` is None, 'nulls' (a struct of nulls) or a Monday text."""
    full = []
    for bid, name, city, state, stars, categories, hours in rows:
        if hours == "nulls":
            hours = tuple([None] * HOURS_FIELDS)
        elif hours is not None:
            hours = tuple([hours] + [None] * (HOURS_FIELDS - 1))
        full.append((bid, name, None, city, state, None, None, None, stars, 1, categories, None, hours))
    return spark.createDataFrame(full, BUSINESS)


def test_search_is_literal_and_case_sensitive(spark):
    business = _business(
        spark,
        [
            ("a", "Plain", "Tempe", "AZ", 4.0, "Restaurants, American (New)", None),
            ("b", "Latin", "Tempe", "AZ", 4.5, "Latin American, Restaurants", None),
            ("c", "Lower", "Tempe", "AZ", 5.0, "restaurants, american", None),
            ("d", "Percent", "Tempe", "AZ", 4.0, "100% Vegan_Food \\ Bar", None),
            ("e", "Null", "Tempe", "AZ", 5.0, None, None),
            ("f", "Low", "Tempe", "AZ", 3.5, "American", None),
        ],
    )

    def names(category):
        found = B.search_businesses(business, category, state="AZ", city="Tempe")
        return sorted(r["name"] for r in found.collect())

    assert names("American") == ["Latin", "Plain"]
    assert names("%") == ["Percent"] and names("_") == ["Percent"] and names("\\") == ["Percent"]
    assert names("") == ["Latin", "Lower", "Percent", "Plain"]
    assert names("a%n") == []


def test_null_hours_and_hours_of_nulls_are_different_groups(spark):
    business = _business(
        spark,
        [
            ("a", "Same", "Tempe", "AZ", 4.0, "Mexican", None),
            ("b", "Same", "Tempe", "AZ", 4.0, "Mexican", "nulls"),
            ("c", "Same", "Tempe", "AZ", 4.0, "Mexican", "nulls"),
            ("d", "Same", "Tempe", "AZ", 4.0, "Mexican", "9:0-17:0"),
        ],
    )
    groups = B.search_businesses(business, "Mexican", state="AZ", city="Tempe").collect()
    assert sorted(r["count"] for r in groups) == [1, 1, 2]
    top = B.top_business_names(business, "Mexican", k=3, state="AZ", city="Tempe").collect()
    # Ties on stars: the group of two comes first, then hours with null first.
    assert [r["rank"] for r in top] == [1, 2, 3]
    assert [r["name"] for r in top] == ["Same"] * 3


def test_top_names_ties_fewer_rows_and_empty_input(spark):
    business = _business(
        spark,
        [
            ("a", "Beta", "Tempe", "AZ", 4.5, "Mexican", None),
            ("b", "Alpha", "Tempe", "AZ", 4.5, "Mexican", None),
            ("c", "Gamma", "Tempe", "AZ", 5.0, "Mexican", None),
            ("d", "Delta", "Tempe", "AZ", 4.0, "Mexican", None),
        ],
    )
    top = B.top_business_names(business, "Mexican", k=3, state="AZ", city="Tempe").collect()
    assert [(r["rank"], r["name"]) for r in top] == [(1, "Gamma"), (2, "Alpha"), (3, "Beta")]
    assert B.top_business_names(business, "Thai", state="AZ", city="Tempe").count() == 0
    empty = spark.createDataFrame([], BUSINESS)
    assert B.top_business_names(empty).count() == 0


def test_tags_strip_unicode_space_and_keep_case(spark):
    business = _business(
        spark,
        [
            ("a", "A", "Tempe", "AZ", 4.0, "Mexican ,\tTacos , , mexican", None),
            ("b", "B", "Tempe", "AZ", 4.0, "Tacos", None),
            ("c", "C", "Tempe", "AZ", 4.0, None, None),
        ],
    )
    counts = {r["tag"]: r["businesses"] for r in B.category_tag_counts(business).collect()}
    assert counts == {"Mexican": 1, "Tacos": 2, "mexican": 1}


def test_positive_threshold(spark):
    review = spark.createDataFrame(
        [("r1", "b", 3.0, "x"), ("r2", "b", 3.5, "y"), ("r3", "b", None, "z"), ("r4", "b", 4.0, None)],
        "review_id string, business_id string, stars double, text string",
    )
    assert sorted(r["business_id"] + str(r["text"]) for r in V.positive_reviews(review).collect()) == [
        "bNone", "by"
    ]


def _turn(turn_id, caller, speech, payload, ts_seconds, received_seconds=None):
    base = dt.datetime(2025, 1, 1, 12, 0, 0)
    ts = base + dt.timedelta(seconds=ts_seconds)
    received = base + dt.timedelta(seconds=received_seconds if received_seconds is not None else ts_seconds)
    return (turn_id, ts, received, caller, "+15550000000", speech, payload)


def _payload(texts, intents=(), extra_items=()):
    items = [{"response_type": "text", "text": t} for t in texts] + list(extra_items)
    return json.dumps({"output": {"generic": items, "intents": [{"intent": i} for i in intents]}})


def test_slots_with_tabs_extra_parts_and_malformed(spark):
    # Made-up dialog turns.
    turns = spark.createDataFrame(
        [
            _turn(1, "+1", "food", _payload(["{restaurant}::\tThai ,\tgood\t, Tempe\n, extra"]), 0),
            _turn(2, "+1", "food", _payload(["{restaurant}::Thai, good"]), 10),
            _turn(3, "+1", "food", _payload(["{restaurant}::Thai"]), 20),
            _turn(4, "+1", "food", _payload([" {restaurant} :: Pizza , ok , Mesa "]), 30),
            _turn(5, "+1", "food", _payload(["{hotel}::Tempe, x, y"]), 40),
        ],
        DIALOG_TURN,
    )
    slots = {r["turn_id"]: tuple(r)[2:] for r in D.extract_slots(turns).collect()}
    assert slots == {
        1: ("Thai", "good", "Tempe", False),
        2: ("Thai", "good", None, True),
        3: ("rent a car", "", "Atlanta", False),
        4: ("Pizza", "ok", "Mesa", False),
    }


def test_routes_two_ending_intents_and_non_text_items(spark):
    # Made-up dialog turns.
    turns = spark.createDataFrame(
        [
            _turn(1, "+1", "bye", _payload(["Goodbye"], intents=["No", "General_Ending"]), 0),
            _turn(2, "+1", "pic", _payload(["Here"], extra_items=[{"response_type": "image"}]), 10),
            _turn(3, "+1", "", _payload([]), 20),
            _turn(4, "+1", "x", "{not json", 30),
            _turn(5, "+1", "y", None, 40),
        ],
        DIALOG_TURN,
    )
    routes = sorted(tuple(r) for r in D.route_responses(turns).collect())
    assert routes == [
        (1, 0, 0, "end", "Goodbye"),
        (1, 0, 1, "end", "Goodbye"),
        (2, 0, None, "reply", "Here"),
    ]
    lines = sorted(tuple(r) for r in D.reply_transcripts(turns, spark.createDataFrame([], BUSINESS)).collect())
    assert lines == [(1, 0, "Goodbye"), (2, 0, "Here"), (2, 1, D.FOLLOW_UP)]


def test_callers_repeated_unknown_and_empty(spark):
    # Made-up callers and dialog turns.
    directory = spark.createDataFrame(
        [("+1", "Zed", "z@example.com"), ("+1", None, "n@example.com"), ("+2", "Ann", None), (" +3", "Pad", "p@example.com")],
        CALLER_DIRECTORY,
    )
    turns = spark.createDataFrame(
        [_turn(1, "+1", "", _payload(["Hi"]), 0), _turn(2, "+2", "", _payload(["Hi"]), 1),
         _turn(3, "+3", "", _payload(["Hi"]), 2), _turn(4, None, "", _payload(["Hi"]), 3)],
        DIALOG_TURN,
    )
    clean = D.normalize_turns(turns)
    found = {r["turn_id"]: (r["name"], r["email"]) for r in D.identify_callers(clean, directory).collect()}
    assert found == {1: ("", "n@example.com"), 2: ("Ann", ""), 3: ("Sir", ""), 4: ("Sir", "")}


def test_sessions_equal_timestamps_interleaved_callers_and_late_turns(spark):
    # Made-up dialog turns: two callers interleaved, an ending turn, a tie on ts.
    end = _payload(["Bye"], intents=["No"])
    talk = _payload(["Sure"])
    turns = spark.createDataFrame(
        [
            _turn(10, "+1", "hi", talk, 0),
            _turn(20, "+2", "hi", talk, 1),
            _turn(12, "+1", "bye", end, 5),
            _turn(11, "+1", "more", talk, 5),
            _turn(21, "+2", "bye", end, 6),
            _turn(13, "+1", "again", talk, 7),
            _turn(14, "+1", "late", talk, 2, received_seconds=100),
        ],
        DIALOG_TURN,
    )
    got = {r["turn_id"]: (r["is_end"], r["session_no"]) for r in D.sessionize_turns(turns, chunk_seconds=3).collect()}
    assert got == {
        10: (False, 1), 14: (False, 1), 11: (False, 1), 12: (True, 1), 13: (False, 2),
        20: (False, 1), 21: (True, 1),
    }


def test_json_scan_infers_and_flags_bad_lines(spark, scratch):
    path = os.path.join(scratch, "feed.json")
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"business_id": "a", "stars": 4, "attributes": {"WiFi": "no"}}\n')
        f.write('{"business_id": "b", "stars": 4.5}\n')
        f.write("{broken line made up for the test\n")
    df = json_scan(spark, path)
    assert "_corrupt_record" in df.columns and dict(df.dtypes)["stars"] == "double"
    rows = df.select("business_id", "_corrupt_record").collect()
    assert sum(1 for r in rows if r["_corrupt_record"] is not None) == 1


def test_only_one_json_value_is_a_payload(spark):
    """Made-up payloads: the first is valid, the others depart from JSON."""
    from reviewlens.functions import parsed_output

    good = '{"output": {"generic": []}}'
    bad = [good.replace('"', "'"), good + " x", good + good, f"{good}, {good}", good[:-1], "", "[]", None]
    df = spark.createDataFrame([(p,) for p in [good, *bad]], "payload string")
    got = [r[0] for r in df.select(parsed_output("payload").isNotNull()).collect()]
    assert got == [True] + [False] * len(bad)
