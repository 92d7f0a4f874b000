"""Declared schemas of the raw feeds.

Reading with a declared schema skips inference (an extra full scan on JSON) and keeps the
column types stable whatever rows a file happens to hold.
"""

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

ATTRIBUTES = T.StructType(
    [
        T.StructField("RestaurantsPriceRange2", S),
        T.StructField("BusinessAcceptsCreditCards", S),
        T.StructField("WiFi", S),
    ]
)

HOURS = T.StructType([T.StructField(day, S) for day in WEEKDAYS])

BUSINESS = T.StructType(
    [
        T.StructField("business_id", S),
        T.StructField("name", S),
        T.StructField("address", S),
        T.StructField("city", S),
        T.StructField("state", S),
        T.StructField("postal_code", S),
        T.StructField("latitude", D),
        T.StructField("longitude", D),
        T.StructField("stars", D),
        T.StructField("is_open", L),
        T.StructField("categories", S),
        T.StructField("attributes", ATTRIBUTES),
        T.StructField("hours", HOURS),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", S),
        T.StructField("name", S),
        T.StructField("member_since", S),
        T.StructField("fans", L),
    ]
)

REVIEW = T.StructType(
    [
        T.StructField("review_id", S),
        T.StructField("user_id", S),
        T.StructField("business_id", S),
        T.StructField("stars", D),
        T.StructField("useful", L),
        T.StructField("funny", L),
        T.StructField("cool", L),
        T.StructField("text", S),
        T.StructField("date", S),
    ]
)

TIP = T.StructType(
    [
        T.StructField("business_id", S),
        T.StructField("user_id", S),
        T.StructField("text", S),
        T.StructField("date", S),
        T.StructField("compliment_count", L),
    ]
)

CALLER_DIRECTORY = T.StructType(
    [
        T.StructField("phone", S),
        T.StructField("name", S),
        T.StructField("email", S),
    ]
)

DIALOG_TURN = T.StructType(
    [
        T.StructField("turn_id", L),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("from_number", S),
        T.StructField("to_number", S),
        T.StructField("speech", S),
        T.StructField("payload", S),
    ]
)

FEEDS = {
    "business": BUSINESS,
    "users": USERS,
    "review": REVIEW,
    "tip": TIP,
    "caller_directory": CALLER_DIRECTORY,
    "dialog_turn": DIALOG_TURN,
}

# Reply payload of the chat service. Items are kept as raw JSON text so that an item that is
# not an object still has a position; each item is parsed on its own with GENERIC_ITEM.
PAYLOAD = T.StructType(
    [
        T.StructField(
            "output",
            T.StructType(
                [
                    T.StructField("generic", T.ArrayType(S)),
                    T.StructField(
                        "intents", T.ArrayType(T.StructType([T.StructField("intent", S)]))
                    ),
                ]
            ),
        )
    ]
)

GENERIC_ITEM = T.StructType([T.StructField("response_type", S), T.StructField("text", S)])
