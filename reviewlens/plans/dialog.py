"""Processing the phone assistant's log: who called, what the chat service replied, which
replies are business searches, how calls split into sessions, and what the assistant says.

The log holds one row per delivery of a turn; a turn can be delivered more than once with a
later ``received_at``. The per-row steps (``clean_turns``, ``reply_items``, ``with_routes``,
``with_slots``) are stateless, so the streaming jobs reuse them; the steps that need a whole
turn, caller or request set are separate functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.payload import generic_items, intent_names, parsed_output
from reviewlens.functions.text import contains_text, matches_pattern, pattern_start, strip_ws
from reviewlens.operators.dedupe import first_per_key
from reviewlens.operators.joins import splittable_join
from reviewlens.operators.ranking import top_k
from reviewlens.plans.business import search_order
from reviewlens.session import shared_dir

# Directive that marks a business search in a reply text, and the intents that end a call.
SEARCH_DIRECTIVE = "{restaurant}"
ENDING_INTENTS = ["No", "General_Ending"]

# Slot defaults when a search names no place: category, quality and city.
DEFAULT_SLOTS = ("rent a car", "", "Atlanta")

# Sentence that answers a search; the city and the joined names are filled in.
ANSWER_TEMPLATE = "Most recomended restaurants, in the city of %s are %s"

# What the assistant says before an answer, after a reply to speech, and after a greeting.
LEAD_IN = "Here is what I found."
FOLLOW_UP = "What else would you like to know?"
USAGE_HINT = "You can ask me for a kind of business in any city."

# Identity line sent to the chat service when the caller has not spoken yet.
IDENTITY_TEMPLATE = "Email is %s and User is %s"


def first_deliveries(turns: DataFrame) -> DataFrame:
    """One row per turn id: its earliest delivery, with ``deliveries`` counting its rows."""
    return first_per_key(
        turns, ["turn_id"], [F.col("received_at")], extra=[F.count("*").alias("deliveries")]
    )


def clean_turns(turns: DataFrame) -> DataFrame:
    """Missing caller, line and speech become '' (nothing is trimmed): ``turn_id, ts,
    received_at, caller, line, speech, payload``."""
    return turns.select(
        "turn_id",
        "ts",
        "received_at",
        F.coalesce("from_number", F.lit("")).alias("caller"),
        F.coalesce("to_number", F.lit("")).alias("line"),
        F.coalesce("speech", F.lit("")).alias("speech"),
        "payload",
    )


def normalize_turns(turns: DataFrame) -> DataFrame:
    """One clean row per distinct turn: ``(turn_id, ts, caller, line, speech)``."""
    return clean_turns(first_deliveries(turns)).select("turn_id", "ts", "caller", "line", "speech")


def caller_dimension(directory: DataFrame) -> DataFrame:
    """One entry per phone (exactly as written); a repeated phone takes the entry smallest by
    name, then email, with null before any text. Null name or email stays null."""
    best = F.min(F.struct("name", "email")).alias("entry")
    return (
        directory.where(F.col("phone").isNotNull())
        .groupBy("phone")
        .agg(best)
        .select("phone", F.col("entry.name").alias("name"), F.col("entry.email").alias("email"))
    )


def identify_callers(turns: DataFrame, directory: DataFrame) -> DataFrame:
    """Name and email of the caller of every turn: ``(turn_id, caller, name, email)``.

    ``turns`` are clean turns. A listed caller gets the entry's name and email with null as
    ''; any other caller, the empty one included, is 'Sir' with an empty email.
    """
    entries = caller_dimension(directory).select(
        F.col("phone").alias("caller"), "name", "email", F.lit(True).alias("_listed")
    )
    # One line may place a large share of the calls.
    joined = splittable_join(
        turns.select("turn_id", "caller"), entries.where(F.col("caller") != ""), ["caller"], "left"
    )
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    return joined.select(
        "turn_id",
        "caller",
        F.when(listed, F.coalesce("name", F.lit(""))).otherwise(F.lit("Sir")).alias("name"),
        F.when(listed, F.coalesce("email", F.lit(""))).otherwise(F.lit("")).alias("email"),
    )


def dialog_inputs(turns: DataFrame, callers: DataFrame) -> DataFrame:
    """Text sent to the chat service per turn: ``(turn_id, has_speech, input_text)``; the
    speech, or the identity line when the speech is empty."""
    has_speech = F.col("speech") != ""
    identity = F.format_string(IDENTITY_TEMPLATE, F.col("email"), F.col("name"))
    return turns.select("turn_id", "speech").join(callers, "turn_id").select(
        "turn_id",
        has_speech.alias("has_speech"),
        F.when(has_speech, F.col("speech")).otherwise(identity).alias("input_text"),
    )


def with_output(turns: DataFrame) -> DataFrame:
    """Adds ``valid`` (the payload parses to an object with an ``output`` object), ``items``
    (all ``output.generic`` items, parsed) and ``intents``."""
    out = parsed_output("payload")
    return (
        turns.withColumn("_out", out)
        .withColumn("valid", F.col("_out").isNotNull())
        .withColumn(
            "items",
            F.when(F.col("valid"), generic_items(F.col("_out"))).otherwise(
                F.array().cast("array<struct<response_type:string,text:string>>")
            ),
        )
        .withColumn(
            "intents",
            F.when(F.col("valid"), intent_names(F.col("_out"))).otherwise(
                F.array().cast("array<string>")
            ),
        )
        .drop("_out")
    )


def reply_items(turns: DataFrame) -> DataFrame:
    """One row per text item of each valid payload: the turn's columns plus ``item_pos``
    (position among all items), ``text`` and ``intents``."""
    return parsed_items(with_output(turns))


def parsed_items(turns: DataFrame) -> DataFrame:
    """``reply_items`` for turns that already carry ``valid``, ``items`` and ``intents``."""
    parsed = turns.where(F.col("valid"))
    keep = [c for c in parsed.columns if c not in ("items", "payload", "valid")]
    exploded = parsed.select(*keep, F.posexplode("items").alias("item_pos", "item"))
    return exploded.where(F.col("item.response_type") == "text").select(
        *keep, "item_pos", F.col("item.text").alias("text")
    )


def flatten_responses(turns: DataFrame) -> DataFrame:
    """``(turn_id, item_pos, text, intents)`` for every text item, each turn counted once."""
    items = reply_items(clean_turns(first_deliveries(turns)))
    return items.select("turn_id", "item_pos", "text", "intents")


def directive_parts(text: Column) -> tuple[Column, Column]:
    """Directive and arguments of a reply text: the first two parts around '::', stripped of
    white space; both '' when there is no '::' or the text is null."""
    parts = F.split(text, "::", -1)
    two = F.coalesce(F.size(parts) >= 2, F.lit(False))
    directive = F.when(two, strip_ws(F.get(parts, 0))).otherwise(F.lit(""))
    arguments = F.when(two, strip_ws(F.get(parts, 1))).otherwise(F.lit(""))
    return directive, arguments


def with_directives(items: DataFrame) -> DataFrame:
    """Adds ``directive`` and ``arguments`` of each item's text (see ``directive_parts``)."""
    directive, arguments = directive_parts(F.col("text"))
    return items.withColumn("directive", directive).withColumn("arguments", arguments)


def extract_directives(turns: DataFrame) -> DataFrame:
    """``(turn_id, item_pos, directive, arguments)`` for every text item."""
    items = with_directives(reply_items(clean_turns(first_deliveries(turns))))
    return items.select("turn_id", "item_pos", "directive", "arguments")


def with_routes(items: DataFrame) -> DataFrame:
    """Labels each text item by the assistant's rules, the first that applies:

    1. the turn has no speech: one 'greet' row;
    2. the directive is exactly the search directive: one 'search' row;
    3. the turn has intents: one row per intent, 'end' for an ending intent, else 'reply';
    4. otherwise one 'reply' row.

    Adds ``intent_pos`` (position in the intents under rule 3, else null) and ``action``.
    """
    greet = F.col("speech") == ""
    search = F.col("directive") == SEARCH_DIRECTIVE
    per_intent = ~greet & ~search & (F.size("intents") > 0)
    exploded = items.select(
        "*", F.posexplode_outer(F.when(per_intent, F.col("intents"))).alias("intent_pos", "_intent")
    )
    action = (
        F.when(greet, "greet")
        .when(search, "search")
        .when(per_intent & F.col("_intent").isin(ENDING_INTENTS), "end")
        .otherwise("reply")
    )
    return exploded.withColumn("action", action).drop("_intent")


def _is_plain_text(item: Column) -> Column:
    return F.coalesce(item["response_type"] == "text", F.lit(False))


def turn_flags(turns: DataFrame) -> DataFrame:
    """Adds per-turn ``is_end`` (the turn has an 'end' row) and ``searches`` (its number of
    'search' rows) to clean turns, computed from each row's own payload with higher-order
    functions, so no grouping or join of routed rows is needed.

    Under the routing rules a turn has an 'end' row when the caller spoke, the payload is
    valid, some text item is not a search and some intent is an ending one; it has one
    'search' row per text item whose directive is the search directive, when the caller spoke.
    """
    parsed = with_output(turns)
    spoke = F.col("speech") != ""
    items = F.col("items")

    def directive(item: Column) -> Column:
        return directive_parts(item["text"])[0]

    plain = F.exists(items, lambda i: _is_plain_text(i) & (directive(i) != SEARCH_DIRECTIVE))
    search = F.size(
        F.filter(items, lambda i: _is_plain_text(i) & (directive(i) == SEARCH_DIRECTIVE))
    )
    ending = F.exists(
        F.col("intents"), lambda x: F.coalesce(x.isin(ENDING_INTENTS), F.lit(False))
    )
    return (
        parsed.withColumn("is_end", F.col("valid") & spoke & plain & ending)
        .withColumn("searches", F.when(spoke, search).otherwise(F.lit(0)).cast("bigint"))
        .drop("items", "intents", "valid")
    )


def routed_items(turns: DataFrame) -> DataFrame:
    """Routed text items of the distinct turns of a raw log."""
    return with_routes(with_directives(reply_items(clean_turns(first_deliveries(turns)))))


def route_responses(turns: DataFrame) -> DataFrame:
    """``(turn_id, item_pos, intent_pos, action, text)`` for every text item."""
    return routed_items(turns).select("turn_id", "item_pos", "intent_pos", "action", "text")


def with_slots(searches: DataFrame) -> DataFrame:
    """Category, quality (``review``) and city of search rows, from the arguments split on
    ','. No comma gives the defaults; exactly one comma gives category and review with a null
    city and ``malformed``; later parts are ignored. Parts are stripped of white space."""
    parts = F.split(F.col("arguments"), ",", -1)
    n = F.size(parts)

    def part(i: int) -> Column:
        return strip_ws(F.get(parts, i))

    category = F.when(n == 1, F.lit(DEFAULT_SLOTS[0])).otherwise(part(0))
    review = F.when(n == 1, F.lit(DEFAULT_SLOTS[1])).otherwise(part(1))
    city = F.when(n == 1, F.lit(DEFAULT_SLOTS[2])).when(n >= 3, part(2))
    return (
        searches.withColumn("category", category)
        .withColumn("review", review)
        .withColumn("city", city)
        .withColumn("malformed", n == 2)
    )


def search_requests(turns: DataFrame) -> DataFrame:
    """Search rows of the distinct turns with their slots."""
    return with_slots(routed_items(turns).where(F.col("action") == "search"))


def extract_slots(turns: DataFrame) -> DataFrame:
    """``(turn_id, item_pos, category, review, city, malformed)`` for every search request."""
    return search_requests(turns).select(
        "turn_id", "item_pos", "category", "review", "city", "malformed"
    )


def sessionize(
    turns: DataFrame, chunk_seconds: int = 3600, order: tuple[str, ...] = ("ts", "turn_id")
) -> DataFrame:
    """Session number of every turn: adds ``session_no`` to turns with ``turn_id``,
    ``caller``, ``ts`` and ``is_end``.

    Per caller, in the order of the columns ``order`` (a time first), session_no is 1 plus the caller's ending turns
    strictly before: an ending turn belongs to the session it closes and the next turn opens
    a new one; there is no time-out.

    The running count is a segmented prefix sum: turns are cut into (caller, time chunk)
    segments; each segment counts its ending turns, a window over the small per-segment
    totals gives each segment's offset, and a window inside each segment adds the ending
    turns before. A caller with a large share of all turns is spread over many segments
    instead of being ordered in one task.
    """
    chunk = F.floor(F.unix_micros(order[0]) / F.lit(chunk_seconds * 1_000_000)).cast("bigint")
    chunk = F.coalesce(chunk, F.lit(2**63 - 1))  # turns without a time come last
    flagged = turns.withColumn("_chunk", chunk).withColumn("_e", F.col("is_end").cast("int"))
    totals = flagged.groupBy("caller", "_chunk").agg(F.sum("_e").alias("_n"))
    earlier_chunks = (
        Window.partitionBy("caller").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        "caller", "_chunk", F.coalesce(F.sum("_n").over(earlier_chunks), F.lit(0)).alias("_off")
    )
    earlier_rows = (
        Window.partitionBy("caller", "_chunk")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within = F.coalesce(F.sum("_e").over(earlier_rows), F.lit(0))
    numbered = flagged.join(offsets, ["caller", "_chunk"]).withColumn(
        "session_no", (1 + F.col("_off") + within).cast("bigint")
    )
    return numbered.drop("_chunk", "_e", "_off")


def sessionize_turns(turns: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """``(turn_id, caller, ts, is_end, session_no)`` for the distinct turns of a raw log."""
    flagged = turn_flags(clean_turns(first_deliveries(turns)))
    return sessionize(flagged, chunk_seconds).select(
        "turn_id", "caller", "ts", "is_end", "session_no"
    )


def caller_session_summary(turns: DataFrame, chunk_seconds: int = 3600) -> DataFrame:
    """One row per (caller, session_no): ``turns``, ``first_ts``, ``last_ts``, ``searches``
    (search rows of its turns) and ``ended`` (it holds an ending turn)."""
    flagged = turn_flags(clean_turns(first_deliveries(turns)))
    sessions = sessionize(flagged, chunk_seconds)
    return sessions.groupBy("caller", "session_no").agg(
        F.count("*").alias("turns"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("searches").cast("bigint").alias("searches"),
        F.max("is_end").alias("ended"),
    )


# Businesses and searches meet on a piece of text of at most this many characters.
GRAM = 3


def pieces_of(text: str) -> Column:
    """The distinct substrings of ``text`` of up to GRAM characters, '' among them."""
    start = F.sequence(F.lit(1), F.greatest(F.char_length(text), F.lit(1)))

    def of_length(n: int) -> Column:
        return F.transform(start, lambda i: F.substring(text, i, n))

    return F.array_distinct(F.concat(F.array(F.lit("")), *[of_length(n + 1) for n in range(GRAM)]))


def rated_groups(business: DataFrame, k: int, min_stars: float) -> DataFrame:
    """The ``k`` best business groups of each city and categories string, rated at least
    ``min_stars``: ``(city, categories, name, stars, hours, count)``. No search finds any other."""
    rated = business.where(
        (F.col("stars") >= min_stars) & F.col("city").isNotNull() & F.col("categories").isNotNull()
    )
    groups = rated.groupBy("city", "categories", "name", "stars", "hours").count()
    return top_k(groups, search_order(), k, partition_by=["city", "categories"]).drop("rank")


def category_pieces(groups: DataFrame) -> DataFrame:
    """``(city, piece, categories)``: the distinct categories strings of each city under each of
    their pieces of up to GRAM characters."""
    return groups.select("city", "categories").distinct().select(
        "city", F.explode(pieces_of("categories")).alias("piece"), "categories"
    )


def ranked_groups(groups: DataFrame, pieces: DataFrame, wanted: DataFrame, k: int, matches: Column) -> DataFrame:
    """For each wanted ``(city, category, piece)``, the ``k`` best of the city's ``groups`` for
    which ``matches`` holds between ``categories`` and ``category``, with their ``rank``. Any
    match must have the text ``piece``.

    The distinct categories strings of a city meet the requests in an equi-join on the piece,
    before the test itself.
    """
    found = pieces.join(wanted, ["city", "piece"]).where(matches).select("city", "categories", "category")
    return top_k(
        found.join(groups, ["city", "categories"]), search_order(), k, partition_by=["city", "category"]
    )


def ranked_names(groups: DataFrame, pieces: DataFrame, wanted: DataFrame, k: int, matches: Column) -> DataFrame:
    """The names of the ``ranked_groups``: ``(city, category, names)``."""
    ranked = ranked_groups(groups, pieces, wanted, k, matches)
    return ranked.groupBy("city", "category").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "name"))), lambda r: r["name"]
        ).alias("names")
    )


def with_first_piece(wanted: DataFrame) -> DataFrame:
    """Adds ``piece``, the start of ``category``, which any text that contains it has."""
    return wanted.withColumn("piece", F.substring("category", 1, GRAM))


def has_category() -> Column:
    return contains_text(F.col("categories"), F.col("category"))


def best_names(
    business: DataFrame, wanted: DataFrame, k: int = 3, min_stars: float = 4
) -> DataFrame:
    """For each requested ``(city, category)``, the names of the ``k`` best business groups
    of that city (any state) rated at least ``min_stars`` whose categories contain the
    category: ``(city, category, names)``. Requests with no match get no row."""
    listed = business.join(wanted.select("city").distinct(), "city", "left_semi")
    groups = rated_groups(listed, k, min_stars)
    return ranked_names(groups, category_pieces(groups), with_first_piece(wanted), k, has_category())


def _distinct_requests(requests: DataFrame) -> DataFrame:
    """The distinct (city, category) of well-formed requests."""
    return requests.where(~F.col("malformed")).select("city", "category").distinct()


def _with_answers(requests: DataFrame, names: DataFrame, keys=("city", "category")) -> DataFrame:
    """Adds ``names`` and ``answer`` to search requests from the best names per ``keys``: an
    empty list when nothing matched, nulls when the request is malformed."""
    ok = ~F.col("malformed")
    # A popular search may hold a large share of the requests.
    joined = splittable_join(requests, names, keys, "left")
    listed = F.when(ok, F.coalesce("names", F.array().cast("array<string>")))
    answer = F.when(
        ok, F.format_string(ANSWER_TEMPLATE, F.col("city"), F.array_join(listed, ", "))
    )
    return joined.withColumn("names", listed).withColumn("answer", answer)


def answer_requests(
    requests: DataFrame, business: DataFrame, k: int = 3, min_stars: float = 4
) -> DataFrame:
    """Answer every search request at once: ``(turn_id, item_pos, category, city, malformed,
    names, answer)``.

    Requests are reduced to their distinct (city, category) before touching the listings,
    the best names are found once per such pair, and the answers are joined back. A request
    without a match gets an empty list; a malformed one gets null names and answer.
    """
    return answer_by(requests, lambda wanted: best_names(business, wanted, k, min_stars))


def answer_by(requests: DataFrame, find_names: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``answer_requests`` with the names that ``find_names`` has for the distinct
    ``(city, category)``: ``(city, category, names)``."""
    # The requests are read more than once (distinct pairs, answers); checkpointing this small
    # slice of the log runs its de-duplication and parsing once.
    shared_dir(requests.sparkSession)
    requests = requests.checkpoint()
    names = find_names(_distinct_requests(requests))
    return _with_answers(requests, names).select(
        "turn_id", "item_pos", "category", "city", "malformed", "names", "answer"
    )


def answer_requests_at_place(
    requests: DataFrame,
    business: DataFrame,
    state: str = "NV",
    city: str = "North Las Vegas",
    k: int = 3,
    min_stars: float = 4,
) -> DataFrame:
    """Answer every search request from the listings of one place, whatever city it names:
    ``(turn_id, item_pos, category, city, names, answer)``.

    The requested category is a search pattern (see ``matches_pattern``). ``city`` and the
    sentence keep the requested city. Requests without a match and malformed ones are answered
    as in ``answer_requests``.
    """
    shared_dir(requests.sparkSession)
    requests = requests.checkpoint()
    wanted = _distinct_requests(requests).select(F.lit(city).alias("city"), "category").distinct()
    local = business.where((F.col("state") == state) & (F.col("city") == city))
    piece = pattern_start(F.col("category"), GRAM)
    matches = matches_pattern(F.col("categories"), F.col("category"))
    groups = rated_groups(local, k, min_stars)
    names = ranked_names(groups, category_pieces(groups), wanted.withColumn("piece", piece), k, matches).drop("city")
    return _with_answers(requests, names, ["category"]).select(
        "turn_id", "item_pos", "category", "city", "names", "answer"
    )


def search_demand(answers: DataFrame) -> DataFrame:
    """``(city, category, requests, unanswered)`` over well-formed requests."""
    return (
        answers.where(~F.col("malformed"))
        .groupBy("city", "category")
        .agg(
            F.count("*").alias("requests"),
            F.count(F.when(F.size("names") == 0, True)).alias("unanswered"),
        )
    )


def unanswered_searches(answers: DataFrame) -> DataFrame:
    """Well-formed requests that matched no business: ``(turn_id, item_pos, category,
    city)``."""
    return answers.where(~F.col("malformed") & (F.size("names") == 0)).select(
        "turn_id", "item_pos", "category", "city"
    )


def reply_transcripts(
    turns: DataFrame,
    business: DataFrame,
    lead_in: str = LEAD_IN,
    follow_up: str = FOLLOW_UP,
    usage_hint: str = USAGE_HINT,
    k: int = 3,
    min_stars: float = 4,
) -> DataFrame:
    """What the assistant says for each turn: ``(turn_id, position, text)``.

    Only turns whose valid payload has at least one item speak. A turn with an ending row
    says only the text of its first ending row. Otherwise each routed row in (item_pos,
    intent_pos) order says its text, a search says ``lead_in`` and then its answer (nothing
    more when malformed), and the turn closes with ``follow_up`` after speech or
    ``usage_hint`` after a greeting.

    The log is de-duplicated and parsed once (checkpointed). Answers are attached to search
    rows by (city, category); the closing prompt joins the spoken pieces through a union, and
    one grouping per turn orders them.
    """
    shared_dir(turns.sparkSession)
    parsed = with_output(clean_turns(first_deliveries(turns))).drop("payload").checkpoint()
    routed = with_routes(with_directives(parsed_items(parsed)))
    is_search = F.col("action") == "search"
    searches = with_slots(routed.where(is_search))
    names = best_names(business, _distinct_requests(searches), k, min_stars)
    answered = _with_answers(searches, names)
    said_search = F.when(F.col("answer").isNull(), F.array(F.lit(lead_in))).otherwise(
        F.array(F.lit(lead_in), F.col("answer"))
    )
    piece = ["turn_id", "item_pos", "intent_pos", "action", "text"]
    pieces = answered.select(*piece, said_search.alias("said")).unionByName(
        routed.where(~is_search).select(*piece, F.array(F.col("text")).alias("said"))
    )
    closing = parsed.where(F.col("valid") & (F.size("items") > 0)).select(
        "turn_id",
        F.lit(2**31 - 1).alias("item_pos"),
        F.lit(None).cast("int").alias("intent_pos"),
        F.lit("close").alias("action"),
        F.lit(None).cast("string").alias("text"),
        F.array(
            F.when(F.col("speech") != "", F.lit(follow_up)).otherwise(F.lit(usage_hint))
        ).alias("said"),
    )
    is_end = F.col("action") == "end"
    per_turn = pieces.unionByName(closing).groupBy("turn_id").agg(
        F.max(is_end).alias("_has_end"),
        F.min_by("text", F.when(is_end, F.struct("item_pos", "intent_pos"))).alias("_end_text"),
        F.array_sort(F.collect_list(F.struct("item_pos", "intent_pos", "said"))).alias("_pieces"),
    )
    spoken = F.when(F.col("_has_end"), F.array(F.col("_end_text"))).otherwise(
        F.flatten(F.transform("_pieces", lambda p: p["said"]))
    )
    return per_turn.select("turn_id", F.posexplode(spoken).alias("position", "text"))


def dialog_log_quality(turns: DataFrame) -> DataFrame:
    """Validation report of the log, one row: ``deliveries, turns, redelivered,
    null_caller, null_payload, invalid_payload, empty_output``. The last four count turns,
    judged by their first delivery."""
    first = first_deliveries(turns).select(
        "turn_id", F.col("deliveries").alias("n"),
        F.col("from_number").isNull().alias("null_caller"), "payload",
    )
    per_turn = with_output(first)
    payload_null = F.col("payload").isNull()
    return per_turn.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("deliveries"),
        F.count("*").alias("turns"),
        F.count(F.when(F.col("n") >= 2, True)).alias("redelivered"),
        F.count(F.when(F.col("null_caller"), True)).alias("null_caller"),
        F.count(F.when(payload_null, True)).alias("null_payload"),
        F.count(F.when(~payload_null & ~F.col("valid"), True)).alias("invalid_payload"),
        F.count(F.when(F.col("valid") & (F.size("items") == 0), True)).alias("empty_output"),
    )


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def approx_distinct_callers_per_day(turns: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per UTC day: ``(day, turns, callers)`` with the exact number of distinct turns and a
    HyperLogLog++ estimate of distinct non-null callers."""
    dated = turns.withColumn("day", utc_day(F.col("ts")))
    # Apart, so that no sketch is kept for single turns; a row for each day meets in the union.
    counted = dated.select("day", "turn_id").distinct().groupBy("day").agg(
        F.count("turn_id").alias("turns"), F.lit(0).cast("bigint").alias("callers")
    )
    callers = dated.groupBy("day").agg(
        F.lit(0).cast("bigint").alias("turns"), F.approx_count_distinct("from_number", rsd).alias("callers")
    )
    both = counted.unionByName(callers)
    return both.groupBy("day").agg(F.sum("turns").alias("turns"), F.sum("callers").alias("callers"))


def caller_activity_by_day(
    turns: DataFrame, business: DataFrame, chunk_seconds: int = 3600
) -> DataFrame:
    """Per caller and UTC day: ``(caller, day, turns, sessions, searches, unanswered)``, the
    distinct turns, the distinct sessions they belong to, their search rows and the
    well-formed searches that matched no business. Spots test lines and callers the
    directory or the slot parser fails.

    Everything is counted per turn first (turn ids are unique, so those joins are balanced)
    and only then grouped by caller and day, with partial aggregation before the shuffle.
    """
    flagged = turn_flags(clean_turns(first_deliveries(turns)))
    sessions = sessionize(flagged, chunk_seconds)
    answers = answer_requests(search_requests(turns), business)
    unanswered = answers.groupBy("turn_id").agg(
        F.count(F.when(~F.col("malformed") & (F.size("names") == 0), True)).alias("_u")
    )
    per_turn = sessions.join(unanswered, "turn_id", "left").withColumn("day", utc_day(F.col("ts")))
    return per_turn.groupBy("caller", "day").agg(
        F.count("*").alias("turns"),
        F.count_distinct("session_no").alias("sessions"),
        F.sum("searches").cast("bigint").alias("searches"),
        F.coalesce(F.sum("_u"), F.lit(0)).cast("bigint").alias("unanswered"),
    )
