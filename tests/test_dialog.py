import datetime as dt

import pytest

from reviewlens.jobs import dialog as jobs
from reviewlens.plans import dialog as D
from reviewlens.sources.tables import read_table
from tests import dialog_rules as ref
from tests.helpers import normalize

FOLDERS = ["odd", "sf0.01"]


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def _expected(rows):
    return sorted((tuple(normalize(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def log(request, spark, data_root):
    data_dir = f"{data_root}/{request.param}"
    raw = [r.asDict() for r in read_table(spark, data_dir, "dialog_turn").collect()]
    directory = [r.asDict() for r in read_table(spark, data_dir, "caller_directory").collect()]
    business = [r.asDict(recursive=False) for r in read_table(spark, data_dir, "business").collect()]
    return data_dir, ref.normalized(raw), directory, business


def test_normalize_turns(spark, log):
    data_dir, turns, _, _ = log
    want = [(t["turn_id"], t["ts"], t["caller"], t["line"], t["speech"]) for t in turns]
    assert _rows(jobs.normalize_turns(spark, data_dir)) == _expected(want)


def test_identify_callers(spark, log):
    data_dir, turns, directory, _ = log
    assert _rows(jobs.identify_callers(spark, data_dir)) == _expected(ref.identify(turns, directory))


def test_dialog_inputs(spark, log):
    data_dir, turns, directory, _ = log
    assert _rows(jobs.dialog_inputs(spark, data_dir)) == _expected(ref.inputs(turns, directory))


def test_flatten_responses(spark, log):
    data_dir, turns, _, _ = log
    want = [(t["turn_id"], pos, text, intents) for t, pos, text, intents in ref.text_items(turns)]
    assert _rows(jobs.flatten_responses(spark, data_dir)) == _expected(want)


def test_extract_directives(spark, log):
    data_dir, turns, _, _ = log
    want = [(t["turn_id"], pos, *ref.directive_of(text)) for t, pos, text, _ in ref.text_items(turns)]
    assert _rows(jobs.extract_directives(spark, data_dir)) == _expected(want)


def test_route_responses(spark, log):
    data_dir, turns, _, _ = log
    want = [r[:5] for r in ref.routes(turns)]
    assert _rows(jobs.route_responses(spark, data_dir)) == _expected(want)


def test_extract_slots(spark, log):
    data_dir, turns, _, _ = log
    assert _rows(jobs.extract_slots(spark, data_dir)) == _expected(ref.slots(turns))


def test_sessionize_turns(spark, log):
    data_dir, turns, _, _ = log
    assert _rows(jobs.sessionize_turns(spark, data_dir)) == _expected(ref.sessions(turns))


def test_sessions_do_not_depend_on_chunk_size(spark, log):
    data_dir, _, _, _ = log
    raw = read_table(spark, data_dir, "dialog_turn")
    a = D.sessionize_turns(raw, chunk_seconds=60)
    b = D.sessionize_turns(raw, chunk_seconds=10**9)
    assert _rows(a) == _rows(b)


def test_answer_requests(spark, log):
    data_dir, turns, _, business = log
    assert _rows(jobs.answer_requests(spark, data_dir)) == _expected(ref.answers(turns, business))


def test_reply_transcripts(spark, log):
    data_dir, turns, _, business = log
    raw = read_table(spark, data_dir, "dialog_turn")
    got = D.reply_transcripts(raw, read_table(spark, data_dir, "business"))
    assert _rows(got) == _expected(ref.transcripts(turns, business))


def test_search_demand_and_unanswered(spark, log):
    data_dir, turns, _, business = log
    answered = [a for a in ref.answers(turns, business) if not a[4]]
    demand = {}
    for a in answered:
        n, u = demand.get((a[3], a[2]), (0, 0))
        demand[(a[3], a[2])] = (n + 1, u + (len(a[5]) == 0))
    want = [(c, g, n, u) for (c, g), (n, u) in demand.items()]
    assert _rows(jobs.search_demand(spark, data_dir)) == _expected(want)
    want_unanswered = [(a[0], a[1], a[2], a[3]) for a in answered if not a[5]]
    assert _rows(jobs.unanswered_searches(spark, data_dir)) == _expected(want_unanswered)


def test_caller_session_summary(spark, log):
    data_dir, turns, _, _ = log
    searches = {}
    for r in ref.routes(turns):
        if r[3] == "search":
            searches[r[0]] = searches.get(r[0], 0) + 1
    groups = {}
    for turn_id, caller, ts, is_end, session_no in ref.sessions(turns):
        g = groups.setdefault((caller, session_no), [0, ts, ts, 0, False])
        g[0] += 1
        g[1], g[2] = min(g[1], ts), max(g[2], ts)
        g[3] += searches.get(turn_id, 0)
        g[4] = g[4] or is_end
    want = [(c, s, *v) for (c, s), v in groups.items()]
    assert _rows(jobs.caller_session_summary(spark, data_dir)) == _expected(want)


def test_dialog_log_quality(spark, data_root):
    data_dir = f"{data_root}/odd"
    raw = [r.asDict() for r in read_table(spark, data_dir, "dialog_turn").collect()]
    turns = ref.first_deliveries(raw)
    counts = {}
    for r in raw:
        counts[r["turn_id"]] = counts.get(r["turn_id"], 0) + 1
    parsed = {t["turn_id"]: ref.parse(t["payload"]) for t in turns}
    want = (
        len(raw),
        len(turns),
        sum(1 for n in counts.values() if n >= 2),
        sum(1 for t in turns if t["from_number"] is None),
        sum(1 for t in turns if t["payload"] is None),
        sum(1 for t in turns if t["payload"] is not None and not parsed[t["turn_id"]][0]),
        sum(1 for t in turns if parsed[t["turn_id"]][0] and not parsed[t["turn_id"]][1]),
    )
    assert tuple(jobs.dialog_log_quality(spark, data_dir).collect()[0]) == want


def test_callers_per_day_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    raw = [r.asDict() for r in read_table(spark, data_dir, "dialog_turn").collect()]
    turns, callers = {}, {}
    for r in raw:
        day = r["ts"].astimezone(dt.timezone.utc).date() if r["ts"].tzinfo else r["ts"].date()
        turns.setdefault(day, set()).add(r["turn_id"])
        if r["from_number"] is not None:
            callers.setdefault(day, set()).add(r["from_number"])
    got = {r["day"]: (r["turns"], r["callers"]) for r in jobs.approx_distinct_callers_per_day(spark, data_dir).collect()}
    assert set(got) == set(turns)
    for day, (n_turns, n_callers) in got.items():
        exact = len(callers.get(day, ()))
        assert n_turns == len(turns[day])
        assert abs(n_callers - exact) <= -(-exact // 10)


def test_caller_activity_by_day(spark, log):
    data_dir, turns, _, business = log
    sessions = {r[0]: r for r in ref.sessions(turns)}
    searches, unanswered = {}, {}
    for r in ref.routes(turns):
        if r[3] == "search":
            searches[r[0]] = searches.get(r[0], 0) + 1
    for a in ref.answers(turns, business):
        if not a[4] and len(a[5]) == 0:
            unanswered[a[0]] = unanswered.get(a[0], 0) + 1
    groups = {}
    for turn_id, caller, ts, _, session_no in sessions.values():
        day = ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()
        g = groups.setdefault((caller, day), [0, set(), 0, 0])
        g[0] += 1
        g[1].add(session_no)
        g[2] += searches.get(turn_id, 0)
        g[3] += unanswered.get(turn_id, 0)
    want = [(c, d, n, len(s), q, u) for (c, d), (n, s, q, u) in groups.items()]
    assert _rows(jobs.caller_activity_by_day(spark, data_dir)) == _expected(want)
