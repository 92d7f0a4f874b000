"""Plain-Python statement of the dialog rules, row by row, used to check the Spark plans."""

from __future__ import annotations

import json
from collections import defaultdict

from reviewlens.plans.dialog import (
    ANSWER_TEMPLATE,
    DEFAULT_SLOTS,
    ENDING_INTENTS,
    FOLLOW_UP,
    IDENTITY_TEMPLATE,
    LEAD_IN,
    SEARCH_DIRECTIVE,
    USAGE_HINT,
)


def first_deliveries(rows):
    best = {}
    for r in rows:
        cur = best.get(r["turn_id"])
        if cur is None or r["received_at"] < cur["received_at"]:
            best[r["turn_id"]] = r
    return list(best.values())


def normalized(rows):
    return [
        dict(
            turn_id=r["turn_id"],
            ts=r["ts"],
            caller=r["from_number"] or "",
            line=r["to_number"] or "",
            speech=r["speech"] or "",
            payload=r["payload"],
        )
        for r in first_deliveries(rows)
    ]


def parse(payload):
    """(valid, items, intents) where items are (response_type, text) pairs."""
    if payload is None:
        return False, [], []
    try:
        obj = json.loads(payload)
    except ValueError:
        return False, [], []
    if not isinstance(obj, dict) or not isinstance(obj.get("output"), dict):
        return False, [], []
    out = obj["output"]
    generic = out.get("generic")
    items = []
    if isinstance(generic, list):
        for item in generic:
            if isinstance(item, dict):
                items.append((item.get("response_type"), item.get("text")))
            else:
                items.append((None, None))
    intents_raw = out.get("intents")
    intents = []
    if isinstance(intents_raw, list):
        intents = [i.get("intent") if isinstance(i, dict) else None for i in intents_raw]
    return True, items, intents


def directory_entries(directory):
    best = {}
    for d in directory:
        if d["phone"] is None:
            continue
        key = (d["name"] is not None, d["name"] or "", d["email"] is not None, d["email"] or "")
        cur = best.get(d["phone"])
        if cur is None or key < cur[0]:
            best[d["phone"]] = (key, d["name"], d["email"])
    return {p: (v[1], v[2]) for p, v in best.items()}


def identify(turns, directory):
    entries = directory_entries(directory)
    out = []
    for t in turns:
        if t["caller"] != "" and t["caller"] in entries:
            name, email = entries[t["caller"]]
            out.append((t["turn_id"], t["caller"], name or "", email or ""))
        else:
            out.append((t["turn_id"], t["caller"], "Sir", ""))
    return out


def inputs(turns, directory):
    who = {r[0]: r for r in identify(turns, directory)}
    out = []
    for t in turns:
        has = t["speech"] != ""
        _, _, name, email = who[t["turn_id"]]
        out.append((t["turn_id"], has, t["speech"] if has else IDENTITY_TEMPLATE % (email, name)))
    return out


def text_items(turns):
    for t in turns:
        valid, items, intents = parse(t["payload"])
        for pos, (kind, text) in enumerate(items):
            if kind == "text":
                yield t, pos, text, intents


def directive_of(text):
    if text is None:
        return "", ""
    parts = text.split("::")
    if len(parts) >= 2:
        return parts[0].strip(), parts[1].strip()
    return "", ""


def routes(turns):
    out = []
    for t, pos, text, intents in text_items(turns):
        directive, arguments = directive_of(text)
        if t["speech"] == "":
            out.append((t["turn_id"], pos, None, "greet", text, arguments))
        elif directive == SEARCH_DIRECTIVE:
            out.append((t["turn_id"], pos, None, "search", text, arguments))
        elif intents:
            for ipos, intent in enumerate(intents):
                action = "end" if intent in ENDING_INTENTS else "reply"
                out.append((t["turn_id"], pos, ipos, action, text, arguments))
        else:
            out.append((t["turn_id"], pos, None, "reply", text, arguments))
    return out


def slots(turns):
    out = []
    for turn_id, pos, _, action, _, arguments in routes(turns):
        if action != "search":
            continue
        parts = arguments.split(",")
        if len(parts) == 1:
            out.append((turn_id, pos, *DEFAULT_SLOTS, False))
        elif len(parts) == 2:
            out.append((turn_id, pos, parts[0].strip(), parts[1].strip(), None, True))
        else:
            out.append((turn_id, pos, parts[0].strip(), parts[1].strip(), parts[2].strip(), False))
    return out


def sessions(turns):
    ends = {r[0] for r in routes(turns) if r[3] == "end"}
    by_caller = defaultdict(list)
    for t in turns:
        by_caller[t["caller"]].append(t)
    out = []
    for caller, ts in by_caller.items():
        seen = 0
        for t in sorted(ts, key=lambda t: (t["ts"], t["turn_id"])):
            is_end = t["turn_id"] in ends
            out.append((t["turn_id"], caller, t["ts"], is_end, 1 + seen))
            seen += is_end
    return out


def _hours_key(hours):
    if hours is None:
        return (0,)
    return (1, *[(v is not None, v or "") for v in hours])


def best_names(business, city, category, k=3, min_stars=4):
    groups = defaultdict(int)
    for b in business:
        if (
            b["city"] == city
            and b["stars"] is not None
            and b["stars"] >= min_stars
            and b["categories"] is not None
            and category in b["categories"]
        ):
            hours = None if b["hours"] is None else tuple(b["hours"])
            groups[(b["categories"], b["name"], b["stars"], hours)] += 1
    ordered = sorted(
        groups.items(),
        key=lambda g: (-g[0][2], -g[1], g[0][1], g[0][0], _hours_key(g[0][3])),
    )
    return [g[0][1] for g in ordered[:k]]


def answers(turns, business):
    out = []
    for turn_id, pos, category, _, city, malformed in slots(turns):
        if malformed:
            out.append((turn_id, pos, category, city, True, None, None))
        else:
            names = best_names(business, city, category)
            out.append(
                (turn_id, pos, category, city, False, tuple(names),
                 ANSWER_TEMPLATE % (city, ", ".join(names)))
            )
    return out


def transcripts(turns, business):
    answer_of = {(a[0], a[1]): a[6] for a in answers(turns, business)}
    routed = defaultdict(list)
    for r in routes(turns):
        routed[r[0]].append(r)
    out = []
    for t in turns:
        valid, items, _ = parse(t["payload"])
        if not valid or not items:
            continue
        rows = sorted(routed[t["turn_id"]], key=lambda r: (r[1], -1 if r[2] is None else r[2]))
        ends = [r for r in rows if r[3] == "end"]
        if ends:
            said = [ends[0][4]]
        else:
            said = []
            for r in rows:
                if r[3] == "search":
                    said.append(LEAD_IN)
                    if answer_of.get((r[0], r[1])) is not None:
                        said.append(answer_of[(r[0], r[1])])
                else:
                    said.append(r[4])
            said.append(FOLLOW_UP if t["speech"] != "" else USAGE_HINT)
        out += [(t["turn_id"], i, s) for i, s in enumerate(said)]
    return out
