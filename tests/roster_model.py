"""A step-by-step model of the roster rules, written for testing.

It replays valid directory polls one at a time in plain Python, the way a
single process keeping the roster in memory would, so the Spark plans can be
checked against it on small tables.
"""

from __future__ import annotations

import bisect
import json


class _Duplicate(ValueError):
    pass


def _no_duplicates(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Duplicate("duplicate member")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


def parse(body):
    try:
        return json.loads(body, object_pairs_hook=_no_duplicates, parse_constant=_reject_constant)
    except ValueError:
        return None


def _int_or_none(v):
    return v if isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31 else None


def page_listings(page):
    doc = parse(page["body"])
    if not isinstance(doc, dict):
        return "unparseable", []
    streams = doc.get("streams")
    if not isinstance(streams, list):
        return "no_streams", []
    rows = []
    bad = False
    for i, e in enumerate(streams):
        name = e.get("channel", {}).get("name") if isinstance(e, dict) and isinstance(e.get("channel"), dict) else None
        if not isinstance(name, str) or name == "":
            bad = True
        game = e.get("game") if isinstance(e, dict) else None
        rows.append(dict(position=page["page_offset"] + i, channel=name,
                         viewers=_int_or_none(e.get("viewers")) if isinstance(e, dict) else None,
                         game=game if isinstance(game, str) else (None if game is None else json.dumps(game)),
                         delay=_int_or_none(e.get("delay")) if isinstance(e, dict) else None))
    return ("bad_entry" if bad else None), rows


def replay(pages, sweep_every=19):
    """Returns polls, versions, added, removed and roster-after-poll rows."""
    polls = {}
    for p in pages:
        polls.setdefault(p["poll_id"], []).append(p)
    info = []
    for pid, ps in polls.items():
        faults, listings = [], []
        for p in ps:
            fault, rows = page_listings(p)
            faults.append(fault)
            listings += rows
        order = ["unparseable", "no_streams", "bad_entry"]
        reason = next((r for r in order if r in faults), None)
        info.append(dict(poll_id=pid, poll_ts=min(p["poll_ts"] for p in ps), reason=reason,
                         listings=sorted(listings, key=lambda r: r["position"])))
    valid = sorted((x for x in info if x["reason"] is None), key=lambda x: (x["poll_ts"], x["poll_id"]))
    roster = {}          # channel -> open version dict
    versions, added, removed, after = [], [], [], []
    for k, poll in enumerate(valid, start=1):
        poll["poll_no"] = k
        sweep = k % sweep_every == 0
        listed = {}
        first = {}
        for r in poll["listings"]:
            listed[r["channel"]] = r       # the last listing wins
            first.setdefault(r["channel"], r)
        for ch, r in first.items():
            if ch not in roster:
                added.append((poll["poll_id"], k, ch, r["viewers"], r["game"], r["delay"]))
        for ch in roster:
            if ch not in listed:
                removed.append((poll["poll_id"], k, ch, sweep))
        if sweep:
            for ch in list(roster):
                roster[ch]["valid_to"] = poll["poll_ts"]
                del roster[ch]
        for ch, r in listed.items():
            if ch in roster:
                roster[ch]["valid_to"] = poll["poll_ts"]
            v = dict(channel=ch, valid_from=poll["poll_ts"], valid_to=None, viewers=r["viewers"],
                     game=r["game"], delay=r["delay"], poll_id=poll["poll_id"])
            versions.append(v)
            roster[ch] = v
        for ch, v in roster.items():
            after.append((poll["poll_id"], k, ch, v["viewers"], v["game"], v["delay"], ch in listed))
    return dict(polls=info, valid=valid, versions=versions, added=added, removed=removed, after=after)


def enrich(lines, versions, valid_polls):
    """(enriched rows, dropped rows) of chat lines against roster versions."""
    by_channel = {}
    for v in versions:
        by_channel.setdefault(v["channel"], []).append(v)
    for vs in by_channel.values():
        vs.sort(key=lambda v: v["valid_from"])
    first_poll = min((p["poll_ts"] for p in valid_polls), default=None)
    enriched, dropped = [], []
    for ln in lines:
        ch = ln["target"][1:]
        vs = by_channel.get(ch, [])
        i = bisect.bisect_right([v["valid_from"] for v in vs], ln["ts"]) - 1
        v = vs[i] if i >= 0 else None
        if v is not None and (v["valid_to"] is None or ln["ts"] < v["valid_to"]):
            enriched.append((ln["seq"], ln["ts"], ch, ln["sender"], ln["message"], v["viewers"], v["game"], v["delay"]))
        else:
            reason = "no_roster" if first_poll is None or ln["ts"] < first_poll else "untracked"
            dropped.append((ln["seq"], ln["ts"], ln["target"], ch, reason))
    return enriched, dropped
