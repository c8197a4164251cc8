"""Small landed documents built by the tests, and plain-Python reference versions of the load rules.

All team, player and match values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from touchline import schemas

SNAPSHOT_COLUMNS = ["file_path", "competition_code", "extraction_date", "endpoint", "fetched_at", "landed_at", "body"]


KICKOFF = "2031-02-03T04:05:06Z"


def match(mid, home=(701, "Upper Village"), away=(702, "Lower Village"), score=(2, 0), winner="HOME_TEAM",
          status="FINISHED", utc=KICKOFF, season=(1, "2031-01-01", "2031-12-31"), **extra):
    """A match element; tests name the fields that they are about."""
    element = {
        "id": mid, "utcDate": utc, "status": status, "matchday": 9, "stage": "ROUND", "group": None,
        "homeTeam": None if home is None else {"id": home[0], "name": home[1]},
        "awayTeam": None if away is None else {"id": away[0], "name": away[1]},
        "score": {"winner": winner, "fullTime": {"home": score[0], "away": score[1]}},
        "competition": {"name": "Village Cup"},
        "season": None if season is None else {"id": season[0], "startDate": season[1], "endDate": season[2]},
    }
    element.update(extra)
    return element


def team(tid, name, tla="ABC", **extra):
    element = {"id": tid, "name": name, "shortName": name[:10], "tla": tla, "crest": f"https://crest.invalid/{tid}",
               "address": "1 Made-up Street", "website": None, "founded": 1900, "clubColors": "Red", "venue": "Ground"}
    element.update(extra)
    return element


def standing_entry(position, tid, name, played=3, won=2, draw=1, lost=0, gf=5, ga=2):
    return {"position": position, "team": {"id": tid, "name": name}, "playedGames": played, "won": won,
            "draw": draw, "lost": lost, "points": 3 * won + draw, "goalsFor": gf, "goalsAgainst": ga,
            "goalDifference": gf - ga}


def scorer(pid, name, tid, goals, assists=None, penalties=None):
    return {"player": {"id": pid, "name": name, "nationality": "Nowhere"}, "team": {"id": tid, "name": f"T{tid}"},
            "goals": goals, "assists": assists, "penalties": penalties}


def row(code, day, endpoint, body, fetched=None, landed=None, path=None):
    """One landed-document row; ``body`` may be a dict (dumped pretty) or raw text."""
    text = body if isinstance(body, str) else json.dumps(body, indent=2, ensure_ascii=False)
    fetched = fetched or dt.datetime.fromisoformat(f"{day}T07:00:00")
    landed = landed or fetched + dt.timedelta(seconds=30)
    return (path or f"{code}/{day}/{endpoint}.json", code, dt.date.fromisoformat(day), endpoint, fetched, landed, text)


def snapshot_frame(spark, rows):
    return spark.createDataFrame(rows, schemas.SNAPSHOT_FILES)


# Plain-Python reference of the validation rules -----------------------------------

class _Dup(Exception):
    pass


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup()
    return dict(pairs)


def _get(obj, path):
    cur = obj
    for part in path.lstrip("$.").split("."):
        if not isinstance(cur, dict) or part not in cur:
            return None
        cur = cur[part]
    return cur


def _wrong(value, kind):
    if value is None:
        return False
    if kind in ("long", "int"):
        return isinstance(value, bool) or not isinstance(value, (int, float))
    if not isinstance(value, str):
        return True
    if kind == "date":
        try:
            dt.date.fromisoformat(value[:10])
        except ValueError:
            return True
        return False
    if kind == "timestamp":
        try:
            dt.datetime.fromisoformat(value[:19])
        except ValueError:
            return True
    return False


def _fields_bad(element, fields):
    wrong = any(_wrong(_get(element, f.path), f.kind) for f in fields)
    long = any(f.limit is not None and isinstance(_get(element, f.path), str) and len(_get(element, f.path)) > f.limit
               for f in fields)
    return wrong, long


def reference_reason(endpoint, text):
    try:
        doc = json.loads(text, object_pairs_hook=_no_dups)
    except (ValueError, _Dup):
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    key = schemas.LIST_KEYS[endpoint][2:]
    items = doc.get(key)
    if items is not None and not isinstance(items, list):
        return "not_a_list"
    items = items or []
    if endpoint == "standings":
        for g in items:
            table = g.get("table") if isinstance(g, dict) else None
            if table is not None and not isinstance(table, list):
                return "not_a_list"
    if endpoint in ("matches", "teams"):
        for e in items:
            if not isinstance(e, dict) or e.get("id") is None:
                return "missing_id"
    checks = []
    if endpoint == "matches":
        checks = [_fields_bad(e, schemas.MATCH_FIELDS) for e in items]
    elif endpoint == "teams":
        checks = [_fields_bad(e, schemas.TEAM_FIELDS) for e in items]
    elif endpoint == "scorers":
        checks = [_fields_bad(e, schemas.SCORER_FIELDS) for e in items]
        checks.append((_wrong(_get(doc, "$.season.id"), "long"), False))
    else:
        checks.append((_wrong(_get(doc, "$.season.id"), "long"), False))
        for g in items:
            checks.append(_fields_bad(g, schemas.STANDING_GROUP_FIELDS))
            for e in (g.get("table") or []):
                checks.append(_fields_bad(e, schemas.STANDING_ENTRY_FIELDS))
    if any(w for w, _ in checks):
        return "wrong_type"
    if any(t for _, t in checks):
        return "too_long"
    return None


def round_half_away(value):
    if value is None:
        return None
    return int(Decimal(str(value)).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def reference_match_rows(code, text):
    """Flattened match rows of a valid document, as plain tuples in flatten_matches order."""
    doc = json.loads(text)
    out = []
    for pos, e in enumerate(doc.get("matches") or []):
        utc = _get(e, "$.utcDate")
        out.append((pos, round_half_away(e["id"]), code, _get(e, "$.competition.name"),
                    round_half_away(_get(e, "$.season.id")),
                    _get(e, "$.season.startDate"), _get(e, "$.season.endDate"),
                    None if utc is None else utc[:19].replace("T", " "), _get(e, "$.status"),
                    round_half_away(_get(e, "$.matchday")), _get(e, "$.stage"), _get(e, "$.group"),
                    round_half_away(_get(e, "$.homeTeam.id")), _get(e, "$.homeTeam.name"),
                    round_half_away(_get(e, "$.awayTeam.id")), _get(e, "$.awayTeam.name"),
                    round_half_away(_get(e, "$.score.fullTime.home")),
                    round_half_away(_get(e, "$.score.fullTime.away")), _get(e, "$.score.winner"), e))
    return out
