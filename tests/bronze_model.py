"""A plain-Python reading of bronze documents, used as the expected answer in tests.

It decodes one document at a time with the standard library, the way a
single-machine script would, so the Spark decoder can be checked against it.
"""

from __future__ import annotations

import datetime as dt
import json
import re

PATHS = {
    "fixture_id": ("fixture", "id"),
    "fixture_date_utc": ("fixture", "date"),
    "league_id": ("league", "id"),
    "league_name": ("league", "name"),
    "league_season": ("league", "season"),
    "home_team_id": ("teams", "home", "id"),
    "home_team": ("teams", "home", "name"),
    "away_team_id": ("teams", "away", "id"),
    "away_team": ("teams", "away", "name"),
    "status_short": ("fixture", "status", "short"),
    "status_long": ("fixture", "status", "long"),
    "status_elapsed": ("fixture", "status", "elapsed"),
    "goals_home": ("goals", "home"),
    "goals_away": ("goals", "away"),
    "score_ht_home": ("score", "halftime", "home"),
    "score_ht_away": ("score", "halftime", "away"),
    "venue_name": ("fixture", "venue", "name"),
    "venue_city": ("fixture", "venue", "city"),
}
INTS = {
    "fixture_id", "league_id", "league_season", "home_team_id", "away_team_id",
    "status_elapsed", "goals_home", "goals_away", "score_ht_home", "score_ht_away",
}
KICKOFF = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$")


def decode(content: bytes):
    """(utf8, shape, status, items) of one document."""
    try:
        text = content.decode("utf-8")
        utf8 = "valid"
    except UnicodeDecodeError:
        text = content.decode("utf-8", "ignore")
        utf8 = "repaired"
    try:
        v = json.loads(text)
    except ValueError:
        return utf8, None, "invalid_json", None
    has_data = isinstance(v, dict) and "data" in v
    u = v["data"] if has_data else v
    if isinstance(u, dict) and "response" in u:
        shape = "data.response" if has_data else "response"
        items = u["response"]
        if not isinstance(items, list):
            return utf8, shape, "null_response", None
    elif isinstance(u, list):
        shape = "data" if has_data else "list"
        items = u
    else:
        return utf8, "none", "ok", []
    if any(not isinstance(i, dict) for i in items):
        return utf8, shape, "non_object_item", None
    return utf8, shape, "ok", items


def leaf(item, path):
    x = item
    for k in path:
        if not isinstance(x, dict):
            return None
        x = x.get(k)
    return x


def as_int(x):
    if x is None or isinstance(x, bool) or isinstance(x, (dict, list)):
        return None
    if isinstance(x, str):
        s = x.strip()
        try:
            f = float(s)
        except ValueError:
            return None
        if not re.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$", s):
            return None
    else:
        f = float(x)
    if f != int(f):
        raise ValueError(f"fractional integer value {x!r}")
    return int(f)


def as_text(x):
    if x is None:
        return None
    if isinstance(x, str):
        return x
    if isinstance(x, bool):
        return "true" if x else "false"
    if isinstance(x, (dict, list)):
        return json.dumps(x, separators=(",", ":"))
    return str(x)


def kickoff(text):
    if not isinstance(text, str) or not KICKOFF.match(text):
        return None
    parsed = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)


def typed(item) -> dict:
    row = {}
    for name, path in PATHS.items():
        raw = leaf(item, path)
        row[name] = as_int(raw) if name in INTS else as_text(raw)
    row["fixture_ts_utc"] = kickoff(row["fixture_date_utc"])
    return row


def items_of(objects):
    """Rows (path, league, season, dt, pos, fields...) for objects given as dicts."""
    out = []
    for o in objects:
        if not o["path"].endswith(".json"):
            continue
        _, _, status, items = decode(o["content"])
        if status != "ok":
            continue
        for pos, item in enumerate(items):
            row = {"path": o["path"], "league": o["league"], "season": o["season"], "dt": o["dt"], "pos": pos}
            row.update(typed(item))
            out.append(row)
    return out


def build_silver(objects):
    """Each scope's newest date holding a '.json' object, last item per fixture id."""
    newest = {}
    for o in objects:
        if o["path"].endswith(".json"):
            key = (o["league"], o["season"])
            newest[key] = max(newest.get(key, o["dt"]), o["dt"])
    chosen = [o for o in objects if newest.get((o["league"], o["season"])) == o["dt"]]
    last = {}
    for row in sorted(items_of(chosen), key=lambda r: (r["path"], r["pos"])):
        last[(row["league"], row["season"], row["dt"], row["fixture_id"])] = row
    return list(last.values())
