"""Plain-Python restatements of the ingest rules, for checking the Spark jobs.

They read the landed tables into memory and walk every document with the
json and csv modules: slow and single-machine, but short and obvious.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import json
import re

import duckdb

from pitchreview.sources.landed import table_path

WANTED = ["entity_name", "team_abbr", "n_challenges", "n_overturns", "n_confirms", "rate_overturns",
          "total_vs_expected", "net_for", "net_against", "n_strikeouts_flip", "n_walks_flip",
          "n_challenges_against", "n_overturns_against", "rate_overturns_against"]
COUNTS = {"n_challenges", "n_overturns", "n_confirms", "n_strikeouts_flip", "n_walks_flip",
          "n_challenges_against", "n_overturns_against"}
MISSING = {"", "NA", "N/A", "NaN", "null", "None"}


def load(folder: str, name: str) -> list[dict]:
    con = duckdb.connect()
    cur = con.execute(f"SELECT * FROM read_parquet('{table_path(folder, name)}')")
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, r)) for r in cur.fetchall()]


def _is_int(v) -> bool:
    return isinstance(v, int) and not isinstance(v, bool)


def _is_num(v) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _typed(v, kind) -> bool:
    return v is None or (kind == "int" and _is_int(v)) or (kind == "num" and _is_num(v)) \
        or (kind == "str" and isinstance(v, str)) or (kind == "bool" and isinstance(v, bool)) \
        or (kind == "obj" and isinstance(v, dict))


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict):
            return None
        d = d.get(p)
    return d


def is_reviewed(e) -> bool:
    r = e.get("reviewDetails") if isinstance(e, dict) else None
    return isinstance(e, dict) and e.get("type") == "pitch" and isinstance(r, dict) and len(r) > 0


def _types_ok(doc) -> bool:
    plays = doc.get("allPlays")
    if plays is None:
        return True
    if not isinstance(plays, list):
        return False
    for p in plays:
        if p is None:
            continue
        if not isinstance(p, dict):
            return False
        if not _typed(p.get("atBatIndex"), "int"):
            return False
        if not _typed(p.get("about"), "obj"):
            return False
        m = p.get("matchup")
        if not _typed(m, "obj"):
            return False
        for side in ("batter", "pitcher"):
            person = _get(p, "matchup", side)
            if not _typed(person, "obj") or not _typed(_get(person, "id"), "int") \
                    or not _typed(_get(person, "fullName"), "str"):
                return False
        if not _typed(_get(p, "about", "inning"), "int") or not _typed(_get(p, "about", "halfInning"), "str"):
            return False
        evs = p.get("playEvents")
        if evs is None:
            continue
        if not isinstance(evs, list):
            return False
        for e in evs:
            if e is None:
                continue
            if not isinstance(e, dict) or not _typed(e.get("index"), "int") or not _typed(e.get("type"), "str") \
                    or not all(_typed(_get(e, "details", f, "description"), "str") for f in ("call", "type")):
                return False
            pdata = e.get("pitchData")
            if not _typed(pdata, "obj"):
                return False
            for f, kind in (("strikeZoneTop", "num"), ("strikeZoneBottom", "num"), ("zone", "int")):
                if not _typed(_get(pdata, f), kind):
                    return False
            for f in ("pX", "pZ"):
                if not _typed(_get(pdata, "coordinates", f), "num"):
                    return False
            if is_reviewed(e):
                r = e["reviewDetails"]
                if not (_typed(r.get("isOverturned"), "bool") and _typed(r.get("challengeTeamId"), "int")
                        and _typed(r.get("player"), "obj") and _typed(_get(r, "player", "id"), "int")
                        and _typed(_get(r, "player", "fullName"), "str")):
                    return False
    return True


def _rules_ok(doc) -> bool:
    for p in doc.get("allPlays") or []:
        if not isinstance(p, dict):
            return False
        if p.get("atBatIndex") is None or _get(p, "about", "inning") is None \
                or _get(p, "about", "halfInning") is None \
                or _get(p, "matchup", "batter") is None or _get(p, "matchup", "pitcher") is None:
            return False
        for e in p.get("playEvents") or []:
            if is_reviewed(e) and e.get("index") is None:
                return False
    return True


def classify(body):
    """(status, n_plays, doc) for one landed body."""
    if body is None:
        return "missing", None, None
    try:
        doc = json.loads(body)
    except ValueError:
        return "unparsable", None, None
    if not isinstance(doc, dict):
        return "unparsable", None, None
    plays = doc.get("allPlays")
    n_plays = len(plays) if isinstance(plays, list) else 0
    if not _types_ok(doc) or not _rules_ok(doc):
        return "invalid", n_plays, doc
    return "valid", n_plays, doc


def reviewed_rows(doc) -> list[dict]:
    """Reviewed pitches in document order, with positions."""
    out = []
    for pp, p in enumerate(doc.get("allPlays") or []):
        for ep, e in enumerate(p.get("playEvents") or []):
            if not is_reviewed(e):
                continue
            r = e["reviewDetails"]
            out.append({
                "play_pos": pp, "event_pos": ep,
                "at_bat_index": p["atBatIndex"], "pitch_index": e.get("index"),
                "inning": _get(p, "about", "inning"), "half_inning": _get(p, "about", "halfInning"),
                "batter_id": _get(p, "matchup", "batter", "id"),
                "batter_name": _get(p, "matchup", "batter", "fullName"),
                "pitcher_id": _get(p, "matchup", "pitcher", "id"),
                "pitcher_name": _get(p, "matchup", "pitcher", "fullName"),
                "challenging_team": r.get("challengeTeamId"),
                "challenger_id": _get(r, "player", "id"),
                "challenger_name": _get(r, "player", "fullName"),
                "original_call": _get(e, "details", "call", "description"),
                "is_overturned": r.get("isOverturned"),
                "px": _get(e, "pitchData", "coordinates", "pX"),
                "pz": _get(e, "pitchData", "coordinates", "pZ"),
                "sz_top": _get(e, "pitchData", "strikeZoneTop"),
                "sz_bot": _get(e, "pitchData", "strikeZoneBottom"),
                "zone": _get(e, "pitchData", "zone"),
                "pitch_type": _get(e, "details", "type", "description"),
                "count": e.get("count"),
            })
    return out


def first_per_key(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["at_bat_index"], r["pitch_index"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def landings(folder: str) -> list[dict]:
    out = []
    for f in load(folder, "game_feeds"):
        status, n_plays, doc = classify(f["body"])
        out.append({**f, "status": status, "n_plays": n_plays, "doc": doc})
    return out


def chosen_landing(rows: list[dict], latest: bool = False, played: bool = False) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for r in rows:
        if r["status"] != "valid" or played and not r["n_plays"]:
            continue
        key = (r["landed_at"], r["feed_id"])
        cur = best.get(r["game_pk"])
        if cur is None or (key > (cur["landed_at"], cur["feed_id"]) if latest
                           else key < (cur["landed_at"], cur["feed_id"])):
            best[r["game_pk"]] = r
    return best


def listings(folder: str) -> list[dict]:
    out = []
    for page in load(folder, "schedule_pages"):
        if page["sport_id"] != 1 or page["game_type"] != "R":
            continue
        doc = json.loads(page["body"])
        for dp, day in enumerate(doc.get("dates") or []):
            for gp, g in enumerate(day.get("games") or []):
                out.append({
                    "page_id": page["page_id"], "landed_at": page["landed_at"], "date_pos": dp,
                    "game_pos": gp, "game_pk": g["gamePk"],
                    "game_date": dt.date.fromisoformat(day["date"]),
                    "home_team_id": g["teams"]["home"]["team"]["id"],
                    "away_team_id": g["teams"]["away"]["team"]["id"],
                    "home_team": g["teams"]["home"]["team"]["name"],
                    "away_team": g["teams"]["away"]["team"]["name"],
                    "status": _get(g, "status", "detailedState"),
                })
    return out


def earliest(rows: list[dict]) -> dict[int, dict]:
    best: dict[int, dict] = {}
    for r in rows:
        key = (r["game_date"], r["landed_at"], r["page_id"], r["date_pos"], r["game_pos"])
        cur = best.get(r["game_pk"])
        if cur is None or key < (cur["game_date"], cur["landed_at"], cur["page_id"],
                                 cur["date_pos"], cur["game_pos"]):
            best[r["game_pk"]] = r
    return best


def new_games(folder: str, start: dt.date = dt.date.min, end: dt.date = dt.date.max) -> dict[int, dict]:
    """Games listed in a range that the ledger doesn't hold, each by its earliest listing."""
    ledger = {g["game_pk"] for g in load(folder, "game_ledger")}
    return earliest([r for r in listings(folder) if start <= r["game_date"] <= end and r["game_pk"] not in ledger])


def landing_rejects(folder: str) -> list[dict]:
    """Landings of new games that aren't valid and come before the game's first valid one."""
    games, rows = new_games(folder), landings(folder)
    chosen = chosen_landing(rows)

    def up(f):
        used = chosen.get(f["game_pk"])
        return used is None or (f["landed_at"], f["feed_id"]) < (used["landed_at"], used["feed_id"])

    return [{**f, "reason": f["status"]} for f in rows if f["game_pk"] in games and f["status"] != "valid" and up(f)]


def ingest_batch(folder: str, start: dt.date, end: dt.date) -> list[dict]:
    games = new_games(folder, start, end)
    chosen = chosen_landing([f for f in landings(folder) if f["game_pk"] in games])
    out = []
    for pk, f in chosen.items():
        for r in first_per_key(reviewed_rows(f["doc"])):
            out.append({"game_pk": pk, "game_date": games[pk]["game_date"], **r})
    return out


def role(r: dict) -> str:
    """The challenger's role; an unknown challenger counts as the catcher."""
    who = r["challenger_id"]
    return "catcher" if who is None else "batter" if who == r["batter_id"] \
        else "pitcher" if who == r["pitcher_id"] else "catcher"


# Leaderboards -------------------------------------------------------------------

def _number(text):
    """A decimal number such as ' 3', '2.0', '-.5' or '1e3'; None for anything else."""
    if not re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text):
        return None
    return float(text)


def conform_file(text: str):
    """(reason, detail, rows) of one CSV text; rows are dicts of typed values."""
    if text is None or text.count('"') % 2:
        return "unreadable", None, []
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not records:
        return "unreadable", None, []
    names = [h.strip().lower() for h in records[0]]
    for w in WANTED:
        if w not in names:
            return "missing_column", w, []
    rows, null_name, bad = [], False, False
    for no, rec in enumerate(records[1:], start=1):
        row = {"row_no": no}
        for w in WANTED:
            i = names.index(w)
            v = rec[i] if i < len(rec) else None
            if v is not None and v.strip() in MISSING:
                v = None
            if w in ("entity_name", "team_abbr"):
                row[w] = v
                if w == "entity_name" and v is None:
                    null_name = True
            else:
                num = _number(v) if v is not None else None
                if v is not None and num is None:
                    bad = True
                row[w] = None if num is None else (int(round(num)) if w in COUNTS else num)
        rows.append(row)
    reason = "null_name" if null_name else ("bad_number" if bad else None)
    return reason, None, rows


def leaderboard_backfill(folder: str, year: int = 2026) -> dict[tuple, dict]:
    files = [f for f in load(folder, "leaderboard_files")
             if f["year"] == year and f["level"] == "mlb" and f["game_type"] == "regular"]
    files.sort(key=lambda f: (f["landed_at"], f["file_id"]))
    table: dict[tuple, dict] = {}
    for f in files:
        reason, _, rows = conform_file(f["csv_text"])
        if reason:
            continue
        for r in rows:
            key = (f["pulled_date"], f["challenge_type"], r["entity_name"])
            if key not in table:
                table[key] = {"pulled_date": f["pulled_date"], "challenge_type": f["challenge_type"], **r}
    return table
