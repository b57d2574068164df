"""A plain-Python model of the catalogue load, used only to check the Spark jobs.

It works record by record with ``json`` and Python's ``re`` (the regex
dialect the value rules were written in), on tables small enough to hold in
memory, and shares no code with the library.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import pandas as pd

ALT_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew", "Hepburn",
    "Japanese", "Literally", "Mandarin", "McCune–Reischauer", "McCune-Reischauer", "Original title",
    "Polish", "Revised Romanization", "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
]

# The keys that may fill each field, the preferred one first.
RANKED_KEYS = {
    "Writer(s)": ["Written by", "Story by", "Screenplay by", "Screen story by", "Adaptation by", "Writer(s)"],
    "Country": ["Country of origin", "Country"],
    "Director": ["Directed by", "Director"],
    "Distributor": ["Distributed by", "Distributor"],
    "Editor(s)": ["Edited by", "Editor(s)"],
    "Running time": ["Length", "Running time"],
    "Release date": ["Released Date", "Released", "Original release", "Release date"],
    "Composer(s)": ["Theme music composer", "Music by", "Composer(s)"],
    "Producer(s)": ["Producer", "Produced by", "Producer(s)"],
    "Production company(s)": [
        "Productioncompany ", "Productioncompany", "Productioncompanies ", "Productioncompanies", "Production company(s)",
    ],
}

LIST_FIELDS = [
    ("language", "Language"), ("production_company", "Production company(s)"), ("country", "Country"),
    ("distributor", "Distributor"), ("producers", "Producer(s)"), ("director", "Director"),
    ("starring", "Starring"), ("cinematography", "Cinematography"), ("editors", "Editor(s)"),
    ("writers", "Writer(s)"), ("composers", "Composer(s)"), ("based_on", "Based on"),
]

ABSENT = object()

# The two dollar forms, as patterns.
WORD = r"\$\s*\d+\.?\d*\s*[mb]illi?on"
GROUPED = r"\$\s*\d{1,3}(?:[,\.]\d{3})+(?!\s[mb]illion)"
AMOUNT = re.compile(
    r"\$\s*(?P<number>\d+\.?\d*)\s*(?P<unit>[mb])illi?on|\$\s*(?P<plain>\d{1,3}(?:[,.]\d{3})+)(?!\s[mb]illion)",
    re.IGNORECASE,
)
ZEROS = {"m": 6, "b": 9}
MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
DATE_RE = re.compile(
    rf"({MONTH}\s[123]\d,\s\d{{4}})|(\d{{4}}.[01]\d.[123]\d)|({MONTH}\s\d{{4}})|(\d{{4}})"
)
DURATION_RE = re.compile(r"(\d+)\s*ho?u?r?s?\s*(\d*)|(\d+)\s*m")
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
          "October", "November", "December"]


def compact(v) -> str:
    return json.dumps(v, ensure_ascii=False, separators=(",", ":"))


def elem_text(x) -> str:
    return x if isinstance(x, str) else compact(x)


def flatten(v, sep: str):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, list):
        return sep.join(elem_text(x) for x in v)
    return compact(v)


def as_list(v):
    if v is ABSENT or v is None:
        return None
    if isinstance(v, str):
        return [v]
    if isinstance(v, list):
        return [elem_text(x) for x in v]
    return [compact(v)]


def collapse(text: str) -> str:
    return re.sub(r"\$.*[-—–](?![a-z])", "$", text)


def parse_money(text, budget: bool):
    if text is None:
        return None
    text = collapse(text)
    found = AMOUNT.search(re.sub(r"\[\d+\]s*", "", text) if budget else text)
    if found is None:
        return None
    if found["unit"]:
        return float(Decimal(found["number"]).scaleb(ZEROS[found["unit"].lower()]))
    whole, *fractions = found["plain"].replace(",", "").split(".")
    return float(".".join([whole, *fractions])) if len(fractions) < 2 else None


def parse_date(text):
    if text is None:
        return None
    m = DATE_RE.search(text)
    if not m:
        return None
    try:
        if m.group(1):
            return datetime.strptime(m.group(1), "%B %d, %Y").date()
        if m.group(2):
            s = m.group(2)
            return date(int(s[0:4]), int(s[5:7]), int(s[8:10]))
        if m.group(3):
            name, year = m.group(3).rsplit(" ", 1)
            return date(int(year), MONTHS.index(name.strip()) + 1, 1)
        return date(int(m.group(4)), 1, 1)
    except ValueError:
        return None


def parse_minutes(text):
    if text is None:
        return None
    m = DURATION_RE.search(text)
    if not m:
        return 0.0
    g = [float(x) if x else 0.0 for x in m.groups()]
    return g[2] if g[2] != 0 else g[0] * 60 + g[1]


def load_records(path: str) -> list[tuple[int, str, dict]]:
    df = pd.read_parquet(path)
    return [(int(r), t, json.loads(t)) for r, t in zip(df["rec_no"], df["record"])]


def is_film(rec: dict) -> bool:
    return ("Director" in rec or "Directed by" in rec) and "imdb_link" in rec and "No. of episodes" not in rec


def film_id(rec: dict):
    link = rec.get("imdb_link")
    if not isinstance(link, str):
        return None
    m = re.search(r"tt\d{7}", link)
    return m.group(0) if m else None


def shape(rec: dict) -> dict:
    """The record with one value per ranked field and its alternate titles under one key."""
    synonyms = {k for keys in RANKED_KEYS.values() for k in keys}
    fields = {k: v for k, v in rec.items() if k not in synonyms and k not in ALT_KEYS}
    titles = {k: rec[k] for k in ALT_KEYS if k in rec}
    present = {field: [k for k in keys if k in rec] for field, keys in RANKED_KEYS.items()}
    return fields | ({"alt_titles": titles} if titles else {}) | {f: rec[keys[0]] for f, keys in present.items() if keys}


def survivors(recs):
    """First film record per id (NULL ids one group), shaped, in rec_no order."""
    seen = set()
    out = []
    for rec_no, text, rec in sorted((r for r in recs if is_film(r[2])), key=lambda r: r[0]):
        fid = film_id(rec)
        if fid in seen:
            continue
        seen.add(fid)
        out.append((rec_no, text, rec, fid, shape(rec)))
    return out


def clean_wiki(recs) -> list[tuple]:
    surv = survivors(recs)
    n = len(surv)

    def kept(key):
        missing = sum(1 for s in surv if s[4].get(key) is None)
        return n > 0 and missing < 0.9 * n

    id_kept = n > 0 and sum(1 for s in surv if s[3] is None) < 0.9 * n
    rows = []
    for rec_no, _text, _rec, fid, m in surv:
        def v(key):
            return m.get(key, ABSENT) if kept(key) else ABSENT

        def txt(key):
            x = v(key)
            return x if isinstance(x, str) else None

        row = [rec_no, fid if id_kept else None, txt("url"), txt("imdb_link"), txt("title"),
               parse_money(flatten(v("Box office"), ""), False), parse_money(flatten(v("Budget"), ""), True),
               parse_date(flatten(v("Release date"), "")), parse_minutes(flatten(v("Running time"), " "))]
        row += [as_list(v(k)) for _, k in LIST_FIELDS]
        rows.append(tuple(row))
    return rows


WIKI_COLUMNS = ["rec_no", "imdb_id", "url", "imdb_link", "title", "box_office", "budget", "release_date",
                "running_time"] + [c for c, _ in LIST_FIELDS]


def is_int_text(s):
    return s is not None and re.fullmatch(r"\s*[+-]?\d+\s*", s) is not None


def is_num_text(s):
    return s is not None and re.fullmatch(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", s) is not None


def to_date(s):
    if s is None:
        return None
    try:
        if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", s):
            return None
        return date(int(s[:4]), int(s[5:7]), int(s[8:]))
    except ValueError:
        return None


META_COLUMNS = ["adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
                "original_language", "original_title", "overview", "popularity", "poster_path",
                "production_companies", "production_countries", "release_date", "revenue", "runtime",
                "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count"]


def clean_metadata(path: str) -> list[dict]:
    df = pd.read_parquet(path)
    df = df.astype(object).where(pd.notnull(df), None)
    out = []
    for r in df.to_dict("records"):
        if r["adult"] != "False":
            continue
        if not is_int_text(r["budget"]):
            raise ValueError("budget")
        if r["id"] is not None and not is_int_text(r["id"]):
            raise ValueError("id")
        if r["popularity"] is not None and not is_num_text(r["popularity"]):
            raise ValueError("popularity")
        if r["release_date"] is not None and to_date(r["release_date"]) is None:
            raise ValueError("release_date")
        c = {k: r[k] for k in META_COLUMNS if k != "adult"}
        c["budget"] = int(r["budget"])
        c["id"] = int(r["id"]) if r["id"] is not None else None
        c["popularity"] = float(r["popularity"]) if r["popularity"] is not None else None
        c["release_date"] = to_date(r["release_date"])
        for k in ("revenue", "runtime", "vote_average"):
            c[k] = float(r[k]) if is_num_text(r[k]) else None
        c["vote_count"] = int(r["vote_count"]) if is_int_text(r["vote_count"]) else None
        c["video"] = r["video"] == "True"
        out.append(c)
    return out


def build_movies(wiki_rows, meta_rows) -> list[tuple]:
    by_id = defaultdict(list)
    for m in meta_rows:
        if m["imdb_id"] is not None:
            by_id[m["imdb_id"]].append(m)
    out = []
    for w in wiki_rows:
        wd = dict(zip(WIKI_COLUMNS, w))
        if wd["imdb_id"] is None:
            continue
        for m in by_id.get(wd["imdb_id"], []):
            wdate, mdate = wd["release_date"], m["release_date"]
            if wdate is not None and mdate is not None and wdate > date(1996, 1, 1) and mdate < date(1965, 1, 1):
                continue

            def fill(mv, wv):
                return wv if mv == 0 else mv

            budget = float(m["budget"]) if m["budget"] is not None else None
            out.append((
                wd["imdb_id"], m["id"], m["title"], m["original_title"], m["tagline"], m["belongs_to_collection"],
                wd["url"], wd["imdb_link"], fill(m["runtime"], wd["running_time"]), fill(budget, wd["budget"]),
                fill(m["revenue"], wd["box_office"]), m["release_date"], m["popularity"], m["vote_average"],
                m["vote_count"], m["genres"], m["original_language"], m["overview"], m["spoken_languages"],
                wd["country"], m["production_companies"], m["production_countries"], wd["distributor"],
                wd["producers"], wd["director"], wd["starring"], wd["cinematography"], wd["editors"],
                wd["writers"], wd["composers"], wd["based_on"],
            ))
    return out


RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def rating_counts(path: str) -> dict[int, list]:
    df = pd.read_parquet(path)
    seen = Counter()
    counted = Counter()
    for u, m, r in zip(df["userId"], df["movieId"], df["rating"]):
        if pd.isna(m) or pd.isna(r):
            continue
        key = (int(m), float(r))
        seen[key] += 1
        if not pd.isna(u):
            counted[key] += 1
    out = {}
    for (m, r) in seen:
        out.setdefault(m, [None] * len(RATING_VALUES))
        if r in RATING_VALUES:
            out[m][RATING_VALUES.index(r)] = counted[(m, r)]
    return out


def utc(seconds: int) -> datetime:
    return datetime(1970, 1, 1) + timedelta(seconds=int(seconds))


def norm(v):
    """Comparable form of a value: floats rounded, lists as tuples, NaN as None."""
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)
