"""Rule tables of the film catalogue load.

These values decide which records count as films, how synonym infobox keys
merge and what the output tables look like. They must stay exactly as written
here for results to agree with the established load.
"""

from __future__ import annotations

# A record is a film when it has one of these director keys ...
DIRECTOR_KEYS = ["Director", "Directed by"]
# ... has every one of these keys ...
REQUIRED_KEYS = ["imdb_link"]
# ... and none of these (television series carry an episode count).
EXCLUDED_KEYS = ["No. of episodes"]

# Alternate-title keys gathered into ``alt_titles``, with the McCune-Reischauer
# key in both its en-dash and ASCII-hyphen spellings.
ALT_TITLE_KEYS = [
    "Also known as", "Arabic", "Cantonese", "Chinese", "French", "Hangul", "Hebrew",
    "Hepburn", "Japanese", "Literally", "Mandarin", "McCune–Reischauer",
    "McCune-Reischauer", "Original title", "Polish", "Revised Romanization",
    "Romanized", "Russian", "Simplified", "Traditional", "Yiddish",
]

# Synonym infobox keys per target field, highest precedence first and the
# target's own key last. A present key wins even when it holds JSON null.
# The two ``Productioncompan...`` spellings with a trailing space are distinct keys.
KEY_ALIASES = {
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
        "Productioncompany ", "Productioncompany", "Productioncompanies ", "Productioncompanies",
        "Production company(s)",
    ],
}

# The film id inside a record's link: "tt" and seven digits (longer ids are cut).
IMDB_ID_PATTERN = r"(?U)tt\d{7}"

# A field missing in at least this share of deduplicated films is dropped.
MAX_NULL_SHARE = 0.9

# Text fields of a wiki record kept as strings.
WIKI_TEXT_FIELDS = [("url", "url"), ("imdb_link", "imdb_link"), ("title", "title")]

# Free-text fields parsed into numbers and dates.
BOX_OFFICE_KEY = "Box office"
BUDGET_KEY = "Budget"
RELEASE_DATE_KEY = "Release date"
RUNNING_TIME_KEY = "Running time"
MONEY_FIELDS = [("box_office", BOX_OFFICE_KEY), ("budget", BUDGET_KEY)]

# Infobox fields widened to array<string>, as (output column, merged key), in output order.
WIKI_LIST_FIELDS = [
    ("language", "Language"),
    ("production_company", "Production company(s)"),
    ("country", "Country"),
    ("distributor", "Distributor"),
    ("producers", "Producer(s)"),
    ("director", "Director"),
    ("starring", "Starring"),
    ("cinematography", "Cinematography"),
    ("editors", "Editor(s)"),
    ("writers", "Writer(s)"),
    ("composers", "Composer(s)"),
    ("based_on", "Based on"),
]

# Metadata CSV columns, in file order.
METADATA_COLUMNS = [
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
]

# The metadata flag that separates sound rows and the text that keeps them.
ADULT_FLAG = "adult"
KEEP_ADULT = "False"
ADULT_DOMAIN = ["True", "False"]

# Reconciliation: a pair is dropped when the wiki date is after the first bound
# while the metadata date is before the second.
WIKI_DATE_AFTER = "1996-01-01"
KAGGLE_DATE_BEFORE = "1965-01-01"

# Metadata columns filled from the wiki value when the metadata holds 0.
ZERO_FILLS = [("runtime", "running_time"), ("budget_kaggle", "budget_wiki"), ("revenue", "box_office")]

# The reconciled movies table: (output name, joined column), in output order.
MOVIES_COLUMNS = [
    ("imdb_id", "imdb_id"), ("kaggle_id", "id"), ("title", "title_kaggle"),
    ("original_title", "original_title"), ("tagline", "tagline"),
    ("belongs_to_collection", "belongs_to_collection"), ("wikipedia_url", "url"),
    ("imdb_link", "imdb_link"), ("runtime", "runtime"), ("budget", "budget_kaggle"),
    ("revenue", "revenue"), ("release_date", "release_date_kaggle"),
    ("popularity", "popularity"), ("vote_average", "vote_average"), ("vote_count", "vote_count"),
    ("genres", "genres"), ("original_language", "original_language"), ("overview", "overview"),
    ("spoken_languages", "spoken_languages"), ("country", "country"),
    ("production_companies", "production_companies"),
    ("production_countries", "production_countries"), ("distributor", "distributor"),
    ("producers", "producers"), ("director", "director"), ("starring", "starring"),
    ("cinematography", "cinematography"), ("editors", "editors"), ("writers", "writers"),
    ("composers", "composers"), ("based_on", "based_on"),
]

# Rating values: half stars from 0.5 to 5.0.
RATING_VALUES = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]
RATING_PREFIX = "rating_"

RATINGS_SCHEMA = "userId long, movieId long, rating double, timestamp long"
