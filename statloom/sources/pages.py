"""Typed rows from fetched web pages, as Spark jobs over a table of pages.

A pages table has ``page_id, url, kind, fetched_at, html``.  The extractors
work with Spark's own regular-expression functions over the page text: a
page's blocks (tables, rows, footers) are cut out with ``regexp_extract_all``
and exploded, and each value is read from its ``data-stat`` cell.  Nothing
leaves the JVM, pages are processed where they are read, and no extractor
shuffles except where a lookup is joined.  The markup they rely on is
attribute-tagged tables; tables inside tables are taken apart first, so no
general HTML parser is needed.
"""

from __future__ import annotations

import datetime as dt
import json
from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions import columns as C
from statloom.operators import relational as R
from statloom.sources.tables import MEASURES

UNKNOWN = "Unknown"


# ---------------------------------------------------------------------------
# Small text helpers
# ---------------------------------------------------------------------------

#: Characters by the names that HTML gives them, as JSON; a no-break space counts as a space.
NAMED_CHARACTERS = json.dumps({name: chr(code) for name, code in name2codepoint.items()} | {"apos": "'"})
REFERENCE = r"&(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"


def _referred_character(reference: Column) -> Column:
    """The character of a reference without ``&`` and ``;``: a name or a decimal or hexadecimal number; null if unknown."""
    hexadecimal = F.lower(F.substring(reference, 2, 1)) == "x"
    code = F.when(hexadecimal, F.conv(F.substring(reference, 3, 6), 16, 10)).otherwise(F.substring(reference, 2, 7)).try_cast("long")
    valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
    numbered = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code).otherwise(F.lit(0xFFFD))), 8, "0")), "UTF-32")
    named = F.element_at(F.from_json(F.lit(NAMED_CHARACTERS), "map<string,string>"), reference)
    return F.when(F.startswith(reference, F.lit("#")), numbered).otherwise(named)


def decode_references(text: Column) -> Column:
    """Text with its character references read, each once; unknown ones stay as they are."""
    def read(t: Column) -> Column:
        whole = F.regexp_extract_all(t, F.lit(REFERENCE), 0)
        parts = F.zip_with(F.split(t, REFERENCE, -1), whole, lambda part, found: F.concat(part, F.when(
            found.isNull(), "").otherwise(F.coalesce(_referred_character(F.substring(found, F.lit(2), F.char_length(found) - 2)), found))))
        return F.when(F.contains(t, F.lit("&")), F.replace(F.array_join(parts, ""), F.lit("\u00a0"), F.lit(" "))).otherwise(t)

    return F.get(F.transform(F.array(text), read), 0)


def inner_text(fragment: Column) -> Column:
    """Text of an HTML fragment: tags removed, character references read, trimmed (Unicode white space)."""
    return F.regexp_replace(decode_references(F.regexp_replace(fragment, r"<[^>]*>", "")), r"(?U)^\s+|\s+$", "")


def row_cells(row: Column) -> Column:
    """The ``data-stat`` names and inner HTML of a row's ``th``/``td`` cells, cut out once per row."""
    pattern = F.lit(r'(?s)<t[hd]\b[^>]*\bdata-stat="([^"]*)"[^>]*>(.*?)</t[hd]>')
    return F.struct(F.regexp_extract_all(row, pattern, 1).alias("names"),
                    F.regexp_extract_all(row, pattern, 2).alias("values"))


def cell(cells: Column, stat: str) -> Column:
    """Inner HTML of the first cell named ``stat`` among ``row_cells``; null when absent."""
    return F.get(cells["values"], (F.array_position(cells["names"], stat) - 1).cast("int"))


def cell_text(cells: Column, stat: str) -> Column:
    return inner_text(cell(cells, stat))


def cell_int(cells: Column, stat: str) -> Column:
    """Integer value of a cell; null when absent, blank or not a number."""
    return cell_text(cells, stat).try_cast("int")


def attribute(fragment: Column, attr: str) -> Column:
    """Value of the first ``attr="..."`` in ``fragment``; null when absent (text kept as is)."""
    pattern = rf'\b{attr}="([^"]*)"'
    return F.when(F.regexp_like(fragment, F.lit(pattern)), F.regexp_extract(fragment, pattern, 1))


def rows_of(fragment: Column) -> Column:
    """All ``<tr>...</tr>`` elements of a fragment, in document order."""
    return F.regexp_extract_all(fragment, F.lit(r"(?s)<tr\b[^>]*>.*?</tr>"), 0)


def is_header_row(row: Column) -> Column:
    return F.regexp_like(row, F.lit(r'^<tr\b[^>]*\bclass="[^"]*\bthead\b'))


def of_kind(pages: DataFrame, kind: str) -> DataFrame:
    return pages.where(F.col("kind") == kind)


def with_flat_tables(pages: DataFrame) -> DataFrame:
    """Pages in which no table lies inside another: inner tables move behind all text outside of them.

    Tables keep the order in which they begin.  Pages without nested tables stay as they are.
    """
    html = F.col("html")
    nested = F.exists(F.split(html, "</table"), lambda part: F.regexp_count(part, F.lit(r"<table\b")) > 1)
    # Each part begins with a table's start tag or follows an end tag; ``open`` holds the numbers of the open tables.
    parts = F.split(html, r"(?=<table\b)|(?<=</table>)")

    def place(held: Column, part: Column) -> Column:
        begins = F.regexp_like(part, F.lit(r"^<table\b"))
        number = held["tables"] + begins.cast("int")
        inside = F.when(begins, F.concat(F.array(number), held["open"])).otherwise(held["open"])
        after = F.when(F.endswith(part, F.lit("</table>")), F.slice(inside, 2, F.greatest(F.size(inside), F.lit(1)))).otherwise(inside)
        owner = F.coalesce(F.get(inside, F.lit(0)), F.lit(0))
        return F.struct(number.alias("tables"), after.alias("open"), F.concat(held["owners"], F.array(owner)).alias("owners"))

    start = F.struct(F.lit(0).alias("tables"), F.array().cast("array<int>").alias("open"), F.array().cast("array<int>").alias("owners"))
    owners = F.aggregate(parts, start, place, lambda held: held["owners"])
    placed = F.array_sort(F.zip_with(F.transform(owners, lambda owner, i: F.struct(owner.alias("owner"), i.alias("i"))), parts,
                                     lambda at, part: F.struct(at["owner"].alias("owner"), at["i"].alias("i"), part.alias("part"))))
    return pages.withColumn("html", F.when(nested, F.array_join(F.transform(placed, lambda p: p["part"]), "")).otherwise(html))


# ---------------------------------------------------------------------------
# Page selection
# ---------------------------------------------------------------------------

def latest_page_per_url(pages: DataFrame) -> DataFrame:
    """The newest fetch of each url (greatest ``fetched_at``, then ``page_id``).

    The choice reads only the narrow columns; the page text is never sorted or aggregated.
    """
    newest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("newest"))
    return (pages.join(newest.select("newest.page_id").hint("shuffle_hash"), "page_id", "left_semi")
                 .select("page_id", "url", "kind", "fetched_at", "html"))


# ---------------------------------------------------------------------------
# Index, season and daily pages
# ---------------------------------------------------------------------------

def extract_entity_index(pages: DataFrame, table_id: str = "players", attr: str = "data-append-csv",
                         out: str = "player_id") -> DataFrame:
    """One row per body row of table ``table_id`` whose header cell carries ``attr``.

    Repeated header rows (class ``thead``) and pages without the table give
    nothing; ``position`` is the 0-based order among id-bearing rows.
    """
    table = rf'(?s)<table\b[^>]*\bid="{table_id}"[^>]*>(.*?)</table>'
    body = F.regexp_extract(F.col("html"), table, 1)
    body = F.when(F.regexp_like(body, F.lit(r"(?s)<tbody\b")),
                  F.regexp_extract(body, r"(?s)<tbody\b[^>]*>(.*?)</tbody>", 1)).otherwise(body)
    head_attr = rf'(?s)<th\b[^>]*\b{attr}="([^"]*)"'
    rows = F.filter(rows_of(body), lambda r: ~is_header_row(r) & F.regexp_like(r, F.lit(head_attr)))
    ids = F.transform(rows, lambda r: F.regexp_extract(r, head_attr, 1))
    return (pages.where(F.regexp_like(F.col("html"), F.lit(table)))
                 .select("page_id", F.posexplode(ids).alias("position", out))
                 .select("page_id", F.col("position").cast("int"), out))


def extract_player_index(pages: DataFrame) -> DataFrame:
    return extract_entity_index(with_flat_tables(of_kind(pages, "index")))


# The block of a season page that lists the month links: a div with class
# "filter" holding child divs (or bare links) and nothing nested deeper.
_NAV_BLOCK = (r'(?s)<div\b[^>]*\bclass="filter"[^>]*>'
              r'((?:<div\b[^>]*>(?:(?!</?div\b).)*</div>|(?:(?!</?div\b).))*)</div>')


def extract_nav_links(pages: DataFrame, block: str = _NAV_BLOCK, out: str = "month") -> DataFrame:
    """Trimmed, lower-cased link texts of one block, in page order; empty texts dropped."""
    inner = F.regexp_extract(F.col("html"), block, 1)
    texts = F.transform(F.regexp_extract_all(inner, F.lit(r"(?s)<a\b[^>]*>(.*?)</a>"), 1),
                        lambda t: F.lower(inner_text(t)))
    kept = F.filter(texts, lambda t: t != "")
    return (pages.where(F.regexp_like(F.col("html"), F.lit(block)))
                 .select("page_id", F.posexplode(kept).alias("position", out))
                 .select("page_id", F.col("position").cast("int"), out))


def extract_season_months(pages: DataFrame) -> DataFrame:
    return extract_nav_links(of_kind(pages, "season"))


def extract_daily_date(pages: DataFrame) -> DataFrame:
    """The date listed in the ``button2 index`` span of each daily page (null when absent)."""
    span = r'(?s)<span\b[^>]*\bclass="button2 index"[^>]*>(.*?)</span>'
    text = F.when(F.regexp_like(F.col("html"), F.lit(span)), inner_text(F.regexp_extract(F.col("html"), span, 1)))
    return of_kind(pages, "daily").select("page_id", "fetched_at",
                                          C.parse_listed_date(text).alias("listed_date"))


def freshness_check(listed: DataFrame, as_of: dt.date, date_col: str = "listed_date") -> DataFrame:
    """One row: ``as_of``, the latest listed date and whether it is the day before ``as_of``."""
    latest = F.max(date_col)
    return listed.agg(F.lit(as_of).alias("as_of"), latest.alias("latest"),
                      F.coalesce(latest == F.date_sub(F.lit(as_of), 1), F.lit(False)).alias("fresh"))


# ---------------------------------------------------------------------------
# Schedule pages
# ---------------------------------------------------------------------------

def schedule_rows(pages: DataFrame) -> DataFrame:
    """``page_id, fetched_at, cells``: body rows of each schedule page's first table that have a date cell."""
    table = F.col("table")
    body = F.when(F.regexp_like(table, F.lit(r"(?s)<tbody\b")),
                  F.regexp_extract(table, r"(?s)<tbody\b[^>]*>(.*?)</tbody>", 1)).otherwise(table)
    rows = F.filter(rows_of(body), lambda r: F.regexp_like(r, F.lit(r'data-stat="date_game"')))
    first_table = F.regexp_extract("html", r"(?s)<table\b[^>]*>(.*?)</table>", 1)
    return (with_flat_tables(of_kind(pages, "schedule")).select("page_id", "fetched_at", first_table.alias("table"))
            .select("page_id", "fetched_at", F.explode(rows).alias("row"))
            .select("page_id", "fetched_at", row_cells(F.col("row")).alias("cells")))


def classify_phase(date: Column, remarks: Column, playoff_start: Column) -> Column:
    """``Play-In`` by remark; ``Playoffs`` on or after the season's playoff start; else ``Regular Season``."""
    return (F.when(F.coalesce(remarks.contains("Play-In"), F.lit(False)), F.lit("Play-In"))
             .when(F.coalesce(date >= playoff_start, F.lit(False)), F.lit("Playoffs"))
             .otherwise(F.lit("Regular Season")))


def season_of(date: Column) -> Column:
    """Seasons are named by the year they end: games from July on belong to the next year."""
    return (F.year(date) + F.when(F.month(date) >= 7, 1).otherwise(0)).cast("int")


SCHEDULE_COLUMNS = ["page_id", "game_id", "date", "away_team_id", "away_team_name", "away_team_pts", "home_team_id",
                    "home_team_name", "home_team_pts", "ot", "venue", "game_type", "season", "has_box"]


def extract_schedule(pages: DataFrame, team_names: DataFrame, playoff_starts: DataFrame) -> DataFrame:
    """Typed game rows from schedule pages."""
    return scheduled_games(pages, team_names, playoff_starts).select(*SCHEDULE_COLUMNS)


def scheduled_games(pages: DataFrame, team_names: DataFrame, playoff_starts: DataFrame) -> DataFrame:
    """The rows of ``extract_schedule`` with the time of the fetch and the link to the box score.

    ``playoff_starts`` (``season, playoff_start``) gives each season's first
    playoff date; seasons without one have no playoffs by date.
    """
    rows = schedule_rows(pages)
    r = F.col("cells")
    games = rows.select(
        "page_id", "fetched_at",
        C.parse_listed_date(cell_text(r, "date_game")).alias("date"),
        cell_text(r, "visitor_team_name").alias("away_team_name"),
        cell_int(r, "visitor_pts").alias("away_team_pts"),
        cell_text(r, "home_team_name").alias("home_team_name"),
        cell_int(r, "home_pts").alias("home_team_pts"),
        cell_text(r, "overtimes").alias("__ot"),
        cell_text(r, "arena_name").alias("venue"),
        cell_text(r, "game_remarks").alias("__remarks"),
        F.coalesce(cell(r, "box_score_text").rlike(r"<a\b"), F.lit(False)).alias("has_box"),
        attribute(cell(r, "box_score_text"), "href").alias("box_link"))
    for side in ("away", "home"):
        games = R.lookup_with_default(games, f"{side}_team_name", team_names, "team_name", "team_id",
                                      f"{side}_team_id", UNKNOWN)
    games = games.withColumn("season", season_of(F.col("date")))
    starts = playoff_starts.groupBy("season").agg(F.min("playoff_start").alias("__start"))
    games = games.join(starts, "season", "left")
    return games.select(
        "page_id", "fetched_at",
        F.concat("home_team_id", "away_team_id", F.date_format("date", "yyyyMMdd")).alias("game_id"),
        "date", "away_team_id", "away_team_name", "away_team_pts",
        "home_team_id", "home_team_name", "home_team_pts",
        F.when(F.coalesce(F.col("__ot"), F.lit("")) == "", F.lit("REG")).otherwise(F.col("__ot")).alias("ot"),
        "venue",
        classify_phase(F.col("date"), F.col("__remarks"), F.col("__start")).alias("game_type"),
        F.col("season").cast("int").alias("season"), "has_box", "box_link")


def unmapped_team_names(pages: DataFrame, team_names: DataFrame) -> DataFrame:
    """Team names on schedule pages with no exact lookup entry, with their occurrences."""
    rows = schedule_rows(pages)
    names = rows.select(F.explode(F.array(cell_text(F.col("cells"), "visitor_team_name"),
                                          cell_text(F.col("cells"), "home_team_name"))).alias("team_name"))
    known = team_names.select("team_name").distinct()
    return (names.join(known, "team_name", "left_anti")
                 .groupBy("team_name").agg(F.count(F.lit(1)).alias("n")))


# ---------------------------------------------------------------------------
# Box-score pages
# ---------------------------------------------------------------------------

_BOX_TABLE = r'(?s)<table\b[^>]*\bid="box-[^"]*?-game-basic"[^>]*>.*?</table>'


def url_game_id(url: Column) -> Column:
    """The url text after ``/boxscores/`` without ``.html``."""
    return F.regexp_replace(F.regexp_extract(url, r"/boxscores/(.*)$", 1), r"\.html$", "")


def box_tables(pages: DataFrame, game_id: Column | None = None) -> DataFrame:
    """``page_id, game_id, home_away, team_id, table`` for pages with at least two box tables.

    The first table is the away side and every later one home.  The game's id comes from the url
    unless ``game_id`` names another column of ``pages``.
    """
    tables = F.regexp_extract_all(F.col("html"), F.lit(_BOX_TABLE), 0)
    game_id = url_game_id(F.col("url")) if game_id is None else game_id
    found = (with_flat_tables(of_kind(pages, "boxscore"))
             .select("page_id", game_id.alias("game_id"), tables.alias("tables")).where(F.size("tables") >= 2))
    return (found.select("page_id", "game_id", F.posexplode("tables").alias("place", "table"))
            .select("page_id", "game_id", F.when(F.col("place") == 0, "Away").otherwise("Home").alias("home_away"),
                    F.regexp_extract("table", r'\bid="box-([^"]*?)-game-basic"', 1).alias("team_id"), "table"))


def extract_team_totals(pages: DataFrame, game_id: Column | None = None) -> DataFrame:
    """One team row per box table from its footer totals; ``mp`` is footer minutes times 60."""
    foot = F.regexp_extract(F.col("table"), r"(?s)<tfoot\b[^>]*>(.*?)</tfoot>", 1)
    totals = box_tables(pages, game_id).select("game_id", "team_id", "home_away", row_cells(foot).alias("cells"))
    cells = F.col("cells")
    return totals.select(
        F.concat_ws("-", "game_id", "team_id").alias("_id"), "game_id", "team_id", "home_away",
        (cell_int(cells, "mp") * 60).cast("int").alias("mp"),
        *[cell_int(cells, m).alias(m) for m in MEASURES])


def extract_player_lines(pages: DataFrame, game_id: Column | None = None) -> DataFrame:
    """One row per player row of each box table, with the absence rules applied.

    ``mp`` is the seconds in the ``csk`` attribute (0 if absent or invalid).
    A ``reason`` of exactly ``Did Not Play`` zeroes ``mp`` and every measure;
    any other reason leaves them all null.
    """
    head_attr = r'(?s)<th\b[^>]*\bdata-append-csv="([^"]*)"'
    body = F.regexp_extract(F.col("table"), r"(?s)<tbody\b[^>]*>(.*?)</tbody>", 1)
    rows = F.filter(rows_of(body), lambda r: ~is_header_row(r) & F.regexp_like(r, F.lit(head_attr)))
    lines = box_tables(pages, game_id).select("page_id", "game_id", "team_id", F.explode(rows).alias("row"))
    mp_tag = F.regexp_extract("row", r'(<t[hd]\b[^>]*\bdata-stat="mp"[^>]*>)', 1)
    lines = lines.select("page_id", "game_id", "team_id", F.regexp_extract("row", head_attr, 1).alias("player_id"),
                         F.coalesce(attribute(mp_tag, "csk").try_cast("int"), F.lit(0)).alias("seconds"),
                         row_cells(F.col("row")).alias("cells"))
    cells = F.col("cells")
    reason = cell_text(cells, "reason")
    lines = lines.select("*", F.coalesce(reason == "Did Not Play", F.lit(False)).alias("idle"),
                         (reason.isNotNull() & (reason != "Did Not Play")).alias("absent"))

    def rule(value: Column) -> Column:
        return F.when(F.col("idle"), F.lit(0)).when(F.col("absent"), F.lit(None)).otherwise(value).cast("int")

    return lines.select(
        "page_id", F.concat_ws("-", "game_id", "team_id", "player_id").alias("_id"), "game_id", "team_id",
        "player_id", rule(F.col("seconds")).alias("mp"), *[rule(cell_int(cells, m)).alias(m) for m in MEASURES])


# ---------------------------------------------------------------------------
# Profile pages
# ---------------------------------------------------------------------------

_META = r'(?s)<div\b[^>]*\bid="meta"[^>]*>(.*)'


def _labelled(meta: Column, label: str) -> Column:
    """Inner HTML of the paragraph that holds ``<strong>{label}:</strong>``; null when absent."""
    pattern = rf"(?s)<p\b[^>]*>(?:(?!</p>).)*?<strong>{label}:</strong>((?:(?!</p>).)*)</p>"
    return F.when(F.regexp_like(meta, F.lit(pattern)), F.regexp_extract(meta, pattern, 1))


def parse_height(text: Column) -> Column:
    """``6-9`` as inches (81); 0 when absent or unreadable."""
    feet = F.split_part(text, F.lit("-"), F.lit(1)).try_cast("int")
    inches = F.split_part(text, F.lit("-"), F.lit(2)).try_cast("int")
    return F.coalesce(feet * 12 + inches, F.lit(0)).cast("int")


def parse_weight(text: Column) -> Column:
    """``250lb`` as pounds (250); 0 when absent or unreadable."""
    return F.coalesce(F.replace(F.trim(text), F.lit("lb"), F.lit("")).try_cast("int"), F.lit(0)).cast("int")


def parse_draft(draft: Column) -> Column:
    """Team, round, pick, overall pick and year from a draft line.

    ``Team, 1st round (2nd pick, 2nd overall), 2023 Draft``.  No draft line
    gives zeros and ``Undrafted``; an unreadable number gives null.
    """
    text = inner_text(draft)
    team = inner_text(F.regexp_extract(draft, r"(?s)<a\b[^>]*>(.*?)</a>", 1))

    def number(pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1).try_cast("int")

    present = draft.isNotNull()
    return F.struct(
        F.when(present, team).otherwise(F.lit("Undrafted")).alias("draft_team"),
        F.when(present, number(r"(\d+)(?:st|nd|rd|th) round")).otherwise(F.lit(0)).alias("draft_round"),
        F.when(present, number(r"\((\d+)(?:st|nd|rd|th) pick")).otherwise(F.lit(0)).alias("draft_pick"),
        F.when(present, number(r"(\d+)(?:st|nd|rd|th) overall")).otherwise(F.lit(0)).alias("draft_pick_overall"),
        F.when(present, number(r"(\d{4}) Draft")).otherwise(F.lit(0)).alias("draft_year"))


def parse_birthplace(text: Column) -> Column:
    """City and state from ``in City, State``: exactly two comma parts, else ``Unknown``."""
    place = F.regexp_replace(text, r"(?U)^\s*in\s+", "")
    parts = F.split(place, r",\s*")
    two = F.coalesce(F.size(parts) == 2, F.lit(False))
    return F.struct(F.when(two, F.trim(F.element_at(parts, 1))).otherwise(F.lit(UNKNOWN)).alias("city"),
                    F.when(two, F.trim(F.element_at(parts, 2))).otherwise(F.lit(UNKNOWN)).alias("state"))


# Short names of ISO 3166-1 that differ from the names in the Java runtime.  The Koreas, Congos and Virgin Islands
# keep the additions that tell them apart.
ISO_SHORT_NAMES = {
    "bn": "Brunei Darussalam",
    "bq": "Bonaire, Sint Eustatius and Saba",
    "cd": "Congo, The Democratic Republic of the",
    "cg": "Congo",
    "cv": "Cabo Verde",
    "gs": "South Georgia and the South Sandwich Islands",
    "hk": "Hong Kong",
    "hm": "Heard Island and McDonald Islands",
    "kp": "Korea, Democratic People's Republic of",
    "kr": "Korea, Republic of",
    "la": "Lao People's Democratic Republic",
    "mm": "Myanmar",
    "mo": "Macao",
    "pn": "Pitcairn",
    "ps": "Palestine",
    "ru": "Russian Federation",
    "sh": "Saint Helena, Ascension and Tristan da Cunha",
    "st": "Sao Tome and Principe",
    "sy": "Syrian Arab Republic",
    "tr": "Türkiye",
    "um": "United States Minor Outlying Islands",
    "va": "Holy See",
    "vc": "Saint Vincent and the Grenadines",
    "vg": "Virgin Islands, British",
    "vi": "Virgin Islands, U.S.",
    "vn": "Viet Nam",
}


def country_names(spark: SparkSession) -> dict[str, str]:
    """English short names of all countries by lower-case two-letter code, from the Java runtime's locale data."""
    locale = spark.sparkContext._jvm.java.util.Locale
    names = {code.lower(): locale("", code).getDisplayCountry(locale.ENGLISH) for code in locale.getISOCountries()}
    plain = {code: name.replace(" & ", " and ").replace("St. ", "Saint ").replace("\u2019", "'")
             for code, name in names.items()}
    return plain | ISO_SHORT_NAMES


def birth_country(meta: Column, countries: dict[str, str]) -> Column:
    """Name of the country whose code is the text of the flag in the info block; ``Unknown`` if there is none."""
    code = F.lower(inner_text(F.regexp_extract(meta, r'(?s)<span\b[^>]*\bclass="f-i f-[^"]*"[^>]*>(.*?)</span>', 1)))
    names = F.create_map(*[F.lit(x) for pair in sorted(countries.items()) for x in pair])
    return F.coalesce(F.element_at(names, code), F.lit(UNKNOWN))


def people_by_birth_country(pages: DataFrame) -> DataFrame:
    """``country, players, drafted``: profile pages, and those with a draft line, per country of birth."""
    meta = F.regexp_extract(F.col("html"), _META, 1)
    people = of_kind(pages, "profile").where(F.regexp_like(F.col("html"), F.lit(_META))).select(
        birth_country(meta, country_names(pages.sparkSession)).alias("country"),
        _labelled(meta, "Draft").isNotNull().alias("has_draft"))
    return people.groupBy("country").agg(F.count("*").alias("players"), F.count_if("has_draft").alias("drafted"))


def extract_profiles(pages: DataFrame, countries: dict[str, str] | None = None) -> DataFrame:
    """Profile pages as 24-column person rows; pages without the info block are dropped.

    Names are split with ``split_person_name``; height, weight and draft
    numbers are 0 when absent and the draft team ``Undrafted``; birthplace
    parts are ``Unknown`` unless the place has exactly a city and a state;
    the country comes from the flag code (``Unknown`` when there is none).
    """
    profiles = of_kind(pages, "profile").where(F.regexp_like(F.col("html"), F.lit(_META)))
    meta = F.regexp_extract(F.col("html"), _META, 1)
    x = profiles.select(
        F.regexp_extract(F.col("url"), r"/([^/]+)\.html$", 1).alias("player_id"), meta.alias("meta"))
    m = F.col("meta")
    name = inner_text(F.regexp_extract(m, r"(?s)<h1\b[^>]*>(.*?)</h1>", 1))
    full = F.regexp_extract(m, r"(?s)<p\b[^>]*>\s*<strong>([^<:]*)</strong>\s*</p>", 1)
    full = F.when(F.trim(full) != "", inner_text(full))
    size = F.regexp_extract_all(m, F.lit(r"(?s)<p\b[^>]*>\s*<span>([^<]*)</span>\s*,(?:&nbsp;|\s)*<span>([^<]*)</span>\s*</p>"), 1)
    size_w = F.regexp_extract_all(m, F.lit(r"(?s)<p\b[^>]*>\s*<span>([^<]*)</span>\s*,(?:&nbsp;|\s)*<span>([^<]*)</span>\s*</p>"), 2)
    hand = inner_text(F.regexp_extract(m, r"(?s)<strong>Shoots:</strong>([^<]*)", 1))
    birth = attribute(F.regexp_extract(m, r'(<span\b[^>]*\bid="necro-birth"[^>]*>)', 1), "data-birth")
    place = F.regexp_extract(m, r'(?s)id="necro-birth"[^>]*>.*?</span>\s*<span>(.*?)</span>', 1)
    place = F.when(place != "", inner_text(place))
    countries = country_names(pages.sparkSession) if countries is None else countries
    colleges = F.transform(F.regexp_extract_all(F.coalesce(_labelled(m, "College"), F.lit("")),
                                                F.lit(r"(?s)<a\b[^>]*>(.*?)</a>"), 1), inner_text)
    parsed = x.select(
        "player_id", name.alias("name"), full.alias("full_name"),
        F.get(size, 0).alias("__h"), F.get(size_w, 0).alias("__w"),
        F.when(hand != "", hand).alias("dominant_hand"),
        F.to_date(birth).alias("birth_date"),
        parse_birthplace(place).alias("__place"),
        birth_country(m, countries).alias("birth_country"),
        colleges.alias("colleges"),
        parse_draft(_labelled(m, "Draft")).alias("__draft"))
    short = C.split_person_name(F.col("name"))
    long_ = C.split_person_name(F.col("full_name"))
    return parsed.select(
        "player_id", "name",
        short["first"].alias("first_name"), short["middle"].alias("other_name"),
        short["last"].alias("last_name"), short["suffix"].alias("name_suffix"),
        "full_name",
        F.when(F.col("full_name").isNotNull(), long_["first"]).alias("full_first_name"),
        F.when(F.col("full_name").isNotNull(), long_["middle"]).alias("full_other_name"),
        F.when(F.col("full_name").isNotNull(), long_["last"]).alias("full_last_name"),
        F.when(F.col("full_name").isNotNull(), long_["suffix"]).alias("full_name_suffix"),
        parse_height(F.col("__h")).alias("height"), parse_weight(F.col("__w")).alias("weight"),
        "birth_date",
        F.col("__place.city").alias("birth_city"), F.col("__place.state").alias("birth_state"),
        "birth_country", "colleges",
        "__draft.draft_team", "__draft.draft_round", "__draft.draft_pick", "__draft.draft_pick_overall",
        "__draft.draft_year",
        F.coalesce("dominant_hand", F.lit(UNKNOWN)).alias("dominant_hand"))


def with_profile(pages: DataFrame) -> DataFrame:
    """Profile pages that hold the info block, with the ``player_id`` in their url."""
    return (of_kind(pages, "profile").where(F.regexp_like(F.col("html"), F.lit(_META)))
            .withColumn("player_id", F.regexp_extract("url", r"/([^/]+)\.html$", 1)))
