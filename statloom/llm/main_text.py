"""Main text of web pages: the best contiguous region by learned scores."""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A comment, a declaration or a tag; or the text up to the next one.
TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^<>"']|"[^"]*"|'[^']*')*+)>|[^<]+|<""", re.S)
ATTRIBUTE = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Elements whose content is text that is never shown.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "svg", "object", "select"}
#: Elements that never belong to an article's text.
APART = {"head", "nav", "footer", "aside", "form", "dialog", "button", "menu"}
#: Names of classes, ids and roles that suggest such parts; "has-sidebar" tells of a part elsewhere.
APART_NAME = re.compile(
    r"(?:^|[\s_-])(?<!\bhas-)(?<!\bwith-)(?<!\bno-)(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|alert|popup|modal|newsletter|"
    r"sidebar|side-bar|navigation|nav|navbar|menu|breadcrumbs?|footer|comments?|replies|disqus|share|social|related|"
    r"widget|login|search|complementary)(?:$|[\s_-])", re.I)
#: What an element is by its own tag and name, and by those around it.
TEXT, NAMED, HIDDEN = 0, 1, 2
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that hold the labelled main text.
LABELLED = {"article", "main"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "wbr"}
KNOWN = LABELLED | APART | RAW | set(
    "address blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hr html "
    "legend li link meta ol p pre section summary table tbody td tfoot th thead tr ul".split())
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
SPACE = re.compile(r"\s+")


def blocks(page: str) -> list[tuple[str, str, list[str], bool, bool]]:
    """Blocks of text in page order: ``text, element, tags before it, whether it is in a labelled element``, and
    whether a name suggests that it is apart from the main text.

    Parts that never belong to an article are left out, their tags are not.  Nothing that an ``article`` or ``main``
    is in counts as such a part, whatever its tag or name; only what is inside an ``article`` does even then, since
    articles in there are comments or teasers.  Ids of headings, and of sections of a labelled element, are link
    targets and say nothing.
    """
    open_tags: list[tuple[str, int]] = []
    marks, around = [TEXT], [0]
    articles = labelled = at = 0
    parts: list[str] = []
    before: list[str] = []
    read: list[tuple[str, str, list[str], bool, int]] = []

    def close() -> None:
        nonlocal before
        if parts:
            element, number = open_tags[-1] if open_tags else ("", 0)
            read.append(("".join(parts), element if element in KNOWN else "other", before, labelled > 0, number))
            parts.clear()
            before = []

    def drop(position: int) -> None:
        nonlocal articles, labelled
        for tag, _ in open_tags[position:]:
            articles -= tag == "article"
            labelled -= tag in LABELLED
        del open_tags[position:]

    while found := TOKEN.match(page, at):
        at, name = found.end(), (found[2] or "").lower()
        if not name:
            if not found[0].startswith(("<!", "<?")):
                parts.append(found[0])
            continue
        if name in INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        before.append(name if name in KNOWN else "other")
        if found[1]:
            if (position := next((i for i in range(len(open_tags) - 1, -1, -1) if open_tags[i][0] == name), -1)) >= 0:
                drop(position)
            continue
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if name in VOID or found[3].endswith("/"):
            continue
        if open_tags and open_tags[-1][0] == "p":
            drop(len(open_tags) - 1)
        target = name in HEADINGS or name == "section" and labelled
        names = " ".join(a or b or c for kind, a, b, c in ATTRIBUTE.findall(found[3]) if not target or kind.lower() != "id")
        if name in LABELLED and not articles:
            for tag, number in reversed(open_tags):
                if tag in LABELLED:
                    break
                marks[number] = TEXT
        around.append(open_tags[-1][1] if open_tags else 0)
        open_tags.append((name, len(marks)))
        marks.append(HIDDEN if name in APART or name == "header" and not labelled else
                     NAMED if name not in LABELLED | {"body", "html"} and APART_NAME.search(names) else TEXT)
        articles += name == "article"
        labelled += name in LABELLED
    close()

    for number, outer in enumerate(around):
        marks[number] = max(marks[number], marks[outer])
    shown, tags = [], []
    for text, element, before, inside, number in read:
        tags += before
        if marks[number] != HIDDEN and (text := SPACE.sub(" ", html.unescape(text)).strip()):
            shown.append((text, element, tags, inside, marks[number] == NAMED))
            tags = []
    # Names say nothing where no text is without one; inside and outside of a label are separate matters.
    label = any(inside for *_, inside, _ in shown)
    if all(named for *_, inside, named in shown if inside == label):
        shown = [(*block, inside, named and inside != label) for *block, inside, named in shown]
    return shown


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Score of a word by its element (``word p``) and of a tag (``tag div``), from labelled pages.

    Pages that mark their main text with ``article`` or ``main`` are the labelled ones; all of them count.  A word
    scores the log odds of being inside, at least 0.1; a tag the log odds of a text block inside following it rather
    than one outside, at most -0.1.  Blocks that a name sets apart are not counted.  Element names that HTML does not know share one entry, so the table is bounded.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[str, bool], int] = {}
        for batch in batches:
            for page in batch["html"]:
                all_blocks = [block for *block, named in blocks(page or "") if not named]
                if any(inside for *_, inside in all_blocks):
                    for text, element, before, inside in all_blocks:
                        for key, n in [(f"word {element}", text.count(" ") + 1), *((f"tag {t}", 1) for t in set(before))]:
                            found[key, inside] = found.get((key, inside), 0) + n
        yield pd.DataFrame([(k, i, n) for (k, i), n in found.items()], columns=["key", "inside", "n"])

    rows = (pages.select("html").mapInPandas(count, "key string, inside boolean, n long")
            .groupBy("key", "inside").agg(F.sum("n").alias("n")).toPandas())
    inside, outside = (rows[rows["inside"] == x].set_index("key")["n"] for x in (True, False))
    weights = {}
    for key in set(rows["key"]):
        odds = float(np.log((inside.get(key, 0) + 1) / (outside.get(key, 0) + 1)))
        weights[key] = max(odds, 0.1) if key.startswith("word") else min(odds, -0.1)
    return weights


def best_region(scores: list[tuple[float, float]]) -> tuple[int, int]:
    """Bounds of the blocks with the largest sum; each has a score of the tags before it and one of its words."""
    best, bounds, total, start = 0.0, (0, 0), 0.0, 0
    for i, (tags, words) in enumerate(scores):
        if total + tags <= 0:
            total, start = words, i
        else:
            total += tags + words
        if total > best:
            best, bounds = total, (start, i + 1)
    return bounds


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """Main text of every page: ``page_id, url, text``.

    Blocks that a name sets apart, such as adverts and comments, are taken out.  Of the others, words score positive and tags
    negative; one scan finds the contiguous blocks with the largest sum.  White space inside a block is one space, blocks are
    joined by a line break.  A null or empty page has an empty text; repeated rows have the same one.
    Without ``weights`` they are learned from the pages' own labels, and without labels a word scores 1, a tag -2.
    """
    weights = learn_weights(pages) if weights is None else weights

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for page in batch["html"]:
                found = [block for *block, named in blocks(page or "") if not named]
                scores = [(sum(weights.get(f"tag {t}", -2.0) for t in before),
                           weights.get(f"word {element}", 1.0) * (text.count(" ") + 1))
                          for text, element, before, _ in found]
                a, b = best_region(scores)
                texts.append("\n".join(text for text, *_ in found[a:b]))
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": texts})

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page and its length."""
    texts = extract_main_text(spark.read.parquet(f"{folder}/pages.parquet"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))
