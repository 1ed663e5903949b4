"""A small element tree on the standard library's HTML parser, for checking extractors.

It parses each page independently of the Spark extractors, so the tests can
compare the two.
"""

from __future__ import annotations

import datetime as dt
import re
from html.parser import HTMLParser

VOID = {"br", "img", "meta", "link", "input", "hr", "wbr"}


class Node:
    def __init__(self, tag: str, attrs: dict[str, str], parent: Node | None):
        self.tag, self.attrs, self.parent = tag, attrs, parent
        self.children: list[Node | str] = []

    def text(self) -> str:
        return "".join(c if isinstance(c, str) else c.text() for c in self.children)

    def elements(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.elements()

    def find_all(self, tag: str, **attrs) -> list[Node]:
        return [e for e in self.elements() if e.tag == tag and all(e.attrs.get(k) == v for k, v in attrs.items())]

    def find(self, tag: str, **attrs) -> Node | None:
        found = self.find_all(tag, **attrs)
        return found[0] if found else None

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str) -> Node:
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def clean(text: str) -> str:
    return re.sub(r"^\s+|\s+$", "", text.replace("\xa0", " "))


def to_int(text: str | None) -> int | None:
    if text is None:
        return None
    t = clean(text)
    return int(t) if re.fullmatch(r"[+-]?\d+", t) else None


def listed_date(text: str | None) -> dt.date | None:
    if text is None:
        return None
    t = re.sub(r"^\s*[A-Za-z]{3},\s*", "", clean(text))
    t = re.sub(r"\s+", " ", t)
    try:
        return dt.datetime.strptime(t, "%b %d, %Y").date()
    except ValueError:
        return None


def cell(row: Node, stat: str) -> Node | None:
    for e in row.children:
        if isinstance(e, Node) and e.tag in ("th", "td") and e.attrs.get("data-stat") == stat:
            return e
    return None
