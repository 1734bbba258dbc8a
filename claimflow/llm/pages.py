"""Main text of web pages, by the template that the pages of a host share.

Every page is a row of tokens: its elements, named by their path from the root,
and its blocks of text.  Tokens with the same occurrence vector, that is the
same number of occurrences in each page of the host, form an equivalence
class.  A class is valid if elements of it enclose its texts; nested by their
paths, the valid classes are the host's template.  What the template leaves
open are slots.  The article is in the innermost element whose slots hold
nearly all running text; the texts of its slots are the page's main text.

Whole blocks of text are tokens, not words: a word that happens to occur once
in every page belongs to the article, not to the template.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import own_columns, stored, text_of

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
UNSEEN = set("script style noscript template svg title object iframe".split())
#: Elements that may hold an article, from the outside in.
SECTIONS = set("html body main article section div td center".split())
BLOCKS = SECTIONS | set(
    "address aside blockquote caption dd details dialog dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hgroup legend li menu nav ol option p pre select summary table tbody textarea tfoot th thead tr ul".split()
)
#: Elements that end an open one of their own kind, unless one of the second set lies between.
SIBLINGS = {
    **{tag: ({tag}, {"ul", "ol", "menu"}) for tag in ("li",)},
    **{tag: ({"dt", "dd"}, {"dl"}) for tag in ("dt", "dd")},
    **{tag: ({"td", "th"}, {"table"}) for tag in ("td", "th")},
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
#: Elements, roles, and words in class names and ids that mark what surrounds an article.
AROUND = set("nav aside footer form button select textarea dialog menu".split())
ROLES = set("navigation banner contentinfo complementary search form dialog alert menu menubar".split())
AROUND_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "login menu modal nav navbar navigation newsletter notice notices popup promo related respond share sharing sidebar "
    "social sponsored subscribe toolbar widget".split()
)
#: Page heads; inside an article they hold its headline.
HEADS = {"header", "masthead"}
#: Paths inside of what a page marks as its article.
MARKED = re.compile(r"/(article|main)\b")
#: Steps of a path; elements nested deeper share the path of the last step.
DEPTH = 32
#: An equivalence class belongs to the template from so many pages with different titles on.
LEAST_PAGES = 10

PARSED = (
    "title long, blocks array<struct<path:string,text:string,token:long>>, "
    "tokens array<struct<place:long,path:string,token:long,n:int,chars:long>>"
)


def place(text: str) -> int:
    """A signed 64-bit hash."""
    return int.from_bytes(xxhash.xxh64_digest(text.encode("utf-8", "surrogatepass")), "big", signed=True)


def surrounds(tag: str, attrs: list[tuple[str, str | None]], in_article: bool) -> bool:
    """Whether an element's name, role, class or id says that it is no part of an article."""
    if tag in AROUND or (tag in HEADS and not in_article):
        return True
    if tag in ("html", "body", "main", "article"):
        return False
    for key, value in attrs:
        if key == "role" and (value or "").lower() in ROLES:
            return True
        if key in ("class", "id"):
            for name in (value or "").lower().split():
                words = re.split("[^a-z]+", name)
                if words[0] not in ("has", "with", "no") and (
                    not AROUND_NAMES.isdisjoint(words) or (not in_article and not HEADS.isdisjoint(words))
                ):
                    return True
    return False


class Page(HTMLParser):
    """Blocks of text with their paths, as a browser would separate them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str, bool]] = []  # tag, path, whether it surrounds the article
        self.blocks: list[tuple[str, str, bool, bool]] = []  # path, text, around, whether most of it is links
        self.elements: dict[str, int] = defaultdict(int)
        self.parts: list[str] = []
        self.title: list[str] = []
        self.linked, self.in_link, self.unseen = 0, False, ""
        self.feed(html)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            _, path, around = self.open[-1] if self.open else ("", "", False)
            self.blocks.append((path, text, around, 2 * self.linked > len(text)))
        self.parts, self.linked, self.in_link = [], 0, False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.unseen:
            return
        if tag in VOID:
            self.parts.append(" " if tag == "br" else "")
            if tag == "hr":
                self.end_block()
        elif tag in UNSEEN:
            self.unseen = tag
        elif tag == "a":
            self.in_link = True
        else:
            around = surrounds(tag, attrs, any(t in ("article", "main") for t, _, _ in self.open))
            if tag not in BLOCKS and not around:
                return
            self.end_block()
            if tag in BLOCKS and self.open and self.open[-1][0] == "p":
                self.open.pop()
            same, border = SIBLINGS.get(tag, ((), ()))
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] in border:
                    break
                if self.open[i][0] in same:
                    del self.open[i:]
                    break
            above = self.open[-1][1] if self.open else ""
            names = sorted({n for k, v in attrs if k in ("class", "id") for n in (v or "").split() if not re.search(r"\d", n)})
            step = ".".join([tag, *names])
            path = above if above.endswith(f"/{step}") or above.count("/") >= DEPTH else f"{above}/{step}"
            self.open.append((tag, path, around or bool(self.open and self.open[-1][2])))
            self.elements[path] += 1

    def handle_endtag(self, tag: str) -> None:
        if self.unseen:
            self.unseen = "" if tag == self.unseen else self.unseen
        elif tag == "a":
            self.in_link = False
        else:
            for i in range(len(self.open) - 1, -1, -1):
                if self.open[i][0] == tag:
                    self.end_block()
                    del self.open[i:]
                    break

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # HTML ignores the slash

    def handle_data(self, data: str) -> None:
        if self.unseen == "title":
            self.title.append(data)
        elif not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.in_link else 0


def parsed(html: str) -> dict:
    """Title, blocks and tokens of a page, in the shape of ``PARSED``, without the texts that surround the article."""
    page = Page(html)
    chars: dict[str, int] = defaultdict(int)
    texts: dict[tuple[str, int], int] = defaultdict(int)
    blocks = []
    for path, text, around, links in page.blocks:
        if around:
            continue
        token = place(f"{path}\0{text}")
        blocks.append({"path": path, "text": text, "token": token})
        texts[path, token] += 1
        chars[path] += 0 if links else len(text)
    paths = {path: place(path) for path in {*page.elements, *chars}}
    tokens = [{"place": paths[p], "path": p, "token": None, "n": page.elements.get(p, 0), "chars": chars.get(p, 0)} for p in paths]
    tokens += [{"place": paths[p], "path": None, "token": t, "n": n, "chars": 0} for (p, t), n in texts.items()]
    return {"title": place("".join(page.title)), "blocks": blocks, "tokens": tokens}


def article_path(chars: dict[str, int]) -> str:
    """The innermost element that holds nearly all running text of a template, its main heading included.

    ``chars`` has the number of characters in the slots of each path.
    """
    within: dict[str, int] = defaultdict(int)
    for path, n in chars.items():
        steps = path.split("/")
        for i in range(1, len(steps) + 1):
            within["/".join(steps[:i])] += n
    headings = [p for p, n in chars.items() if n and re.search(r"/h1[^/]*$", p)]
    best = ""
    for path, n in within.items():
        section = re.split(r"[./]", path[path.rfind("/") + 1 :])[0] in SECTIONS
        if section and 10 * n >= 9 * within[""] > 0 and len(path) > len(best):
            if all(h.startswith(f"{path}/") for h in headings):
                best = path
    return best


def template(rows: Iterable[dict]) -> tuple[str, list[int]]:
    """A host's template from its frequent tokens: the article's path, and the texts that belong to the template.

    Texts are part of the template if their equivalence class holds an element
    that encloses them, so that class nests in the page's structure.  What pages
    mark as an article themselves stays whole, also a licence that all articles share.
    """
    chars: dict[str, int] = {}
    classes: dict[int, set[str]] = defaultdict(set)
    texts, paths = [], {}
    for row in rows:
        if row["token"] is None:
            chars[row["path"]] = row["chars"]
            classes[row["vector"]].add(row["path"])
            paths[row["place"]] = row["path"]
        elif row["pages"] >= LEAST_PAGES:
            texts.append(row)
    fixed = []
    for row in texts:
        path = paths.get(row["place"])
        if path is not None and not MARKED.search(path) and any(path == p or path.startswith(f"{p}/") for p in classes.get(row["vector"], ())):
            fixed.append(row["token"])
    return article_path(chars), sorted(fixed)


def host_templates(pages: DataFrame) -> DataFrame:
    """Per host: the article's path and the texts of the template, from parsed ``pages``.

    Pages with the same title count once, so copies of an article don't make
    its text a template.  Tokens that fewer than a tenth of a host's pages hold
    are left out; so a host's rows are at most ten times a page's tokens.
    """
    different = pages.select("host", "title", "tokens").dropDuplicates(["host", "title"])
    sizes = different.groupBy("host").agg(F.count("*").alias("host_pages"))
    tokens = different.select("host", "title", F.explode("tokens").alias("t")).select("host", "title", "t.*")
    vectors = tokens.groupBy("host", "place", "token").agg(
        F.max("path").alias("path"),
        F.count("*").alias("pages"),
        F.bit_xor(F.xxhash64("title", "n")).alias("vector"),
        F.sum("chars").alias("chars"),
    )
    least = F.when(F.col("token").isNull(), 0.1).otherwise(0.5)
    frequent = vectors.join(sizes, "host").where(F.col("pages") >= least * F.col("host_pages")).drop("host_pages")

    def deduced(key: tuple, rows: pa.Table) -> pa.Table:
        path, fixed = template(rows.to_pylist())
        return pa.table({"host": [key[0].as_py()], "article": [path], "fixed": pa.array([fixed], pa.list_(pa.int64()))})

    return frequent.groupBy("host").applyInArrow(deduced, "host string, article string, fixed array<long>")


def main_text(pages: DataFrame) -> DataFrame:
    """The rows of ``pages`` (url, html and others) with ``text`` and ``n_chars`` in place of the html.

    Columns of these names are replaced.  A null html is empty and has the empty text.  Pages whose url names no host are taken
    as one host.  A page without any text in its host's article element keeps all
    blocks that no menu, notice or the like surrounds.
    """

    @F.arrow_udf(f"struct<{', '.join(c.replace(' ', ':', 1) for c in PARSED.split(', '))}>")
    def parse(html: pa.Array) -> pa.Array:
        return pa.array([parsed(h.as_py()) for h in html], parse_type())

    host = F.coalesce(F.lower(F.regexp_extract(F.col("url").cast("string"), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rest = F.struct(*own_columns(pages, "html", "text", "n_chars")).alias("row")
    read = pages.select(rest, host.alias("host"), parse(text_of(pages, "html")).alias("page"))
    read = stored(read.select("row", "host", "page.*"), "parsed-pages")
    # Read from a table, so that Spark knows the templates' size before it shuffles the pages.
    found = read.drop("title", "tokens").join(stored(host_templates(read), "host-templates"), "host", "left")
    free = F.filter("blocks", lambda b: ~F.coalesce(F.array_contains("fixed", b.token), F.lit(False)))
    found = found.withColumn("free", free)
    inside = F.filter("free", lambda b: F.startswith(F.concat(b.path, F.lit("/")), F.concat("article", F.lit("/"))))
    found = found.withColumn("inside", inside)
    slots = F.when(F.size("inside") > 0, F.col("inside")).otherwise(F.col("free"))
    text = F.array_join(F.transform(slots, lambda b: b.text), "\n")
    return found.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def parse_type() -> pa.DataType:
    """The Arrow type of ``PARSED``."""
    block = pa.struct([("path", pa.string()), ("text", pa.string()), ("token", pa.int64())])
    token = pa.struct([("place", pa.int64()), ("path", pa.string()), ("token", pa.int64()), ("n", pa.int32()), ("chars", pa.int64())])
    return pa.struct([("title", pa.int64()), ("blocks", pa.list_(block)), ("tokens", pa.list_(token))])


def page_report(pages: DataFrame) -> DataFrame:
    """Per page: its main text and the text's length."""
    return main_text(pages.select("page_id", "url", "html")).select("page_id", "url", "text", "n_chars")
