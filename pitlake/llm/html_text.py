"""Main text of web pages, block by block.

A page is read once into flat blocks of text. Each block is described by its own word count and
link density, those of the blocks before and after it, its share of links within the page (a table of
contents), and whether it stands in an article or in an element whose name, class or id speaks of menus,
notices, adverts, comments and the like. A small decision tree, trained on a few labelled pages kept
beside this module, tells main text from the rest. Most of these pages name nothing, so that where a page
doesn't either, the lengths of neighbouring blocks decide.

What encloses the article says nothing about it: a class such as ``no-sidebar`` or ``header-fixed``
on the page's body, or on any element with an article inside, marks no text. Only comments, related
stories and adverts keep their mark there, as they are often made of articles themselves.

Scripts, styles, forms and comments in the markup are never text. Broken markup is read as far
as it goes: an unclosed element ends with its parent, and one that is never text is then passed over, with
its text kept. Null pages count as empty; repeated rows are read alike; an empty table gives an empty
result. Columns other than page_id, url and html don't matter.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from importlib.resources import files
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from pitlake.llm.batches import for_texts

BLOCKS = set("address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary "
             "table tbody td tfoot th thead tr ul".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Never text. The first four hold anything up to their end tag, even where there is none.
SKIPPED = set("script style textarea title noscript template select button svg math iframe object".split())
RAW = {"script", "style", "textarea", "title"}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
MAIN_TAGS = {"article", "main"}
HEADINGS = {f"h{i}" for i in range(1, 7)}
#: Words in a class or id that mark what surrounds a text.
ASIDE_WORDS = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|legal|login|menu"
    r"|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|share|sharing|sidebar|signup|social"
    r"|sponsor\w*|subscribe|toolbar|widget)(?=$|[\s_-])", re.I)
#: Names that say what a page has or lacks, not what an element is.
STATES = re.compile(r"(?<!\S)(?:(?:has|no|with|without)[_-]\S+|\S+[_-](?:open|closed|enabled|disabled|on|off)(?!\S))", re.I)
#: Names of elements that are made of articles but are not main text.
ASIDE_ARTICLES = re.compile(
    r"(?<!\S)(?:ads?|advert\w*|comments?|disqus|promo\w*|related|replies|sponsor\w*)(?=$|[\s_-])", re.I)
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(?P<close>/?)(?P<tag>[a-z][^\s/>]*+)(?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+>", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
LONG = 20  # words; longer blocks count alike
IN_PAGE = re.compile(r"""\bhref\s*=\s*["']?#""", re.I)
FEATURES = ["words", "links", "words_before", "links_before", "words_after", "links_after", "in_main", "in_aside",
            "links_in_page", "heading"]


class Element:
    """An element of a page: whether it stands in an article, aside, and is marked as kept.
    ``holds``: "main" or "article" if it is or encloses one."""

    __slots__ = ("tag", "within", "main", "keep", "names", "holds", "aside")

    def __init__(self, tag: str, within: Element | None, main: bool, keep: bool, names: str) -> None:
        self.tag, self.within, self.main, self.keep, self.names = tag, within, main, keep, names
        self.holds, self.aside = "", False

    def named_aside(self) -> bool:
        if not self.names or self.tag in ("html", "body") or self.holds == "main":
            return False
        words = ASIDE_ARTICLES if self.holds else ASIDE_WORDS
        return bool(words.search(self.names) and words.search(STATES.sub("", self.names)))


class Block(NamedTuple):
    text: str
    words: int
    linked: int  # words in links
    in_page: int  # words in links within the page
    element: Element


def blocks(page: str) -> list[Block]:
    out: list[Block] = []
    parts: list[str] = []
    linked = in_page = 0
    # Elements are told apart once all is read, as an article may come late in what encloses it.
    elements: list[Element] = [Element("", None, False, False, "")]
    opened = elements[:]
    link = ""  # the attributes of an open link
    unclosed: set[str] = set()

    def close_block() -> None:
        nonlocal linked, in_page
        text = " ".join("".join(parts).split()) if parts else ""
        if text:
            out.append(Block(text, text.count(" ") + 1, linked, in_page, opened[-1]))
        parts.clear()
        linked = in_page = 0

    def take(text: str) -> None:
        nonlocal linked, in_page
        # Each piece by itself, as a reference can't go on behind a tag.
        parts.append(html.unescape(text) if "&" in text else text)
        if link:
            words = len(text.split())
            linked += words
            in_page += words if IN_PAGE.search(link) else 0

    at = 0
    while token := TOKEN.search(page, at):
        if token.start() > at:
            take(page[at:token.start()])
        at = token.end()
        if not (tag := token["tag"]):
            continue
        tag = tag.lower()
        if tag in SKIPPED:
            # A slash closes all but scripts and styles, whose unquoted addresses may end with one.
            closed = token["close"] or (token["more"].endswith("/") and tag not in ("script", "style"))
            if not closed and tag not in unclosed:
                if end := re.compile(rf"</{tag}\s*>", re.I).search(page, at):
                    at = end.end()
                elif tag in RAW:
                    at = len(page)
                else:
                    unclosed.add(tag)
        elif tag == "a":
            link = "" if token["close"] else token["more"] or " "
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS:
            close_block()
            link = ""
            if token["close"]:
                depth = next((i for i in range(len(opened) - 1, 0, -1) if opened[i].tag == tag), 0)
                if depth:
                    del opened[depth:]
            elif tag not in VOID:
                if tag == "p" and opened[-1].tag == "p":
                    opened.pop()
                within = opened[-1]
                more = token["more"]
                names = " ".join(filter(None, (x for m in NAMED.findall(more) for x in m))) if more else ""
                keep = (within.keep or "data-keep" in more) and "data-drop" not in more
                opened.append(Element(tag, within, within.main or tag in MAIN_TAGS, keep, names))
                elements.append(opened[-1])
                if tag in MAIN_TAGS:
                    for element in reversed(opened):
                        if element.holds in ("main", tag):
                            break
                        element.holds = tag
    take(page[at:])
    close_block()
    for element in elements[1:]:
        element.aside = element.within.aside or element.tag in ASIDE_TAGS or element.named_aside()
    return out


def features(found: list[Block]) -> list[tuple[float, ...]]:
    sizes = [(0.0, 0.0), *((float(min(b.words, LONG)), min(1.0, b.linked / b.words)) for b in found), (0.0, 0.0)]
    return [(*sizes[i + 1], *sizes[i], *sizes[i + 2], float(b.element.main), float(b.element.aside),
             min(1.0, b.in_page / b.words), float(b.element.tag in HEADINGS)) for i, b in enumerate(found)]


def learn_tree(spark: SparkSession, pages: list[str] | None = None) -> tuple:
    """The decision tree as nested tuples (feature, threshold, left, right); leaves are True for
    main text. ``pages``: labelled as in training_pages.html, which is the default."""
    pages = pages or files(__package__).joinpath("training_pages.html").read_text("utf-8").split("\n---\n")
    rows = [(Vectors.dense(x), float(b.element.keep))
            for found in map(blocks, pages) for b, x in zip(found, features(found))]
    tree = DecisionTreeClassifier(maxDepth=6, minInstancesPerNode=2, seed=1).fit(
        spark.createDataFrame(rows, ["features", "label"]))

    def read(node) -> tuple | bool:
        if node.subtreeDepth() == 0:
            return node.prediction() == 1.0
        split = node.split()
        return split.featureIndex(), split.threshold(), read(node.leftChild()), read(node.rightChild())

    return read(tree._java_obj.rootNode())


def is_main(tree: tuple | bool, x: tuple[float, ...]) -> bool:
    while not isinstance(tree, bool):
        feature, threshold, left, right = tree
        tree = left if x[feature] <= threshold else right
    return tree


def main_text(page: str | None, tree: tuple | bool) -> str:
    """The page's main blocks in order, an empty line between them."""
    found = blocks(page or "")
    return "\n\n".join(b.text for b, x in zip(found, features(found)) if is_main(tree, x))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (page_id, url, html)."""
    tree = learn_tree(pages.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(p.as_py(), tree) for p in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    fields = {f.name: f.dataType.simpleString() for f in pages.schema}
    return for_texts(pages).select("page_id", "url", "html").mapInArrow(
        read, f"page_id {fields['page_id']}, url {fields['url']}, text string, n_chars bigint")
