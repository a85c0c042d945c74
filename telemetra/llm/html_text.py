"""Main text of web pages: a conditional random field over the page's text blocks.

A page is cut into leaf blocks, the stretches of text between block-level tags.
Each is described by the tags, classes and ids around it and by its text, and
the field labels the page's blocks as one chain.
"""

from __future__ import annotations

import html
import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemetra.llm.crf import Chains, fit_chains, viterbi

MAIN, OTHER = "main", "other"
_INLINE = frozenset("a abbr b bdi bdo big br cite code em font i img kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content isn't text of the page.
_RAW = frozenset("script style noscript template textarea title svg iframe".split())
_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9:-]*+)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)|[^<]++|<""", re.DOTALL)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")
_RAW_END = {tag: re.compile(rf"</{tag}\s*>", re.IGNORECASE) for tag in _RAW}


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str, int]]:
    """The page's text blocks in order: marks of the elements around them, the text, and its characters inside links.

    Marks are the names of open elements and the words of their classes, ids
    and roles. Character references are decoded and white space is one space.
    """
    blocks, parts, linked = [], [], 0
    open_tags: list[str] = []
    marks: list[tuple[str, ...]] = []
    in_link = 0

    def close() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        if text:
            blocks.append((tuple(dict.fromkeys(m for group in marks for m in group)), text, linked))
        parts.clear()
        linked = 0

    at = 0
    while at < len(page):
        m = _TOKEN.match(page, at)
        at = m.end()
        tag = m[2] and m[2].lower()
        if not tag:
            if m[0][0] != "<" or m[0] == "<":
                parts.append(m[0])
                linked += len(m[0]) if in_link else 0
            continue
        if tag == "a":
            in_link = 0 if m[1] else 1
        if tag in _INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        close()
        in_link = 0
        if m[1]:
            if tag in open_tags:
                cut = len(open_tags) - 1 - open_tags[::-1].index(tag)
                del open_tags[cut:], marks[cut:]
        elif tag in _RAW:
            end = _RAW_END[tag].search(page, at)
            at = end.end() if end else len(page)
        elif tag not in _VOID:
            if tag in ("p", "li", "td", "th", "tr", "option", "dt", "dd") and tag in open_tags[-1:]:
                open_tags.pop()
                marks.pop()
            names = " ".join("".join(n) for n in _NAMES.findall(m[3]))
            open_tags.append(tag)
            marks.append((f"in {tag}", *(f"named {w}" for w in _WORD.findall(names.lower()))))
    close()
    return blocks


def block_features(blocks: list[tuple[tuple[str, ...], str, int]]) -> list[list[str]]:
    """What the field knows of each block."""
    out = []
    for marks, text, linked in blocks:
        words = text.count(" ") + 1
        out.append([*marks, f"size {min(6, words.bit_length())}", f"links {round(4 * min(1.0, linked / len(text)))}",
                    f"sentence {text[-1] in '.!?:;'}", f"sign {text[0] in '©&|'}", "any"])
    return out


def example_pages(spark: SparkSession, pages: int = 300, seed: int = 0) -> DataFrame:
    """Labelled pages in many common layouts: html and main, the texts of the blocks that belong to the article."""
    rng = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(rng.choices("abcdefghilmnoprstu", k=rng.randrange(2, 9))) for _ in range(rng.randrange(low, high)))

    def element(tag: str, inside: str, *names: str) -> str:
        name = rng.choice(names) if names else ""
        return f'<{tag} {rng.choice(["class", "id"])}="{name}">{inside}</{tag}>' if name else f"<{tag}>{inside}</{tag}>"

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/{i}">{words(1, 4)}</a></li>' for i in range(rng.randrange(2, 8))) + "</ul>"

    def paragraphs() -> str:
        return "".join(f"<p>{words(2, 40)}.</p>" for _ in range(rng.randrange(1, 3)))

    extras = [
        lambda: element("nav", links(), "", "menu", "breadcrumb"), lambda: element("div", links(), "nav", "menu", "navigation", "toc"),
        lambda: element("div", words(3, 30) + ".", "ad", "ads", "advert", "banner", "promo", "sponsored"),
        lambda: element("aside", paragraphs(), "", "sidebar", "related"), lambda: element("div", paragraphs() + links(), "sidebar", "related", "widget"),
        lambda: element("div", paragraphs(), "cookie", "notice", "consent", "popup", "alert"),
        lambda: element("form", f"<label>{words(1, 5)}</label><button>{words(1, 3)}</button>", "", "search", "newsletter", "subscribe", "login"),
        lambda: element(rng.choice(["section", "div"]), f"<h3>{words(1, 3)}</h3>" + paragraphs(), "comments", "comment", "replies", "discussion"),
        lambda: element("div", links(), "share", "social", "tags")]
    rows = []
    for _ in range(pages):
        main = []

        def text(low: int, high: int) -> str:
            main.append(words(low, high) + rng.choice([".", ".", "", "!"]))
            return main[-1]

        body = f"<h1>{text(1, 12)}</h1>" if rng.random() < 0.8 else ""
        for _ in range(rng.randrange(1, 12)):
            kind = rng.random()
            body += f"<p>{text(1, 90)}</p>" if kind < 0.8 else f"<h2>{text(1, 6)}</h2>" if kind < 0.87 else \
                f"<ul><li>{text(1, 20)}</li><li>{text(1, 20)}</li></ul>" if kind < 0.93 else f"<blockquote>{text(4, 30)}</blockquote>"
            if rng.random() < 0.05:
                body += rng.choice(extras)()
        article = rng.choice([lambda: element("article", body), lambda: element("article", body, "post", "entry", "story"), lambda: element("main", body, "", "content"),
                              lambda: element("div", body, "content", "article", "post", "entry", "story", "main", "text", "body")])()
        before, after = ("".join(rng.choice(extras)() for _ in range(rng.randrange(4))) for _ in range(2))
        header = element("header", f"<h2>{words(1, 4)}</h2>" + (links() if rng.random() < 0.5 else ""), "", "header", "masthead") if rng.random() < 0.5 else ""
        footer = element(*rng.choice([("footer",), ("div",)]), f"&copy; {words(2, 14)}.", "footer") if rng.random() < 0.8 else ""
        rows.append((f"<html><body>{header}{before}{article}{after}{footer}</body></html>", main))
    return spark.createDataFrame(rows, "html string, main array<string>")


def fit_page_model(labelled: DataFrame, max_rows: int = 5000) -> Chains:
    """Train the field on labelled pages, of which ``max_rows`` are read at most."""
    examples = []
    for row in labelled.select("html", "main").where("html is not null").limit(max_rows).collect():
        blocks, main = leaf_blocks(row["html"]), set(row["main"] or ())
        examples.append([(f, MAIN if text in main else OTHER) for f, (_, text, _) in zip(block_features(blocks), blocks)])
    return fit_chains(examples)


def extract_main_text(pages: DataFrame, model: Chains, source: str = "html", output: str = "text") -> DataFrame:
    """Add the article's text of each whole page, its blocks joined by line breaks.

    Menus, headers, footers, sidebars, notices, adverts, forms and comments are
    left out. The text is empty where a page is null or has no article; a
    column named ``output`` is replaced.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        model = shared.value
        known: dict[tuple[str, ...], np.ndarray] = {}
        texts, scores, lengths = [], [], []
        for page in column:
            blocks = leaf_blocks(page.as_py() or "")
            lengths.append(len(blocks))
            texts += [text for _, text, _ in blocks]
            for features in map(tuple, block_features(blocks)):
                if features not in known:
                    known[features] = model.score(features)
                scores.append(known[features])
        lengths = np.array(lengths, dtype=np.int64)
        starts = np.cumsum(lengths) - lengths
        full = lengths > 0
        if not texts or MAIN not in model.labels:
            return pa.array([""] * len(lengths), pa.string())
        labels = viterbi(np.array(scores), starts[full], lengths[full], model.follow, model.first, model.last)
        main = (labels == model.labels.index(MAIN)).tolist()
        return pa.array(["\n".join(texts[i] for i in range(s, s + n) if main[i]) for s, n in zip(starts.tolist(), lengths.tolist())], pa.string())

    return pages.withColumn(output, extracted(F.col(source)))
