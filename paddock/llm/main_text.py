"""Main text of web pages: the article without menus, adverts, forms, notices and reader comments.

A page is cut into flat blocks of text. For each block, its words, its share of
linked words, the same for the blocks before and after it, and what its
surrounding elements are called go to a decision tree, trained on the small
labelled table in ``labelled_blocks.txt``. Blocks that it takes for the article
are joined in page order.
"""

from __future__ import annotations

import random
import re
from functools import reduce
from html import unescape
from pathlib import Path
from typing import NamedTuple

import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.tables import read_table

LABELLED = Path(__file__).with_name("labelled_blocks.txt")

# Elements that start a new block. All others run on within a line.
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr
ul""".split())
# Elements whose end tag may be missing: the next one of the same kind ends them, unless a new list or table began.
REPEATING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = {"ul", "ol", "menu", "dl", "table"}
# Words in an element's class, id or role that mark what does not belong to the article.
ASIDE_NAMES = set("""comment disqus reply respond discussion related recommended sidebar complementary footer contentinfo
nav navbar navigation menu breadcrumb pagination pager hidden""".split())
LOOSE_NAMES = set("""ad adsbygoogle advert advertisement advertising sponsor sponsored promo promotion banner header masthead
cookie consent gdpr notice alert disclaimer popup modal dialog overlay newsletter subscribe subscription signup login
search share sharing social toolbar widget form""".split())
ARTICLE_NAMES = set("article articlebody post entry story content main maincontent".split())

# Comments, declarations, elements without readable text up to their end tag, and tags.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|button|iframe|object|svg|math|title)\b(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+>
        .*?(?:</(?P=raw)\b[^>]*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<rest>(?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>
    |<[!?/][^>]*>""", re.IGNORECASE | re.DOTALL | re.VERBOSE)
_NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|display\s*:\s*none""", re.IGNORECASE)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class Place(NamedTuple):
    """Where a block is: how clearly inside an article, and inside how many elements that don't belong to it."""

    tag: str = ""
    region: int = 0
    aside: int = 0
    loose: int = 0


def enter(place: Place, tag: str, names: str) -> Place:
    """The place inside an element of ``place``. ``names`` are the element's class, id and role."""
    parts = {p.lower() for p in _NAME_PARTS.findall(names)} | {names.lower()}
    parts |= {p.removesuffix("s") for p in parts} | {p.removesuffix("ies") + "y" for p in parts}
    region, aside, loose = place.region, place.aside, place.loose
    if tag in ("article", "main"):
        loose = 0  # page-wide forms and wrappers may hold the article
    if tag not in ("body", "main"):
        aside += tag in ("nav", "aside", "footer", "menu", "dialog") or bool(parts & ASIDE_NAMES)
        loose += tag == "form" or (tag == "header" and region < 3) or bool(parts & LOOSE_NAMES)
    if not aside and not loose:
        own = 3 if tag == "article" or "articlebody" in parts else 2 if tag == "main" else 1 if tag != "body" and parts & ARTICLE_NAMES else 0
        region = max(region, own)
    return Place(tag, region, aside, loose)


def block_of(text: str, words: int, linked: int, place: Place) -> dict:
    return {"text": text, "words": words, "linked": linked, "region": place.region, "marked": int(place.aside + place.loose > 0),
            "heading": int(place.tag[:1] == "h" and place.tag[1:].isdigit())}


def page_blocks(html: str | None) -> list[dict]:
    """The blocks of text of a page in their order, with words, linked words and place."""
    blocks: list[dict] = []
    stack, link, pieces, linked = [Place()], 0, [], 0

    def close() -> None:
        nonlocal pieces, linked
        words = "".join(pieces).split()
        if words:
            blocks.append(block_of(" ".join(words), len(words), min(linked, len(words)), stack[-1]))
        pieces, linked = [], 0

    def leave(size: int) -> None:
        nonlocal link
        del stack[max(1, size):]
        if link > len(stack):
            link = 0

    def read(text: str) -> None:
        nonlocal linked
        if text:
            pieces.append(unescape(text))
            linked += len(pieces[-1].split()) if link else 0

    html, start = html or "", 0
    for found in _MARKUP.finditer(html):
        read(html[start:found.start()])
        start = found.end()
        tag = (found["tag"] or "").lower()
        if tag == "a":
            link = 0 if found["end"] else len(stack)
        elif tag == "br":
            pieces.append(" ")
        elif tag in BLOCKS:
            close()
            if stack[-1].tag == "p" or stack[-1].tag == tag and tag in REPEATING:
                leave(len(stack) - 1)
            if found["end"]:
                leave(next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), len(stack)))
                continue
            for i in range(len(stack) - 1, 0, -1) if tag in REPEATING else ():
                if stack[i].tag in LISTS:
                    break
                if stack[i].tag in REPEATING[tag]:
                    leave(i)
                    break
            if tag != "hr":
                names = " ".join("".join(n) for n in _NAMES.findall(found["rest"])) if found["rest"] else ""
                stack.append(enter(stack[-1], tag, names + " hidden" * bool(_HIDDEN.search(found["rest"]))))
    read(html[start:])
    close()
    return blocks


BLOCK = "struct<text: string, words: int, linked: int, region: int, marked: int, heading: int>"


def features(blocks: Column, block: Column, at: Column) -> dict[str, Column]:
    """What the classifier sees of the block at a place in the array of a page's blocks."""
    found = {"marked": block["marked"], "heading": block["heading"], "outside": F.array_max(blocks["region"]) - block["region"],
             "inside": block["region"]}
    for name, b in (("own", block), ("before", F.get(blocks, at - 1)), ("after", F.get(blocks, at + 1))):
        found[f"{name}_words"] = F.coalesce(b["words"], F.lit(0))
        found[f"{name}_links"] = F.coalesce(b["linked"] / b["words"], F.lit(0.0))
    return {name: value.cast("double") for name, value in found.items()}


def labelled_pages(table: str) -> list[list[tuple[dict, int]]]:
    """The pages of a labelled table (see ``labelled_blocks.txt``): blocks without their text, each with 1 if it belongs to the article."""
    pages = []
    for page in re.split(r"\n\s*\n", "\n".join(line for line in table.splitlines() if not line.startswith("#"))):
        blocks = []
        for line in filter(str.strip, page.splitlines()):
            path, words, linked, label = (part.strip() for part in line.split("|"))
            steps = [re.match(r"(\w+)[.#]?(.*)", step).groups() for step in path.split()]
            place = reduce(lambda p, step: enter(p, *step), steps, Place())
            blocks.append((block_of("", int(words), int(linked), place), int(label == "+")))
        pages.append(blocks)
    return pages


def varied(page: list[tuple[dict, int]], seed: int) -> list[tuple[dict, int]]:
    """The same page with other amounts of words and links where the elements, not the amounts, say what a block is."""
    rng, best = random.Random(seed), max(block["region"] for block, _ in page)
    found = []
    for block, kept in page:
        told = block["marked"] or block["region"] < best or (kept and best)
        words = max(1, round(block["words"] * 10 ** rng.uniform(-1, 1))) if told else block["words"]
        share = rng.choice([0, 0, 0.1, 0.3] if kept else [0, 0.3, 1]) if told else block["linked"] / block["words"]
        found.append((block | {"words": words, "linked": round(words * share)}, kept))
    return found


def tree_rules(description: str, names: list[str]) -> list[tuple[list[tuple[str, str, float]], float]]:
    """The leaves of a printed Spark ML tree: the conditions that lead there and the prediction."""
    path, leaves = [], []
    for depth, name, sign, value, prediction in re.findall(
            r"^( *)(?:(?:If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)|Predict: ([\d.]+))", description, re.MULTILINE):
        level = len(depth)
        path = [p for p in path if p[0] < level]
        if prediction:
            leaves.append(([p[1] for p in path], float(prediction)))
        else:
            path.append((level, (names[int(name)], sign, float(value))))
    return leaves


def fit_rules(spark: SparkSession, table: str, depth: int = 10, variants: int = 40) -> list[list[tuple[str, str, float]]]:
    """Train the tree on a labelled table. Returns the conditions of each leaf that stands for the article."""
    pages = [page if not seed else varied(page, seed) for page in labelled_pages(table) for seed in range(variants)]
    pages = spark.createDataFrame([tuple(zip(*page, strict=True)) for page in pages], f"blocks array<{BLOCK}>, kept array<int>")
    pages = pages.withColumn("at", F.explode(F.sequence(F.lit(0), F.size("blocks") - 1)))
    seen = features(F.col("blocks"), F.get("blocks", F.col("at")), F.col("at"))
    rows = pages.select(array_to_vector(F.array(*seen.values())).alias("features"), F.get("kept", F.col("at")).cast("double").alias("label"))
    model = DecisionTreeClassifier(maxDepth=depth, maxBins=128, seed=1).fit(rows.coalesce(1))
    return [conditions for conditions, kept in tree_rules(model.toDebugString, list(seen)) if kept]


def article_marks(blocks: str, rules: list) -> Column:
    """1 for each of a page's blocks that belongs to the article, 0 for the others."""

    def belongs(block: Column, at: Column) -> Column:
        seen = features(F.col(blocks), block, at)
        leaves = [reduce(Column.__and__, [seen[n] <= v if sign == "<=" else seen[n] > v for n, sign, v in rule], F.lit(True)) for rule in rules]
        return reduce(Column.__or__, leaves, F.lit(False)).cast("int")

    return F.transform(blocks, belongs)


def main_text(pages: DataFrame, table: str | None = None) -> DataFrame:
    """Add ``text`` to a table of pages with the column html: the article's blocks, joined by empty lines.

    Character references are decoded and white space inside a block becomes one space. NULL, empty and unreadable pages
    and those without an article have an empty text. An earlier column text is replaced; all rows and other columns stay.
    ``table`` replaces the labelled table that the classifier learns from.
    """
    rules = fit_rules(pages.sparkSession, table or LABELLED.read_text(encoding="utf-8"))

    @F.pandas_udf(f"array<{BLOCK}>")
    def cut(html: pd.Series) -> pd.Series:
        return html.map(page_blocks)

    kept = F.zip_with("_blocks", article_marks("_blocks", rules), lambda block, mark: F.when(mark == 1, block["text"]))
    return pages.drop("text").withColumn("_blocks", cut("html")).withColumn("text", F.array_join(kept, "\n\n")).drop("_blocks")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page: page_id, url, text, n_chars."""
    pages = main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
