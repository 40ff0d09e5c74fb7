"""Main text of made-up pages in layouts other than those of the labelled table, and of damaged ones."""

import re

import pytest

from paddock.llm import main_text

A = "The river rose again during the night and by morning the lower fields were under water for the third time this year."
B = "Nobody was hurt, said <a href='/m'>the mayor</a>, but two barns will have to be rebuilt."
C = "More rain is expected."
TEXT = re.sub(r"<[^>]*>", "", f"{A}\n\n{B}\n\n{C}")
MENU = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a><li><a href='/s'>Sports and games</a></ul>"
PAGES = {
    "article": f"<body><header><a href='/'>Daily Paper</a>{MENU}</header><article><h1>Flood</h1><p>{A}</p><p>{B}</p>"
               f"<div class='ad-slot'>Buy new boots today, half price only this week!</div><p>{C}</p></article>"
               f"<section id='comments'><article class='comment'><p>{A} I saw it too.</p></article></section><footer>{A}</footer>",
    "main": f"<div class='cookieBanner'><p>{A} We use cookies.</p></div><main id='main'><h1>Flood</h1><p>{A}<p>{B}<p>{C}</main><aside><p>{A}</aside>",
    "names": f"<div class='navbar'>{MENU}</div><div id='wrap'><div class='post-content'><h1>Flood</h1><div>{A}</div><div>{B}</div><div>{C}</div>"
             f"</div><div id='sidebar'><h2>About</h2><p>{A}</p></div><div class='newsletter-box'>Sign up for our letter</div></div>",
    "form": f"<form id='aspnet'><div class='header'>{MENU}</div><article><h1>Flood</h1><p>{A}</p><p>{B}</p><p>{C}</p>"
            f"<form action='/s'><label>Your name</label><input></form></article></form>",
    "plain": f"<div>{MENU}</div><div><h1>Flood</h1><p>{A}</p><p>{B}</p><p>{C}</p><p>{A}</p></div><div>{MENU}</div>",
}


def texts(spark, pages):
    """Texts of pages in a table with columns whose names the operator uses itself."""
    rows = spark.createDataFrame([(i, h, "old", 1) for i, h in enumerate(pages)], "page_id long, html string, text string, blocks int")
    found = main_text.main_text(rows)
    assert set(found.columns) == {"page_id", "html", "text", "blocks"}
    return [r.text for r in sorted(found.collect(), key=lambda r: r.page_id)]


def test_article_of_other_layouts(spark):
    found = dict(zip(PAGES, texts(spark, PAGES.values()), strict=True))
    wanted = {name: f"Flood\n\n{TEXT}" + f"\n\n{A}" * (name == "plain") for name in PAGES}
    assert found == wanted


def test_odd_pages(spark):
    long = "word " * 300_000
    pages = [None, "", "<", "<p", "<nav>Home</nav>", "<script>var a = '<p>no</p>'", f"<article><p>{long}</p></article>",
             "<article><p>a &amp; b&nbsp;&lt;c&gt;\n\t &#233;&amp</p>1 < 2 &am</article>", "<!-- <p>x</p> --><article>\n<b>bold<br>line<p title='a>b'>next"]
    assert texts(spark, pages) == ["", "", "<", "<p", "", "", long.strip(), "a & b <c> é&\n\n1 < 2 &am", "bold line\n\nnext"]
    assert texts(spark, []) == []


@pytest.mark.parametrize("left_out", range(4))
def test_blocks_of_pages_left_out_of_training(spark, left_out):
    pages = re.split(r"\n\n", main_text.LABELLED.read_text(encoding="utf-8"))
    rules = main_text.fit_rules(spark, "\n\n".join(p for i, p in enumerate(pages) if i != left_out))
    tested = spark.createDataFrame([tuple(zip(*p, strict=True)) for p in main_text.labelled_pages(pages[left_out])],
                                   f"blocks array<{main_text.BLOCK}>, kept array<int>")
    rows = tested.select("kept", main_text.article_marks("blocks", rules).alias("found")).first()
    right = [k == f for k, f in zip(rows.kept, rows.found, strict=True)]
    assert sum(right) >= 0.75 * len(right)
