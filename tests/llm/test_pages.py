"""Main texts of small invented pages."""

from __future__ import annotations

import pytest

from platewise.llm.pages import PageReader, main_texts


@pytest.mark.parametrize(("html", "blocks"), [
    ("<title>T</title><nav>Menu</nav><article><header><h1>A &amp;\n B</h1></header><p>one<br>two<p>t<b>hr</b>ee</article>",
     ["A & B", "one two", "three"]),
    ("<p>a < b &am<p>c&amp", ["a < b &am", "c&"]),
    ("<script>var t='</p>';</script><p>seen<!-- never closed <p>unseen", ["seen"]),
    ("<p>seen<a href='cut off", ["seen"]),
    ("<ul><li>a<li>b<ul><li>c</ul>d</ul><table><tr><td>1<td>2<tr><td>3</table>", ["a", "b", "c", "d", "1 2", "3"]),
    ("<body class='no-sidebar'><main class='with-ads'><p>text<div class='ad-slot'>Buy</div>"
     "<section id=comments><article>First!</article></section></main><div role=contentinfo>x</div>", ["text"]),
    ("<div class=cookieNotice>We use cookies</div><form>Name <input></form><p>text</b></div> more", ["text more"]),
    ("<div>" * 3000 + "deep", ["deep"]),
    ("", []), ("<p> &nbsp; </p>", []),
])
def test_blocks_of_a_page(html, blocks):
    assert PageReader(html).blocks == blocks


def page(i: int, body: str) -> str:
    return (f"<div class=x1><div>Invented Site</div></div><div class=x2><p>Start</p><p>Archive</p></div>"
            f"<div class=x3>{body}<p>Thanks for reading</p></div><div class=x4>All rights reserved {i % 2}</div>")


def test_what_a_site_repeats_on_its_pages_goes(spark):
    bodies = {i: f"<h2>Story {i}</h2>" + "".join(f"<p>Part {j} of story {i}</p>" for j in range(i % 4)) for i in range(12)}
    rows = [(i, f"https://Site.example.org:80/{i}", page(i, b)) for i, b in bodies.items()]
    rows += [(20, "https://other.example.org/", page(0, bodies[1])), (21, None, page(0, bodies[1])), (21, None, page(0, bodies[1])),
             (22, "https://site.example.org/x", None), (None, "no address", "<p>x"),
             *((30 + i, "http://copies.example.org/", "<div>The same text</div>") for i in range(6))]
    table = spark.createDataFrame([(*r, "h", 1) for r in rows], "page_id long, url string, html string, host string, removed int")
    found = [(r["page_id"], r["text"]) for r in main_texts(table).collect()]
    assert len(found) == len(rows)
    texts = dict(found)
    for i in bodies:
        assert texts[i].split("\n") == [f"Story {i}", *(f"Part {j} of story {i}" for j in range(i % 4)), "Thanks for reading"]
    assert texts[20] == texts[21] == ("Invented Site\nStart\nArchive\nStory 1\nPart 0 of story 1\nThanks for reading\n"
                                      "All rights reserved 0")
    assert texts[22] == "" and texts[None] == "x" and texts[33] == "The same text"
    assert main_texts(table.limit(0)).count() == 0
