"""Article texts of made-up pages from several templates, against the blocks they were built from."""

import os
import random
import re
from html import escape, unescape

from encore.llm import queries
from encore.llm.page_wrappers import extract_articles, main_part, main_text, merge, pattern, read_page

WORDS = "river stone & light <over> quiet hills — été “early” 12 rain".split()


def blocks(choose, least=1):
    return [" ".join(choose.choices(WORDS, k=choose.randint(3, 30))) for _ in range(choose.randint(least, 6))]


def news(own, choose):
    """An article element, unclosed paragraphs, readers' comments and a form inside the article."""
    extra = f"<aside>{escape(' '.join(choose.choices(WORDS, k=4)))}</aside>" if choose.random() < 0.5 else ""
    replies = "".join(f"<div class='comment c{i}'><p>{escape(b)}</p></div>" for i, b in enumerate(blocks(choose)))
    return ("<html><head><title>x</title><script>var a='<p>no</p>';</script></head><body><nav><a href=/>Home</a></nav>"
            f"<article><h1>{escape(own[0])}</h1>{extra}" + "".join(f"<p>{escape(b)}\n" for b in own[1:]) +
            f"<form><p>Send<input></form><section id='comments'>{replies}</section></article><footer>&copy; us</footer>")


def plain_boxes(own, choose):
    """No telling names: the article is the box whose text varies most."""
    menu = "".join(f"<li>Entry {i}" for i in range(choose.randint(2, 5)))
    return (f"<div><ul>{menu}</ul></div><div>Terms of use, the same on every page of this site, and rather long.</div><div>"
            + "".join(f"<div>{escape(b)}</div>" for b in own) + "</div><div>Imprint</div>")


def parts(own, choose):
    """Headings and paragraphs in turn, within the main element."""
    return "<header>Site</header><main>" + "".join(
        f"<h2>{escape(b)}</h2>" if i % 2 == 0 else f"<p>{escape(b)}</p>" for i, b in enumerate(own)) + "</main>"


def test_articles_of_several_templates(spark, rows):
    choose = random.Random(3)
    pages, want = [], {}
    for number in range(120):
        template = (news, plain_boxes, parts)[number % 3]
        own = blocks(choose, 3)
        pages.append((number, f"https://{template.__name__}.example/{number}", template(own, choose)))
        want[number] = "\n".join(" ".join(b.split()) for b in own)
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    assert {k: r["text"] for k, r in rows(extract_articles(df)).items()} == want


def test_repeated_groups_fold():
    page = pattern(read_page("<main>" + "<h2>a</h2><p>b</p>" * 50 + "</main>"))
    assert len(page.parts[0].parts) == 1 and [p.label for p in page.parts[0].parts[0].parts] == ["h2", "p"]
    once = pattern(read_page("<main><h2>x</h2><p>y</p><hr></main>"))
    both = merge(page, once).parts[0].parts
    assert [(p.label, p.repeated, p.optional) for p in both] == [("+", True, False), ("hr", False, True)]


def test_a_page_unlike_its_host():
    host = pattern(read_page("<article><p>one two three</p></article>"))
    assert main_text("<main><p>four</p></main>", host, main_part(host)) == "four"


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    pages = [(1, None, None), (2, None, ""), (3, "u", "only text"), (4, "http://a/x", "<p>a&nbsp; b<br>c&amp;d &lt;"),
             (4, "http://a/x", "<p>a&nbsp; b<br>c&amp;d &lt;"), (None, "http://b", deep), (6, "http://c", "<p>" + "long " * 300_000),
             (7, "http://d", "<table><tr><td>x<td>y<tr><td>z</table></div></p>")]
    df = spark.createDataFrame([(*p, "clash", 0) for p in pages], "page_id long, url string, html string, text string, host int")
    found = sorted(((r.page_id or 0, r.text) for r in extract_articles(df).collect()))
    assert found == [(0, "deep"), (1, ""), (2, ""), (3, "only text"), (4, "a b c&d <"), (4, "a b c&d <"),
                     (6, ("long " * 300_000).strip()), (7, "x\ny\nz")]
    assert extract_articles(df.limit(0)).count() == 0


def test_given_pages_match_their_article_element(spark, sf01, rows):
    def plain(html):
        own = re.search(r"<article>(.*?)</article>", html or "", re.S)
        texts = (" ".join(unescape(re.sub(r"<[^>]*>", " ", b)).split()) for b in re.split(r"</?(?:p|h1)>", own[1] if own else ""))
        return "\n".join(filter(None, texts))

    found = rows(queries.article_texts(spark, sf01))
    for r in spark.read.parquet(os.path.join(sf01, "pages.parquet")).collect():
        assert found[r.page_id] == {"page_id": r.page_id, "url": r.url, "text": plain(r.html), "n_chars": len(plain(r.html))}
