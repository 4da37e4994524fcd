import itertools
import random

from payout_analytics.llm import html_extraction
from payout_analytics.llm.html_extraction import Place, align, constants, extract_text, main_texts, parse, places, read, written

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body class="has-sidebar">
<header><h2>Site</h2></header><nav><ul><li><a href="/a">a</a></li></ul></nav><!-- x --><div class="cookie-notice">ok?</div>
<article><h1>Title &amp; more</h1><p><b>One<br><p>Two   <i>in</i>line&nbsp;x</p><form><input name=q> Find</form><ul><li>first<li>second</ul>
<div class="ad">Buy</div><pre>a
 b</pre><section id="comments"><p>I liked it</p></section></article><aside>Also</aside><footer>&copy; F</footer></body></html>"""


def test_article_blocks_in_page_order():
    assert extract_text(ARTICLE) == "Title & more\nOne\nTwo inline x\nfirst\nsecond\na b"


def test_names_that_only_contain_a_word_for_furniture_drop_nothing():
    body = "<h2 id='share-price-history'>Prices</h2><section id='related-work'><p>Others</p></section><section id='search'><h3>Search</h3><p>Trees</p></section>"
    for around in ("div class='content-with-sidebar'", "div class='sidebar'", "form id=search", "div class='widget' style='display:none'"):
        page = f"<body><{around}><article>{body}<h2 id=comments>Last</h2></article></{around.split()[0]}><div class='sidebar'>Also</div></body>"
        assert extract_text(page) == "Prices\nOthers\nSearch\nTrees\nLast", around


def test_only_hidden_elements_are_hidden():
    shown = "<p title='The hidden cost'>a</p><p class='relative hidden md:block'>b</p><p data-x='display:none'>c</p><p aria-hidden=false>d</p>"
    assert extract_text(shown + "<p hidden>e</p><p aria-hidden='true'>f</p><p style='color:red; display: none'>g</p><p HIDDEN=''>h</p>") == "a\nb\nc\nd"


def test_articles_beside_the_main_text_do_not_replace_it():
    text, teasers = "The whole story, told at length. " * 9, "<article>One</article><article>Two</article>"
    assert extract_text(f"<div class='content'><p>{text}</p></div>{teasers}") == f"{text.strip()}\nOne\nTwo"
    assert extract_text(f"<div>More</div><main><p>{text}</p></main>{teasers}") == text.strip()
    assert extract_text(f"<div>More</div><div role='main'><p>{text}</p></div>{teasers}") == text.strip()
    assert extract_text(f"<div>More</div><article><p>{text}</p></article>") == text.strip()


def test_odd_pages():
    assert extract_text("") == "" and extract_text("<p") == "<p"
    assert extract_text("just text &lt;b&gt;") == "just text <b>"
    assert extract_text("<div>" * 5000 + "deep") == "deep"
    assert extract_text("<p>a</b></div>b <unknown x='>'>c</unknown>") == "ab\nc"
    assert extract_text("<body><article><p>cut off in the mid") == "cut off in the mid"


def test_comments_are_never_content():
    comment = "<article>" + "I liked it, and here is why. " * 50 + "</article>"
    for around in ("<div id='comments'>", "<section class='post-comments'>", "<div class=comment_list><div>"):
        assert extract_text(f"<body><article><p>Short.</p></article>{around}{comment}</div></body>") == "Short.", around
        assert extract_text(f"<body><main><p>Short.</p>{around}{comment}</main></body>") == "Short.", around


def test_an_id_in_the_text_is_an_anchor():
    assert extract_text("<main><p id='notice'>Note</p><ul><li id=menu>Soup</li></ul><div id='menu'>Home</div></main>") == "Note\nSoup"


def test_alignment_keeps_what_is_the_same():
    one, other = (places(parse(f"<body><div>Top</div><div>{x}</div>{extra}<div>Bottom</div></body>")) for x, extra in (("a", ""), ("b", "<p>more</p>")))
    top_and_bottom = places(parse("<body><div>Top</div><div>Bottom</div></body>"))
    assert constants(align(one, other)[1]) == constants(top_and_bottom)


def plain_score(one, other):
    """Simple tree matching by trying every choice of pairs in order."""
    best = 0
    for size in range(min(len(one.within), len(other.within)) + 1):
        for ours in itertools.combinations(one.within, size):
            for theirs in itertools.combinations(other.within, size):
                if all(a.tag == b.tag for a, b in zip(ours, theirs, strict=True)):
                    best = max(best, sum(plain_score(a, b) for a, b in zip(ours, theirs, strict=True)))
    return 1 + best + (one.text == other.text != 0) + (one.names == other.names != "")


def test_alignment_equals_trying_every_choice():
    chosen = random.Random(4)

    def tree(depth):
        children = [tree(depth - 1) for _ in range(chosen.randrange(4))] if depth else []
        # Texts keep leaves of a kind apart, as alignment takes several slots in a row for one.
        return Place(chosen.choice(["div", "ul"]), chosen.choice(["", "x", "y"]), 0 if children else chosen.randrange(1, 4), 1, 0, children)

    def same_texts(a, b):
        texts = lambda place: {child.text for child in place.within if child.text}
        return texts(a) == texts(b) and all(same_texts(x, y) for x in a.within for y in b.within)

    compared = 0
    while compared < 150:
        one, other = tree(2), tree(2)
        if same_texts(one, other):
            assert align(one, other)[0] == plain_score(one, other)
            assert written(read(written(one))) == written(one)
            compared += 1


def made_up_page(n, layout):
    """A page whose parts have made-up names and whose menus, adverts and notices change from page to page."""
    words = random.Random(n)
    text = lambda size: " ".join(f"w{words.randrange(10_000)}" for _ in range(size))
    links = "".join(f"<li><a href='/{n}/{k}'>{text(2)}</a></li>" for k in range(words.randrange(3, 9)))
    body = [text(words.randrange(20, 60)) for _ in range(words.randrange(2, 7))]
    story = f"<h1>Story {n}</h1>" + "".join(f"<p>{part}</p>" for part in body)
    notice, advert = f"<div class='q7'>{text(6)}</div>", f"<div class='zz'><p>{text(8)}</p></div>" if n % 3 else ""
    page = {
        "apart": f"<div class='m1'><ul>{links}</ul></div>{notice}<div class='c3'>{story}</div>{advert}<div class='k'>All rights reserved</div>",
        "nested": f"{notice}<div><div class='m1'><ul>{links}</ul></div><div><div>{story}</div></div>{advert}</div>",
        "unnamed": f"<div><ul>{links}</ul></div><div>{text(5)}</div><div>{story}</div><div>{text(4)}</div>",
        "deep": "<div>" * 300 + f"{notice}<div>{story}</div><div>Deep down it says the same</div>" + "</div>" * 300,
    }[layout]
    return f"<html><body>{page}</body></html>", "\n".join([f"Story {n}", *body])


def test_what_lies_beside_the_main_place_goes_whatever_it_is_called(spark):
    pages = {(layout, n): made_up_page(n, layout) for layout in ("apart", "nested", "unnamed", "deep") for n in range(12)}
    rows = [(at, f"http://{layout}.example.org/{n}", page) for at, ((layout, n), (page, _)) in enumerate(pages.items())]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)).collect()}
    for at, (key, (_, expected)) in enumerate(pages.items()):
        assert found[at] == expected, key


def test_many_wrappers_meet_their_pages_by_host(spark, monkeypatch):
    monkeypatch.setattr(html_extraction, "BROADCAST_BYTES", 0)
    rows = [(n, f"http://h{n % 2}.example.org/{n}", made_up_page(n, "apart")[0]) for n in range(20)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame([*rows, (99, None, "<p>x</p>")], "page_id long, url string, html string")).collect()}
    assert found == {n: made_up_page(n, "apart")[1] for n in range(20)} | {99: "x"}


def page(body, n):
    return f"<html><body><div class='x1'>Welcome to our site</div><div class='x2'><p>Story {n}</p><p>{body}</p></div><div class='x3'>All rights reserved</div></body></html>"


def test_text_that_all_pages_of_a_host_share_goes(spark):
    rows = [(n, f"http://{'One' if n % 2 else 'one'}.example.org:80/{n}", page(f"text {n}", n)) for n in range(30)]
    rows += [(100, "http://alone.example.org/", page("alone", 100)), (101, None, page("nowhere", 101)), (102, "http://one.example.org/", None), (103, "http://one.example.org/", "")]
    rows += [(200 + n, "http://copies.example.org/", page("copy", 1)) for n in range(6)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert len(found) == len(rows)
    assert all(found[n] == f"Story {n}\ntext {n}" for n in range(30))
    assert found[100] == "Welcome to our site\nStory 100\nalone\nAll rights reserved"
    assert found[101].count("\n") == 3 and found[102] == found[103] == ""
    assert all("copy" in found[200 + n] for n in range(6))


def test_templates_need_different_pages_however_they_are_dealt(spark):
    shared = "Both stories have this passage"
    rows = [(n, "http://copies.example.org/", page(shared, n % 2)) for n in range(8)]
    # Each task sees the same few texts change, so its wrapper equals that of the others.
    rows += [(100 + n, "http://dealt.example.org/", page(f"text {n}", n)) for n in range(8)]
    given = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 8):
        found = {r.page_id: r.text for r in main_texts(given.coalesce(1) if parts == 1 else given.repartitionByRange(parts, "page_id")).collect()}
        assert all(shared in found[n] for n in range(8))
        assert all(found[100 + n] == f"Story {n}\ntext {n}" for n in range(8))
