from quire.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>
<header class=top><h2>Site, name.</h2></header><nav><ul><li><a href="/a>b">Menu one</a><li><a href="/c">Menu two</a></ul></nav>
<div class="ad">Buy this now, it is cheap. Really.</div><div class='cookie-notice'>We use cookies, as all do.</div>
<article><h1>A title</h1>{body}</article>
<div id="comments"><p>First comment, by a reader, quite long and with punctuation.</p></div>
<aside>Read also.</aside><form><p>Your name, please.</p></form><footer>&copy; me</footer></body></html>"""  # made up
BODY = """<p>Some &amp; more <b>bold</b>
 text, with&nbsp;a <a href=x>link</a>.<p>Short.<p>Ünclosed &lt;tag&gt; &#65;, and 1 < 2.</p><!-- no <p>text</p> -->
<ul><li>One thing, first.</li><li>Second</li></ul>"""
TEXT = "A title\nSome & more bold text, with a link.\nShort.\nÜnclosed <tag> A, and 1 < 2.\nOne thing, first.\nSecond"


def test_article_is_found_whole(spark):
    long = "<p>" + "word, " * 50_000 + "end.</p>"
    pages = [PAGE.format(body=BODY), PAGE.format(body=BODY + long), None, "", "<nav>Menu</nav>", "plain text", "<p", "</p></div><b>x", "<script>1"]
    rows = spark.createDataFrame([(i, f"u{i}", p) for i, p in enumerate(pages)] * 2, "page_id bigint, url string, html string")
    got = extract_main_text(rows).collect()
    texts = {r["page_id"]: r["text"] for r in got}
    assert len(got) == 2 * len(pages)
    assert all(r["n_chars"] == len(r["text"]) for r in got)
    assert texts[0] == TEXT
    assert texts[1] == TEXT + "\n" + "word, " * 50_000 + "end."
    assert [texts[i] for i in range(2, 9)] == ["", "", "", "plain text", "", "x", ""]
    assert extract_main_text(rows.limit(0)).collect() == []


PROSE = "".join(f"<p>Sentence {i} of a made-up article, with a comma and some more words.</p>" for i in range(40))
PLAIN = "\n".join(f"Sentence {i} of a made-up article, with a comma and some more words." for i in range(40))


def test_wrappers_are_no_menus():
    menu = "<nav><a href=x>Menu</a></nav>"
    for start, end in (("<form>", "</form>"), ('<div class="site no-sidebar">', "</div>")):
        assert main_text(f"<body>{start}{menu}<div>{PROSE}</div>{end}</body>") == PLAIN
        assert main_text(f"<body>{start}{menu}<article>{PROSE}</article>{end}</body>") == PLAIN


def test_comments_stay_apart():
    comments = "<div id=comments>" + "<article><p>A made-up comment, by a reader.</p></article>" * 30 + "</div>"
    assert main_text(f"<body><div><article>{PROSE}</article></div>{comments}</body>") == PLAIN
    assert main_text(f"<body><div>{PROSE}</div>{comments}</body>") == PLAIN


def test_article_without_article_element_is_whole():
    lead = "A short lead, which says what follows, and why."
    menu = "<ul><li><a href=x>One</a><li><a href=y>Two</a></ul>"
    page = f"<body><div>{menu}</div><div id=post><h1>Title</h1><div class=lead>{lead}</div><div class=text>{PROSE}</div></div></body>"
    assert main_text(page) == f"Title\n{lead}\n{PLAIN}"
    assert main_text(f"<body><div>{menu}</div><h1>Title</h1><div>{PROSE}</div></body>") == f"Title\n{PLAIN}"


def test_page_headers_and_menus_without_any_mark_go():
    menu = "<ul><li><a href=x>One</a> | <li><a href=y>Two</a></ul>"
    for header in ("<header><h2>A site, for all.</h2></header>", "<div id=header><p>A site, for all.</p></div>", '<div class="site-header top">Site</div>'):
        assert main_text(f"<body>{header}{menu}<h1>Title</h1>{PROSE}</body>") == f"Title\n{PLAIN}"
        assert main_text(f"<body>{header}<div>{menu}<h1><a href=z>Title</a></h1>{PROSE}</div></body>") == f"Title\n{PLAIN}"
    for tag in ("article", "main"):
        assert main_text(f"<body>{menu}<{tag}><header><h1>Title</h1></header>{PROSE}</{tag}></body>") == f"Title\n{PLAIN}"
    assert main_text(f"<body><div><header class=post-header><h1>Title</h1></header>{PROSE}</div></body>") == f"Title\n{PLAIN}"


def test_ends_of_tags_in_quoted_values():
    for attribute in ("title='a>b'", 'title="a>b"', "title = 'say \">\"'", "title=\"it's >\"", "title=don't", "title", "a=b=c"):
        assert main_text(f"<article><p {attribute}>One, two.</p><p>Three.</p></article>") == "One, two.\nThree."
    assert main_text("<article><p title='a>One, two.</p></article>") == "One, two."


def test_names_of_content_are_no_notices():
    for name in ("notice-period", "share-price", "searchParty", "social_history", "menu-of-the-day"):
        assert main_text(f"<article>{PROSE}<div class={name}>Three months</div></article>") == f"{PLAIN}\nThree months"
    for name in ("notice", "share-buttons", "'x top-notice'", "relatedPosts", "ad-slot", "cookie-consent", "comment-list"):
        assert main_text(f"<article>{PROSE}<div class={name}>Three months</div></article>") == PLAIN
