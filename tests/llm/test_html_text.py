"""Which part of a page counts as its main text."""

from clinspark.llm.html_text import main_path, main_texts, parse, text_of, wrapper


def _text(html: str) -> str:
    return text_of(html, main_path(wrapper(parse(html))))


def test_text_beside_the_largest_part_stays():
    body = "long text " * 20
    assert _text(f"<body><article><h1>Head</h1><p>Intro</p><div class='body'><p>{body}</p></div></article></body>") == f"Head Intro {body}".strip()
    assert _text(f"<body><nav>Menu</nav><div><section class='a'>{body}</section><section class='b'>Smaller part</section></div></body>") == f"{body}Smaller part"


def test_names_inside_an_article():
    page = ("<nav id='menu'>Home</nav><article><div class='entry-header'><h1>Head</h1></div><h2 id='menu'>Menu of the day</h2><p class='notice'>Soup</p>"
            "<div class='social-history'>Smokes</div><div class='post-comments'>First!</div><div class='social'>Follow us</div></article>")
    assert _text(page) == "Head Menu of the day Soup Smokes"


def test_menus_in_deeply_nested_pages():
    deep = lambda inner: "<div>" * 400 + inner + "</div>" * 400
    assert _text(deep("<nav><div>Menu</div></nav>text <div>and more</div>") + "<p>end</p>") == "text and more end"


def test_template_text_without_telling_names_goes(spark):
    """Made-up pages of one host; their letter box and last line have names that say nothing."""
    page = "<body><div class='x1'>Get our letters every week</div><div class='x2'><h2>Summary</h2><p>{}</p></div><div class='x3'>All <b>rights</b> kept</div></body>"
    own = [f"Story {i} " + " ".join(f"word{i * j}" for j in range(40)) for i in range(5)]
    rows = [(i, f"http://a.b/{i}", page.format(t)) for i, t in enumerate(own)]
    # One page, and pages that are copies, don't show what the template is.
    rows += [(10, "http://c.d/1", page.format(own[0]))] + [(11 + i, f"http://e.f/{i}", page.format(own[0])) for i in range(4)]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = f"Get our letters every week Summary {own[0]} All rights kept"
    assert got == {i: f"Summary {t}" for i, t in enumerate(own)} | {i: whole for i in range(10, 15)}
