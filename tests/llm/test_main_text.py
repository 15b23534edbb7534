import html
import math
import re

import pytest

from staycourse.llm import jobs
from staycourse.llm.dom import Page
from staycourse.llm.main_text import extract_main_text, build_style_tree
from staycourse.operators.frames import create_literal_df
from tests.helpers import DATA_ROOT, load
from tests.llm.helpers import make_random_words, with_clashing_columns

PAGE_SCHEMA = "url string, html string"
SLOGAN = "The finest made-up stories since the day before yesterday"


def make_unlabelled_page(page_number, paragraphs):
    """Build a synthetic page with no semantic markup to separate content from boilerplate."""
    return f"""<body><div><div>{SLOGAN}</div><div>Home | Archive | About us</div></div>
        <div><div>{"".join(f"<p>{paragraph}" for paragraph in paragraphs)}
            <div>Tell your friends about this story</div></div>
          <div><h3>Popular this week</h3><p>{"The same long teaser. " * 30}</p>
            <div>Visitor {make_random_words(1, page_number)[0]}</div></div></div>
        <div>All rights reserved, last changed on day {page_number}</div>"""


def test_detects_host_template_from_entropy_alone(spark, as_if_large):
    # A third of the articles are duplicates, and a line shared by many articles is still content.
    stories = [" ".join(make_random_words(25, max(n, 10))) for n in range(30)]
    articles = [
        [story, *["Free to share."] * (n % 2)] for n, story in enumerate(stories)
    ]
    rows = [
        (f"http://A.test/{n}", make_unlabelled_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows += [
        ("http://a.test/", make_unlabelled_page(99, [])),
        ("http://b.test/", f"<div>{SLOGAN}"),
    ]
    rows += [("http://copies.test/", "<div><h2>Only</h2><p>one page</div>")] * 4
    expected_texts = [
        *map("\n\n".join, articles),
        "",
        SLOGAN,
        *["Only\n\none page"] * 4,
    ]
    actual = (
        extract_main_text(create_literal_df(spark, rows, PAGE_SCHEMA))
        .select("url", "text")
        .collect()
    )
    assert sorted(actual) == sorted(
        zip((url for url, _ in rows), expected_texts, strict=True)
    )


def test_importance_is_weighted_mean_of_content_and_presentation_entropy(spark):
    bodies = ["<div>aa</div>", "<div>aa</div>", "<div>bb</div>", "<div>cc<p></p></div>"]
    pages_df = create_literal_df(
        spark, [("http://a.test", body) for body in bodies], PAGE_SCHEMA
    )
    node = (
        build_style_tree(pages_df)
        .filter(f"node = {Page(bodies[0], 'a.test').elements[1].key}")
        .first()
    )
    content_entropy = -(0.5 * math.log(0.5, 4) + 2 * 0.25 * math.log(0.25, 4))
    presentation_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    assert node.pages == 4
    assert node.importance == pytest.approx(
        0.75 * content_entropy + 0.25 * presentation_entropy
    )


def test_extracts_expected_text_from_edge_case_markup(spark):
    expected = {
        None: "",
        "": "",
        "plain  &lt;b&gt;\n1 < 2 &amp;amp; &#x1F642;&nbsp;": "plain <b> 1 < 2 &amp; 🙂",
        "<title>t</title><SCRIPT>a='</p>'</script><!-- <p>c --><p a='>'>x<b>y</b><br>z": "xy z",
        "<nav>menu</nav><footer><p>foot</footer><form>Name</form><div hidden>h</div>": "",
        "<ul><li>a<li>b<ol><li>c</ol>d</ul><table><tr><td>e<td>f</table>": "\n\n".join(
            "abcdef"
        ),
        "<p>kept <span class=ad>buy <span>now</span>!</span><button>OK</button>too": "kept too",
        "<div><a href=/>Home</a> <a href=/x>News</a></div><p>A <a href=/>link</a> in text": (
            "A link in text"
        ),
        "<header>Site</header><form><div class='with-sidebar'><article><header><h1>Title</h1>"
        "</header><p>Body<div id='comments-3'><article>First!</article></div></article>"
        "<div>We use cookies</div></div></form>": "Title\n\nBody",
        "<div>a<svg>never closed</div><p>b<i hidden>nor this<p>c": "a\n\nb\n\nc",
        "<div>" * 20_000 + "deep": "deep",
        "<p>"
        + "long " * 400_000
        + "<p>end<!-- open": "long " * 399_999
        + "long\n\nend",
        "&#" + "9" * 5000 + ";" + "<a b='" * 20_000: "\ufffd",
    }
    pages_df = create_literal_df(
        spark, [(None, markup) for markup in expected] * 3, PAGE_SCHEMA
    )
    actual = extract_main_text(
        with_clashing_columns(pages_df, "text", "site", "row")
    ).collect()
    assert [row.site for row in actual] == ["extra"] * 3 * len(expected)
    assert {row.html: row.text for row in actual} == expected
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_page_texts_job_extracts_article_from_every_page(spark):
    def extract_article(markup):
        inner_html = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", " ", block)
            for block in re.split("</?(?:p|h1)>", inner_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(text).split()) for text in blocks))
        )

    data_dir = str(DATA_ROOT / "sf0.1")
    expected = {
        page["page_id"]: extract_article(page["html"])
        for page in load("pages", data_dir).to_pylist()
    }
    actual = jobs.page_texts(spark, data_dir).collect()
    assert len(actual) == len(expected)
    assert [row.page_id for row in actual if row.text != expected[row.page_id]] == []
    assert all(row.n_chars == len(row.text) for row in actual)
