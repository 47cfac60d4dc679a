"""Tests for main-text extraction on synthetic websites."""

import random
import re
from html import unescape

import pytest

from duebook.llm.html_extraction import extract_main_text
from tests.llm.corpora import collect_sorted_by_id, create_df
from tests.support.compare import assert_same_rows
from tests.support.sessions import create_cluster_like_session


def build_non_semantic_page(section: str, story_id: int) -> str:
    """Build an HTML page with no semantic markup identifying the article."""
    return (
        f"<title>Story {story_id}</title><div><p>Home<p>All about {section}</div>"
        f"<div><h2>Story {story_id}</h2><p>The text of {section} {story_id}.</p></div>"
        f"<div>Imprint of {section}</div>"
    )


@pytest.mark.parametrize("partitions", [1, 23])
def test_removes_boilerplate_shared_with_nearest_urls_regardless_of_partitioning(
    spark, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    stories = [
        (host, section, n)
        for host in "ab"
        for section in ("news", "sport")
        for n in range(8)
    ]
    pages = [
        (n, f"http://{host}.test/{section}/{n}", build_non_semantic_page(section, n))
        for host, section, n in stories
    ]
    expected = [
        (n, f"Story {n}\nThe text of {section} {n}.") for _, section, n in stories
    ]

    pages += [(3, "https://A.test/news/3?ref=copy", pages[3][2]), pages[5], pages[5]]
    expected += [expected[3], expected[5], expected[5]]
    pages += [(1, url, pages[1][2]) for url in ("http://alone.test/", None)] + [
        (2, None, pages[2][2])
    ]
    expected += [
        (n, f"Home\nAll about news\n{expected[n][1]}\nImprint of news")
        for n in (1, 1, 2)
    ]
    assert_same_rows(
        extract_main_text(create_df(session, "pages", pages)).select("page_id", "text"),
        expected,
    )


@pytest.mark.parametrize("partitions", [1, 23])
def test_diffs_long_runs_of_duplicates_and_revisions_against_other_articles(
    spark, partitions
):
    session = create_cluster_like_session(spark)
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    html = [build_non_semantic_page("news", n) for n in range(5)]
    text = [f"Story {n}\nThe text of news {n}." for n in range(5)]
    cases = [
        (0, html[0], text[0]),
        *[(1, html[1], text[1])] * 50,
        (4, html[4], text[4]),
    ]
    for n in range(150):
        cases.append(
            (2, html[2].replace("</p>", f"<p>Edit {n}"), f"{text[2]}\nEdit {n}")
        )
        cases.append((3, html[3].replace("</title>", f" ({n})</title>"), text[3]))
    pages = [
        (n, f"http://a.test/news/{story_id}?utm={n}", page)
        for n, (story_id, page, _) in enumerate(cases)
    ]
    assert collect_sorted_by_id(
        extract_main_text(create_df(session, "pages", pages)), "text"
    ) == [case[2:] for case in cases]


def test_skips_longer_revisions_to_find_distinct_reference_article(spark):
    stories = [[f"Update {n}." for n in range(count)] for count in range(1, 21)] + [
        ["Another story."]
    ]
    pages = [
        (
            n,
            f"http://a.test/{n:02d}",
            f"<div>Home</div><div>{'<p>'.join(lines)}</div><div>Imprint</div>",
        )
        for n, lines in enumerate(stories)
    ]
    expected = [("\n".join(lines),) for lines in stories]
    assert (
        collect_sorted_by_id(
            extract_main_text(create_df(spark, "pages", pages)), "text"
        )
        == expected
    )


def test_article_element_keeps_shared_sentence_but_drops_boilerplate_container(spark):
    html = "<article><h1>Story {0}</h1><p>As ever.<p>News {0}.</p><div><p>Follow us!</div></article>"
    pages_df = create_df(
        spark, "pages", [(n, f"http://a.test/{n}", html.format(n)) for n in range(3)]
    )
    assert collect_sorted_by_id(extract_main_text(pages_df), "text") == [
        (f"Story {n}\nAs ever.\nNews {n}.",) for n in range(3)
    ]


def test_diffs_pages_without_shuffling_texts(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    shuffled_bytes = []
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, *args):
        shuffled_bytes.append(df.toArrow().nbytes)
        return original_repartition(df, *args)

    texts = [random.Random(n).randbytes(20_000).hex() for n in range(3)]
    html = [f"<div>Home</div><div>{text}</div>" for text in texts]
    pages_df = create_df(
        spark, "pages", [(n, f"http://a.test/{n}", page) for n, page in enumerate(html)]
    )
    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    assert collect_sorted_by_id(extract_main_text(pages_df), "text") == [
        (text,) for text in texts
    ]
    assert 0 < sum(shuffled_bytes) < 10_000


def test_html_parsing_matches_browser_behavior(spark):
    cases = {
        None: "",
        "just  text &amp; more&#33; &eacute;&#x1F600;": "just text & more! é😀",
        '<script>a = "</p>"</script><style>p{}</style><!-- x -->A<![odd[ y ]]>': "A",
        "<p>A<b>B</b>\n C<br>D": "AB C\nD",
        '<p class="ad">Buy<p>Text <span class="sponsored">now</span>here<p hidden>secret': "Text here",
        "<ul><li class=promo>Offer<li>Point<ul><li>Inner</ul></ul>": "Point\nInner",
        "<body class=has-sidebar><header>Site</header><nav>Menu</nav><div id=cookieNotice>OK?</div>"
        "<main><p>Crumbs</p><article><header><h1>Title</h1></header><p>Body<form>Search</form>"
        "<section class='user-comments'><article>First!</article></section></article></main>"
        "<aside>More</aside><div>Loose</div><footer>End": "Title\nBody",
        f"<div>{'Story.' * 40}</div><article>Teaser</article>": "Story." * 40
        + "\nTeaser",
        "<form><p>Search</p><main><p>Wrapped</main></form>": "Wrapped",
        "<div id=site-header>Site</div><div class=post><h1>Title</h1>Body</div>Loose": "Title\nBody",
        "<div><a>One</a> | <a>Two</a></div><div><p>See <a>this</a><p><a>Source</a></div>": "See this\nSource",
        "<div><b>" * 20_000 + "deep": "deep",
    }
    pages_df = create_df(
        spark, "pages", [(page_id, None, html) for page_id, html in enumerate(cases)]
    )
    expected = [(text, len(text)) for text in cases.values()]
    assert (
        collect_sorted_by_id(extract_main_text(pages_df), "text", "n_chars") == expected
    )


def test_extracts_exact_article_blocks_from_sample_pages(spark, data_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search(r"(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block.replace("<b>", "")).split())
                    for block in blocks
                ),
            )
        )

    pages_df = spark.read.parquet(str(data_dir / "sf0.1" / "pages.parquet"))
    assert collect_sorted_by_id(extract_main_text(pages_df), "text") == [
        (extract_article_text(html),)
        for (html,) in collect_sorted_by_id(pages_df, "html")
    ]
