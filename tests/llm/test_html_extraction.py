import html
import random
import re
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quaybook.llm import html_extraction, queries
from quaybook.llm.html_blocks import parse_blocks
from quaybook.llm.html_extraction import (
    PRIOR_WEIGHTS,
    BlockClassifier,
    extract_main_text,
    fit_block_classifier,
)
from quaybook.llm.min_cut import source_side
from tests.llm.support import make_text

# Synthetic test pages.
ONE, TWO, OTHER = (make_text(seed, 40) + "." for seed in range(3))
ARTICLE_HTML = f"<h1>Big news</h1><p>{ONE}<h2>More</h2><p>{TWO}</p><p>End"
TEXT = f"Big news {ONE} More {TWO} End"
MENU_HTML = "<ul>" + "<li><a href=/x>Some section</a>" * 6 + "</ul>"
FUZZ_FRAGMENTS = [
    *"<>/![]-&#;='\" x",
    "<p",
    "<a href",
    "<li>",
    "</",
    "<script>",
    "<![",
    "&#x",
    "9" * 5000,
]
BOTH = f"<p>{ONE}</p><p>{TWO}</p>"
BOTH_TEXT = f"Big news {ONE} {TWO}"
COMMENT_HTML = (
    f"<div class=comment><b>Ann, 3 May 2026</b><p>{OTHER}</p><a href=#>Reply</a></div>"
)
# Pages where text and structure distinguish content from boilerplate, regardless of class names.
MISLEADING_PAGES = {
    f"<article class='post category-social'><h2>Big news</h2>{BOTH}</article>": BOTH_TEXT,
    f"<div>{MENU_HTML}</div><div class='tag-ads comments-open'><h2>Big news</h2>{BOTH}</div><div>{OTHER}</div>": BOTH_TEXT,
    f"<h1>Big news</h1><div class='content has-sidebar'>{BOTH}</div><div class=sidebar>{MENU_HTML}</div>": BOTH_TEXT,
    f"<form><div class=menu>{MENU_HTML}</div><div><h2>Big news</h2>{BOTH}</div><div>© Us</div></form>": BOTH_TEXT,
    f"<form><h2>Big news</h2>{BOTH}</form>": BOTH_TEXT,
    f"<article><header class=entry-header><h1>Big news</h1></header>{BOTH}<footer>Filed under x</footer>": BOTH_TEXT,
    f"<article><h1>Big news</h1>{BOTH}<div class=comments>{COMMENT_HTML * 30}</div></article>": BOTH_TEXT,
    f"<article><h1>Big news</h1><div class=promo><a href=/buy>Save 20% today</a></div>{BOTH}": BOTH_TEXT,
    f"<article><h1>Big news</h1>{BOTH}<pre>x = 1 <span class=comment># one</span></pre>": f"{BOTH_TEXT} x = 1 # one",
    **{
        f"<article><h1>Big news</h1>{BOTH}<section id={name}><h2>More</h2><p>{OTHER}": f"{BOTH_TEXT} More {OTHER}"
        for name in ("discussion", "related-work", "cookies")
    },
}
PAGES = MISLEADING_PAGES | {
    f"<article><h1>Brief</h1><div class=ad>{OTHER}</div><p>{ONE[:30]}.": f"Brief {ONE[:30]}.",
    f"<article><h1>Brief</h1><p>Yes.</p><div class=post-comments><p>{OTHER}<p>{OTHER}</div>": "Brief Yes.",
    f"<div class=ad>{OTHER}</div><article></article>": "",
    f"<article><p>{ONE}<h2 id=navigation>Ships</h2><p>See <a class=social-link href=/x>it</a>.": f"{ONE} Ships See it.",
    f"<article><h1>Big news</h1><p>{ONE}</p><ins class=adsbygoogle>{OTHER}</ins><p>{TWO}</p>": BOTH_TEXT,
    f"<article><h1>Big news</h1><p>{ONE} <span class=ad>Buy <span>it</span> now.</span>{TWO}</p>": BOTH_TEXT,
    f"<article><h1>Big news</h1>{BOTH}<div class=commentaires><p>{OTHER}</p></div>": BOTH_TEXT,
    f"<article><h1>Big news</h1>{BOTH}<section id=comments><h2>Comments</h2>{f'<p>{OTHER}' * 50}": BOTH_TEXT,
    f"<div><h2>Big news</h2>{BOTH}</div><div class=post-comments>{f'<p>{OTHER}' * 50}</div>": BOTH_TEXT,
    f"<article><h1>Big news</h1><div class=share>Share this</div>{BOTH}<p class=notice>All rights reserved.": BOTH_TEXT,
    f"<title>T</title><script>a='</p>'</script><header>{OTHER}</header><nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}": TEXT,
    f"<div><div>{MENU_HTML}</div><div>We use cookies.</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div><div>© Us</div></div>": TEXT,
    f"<main><article>{ARTICLE_HTML}</article><section id=comments>{f'<article><p>{OTHER}</article>' * 9}</section>": TEXT,
    f"<body class=nav-open><form><div class='page has-sidebar'><div>{ARTICLE_HTML}</div><aside>{OTHER}</aside>": TEXT,
    f"<article><p>{ONE}<div class=adSlot>{OTHER}</div><p hidden>{OTHER}</p><p>{TWO}<form>{OTHER}": f"{ONE} {TWO}",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>Buy now</table>": TEXT,
    f"<article><p>{ONE}<p><a href=/y>a link</a><ul><li>x<li>y</ul><p>{TWO}</article>": f"{ONE} a link x y {TWO}",
    f"<article><p>{ONE}</p><div>{MENU_HTML}</div><p>{TWO}</article>": f"{ONE} {TWO}",
    f"<article><h1>Brief</h1><p>Yes.<p>No.</article><div>{f'<p>{OTHER}' * 3}</div>": "Brief Yes. No.",
    f"<article><p style='display: none'>{OTHER}<p>&#{'9' * 5000}; {ONE}": f"\ufffd {ONE}",
    f"<div><div class=a>{ARTICLE_HTML}</div><div class=b>{f'<div class=c><b>Ann</b><p>{OTHER}</div>' * 9}</div>": TEXT,
    f"<div><div class=a>{ARTICLE_HTML}</div><div class=b>Buy now.</div><div class=a><p>{OTHER}</div>": f"{TEXT} {OTHER}",
    f"<div id=main><div>{ARTICLE_HTML}</div><div><p>{OTHER}</div></div>": TEXT,
    f"<table><tr><td>{MENU_HTML}<td>{ONE}<br><br>{TWO}<td>{OTHER}</table>": f"{ONE} {TWO}",
    f"<article><aside>{OTHER}</aside><p>Hi</p><aside>{OTHER}</aside><p>{ONE}": f"Hi {ONE}",
    f"{MENU_HTML}<h1>Big news</h1><p>{ONE}<h2>More</h2><p>{TWO}</p>{MENU_HTML}": f"Big news {ONE} More {TWO}",
    "<article><p> caf&eacute; &amp;lt; &#x1F600;<!-- no --></article>": "café &lt; 😀",
    "<article><p><b>bo</b>ld<br>next\n\tline </article>": "bold next line",
    "<div>" * 5000 + f"<p>{ONE}</p>" * 3000: " ".join([ONE] * 3000),
    f"<![bogus]></b></div>{ONE}": ONE,
    f"<nav>{MENU_HTML}</nav><footer>{OTHER}</footer>": "",
    "": "",
    None: "",
}


@settings(deadline=None)
@given(
    st.lists(st.integers(-9, 9), min_size=6, max_size=6),
    st.lists(st.tuples(*[st.integers(0, 5)] * 3), max_size=14),
)
def test_min_cut_finds_optimal_labelling(gains, edges):
    def objective(labels):
        cut_weight = sum(
            weight for left, right, weight in edges if labels[left] != labels[right]
        )
        return sum(
            gain for gain, is_selected in zip(gains, labels) if is_selected
        ) - cut_weight, -sum(labels)

    assert tuple(source_side(gains, edges)) == max(
        product([False, True], repeat=6), key=objective
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from(FUZZ_FRAGMENTS)))
def test_parses_malformed_markup(fragments):
    elements, blocks = parse_blocks("".join(fragments))
    assert all(block.text and block.element < len(elements) for block in blocks)


def find_misextracted_pages(classifier, pages=PAGES):
    return [
        page[:300]
        for page, text in pages.items()
        if page and classifier.main_text(page) != text
    ]


def test_extracts_articles_from_varied_layouts(spark):
    pages = spark.createDataFrame([(page,) for page in PAGES], "html string")
    for classifier in (BlockClassifier(), fit_block_classifier(pages)):
        assert [
            row.text for row in extract_main_text(pages, classifier).collect()
        ] == list(PAGES.values())
    assert fit_block_classifier(pages.limit(0)) == BlockClassifier()


def test_extracts_articles_without_known_class_names():
    assert find_misextracted_pages(BlockClassifier(names={}), MISLEADING_PAGES) == []


@pytest.mark.parametrize("feature", PRIOR_WEIGHTS._fields)
def test_ablating_any_feature_causes_extraction_errors(feature):
    ablated = PRIOR_WEIGHTS._replace(**{feature: 0.0})
    assert find_misextracted_pages(BlockClassifier(ablated)) or find_misextracted_pages(
        BlockClassifier(ablated, {}), MISLEADING_PAGES
    )


def test_min_cut_corrects_classifier_errors(monkeypatch):
    assert not find_misextracted_pages(BlockClassifier())
    monkeypatch.setattr(
        html_extraction,
        "source_side",
        lambda gains, edges: [gain > 0 for gain in gains],
    )
    assert len(find_misextracted_pages(BlockClassifier())) >= 2


def test_query_learns_site_specific_ad_class(spark, tmp_path):
    rng, expected, pages = random.Random(0), {}, []
    for page_id in range(120):
        # Most adverts repeat, but the last pages have unseen ones. Quotations use the same markup structure as adverts.
        advert = make_text(rng.randrange(5) if page_id < 110 else page_id, 25)
        paragraphs = [
            make_text(1000 * position + page_id, 50) for position in (1, 2, 3)
        ]
        body = "<p>{}.</p><div class=werbung>{advert}.</div><div class=zitat>{}.</div><p>{}.</p>"
        pages.append(
            (
                page_id,
                "",
                f"<nav>{MENU_HTML}</nav><article>{body.format(*paragraphs, advert=advert)}</article>",
            )
        )
        expected[page_id] = ". ".join(paragraphs) + "."
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )

    assert BlockClassifier().main_text(pages[0][2]) != expected[0]
    assert {
        row.page_id: row.text
        for row in queries.page_texts(spark, str(tmp_path)).collect()
    } == expected


def test_query_extracts_article_from_every_sample_page(spark, data_dir):
    actual = {
        row.page_id: (row.url, row.text, row.n_chars)
        for row in queries.page_texts(spark, data_dir).collect()
    }
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[page["page_id"]] == (page["url"], text, len(text))
