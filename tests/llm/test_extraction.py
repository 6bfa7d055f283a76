import pytest

from signalflow.llm.extraction import extract_text, fit_block_tree
from signalflow.llm.html_blocks import split_blocks
from signalflow.llm.html_examples import example_pages
from tests.llm.corpus import generate_text
from tests.support import make_df, physical_plan, sorted_rows

EXAMPLES_SCHEMA = "html string, main_text string"
LONG = generate_text(1, 40)
LONGER = generate_text(2, 90)
NOISE = generate_text(3, 45)


def extract_texts(spark, pages, tree=None):
    pages_df = make_df(spark, "page_id long, html string, text int", enumerate(pages))
    extracted_df = extract_text(pages_df, tree)
    assert "Exchange" not in physical_plan(extracted_df)
    return [row[2] for row in sorted_rows(extracted_df)]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<P>one<b>two</B> \n three<br>four<p>five", ["onetwo three four", "five"]),
        ("&lt;p&gt; &amp;amp; &#x1F642;&nbsp;&eacute; 1 < 2", ["<p> &amp; 🙂 é 1 < 2"]),
        (
            '<script>"</p>"</script><style>p{}</style><title>t</title>a<!-- <p> -->b',
            ["ab"],
        ),
        ('<div title="a > b">x<button>no</button> y</div><p hidden>no</p>', ["x y"]),
        ("<!DOCTYPE html><![if x]>text</div>more<p cla", ["text", "more"]),
        ("shown<script>never closed", ["shown"]),
        ("<p>a <span hidden>no <span>no</span> no</span>b<img hidden> c", ["a b c"]),
        ('<p>a<i style="visibility: hidden">never closed</p><p>b', ["a", "b"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
        ("<div>" * 50_000 + "deep" + "</i></section>" * 50_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_splits_html_into_visible_text_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_extracts_article_with_and_without_semantic_tags(spark):
    menu = "<ul><li><a href=/>Home</a><li><a href=/news>Latest news</a></ul>"
    body = f"<p>{LONG}</p><p>Yes.</p><p><a href=x>See</a> {LONGER}</p>"
    pages = [
        f"""<body class=has-sidebar><header><h1>Site</h1></header><nav>{menu}</nav>
        <div class=cookie-notice>{NOISE}</div><article><header><h1>Title</h1></header>{body}
        <div class="ad">{NOISE}</div><form><label>Name</label></form>{menu}</article>
        <section id=comments><article>{NOISE}</article></section><footer>{NOISE}</footer>""",
        f"<form><main><h1>Title</h1>{body}<aside>{NOISE}</aside></main></form><div>{NOISE}</div>",
        f"<div id=story><h1>Title</h1>{body}</div><div class='left sidebar'>{NOISE}</div>",
        f"<table><td>{menu}<td><h1>Title</h1>{body}</table>{menu}<div>All rights reserved</div>",
        f"<nav>{menu}</nav><h1>Title</h1>{body}<aside>{NOISE}</aside><footer>{NOISE}</footer>",
    ]
    assert (
        extract_texts(spark, pages) == [f"Title\n\n{LONG}\n\nYes.\n\nSee {LONGER}"] * 5
    )


def test_extracts_pages_without_menu_or_title(spark):
    pages = [f"<p>{LONG}</p>", LONGER, f"<p>{LONG}<p>{LONGER}<footer>{NOISE}</footer>"]
    assert extract_texts(spark, pages) == [LONG, LONGER, f"{LONG}\n\n{LONGER}"]


def test_css_modifier_classes_do_not_mark_article_as_boilerplate(spark):
    page = f"""<div class="layout with-sidebar"><div class="post has-comments tag-social">
        <p>{LONG}</p></div><div class=sidebar>{NOISE}</div></div>"""
    assert extract_texts(spark, [page]) == [LONG]


def test_detects_comment_section_by_heading_without_semantic_tags(spark):
    body = f"<p>{LONG}</p><h2>Comments</h2><p>{LONGER}</p>"
    extracted = extract_texts(
        spark, [f"<div>{body}</div>", f"<article>{body}</article>"]
    )
    assert extracted == [LONG, f"{LONG}\n\nComments\n\n{LONGER}"]


def test_most_held_out_pages_are_extracted_exactly(spark):
    pages, expected_texts = zip(*example_pages(300, seed=1))
    matches = [
        actual == expected
        for actual, expected in zip(extract_texts(spark, pages), expected_texts)
    ]
    assert all(matches[::3]) and sum(matches) > 0.9 * len(matches)


def test_block_tree_learns_from_custom_training_data(spark):
    rows = [
        (f"<p>{generate_text(i, 3)}<p>{generate_text(i, 30)}", generate_text(i, 3))
        for i in range(9)
    ] + [(None, None)]
    tree = fit_block_tree(make_df(spark, EXAMPLES_SCHEMA, rows))
    assert extract_texts(spark, [f"<p>short<p>{LONG}"], tree) == ["short"]
    untrained_tree = fit_block_tree(make_df(spark, EXAMPLES_SCHEMA, []))
    assert extract_texts(spark, ["<nav>a</nav>b"], untrained_tree) == ["a\n\nb"]


def test_handles_edge_case_pages_and_empty_input(spark):
    long_page = "<article>" + f"<p>{LONG}</p>" * 5000
    extracted = extract_texts(
        spark, [None, "", "<nav>menu</nav>", long_page, long_page]
    )
    assert extracted == ["", "", "", *["\n\n".join([LONG] * 5000)] * 2]
    assert extract_texts(spark, []) == []
