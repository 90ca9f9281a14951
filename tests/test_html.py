import random

import pytest

from tallyworks.plans.shop.pages import html_select_text
from tallyworks.sources.html import select_texts
from tests.markup import find, parse, texts
from tests.support import assert_same, get_executed_plan, read_pandas

# Synthetic test data: deliberately malformed HTML.
CASES = [
    ("p", "<P>a<b>b</b>&amp;c</P><p></p>", ["ab&c", ""]),
    ("div", "<div>a<div>b</div>c</div>", ["abc", "b"]),
    ("b", "<p><b>open</p>after<b>to the end", ["open", "to the end"]),
    ("p", "<p>a</i>b<br>c<img src=x>d</br>e</p>", ["abcde"]),
    (
        "p",
        "<p>a<!-- <p>no</p> --><script>'<p>no</p>'</script><style>p{}</style>b</p>",
        ["ab"],
    ),
    ("p", "<p>1 < 2 & 3 &gt; 2 &am", ["1 < 2 & 3 > 2 &am"]),
    ("p", "<p>kept<!-- cut off", ["kept"]),
    ("p", '<p>kept<a href="cut', ["kept"]),
    ("p", "<p>a<![odd[ x ]]>b</p>", ["ab"]),
    ("p", '<p title="a > b">c</p>', ["c"]),
    (
        ".x",
        "<i class='a x'>1</i><i class='xx'>2</i><i class='X'>3</i><i CLASS=x>4</i><i class>5</i>",
        ["1", "4"],
    ),
    ("i.a.b", "<i class='b a'>1</i><i class='a'>2</i>", ["1"]),
    ("#k", "<i id=k>1</i><i id=K>2</i>", ["1"]),
    ("i[data-k='a b']", "<i DATA-K='a b'>1</i><i data-k=a>2</i>", ["1"]),
    ("[hidden]", "<i hidden>1</i><i>2</i>", ["1"]),
    ("nav a", "<a>0</a><nav><nav><p><a>1</a></nav></nav><a>2</a>", ["1"]),
    ("div div", "<div>a<div>b<div>c</div></div></div>", ["bc", "c"]),
    ("br", "<br>text", [""]),
    ("a", "<a/>no<a href=/home/>yes</a><a href='x' />no", ["", "yes", ""]),
    (
        "p",
        "<p class=it's>a<SCRIPT>x</Script >b<scripted>c</p><script>cut off<p>",
        ["abc"],
    ),
    pytest.param(
        "p", f"<p>&#{'9' * 5000};</p>", ["\ufffd"], id="overlong character number"
    ),
    pytest.param(
        "p",
        f"<p>&#{'0' * 5000}65;&#00;&#66</p>",
        ["A\ufffdB"],
        id="padded character numbers",
    ),
    ("p", "", []),
    ("p", None, []),
]


@pytest.mark.parametrize(("selector", "page", "expected"), CASES)
def test_extracts_text_of_matching_elements(frame, selector, page, expected):
    assert (
        select_texts(frame([(page,)], "html string"), {"found": selector}).first().found
        == expected
    )


@pytest.mark.parametrize("selector", ["ul > li", "a, b", "a:hover", ""])
def test_rejects_unsupported_selectors(frame, selector):
    with pytest.raises(ValueError, match="selectors are supported"):
        select_texts(frame([], "html string"), {"found": selector})


def test_page_is_parsed_once_when_output_columns_are_reused(frame):
    filtered_df = select_texts(
        frame([("<p>a</p>",)], "html string"), {"p": "p", "i": "i"}
    ).where("size(p) > size(i)")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1


def test_random_malformed_html_matches_reference_parser(frame):
    rng = random.Random(5)
    fragments = [
        *(
            "<div>",
            "<DIV class='x y'>",
            '<p class="x" title="a>b">',
            "<p class=y>",
            "<b>",
            "<br>",
            "<b/>",
        ),
        *(
            "</div>",
            "</p>",
            "</B >",
            "<!-- <b> -->",
            "<script>'</p>'</script>",
            "one",
            " two\n",
            "&lt;b&gt;",
            "3 < 4",
        ),
    ]
    pages = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    selected_df = select_texts(
        frame(enumerate(pages), "i int, html string"), {"a": ".x", "b": "div .y b"}
    )
    for i, *actual in selected_df.collect():
        root = [parse(pages[i])]
        assert actual == [
            texts(find(root, None, "x")),
            texts(find(find(find(root, "div"), None, "y"), "b")),
        ]


def test_sample_page_text_matches_reference_parser(spark, sample):
    expected = []
    for page in read_pandas(sample, "pages").itertuples():
        root = [parse(page.html)]
        matches = {
            "title": find(root, "title"),
            "div.ad": find(root, "div", "ad"),
            "nav a": find(find(root, "nav"), "a"),
            "html[lang=es] h1": find(find(root, "html", lang="es"), "h1"),
        }
        expected += [
            (page.page_id, s, *match)
            for s in matches
            for match in enumerate(texts(matches[s]), start=1)
        ]
    assert_same(html_select_text(spark, sample), expected)
