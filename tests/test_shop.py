import math
import re

import pytest

from tallyworks.plans.shop import pages
from tallyworks.sources.tables import read_table
from tests.markup import find, parse, texts
from tests.support import assert_same, read_pandas, rows

# Synthetic test data: shop pages with special characters, missing fields and irregular review counts.
FEATURED_REVIEWS_HTML = (
    "<span class=a-profile-name>Featured</span><i class=review-rating>5</i>" * 2
)


def review(name, body):
    return (
        f"<div><span class='x a-profile-name'>{name}</span><i class=review-rating> 4.0 </i>"
        f"<a class=review-title-content>\n\n A title\n</a><span data-hook=review-body>{body}</div>"
    )


def count(text):
    return f"<div id=filter-info-section>{text}</div>"


PAGES = [
    (
        "a?pageNumber=1",
        count("99") + FEATURED_REVIEWS_HTML + review("Fetched again later", "old"),
    ),
    (
        "a?pageNumber=2",
        FEATURED_REVIEWS_HTML
        + review("", '\n"Good", she said\r\nand left\\\n')
        + review("Twin", "") * 2,
    ),
    (
        "a?pageNumber=11",
        FEATURED_REVIEWS_HTML
        + review("Paired wrongly", "x")
        + "<a class=review-title-content>extra</a>",
    ),
    (
        "a?pageNumber=1",
        count("5")
        + count("2,471 ratings | <b>1,020</b>\xa0reviews 3.5")
        + FEATURED_REVIEWS_HTML
        + review("Ana", "ok"),
    ),
    ("b?pageNumber=1", count("0 reviews")),
    ("c?pageNumber=1", count("no number, ,1")),
    ("d?pageNumber=1", count("30")),
    ("d?pageNumber=1", None),
    ("e?pageNumber=1", "<span class=a-profile-name>only one</span>"),
]


@pytest.fixture(scope="module")
def awkward(tables):
    return tables(
        product_pages=[
            {"page_id": i, "url": url, "html": html}
            for i, (url, html) in enumerate(PAGES)
        ]
    )


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse_expected_fields(html):
    root = [parse(html)]
    return [
        texts(find(root, "span", "a-profile-name"))[2:],
        [text.strip("\n") for text in texts(find(root, "a", "review-title-content"))],
        texts(find(root, "i", "review-rating"))[2:],
        [
            text.strip("\n")
            for text in texts(find(root, "span", data_hook="review-body"))
        ],
    ]


def latest(data_dir):
    return (
        read_pandas(data_dir, "product_pages")
        .sort_values("page_id")
        .drop_duplicates("url", keep="last")
    )


def test_audit_counts_fields_for_every_fetch(spark, folder):
    fetched_pages = read_pandas(folder, "product_pages")
    field_counts = {
        page.page_id: list(map(len, parse_expected_fields(page.html)))
        for page in fetched_pages.itertuples()
    }
    expected = [
        (page_id, *counts, len(set(counts)) == 1)
        for page_id, counts in field_counts.items()
    ]
    assert_same(pages.product_page_audit(spark, folder), expected)


def test_export_zips_fields_of_aligned_pages(spark, folder):
    reviews = []
    for page in latest(folder).itertuples():
        field_lists = parse_expected_fields(page.html)
        if len(set(map(len, field_lists))) == 1:
            reviews += [
                (page.page_id, position, *fields)
                for position, fields in enumerate(zip(*field_lists), start=1)
            ]
    assert_same(
        pages.product_reviews_export(spark, folder),
        [(i, *row) for i, row in enumerate(reviews)],
    )


def test_rerun_overwrites_export_and_reports_misaligned_pages(
    spark, awkward, warehouse
):
    for _ in range(2):
        pages.export_reviews(read_table(spark, awkward, "product_pages"), warehouse)
    assert warehouse.read("product_reviews").count() == 4
    assert rows(warehouse.read("misaligned_pages")) == [(2, 1, 2, 1, 1, False)]


def test_manifest_lists_all_product_pages(spark, folder):
    latest_pages, expected = latest(folder), []
    for page in latest_pages[
        latest_pages.url.str.endswith("pageNumber=1")
    ].itertuples():
        tokens = " ".join(
            texts(find([parse(page.html)], id="filter-info-section"))[-1:]
        ).split()
        for n_reviews in [
            int(token.replace(",", ""))
            for token in tokens
            if re.fullmatch(r"\d+(,\d+)*", token)
        ][-1:]:
            urls = {
                page_number: f"{page.url[:-1]}{page_number}"
                for page_number in range(1, max(math.ceil(n_reviews / 10), 1) + 1)
            }
            expected += [
                (url, page_number, n_reviews, url in set(latest_pages.url))
                for page_number, url in urls.items()
            ]
    assert_same(pages.product_page_manifest(spark, folder), expected)
