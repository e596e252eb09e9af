"""Pages whose markup hides the article from simple rules, made up for the test."""

from __future__ import annotations

import pytest

from sentivol.llm.main_text import main_text

LONG = "The report that was published in the spring is one of the longest that the agency has ever written for the public. " * 2
TEXT = LONG.strip()


@pytest.mark.parametrize("page", [
    f'<article><div class="elementor-widget-container"><h1>Title</h1><p>{LONG}</p></div></article>',
    f'<div class="content-with-sidebar"><h1>Title</h1><p>{LONG}</p><div class="sidebar"><p>{LONG}</p></div></div>',
    f'<div class="post comments-open"><h1>Title</h1><p>{LONG}</p><div class="comments"><p>{LONG}</p></div></div>',
    f'<div class="elementor-widget elementor-widget-heading"><h1>Title</h1></div>'
    f'<div class="elementor-widget elementor-widget-text"><p>{LONG}</p></div>'
    f'<div class="elementor-widget elementor-widget-share"><p>Tell a friend</p></div>',
])
def test_wrappers_named_like_boilerplate_keep_their_article(page):
    assert main_text(page) == f"Title\n{TEXT}"


def test_long_comments_and_notices_stay_out():
    for name in ("comment-body", "cookie-law-info", "sidebar"):
        assert main_text(f'<article><h1>Title</h1><p>{LONG}</p><div class="{name}"><p>{LONG * 4}</p></div></article>') == f"Title\n{TEXT}"


@pytest.mark.parametrize("start", ["<body>", "", "<body><div>"])
def test_an_open_head_ends_where_the_page_begins(start):
    page = f"<html><head><meta charset=utf-8><title>T</title><style>p {{}}</style>{start}<h1>Title</h1><p>{LONG}</p>"
    assert main_text(page) == f"Title\n{TEXT}"
    assert main_text(f"<head><title>T</title>{LONG}") == TEXT
