"""The main text of whole made-up pages."""

from __future__ import annotations

import time

import pytest

from cairn.llm.main_text import main_text

SENTENCES = "This sentence belongs to the article and says something about it. " * 5
ARTICLE = f"<h1>A title</h1><p>{SENTENCES}</p><ul><li>one item</li><li>another item</li></ul><p>It ends here.</p>"
TEXT = "\n\n".join(["A title", SENTENCES.strip(), "one item", "another item", "It ends here."])


@pytest.mark.parametrize("wrapper", [
    '<div class="layout has-sidebar">', '<div class="content-sidebar-wrap">', '<div class="elementor-widget-wrap">',
    '<div id="sidebar-wrap">', '<form id="aspnetForm" action="/">', "<div>"])
def test_wrappers_dont_hide_the_article_in_them(wrapper):
    end = wrapper[1:].split()[0].strip(">")
    page = (f'<html><body><div class="site-header">Our site</div><nav><a href="/">Home</a></nav>{wrapper}<article>{ARTICLE}</article>'
            f'<aside>Something else.</aside></{end}><div class="footer">Imprint</div></body></html>')
    assert main_text(page) == TEXT


def test_page_without_an_article_element_keeps_its_lists():
    items = "".join(f"<li>{i} g of ingredient {i}</li>" for i in range(2, 30))
    page = (f'<body><ul class="menu"><li><a href="/">Home</a></li></ul><h1>Soup</h1><p>This is easy to make.</p><ul>{items}</ul>'
            "<p>Boil it for an hour.</p><footer>Imprint</footer></body>")
    text = main_text(page)
    assert text.startswith("Soup\n\nThis is easy") and text.endswith("Boil it for an hour.") and text.count(" g of ") == 28


def test_comments_stay_out_though_each_is_an_article():
    page = (f'<body><article>{ARTICLE}</article><div class="comments"><article class="post"><p>{SENTENCES}</p></article></div></body>')
    assert main_text(page) == TEXT


def test_long_pages_take_linear_time():
    page = "<body><div>" + "<p>Some words in a row.</p><p>word text</p><div class=ad>Buy it</div>" * 5000 + "</div></body>"
    start = time.process_time()
    text = main_text(page)
    assert text.count("Some words") == 5000 and "Buy" not in text
    assert time.process_time() - start < 5  # minutes when every search goes through all blocks
