"""The HTML reader on made-up pages with stray quotes and tags that never end."""

import time

import pytest

from shiftbook.llm import html_dom


def text_of(html):
    nodes = html_dom.read(html)
    return [t.strip() for _, t in sorted((p, t) for n in nodes for p, t in n.texts) if t.strip()]


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("<p>One <a href=/o'neil>link</a> here.</p><p>It isn't lost.</p>", ["One link here.", "It isn't lost."]),
        ("<p class=a\" id=b>First</p><p>Say \"this\"</p>", ["First", "Say \"this\""]),
        ("<p title=\"a > b\">Kept</p>", ["Kept"]),
        ("<p title = 'a > b'>Kept</p>", ["Kept"]),
        ("<p '>Odd</p><p \">Quotes</p>", ["Odd", "Quotes"]),
        ("<p>Seen</p><!-- hidden > this too", ["Seen"]),
        ("<p>Seen</p> and <!-- hidden", ["Seen", "and"]),
        ("<p>Seen</p><script>x > 1; more", ["Seen"]),
        ("<p>a < b</p> c <d", ["a < b", "c <d"]),
        ("", []),
    ],
)
def test_no_text_is_lost(html, texts):
    assert text_of(html) == texts


@pytest.mark.parametrize("piece", ["<p a ", "<p a='", "<p a=\"x ", "<!-", "< ", "<script "])
@pytest.mark.parametrize("end", ["", ">", "<p>end</p>"])
def test_unclosed_tags_take_linear_time(piece, end):
    start = time.monotonic()
    html_dom.read(piece * (1_000_000 // len(piece)) + end)
    assert time.monotonic() - start < 8
