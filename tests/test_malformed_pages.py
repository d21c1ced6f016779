"""Pages with markup that no browser minds; all of it is made up for the test."""

import pytest

from listwright.functions.html import parse


@pytest.mark.parametrize("page, texts", [
    ("<body>a<![foo[bar]]>b<p>c</body>", ["a", "b", "c"]),
    ("<p>a < b</p><p>foo</x>bar</p>", ["a < b", "foobar"]),
    ("<p>x<!-- c -->y", ["x", "y"]),
    ("<p>text <b cla", ["text "]),
    ("<p>text<!-- cut", ["text"]),
    ("<p>A &am", ["A &am"]),
])
def test_text_nodes(page, texts):
    assert parse(page).all_text() == texts
