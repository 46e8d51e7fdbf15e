"""Tokenize HTML into tags and text in linear time.

The standard library's parser rescans the rest of a page at every unterminated tag, so one malformed page
can stall a task. Here, as in a browser, an unterminated tag or comment consumes the rest of the page.
"""

import re
from collections.abc import Iterator
from html import unescape

START, END, DATA = range(3)

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<ends>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<rest>(?:[^=>]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?"""
)

# Raw text elements, in which only the matching end tag is parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}

# Truncate to eight digits: that already exceeds any code point, and Python refuses to parse thousands of digits.
_DECIMAL_REFERENCE_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")


def iter_markup_events(html: str) -> Iterator[tuple[int, str, dict[str, str]]]:
    """Yield (event type, lowercase tag name or decoded text, start tag attributes) for each token.

    Comments, declarations and the contents of script, style, textarea and title elements are skipped.
    """
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        if pos < match.start():
            yield DATA, _decode_entities(html[pos : match.start()]), {}
        pos = match.end()
        if not match["tag"]:
            continue
        tag, raw_attrs = match["tag"].lower(), match["rest"]
        if not match["ends"]:
            yield START, tag, {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
            }
        if (
            match["ends"]
            or raw_attrs == "/"
            or raw_attrs.endswith((" /", '"/', "'/", "\n/", "\t/"))
        ):
            yield END, tag, {}
        elif tag in _RAW_TEXT_END_PATTERNS:
            end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            pos = end_match.start() if end_match else len(html)
    if pos < len(html):
        yield DATA, _decode_entities(html[pos:]), {}


def _decode_entities(text: str) -> str:
    return (
        unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )
