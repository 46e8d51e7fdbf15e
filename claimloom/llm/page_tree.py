"""Parse possibly malformed HTML into a flattened tree of elements and text blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from itertools import takewhile

from claimloom.llm.markup import END, START, iter_markup_events

# Block-level elements start a new text block. All other elements are treated as inline.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
# Elements with no content or end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is excluded from text extraction.
SKIPPED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
# Elements and ARIA roles that contain boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Words in a class or id that indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts breadcrumb breadcrumbs comment commentlist comments footer "
    "masthead nav navbar navigation newsletter pagination popup promo sidebar sponsored subscribe widget".split()
)
# These indicate boilerplate only as the last non-layout word: 'share-buttons' matches, 'share-price' does not.
AMBIGUOUS_BOILERPLATE_NAMES = frozenset(
    "advertising banner consent cookie cookies header menu modal notice related replies reply share social "
    "sponsor".split()
)
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container content icons inner item items left links list main "
    "message panel posts primary right section stories text tools top wrap wrapper".split()
)
# Words after a qualifier describe an element's contents or topic, not its role: 'has-comments', 'tag-social'.
QUALIFIERS = frozenset("category has no tag with without".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Maps a start tag to the open elements it implicitly closes. Block elements also close an open paragraph.
_IMPLIED_END_TAGS = {"a": {"a"}, "dd": {"dd", "dt"}, "dt": {"dd", "dt"}, "li": {"li"}}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}}

_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

TEXT_TAG = "#text"


class BoilerplateHint(IntEnum):
    """How an element was flagged as boilerplate: by class, id or itemprop (NAMED), or by tag or role (DECLARED)."""

    NONE = 0
    NAMED = 1
    DECLARED = 2


@dataclass(slots=True)
class Node:
    """An element, or a text block if the tag is ``TEXT_TAG``. Counts initially exclude descendants."""

    tag: str
    parent: int
    hint: BoilerplateHint = BoilerplateHint.NONE
    header: bool = False
    article: bool = False
    in_article: bool = False
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the page's nodes in document order, starting with the body. Inline tags such as ``<b>`` add no node."""
    builder = _TreeBuilder()
    for event_type, value, attributes in iter_markup_events(html):
        if event_type == START:
            builder.start_tag(value, attributes)
        elif event_type == END:
            builder.end_tag(value)
        else:
            builder.add_text(value)
    builder.end_block()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", -1)]
        # Stack of open elements: (tag, index of the node that receives its text, is_skipped, in_link).
        self._open = [("body", 0, False, False)]
        self._open_tags = Counter()
        self._article_has_paragraph = False
        self._parts = []
        self._link_chars = 0
        self._links = 0

    def start_tag(self, tag: str, attributes: dict[str, str]):
        if tag in ("html", "head", "body"):
            return
        is_block = tag in BLOCK_TAGS
        tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
        while (
            (open_tag := self._open[-1][0]) in tags_to_close
            or open_tag == "p"
            and is_block
            and tag != "br"
        ):
            self._end_element()
        _, node_idx, is_skipped, in_link = self._open[-1]
        if is_block and not is_skipped:
            self.end_block()
        if tag in VOID_TAGS:
            return
        if tag == "p" and self._open_tags["article"] == 1:
            self._article_has_paragraph = True
        elif not self._open_tags["article"]:
            self._article_has_paragraph = False
        # Classes inside <pre> are only used for syntax highlighting.
        boilerplate_words = (
            _find_boilerplate_words(tag, attributes)
            if attributes and not self._open_tags["pre"]
            else set()
        )
        hint = self._hint(tag, attributes, boilerplate_words)
        is_skipped = (
            is_skipped
            or tag in SKIPPED_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
            or bool(hint)
            and not is_block
        )
        if is_block and not is_skipped:
            node_tag = "main" if attributes.get("role") == "main" else tag
            is_header = tag == "header" or boilerplate_words == {"header"}
            is_article = tag == "article" or attributes.get("itemprop") == "articleBody"
            self.nodes.append(
                Node(
                    node_tag,
                    node_idx,
                    hint,
                    is_header,
                    is_article,
                    self._open_tags["article"] > 0,
                )
            )
            node_idx = len(self.nodes) - 1
        self._links += tag == "a" and not is_skipped
        # Formatting tags are often unclosed or misnested, and must not close the surrounding blocks.
        if is_block or is_skipped or tag == "a":
            self._open.append(
                (
                    tag,
                    node_idx,
                    is_skipped,
                    in_link or tag == "a" and "href" in attributes,
                )
            )
            self._open_tags[tag] += 1

    def end_tag(self, tag: str):
        if self._open_tags[tag]:
            while self._end_element() != tag:
                pass

    def add_text(self, data: str):
        _, _, is_skipped, in_link = self._open[-1]
        if not is_skipped:
            self._parts.append(data)
            if in_link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self):
        """Flush the text buffered since the last block boundary into a text node."""
        if self._parts and (text := " ".join("".join(self._parts).split())):
            link_stats = {
                "link_chars": min(self._link_chars, len(text)),
                "tags": self._links,
                "links": self._links,
            }
            self.nodes.append(
                Node(
                    TEXT_TAG,
                    self._open[-1][1],
                    text=text,
                    chars=len(text),
                    **link_stats,
                )
            )
        self._parts, self._link_chars, self._links = [], 0, 0

    def _hint(
        self, tag: str, attributes: dict[str, str], boilerplate_words: set[str]
    ) -> BoilerplateHint:
        """Return the boilerplate hint. An article nested in another article's text counts as a comment or teaser."""
        if (
            tag in BOILERPLATE_TAGS
            or attributes.get("role") in BOILERPLATE_ROLES
            or tag == "article"
            and self._article_has_paragraph
        ):
            return BoilerplateHint.DECLARED
        return BoilerplateHint.NAMED if boilerplate_words else BoilerplateHint.NONE

    def _end_element(self) -> str:
        tag, _, is_skipped, _ = self._open[-1]
        if tag in BLOCK_TAGS and not is_skipped:
            self.end_block()
        self._open.pop()
        self._open_tags[tag] -= 1
        return tag


def _find_boilerplate_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Find boilerplate words in class, itemprop and id. Skip heading ids, which usually derive from the text."""
    keys = ("class", "itemprop") if tag in HEADING_TAGS else ("class", "itemprop", "id")
    matches = set()
    for name in (name for key in keys for name in attributes.get(key, "").split()):
        words = list(
            takewhile(
                lambda word: word not in QUALIFIERS,
                map(str.lower, _NAME_WORD_PATTERN.findall(name)),
            )
        )
        last_non_layout = [word for word in words if word not in LAYOUT_WORDS][-1:]
        matches |= BOILERPLATE_NAMES.intersection(
            words
        ) | AMBIGUOUS_BOILERPLATE_NAMES.intersection(last_non_layout)
    return matches


def _is_hidden(attributes: dict[str, str]) -> bool:
    style_match = _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or style_match is not None
    )
