"""Tokenize HTML into a flat sequence of tags and text, in linear time even for malformed markup."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

# Block-level elements, which break the text flow. All others are treated as inline.
BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Elements that have no end tag, and elements whose content is not readable page text.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_ELEMENTS = frozenset(
    "iframe noscript script style svg template textarea title".split()
)
# Elements that are implicitly closed by a sibling with the same tag name.
OPTIONAL_END_TAG_ELEMENTS = frozenset("dd dt li option p td th tr".split())

# Boilerplate elements, and the keywords that indicate boilerplate in a class, id or role attribute.
BOILERPLATE_ELEMENTS = frozenset(
    "aside button dialog footer form menu nav select".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies footer masthead menu nav navbar navigation newsletter notice popup promo related share sidebar "
    "social sponsored subscribe".split()
)
_PAGE_ROOT_ELEMENTS = frozenset({"html", "body", "main"})
# Layout containers, which names such as "content-sidebar-wrap" can falsely flag as boilerplate.
_LAYOUT_ELEMENTS = frozenset("article div form section table tbody td tr".split())

# Once started, each alternative matches up to its closing delimiter or the end of the page, so nothing is rescanned.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.S,
)
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.I) for name in SKIPPED_ELEMENTS
}
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
_NAME_PATTERN = re.compile(
    r"""(?:^|[\s"'])(?!(?:has|no|with|tag|category)-)([a-z][\w-]*)"""
)


class Token(NamedTuple):
    """A tag (``text`` is None) or the text between two tags.

    ``kind`` is the category for which a weight is learnt; there are fewer than 200 kinds.
    """

    kind: str
    offset: int
    text: str | None
    in_furniture: bool
    breaks_block: bool = False


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, decoding character references and skipping comments, scripts and styles.

    A layout element that contains a headline and most of the page's text is not boilerplate, regardless of its name.
    This is only known at the end of the page, so such pages need a second pass.
    """
    elements = _OpenElements()
    tokens = list(_iter_tokens(html, elements))
    wrapper_offsets = elements.finish()
    return (
        list(_iter_tokens(html, _OpenElements(wrapper_offsets)))
        if wrapper_offsets
        else tokens
    )


def _iter_tokens(html: str, elements: "_OpenElements") -> Iterator[Token]:
    position = 0
    while position < len(html):
        markup = _MARKUP.search(html, position)
        markup_start = markup.start() if markup else len(html)
        if markup_start > position:
            yield elements.text(position, _decode_entities(html[position:markup_start]))
        position = markup.end() if markup else len(html)
        if not markup or not markup[2]:
            continue

        slash = markup[1]
        name = markup[2].lower()
        attributes = markup[3]
        if name in SKIPPED_ELEMENTS:
            if not slash and not attributes.endswith("/"):
                position = _END_TAG_PATTERNS[name].search(html, position).end()
            continue
        is_boilerplate = (
            elements.close(name)
            if slash
            else elements.open(name, attributes, markup_start)
        )
        is_block = name in BLOCK_ELEMENTS
        kind = (
            "<furniture>"
            if is_boilerplate
            else f"<{slash}{name}>" if is_block else "<inline>"
        )
        yield Token(kind, markup_start, None, is_boilerplate, is_block)
        if name == "br":
            yield elements.text(markup_start, " ")


def _decode_entities(text: str) -> str:
    # Truncate numeric references: Python rejects integers with thousands of digits, and code points have at most seven.
    return (
        unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))
        if "&" in text
        else text
    )


class _OpenElements:
    """The stack of open elements. Those starting at ``wrapper_offsets`` are not classified as boilerplate.

    Each entry holds the tag name, nearest block element, boilerplate flag, offset and length of the preceding text.
    """

    def __init__(self, wrapper_offsets: Collection[int] = ()) -> None:
        self._stack = [("", "body", False, 0, 0)]
        self._open: Counter[str] = Counter()
        self._wrappers = wrapper_offsets
        self._text_length, self._last_headline = 0, -1
        self._headed_furniture: dict[int, int] = {}

    @property
    def in_furniture(self) -> bool:
        return self._stack[-1][2]

    def text(self, offset: int, text: str) -> Token:
        _, block, is_boilerplate, _, _ = self._stack[-1]
        self._text_length += len(text.strip())
        return Token(
            "furniture" if is_boilerplate else "link" if self._open["a"] else block,
            offset,
            text,
            is_boilerplate,
        )

    def open(self, name: str, attributes: str, offset: int) -> bool:
        """Open an element and return whether it is boilerplate or nested in boilerplate."""
        if self._stack[-1][1] == "p" and name in BLOCK_ELEMENTS:
            self.close("p")
        if name in OPTIONAL_END_TAG_ELEMENTS and name in self._stack[-1][:2]:
            self.close(name)
        if name == "h1":
            self._last_headline = offset
        is_boilerplate = self.in_furniture or (
            offset not in self._wrappers and self._is_furniture(name, attributes)
        )
        # Some sites wrap the whole page in a form, so root elements such as main reset the boilerplate flag.
        is_boilerplate = is_boilerplate and name not in _PAGE_ROOT_ELEMENTS
        if name not in VOID_ELEMENTS:
            block = name if name in BLOCK_ELEMENTS else self._stack[-1][1]
            self._stack.append((name, block, is_boilerplate, offset, self._text_length))
            self._open[name] += 1
        return is_boilerplate

    def close(self, name: str) -> bool:
        """Close an element and any unclosed descendants, and return whether it was boilerplate."""
        closed_name = None
        is_boilerplate = self.in_furniture
        while self._open[name] and closed_name != name:
            closed_name, _, is_boilerplate, offset, preceding_text_length = (
                self._stack.pop()
            )
            self._open[closed_name] -= 1
            if (
                is_boilerplate
                and offset < self._last_headline
                and closed_name in _LAYOUT_ELEMENTS
            ):
                self._headed_furniture[offset] = (
                    self._text_length - preceding_text_length
                )
        return is_boilerplate

    def finish(self) -> set[int]:
        """Close all open elements and return the offsets of layout wrappers misclassified as boilerplate."""
        while len(self._stack) > 1:
            self.close(self._stack[-1][0])
        return {
            offset
            for offset, length in self._headed_furniture.items()
            if 2 * length > self._text_length
        }

    def _is_furniture(self, name: str, attributes: str) -> bool:
        if name in BOILERPLATE_ELEMENTS or (
            name == "header" and not self._open["article"]
        ):
            return True
        names = (
            match
            for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes.lower())
            for match in _NAME_PATTERN.findall(value)
        )
        return any(
            not BOILERPLATE_NAMES.isdisjoint(re.split("[^a-z]+", match))
            for match in names
        )
