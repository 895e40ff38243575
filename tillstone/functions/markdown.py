"""Render Markdown blocks from ``parse_blocks`` as HTML or plain text using Spark regex functions.

Supported inline syntax: code spans, images, inline and reference links, autolinks, bold, italics, escapes
and entities. Raw HTML in the source is escaped, not passed through.
"""

import json
from collections.abc import Callable
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstone.functions.binding import let
from tillstone.functions.text import escape_html, replace_matches, trim_ascii

_CODE_SPAN = r"(?<!`)(`++)(?s:.+?)(?<!`)\1(?!`)"
_REFERENCE = r"\[[^\[\]]++\](?:\[[^\[\]]*+\])?+(?!\()"

# The patterns below apply to HTML-escaped text.
_LABEL = r"(?:[^\[\]]++|\[[^\[\]]*+\](?!\())*+"
_IN_PARENTHESES = r"\((?:[^()]++|\([^()]*+\))*+\)"
_AUTOLINK = r"&lt;((?i:https?|mailto):[^\s]+?)&gt;"

# Spans with literal content: code spans, escaped characters, images, link targets and autolinks.
_LITERAL_SPAN = rf"{_CODE_SPAN}|\\(?:&\w++;|\p{{Punct}})|(?:!\[{_LABEL})?\]{_IN_PARENTHESES}|{_AUTOLINK}"

# Brackets inside an image or link target, excluding its own delimiters.
_INNER_BRACKETS = {
    "(": r"(?<!\])\(",
    ")": r"\)(?!\z)",
    "[": r"(?<!\A!)\[",
    "]": r"\](?!\()",
}

_LINK_TARGET = r"\((?:&lt;)?([^)]*?)(?:&gt;)?(?: +(?:&quot;|')([^)]*)(?:&quot;|'))?\)"

# A link target must be relative or use an allowlisted scheme. Entities could hide a scheme, so only those
# produced by ``escape_and_mask_literals`` are allowed where one could appear.
_INTERNAL_ENTITY = "&(?:#38|#40|#41|#42|#91|#93|#95|#124|quot|gt);"
_SAFE_URL_LOOKAHEAD = (
    rf"(?=\((?:&lt;)?+(?:(?i:https?|mailto):|(?:{_INTERNAL_ENTITY}|[^:&/?#)])*+[/?#)]))"
)

_STRONG = (
    r"\*\*(?=[^\s*])((?:(?!\s\*\*\S)[^\n])+?)(?<=\S)\*\*(?!\*)",
    "<strong>$1</strong>",
)
_INLINE_RULES = (
    (r"!\[([^\]]*+)\]" + _LINK_TARGET, '<img alt="$1" src="$2" title="$3">'),
    (
        rf"\[({_LABEL})\]" + _SAFE_URL_LOOKAHEAD + _LINK_TARGET,
        '<a href="$2" title="$3">$1</a>',
    ),
    (' title=""', ""),
    (r"\*\*\*(?=[^\s*])([^\n]+?)(?<=\S)\*\*\*", "<strong><em>$1</em></strong>"),
    # Applied twice to handle nested bold text.
    _STRONG,
    _STRONG,
    (r"__(?<!\w__)(?=[^\s_])([^\n]+?)(?<=\S)__(?!\w)", "<strong>$1</strong>"),
    (
        r"\*(?=[^\s*])([^*\n]++)(?<=\S)\*|_(?<!\w_)(?=\S)([^_\n]++)(?<=\S)_(?!\w)",
        "<em>$1$2</em>",
    ),
)
_ENTITY_NAME = r"(?:#[0-9]{1,7}|#[xX]\p{XDigit}{1,6}|\p{Alnum}++);"


def resolve_references(text: Column, definitions: Column) -> Column:
    """Rewrite reference links and images in inline form, using the first definition with a matching label."""

    def normalize(label: Column) -> Column:
        return F.lower(F.trim(F.regexp_replace(label, r"\s+", " ")))

    def resolve_match(match: Column) -> Column:
        label = normalize(F.regexp_extract(match, r"\[([^\[\]]++)\](?:\[\])?\z", 1))
        target = F.get(
            F.filter(
                definitions, lambda definition: normalize(definition.label) == label
            ),
            0,
        ).body
        inline_link = F.concat(
            F.substring_index(match, "]", 1), F.lit("]("), F.trim(target), F.lit(")")
        )
        return F.coalesce(F.when(match.startswith("["), inline_link), match)

    rewritten = _rewrite_matches(text, rf"{_CODE_SPAN}|\\.|{_REFERENCE}", resolve_match)
    return F.when(F.size(definitions) > 0, rewritten).otherwise(text)


def escape_and_mask_literals(text: Column) -> Column:
    """HTML-escape text, preserving existing entities, and mask markup characters in literal spans as entities."""

    def mask_span(span: Column) -> Column:
        amp_masked = F.replace(span, F.lit("&amp;"), F.lit("&#38;"))
        escaped_char = F.substr(amp_masked, F.lit(2))
        code = F.regexp_replace(
            F.translate(F.btrim(amp_masked, F.lit("`")), "\n", " "),
            r"\A (.*\S.*) \z",
            "$1",
        )
        image_or_target = _swap_entities(amp_masked, "*_|", hide=True)
        for bracket, pattern in _INNER_BRACKETS.items():
            image_or_target = F.regexp_replace(
                image_or_target, pattern, f"&#{ord(bracket)};"
            )
        autolink = F.regexp_replace(
            _swap_entities(amp_masked, "*_|[]", hide=True),
            _AUTOLINK,
            '<a href="$1">$1</a>',
        )
        return (
            F.when(span.startswith("\\&"), escaped_char)
            .when(
                span.startswith("\\"), F.format_string("&#%d;", F.ascii(escaped_char))
            )
            .when(
                span.startswith("`"),
                _concat_parts(
                    "<code>", _swap_entities(code, "*_|[]\\", hide=True), "</code>"
                ),
            )
            .when(span.startswith("&"), autolink)
            .otherwise(image_or_target)
        )

    return F.regexp_replace(
        _rewrite_matches(escape_html(text), _LITERAL_SPAN, mask_span),
        f"&amp;({_ENTITY_NAME})",
        "&$1",
    )


def render_block_html(block: Column, masked_text: Column) -> Column:
    """Render paragraph or heading content, or a whole table, from the output of ``escape_and_mask_literals``."""
    joined_text = F.regexp_replace(
        F.regexp_replace(masked_text, r"(?:  |\\)\n", "<br>"), r" ?\n", " "
    )
    html = F.when(
        block.kind == "table", let(F.split(masked_text, "\n"), _table)
    ).otherwise(trim_ascii(joined_text))
    for pattern, replacement in _INLINE_RULES:
        html = F.regexp_replace(html, pattern, replacement)
    return F.replace(
        _swap_entities(html, "*_|[]()`#\\", hide=False), F.lit("&#38;"), F.lit("&amp;")
    )


def wording(html: Column) -> Column:
    """Convert ``render_block_html`` output to text: strip tags and images, decode entities and collapse whitespace."""
    entities_json = json.dumps(
        {f"&{name}": text for name, text in html5.items() if name.endswith(";")}
    )
    entity_map = F.from_json(F.lit(entities_json), "map<string, string>")

    def decode_entity(entity: Column) -> Column:
        digits = F.regexp_extract(entity, r"\A&#[xX]?(\w+)", 1)
        code = (
            F.when(entity.rlike("(?i)&#x"), F.conv(digits, 16, 10))
            .otherwise(digits)
            .try_cast("int")
        )
        valid_code = F.when(
            code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF), code
        ).otherwise(0xFFFD)
        decoded_char = F.decode(F.unhex(F.lpad(F.hex(valid_code), 8, "0")), "UTF-32")
        return F.when(code.isNotNull(), decoded_char).otherwise(
            F.coalesce(entity_map[entity], entity)
        )

    stripped = F.regexp_replace(
        F.replace(html, F.lit("<br>"), F.lit(" ")), "<[^>]*+>", ""
    )
    return F.trim(
        F.regexp_replace(
            _rewrite_matches(stripped, f"&{_ENTITY_NAME}", decode_entity), r"\s+", " "
        )
    )


def extract_code_text(block: Column) -> Column:
    """Return a code block's text, dropping trailing blank lines from indented code (identified by a null label)."""
    return F.when(
        block.label.isNull(), F.regexp_replace(block.body, r"\n\s*+\z", "")
    ).otherwise(block.body)


def render_code_html(block: Column) -> Column:
    """Render a code block as ``<pre><code>``, with its language as a CSS class."""
    class_attr = F.concat(
        F.lit(' class="language-'),
        escape_html(F.nullif(block.label, F.lit(""))),
        F.lit('"'),
    )
    return _concat_parts(
        "<pre><code",
        class_attr,
        ">",
        escape_html(extract_code_text(block)),
        "</code></pre>",
    )


def wrap_in_containers(html: Column, block: Column, next_block: Column) -> Column:
    """Add opening tags for containers that start at this block and closing tags for those that end at it."""

    def open_tags(container: Column, depth: Column) -> Column:
        start = F.when(
            container.number != 1, F.format_string(' start="%d"', container.number)
        )
        tag = F.when(
            F.coalesce(container.item_no == 1, F.lit(True)),
            _concat_parts("<", container.tag, start, ">"),
        )
        return F.when(
            depth >= block.continued,
            _concat_parts(tag, F.when(container.item_no > 0, "<li>")),
        )

    def close_tags(container: Column, depth: Column) -> Column:
        shared_depth = F.zeroifnull(next_block.continued)
        list_continues = (depth == shared_depth) & (
            F.get(next_block.containers, depth).item_no > 1
        )
        tag = F.when(list_continues, "").otherwise(
            _concat_parts("</", container.tag, ">")
        )
        return F.when(
            depth >= shared_depth,
            _concat_parts(F.when(container.item_no > 0, "</li>"), tag),
        )

    return _concat_parts(
        F.transform(block.containers, open_tags),
        html,
        F.reverse(F.transform(block.containers, close_tags)),
    )


def _rewrite_matches(
    text: Column, pattern: str, rewrite: Callable[[Column], Column]
) -> Column:
    """Replace every match of ``pattern`` with the result of applying ``rewrite`` to it."""

    def rewrite_all(value: Column) -> Column:
        return replace_matches(
            value,
            pattern,
            F.transform(F.regexp_extract_all(value, F.lit(pattern), 0), rewrite),
        )

    return let(text, rewrite_all)


def _swap_entities(text: Column, characters: str, hide: bool) -> Column:
    for character in characters:
        char_and_entity = (F.lit(character), F.lit(f"&#{ord(character)};"))
        text = F.replace(
            text, *(char_and_entity if hide else reversed(char_and_entity))
        )
    return text


def _concat_parts(*parts: Column | str) -> Column:
    """Concatenate string literals, columns and arrays, skipping nulls."""
    return F.concat_ws("", *map(F.lit, parts))


def _table(lines: Column) -> Column:
    def split_cells(line: Column) -> Column:
        return F.split(F.regexp_replace(F.trim(line), r"\A\||\|\z", ""), r"\|")

    def render_row(line: Column, tag: str) -> Column:
        def render_cell(text: Column, delimiter: Column) -> Column:
            align = F.when(delimiter.rlike(":-+:"), ' class="center"').when(
                delimiter.contains("-:"), ' class="right"'
            )
            return _concat_parts(f"<{tag}", align, ">", F.trim(text), f"</{tag}>\n")

        return _concat_parts(
            "<tr>\n",
            F.zip_with(split_cells(line), split_cells(lines[1]), render_cell),
            "</tr>\n",
        )

    body = F.transform(
        F.slice(lines, 3, F.size(lines)), lambda line: render_row(line, "td")
    )
    return _concat_parts(
        "<table>\n<thead>\n",
        render_row(lines[0], "th"),
        "</thead>\n<tbody>\n",
        body,
        "</tbody>\n</table>",
    )
