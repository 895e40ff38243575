"""Parse Markdown into blocks, along with their enclosing lists and block quotes.

Follows CommonMark's block parsing rules, extended with pipe tables. This is the only step that cannot use
built-in Spark expressions, because parsing a line depends on the blocks left open by earlier lines.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tillstone.session import register_pickle_by_value

_BLOCKS_SCHEMA = (
    "array<struct<kind string, level int, label string, body string, continued int, "
    "containers array<struct<tag string, item_no int, number int>>>>"
)

_LIST_ITEM = re.compile(r"(?:([0-9]{1,9})[.)]|[-*+])(?=[ \t]|\Z)")
_THEMATIC_BREAK = re.compile(r"([-*_])(?:[ \t]*\1){2,}[ \t]*\Z")
_FENCE = re.compile(r"(`{3,}(?!.*`)|~{3,})[ \t]*(\S*)")
_HEADING = re.compile(r"(#{1,6})([ \t].*)?\Z")
_SETEXT_UNDERLINE = re.compile(r"(?:=+|-+)[ \t]*\Z")
_TABLE_DELIMITER_ROW = re.compile(
    r"(?=.*\|)\|?[ \t]*:?-+:?[ \t]*(?:\|[ \t]*:?-+:?[ \t]*)*(?:\|[ \t]*)?\Z"
)
_LINK_DEFINITION = re.compile(r"\[([^\[\]]+)\]:[ \t]*(\S.*)")


def parse_blocks(markdown: Column | str) -> Column:
    """Parse Markdown into an array of blocks in document order. Null input yields an empty array.

    A block's ``kind`` is heading, paragraph, code, table, rule, definition (a link reference), or 'empty' for
    a container without content. ``label`` is the code language or link label. ``containers`` lists the enclosing
    list items and block quotes, outermost first; the first ``continued`` are shared with the previous block.
    """
    register_pickle_by_value()
    return_type = DataType.fromDDL(_BLOCKS_SCHEMA)
    arrow_type = to_arrow_type(return_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_BlockParser(text or "").rows() for text in texts.to_pylist()], arrow_type
        )

    return F.arrow_udf(parse_batch, return_type)(markdown)


class _Container(NamedTuple):
    tag: str
    item_no: int | None = None
    number: int | None = None
    marker: str = ">"
    indent: int = 0


@dataclass
class _Block:
    kind: str
    lines: list[str]
    continued: int
    containers: list[_Container]
    level: int | None = None
    label: str | None = None
    fence: str = ""
    indent: int = 4


class _LineCursor:
    """A cursor that consumes a line's leading markers and indentation. Tab stops are four columns apart."""

    def __init__(self, line: str):
        self.rest, self.column = line, 0

    @property
    def text(self) -> str:
        return self.rest.lstrip(" \t")

    @property
    def indent(self) -> int:
        return (
            len(
                (
                    " " * (self.column % 4) + self.rest.removesuffix(self.text)
                ).expandtabs(4)
            )
            - self.column % 4
        )

    def skip(self, columns: int) -> None:
        for _ in range(columns):
            self.rest = (
                " " * (3 - self.column % 4) if self.rest[:1] == "\t" else ""
            ) + self.rest[1:]
            self.column += 1

    def skip_quote(self) -> bool:
        if is_quote := self.indent < 4 and self.text.startswith(">"):
            self.skip(self.indent + 1)
            self.skip(min(self.indent, 1))
        return is_quote


class _BlockParser:
    """Line-by-line Markdown block parser. ``_growing`` is the open block that the next line may continue."""

    def __init__(self, text: str):
        self._blocks: list[_Block] = []
        self._open: list[_Container] = []
        self._growing: _Block | None = None
        for line in re.sub("\r\n?", "\n", text).removesuffix("\n").split("\n"):
            self._read(_LineCursor(line))

    def rows(self) -> list[tuple]:
        return [
            (
                b.kind,
                b.level,
                b.label,
                "\n".join(b.lines),
                b.continued,
                [c[:3] for c in b.containers],
            )
            for b in self._blocks
        ]

    def _read(self, line: _LineCursor) -> None:
        depth = self._continued(line)
        open_block = self._growing
        kind = open_block.kind if open_block and depth == len(self._open) else None
        if kind == "code" and (open_block.fence or line.indent >= 4 or not line.text):
            fence = open_block.fence
            if (
                fence
                and line.indent < 4
                and re.fullmatch(rf"{fence}+[ \t]*", line.text)
            ):
                self._growing = None
            else:
                line.skip(min(line.indent, open_block.indent))
                open_block.lines.append(line.rest)
            return

        new_containers = self._entered(line, depth, interrupts=kind == "paragraph")
        if (
            open_block
            and open_block.kind != "code"
            and not new_containers
            and self._extended(open_block, line, kind)
        ):
            return
        self._open[depth:], self._growing = new_containers, None
        if line.text or new_containers:
            self._begin(line, depth)

    def _continued(self, line: _LineCursor) -> int:
        """Consume the prefixes of the open containers and return how many of them the line continues."""
        for depth, container in enumerate(self._open):
            if container.item_no and (line.indent >= container.indent or not line.text):
                line.skip(min(line.indent, container.indent))
            elif container.item_no or not line.skip_quote():
                return depth
        return len(self._open)

    def _entered(
        self, line: _LineCursor, depth: int, interrupts: bool
    ) -> list[_Container]:
        """Consume new block quote and list item markers and return the containers they open."""
        new_containers: list[_Container] = []
        while line.indent < 4:
            if line.skip_quote():
                new_containers.append(_Container("blockquote"))
                continue
            item, start_column = _LIST_ITEM.match(line.text), line.column
            if not item or _THEMATIC_BREAK.match(line.text):
                break
            number = item[1] and int(item[1])
            if (
                interrupts
                and not new_containers
                and (number not in (None, 1) or not line.text[item.end() :].strip())
            ):
                break
            line.skip(line.indent + item.end())
            padding = line.indent if line.text and line.indent <= 4 else 1
            siblings = (
                []
                if new_containers
                else [
                    c for c in self._open[depth : depth + 1] if c.marker == item[0][-1]
                ]
            )
            item_no = siblings[0].item_no + 1 if siblings else 1
            tag = "ul" if number is None else "ol"
            new_containers.append(
                _Container(
                    tag,
                    item_no,
                    number,
                    item[0][-1],
                    line.column + padding - start_column,
                )
            )
            line.skip(min(line.indent, padding))
        return new_containers

    def _extended(self, block: _Block, line: _LineCursor, kind: str | None) -> bool:
        """Try to continue a paragraph or table with the line, and return whether the line was consumed.

        ``kind`` is None if the line does not continue all of the block's containers.
        """
        text, is_indented = line.text, line.indent >= 4
        if kind == "paragraph" and not is_indented and _SETEXT_UNDERLINE.match(text):
            block.kind, block.level, self._growing = (
                "heading",
                1 if text[0] == "=" else 2,
                None,
            )
        elif (
            kind == "paragraph"
            and not is_indented
            and _TABLE_DELIMITER_ROW.match(text)
            and _count_cells(text) == _count_cells(block.lines[-1])
        ):
            if len(block.lines) > 1:
                self._add("table", [block.lines.pop()], len(self._open), grows=True)
            self._growing.kind = "table"
            self._growing.lines.append(text)
        elif not text or (
            not is_indented
            and any(regex.match(text) for regex in (_HEADING, _FENCE, _THEMATIC_BREAK))
        ):
            return False
        elif block.kind == "paragraph" or (kind and not is_indented):
            block.lines.append(text)
        else:
            return False
        return True

    def _begin(self, line: _LineCursor, depth: int) -> None:
        if not line.text:
            self._add("empty", [], depth)
        elif line.indent >= 4:
            line.skip(4)
            self._add("code", [line.rest], depth, grows=True)
        elif match := _HEADING.match(line.text):
            title = re.sub(r"[ \t]#+\Z", "", (match[2] or "").rstrip(" \t"))
            self._add("heading", [title], depth, level=len(match[1]))
        elif match := _FENCE.match(line.text):
            self._add(
                "code",
                [],
                depth,
                grows=True,
                fence=match[1],
                label=match[2],
                indent=line.indent,
            )
        elif _THEMATIC_BREAK.match(line.text):
            self._add("rule", [], depth)
        elif match := _LINK_DEFINITION.match(line.text):
            self._add("definition", [match[2]], depth, label=match[1])
        else:
            self._add("paragraph", [line.text], depth, grows=True)

    def _add(
        self,
        kind: str,
        lines: list[str],
        depth: int,
        grows: bool = False,
        **block_fields: object,
    ) -> None:
        self._blocks.append(
            _Block(kind, lines, depth, list(self._open), **block_fields)
        )
        self._growing = self._blocks[-1] if grows else None


def _count_cells(row: str) -> int:
    return len(re.split(r"(?<!\\)\|", row.strip().removeprefix("|").removesuffix("|")))
