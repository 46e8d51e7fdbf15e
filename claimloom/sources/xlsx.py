"""Streaming .xlsx parser that reads cells row by row without loading a whole worksheet into memory.

This module is pickled by value and shipped to the executors, so it must not import from claimloom.
"""

import io
import posixpath
import re
from collections.abc import Iterator
from functools import cached_property
from xml.etree.ElementTree import Element, fromstring, iterparse
from zipfile import ZipFile

# OOXML escape sequence for characters that are invalid in XML.
_ESCAPE = re.compile("_x([0-9A-Fa-f]{4})_")

# Maps each cell type to its value kind. Error cells, such as #N/A, have no entry.
_CELL_TYPES = {
    "n": "number",
    "d": "date",
    "s": "text",
    "str": "text",
    "inlineStr": "text",
    "b": "text",
}

# A (kind, raw value) pair, or None for an empty cell.
Cell = tuple[str, str] | None


class Workbook:
    """Workbook reader. ``sheet_names`` is in tab order, and ``from_1904`` indicates the 1904 date system."""

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        workbook_path = dict(self._relations("").values())["officeDocument"]
        root = fromstring(self._archive.read(workbook_path))
        self._parts = self._relations(workbook_path)
        self._sheets = root.findall("{*}sheets/{*}sheet")
        self.sheet_names = [_unescape(sheet.get("name")) for sheet in self._sheets]
        self.from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in root.findall("{*}workbookPr")
        )

    def rows(self, sheet_index: int) -> Iterator[tuple[int, list[Cell]]]:
        """Yield the row number and cells, starting at column A, for each non-empty row of a worksheet."""
        (relationship_id,) = (
            value
            for name, value in self._sheets[sheet_index].attrib.items()
            if name.endswith("}id")
        )
        row_number = 0
        for row in self._elements(self._parts[relationship_id][1], "sheetData", "row"):
            row_number, cells, column = int(row.get("r", row_number + 1)), {}, -1
            for cell in row.findall("{*}c"):
                column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                if value := self._value(cell):
                    cells[column] = value
            if cells:
                yield row_number, [
                    cells.get(column) for column in range(max(cells) + 1)
                ]

    def _value(self, cell: Element) -> Cell:
        cell_type = cell.get("t", "n")
        value = cell.findtext("{*}v")
        if cell_type == "inlineStr":
            value = "".join(map(_extract_text, cell.findall("{*}is")))
        elif value and cell_type == "s":
            value = self._shared_texts[int(value)]
        elif value and cell_type == "b":
            value = "FALSE" if value in ("0", "false") else "TRUE"
        elif value:
            value = _unescape(value)
        return (
            (_CELL_TYPES[cell_type], value)
            if value and cell_type in _CELL_TYPES
            else None
        )

    @cached_property
    def _shared_texts(self) -> list[str]:
        return [
            _extract_text(item)
            for item in self._elements(
                dict(self._parts.values())["sharedStrings"], "sst", "si"
            )
        ]

    def _relations(self, part: str) -> dict[str, tuple[str, str]]:
        """Return the relationships of ``part`` as a mapping from id to (type, target path)."""
        directory, name = posixpath.split(part)
        relationships = {}
        for relationship in fromstring(
            self._archive.read(posixpath.join(directory, "_rels", f"{name}.rels"))
        ):
            path = posixpath.normpath(
                posixpath.join(directory, relationship.get("Target"))
            ).lstrip("/")
            relationships[relationship.get("Id")] = (
                posixpath.basename(relationship.get("Type")),
                path,
            )
        return relationships

    def _elements(self, part: str, parent_tag: str, tag: str) -> Iterator[Element]:
        """Stream the ``tag`` elements of ``part``, discarding each after use to limit memory usage."""
        with self._archive.open(part) as stream:
            for event, element in iterparse(stream, ("start", "end")):
                local_name = element.tag.rpartition("}")[2]
                if event == "start" and local_name == parent_tag:
                    parent = element
                elif event == "end" and local_name == tag:
                    yield element
                    parent.clear()


def _extract_text(item: Element) -> str:
    """Extract plain text or concatenated rich text runs, excluding phonetic hints."""
    return _unescape(
        "".join(
            node.text or ""
            for node in [*item.findall("{*}t"), *item.findall("{*}r/{*}t")]
        )
    )


def _unescape(text: str) -> str:
    if "_x" not in text:
        return text
    code_units = _ESCAPE.sub(lambda match: chr(int(match[1], 16)), text)
    return code_units.encode("utf-16-le", "surrogatepass").decode(
        "utf-16-le", "replace"
    )


def _column_index(cell_ref: str) -> int:
    column_number = 0
    for letter in cell_ref.rstrip("0123456789").upper():
        column_number = 26 * column_number + ord(letter) - ord("A") + 1
    return column_number - 1
