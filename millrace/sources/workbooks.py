"""Read a directory tree of xlsx workbooks into one DataFrame. Workbooks are read in parallel and streamed by row."""

from __future__ import annotations

import functools
import io
import itertools
import posixpath
import re
import zipfile
from collections.abc import Iterator, Mapping
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from millrace.functions.scalars import quote_identifier
from millrace.operators.cleaning import remove_whitespace
from millrace.sources.files import discover_files

_BATCH_ROWS = 10_000
_CHUNK_BYTES = 16 * 1024
# xlsx escapes characters that are invalid in XML as _xHHHH_.
_ESCAPED_CHARACTER = re.compile(r"_x([0-9A-Fa-f]{4})_")


def read_workbooks(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    pattern: str | None = None,
) -> DataFrame:
    """Read the first sheet of every ``.xlsx`` file under ``folder`` whose name contains a match for ``pattern``.

    ``columns`` maps each output column to a regex for its header, which is matched with whitespace
    removed. Cells are returned as strings; missing cells and columns are null. ``file_path`` and
    ``sheet_row`` (1 for the first row after the header) record the original order.
    """
    column_names = ["file_path", "sheet_row", *columns]
    arrow_types = [pa.string(), pa.int64(), *(pa.string() for _ in columns)]
    header_patterns = list(columns.values())

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (path.as_py(), *row)
            for batch in batches
            for path, content in zip(batch["file_path"], batch["file_bytes"])
            for row in _iter_selected_cells(content.as_py(), header_patterns)
        )
        while chunk := list(itertools.islice(rows, _BATCH_ROWS)):
            yield pa.record_batch(
                [
                    pa.array(values, dtype)
                    for values, dtype in zip(zip(*chunk), arrow_types)
                ],
                column_names,
            )

    schema = ", ".join(
        [
            "file_path string, sheet_row long",
            *(f"{quote_identifier(name)} string" for name in columns),
        ]
    )
    # Skip names starting with a tilde, which are lock files for open workbooks.
    return discover_files(spark, folder, "[^~]*.xlsx", pattern).mapInArrow(
        parse_batches, schema
    )


def _iter_selected_cells(content: bytes, header_patterns: list[str]) -> Iterator[tuple]:
    """Yield each data row's number and its values in the columns matching ``header_patterns``."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        rows = _iter_sheet_rows(archive)
        header_row_no, header_cells = next(rows, (0, {}))
        header_names = {
            col_no: remove_whitespace(text) for col_no, text in header_cells.items()
        }
        selected_cols = [
            next(
                (
                    col_no
                    for col_no, name in header_names.items()
                    if re.fullmatch(pattern, name)
                ),
                None,
            )
            for pattern in header_patterns
        ]
        next_row_no = 1
        for row_no, cells in rows:
            for missing_row_no in range(next_row_no, row_no - header_row_no):
                yield missing_row_no, *(None for _ in selected_cols)
            yield row_no - header_row_no, *map(cells.get, selected_cols)
            next_row_no = row_no - header_row_no + 1


def _iter_sheet_rows(archive: zipfile.ZipFile) -> Iterator[tuple[int, dict[int, str]]]:
    """Yield each stored row of the first sheet as its row number and its cells keyed by column number."""
    shared_strings = []
    if "xl/sharedStrings.xml" in archive.namelist():
        shared_strings = [
            _extract_text(item)
            for item in _iter_children(archive, "xl/sharedStrings.xml", "{*}sst")
        ]
    row_no = 0
    get_column_number = functools.cache(_column_number)
    for row in _iter_children(
        archive, _get_first_sheet_path(archive), "{*}worksheet/{*}sheetData"
    ):
        row_no = int(row.get("r", row_no + 1))
        cells, col_no = {}, 0
        for cell in row:
            col_no = (
                get_column_number(cell.get("r", "").rstrip("0123456789")) or col_no + 1
            )
            for child in cell:
                if len(child):
                    cells[col_no] = _extract_text(child)
                elif child.tag.endswith("}v") and child.text is not None:
                    cells[col_no] = (
                        shared_strings[int(child.text)]
                        if cell.get("t") == "s"
                        else child.text
                    )
        yield row_no, cells


def _get_first_sheet_path(archive: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).find(
        "{*}sheets/{*}sheet"
    )
    rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = next(rel.get("Target") for rel in relationships if rel.get("Id") == rel_id)
    return posixpath.join("/xl", target).lstrip("/")


def _iter_children(
    archive: zipfile.ZipFile, member: str, parent_path: str
) -> Iterator[ElementTree.Element]:
    """Incrementally parse an XML archive member, yielding the children of ``parent_path`` and then releasing them."""
    builder = ElementTree.TreeBuilder()
    document = builder.start("document", {})
    parser = ElementTree.XMLParser(target=builder)
    with archive.open(member) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            for parent in document.iterfind(parent_path):
                yield from parent[:-1]
                del parent[:-1]
    parser.close()
    yield from document.iterfind(f"{parent_path}/*")


def _extract_text(item: ElementTree.Element) -> str:
    """Return the unescaped text of a string item, stored as either plain text or rich text runs."""
    if len(item) == 1 and not len(item[0]):
        text = item[0].text or ""
    else:
        text = "".join(
            run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
        )
    return (
        _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _column_number(letters: str) -> int:
    """Convert column letters to a one-based column number, e.g. ``'AB'`` to 28."""
    return sum(
        (ord(letter) - ord("A") + 1) * 26**exponent
        for exponent, letter in enumerate(reversed(letters))
    )
