"""Layout-preserving text extraction from HTML. Pages are independent, so no shuffle is needed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import bounded_slices
from skyledger.llm.columns import pack_columns, text_or_empty, unpack_columns
from skyledger.llm.html_layout import render_text
from skyledger.llm.html_tree import build_tree

_SLICE_BYTES = 4 * 1024**2
_RENDERED_PAGE_TYPE = pa.struct({"title": pa.string(), "text": pa.string()})


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of a page."""
    root, title = build_tree(html)
    return title, render_text(root)


def _render_pages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        for row_slice in bounded_slices(pc.binary_length(pages), _SLICE_BYTES):
            yield pa.array(
                [render_page(html) for html in pages[row_slice].to_pylist()],
                _RENDERED_PAGE_TYPE,
            )


def extract_text(pages: DataFrame, *, html_column: str = "html") -> DataFrame:
    """Add each page's ``title`` (null if it has none) and all its visible ``text``.

    Block elements get their own lines, with a blank line around paragraphs, headings, lists and
    tables. List items get markers and indentation, and table cells are aligned in columns. Content
    a browser would not show is omitted: scripts, styles, templates, closed dialogs and details, and
    elements hidden by an attribute, inline style or earlier CSS rule for a tag, class or ID.

    Null or empty HTML produces empty text. Malformed markup of any length or depth is repaired
    without raising. Duplicate rows get the same text, and empty input produces empty output.
    """
    render_udf = F.arrow_udf(_render_pages, "title string, text string")
    rendered = pack_columns(
        pages, page=render_udf(F.make_valid_utf8(text_or_empty(html_column)))
    )
    return unpack_columns(rendered, title="page.title", text="page.text")
