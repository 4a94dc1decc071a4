"""Visible text extraction from HTML pages.

`tree` builds the element tree and infers omitted optional tags, `style` and `selectors` determine
which elements are visible, and `layout` renders them as lines of text.
"""

from pyspark.sql import DataFrame

from cupel.llm.columns import expand_struct
from cupel.llm.html.layout import render
from cupel.llm.workers import apply_text_udf


def extract_text(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's `title` and all its visible `text`, without a shuffle.

    Block elements start new lines; blank lines separate paragraphs, headings, lists and tables.
    List items get markers and indentation, and table cells are aligned in columns. Boilerplate
    removal is left to `line_dedup`.

    Malformed HTML never raises: null or empty input yields empty text, plain text is treated as a
    page without tags, and a truncated page yields the content up to the truncation. `title` is
    null if the page has none. Rows are rendered independently, so duplicates are preserved. There
    is no page length limit, and an empty DataFrame produces an empty result. Existing `title` and
    `text` columns are overwritten; all other columns are preserved.
    """
    rendered = apply_text_udf(
        pages_df, render, "title string, text string", html_column
    )
    return expand_struct(pages_df, rendered)
