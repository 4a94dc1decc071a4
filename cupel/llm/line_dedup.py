"""Remove boilerplate lines repeated across a site's pages, such as menus, notices and footers.

A line is boilerplate on a host if the fraction of that host's pages containing it exceeds a
threshold. The same line is kept on hosts where it is rare. Lines are stripped of surrounding
whitespace and compared by a 64-bit hash, and only those hashes are counted and shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cupel.functions.columns import ColumnOrName
from cupel.llm.columns import unique_column_name, expand_struct
from cupel.llm.skew import skew_aware_lookup
from cupel.llm.workers import apply_text_udf
from cupel.scratch import stage

# Captures the host of a URL: after the scheme and any credentials, before any port.
HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)"
)

BOILERPLATE_RATIO = 0.05
# On a host with few pages every line exceeds the ratio, so also require a minimum page count.
MIN_PAGES = 3


def extract_host(url: ColumnOrName) -> Column:
    """Return the URL's lowercase host without a trailing dot, or null if it has no host."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST_PATTERN, 1)), F.lit("."))
    return F.nullif(host, F.lit(""))


def _hash_line(line: str) -> int:
    """Hash the stripped line to a signed 64-bit integer that fits Spark's long type."""
    return xxh3_64_intdigest(line.strip()) - (1 << 63)


_BLANK_LINE_HASH = _hash_line("")


def _distinct_line_hashes(text: str) -> list[int]:
    return list(set(map(_hash_line, set(text.split("\n")))) - {_BLANK_LINE_HASH})


def _remove_boilerplate(
    text: str, boilerplate: list[int] | None
) -> tuple[str, int, int]:
    """Return the cleaned text and the original and dropped line counts, excluding blank lines."""
    boilerplate_hashes = set(boilerplate or ())
    paragraphs, n_lines, n_dropped = [], 0, 0
    for paragraph in text.split("\n\n"):
        clean_lines = []
        for line in paragraph.split("\n"):
            line_hash = _hash_line(line)
            n_lines += line_hash != _BLANK_LINE_HASH
            if line_hash in boilerplate_hashes:
                n_dropped += 1
            else:
                clean_lines.append(line)
        if clean_lines:
            paragraphs.append("\n".join(clean_lines))
    return "\n\n".join(paragraphs), n_lines, n_dropped


def _find_boilerplate_by_host(
    pages: DataFrame, ratio: float, min_pages: int
) -> DataFrame:
    """Build a lookup table of each host's page count and boilerplate line hashes.

    Expects `host` and `text` columns. The size of a host's hash list is bounded by its average
    lines per page divided by `ratio`, regardless of its page count.
    """
    page_counts = stage(pages.groupBy("host").agg(F.count("*").alias("host_pages")))
    line_hashes = apply_text_udf(pages, _distinct_line_hashes, "array<long>", "text")
    # explode_outer prevents Spark from evaluating the UDF a second time to filter out empty pages.
    frequent_lines = (
        pages.filter(F.col("host").isNotNull())
        .select("host", F.explode_outer(line_hashes).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("line").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
    )
    page_count_lookup = page_counts.select("host", "host_pages", "host_pages").toDF(
        "key", "load", "value"
    )
    boilerplate = (
        skew_aware_lookup(
            frequent_lines, "host", page_count_lookup, "host_pages", spread_by="line"
        )
        .filter(F.col("line_pages") / F.col("host_pages") > ratio)
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )
    return stage(
        page_counts.join(boilerplate, "host", "left").toDF("key", "load", "value")
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    *,
    ratio: float = BOILERPLATE_RATIO,
    min_pages: int = MIN_PAGES,
    id_column: str = "page_id",
    host_column: str = "host",
    text_column: str = "text",
) -> DataFrame:
    """Add `clean_text`, `n_lines` and `n_dropped` to every page. The texts are scanned twice.

    A line is dropped, regardless of position, if it appears on more than `ratio` of its host's
    pages and on at least `min_pages` of them. Lines count once per page, and every row counts as a
    page, including duplicate and empty ones. Blank lines are neither counted nor dropped, except
    that a paragraph's separator is removed when all its lines are.

    Pages with a null host keep their text, and null text becomes an empty string. Long pages are
    never truncated, and empty input returns no rows. Existing columns are preserved unless they
    share a name with one of the three output columns.
    """
    if not 0 <= ratio <= 1 or min_pages < 1:
        raise ValueError(
            "the ratio must lie between 0 and 1, and min_pages be at least 1"
        )
    texts = pages.select(host_column, text_column).toDF("host", "text")
    boilerplate_lookup = _find_boilerplate_by_host(texts, ratio, min_pages)
    boilerplate_column = unique_column_name(pages, "boilerplate")
    pages = skew_aware_lookup(
        pages, host_column, boilerplate_lookup, boilerplate_column, spread_by=id_column
    )
    result_schema = "clean_text string, n_lines long, n_dropped long"
    cleaned = apply_text_udf(
        pages, _remove_boilerplate, result_schema, text_column, boilerplate_column
    )
    return expand_struct(pages, cleaned).drop(boilerplate_column)
