from collections import Counter

from cupel.llm import queries
from cupel.llm.html.layout import render
from cupel.llm.line_dedup import (
    BOILERPLATE_RATIO,
    MIN_PAGES,
    drop_boilerplate_lines,
    extract_host,
)
from cupel.sources.literals import create_literal_df
from tests.helpers import assert_rows
from tests.llm.rows import (
    assert_columns_preserved,
    read_source_rows,
    with_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, host string, text string"


def run_line_dedup(spark, pages, **options):
    result_df = drop_boilerplate_lines(
        create_literal_df(spark, pages, PAGES_SCHEMA), **options
    )
    return result_df.select("page_id", "clean_text", "n_lines", "n_dropped")


def test_drops_boilerplate_lines_per_host(spark):
    pages = [
        (1, "a", "Menu\n\nfirst\nHalf\n\nMenu\nend"),
        (2, "a", "  Menu \r\nsecond\nHalf"),
        (3, "a", "Menu"),
        (4, "a", "echo\necho\necho\n\n\n"),
        (5, "b", "Menu\nfifth"),
        (6, "b", "sixth"),
    ]
    expected = [
        (1, "first\nHalf\n\nend", 5, 2),
        (2, "second\nHalf", 3, 1),
        (3, "", 1, 1),
        (4, "echo\necho\necho\n\n\n", 3, 0),
        (5, "Menu\nfifth", 2, 0),
        (6, "sixth", 1, 0),
    ]
    assert_rows(run_line_dedup(spark, pages, ratio=0.5, min_pages=2), expected)


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {number}" for number in range(100_000))
    pages = [
        *[(1, None, "no site")] * 3,
        *[(None, "a", "repeated")] * 3,
        *[(2, "a", None), (3, "a", ""), (4, "lonely", "only page")],
        *[(page_id, "long", f"{long_text}\nown {page_id}") for page_id in (5, 6, 7)],
    ]
    expected = [
        *[(1, "no site", 1, 0)] * 3,
        *[(None, "", 1, 1)] * 3,
        *[(2, "", 0, 0), (3, "", 0, 0), (4, "only page", 1, 0)],
        *[(page_id, f"own {page_id}", 100_001, 100_000) for page_id in (5, 6, 7)],
    ]
    assert_rows(run_line_dedup(spark, pages), expected)


def test_empty_input_and_conflicting_columns(spark):
    assert run_line_dedup(spark, []).collect() == []
    pages_df = with_conflicting_columns(
        create_literal_df(spark, [(1, "a", "x")], PAGES_SCHEMA)
    )
    assert_columns_preserved(drop_boilerplate_lines(pages_df))


def test_extracts_host_from_url(spark):
    # The credentials are fake.
    expected_hosts = {
        "https://WWW.Example.org./a?b=//c": "www.example.org",
        "ftp://user:secret@example.org:21": "example.org",
        "//example.org#x@y": "example.org",
        "http://[2001:db8::1]:80/": "[2001:db8::1]",
        "/only/a/path": None,
        "file:///home": None,
        None: None,
    }
    urls_df = create_literal_df(spark, [(url,) for url in expected_hosts], "url string")
    assert_rows(urls_df.select("url", extract_host("url")), expected_hosts.items())


def test_query_matches_python_reference(spark, source_dir):
    pages = {
        page_id: (
            url and url.split("/")[2],
            list(filter(None, render(html or "")[1].split("\n"))),
        )
        for page_id, url, html in read_source_rows(
            source_dir, "pages", "page_id", "url", "html"
        )
    }
    pages_per_host = Counter(host for host, _ in pages.values())
    pages_per_line = Counter(
        (host, line) for host, lines in pages.values() for line in set(lines) if host
    )
    boilerplate = {
        (host, line)
        for (host, line), count in pages_per_line.items()
        if count >= MIN_PAGES and count / pages_per_host[host] > BOILERPLATE_RATIO
    }
    result = queries.pages_without_boilerplate(spark, source_dir).collect()
    assert boilerplate and len(result) == len(pages)
    for row in result:
        host, lines = pages[row.page_id]
        clean_lines = [line for line in lines if (host, line) not in boilerplate]
        assert list(filter(None, row.clean_text.split("\n"))) == clean_lines
        assert (row.host, row.n_lines, row.n_dropped) == (
            host,
            len(lines),
            len(lines) - len(clean_lines),
        )
