"""Tests that boilerplate lines are removed exactly when they appear on enough distinct sites."""

from collections import defaultdict

from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import to_multiset, rows, disable_broadcast_joins
from wardhouse.llm.boilerplate import remove_boilerplate

DOC_SCHEMA = "doc_id bigint, text string, source string"


def brute_force_remove_boilerplate(docs, min_sites):
    sites_by_line = defaultdict(set)
    texts_by_line = defaultdict(set)
    for _, text, site in docs:
        for line in (text or "").split("\n"):
            if line.strip() and site is not None:
                sites_by_line[line.strip()].add(site)
                texts_by_line[line.strip()].add(text)
    boilerplate = {
        line
        for line in sites_by_line
        if len(sites_by_line[line]) >= min_sites and len(texts_by_line[line]) > 1
    }
    for doc_id, text, _ in docs:
        lines = (text or "").split("\n")
        content_lines = [line for line in lines if line.strip() not in boilerplate]
        yield doc_id, text and "\n".join(content_lines), len(lines) - len(content_lines)


def test_threshold_counts_distinct_sites_not_occurrences(spark):
    docs = [
        (n, f"cookies\nstory {n}\n\nown footer\n cookies \r", "hot") for n in range(100)
    ]
    docs += [
        (100, "cookies", "b"),
        (101, "two sites\ncookies", "c"),
        (101, "two sites\n", "b"),
    ]
    docs += [
        (None, "two sites\ncookies", None),
        *[(*row, "odd") for row in make_edge_case_rows()],
    ]
    input_df = documents(spark, docs, DOC_SCHEMA)
    cleaned_df = remove_boilerplate(input_df, min_sites=3)
    assert sorted(cleaned_df.columns) == sorted(input_df.columns)
    actual = rows(cleaned_df, "doc_id", "text", "n_lines_removed")
    assert actual == to_multiset(brute_force_remove_boilerplate(docs, 3))
    assert actual[0, "story 0\n\nown footer", 2] == actual[None, "two sites", 1] == 1


def test_syndicated_article_only_loses_lines_shared_with_other_texts(spark):
    docs = [(n, "headline\nstory\ncookies", f"site {n}") for n in range(9)]
    cleaned_df = remove_boilerplate(
        documents(spark, [*docs, (9, "cookies\nown", "site 0")], DOC_SCHEMA)
    )
    assert rows(cleaned_df, "text") == to_multiset(
        [("headline\nstory",)] * 9 + [("own",)]
    )


def test_result_is_exact_near_threshold_with_low_precision_sketches(spark):
    site_counts = [20, *range(290, 311), 900]
    docs = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site {site}",
        )
        for site in range(900)
    ]
    with disable_broadcast_joins(spark):
        cleaned_df = remove_boilerplate(
            documents(spark, docs, DOC_SCHEMA), min_sites=300, precision=7
        )
        assert rows(cleaned_df, "doc_id", "text", "n_lines_removed") == to_multiset(
            brute_force_remove_boilerplate(docs, 300)
        )


def test_empty_input_returns_no_rows(spark):
    assert not remove_boilerplate(documents(spark, [], DOC_SCHEMA)).collect()
