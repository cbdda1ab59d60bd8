import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from roadpulse.llm import quality, queries
from tests.llm.corpus import (
    frame,
    kept_clashes,
    generate_text,
    sorted_tuples,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def reference_signals(text):
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text)
    lines = list(filter(word_pattern.search, text.split("\n")))
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for i in range(3)
    }
    counts = (
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        len(words),
        *counts,
        len(repeated),
        len(words) < 50 or 2 * len(repeated) > len(words),
    )


def test_signals_match_reference_on_edge_cases(spark):
    half_repeated = (
        f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"
    )
    texts = [
        None,
        "",
        " \n \n",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "ab c d a bc d",
        "x\r\nx\nx\n\n",
    ]
    texts += [
        "🙂 é\xa0#*$%&|<>",
        half_repeated,
        half_repeated.partition(" ")[2],
        generate_text(3, 49),
        generate_text(3, 50),
        generate_text(4, 60_000),
    ]
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "n_words", "triples"
    )
    rows = quality.check_documents(docs).collect()
    actual = [
        tuple(row[name] for name in (*quality.SIGNALS, "base_failed")) for row in rows
    ]
    assert actual == [reference_signals(text or "") for text in texts]
    assert all(map(kept_clashes, rows))


@pytest.mark.parametrize("max_broadcast_hosts", [0, 100])
def test_rejects_host_only_with_sufficient_evidence(spark, max_broadcast_hosts):
    hosts = {f"good{n}": (40, 2 + n % 3) for n in range(20)} | {
        "spam": (40, 36),
        "tiny": (3, 2),
    }
    rows = [
        (n, "junk" if n < n_bad else generate_text(n), host)
        for host, (n_docs, n_bad) in (hosts | {None: (40, 39)}).items()
        for n in range(n_docs)
    ]
    checked_df = quality.check_documents(
        with_conflicting_columns(frame(spark, rows, DOCUMENTS_SCHEMA), "kept", "host")
    )
    scored_rows = quality.with_host_quality(
        checked_df, col("source"), max_broadcast_hosts=max_broadcast_hosts
    ).collect()
    assert len(scored_rows) == len(rows) and all(map(kept_clashes, scored_rows))
    assert all(
        row.kept == (row.text != "junk" and row.source != "spam") for row in scored_rows
    )
    rates = {row.source: row.host_failure_rate for row in scored_rows}
    assert (
        rates[None] is None
        and 0.05 < rates["good0"] < rates["tiny"] < 0.5 < rates["spam"] < 0.9
    )


def test_estimates_beta_prior_from_host_failures(spark):
    rng = np.random.default_rng(5)
    failures = rng.random((1500, 20)) < rng.beta(2, 8, (1500, 1))
    rows = [
        (host, ["rule"] * failed)
        for host, row in enumerate(failures.tolist())
        for failed in row
    ]
    checked_df = frame(spark, rows, "host int, failed_rules array<string>")
    for host in quality.compute_host_quality(checked_df, col("host")).collect():
        assert host.host_failure_rate == pytest.approx(
            (host.n_failed + 2) / 30, abs=0.015
        )


def test_filter_preserves_columns_and_handles_empty_input(spark):
    rows = [
        (1, generate_text(1), "a"),
        (1, generate_text(1), "a"),
        (2, None, "a"),
        (None, generate_text(2), None),
    ]
    docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "kept", "n_words"
    )
    filtered_df = quality.filter_documents(docs, col("source"))
    assert sorted_tuples(filtered_df.collect()) == sorted_tuples(
        docs.filter("text IS NOT NULL").collect()
    )
    assert (
        quality.filter_documents(
            frame(spark, [], DOCUMENTS_SCHEMA), col("source")
        ).collect()
        == []
    )


def test_extracts_normalized_domains(spark):
    urls = [
        "HTTPS://me@WWW.Example.org:8080/a?b",
        "blog.example.org.",
        " Src7 ",
        "",
        None,
    ]
    domains = frame(spark, zip(urls), "url string").select(
        quality.extract_domain(col("url"))
    )
    assert [d for (d,) in domains.collect()] == [
        "example.org",
        "blog.example.org",
        "src7",
        None,
        None,
    ]


def test_sample_quality_matches_reference_without_python_udfs(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir)
    expected = {doc.doc_id: reference_signals(doc.text) for doc in docs.collect()}
    rows = queries.document_quality(spark, sample_dir).collect()
    assert {row.doc_id: row[1:7] for row in rows} == expected
    assert all(row.kept != row.base_failed for row in rows)
    assert (
        "Python" not in quality.check_documents(docs)._jdf.queryExecution().toString()
    )
