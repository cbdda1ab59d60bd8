"""Document-level and host-level quality filtering.

A host that mostly serves low-quality documents is rejected entirely, since the rules miss some of
them. Raw failure rates are noisy for hosts with few pages, so each rate is first shrunk towards the
corpus rate using a beta prior fitted to all hosts (empirical Bayes). Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    greatest,
    length,
    lit,
    lower,
    md5,
    nullif,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    try_divide,
    unhex,
    when,
)

from roadpulse.llm.plumbing import (
    WORD_PATTERN,
    nest_row,
    unique_column_name,
    unnest_row,
)
from roadpulse.operators.columns import with_columns_no_pushdown
from roadpulse.operators.skew import salted_join
from roadpulse.session import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each broadcast row takes under 100 bytes, regardless of hostname length.
MAX_BROADCAST_HOSTS = 200_000
# Minimum and maximum prior strength, as a pseudo-count of documents per host.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two rules reject a document; all five count against its host."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 2
    mean_word_chars: tuple[int, int] = (3, 12)
    max_host_failure_rate: float = 0.5


def extract_domain(source: Column) -> Column:
    """Extract the lowercase host, without ``www.``, from a URL, bare host or source name."""
    url_host = regexp_extract(
        lower(trim(source)), r"^[a-z]+://(?:[^/?#]*@)?([^/?#]*)", 1
    )
    host = coalesce(nullif(url_host, lit("")), lower(trim(source)))
    return nullif(regexp_replace(host, r"^www\.|\.?(:\d+)?$", ""), lit(""))


def check_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the ``SIGNALS`` computed over the full ``text``, ``failed_rules`` and ``base_failed``.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words``
    counts words in repeated trigrams. Null text has zero words and fails as too short. All rows are
    kept, including duplicates. Input columns with the same names as added ones are overwritten.
    """
    text = coalesce(col("text").cast("string"), lit(""))
    words_col, lines_col, trigrams_col = (
        unique_column_name(docs, name) for name in ("words", "lines", "triples")
    )
    split_exprs = {
        words_col: regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lines_col: F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    signals_df = with_columns_no_pushdown(
        docs.drop(*SIGNALS)
        .withColumns(split_exprs)
        .withColumn(trigrams_col, _sorted_trigrams(col(words_col))),
        n_words=size(words_col).cast("long"),
        word_chars=length(array_join(words_col, "")).cast("long"),
        n_symbols=regexp_count(text, lit(SYMBOL_PATTERN)).cast("long"),
        n_dup_lines=(size(lines_col) - size(array_distinct(lines_col))).cast("long"),
        n_repeat_words=_count_repeated_words(col(trigrams_col)).cast("long"),
    ).drop(words_col, lines_col, trigrams_col)
    n_words, (min_mean_chars, max_mean_chars) = col("n_words"), rules.mean_word_chars
    failures = {
        "too_short": n_words < rules.min_words,
        "repetitive": 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words,
        "symbols": 100 * col("n_symbols") > rules.max_symbols_per_100_words * n_words,
        "repeated_lines": 100 * col("n_dup_lines")
        > rules.max_dup_lines_per_100_words * n_words,
        "word_length": ~col("word_chars").between(
            min_mean_chars * n_words, max_mean_chars * n_words
        ),
    }
    result_exprs = {
        "failed_rules": array_compact(
            array(*(when(failed, name) for name, failed in failures.items()))
        ),
        "base_failed": failures["too_short"] | failures["repetitive"],
    }
    return signals_df.withColumns(result_exprs)


def compute_host_quality(
    checked_docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute counts, a smoothed ``host_failure_rate`` and ``host_rejected`` per non-null ``host``.

    The prior mean is the failure rate of all documents with a host. The prior strength is estimated
    from the overdispersion between hosts (Kleinman's method of moments).
    """
    host_counts = materialize(
        checked_docs.select(
            host.alias("host"), (size("failed_rules") > 0).alias("failed")
        )
        .filter(col("host").isNotNull())
        .groupBy("host")
        .agg(count("*").alias("n_docs"), count_if("failed").alias("n_failed"))
    )
    n_docs = col("n_docs").cast("double")
    n_failed = col("n_failed").cast("double")
    total_docs, dof = F.sum(n_docs), count("*") - 1
    mean = F.sum(n_failed) / total_docs
    chi_squared = try_divide(
        F.sum(n_failed * n_failed / n_docs) - total_docs * mean * mean,
        mean * (1 - mean),
    )
    correlation = try_divide(
        chi_squared - dof, total_docs - F.sum(n_docs * n_docs) / total_docs - dof
    )
    min_strength, max_strength = map(lit, _PRIOR_STRENGTH_BOUNDS)
    strength = greatest(
        1 / greatest(correlation, 1 / (max_strength + 1)) - 1, min_strength
    )
    prior = host_counts.agg(
        struct(mean.alias("mean"), strength.alias("strength"))
    ).scalar()
    smoothed_rate = (n_failed + prior["mean"] * prior["strength"]) / (
        n_docs + prior["strength"]
    )
    host_rates = host_counts.withColumn("host_failure_rate", smoothed_rate)
    return host_rates.withColumn(
        "host_rejected", host_rates.host_failure_rate > rules.max_host_failure_rate
    )


def with_host_quality(
    checked_docs: DataFrame,
    host: Column,
    rules: QualityRules = QualityRules(),
    max_broadcast_hosts: int = MAX_BROADCAST_HOSTS,
) -> DataFrame:
    """Add ``host_failure_rate``, ``host_rejected`` and ``kept`` to checked documents.

    A document is kept unless it fails a base rule or its host is rejected. With no host, its rate
    is null and only the base rules apply. A rate equal to the threshold passes. Duplicate rows are
    each counted, and input columns with the same names as added ones are overwritten. The rows are
    materialized once to shared storage, so drop ``text`` first if it is not needed.
    """
    nested = materialize(
        nest_row(checked_docs, host=host, failed_rules=col("failed_rules"))
    )
    join_key = unhex(md5(col("host").cast("string"))).alias("key")
    host_cols = ("host_failure_rate", "host_rejected")
    host_quality = compute_host_quality(nested, col("host"), rules).select(
        join_key, *host_cols
    )
    keyed = nested.select("row", join_key)
    if host_quality.count() <= max_broadcast_hosts:
        joined = keyed.join(broadcast(host_quality), "key", "left")
    else:
        joined = salted_join(
            keyed, host_quality, ["key"], "left", spread_by=["row.doc_id"]
        )
    joined = joined.fillna({"host_rejected": False})
    should_keep = ~col("row.base_failed") & ~col("host_rejected")
    return unnest_row(joined.withColumn("kept", should_keep), *host_cols, "kept")


def filter_documents(
    docs: DataFrame, host: Column, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``with_host_quality`` marks as ``kept``, with their original columns."""
    nested = nest_row(docs, doc_id=col("doc_id"), text=col("text"), host=host)
    checked_docs = check_documents(nested, rules).drop("text")
    return unnest_row(
        with_host_quality(checked_docs, col("host"), rules).filter("kept")
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return word trigrams with their positions, sorted so that duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("run"), start.alias("at"))

    starts = when(size(words) >= 3, sequence(lit(0), size(words) - 3))
    return sort_array(transform(starts, build_trigram))


def _count_repeated_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, idx: Column) -> Column:
        text = trigram["run"]
        return (text == get(trigrams, idx - 1)["run"]) | (
            text == get(trigrams, idx + 1)["run"]
        )

    word_positions = transform(
        F.filter(trigrams, is_repeated), lambda t: sequence(t["at"], t["at"] + 2)
    )
    return coalesce(array_size(array_distinct(flatten(word_positions))), lit(0))
