import corpus_pipeline
from roadpulse.llm import bpe
from tests.llm.corpus import (
    frame,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Synthetic test address.
EMAIL_ADDRESS = "someone@example.org"


def test_applies_every_stage_to_edge_case_rows(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n)} {EMAIL_ADDRESS}", "en", "big" if n % 9 else "small", 0)
        for n in range(90)
    ]
    rows += [
        rows[1],
        (100, generate_text(2) + " more", "en", "big", 0),
        (None, generate_text(-1), None, None, None),
    ]
    rows += [
        (101, None, None, "big", None),
        (102, "", "en", "big", 0),
        (103, "ha " * 99, "en", "big", 0),
    ]
    docs = with_conflicting_columns(
        frame(spark, rows, DOCUMENTS_SCHEMA), "kept", "topic", "replaced", "probability"
    )
    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns and all(map(kept_clashes, docs.collect()))
        stage(spark, docs, "unused").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(docs.collect())
    filtered, deduplicated, pseudonymized, mixed, _ = stage_outputs
    assert len(filtered) == 93 and len(deduplicated) == len(pseudonymized) == 91
    assert {row.doc_id for row in deduplicated} == {*range(90), None}
    assert all(
        EMAIL_ADDRESS not in row.text and row.n_chars in (None, len(row.text))
        for row in pseudonymized
    )
    assert 35 < len(mixed) < 75 and sum(row.source == "small" for row in mixed) >= 9
    decoded = bpe.decode(docs, bpe.load_ranks()).select("doc_id", "decoded").collect()
    assert dict(decoded) == {row.doc_id: row.text.encode() for row in mixed}


def test_empty_input_returns_empty_result(spark, tmp_path):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == ["doc_id", "lang", "source", "token_ids", "n_tokens"]
    assert result.collect() == []
