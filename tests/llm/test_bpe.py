import hashlib
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpulse.llm import bpe, queries
from tests.llm.corpus import (
    frame,
    kept_clashes,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


def make_tiktoken_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def test_rank_queue_finds_lowest_rank_across_all_levels():
    rng = random.Random(1)
    queue = bpe.RankQueue(300_000)
    for step in range(6000):
        if queue.buckets and (step > 3000 or rng.random() < 0.2):
            assert queue.lowest() == min(queue.buckets)
            queue.remove(rng.choice([min(queue.buckets), *queue.buckets]))
        elif step <= 3000:
            queue.add(
                rng.choice([0, 63, 64, 4096, 299_999, rng.randrange(300_000)]), [step]
            )
    assert len(queue.levels) == 4 and not any(map(any, queue.levels))


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.lists(st.text("ab", min_size=1, max_size=40)),
)
def test_merges_match_tiktoken_even_if_long_tokens_rank_first(tokens, texts):
    byte_tokens = [bytes([byte]) for byte in range(256)]
    ranks = {
        token: rank
        for rank, token in enumerate([*byte_tokens, *map(str.encode, tokens)])
    }
    ids, offsets = bpe.Encoder(ranks).merge([text.encode() for text in texts])
    merged = [ids[start:end].tolist() for start, end in pairwise(offsets)]
    assert merged == list(map(make_tiktoken_encoder(ranks, ".+"), texts))


@pytest.mark.parametrize("memo_bytes", [0, 3000, 10**6])
def test_memoization_does_not_change_token_ids(ranks, memo_bytes, monkeypatch):
    monkeypatch.setattr(bpe, "_MEMO_BYTES", memo_bytes)
    encoder = bpe.Encoder(ranks)
    reference_encode = make_tiktoken_encoder(ranks)
    for text in [
        generate_text(1),
        "",
        generate_text(2),
        generate_text(1),
        generate_text(3, 500),
        generate_text(2),
    ]:
        assert encoder.encode(pa.array([text])).to_pylist() == [reference_encode(text)]


def test_recent_unicode_letters_and_digits_split_like_tiktoken(ranks):
    chars = regex.findall(r"[\p{L}\p{N}\s]", "".join(map(chr, range(0x110000))))
    texts = [f"é{char}'s ²{char}{char}'ll" for char in chars if not char.isalnum()]
    assert len(texts) > 25
    encoded = bpe.Encoder(ranks).encode(pa.array(texts)).to_pylist()
    assert encoded == list(map(make_tiktoken_encoder(ranks), texts))


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, ranks):
    texts = [
        None,
        "",
        " ",
        "it's  42\n\n ok\t",
        "<|endoftext|>",
        "naïve 東京 🙂\0\x1c\x85\xa0 x",
    ]
    texts += [
        "a" * 30_001,
        generate_text(1, 3000).replace(" ", ""),
        generate_text(2, 200_000),
        "same",
        "same",
    ]
    fragments = [
        *" " * 6,
        *"\n\t\x85\xa0\u1680\u2003\u3000\x1f\x7f£€",
        "a",
        "é",
        "'s",
        "'",
        "1",
        "²",
        ".",
    ]
    texts += [
        "".join(random.Random(seed).choices(fragments, k=30)) for seed in range(500)
    ]
    docs = with_conflicting_columns(
        frame(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    rows = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    reference_encode = make_tiktoken_encoder(ranks)
    assert [row.token_ids for row in rows] == [
        reference_encode(text or "") for text in texts
    ]
    assert [row.decoded for row in rows] == [(text or "").encode() for text in texts]
    assert all(map(kept_clashes, rows))
    assert bpe.decode(bpe.encode(frame(spark, []), ranks), ranks).collect() == []


def test_unknown_ids_decode_to_null(spark, ranks):
    token_id_lists = [None, [None], [-1], [64, len(ranks) + 7], [], [64, 65]]
    decoded = bpe.decode(
        frame(spark, zip(token_id_lists), "token_ids array<int>"), ranks
    ).collect()
    assert [row.decoded for row in decoded] == [None, None, None, None, b"", b"ab"]


def test_vocabulary_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="256"):
        bpe.encode(frame(spark, []), {b"a": 0})


def test_round_trip_digests_match_reference_on_sample_data(spark, sample_dir, ranks):
    reference_encode = make_tiktoken_encoder(ranks)
    expected = set()
    for doc in queries.read_table(spark, sample_dir).collect():
        ids = reference_encode(doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.add(
            (doc.doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert (
        set(map(tuple, queries.bpe_round_trip(spark, sample_dir).collect())) == expected
    )
