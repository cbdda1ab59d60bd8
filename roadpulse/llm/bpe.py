"""Byte-level byte-pair encoding (BPE) and decoding with a given table of merge ranks.

Text is split into pre-tokens by a regex. Within each, the lowest-ranked adjacent pair is merged,
leftmost first, until no pair is in the vocabulary. Candidate merges are held in a bucket queue, so
the cost per byte is about the same for a one-megabyte pre-token as for a single word.
"""

import base64
import os
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from roadpulse.llm.arrays import (
    binary_array,
    slice_by_size,
    flatten_bytes,
    list_array,
    list_offsets,
    lengths_to_offsets,
    run_start_mask,
)
from roadpulse.llm.plumbing import apply_in_slices, sanitize_utf8

# Pre-tokenization pattern used with the byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Size limit of each worker's word-to-ids cache. Frequent words appear early and are never evicted.
_MEMO_BYTES = 16 << 20
_SLICE_BYTES = 2 << 20
_MERGE_BATCH_SIZE = 1 << 16
_NONE = -1


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load ranks from ``<base64 token> <rank>`` lines, by default from ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as file:
        entries = (line.split() for line in file if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in entries}


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Tokenize the full ``text`` of each row into a ``token_ids`` column, without a shuffle.

    Null or empty text yields no ids. Special-token strings are encoded as ordinary text.
    All rows are preserved, including duplicates. An existing ``token_ids`` column is overwritten.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    # Workers reuse a broadcast value across tasks, so the encoder stored in it keeps its cache.
    worker_state = docs.sparkSession.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode_texts(texts: pa.Array) -> pa.Array:
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = Encoder(worker_state.value["ranks"])
        return worker_state.value["encoder"].encode(texts)

    token_ids = apply_in_slices(
        encode_texts, sanitize_utf8(), "array<int>", _SLICE_BYTES
    )
    return docs.withColumn("token_ids", token_ids)


def decode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which may end mid-character.

    The result is null if the list is null or contains a null or out-of-vocabulary id. All rows
    are preserved. An existing ``decoded`` column is overwritten.
    """
    token_by_rank = {rank: token for token, rank in ranks.items()}
    vocab = pa.array(
        [token_by_rank.get(rank) for rank in range(max(token_by_rank) + 2)],
        pa.large_binary(),
    )
    unknown_id = len(vocab) - 1

    def decode_id_lists(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        row_offsets = list_offsets(id_lists)
        tokens = vocab.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
        data, byte_offsets = flatten_bytes(tokens)
        n_unknown = np.diff(
            lengths_to_offsets(np.asarray(tokens.is_null()))[row_offsets]
        )
        is_decodable = np.asarray(id_lists.is_valid()) & (n_unknown == 0)
        return pc.if_else(
            is_decodable, binary_array(data, byte_offsets[row_offsets]), None
        )

    return docs.withColumn(
        "decoded", apply_in_slices(decode_id_lists, col("token_ids"), "binary")
    )


class RankQueue:
    """Bucket queue of positions keyed by rank, indexed by a hierarchical bitmap of 64-bit words.

    Finding the lowest rank takes one find-first-set per level: three for 262,144 ranks.
    """

    def __init__(self, n_ranks: int):
        self.buckets: dict[int, list[int]] = {}
        self.levels = [[0] * ((n_ranks + 63) >> 6)]
        while len(self.levels[-1]) > 1:
            self.levels.append([0] * ((len(self.levels[-1]) + 63) >> 6))

    def add(self, rank: int, positions: list[int]) -> None:
        """Create the bucket for ``rank`` with the given positions."""
        self.buckets[rank] = positions
        for words in self.levels:
            words[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def lowest(self) -> int:
        """Return the lowest rank that has a bucket."""
        rank = 0
        for words in reversed(self.levels):
            word = words[rank]
            rank = (rank << 6) + (word & -word).bit_length() - 1
        return rank

    def remove(self, rank: int) -> None:
        """Remove the bucket for ``rank``."""
        del self.buckets[rank]
        for words in self.levels:
            words[rank >> 6] ^= 1 << (rank & 63)
            rank >>= 6
            if words[rank]:
                break


class Encoder:
    """Per-worker BPE encoder that caches token ids by word and merges only on a cache miss."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.n_ranks = max(ranks.values()) + 1
        self.byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pair_ranks = np.array(
            [ranks.get(pair.to_bytes(2), _NONE) for pair in range(1 << 16)]
        )
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.words = self.packed_ids = pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, deduplicating the words between safe split points."""
        data, offsets = flatten_bytes(texts)
        split_offsets = _find_safe_splits(data, offsets)
        words = binary_array(data, split_offsets).dictionary_encode()
        packed_ids = self._packed_ids_of(words.dictionary)
        id_bytes, id_offsets = flatten_bytes(packed_ids.take(words.indices))
        return list_array(
            id_bytes.view(np.int32),
            id_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )

    def merge(self, pre_tokens: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply BPE merges using one shared queue; return flat ids and per-pre-token offsets.

        Each pre-token is a linked list of tokens indexed by start byte; ``after`` is negative at
        the end of a pre-token. ``merge_ranks`` holds the rank of each token merged with the next.
        """
        text = b"".join(pre_tokens)
        offsets = lengths_to_offsets(list(map(len, pre_tokens)))
        data = np.frombuffer(text, np.uint8).astype(np.int32)
        starts = offsets[:-1]
        ends = offsets[1:]
        after = np.arange(1, len(data) + 1)
        before = np.arange(-1, len(data) - 1)
        token_ids, merge_ranks = (
            self.byte_ranks[data],
            self.pair_ranks[data << 8 | np.roll(data, -1)],
        )
        before[starts], after[ends - 1], merge_ranks[ends - 1] = _NONE, -ends, _NONE
        for pre_token, start, end in zip(pre_tokens, starts.tolist(), ends.tolist()):
            if pre_token in self.ranks:
                token_ids[start:end] = merge_ranks[start:end] = _NONE
                token_ids[start] = self.ranks[pre_token]
        rank_order = np.argsort(merge_ranks, kind="stable")[
            np.count_nonzero(merge_ranks == _NONE) :
        ]
        run_starts = np.flatnonzero(run_start_mask(merge_ranks[rank_order]))
        positions = rank_order.tolist()
        queue = RankQueue(self.n_ranks)
        for run_start, end in pairwise([*run_starts.tolist(), len(positions)]):
            queue.add(int(merge_ranks[positions[run_start]]), positions[run_start:end])
        merge_state = (
            values.tolist() for values in (token_ids, merge_ranks, before, after)
        )
        token_ids = np.array(self._drain(queue, text, *merge_state), np.int32)
        return (
            token_ids[token_ids != _NONE],
            lengths_to_offsets(token_ids != _NONE)[offsets],
        )

    def _drain(
        self,
        queue: RankQueue,
        text: bytes,
        token_ids: list,
        merge_ranks: list,
        before: list,
        after: list,
    ) -> list:
        """Merge until the queue is empty, using ``merge_ranks`` to skip stale entries."""
        buckets = queue.buckets
        get_rank = self.ranks.get
        sorted_bucket_ranks = set()
        while buckets:
            rank = min_rank = queue.lowest()
            bucket = buckets[rank]
            # Sort once: merges only create longer pairs, so a bucket cannot grow while draining.
            if rank not in sorted_bucket_ranks:
                bucket.sort(reverse=True)
                sorted_bucket_ranks.add(rank)
            while bucket and min_rank == rank:
                start = bucket.pop()
                if merge_ranks[start] != rank:
                    continue
                right = after[start]
                end = after[start] = after[right]
                token_ids[start] = rank
                token_ids[right] = merge_ranks[right] = merge_ranks[start] = _NONE
                if end > 0:
                    before[end] = start
                for left in (before[start], start):
                    if left >= 0 and (middle := after[left]) > 0:
                        new_rank = merge_ranks[left] = get_rank(
                            text[left : abs(after[middle])], _NONE
                        )
                        if new_rank in buckets:
                            buckets[new_rank].append(left)
                        elif new_rank != _NONE:
                            queue.add(new_rank, [left])
                            min_rank = min(min_rank, new_rank)
            if not bucket:
                queue.remove(rank)
                sorted_bucket_ranks.remove(rank)
        return token_ids

    def _packed_ids_of(self, words: pa.Array) -> pa.Array:
        """Return packed ids of distinct words, cached in flat arrays to avoid per-word objects."""
        word_indices = pc.index_in(self.words, words)
        cache_indices = np.full(len(words), _NONE)
        cache_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
            word_indices.is_valid()
        )
        new_words = words.filter(cache_indices == _NONE)
        id_chunks = [self.packed_ids]
        cache_indices[cache_indices == _NONE] = len(self.words) + np.arange(
            len(new_words)
        )
        for batch_slice in slice_by_size(
            pc.binary_length(new_words).to_numpy(), _MERGE_BATCH_SIZE
        ):
            pre_tokens = self._pre_tokens(new_words[batch_slice].cast(pa.string()))
            ids, id_offsets = self.merge(
                [piece.encode() for pieces in pre_tokens for piece in pieces]
            )
            byte_offsets = (
                ids.itemsize
                * id_offsets[lengths_to_offsets(list(map(len, pre_tokens)))]
            )
            id_chunks.append(binary_array(ids.view(np.uint8), byte_offsets))
        packed_ids = pa.concat_arrays(id_chunks)
        if self.words.nbytes + new_words.nbytes + packed_ids.nbytes <= _MEMO_BYTES:
            self.words, self.packed_ids = (
                pa.concat_arrays([self.words, new_words]),
                packed_ids,
            )
        return packed_ids.take(cache_indices)

    def _pre_tokens(self, words: pa.Array) -> list[list[str]]:
        """Split each word into pre-tokens with ``SPLIT_PATTERN``.

        The ``regex`` package recognises letters and digits newer than the Unicode tables in
        tiktoken and Arrow. These are treated as symbols so that the splits match tiktoken's.
        """
        texts = words.to_numpy(zero_copy_only=False)
        pre_tokens = list(map(self.split, texts))
        for row in np.flatnonzero(pc.invert(pc.utf8_is_printable(words))):
            chars = pa.array(list(texts[row]))
            is_known = pc.or_(pc.utf8_is_printable(chars), pc.utf8_is_space(chars))
            pieces = self.split(
                "".join(pc.if_else(is_known, chars, "\ufffd").to_pylist())
            )
            pre_tokens[row] = [
                texts[row][a:b]
                for a, b in pairwise(lengths_to_offsets(list(map(len, pieces))))
            ]
        return pre_tokens


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return offsets where the pattern splits regardless of context, using only ASCII bytes.

    Splits occur between a letter and a following non-letter, before the last whitespace character
    preceding a word, and after that character unless it is a space.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_space = data == 0x20
    # Non-ASCII whitespace has a UTF-8 lead byte of C2 or E1 to E3.
    is_control_space = data - 0x09 < 5
    is_non_space = (data > 0x20) & (data != 0xC2) & (data - 0xE1 > 2)
    is_non_space[offsets[offsets < len(data)]] = False
    is_split = np.zeros(len(data) + 1, bool)
    is_split[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        | is_control_space[:-1] & is_non_space[1:]
    )
    is_split[:-2] |= (is_space | is_control_space)[:-1] & is_non_space[1:]
    is_split[offsets] = True
    return np.flatnonzero(is_split)
