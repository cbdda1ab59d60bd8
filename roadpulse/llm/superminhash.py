"""Vectorized shingling and SuperMinHash signatures for batches of texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadpulse.llm.arrays import (
    GOLDEN_GAMMA,
    slice_by_size,
    list_offsets,
    lengths_to_offsets,
    run_start_mask,
    mix64,
)

_UNSET = np.iinfo(np.uint64).max
# Each element needs its own permutation of the slots, so the batch size is capped to bound memory.
_ELEMENTS_PER_BATCH = 1 << 16


def build_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``n_words`` words, as sorted 64-bit hashes.

    Texts are ASCII lower-cased and split on ASCII whitespace. A text with fewer words yields one
    shingle; a null text or one without words yields none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    bounds = lengths_to_offsets(is_word)[list_offsets(tokens)]
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices
    ]
    ngram_hashes = [hashes[:0], hashes]
    for length in range(1, n_words):
        ngram_hashes.append(
            mix64(ngram_hashes[-1][:-1] * GOLDEN_GAMMA + hashes[length:])
        )
    shingle_sets = []
    for start, end in pairwise(bounds.tolist()):
        length = min(n_words, end - start)
        shingles = np.sort(ngram_hashes[length][start : end - length + 1])
        shingle_sets.append(shingles[run_start_mask(shingles)])
    return shingle_sets


def compute_signatures(shingle_sets: list[np.ndarray], n_slots: int) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values per set (Ertl, 2017).

    Each element visits the slots in its own random order, with the step number plus a random
    fraction as its value; each slot keeps the minimum. Two sets match in a slot with probability
    equal to their Jaccard similarity. Since one element is unlikely to be the minimum of several
    slots, the fraction of matching slots has lower variance than with independent hashes.
    """
    elements = np.concatenate([np.empty(0, np.uint64), *shingle_sets])
    set_ids = np.repeat(
        np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
    )
    signatures = np.full((len(shingle_sets), n_slots), _UNSET)
    for batch in slice_by_size(np.ones(len(elements), np.int8), _ELEMENTS_PER_BATCH):
        first = set_ids[batch.start]
        last = set_ids[batch.stop - 1]
        _update_slot_minima(
            signatures[first : last + 1], set_ids[batch] - first, elements[batch]
        )
    return signatures


def _update_slot_minima(
    signatures: np.ndarray, set_ids: np.ndarray, rng_states: np.ndarray
) -> None:
    """Update ``signatures`` in place, running all elements' Fisher-Yates shuffles in lockstep.

    Each element seeds its own shuffle. A set stops early once no later step can lower its slots.
    """
    n_slots = signatures.shape[1]
    permutations = np.tile(
        np.arange(n_slots, dtype=np.min_scalar_type(n_slots - 1)), len(rng_states)
    )
    cursors = np.arange(len(rng_states)) * n_slots
    for step in range(n_slots):
        rng_states = rng_states + GOLDEN_GAMMA
        draws = mix64(rng_states)
        swap_indices = cursors + ((draws >> 32) * (n_slots - step) >> 32).view(np.int64)
        slots = permutations[swap_indices]
        permutations[swap_indices] = permutations[cursors]
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * n_slots + slots,
            draws & 0xFFFFFFFF | step << 32,
        )
        active = np.flatnonzero((signatures.max(axis=1) >> 32 > step)[set_ids])
        if not len(active):
            return
        set_ids = set_ids[active]
        rng_states = rng_states[active]
        cursors = cursors[active] + 1


def compute_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute one hash per LSH band of each signature. Bands use disjoint slots."""
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for slots in np.split(signatures, signatures.shape[1] // n_bands, axis=1):
        keys = mix64(keys * GOLDEN_GAMMA + slots)
    return keys.view(np.int64)
