"""Word shingles of many texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that close ones end up far apart."""
    values = (values ^ (values >> np.uint64(31))) * MIX
    return values ^ (values >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int = 5) -> list[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words in lower case.

    Words are separated by ASCII white space.  A text of fewer words is one run; one without words, or null, has
    none.
    """
    lower = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    split = pc.ascii_split_whitespace(lower)
    coded = split.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    known = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in names), dtype=np.uint64, count=len(names))
    present = np.fromiter((w != "" for w in names), dtype=bool, count=len(names))
    codes = coded.indices.to_numpy(zero_copy_only=False)
    offsets = split.offsets.to_numpy()
    offsets = offsets - offsets[0]
    hashes, keep = known[codes], present[codes]
    ends = np.concatenate([[0], np.cumsum(keep)])[offsets]
    hashes = hashes[keep]
    runs = hashes[:max(len(hashes) - words + 1, 0)].copy()
    for i in range(1, words):
        runs = mixed(runs) + hashes[i:i + len(runs)]
    runs = mixed(runs)
    sets = []
    for a, b in zip(ends[:-1], ends[1:], strict=True):
        if b - a >= words:
            sets.append(np.unique(runs[a:b - words + 1]))
        elif b > a:
            sets.append(np.array([xxhash.xxh3_64_intdigest(hashes[a:b].tobytes())], dtype=np.uint64))
        else:
            sets.append(np.empty(0, dtype=np.uint64))
    return sets
