"""Shingling, MinHash signatures, and posting list merging within a bounded tile."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from ratemill.llm.kernels.blocks import (
    TextArray,
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    is_run_start,
    offsets_to_segment_ids,
    expand_ranges,
    rebatch_by_key,
)

SHINGLE_BATCH_SIZE = 512
# A posting packs the coordinate index into its low bits and the coordinate's value into the rest.
COORDINATE_BITS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``percent``.

    The false negative rate is at most ``miss_probability`` at the threshold, and far lower for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 75
    coordinates: int = 128
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.coordinates <= 1 << COORDINATE_BITS
        ):
            raise ValueError(f"{self} is out of range")
        if not 0 < self.miss_probability < 1 or self.min_collisions < 1:
            raise ValueError(
                f"{self.coordinates} coordinates cannot keep misses to {self.miss_probability}"
            )

    @cached_property
    def min_collisions(self) -> int:
        """The collision threshold: a binomial quantile, as a coordinate's collision probability is the similarity."""
        n, p = self.coordinates, self.percent / 100
        pmf = (comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_probability for cdf in accumulate(pmf))


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes. Fewer than ``width`` words form one shingle."""
    words = TokenizedTexts.of(TextArray.of(texts).lower())
    hashes = np.append(words.hashes(), np.zeros(width, np.uint64))
    words_remaining = words.offsets[1:][
        offsets_to_segment_ids(words.offsets)
    ] - np.arange(len(words.ids))
    shingles = np.zeros(len(words.ids), np.uint64)
    for offset, multiplier in enumerate(_odd_multipliers("word", width)):
        shingles += (
            hashes[offset : offset + len(shingles)]
            * multiplier
            * (offset < words_remaining)
        )
    shingles ^= shingles >> np.uint64(32)
    shingles_by_text = (
        shingles[start:stop] for start, stop in pairwise(words.offsets.tolist())
    )
    sorted_shingles = (
        np.sort(values[: max(1, len(values) - width + 1)])
        for values in shingles_by_text
    )
    return [values[is_run_start(values)] for values in sorted_shingles]


def sign_block(similarity: SimilarityConfig, block: pa.RecordBatch) -> dict:
    """Compute each text's shingle set, its size and digest, and its MinHash signature as coordinate-value postings."""
    shingle_sets = build_shingle_sets(block["text"], similarity.shingle_words)
    multipliers = _odd_multipliers("coordinate", similarity.coordinates)[:, None]
    signatures = np.full(
        (len(shingle_sets), similarity.coordinates), np.iinfo(np.uint64).max, np.uint64
    )
    for signature, shingles in zip(signatures, shingle_sets, strict=True):
        for start in range(0, len(shingles), SHINGLE_BATCH_SIZE):
            np.minimum(
                signature,
                (multipliers * shingles[start : start + SHINGLE_BATCH_SIZE]).min(
                    axis=1
                ),
                out=signature,
            )
    postings = (signatures.view(np.int64) << COORDINATE_BITS) | np.arange(
        similarity.coordinates
    )
    return {
        "n_shingles": [len(shingles) for shingles in shingle_sets],
        "shingles": to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets(list(map(len, shingle_sets))),
        ),
        "set_digest": [xxh3_128_digest(shingles) for shingles in shingle_sets],
        "signature": to_list_array(
            postings.ravel(), np.arange(len(shingle_sets) + 1) * similarity.coordinates
        ),
    }


def link_tiles(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Assign each ``node`` its connected component's minimum ``label``, per tile. Rows must be sorted by ``tile``."""
    for batch in rebatch_by_key(batches, "tile", rows=256):
        members = _TileMembers(similarity, batch)
        tile_starts = np.flatnonzero(is_run_start(batch["tile"].to_numpy()))
        for start, stop in pairwise([*tile_starts.tolist(), len(batch)]):
            members.link(start, stop)
        yield pa.record_batch({"node": batch["node"], "label": members.labels})


class _TileMembers:
    """The documents in a batch of tiles. Posting lists are integer bitmaps with one bit per tile member."""

    def __init__(self, similarity: SimilarityConfig, rows: pa.RecordBatch):
        self._similarity = similarity
        self._signatures = rows["signature"].flatten().to_numpy().reshape(len(rows), -1)
        self._prefixes = rows["prefix"].to_numpy(zero_copy_only=False)
        self._probes = rows["probes"].to_pylist()
        self._is_posted = rows["is_posted"].to_pylist()
        self._shingles, unique_shingles = pd.factorize(
            rows["shingles"].flatten().to_numpy()
        )
        self._is_own_shingle = np.zeros(len(unique_shingles), bool)
        self._sizes = pc.list_value_length(rows["shingles"]).to_numpy().astype(np.int64)
        self._offsets = lengths_to_offsets(self._sizes)
        self.labels = rows["label"].to_numpy().copy()

    def link(self, start: int, stop: int) -> None:
        """For each member of a tile, probe the inverted index of earlier members, then add it to the index."""
        posting_lists: dict[int, int] = defaultdict(int)
        for member in range(start, stop):
            candidate_bitmap = 0
            for posting in self._prefixes[member].tolist():
                candidate_bitmap |= posting_lists[posting]
                posting_lists[posting] |= self._is_posted[member] << (member - start)
            if candidate_bitmap and self._probes[member]:
                bits = np.frombuffer(
                    candidate_bitmap.to_bytes((stop - start + 7) // 8, "little"),
                    np.uint8,
                )
                self._link_with(
                    member,
                    start + np.flatnonzero(np.unpackbits(bits, bitorder="little")),
                    start,
                    stop,
                )

    def _link_with(
        self, member: int, candidates: np.ndarray, start: int, stop: int
    ) -> None:
        """Verify candidates by descending collision count, since one match prunes all candidates with the same label.

        Only the prefix posting lists were merged. The long lists are skipped and checked per candidate instead.
        """
        candidates = candidates[self.labels[candidates] != self.labels[member]]
        collisions = (self._signatures[candidates] == self._signatures[member]).sum(
            axis=1
        )
        candidates = candidates[
            np.argsort(-collisions)[
                : np.count_nonzero(collisions >= self._similarity.min_collisions)
            ]
        ]
        tile_labels = self.labels[start:stop]
        batch_size = 1
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            labels_to_merge = self.labels[
                np.append(batch[self._are_similar(member, batch)], member)
            ]
            if len(labels_to_merge) > 1:
                tile_labels[np.isin(tile_labels, labels_to_merge, kind="sort")] = (
                    labels_to_merge.min()
                )
                candidates = candidates[self.labels[candidates] != self.labels[member]]
            batch_size *= 8

    def _are_similar(self, member: int, candidates: np.ndarray) -> np.ndarray:
        member_shingles = self._shingles[
            self._offsets[member] : self._offsets[member + 1]
        ]
        sizes = self._sizes[candidates]
        self._is_own_shingle[member_shingles] = True
        is_shared = self._is_own_shingle[
            self._shingles[expand_ranges(self._offsets[candidates], sizes)]
        ]
        self._is_own_shingle[member_shingles] = False
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        return 100 * intersection >= self._similarity.percent * (
            len(member_shingles) + sizes - intersection
        )


def _odd_multipliers(seed: str, count: int) -> np.ndarray:
    return np.array(
        [xxh3_64_intdigest(f"{seed} {i}".encode()) | 1 for i in range(count)], np.uint64
    )
