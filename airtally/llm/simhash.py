"""Near-duplicate detection using SimHash fingerprints and the pigeonring principle (Qin and Xiao, VLDB 2018).

Split the 64 bits into a ring of m segments. If two fingerprints are within Hamming distance d, there is a segment from
which every chain of l consecutive segments differs in at most l * d / m bits. With m = d + 1, that segment matches
exactly and the next differs in at most one bit, so one of its halves also matches. Fingerprints are therefore grouped
into cells, using a segment plus a half segment as the blocking key, and longer chains prune candidate pairs before the
full distance is computed. The search has no false negatives.
"""

from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct
from xxhash import xxh64_intdigest

from airtally.llm.bloom import BloomFilter
from airtally.llm.columns import utf8
from airtally.llm.components import contract_edges, with_components
from airtally.llm.joins import join_salted
from airtally.llm.tasks import Columns, with_computed_columns
from airtally.llm.tiles import Tiles, map_tiles
from airtally.sources.scratch import materialize

BITS = 64
HASH_SEED = 42

_MAX_LINKS_IN_MEMORY = 500_000
_MAX_BLOCK_GROWTH = 32


@dataclass(frozen=True)
class Ring:
    """Pigeonring segments and thresholds for matching fingerprints within Hamming distance `max_distance`."""

    max_distance: int

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < BITS // 2:
            raise ValueError(f"the distance must be from 0 to {BITS // 2 - 1} bits")

    @property
    def segments(self) -> int:
        return self.max_distance + 1

    def cells(self, fingerprint: Column) -> Column:
        """Return an array of the fingerprint's blocking keys (`cell`), each with the `start` segment of its chains."""
        cells = []
        for start in range(self.segments):
            for half_index in (2 * start + 2, 2 * start + 3):
                mask = int(
                    np.uint64(self._chain(start, 1) | self._half(half_index)).view(
                        np.int64
                    )
                )
                cell = fingerprint.bitwiseAND(lit(mask).cast("long"))
                cells.append(struct(cell.alias("cell"), lit(start).alias("start")))
        return array(*cells)

    def linked(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of the candidate pairs that meet every chain threshold and are within `max_distance`."""
        candidates = np.arange(len(diff_bits))
        for length in range(2, self.segments):
            chain_masks = np.array(
                [self._chain(start, length) for start in range(self.segments)],
                np.uint64,
            )
            threshold = length * self.max_distance // self.segments
            candidates = candidates[
                np.bitwise_count(
                    diff_bits[candidates] & chain_masks[starts[candidates]]
                )
                <= threshold
            ]
        return candidates[np.bitwise_count(diff_bits[candidates]) <= self.max_distance]

    def _chain(self, start: int, length: int) -> int:
        return sum(map(self._half, range(2 * start, 2 * (start + length))))

    def _half(self, index: int) -> int:
        num_halves = 2 * self.segments
        index %= num_halves
        return 2 ** (BITS * (index + 1) // num_halves) - 2 ** (
            BITS * index // num_halves
        )


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a SimHash `fingerprint`: a long with the bits that are set in over half of the shingles' XXH64 hashes.

    Shingles are ASCII-lowercased word n-grams from the full text, including duplicates. A text with fewer than
    `shingle_words` words is a single shingle. The fingerprint is zero if the text is null or has no words.
    """

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[_compute_simhash(text, shingle_words) for text in texts.to_pylist()]]

    return with_computed_columns(
        docs, [utf8()], compute_fingerprints, "fingerprint long"
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    block_rows: int = 512,
) -> DataFrame:
    """Return each input row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Identical fingerprints are deduplicated to one node under their smallest id, so an id that represents two
    fingerprints merges their groups. Duplicate rows get the same result. A row with a null id adds no edges; it takes
    the component of an identical fingerprint, or null. Empty input returns no rows. `block_rows` controls the work per
    task and does not affect the result.
    """
    ring = Ring(max_distance)
    fingerprints_df = materialize(
        with_fingerprints(docs, shingle_words).select("doc_id", "fingerprint"),
        "fingerprints",
    )
    nodes_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").cast("long").alias("node"), count("*").alias("uses")
    )
    nodes_df = materialize(nodes_df, "distinct-fingerprints")
    cells_df = nodes_df.dropna().select(
        "node", "fingerprint", inline(ring.cells(col("fingerprint")))
    )
    edges_df = map_tiles(
        cells_df,
        block_rows,
        partial(_links, ring),
        "node long, parent long",
        _MAX_BLOCK_GROWTH,
    )
    components_df = materialize(
        with_components(nodes_df, materialize(edges_df, "links")), "near-copies"
    )
    members_df = join_salted(
        fingerprints_df, components_df, "fingerprint", "uses", "doc_id", "inner"
    )
    return members_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each group. All columns and rows with null ids are preserved.

    Only texts whose ids match a Bloom filter of the duplicate ids are shuffled.
    """
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    duplicates_df = materialize(
        groups_df.filter(col("doc_id") != col("component_id")).select("doc_id"),
        "dropped",
    )
    unmatched_df, candidates_df = BloomFilter.of_keys(duplicates_df, "doc_id").split(
        docs, "doc_id"
    )
    return unmatched_df.union(
        candidates_df.join(
            duplicates_df, candidates_df["doc_id"] == duplicates_df["doc_id"], "anti"
        )
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _links(ring: Ring, tiles: Tiles) -> Columns:
    """Return a spanning forest of the matching pairs in `tiles`. Each comparison step is vectorised across all rows."""
    nodes = tiles.rows["node"].to_numpy()
    starts = tiles.rows["start"].to_numpy()
    fingerprints = tiles.rows["fingerprint"].to_numpy().view(np.uint64)
    tile_ids = np.repeat(np.arange(len(tiles.starts)), tiles.stops - tiles.starts)
    left = np.flatnonzero(np.arange(len(nodes)) < tiles.left_stops[tile_ids])
    right = np.maximum(left + 1, tiles.right_starts[tile_ids[left]])
    stops = tiles.stops[tile_ids]
    edges = [np.empty((2, 0), np.int64)]
    num_new_edges = 0
    while (in_bounds := right < stops[left]).any():
        left, right = left[in_bounds], right[in_bounds]
        matches = ring.linked(fingerprints[left] ^ fingerprints[right], starts[left])
        edges.append(np.stack([nodes[left[matches]], nodes[right[matches]]]))
        num_new_edges += len(matches)
        if num_new_edges > _MAX_LINKS_IN_MEMORY:
            edges = [np.stack(contract_edges(*np.hstack(edges)))]
            num_new_edges = 0
        right += 1
    return contract_edges(*np.hstack(edges))
