"""Near-duplicate detection for embeddings, prefiltered with the randomly rotated binary codes of `vector_codes`.

The search has two passes. The first compares only sketches and marks both vectors of each pair whose confidence bound
reaches the threshold. The second shuffles full vectors to just the cells in which they were marked and verifies those
pairs exactly. A vector without a near neighbour is therefore never replicated, and no pair list is ever materialized.

To keep the cost subquadratic for large labels, vectors are compared only within locality-sensitive hashing (LSH) cells:
in each band, vectors share a cell if they lie on the same sides of a few random hyperplanes. There are enough bands to
keep the probability of missing a link below one in a billion.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from airtally.llm.components import contract_edges, with_components
from airtally.llm.joins import join_salted
from airtally.llm.tasks import Columns, with_computed_columns
from airtally.llm.tiles import Tiles, map_tiles
from airtally.llm.vector_codes import SKETCH_SCHEMA, Quantiser, Sketches
from airtally.sources.scratch import materialize

_MAX_BAND_BITS = 30
_STRIP_ROWS = 128
# Candidate vectors have many links, which cost far more than rejected pairs, so their blocks start smaller.
_EXACT_BLOCK_GROWTH = 4


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold and error bounds for the near-duplicate search.

    `deviations` is the width of the confidence bound in standard deviations; at 8 it fails less than once in 10^13.
    `band_miss` is the probability that a pair at the threshold shares no cell. `block_rows` controls the work per task.
    """

    threshold: float = 0.98
    deviations: float = 8.0
    band_miss: float = 1e-9
    block_rows: int = 2048
    seed: int = 7

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")

    def bands(self, num_vectors: int) -> tuple[int, int]:
        """Return the band count and bits per band that minimise the number of tiles each vector is replicated to."""
        collision_prob = 1 - math.acos(self.threshold) / math.pi
        layouts = [(1, 0)] + [
            (
                math.ceil(
                    math.log(self.band_miss) / math.log1p(-(collision_prob**bits))
                ),
                bits,
            )
            for bits in range(1, _MAX_BAND_BITS + 1)
        ]
        return min(
            layouts,
            key=lambda layout: layout[0]
            * math.ceil(num_vectors / 2 ** layout[1] / self.block_rows),
        )

    def encode(self, embeddings: pa.Array, group_sizes: pa.Array) -> Columns:
        """Compute each vector's sketch and its cell in each band."""
        shapes = np.stack(
            [embeddings.value_lengths().to_numpy(), group_sizes.to_numpy()], axis=1
        )
        encoded = [None] * len(embeddings)
        for dimensions, group_size in np.unique(shapes, axis=0).tolist():
            indices = np.flatnonzero((shapes == (dimensions, group_size)).all(axis=1))
            unit_vectors, (num_bands, bits) = _l2_normalise(
                embeddings.take(indices)
            ), self.bands(group_size)
            hyperplanes = np.random.default_rng([self.seed, 1]).standard_normal(
                (dimensions, num_bands * bits)
            )
            cells = (unit_vectors @ hyperplanes > 0).reshape(
                len(unit_vectors), num_bands, bits
            ) @ 2 ** np.arange(bits)
            sketches = Quantiser(dimensions, self.seed).sketch(unit_vectors)
            for idx, code, factor, levels, step, vector_cells in zip(
                indices, *sketches, cells.tolist(), strict=True
            ):
                encoded[idx] = (
                    code.tobytes(),
                    factor,
                    levels.tobytes(),
                    step,
                    vector_cells,
                )
        return list(zip(*encoded, strict=True))

    def screen(self, tiles: Tiles) -> Columns:
        """Return the `node` and `band` of each sketch that belongs to a candidate pair in these tiles."""
        is_candidate = np.zeros(len(tiles.rows), bool)
        for start, tile, left_stop, right_start in tiles.with_pairs():
            for left, right, mask in self._candidates(tile, left_stop, right_start):
                is_candidate[start + left[mask.any(axis=1)]] = is_candidate[
                    start + right[mask.any(axis=0)]
                ] = True
        return tiles.rows.select(["node", "band"]).filter(is_candidate).columns

    def compare(self, tiles: Tiles) -> Columns:
        """Return each linked node, its link count, and the smallest node reachable from it within these tiles."""
        nodes = tiles.rows["node"].to_numpy()
        copy_counts = tiles.rows["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        forests = [np.empty((2, 0), np.int64)]
        for left, right in self._links(tiles):
            np.add.at(link_counts, left, copy_counts[right])
            np.add.at(link_counts, right, copy_counts[left])
            forests.append(np.stack(contract_edges(nodes[left], nodes[right])))
        parents = dict(
            zip(
                *(
                    endpoints.tolist()
                    for endpoints in contract_edges(*np.hstack(forests))
                ),
                strict=True,
            )
        )
        linked_nodes = nodes[link_counts > 0].tolist()
        return (
            linked_nodes,
            link_counts[link_counts > 0],
            [parents.get(node) for node in linked_nodes],
        )

    def _links(self, tiles: Tiles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per strip, the row indices of candidate pairs whose exact cosine similarity reaches the threshold."""
        for start, tile, left_stop, right_start in tiles.with_pairs():
            unit_vectors = _l2_normalise(tile["embedding"])
            for left, right, mask in self._candidates(tile, left_stop, right_start):
                row_idx, col_idx = np.nonzero(
                    mask
                    & (unit_vectors[left] @ unit_vectors[right].T >= self.threshold)
                )
                yield start + left[row_idx], start + right[col_idx]

    def _candidates(
        self, tile: pa.RecordBatch, left_stop: int, right_start: int
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield, per strip, left indices, right indices and a mask of the pairs that the bounds do not rule out.

        A pair is emitted only for the first band in which it collides.
        """
        quantiser = Quantiser(tile["dimensions"][0].as_py(), self.seed)
        sketches = Sketches.read(tile)
        codes = quantiser.corrected_codes(sketches)
        queries = quantiser.rounded(sketches)
        cutoffs = self.threshold - quantiser.margins(
            sketches, self.threshold, self.deviations
        )
        earlier_cells = _to_matrix(tile["earlier_cells"])
        for start in range(0, left_stop, _STRIP_ROWS):
            strip = np.arange(start, min(start + _STRIP_ROWS, left_stop))
            offset = max(start, right_start)
            mask = codes[strip] @ queries[offset:].T >= cutoffs[strip, None]
            mask &= strip[:, None] < np.arange(offset, len(tile))
            row_idx = np.flatnonzero(mask.any(axis=1))
            col_idx = np.flatnonzero(mask.any(axis=0))
            left = strip[row_idx]
            right = col_idx + offset
            mask = mask[np.ix_(row_idx, col_idx)]
            for cells in earlier_cells.T:
                if not mask.any():
                    break
                mask &= cells[left, None] != cells[right]
            if mask.any():
                yield left, right, mask


def find_near_duplicate_vectors(
    vectors: DataFrame, config: SearchConfig | None = None
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each input row of `vec_id`, `embedding` and `label`.

    Vectors with the same label and length are linked if their double-precision cosine similarity reaches the threshold.
    `component_id` is the smallest id in the connected component, and `kept` flags that id. Identical vectors are
    collapsed to their smallest id for the search: duplicate rows link with each other, and an id that represents two
    distinct vectors gets the links of both.

    A row has no links if its id or label is null, or if its vector is null, empty or zero or has a null or non-finite
    element. Other columns are ignored, and empty input returns no rows.
    """
    config = config or SearchConfig()
    keyed = _with_group_and_digest(vectors)
    valid = keyed.filter(isnotnull("digest"))
    invalid = keyed.filter(isnull("digest")).select("vec_id")
    encoded = materialize(_encode_vectors(valid, config), "codes")
    links = materialize(_find_links(encoded, config), "links")
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = encoded.select("digest", "node", "copies").join(degrees, "node", "left")
    groups = materialize(
        with_components(nodes, links.filter(isnotnull("parent")).drop("links")),
        "near-vectors",
    )
    members = join_salted(
        valid.select("vec_id", "digest"), groups, "digest", "copies", "vec_id"
    )
    component_id = coalesce("component_id", "vec_id")
    return members.unionByName(invalid, allowMissingColumns=True).select(
        "vec_id",
        (zeroifnull("links") + zeroifnull(col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def _with_group_and_digest(vectors: DataFrame) -> DataFrame:
    """Add a blocking key `group` (vector length and label) and a 128-bit `digest` that is null for invalid rows."""
    # When there is no NaN, `array_contains` returns null rather than false if an element is null.
    has_no_nan = ~array_contains("embedding", lit(math.nan).cast("float"))
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    is_valid = (
        isnotnull("vec_id")
        & isnotnull("label")
        & has_no_nan
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    group = concat_ws(":", size("embedding"), col("label").cast("string"))
    digest = struct(
        xxhash64(group, "embedding").alias("high"),
        xxhash64("embedding", group).alias("low"),
    )
    return vectors.select(
        "vec_id",
        "embedding",
        group.alias("group"),
        when(is_valid, digest).alias("digest"),
    )


def _encode_vectors(keyed: DataFrame, config: SearchConfig) -> DataFrame:
    distinct = keyed.groupBy("digest", "group").agg(
        F.min("vec_id").cast("long").alias("node"),
        count("*").alias("copies"),
        first("embedding").alias("embedding"),
    )
    distinct = materialize(distinct, "distinct-vectors")
    group_sizes = materialize(
        distinct.groupBy("group").agg(count("*").alias("group_size")), "label-sizes"
    )
    with_group_size = join_salted(
        distinct, group_sizes, "group", "group_size", "node", "inner"
    )
    inputs = [col("embedding"), col("group_size")]
    encoded = with_computed_columns(
        with_group_size, inputs, config.encode, f"{SKETCH_SCHEMA}, cells array<int>"
    )
    return encoded.withColumn("dimensions", size("embedding")).drop("group_size")


def _find_links(encoded: DataFrame, config: SearchConfig) -> DataFrame:
    """Return partial `links` counts per `node`, with `parent` pointers that preserve the connected components."""
    screened = map_tiles(
        _assign_band_cells(encoded),
        config.block_rows,
        config.screen,
        "node long, band int",
    )
    node_bands = materialize(
        screened.groupBy("node").agg(collect_set("band").alias("marked_in")),
        "marked-vectors",
    )
    candidates = _assign_band_cells(
        encoded.join(node_bands, "node"), "embedding", "copies", "marked_in"
    )
    candidates = candidates.filter(array_contains("marked_in", col("band"))).drop(
        "marked_in"
    )
    block_rows = math.ceil(config.block_rows / _EXACT_BLOCK_GROWTH)
    return map_tiles(
        candidates,
        block_rows,
        config.compare,
        "node long, links long, parent long",
        _EXACT_BLOCK_GROWTH,
    )


def _assign_band_cells(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each sketch to one row per `band`, with its `cell` in that band and its cells in earlier bands."""
    return encoded.select("*", posexplode("cells").alias("band", "bucket")).select(
        "node",
        "band",
        concat_ws(":", "band", "bucket", "group").alias("cell"),
        F.slice("cells", 1, col("band")).alias("earlier_cells"),
        "dimensions",
        *Sketches._fields,
        *extra_cols,
    )


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _l2_normalise(embeddings: pa.Array) -> np.ndarray:
    """Normalise to unit length, first dividing by the largest absolute value to avoid overflow and underflow."""
    vectors = _to_matrix(embeddings).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
