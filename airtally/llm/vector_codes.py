"""Binary quantisation of randomly rotated unit vectors (Gao and Long, "RaBitQ", SIGMOD 2024).

A vector's code is the signs of its rotated coordinates, and its correction factor is its inner product with that code.
The code's inner product with a query vector, divided by the factor, is an unbiased estimate of their cosine similarity.
The query vector is reconstructed from its own code and a 4-bit magnitude per coordinate, dithered to keep the estimate
unbiased. The same sketch, a sixth of the size of a float vector, can therefore be used on either side of a comparison.
"""

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SKETCH_SCHEMA = "code binary, factor float, levels binary, step float"

_MAX_LEVEL = 15
_FLOAT_TOLERANCE = 1e-4


class Sketches(NamedTuple):
    """Each vector's packed sign `code`, correction `factor`, quantised magnitude `levels` and quantisation `step`."""

    code: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    step: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> "Sketches":
        def read_bytes(name: str) -> np.ndarray:
            return np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(
                len(batch), -1
            )

        return cls(
            read_bytes("code"),
            batch["factor"].to_numpy(),
            read_bytes("levels"),
            batch["step"].to_numpy(),
        )


@dataclass(frozen=True)
class Quantiser:
    """Encodes and decodes sketches of fixed-dimension vectors. The same `seed` gives the same result in every task."""

    dimensions: int
    seed: int

    def sketch(self, unit_vectors: np.ndarray) -> Sketches:
        rotation, offsets = _sample_rotation_and_offsets(self.dimensions, self.seed)
        rotated = unit_vectors @ rotation
        magnitudes = np.abs(rotated)
        factor = (magnitudes.sum(axis=1) / math.sqrt(self.dimensions)).astype(
            np.float32
        )
        step = (magnitudes.max(axis=1) / _MAX_LEVEL).astype(np.float32)
        levels = (
            np.rint(magnitudes / step[:, None] + offsets)
            .clip(0, _MAX_LEVEL)
            .astype(np.uint8)
        )
        padded = np.pad(levels, [(0, 0), (0, self.dimensions % 2)])
        return Sketches(
            np.packbits(rotated > 0, axis=1),
            factor,
            padded[:, ::2] << 4 | padded[:, 1::2],
            step,
        )

    def corrected_codes(self, sketches: Sketches) -> np.ndarray:
        """Return bias-corrected codes whose inner products with `rounded` vectors estimate cosine similarity."""
        return self._signs(sketches) / (
            sketches.factor[:, None] * math.sqrt(self.dimensions)
        )

    def rounded(self, sketches: Sketches) -> np.ndarray:
        """Reconstruct the rotated vectors, with an independent error of at most half a step per coordinate."""
        _, offsets = _sample_rotation_and_offsets(self.dimensions, self.seed)
        nibbles = np.stack([sketches.levels >> 4, sketches.levels & _MAX_LEVEL], axis=2)
        levels = nibbles.reshape(len(nibbles), -1)[:, : self.dimensions]
        return self._signs(sketches) * (levels - offsets) * sketches.step[:, None]

    def margins(
        self, sketches: Sketches, min_cosine: float, z_score: float
    ) -> np.ndarray:
        """Return each code's underestimation margin for any of these vectors with similarity >= `min_cosine` to it."""
        code_variance = (
            np.maximum(1 - sketches.factor**2, 0)
            * (1 - min_cosine**2)
            / max(self.dimensions - 1, 1)
        )
        rounding_variance = sketches.step.max() ** 2 / 12
        return (
            z_score * np.sqrt(code_variance + rounding_variance) / sketches.factor
            + _FLOAT_TOLERANCE
        )

    def _signs(self, sketches: Sketches) -> np.ndarray:
        return (
            np.unpackbits(sketches.code, axis=1, count=self.dimensions).astype(
                np.float32
            )
            * 2
            - 1
        )


@lru_cache(maxsize=4)
def _sample_rotation_and_offsets(
    dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a uniformly random orthogonal matrix and a dither offset per coordinate, in quantisation steps."""
    rng = np.random.default_rng(seed)
    q, r = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r)), rng.uniform(-0.5, 0.5, dimensions).astype(
        np.float32
    )
