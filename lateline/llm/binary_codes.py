"""Binary quantization of unit vectors for unbiased inner product estimation (based on Gao and Long, 2024).

Each vector is randomly rotated and stored as sign bits plus a correction factor: the inner product of the rotated
vector with its signs. The inner product of the signs with a rotated query vector, divided by the factor, is an
unbiased estimate of the two vectors' inner product, with known error variance. The query vector needs only
four bits per coordinate; these use stochastic rounding, so they add no bias either.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from lateline.llm.arrays import pack_binary, unpack_binary

# Minimum code length in bits. LSH bands are sampled from these bits, so they are independent of the vector dimension.
BAND_BITS = 256
CODE_COLUMNS = "signs binary, factor float, levels binary, low float, step float"

_QUANTIZATION_LEVELS = 16


@dataclass(frozen=True)
class Codes:
    """Quantized vectors, one per row. The rotated coordinates are approximately ``low + step * levels``."""

    signs: np.ndarray
    factor: np.ndarray
    levels: np.ndarray
    low: np.ndarray
    step: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray, seed: int) -> "Codes":
        rotation, dither = _sample_rotation_and_dither(unit_vectors.shape[1], seed)
        rotated = unit_vectors @ rotation
        low = rotated.min(axis=1)
        step = (rotated.max(axis=1) - low) / (_QUANTIZATION_LEVELS - 1)
        levels = np.minimum(
            (rotated - low[:, None]) / step[:, None] + dither, _QUANTIZATION_LEVELS - 1
        ).astype(np.uint8)
        return cls(
            rotated > 0,
            np.abs(rotated).sum(axis=1) / math.sqrt(len(dither)),
            levels,
            low,
            step,
        )

    @classmethod
    def read(cls, rows: pa.Table) -> "Codes":
        signs, levels = (
            unpack_binary(rows[name])[0].reshape(len(rows), -1)
            for name in ("signs", "levels")
        )
        factor, low, step = (
            rows[name].to_numpy() for name in ("factor", "low", "step")
        )
        return cls(
            np.unpackbits(signs, axis=1).view(bool),
            factor,
            np.hstack(np.divmod(levels, _QUANTIZATION_LEVELS)),
            low,
            step,
        )

    def stored(self) -> dict[str, object]:
        high_nibbles, low_nibbles = np.hsplit(self.levels, 2)
        packed = {
            "signs": np.packbits(self.signs, axis=1),
            "levels": high_nibbles * _QUANTIZATION_LEVELS + low_nibbles,
        }
        scalars = {
            name: getattr(self, name).astype(np.float32)
            for name in ("factor", "low", "step")
        }
        return scalars | {
            name: pack_binary(rows, np.arange(len(rows) + 1) * rows.shape[1])
            for name, rows in packed.items()
        }

    def __getitem__(self, rows: np.ndarray) -> "Codes":
        return Codes(
            self.signs[rows],
            self.factor[rows],
            self.levels[rows],
            self.low[rows],
            self.step[rows],
        )

    def estimates(self, other: "Codes") -> np.ndarray:
        """Estimate the pairwise inner products between these vectors and those in ``other``."""
        scale = (1 / (self.factor * math.sqrt(self.signs.shape[1]))).astype(np.float32)[
            :, None
        ]
        return (
            np.where(self.signs, scale, -scale)
            @ (other.low[:, None] + other.step[:, None] * other.levels).T
        )

    def deviations(self, other: "Codes", threshold: float) -> np.ndarray:
        """Return a per-vector bound on the standard error when the true inner product is at least ``threshold``."""
        sign_variance = (
            (1 - self.factor**2) * (1 - threshold**2) / (self.signs.shape[1] - 1)
        )
        return np.sqrt(sign_variance + other.step.max(initial=0) ** 2 / 4) / self.factor


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = _rescale_vectors(vectors)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the cosine similarity of each row of ``left`` with each row of ``right``, in double precision."""
    left = _rescale_vectors(left)
    right = _rescale_vectors(right)
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


def choose_bands(width: int, cosine: float, recall: float, seed: int) -> np.ndarray:
    """Sample enough LSH bands of ``width`` bit positions to reach ``recall`` at the given cosine similarity."""
    flip_prob = math.acos(cosine) / math.pi
    distances = range(BAND_BITS + 1)
    distance_probs = np.array(
        [
            math.comb(BAND_BITS, n) * flip_prob**n * (1 - flip_prob) ** (BAND_BITS - n)
            for n in distances
        ]
    )
    mismatch_probs = np.array(
        [
            1 - math.comb(BAND_BITS - n, width) / math.comb(BAND_BITS, width)
            for n in distances
        ]
    )
    bands, rng = [], np.random.default_rng(seed)
    while not bands or distance_probs @ mismatch_probs ** len(bands) > 1 - recall:
        bands.append(rng.choice(BAND_BITS, width, replace=False))
    return np.array(bands)


def compute_band_keys(signs: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Pack each vector's sign bits into one integer key per band."""
    return signs[:, bands] @ (1 << np.arange(bands.shape[1]))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is lossless, to avoid overflow or underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@lru_cache(4)
def _sample_rotation_and_dither(
    dimension: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample a uniformly random rotation into the code space, and the dither for stochastic rounding."""
    num_bits = max(BAND_BITS, 64 * math.ceil(dimension / 64))
    rng = np.random.default_rng([seed, dimension])
    q, r = np.linalg.qr(rng.normal(size=(num_bits, dimension)))
    return (q * np.sign(np.diag(r))).T, rng.random(num_bits)
