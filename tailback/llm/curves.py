"""Shifted Hilbert curves over random projections of unit vectors."""

from dataclasses import dataclass

import numpy as np

MAX_AXES = 12
_KEY_BITS = 60
_MAX_SHIFT = 0.5
_QUANTILE_LEVELS = np.linspace(0, 1, 65)


@dataclass(frozen=True)
class Curve:
    """A Hilbert ordering of vectors, defined by projection ``axes`` and per-axis ``quantiles`` and ``shifts``."""

    axes: np.ndarray
    quantiles: np.ndarray
    shifts: np.ndarray

    @classmethod
    def draw(cls, sample: np.ndarray, rng: np.random.Generator) -> "Curve":
        """Create a curve with random orthogonal axes biased towards the sample's high-variance directions."""
        centred = sample - sample.mean(axis=0)
        n_dims = sample.shape[1]
        n_axes = min(MAX_AXES, n_dims)
        axes, _ = np.linalg.qr(centred.T @ rng.standard_normal((len(sample), n_axes)))
        return cls(
            axes,
            np.quantile(sample @ axes, _QUANTILE_LEVELS, axis=0).T,
            rng.uniform(0, _MAX_SHIFT, n_axes),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's Hilbert index. Quantiles make each axis uniform; shifts offset the cell boundaries."""
        projected = zip((vectors @ self.axes).T, self.quantiles, strict=True)
        uniform = np.array(
            [
                np.interp(values, quantiles, _QUANTILE_LEVELS)
                for values, quantiles in projected
            ]
        )
        bits = _KEY_BITS // len(uniform)
        return hilbert_keys(
            ((uniform + self.shifts[:, None]) / (1 + _MAX_SHIFT) * 2**bits).astype(
                np.int64
            ),
            bits,
        )


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of ``cells``, given ``bits`` bits per coordinate.

    See Skilling, "Programming the Hilbert Curve", 2004.
    """
    cells = cells.copy()
    keys, parity = np.zeros((2, cells.shape[1]), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in range(len(cells)):
            bit = (cells[axis] >> level) & 1
            parity ^= bit
            keys = (keys << 1) | parity
            # Reflect the curve in the upper half; swap two axes in the lower half.
            swap_mask = (cells[0] ^ cells[axis]) & (low_mask * (1 - bit))
            cells[axis] ^= swap_mask
            cells[0] ^= swap_mask | (low_mask * bit)
    return keys
