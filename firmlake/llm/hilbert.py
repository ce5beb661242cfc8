"""Sort keys that order vectors along randomly rotated and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_AXES = 16
# tanh(0.85 z) approximates 2 P(Z < z) - 1 for a standard normal Z, so the grid fills evenly and outliers stay in range.
_AXIS_SCALE = 0.85
# In standard deviations.
_MAX_SHIFT = 0.5


def hilbert_keys(coords: np.ndarray) -> np.ndarray:
    """Return the Hilbert index of each row of 8-bit coordinates as big-endian bytes (Skilling, 2004)."""
    axes = coords.T.copy()
    for level in range(7, 0, -1):
        low_bits = np.uint8((1 << level) - 1)
        for axis in axes:
            invert_mask = (axis >> level & 1) * low_bits
            swap_mask = (axes[0] ^ axis) & (low_bits ^ invert_mask)
            axes[0] ^= invert_mask | swap_mask
            axis ^= swap_mask
    gray_code = np.unpackbits(axes.T[:, None, :], axis=1).reshape(
        len(coords), 8 * len(axes)
    )
    return np.packbits(np.bitwise_xor.accumulate(gray_code, axis=1), axis=1)


@dataclass(frozen=True, eq=False)
class HilbertCurve:
    """A Hilbert curve over a low-dimensional projection that is scaled to the data's spread and shifted."""

    centre: np.ndarray
    projection: np.ndarray
    shift: np.ndarray

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        coords = np.tanh(
            _AXIS_SCALE * ((vectors - self.centre) @ self.projection + self.shift)
        )
        return hilbert_keys(
            np.minimum(np.nan_to_num(coords) * 128 + 128, 255).astype(np.uint8)
        )


def random_curves(sample: np.ndarray, num_curves: int, seed: int) -> list[HilbertCurve]:
    """Generate curves that partition space differently, so neighbours separated on one can be close on another."""
    rng = np.random.default_rng(seed)
    centre = np.median(sample, axis=0)
    num_axes = min(_AXES, len(centre))

    def build_curve() -> HilbertCurve:
        basis = np.linalg.qr(rng.normal(size=(len(centre), num_axes)))[0]
        spread = np.quantile(np.abs((sample - centre) @ basis), 0.68) or 1.0
        return HilbertCurve(
            centre, basis / spread, rng.uniform(-_MAX_SHIFT, _MAX_SHIFT, num_axes)
        )

    return [build_curve() for _ in range(num_curves)]
