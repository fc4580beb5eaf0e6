"""Hilbert curve indexing of randomly projected and shifted vectors."""

from dataclasses import dataclass

import numpy as np

KEY_BITS = 62
MAX_AXIS_BITS = 16

# Fraction of each axis reserved for a curve's random shift.
SHIFT_FRACTION = 0.125


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords`` on a grid of side ``2 ** bits`` (Skilling, 2004)."""
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved axis bits form the Gray code of the Hilbert index.
    indices = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            indices = indices << 1 | (indices ^ axis >> level) & 1
    return indices


@dataclass(frozen=True)
class ShiftedCurves:
    """Projection directions, projected sample quantiles and random shifts for each curve and axis."""

    directions: np.ndarray
    quantiles: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_curves: int, num_axes: int, seed: int
    ) -> "ShiftedCurves":
        """Fit curves to a sample. Quantile scaling fills the grid evenly regardless of vector scale or outliers."""
        rng = np.random.default_rng(seed)
        num_axes = min(num_axes, sample.shape[1], KEY_BITS)
        directions = np.linalg.qr(
            rng.standard_normal((num_curves, sample.shape[1], num_axes))
        ).Q
        quantiles = np.quantile(sample @ directions, np.linspace(0, 1, 65), axis=1)
        return cls(
            directions,
            np.moveaxis(quantiles, 0, -1),
            rng.uniform(0, SHIFT_FRACTION, (num_curves, num_axes)),
        )

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return Hilbert indices with one row per vector and one column per curve."""
        bits = min(KEY_BITS // self.shifts.shape[1], MAX_AXIS_BITS)
        levels = np.linspace(0, 1 - SHIFT_FRACTION, self.quantiles.shape[-1])
        keys = []
        for directions, quantiles, shift in zip(
            self.directions, self.quantiles, self.shifts
        ):
            projected = np.nan_to_num(vectors @ directions)
            unit_coords = (
                np.column_stack(
                    [
                        np.interp(*axis_data, levels)
                        for axis_data in zip(projected.T, quantiles)
                    ]
                )
                + shift
            )
            keys.append(hilbert_index(unit_coords * (1 << bits), bits))
        return np.column_stack(keys)
