import math

import numpy as np
import pytest

from glint.functions.pixels import MEAN, SPREAD, model_input


def pnm(pixels):
    height, width, channels = pixels.shape
    return f"{'P5' if channels == 1 else 'P6'}\n{width} {height}\n255\n".encode() + pixels.astype(np.uint8).tobytes()


def plain_pixel(pixels, resized, y, x, c):
    """One pixel of the resized picture, as a sum over all pixels of the original."""

    def kernel(t):
        t = abs(t)
        return 1.5 * t**3 - 2.5 * t**2 + 1 if t < 1 else -0.5 * t**3 + 2.5 * t**2 - 4 * t + 2 if t < 2 else 0.0

    def weights(length, new, at):
        scale = length / new
        found = [kernel((i + 0.5 - (at + 0.5) * scale) / max(scale, 1)) for i in range(length)]
        return [w / sum(found) for w in found]

    rows, columns = weights(pixels.shape[0], resized[0], y), weights(pixels.shape[1], resized[1], x)
    value = sum(rows[i] * columns[j] * float(pixels[i, j, c]) for i in range(len(rows)) for j in range(len(columns)))
    return (min(max(value, 0), 255) / 255 - MEAN[c]) / SPREAD[c]


@pytest.mark.parametrize("height, width", [(8, 8), (12, 10), (5, 31), (300, 260), (224, 224), (1, 40)])
def test_input_equals_a_plain_calculation_per_pixel(height, width):
    pick = np.random.default_rng(height)
    pixels = pick.integers(0, 256, (height, width, 3))
    tensor = model_input(pnm(pixels))
    assert tensor.shape == (3, 224, 224)
    short = min(height, width)
    resized = 224 * height // short, 224 * width // short
    top, left = (resized[0] - 224) // 2, (resized[1] - 224) // 2
    for y, x, c in [(0, 0, 0), (223, 223, 2), (0, 223, 1), (100, 57, 0), (31, 200, 2)]:
        assert math.isclose(tensor[c, y, x], plain_pixel(pixels, resized, top + y, left + x, c), abs_tol=1e-4)


def test_grey_and_flat_pictures():
    grey = np.random.default_rng(1).integers(0, 256, (20, 30, 1))
    assert (model_input(pnm(grey)) == model_input(pnm(np.repeat(grey, 3, axis=2)))).all()
    flat = [model_input(pnm(np.full((h, w, 1), 90))) for h, w in ((8, 8), (7, 500), (333, 90))]
    assert np.allclose(flat[0], flat[1], atol=1e-6) and np.allclose(flat[0], flat[2], atol=1e-6)
    with pytest.raises(ValueError):
        model_input(b"P5\n0 4\n255\n")
