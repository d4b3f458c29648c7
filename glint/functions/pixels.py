"""Model input from pictures of any size: resampling, centre crop and scaling per channel."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from glint.functions import pnm

SIZE = 224
#: Mean and spread of red, green and blue (0 to 1) that image-text models of this input size were trained with.
MEAN = np.array([0.48145466, 0.4578275, 0.40821073])
SPREAD = np.array([0.26862954, 0.26130258, 0.27577711])


def _bicubic(x: np.ndarray, a: float = -0.5) -> np.ndarray:
    x = np.abs(x)
    near = ((a + 2) * x - (a + 3)) * x * x + 1
    far = a * (((x - 5) * x + 8) * x - 4)
    return np.where(x < 1, near, np.where(x < 2, far, 0.0))


def resize_weights(length: int, resized: int, size: int) -> tuple[int, np.ndarray]:
    """How the middle ``size`` pixels of a side resized from ``length`` follow from its own pixels.

    Returns the first pixel that is needed, and a row of weights per new pixel.
    When a side shrinks, the kernel widens so that every pixel counts.
    """
    scale = length / resized
    center = (np.arange(size) + (resized - size) // 2 + 0.5) * scale
    reach = 2 * max(scale, 1.0)
    first, last = max(int(center[0] - reach), 0), min(int(center[-1] + reach) + 1, length)
    weights = _bicubic((np.arange(first, last) + 0.5 - center[:, None]) / max(scale, 1.0))
    return first, weights / weights.sum(axis=1, keepdims=True)


def model_input(data: bytes, size: int = SIZE, weights: Callable = resize_weights) -> np.ndarray:
    """A raw PGM or PPM picture as a ``3 × size × size`` tensor.

    The shorter side becomes ``size``, the longer one keeps the proportion,
    rounded down, and only its middle is kept. A grey picture has three equal channels.
    Whoever encodes many pictures can pass ``resize_weights`` with a cache.
    """
    width, height, channels, start, error = pnm.parse_header(data)
    if error or not width or not height:
        raise ValueError(error or "no_pixels")
    pixels = np.frombuffer(data, dtype=np.uint8, offset=start).reshape(height, width, channels)
    short = min(width, height)
    top, rows = weights(height, size * height // short, size)
    left, columns = weights(width, size * width // short, size)
    pixels = pixels[top : top + rows.shape[1], left : left + columns.shape[1]].astype(np.float64)
    resized = np.einsum("yh,hwc->cyw", rows, pixels, optimize=True) @ columns.T
    scaled = np.clip(resized, 0, 255) / 255
    return ((scaled - MEAN[:, None, None]) / SPREAD[:, None, None]).astype(np.float32)
