"""Raw PGM (P5) and PPM (P6) images in a binary column.

The header ``P5|P6 \\n width space height \\n 255 \\n`` is read with column
expressions, so validation, byte counts and checksums stay in the JVM. Pixel
arithmetic (grey grids for the pixel encoder) runs in an Arrow UDF with NumPy.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Header of a raw PGM/PPM with an 8-bit maximum value.
HEADER_PATTERN = r"^(P[56])\n([0-9]+) ([0-9]+)\n255\n"
_HEADER_RE = re.compile(HEADER_PATTERN.encode("ascii"))
_HEAD_BYTES = 64


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def header_fields(image) -> dict[str, Column]:
    """Columns magic, width, height, channels, header_len, error for an image column.

    ``error`` is one of null_bytes, empty, bad_header, wrong_length, or NULL
    when the bytes decode.
    """
    img = _col(image)
    # Sizes padded with zeros can make a header longer than usual; only then is more of the image read as text.
    head = F.decode(F.substring(img, 1, _HEAD_BYTES), "ISO-8859-1")
    head = F.when(head.rlike(r"^P[56]\n[0-9 \n]*\z"), F.decode(img, "ISO-8859-1")).otherwise(head)
    magic = F.regexp_extract(head, HEADER_PATTERN, 1)
    w_txt = F.regexp_extract(head, HEADER_PATTERN, 2)
    h_txt = F.regexp_extract(head, HEADER_PATTERN, 3)
    width = F.when(magic != "", w_txt.try_cast("bigint"))
    height = F.when(magic != "", h_txt.try_cast("bigint"))
    channels = F.when(magic == "P5", F.lit(1)).when(magic == "P6", F.lit(3))
    header_len = F.length(F.regexp_extract(head, HEADER_PATTERN, 0))
    expected = F.try_multiply(F.try_multiply(width, height), channels.cast("bigint"))
    error = (
        F.when(img.isNull(), "null_bytes")
        .when(F.length(img) == 0, "empty")
        .when((magic == "") | width.isNull() | height.isNull(), "bad_header")
        .when(expected.isNull() | ((F.length(img) - header_len) != expected), "wrong_length")
    )
    ok = error.isNull()
    return {
        "magic": F.when(ok, magic),
        "width": F.when(ok, width.cast("int")),
        "height": F.when(ok, height.cast("int")),
        "channels": F.when(ok, channels),
        "header_len": F.when(ok, header_len),
        "error": error,
    }


def pixel_bytes(image, header_len: Column) -> Column:
    """The pixel bytes after the header."""
    return F.substring(_col(image), header_len + 1, 2147483647)


def encode_pnm(width, height, channels, pixels) -> Column:
    """Raw PGM (one channel) or PPM (three channels) bytes from decoded pixels."""
    magic = F.when(_col(channels) == 1, F.lit("P5")).when(_col(channels) == 3, F.lit("P6"))
    header = F.concat(magic, F.lit("\n"), _col(width).cast("string"), F.lit(" "),
                      _col(height).cast("string"), F.lit("\n255\n"))
    return F.concat(F.encode(header, "US-ASCII"), _col(pixels))


def parse_header(data: bytes | None):
    """(width, height, channels, header_len, error) of raw bytes, for NumPy code paths."""
    if data is None:
        return None, None, None, None, "null_bytes"
    if len(data) == 0:
        return None, None, None, None, "empty"
    m = _HEADER_RE.match(data)
    if m is None:
        return None, None, None, None, "bad_header"
    w, h = int(m.group(2)), int(m.group(3))
    c = 1 if m.group(1) == b"P5" else 3
    if len(data) - m.end() != w * h * c:
        return None, None, None, None, "wrong_length"
    return w, h, c, m.end(), None


GRID_SCHEMA = T.StructType(
    [
        T.StructField("pixels", T.ArrayType(T.FloatType())),
        T.StructField("error", T.StringType()),
    ]
)


def grey_grid_values(data: bytes | None, grid: int = 8, center: float = 128.0, spread: float = 256.0):
    """Block-mean grey grid of one raw image, as (values, error).

    The grey value of a pixel is the pixel for PGM and (r+g+b)/3 for PPM; the
    image is cut into grid × grid equal blocks and block mean m gives
    (m − center) / spread, blocks row by row from the top left.
    """
    w, h, c, off, err = parse_header(data)
    if err is not None:
        return None, err
    if w % grid or h % grid or w == 0 or h == 0:
        return None, "not_divisible"
    px = np.frombuffer(data, dtype=np.uint8, offset=off).astype(np.int64).reshape(h, w, c)
    sums = px.sum(axis=2)
    bh, bw = h // grid, w // grid
    block = sums.reshape(grid, bh, grid, bw).sum(axis=(1, 3)).astype(np.float64)
    mean = block / float(c * bh * bw)
    return ((mean - center) / spread).astype(np.float32).reshape(-1), None


def grey_grid(image, grid: int = 8, center: float = 128.0, spread: float = 256.0) -> Column:
    """Arrow UDF: struct(pixels array<float>, error) for an image column."""

    @F.pandas_udf(GRID_SCHEMA)
    def _grid(images: pd.Series) -> pd.DataFrame:
        values, errors = [], []
        for data in images:
            vals, err = grey_grid_values(data, grid, center, spread)
            values.append(vals)
            errors.append(err)
        return pd.DataFrame({"pixels": values, "error": errors})

    return _grid(_col(image))
