import os
import struct
import tempfile
import zlib

from glint.operators import images as im
from glint.sources import library


def _png_rgb(w, h, rgb: bytes) -> bytes:
    """A minimal 8-bit RGB PNG, written by hand for the test."""

    def chunk(kind, data):
        return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data) & 0xFFFFFFFF)

    rows = b"".join(b"\x00" + rgb[y * w * 3:(y + 1) * w * 3] for y in range(h))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, 2, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))


def _write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_png_files_decode_to_rgb(spark, tmp_path):
    rgb = bytes([10, 20, 30, 40, 50, 60, 70, 80, 90, 100, 110, 120])
    _write(str(tmp_path / "img" / "x.png"), _png_rgb(2, 2, rgb))
    # Made-up corrupt file: PNG signature followed by junk.
    _write(str(tmp_path / "img" / "bad.png"), b"\x89PNG\r\n\x1a\njunk")
    got = {os.path.basename(r["path"]): r for r in library.decode_image_files(spark, str(tmp_path / "img")).collect()}
    assert (got["x.png"]["width"], got["x.png"]["height"], got["x.png"]["n_channels"]) == (2, 2, 3)
    assert bytes(got["x.png"]["pixels"]) == rgb
    assert got["bad.png"]["error"] == "undecodable"
