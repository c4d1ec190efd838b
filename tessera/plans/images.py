"""Thumbnails of uploaded images.

Each image is decoded and shrunk to ``max(1, w // 2)`` by ``max(1, h // 2)``
by box averaging: output pixel (x, y) is the mean of the input block of
columns ``x*w//W .. (x+1)*w//W - 1`` and rows ``y*h//H .. (y+1)*h//H - 1``,
rounded half up, per channel.  Pixels are stored row by row from the top,
three bytes per pixel in blue, green, red order.

Decoding and resampling run in ``mapInPandas`` with NumPy, one image at a
time inside each task; a small helper reads BMP files (1 to 32 bits per pixel,
plain or run-length encoded, either row order), which is what the upload
folders hold.  Files that do not decode are counted, not thumbnailed.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import new_work_dir, ship_package, with_small_batches
from tessera.sinks.objects import write_object
from tessera.sources.tables import read_table

TASKS_PER_CORE = 16
THUMB_SCHEMA = ("path string, width int, height int, channels int, data binary, "
                "decoded boolean")


# Bits per pixel that each compression kind allows: none, two run-length codes, colour masks.
BMP_KINDS = {0: (1, 4, 8, 16, 24, 32), 1: (8,), 2: (4,), 3: (16, 32)}
HIGH_COLOUR = (0x1F, 0x3E0, 0x7C00)  # blue, green and red in 16 bits


def unpack_runs(data: bytes, w: int, h: int, bpp: int) -> np.ndarray:
    """Palette indexes (h, w) of run-length encoded pixels, in stored row order."""
    out = np.zeros((h, w), np.uint8)
    x = y = i = 0
    while i + 1 < len(data) and y < h:
        n, value = data[i], data[i + 1]
        i += 2
        if n == 0 and value == 0:       # end of row
            x, y = 0, y + 1
        elif n == 0 and value == 1:     # end of image
            break
        elif n == 0 and value == 2:     # move right and on
            x, y, i = x + data[i], y + data[i + 1], i + 2
        else:
            run = np.array([value], np.uint8)
            if n == 0:                  # that many pixels as they are, padded to 16 bits
                n, size = value, (value * bpp + 7) // 8
                run = np.frombuffer(data, np.uint8, size, i)
                i += size + size % 2
            if bpp == 4:
                run = np.stack([run >> 4, run & 15], axis=1).ravel()
            run = np.resize(run, n)[: max(0, w - x)]
            out[y, x:x + len(run)] = run
            x += n
    return out


def masked_channel(pixels: np.ndarray, mask: int) -> np.ndarray:
    """The bits of ``mask`` as a value from 0 to 255."""
    lowest = mask & -mask or 1
    top = mask // lowest or 1
    return (((pixels & mask) // lowest * 255 + top // 2) // top).astype(np.uint8)


def decode_bmp(blob: bytes) -> np.ndarray | None:
    """Pixels of a BMP file as an (h, w, 3) uint8 array in BGR order, top row
    first; None when the bytes are not such a file."""
    try:
        if blob is None or blob[:2] != b"BM":
            return None
        offset, header = struct.unpack_from("<II", blob, 10)
        if len(blob) < 14 + header or 12 < header < 40 or header < 12:
            return None
        if header == 12:
            (w, h, _planes, bpp), comp, colours = struct.unpack_from("<HHHH", blob, 18), 0, 0
        else:
            w, h, _planes, bpp, comp = struct.unpack_from("<iiHHI", blob, 18)
            colours, = struct.unpack_from("<I", blob, 46)
        if w <= 0 or h == 0 or bpp not in BMP_KINDS.get(comp, ()):
            return None
        top_down, h = h < 0, abs(h)
        if comp in (1, 2):
            if w * h > 128 * len(blob):  # two bytes stand for at most 255 pixels
                return None
            index = unpack_runs(blob[offset:], w, h, bpp)
        else:
            stride = ((w * bpp + 31) // 32) * 4
            rows = np.frombuffer(blob, np.uint8, stride * h, offset).reshape(h, stride)
        if bpp == 16 or comp == 3:
            masks = struct.unpack_from("<III", blob, 54)[::-1] if comp == 3 else HIGH_COLOUR
            pixels = rows.view(f"<u{bpp // 8}")[:, :w].astype(np.int64)
            px = np.stack([masked_channel(pixels, m) for m in masks], axis=2)
        elif bpp >= 24:
            px = rows[:, : w * bpp // 8].reshape(h, w, bpp // 8)[:, :, :3]
        else:
            if comp == 0:
                bits = np.unpackbits(rows, axis=1)[:, : w * bpp].reshape(h, w, bpp)
                index = bits.dot(1 << np.arange(bpp - 1, -1, -1))
            colours, entry = colours or 1 << bpp, 3 if header == 12 else 4
            palette = np.frombuffer(blob, np.uint8, entry * colours, 14 + header).reshape(colours, entry)
            px = palette[index][:, :, :3]
        return np.ascontiguousarray(px if top_down else px[::-1])
    except (struct.error, ValueError, IndexError):
        return None


def encode_bmp(px: np.ndarray) -> bytes:
    """A 24-bit BMP file of (h, w, 3) pixels in BGR order, top row first."""
    h, w, _ = px.shape
    rows = np.zeros((h, (3 * w + 3) // 4 * 4), np.uint8)
    rows[:, : 3 * w] = px[::-1].reshape(h, 3 * w)
    return struct.pack("<2sIIIIiiHHIIiiII", b"BM", 54 + rows.size, 0, 54, 40, w, h, 1, 24, 0,
                       rows.size, 0, 0, 0, 0) + rows.tobytes()


def box_half(px: np.ndarray) -> np.ndarray:
    """Shrink to half size (at least one pixel) by block means, half up."""
    h, w, c = px.shape
    big_w, big_h = max(1, w // 2), max(1, h // 2)
    xs = (np.arange(big_w + 1) * w) // big_w
    ys = (np.arange(big_h + 1) * h) // big_h
    # Summed-area table: any block sum is four lookups.
    sat = np.zeros((h + 1, w + 1, c), np.int64)
    sat[1:, 1:] = px.astype(np.int64).cumsum(0).cumsum(1)
    y0, y1 = ys[:-1][:, None], ys[1:][:, None]
    x0, x1 = xs[:-1][None, :], xs[1:][None, :]
    total = sat[y1, x1] - sat[y0, x1] - sat[y1, x0] + sat[y0, x0]
    count = ((y1 - y0) * (x1 - x0))[:, :, None]
    return ((2 * total + count) // (2 * count)).astype(np.uint8)


def resized_key() -> Column:
    """Where the thumbnail of ``path`` is stored: the same key in bucket ``<bucket>-resized``."""
    return F.regexp_replace("path", r"^[A-Za-z0-9]+://([^/]+)/", "$1-resized/")


def thumbnails(landed: DataFrame, suffix: str = ".bmp", target_root: str | None = None) -> DataFrame:
    """Thumbnail attempt per object whose path ends in ``suffix``; the
    ``decoded`` flag separates thumbnails from undecodable files.

    With ``target_root`` each task also stores its thumbnails as BMP files below
    that folder, under ``resized_key``.  A repeated task replaces its files.
    """
    ship_package(landed.sparkSession)

    def shrink(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for path, blob, key in zip(frame["path"], frame["content"], frame["key"]):
                px = decode_bmp(bytes(blob)) if blob is not None else None
                if px is None:
                    out.append((path, None, None, None, None, False))
                    continue
                small = box_half(px)
                if target_root is not None:
                    write_object(target_root, key, encode_bmp(small))
                out.append((path, small.shape[1], small.shape[0], 3, small.tobytes(), True))
            yield pd.DataFrame(out, columns=["path", "width", "height", "channels", "data",
                                             "decoded"])

    images = landed.where(F.col("path").endswith(suffix)).select(
        "path", "content", resized_key().alias("key"))
    return images.mapInPandas(shrink, THUMB_SCHEMA)


def bgr_pixels(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Pixels of a decoded picture with one (grey), three or four (with opacity) channels,
    always as blue, green and red."""
    px = np.frombuffer(data, np.uint8).reshape(height, width, channels)
    return np.repeat(px, 3, axis=2) if channels == 1 else px[:, :, :3]


def picture_thumbnails(spark: SparkSession, folder: str, target_root: str | None = None,
                       mounted_at: str | None = None) -> DataFrame:
    """As ``thumbnails``, for all picture files below ``folder`` in a format that Spark
    decodes, such as PNG and JPEG.

    Where buckets are mounted as subfolders of ``mounted_at``, that part of each path
    is replaced by ``s3a://``.  Stored thumbnails hold BMP data under their old names.
    """
    ship_package(spark)

    def shrink(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for path, key, h, w, channels, data in frame.itertuples(index=False):
                if h <= 0 or w <= 0:
                    out.append((path, None, None, None, None, False))
                    continue
                small = box_half(bgr_pixels(data, h, w, channels))
                if target_root is not None:
                    write_object(target_root, key, encode_bmp(small))
                out.append((path, small.shape[1], small.shape[0], 3, small.tobytes(), True))
            yield pd.DataFrame(out, columns=["path", "width", "height", "channels", "data", "decoded"])

    files = (spark.read.format("image").option("dropInvalid", "false").option("recursiveFileLookup", "true").load(folder))
    path = F.url_decode(F.replace("image.origin", F.lit("+"), F.lit("%2B")))
    if mounted_at is not None:
        mount = re.sub("^[a-z0-9]+:/+", "/", mounted_at).rstrip("/")  # URLs of one file differ in their slashes
        path = F.concat(F.lit("s3a:/"), F.element_at(F.split(path, re.escape(mount), 2), 2))
    pictures = files.select(path.alias("path"), "image.height", "image.width", "image.nChannels", "image.data")
    # Spark would start a task for every few files, which takes longer than the files do
    pictures = pictures.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
    return (pictures.select("path", resized_key().alias("key"), "height", "width", "nChannels", "data")
            .mapInPandas(shrink, THUMB_SCHEMA))


def store_thumbnails(landed: DataFrame, target_root: str, table_path: str,
                     counts_path: str) -> DataFrame:
    """Make thumbnails, store each below ``target_root`` and all as a table, and
    the count of undecodable files beside it; returns the table."""
    return store_attempts(thumbnails(landed, target_root=target_root), table_path, counts_path)


def store_attempts(attempts: DataFrame, table_path: str, counts_path: str) -> DataFrame:
    """Write thumbnail attempts as a table of thumbnails and a count of undecodable files."""
    spark = attempts.sparkSession
    with with_small_batches(spark, 32):
        attempts.write.mode("overwrite").parquet(f"{table_path}_attempts")
    stored = spark.read.parquet(f"{table_path}_attempts")
    stored.where("decoded").drop("decoded").write.mode("overwrite").parquet(table_path)
    stored.agg(F.count_if(~F.col("decoded")).alias("undecodable")) \
        .write.mode("overwrite").parquet(counts_path)
    return spark.read.parquet(table_path)


def thumbnails_report(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "thumbnails")
    table = store_thumbnails(read_table(spark, root, "landed_files"), f"{work}/objects",
                             f"{work}/thumbnails", f"{work}/undecodable")
    return table.select("path", "width", "height", "channels", "data")
