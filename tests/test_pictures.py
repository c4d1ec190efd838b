"""Thumbnails of picture files that Spark decodes."""

import os
import struct
import zlib

import numpy as np

from tessera.plans import images


def png(px, kind):
    """A PNG file of (h, w, channels) pixels; kinds: 0 grey, 2 colour, 6 colour with opacity."""
    def chunk(name, data):
        return struct.pack(">I", len(data)) + name + data + struct.pack(">I", zlib.crc32(name + data))
    h, w, _ = px.shape
    rows = b"".join(b"\0" + row.tobytes() for row in px)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, kind, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b""))


def test_pictures_are_halved_and_stored(spark, scratch):
    rng = np.random.default_rng(2)
    folder = f"{scratch}/buckets/inbox/up loads"
    os.makedirs(folder)
    want = {}
    for name, kind, channels, size in (("grey.png", 0, 1, (6, 4)), ("a+b%2F 50%.png", 2, 3, (5, 7)), ("clear.png", 6, 4, (1, 1))):
        px = rng.integers(0, 256, (*size, channels), np.uint8)
        if channels == 4:
            px[:, :, 3] = 255
        with open(f"{folder}/{name}", "wb") as f:
            f.write(png(px, kind))
        bgr = np.repeat(px, 3, axis=2) if channels == 1 else px[:, :, 2::-1]
        want[f"s3a://inbox/up loads/{name}"] = images.box_half(bgr)
    with open(f"{folder}/broken.jpg", "wb") as f:
        f.write(b"no picture")
    got = {r.path: r for r in images.picture_thumbnails(spark, f"{scratch}/buckets", f"{scratch}/out", f"{scratch}/buckets").collect()}
    assert not got.pop("s3a://inbox/up loads/broken.jpg").decoded and got.keys() == want.keys()
    for path, small in want.items():
        assert (got[path].height, got[path].width) == small.shape[:2] and bytes(got[path].data) == small.tobytes()
        with open(f"{scratch}/out/inbox-resized/{path[12:]}", "rb") as f:
            assert (images.decode_bmp(f.read()) == small).all()


def test_many_small_pictures_share_tasks(spark, scratch):
    os.makedirs(f"{scratch}/buckets/inbox")
    cores = spark.sparkContext.defaultParallelism
    data = png(np.zeros((2, 2, 3), np.uint8), 2)
    for i in range(16 * cores + 10):
        with open(f"{scratch}/buckets/inbox/{i}.png", "wb") as f:
            f.write(data)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1")  # every file on its own
    try:
        made = images.picture_thumbnails(spark, f"{scratch}/buckets")
        assert made.rdd.getNumPartitions() <= 16 * cores
        assert made.where("decoded").count() == 16 * cores + 10
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
