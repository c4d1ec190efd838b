import datetime as dt
import json
import pathlib
import struct

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, canon_rows
from tessera.plans import images
from tessera.sources.streams import folder_stream
from tessera.streaming import landing as landing_stream
LISTING = "path string, modificationTime timestamp, length long, content binary"


def listing(spark, rows):
    utc = dt.timezone.utc
    return spark.createDataFrame(
        [(p, dt.datetime(2024, 1, 2, 12, tzinfo=utc) if t is None else t, n, None)
         for p, t, n in rows], LISTING)


def bmp(pixels_bgr, bpp=24, top_down=False):
    """Encode an (h, w, 3) array as an uncompressed BMP."""
    h, w, _ = pixels_bgr.shape
    stride = ((w * bpp + 31) // 32) * 4
    rows = []
    order = range(h) if top_down else range(h - 1, -1, -1)
    for y in order:
        if bpp == 24:
            line = pixels_bgr[y].astype(np.uint8).tobytes()
        else:
            line = np.concatenate([pixels_bgr[y], np.zeros((w, 1), np.uint8)], 1).tobytes()
        rows.append(line + b"\0" * (stride - len(line)))
    data = b"".join(rows)
    info = struct.pack("<IiiHHIIiiII", 40, w, -h if top_down else h, 1, bpp, 0, len(data),
                       2835, 2835, 0, 0)
    head = struct.pack("<2sIHHI", b"BM", 54 + len(data), 0, 0, 54)
    return head + info + data


def box_by_hand(px):
    h, w, _ = px.shape
    big_w, big_h = max(1, w // 2), max(1, h // 2)
    out = np.zeros((big_h, big_w, 3), np.uint8)
    for y in range(big_h):
        for x in range(big_w):
            block = px[y * h // big_h:(y + 1) * h // big_h, x * w // big_w:(x + 1) * w // big_w]
            for c in range(3):
                total, n = int(block[:, :, c].sum()), block.shape[0] * block.shape[1]
                out[y, x, c] = (2 * total + n) // (2 * n)
    return out


def test_thumbnails_match_box_filter_by_hand(spark):
    rng = np.random.default_rng(7)
    shapes = [(1, 1), (1, 7), (5, 1), (3, 3), (80, 96), (7, 10)]
    rows, expected = [], {}
    for i, (h, w) in enumerate(shapes):
        px = rng.integers(0, 256, (h, w, 3), dtype=np.uint8)
        if i == 3:
            px[:, :, 1] = px[:, :, 2] = px[:, :, 0]  # grey
        path = f"s3a://inbox/uploads/u/img{i}.bmp"
        rows.append((path, None, 1, bmp(px, 32 if i == 4 else 24, top_down=i == 5)))
        expected[path] = box_by_hand(px)
    rows.append(("s3a://inbox/uploads/u/broken.bmp", None, 1, b"BM\x00\x01"))
    rows.append(("s3a://inbox/uploads/u/notes.txt", None, 1, b"hello"))
    df = spark.createDataFrame(rows, LISTING)
    got = {r.path: r for r in images.thumbnails(df).collect()}
    assert got["s3a://inbox/uploads/u/broken.bmp"].decoded is False
    assert "s3a://inbox/uploads/u/notes.txt" not in got
    for path, want in expected.items():
        r = got[path]
        assert (r.height, r.width, r.channels) == (want.shape[0], want.shape[1], 3)
        assert bytes(r.data) == want.tobytes()


def test_thumbnails_are_stored_under_their_keys(spark, scratch):
    px = np.arange(4 * 6 * 3, dtype=np.uint8).reshape(4, 6, 3)
    keys = ["u/a b+c%20d.bmp", "top.bmp", "../../out.bmp"]
    df = spark.createDataFrame([(f"s3a://inbox/{k}", None, 1, bmp(px)) for k in keys], LISTING)
    table = images.store_thumbnails(df, f"file:{scratch}/objects", f"{scratch}/table", f"{scratch}/counts")
    assert table.count() == 3
    folder = pathlib.Path(scratch, "objects", "inbox-resized")
    for key in ["u/a b+c%20d.bmp", "top.bmp", "%2E%2E/%2E%2E/out.bmp"]:
        assert np.array_equal(images.decode_bmp((folder / key).read_bytes()), box_by_hand(px))


def bmp_file(w, h, bpp, compression, body, palette=b"", old_header=False):
    info = (struct.pack("<IHHHH", 12, w, h, 1, bpp) if old_header else
            struct.pack("<IiiHHIIiiII", 40, w, h, 1, bpp, compression, len(body), 0, 0, 0, 0))
    start = 14 + len(info) + len(palette)
    return struct.pack("<2sIII", b"BM", start + len(body), 0, start) + info + palette + body


def test_less_common_bmp_kinds():
    grey = b"".join(bytes([i, i, i, 0]) for i in range(256))
    # bottom row: 3 x 7, then 1 2 3 as they are; top row: two pixels on, then 2 x 9
    runs = bytes([3, 7, 0, 3, 1, 2, 3, 0, 0, 0, 0, 2, 2, 0, 2, 9, 0, 1])
    got = images.decode_bmp(bmp_file(6, 2, 8, 1, runs, grey))
    assert got[:, :, 0].tolist() == [[0, 0, 9, 9, 0, 0], [7, 7, 7, 1, 2, 3]]
    got = images.decode_bmp(bmp_file(5, 1, 4, 2, bytes([5, 0x12, 0, 1]), grey[:64]))
    assert got[0, :, 1].tolist() == [1, 2, 1, 2, 1]
    assert images.decode_bmp(bmp_file(9000, 9000, 8, 1, runs, grey)) is None
    got = images.decode_bmp(bmp_file(2, 1, 16, 0, struct.pack("<HH", 0x7C00, 0x03FF)))
    assert got.tolist() == [[[0, 0, 255], [255, 255, 0]]]
    masks = struct.pack("<III", 0xF800, 0x07E0, 0x001F)
    got = images.decode_bmp(bmp_file(2, 1, 16, 3, struct.pack("<HH", 0xF800, 0x07E0), masks))
    assert got.tolist() == [[[0, 0, 255], [0, 255, 0]]]
    got = images.decode_bmp(bmp_file(3, 1, 1, 0, b"\xa0\0\0\0", bytes([1, 2, 3, 4, 5, 6]), old_header=True))
    assert got.tolist() == [[[4, 5, 6], [1, 2, 3], [4, 5, 6]]]


def _stage(spark, df, folder, n):
    ordered = df.withColumn("_i", F.row_number().over(
        Window.orderBy("modificationTime", "path")))
    total = ordered.count()
    step = -(-total // n)
    for b in range(n):
        ordered.where((F.col("_i") > b * step) & (F.col("_i") <= (b + 1) * step)).drop("_i") \
            .coalesce(1).write.parquet(f"{folder}/b={b:03d}")


def test_thumbnail_stream_processes_each_path_once(spark, scratch, small):
    landed = spark.read.parquet(f"{small}/landed_files.parquet")
    _stage(spark, landed.unionByName(landed.limit(5)), f"{scratch}/src", 3)
    stream = folder_stream(spark, f"{scratch}/src", landed.schema, 1)
    landing_stream.start_thumbnails(stream, f"{scratch}/made", f"{scratch}/ck", available_now=True,
                                    target_root=f"{scratch}/objects").awaitTermination()
    got = landing_stream.stored_thumbnails(spark, f"{scratch}/made")
    assert got.groupBy("path").count().where("count > 1").count() == 0
    want = images.thumbnails(landed).where("decoded").drop("decoded")
    assert canon_rows(got.collect()) == canon_rows(want.collect())
    stored = [p for p in pathlib.Path(scratch, "objects").rglob("*.bmp") if p.is_file()]
    assert len(stored) == want.count()


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet")}
