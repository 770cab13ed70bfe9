"""Real folders: every file is written, listed and read, whatever its name."""

import datetime as dt
import hashlib
import io
import os
import zipfile

from vitrine.functions.columns import MEDIA_ROOT
from vitrine.plans import images
from vitrine.sources.folders import list_files, read_binary_files, write_files
from vitrine.sources.tables import BINARY_FILES

WHEN = dt.datetime(2025, 1, 1)


def test_every_name_is_written_listed_and_read(spark, tmp_path):
    kept = {"a/_x.jpg": b"1", "a/.hidden": b"22", "a/b c%20é:?#.jpg": b"333", "deep/er/est/1.JPG": b"", "a/x.jpg": b"4", "a/X.jpg": b"5"}
    refused = ["/data/../etc/passwd", "/data", "/database/1.jpg", None, "/data/a/x.jpg/below"]
    rows = [(f"/data/{n}", c) for n, c in kept.items()] + [(p, b"bad") for p in refused] + [("/data/deep/../round.jpg", b"6")]
    folder = str(tmp_path / "root")
    for _ in range(2):
        report = write_files(spark.createDataFrame(rows, "path string, content binary"), "/data/", folder)
        assert {r.path for r in report.collect()} == set(refused)
        found = {r.path: bytes(r.content) for r in read_binary_files(spark, folder).collect()}
        assert found == {f"{folder}/{n}": c for n, c in {**kept, "round.jpg": b"6"}.items()}
    assert {r.path: r.length for r in list_files(spark, "file:" + folder).collect()} == {"file:" + p: len(c) for p, c in found.items()}


def test_paths_below_files_come_last_beside_a_row_for_the_whole_folder(spark, tmp_path):
    files = [f"/data/{i}.jpg" for i in range(40)]
    refused = ["/data", *(f"{p}/below" for p in files)]
    rows = spark.createDataFrame([(p, b"x") for p in refused + files], "path string, content binary")
    assert {r.path for r in write_files(rows, "/data", str(tmp_path / "root")).collect()} == set(refused)


def _zip(members):
    data = io.BytesIO()
    with zipfile.ZipFile(data, "w") as z:
        for name, content in members.items():
            z.writestr(name, content)
    return data.getvalue()


def test_archives_go_over_the_folder(spark, tmp_path):
    def stored(name, rows):
        listed = [(p, WHEN + dt.timedelta(days=d), len(c), c) for p, d, c in rows]
        spark.createDataFrame(listed, BINARY_FILES).write.parquet(str(tmp_path / f"{name}.parquet"))

    stored("image_files", [(f"file:{MEDIA_ROOT}/all_images/{n}", 0, b"old") for n in ("1.jpg", "_2.jpg")] + [("file:/elsewhere/3.jpg", 0, b"x")])
    newer = {"all_images/1.jpg": b"newest", "../out.jpg": b"x", "__MACOSX/._1": b"mac"}
    stored("image_archives", [("file:/in/b.zip", 2, _zip(newer)), ("file:/in/c.zip", 1, _zip({"all_images/1.jpg": b"new"})), ("file:/in/d.zip", 3, b"PK no zip")])
    report = str(tmp_path / "report")
    got = {r.path: (r.length, r.sha256) for r in images.update_image_folder(spark, str(tmp_path), report_path=report).collect()}
    want = {"all_images/1.jpg": b"newest", "all_images/_2.jpg": b"old", "__MACOSX/._1": b"mac"}
    assert got == {f"{MEDIA_ROOT}/{p}": (len(c), hashlib.sha256(c).hexdigest()) for p, c in want.items()}
    assert {os.path.basename(r.path) for r in spark.read.parquet(report).collect()} == {"3.jpg", "out.jpg", "d.zip"}
