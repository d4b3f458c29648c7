import hashlib

from glint.plans import gallery
from glint.sources.tables import SCHEMAS

ROOT = "/mnt/media/photo_library"


def pgm(grey, width=8, height=8):
    return f"P5\n{width} {height}\n255\n".encode() + bytes([grey]) * (width * height)


def write_sources(spark, folder):
    """Small tables made up for these tests: one picture in both sources, one with two labels, one of an odd size."""
    grey, white, odd, filed = pgm(7), pgm(255), pgm(9, 5, 4), pgm(64)
    dump = [(1, 0, grey), (1, 0, grey), (2, 1, grey), (3, 0, white), (4, 0, odd), (5, 0, b"P5 cut"), (6, 99, white), (7, 0, None)]
    rows = [(i, "d", " Train ", label, image, "PGM", "u", None) for i, label, image in dump]
    spark.createDataFrame(rows, SCHEMAS["images"]).repartition(3).write.parquet(f"{folder}/images.parquet")
    files = [("Cat/a.pgm", filed), ("dog/old/b.PGM", filed), ("Dog/c.pgm", white), ("Cat/._c.pgm", white), ("x.pgm", white), ("Cat/d.pgm", b"")]
    rows = [(f"{ROOT}/{path}", None, len(content), content) for path, content in files]
    spark.createDataFrame(rows, SCHEMAS["image_files"]).write.parquet(f"{folder}/image_files.parquet")
    spark.createDataFrame([(0, "cat", "Cat", "g"), (1, "dog", "Dog", "g")], SCHEMAS["label_names"]).write.parquet(f"{folder}/label_names.parquet")
    return {name: hashlib.md5(data).hexdigest() for name, data in {"grey": grey, "white": white, "odd": odd, "filed": filed}.items()}


def test_each_picture_once_with_all_its_labels(spark, tmp_path):
    md5 = write_sources(spark, tmp_path)
    found = {r.image_md5: r for r in gallery.merge_picture_sources(spark, str(tmp_path)).collect()}
    counts = {name: (found[m].n_images, found[m].n_files, found[m].labels) for name, m in md5.items()}
    assert counts == {"grey": (2, 0, [0, 1]), "white": (1, 1, [0, 1]), "odd": (1, 0, [0]), "filed": (0, 2, [0, 1])}
    assert len(found) == 4
    assert found[md5["odd"]].embedding is None and found[md5["white"]].embedding == [127 / 256] * 64


def test_written_gallery_has_one_copy_of_the_bytes(spark, tmp_path):
    md5 = write_sources(spark, tmp_path)
    read = lambda name: spark.read.parquet(f"{tmp_path}/{name}.parquet")
    valid = gallery.im.ingest(read("images"), read("label_names")).where("reason is null")
    kept = gallery.im.library_images(gallery.im.library_entries(read("image_files"), read("label_names")))
    rows = gallery.gallery_with_bytes(gallery.distinct_pictures(valid, kept), read("images"), read("image_files")).collect()
    assert sorted(hashlib.md5(r.image).hexdigest() for r in rows) == sorted(md5.values())
    assert all(hashlib.md5(r.image).hexdigest() == r.image_md5 for r in rows)
