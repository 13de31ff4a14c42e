"""Line numbers of plain files equal those of a plain read, however the files are divided."""

import random
import re

import pytest

from sentiflow.sources import text_files

ENDS = re.compile(rb"\r\n|\n|\r")


@pytest.fixture()
def files(tmp_path):
    """Made-up files with every kind of line end, empty lines, byte-order marks and no last line end."""
    rng = random.Random(1)
    held = {
        "a+one %20é.txt": b"".join(rng.choice([b"", b"x", "é漢 ".encode() * rng.randrange(9), b"word " * rng.randrange(40)]) + rng.choice([b"\n", b"\r\n", b"\r"]) for _ in range(100)),
        "b.txt": b"\xef\xbb\xbffirst\n\xef\xbb\xbfsecond\n\nlast",
        "c.txt": b"\n",
        "d.txt": b"",
        "e.txt": b"\r\n" * 150,
    }
    for name, data in held.items():
        (tmp_path / name).write_bytes(data)
    want = []
    for name, data in held.items():
        lines = ENDS.split(data.removeprefix(b"\xef\xbb\xbf"))
        want += [(name, k, line.decode()) for k, line in enumerate(lines[:-1] if not lines[-1] else lines, 1)]
    return str(tmp_path), sorted(want)


@pytest.mark.parametrize("split", [150, 1000, 1 << 27])
def test_lines_are_numbered_across_splits(spark, files, split):
    folder, want = files
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        assert sorted(tuple(r) for r in text_files.read_lines(spark, folder).collect()) == want
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_score_files_are_read_by_their_own_headers(spark, tmp_path, scratch):
    (tmp_path / "a.csv").write_text("label,score\n1,0.25\n0,oops\n\n0,1e-1\n")
    (tmp_path / "b.csv").write_text("id, score ,label\n7,0.5,1\n8,0.75,2\n")
    (tmp_path / "c.csv").write_text("name,value\n1,2\n")
    got = text_files.read_score_files(spark, str(tmp_path), f"{scratch}/rejected").collect()
    assert sorted(map(tuple, got)) == [("a.csv", 2, 1, 0.25), ("a.csv", 5, 0, 0.1), ("b.csv", 2, 1, 0.5)]
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert sorted((r.file_name, r.line_no) for r in rejected) == [("a.csv", 3), ("a.csv", 4), ("b.csv", 3), ("c.csv", 2)]
