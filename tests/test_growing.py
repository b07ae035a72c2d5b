"""Files that grow while they are followed: every line once and whole, wherever appends and ranges cut."""

import io
import random

from feedscope.sources.growing import GrowingLinesReader, follow_lines, lines_ending_in


def test_any_ranges_give_every_line_once():
    rng = random.Random(2)
    data = b"".join(bytes(rng.choices(b"ab \r\xc3\xa9", k=rng.choice((0, 1, 7, 40)))) + b"\n" for _ in range(60)) + b"cut off"
    expected, at = [], 0
    for line in data.split(b"\n")[:-1]:
        expected.append((at, line))
        at += len(line) + 1
    for _ in range(50):
        cuts = sorted({0, len(data), *(rng.randrange(len(data)) for _ in range(rng.randrange(30)))})
        got = [pair for low, high in zip(cuts, cuts[1:]) for batch in lines_ending_in(io.BytesIO(data), low, high) for pair in zip(*batch)]
        assert got == expected


def test_line_longer_than_a_chunk():
    data = b"a\n" + b"x" * (3 << 20) + b"\nb\n"
    half = len(data) // 2
    got = [p for low, high in ((0, half), (half, len(data))) for batch in lines_ending_in(io.BytesIO(data), low, high) for p in zip(*batch)]
    assert [(at, len(line)) for at, line in got] == [(0, 1), (2, 3 << 20), ((3 << 20) + 3, 1)]


def test_appends_and_restart(spark, tmp_path):
    folder = tmp_path / "archive"
    folder.mkdir()
    (folder / "_hidden").write_text("no\n")
    assert GrowingLinesReader(str(tmp_path / "missing"), 10).latestOffset() == {}

    def follow(*appends):
        query = follow_lines(spark, str(folder), str(tmp_path / "sink"), str(tmp_path / "checkpoint"))
        try:
            for name, data in appends:
                with open(folder / name, "ab") as file:
                    file.write(data)
                query.processAllAvailable()
        finally:
            query.stop()
        return sorted(tuple(r) for r in spark.read.parquet(str(tmp_path / "sink")).collect())

    first = [("a", 0, "one"), ("a", 4, " two\r"), ("b", 0, "same"), ("b", 5, "same")]
    assert follow(("a", b"one\n two\r\nthr"), ("b", b"same\nsame\n")) == first
    # The cut line ends after a restart, and comes whole from its first byte.
    assert follow(("a", b"e"), ("a", "e é\n\nlast".encode()), ("c", b"new\n")) == sorted(
        [*first, ("a", 10, "three é"), ("a", 19, ""), ("c", 0, "new")])
