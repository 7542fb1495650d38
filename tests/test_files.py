"""Directory-job queries: listing rules against DuckDB, content rules against plain Python."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from pathlib import Path

import pytest
from oracle import duck
from streamtally.streaming.jobs import run_to_end
from streamtally.streaming.sources import directory_stream


def java_split(s: str, d: str) -> list[str]:
    stripped = s.rstrip(d)
    if s and not stripped:
        return []
    return stripped.split(d)


def text_lines(content: bytes) -> list[str]:
    text = content.decode("utf-8", errors="replace")
    if text == "":
        return []
    parts = re.split("\r\n|\r|\n", text)
    if text.endswith(("\r", "\n")):
        parts = parts[:-1]
    return parts


@pytest.fixture(scope="module")
def listing(small_dir):
    con = duck(small_dir)
    cols = "file_id, path, file_name, modified, content"
    return [dict(zip(cols.split(", "), r)) for r in con.execute(f"SELECT {cols} FROM landed_files").fetchall()]


def _visible_top(f):
    return f["path"] == "/srv/tally/incoming/" + f["file_name"] and not f["file_name"].startswith(("_", "."))


def _readings(files) -> tuple[dict, int]:
    """The readings by file and line, and the number of quarantined lines, in plain Python."""
    first = {}
    for f in sorted(files, key=lambda f: (f["modified"], f["path"], f["file_id"])):
        if _visible_top(f) and f["file_name"].endswith(".csv"):
            first.setdefault(f["content"], f)
    found, bad = {}, 0
    for f in first.values():
        for no, line in enumerate(text_lines(f["content"].removeprefix(b"\xef\xbb\xbf")), 1):
            parts = [p.strip(" ") for p in line.split(",", 4)]
            if not line.strip(" ") or parts[0] == "reading_id":
                continue
            if len(parts) < 5 or not parts[0] or not re.fullmatch(r"(-?[0-9]+(\.[0-9]+)?|NaN)?", parts[3]):
                bad += 1
                continue
            level = float(parts[3]) if parts[3] not in ("", "NaN") else None
            found[f["file_id"], no] = (*parts[:3], level, parts[4])
    return found, bad


def test_watched_folder_is_read_once_across_a_stop(spark, scratch):
    """Made-up files: each accepted one is read by the first run that finds it, with all its lines."""
    folder = Path(scratch, "in")
    (folder / "sub").mkdir(parents=True)
    since = dt.datetime(2024, 2, 3, 9, tzinfo=dt.timezone.utc)

    def land(name: str, content: bytes, age_s: int = 0) -> None:
        (folder / name).write_bytes(content)
        os.utime(folder / name, (since.timestamp() - age_s,) * 2)

    def run() -> None:
        lines = directory_stream(spark, str(folder), ".csv", since)
        writer = lines.writeStream.option("path", f"{scratch}/out").option("checkpointLocation", f"{scratch}/checkpoint")
        run_to_end(writer.trigger(availableNow=True).start())

    for name in ("a.csv", "a.CSV", "a.csv.tmp", "_a.csv", "_a=1.csv", ".a.csv", "sub/a.csv"):
        land(name, b"\xef\xbb\xbfone\r\rtwo\xff\r\n")
    land("old.csv", b"old", 1)
    run()
    land("b.csv", b"\nthree", -90 * 86_400)
    land("late.csv", b"four\n")
    run()
    got = Counter((r.file_name, r.line) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == Counter([("a.csv", "\ufeffone"), ("a.csv", ""), ("a.csv", "two\ufffd"), ("b.csv", ""), ("b.csv", "three"), ("late.csv", "four")])
