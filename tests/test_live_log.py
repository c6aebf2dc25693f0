"""Following logs that grow, rotate and lose their oldest files, over restarts."""

from __future__ import annotations

import json
import os

import pytest

from talkback.sources import live_log
from talkback.sources.topic import replay_topic
from talkback.streaming import live
from talkback.streaming.runner import run_until_done


def append(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "ab") as f:
        f.write(data)


@pytest.fixture
def follow(spark, scratch_dir):
    """Run the stream to the end of what is there, as after a restart; returns all lines so far."""

    def run():
        lines = live_log.read_live_logs(spark, f"{scratch_dir}/logs", f"{scratch_dir}/ledger.json")
        run_until_done(live.run_log_following(lines, f"{scratch_dir}/topic", f"{scratch_dir}/lines", f"{scratch_dir}/ck", available_now=True))
        rows = spark.read.schema(live.FOLLOWED_LINE).parquet(f"{scratch_dir}/lines").collect()
        return sorted((r.log, r.position, r.message) for r in rows)

    return run


def test_lines_arrive_once_over_rotation_and_restarts(spark, scratch_dir, follow):
    log = f"{scratch_dir}/logs/web/access.log"
    append(log, "uno\n\ntrè\nhal".encode())
    first = [("/web/access.log", 0, "uno"), ("/web/access.log", 4, ""), ("/web/access.log", 5, "trè")]
    assert follow() == first == follow()
    append(log, b"f\r\n")
    os.rename(log, f"{log}-1")
    append(log, b"new")
    append(f"{scratch_dir}/logs/other/access.log", b"x\n")
    second = [("/other/access.log", 0, "x"), *first, ("/web/access.log", 10, "half\r")]
    assert follow() == second
    append(log, b" file\n")
    os.rename(log, f"{log}-2")
    append(log, b"last\n")
    os.remove(f"{log}-1")  # as log rotation does with old files
    third = [*second, ("/web/access.log", 16, "new file"), ("/web/access.log", 25, "last")]
    assert follow() == third
    os.remove(f"{log}-2")
    append(log, b"more\n")
    assert follow() == [*third, ("/web/access.log", 30, "more")]
    values = [json.loads(r.value) for r in replay_topic(spark, f"{scratch_dir}/topic", "access_log").collect()]
    assert sorted((v["path"], v["message"]) for v in values) == sorted((l, m) for l, _, m in follow())
    assert {v["type"] for v in values} == {"nginx"}


def test_long_files_are_cut_between_lines(tmp_path, monkeypatch):
    monkeypatch.setattr(live_log, "TASK", 7)
    monkeypatch.setattr(live_log, "BLOCK", 5)
    data = b"".join(b"%d\n" % (7**k) for k in range(12)) + b"\n\n" + b"y" * 40 + b"\nrest"
    append(f"{tmp_path}/a/access.log", data)
    append(f"{tmp_path}/b/access.log", b"b\n" * 9)
    reader = live_log.LogReader(str(tmp_path), "access.log", "access.log*", f"{tmp_path}/ledger/l")
    parts = reader.partitions({}, reader.latestOffset())
    rows = [tuple(r.values()) for p in parts for batch in reader.read(p) for r in batch.to_pylist()]
    at, want = 0, []
    for line in data.split(b"\n")[:-1]:
        want.append(("/a/access.log", at, line.decode()))
        at += len(line) + 1
    assert len(parts) > 10 and sorted(rows) == want + [("/b/access.log", 2 * k, "b") for k in range(9)]
