"""Silent-store alerts against plain Python, while files land and after a stop."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests import brute
from tests.test_streaming import DRAIN, land
from tillroll.streaming import landing, silence
from tillroll.streaming.landing import landed_lines

DAYS = 3


def _files(seed=5):
    """Made-up files of lines in arrival order: good, bad, storeless and blank ones."""
    draw, now, files = random.Random(seed), datetime(2001, 1, 1), []
    for n in range(8):
        rows = []
        for number in range(1, 6):
            fields = ["" for _ in range(23)]
            fields[7] = draw.choice(["1", "2", "3", "4", "", "x"])
            line = draw.choice(["|".join(fields), "|".join(fields), "", "7|8"])
            rows += [(f"f{n}", number, now, line)] * draw.randint(1, 2)
            now += draw.choice([timedelta(0), timedelta(hours=36), timedelta(days=DAYS)])
        files.append(rows)
    return files


def _alerts(files):
    rows = [dict(zip(("file_name", "line_number", "arrived_at", "value"), r))
            for f in files for r in f]
    heard = defaultdict(set)
    good, _ = brute.classify(rows)
    for record in good:
        if record[7] is not None:
            heard[record[7]].add(next(v for v in record if isinstance(v, datetime)))
    latest, found = max(r["arrived_at"] for r in rows), set()
    for store, times in heard.items():
        times = sorted(times)
        for begin, end in zip(times, [*times[1:], None]):
            if (end or latest) - begin > timedelta(days=DAYS):
                found.add((store, begin, end))
    return found


def _run(spark, scratch):
    silence.start_silent_stores(landed_lines(spark, f"{scratch}/land"), DAYS, f"{scratch}/table",
                                f"{scratch}/ckpt", DRAIN).awaitTermination()


def _read(spark, scratch):
    rows = [tuple(r) for r in silence.read_silent_stores(spark, f"{scratch}/table",
                                                         DAYS).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_follow_the_files_that_have_landed(spark, scratch):
    files = _files()
    assert _read(spark, scratch) == set()
    for upto in (3, 4, 8):
        done = len(os.listdir(f"{scratch}/land")) if os.path.exists(f"{scratch}/land") else 0
        land(spark, f"{scratch}/land", files[done:upto], done)
        _run(spark, scratch)
        assert _read(spark, scratch) == _alerts(files[:upto])
    found = _alerts(files)
    assert {end is None for _, _, end in found} == {True, False}


def test_a_stop_between_the_writes_neither_loses_nor_repeats_alerts(spark, scratch, monkeypatch):
    files = _files(6)
    land(spark, f"{scratch}/land", files)
    write, calls = silence.write_snapshot, []

    def stop_once(df, path, version):
        calls.append(path)
        if len(calls) == 6:
            raise RuntimeError("stopped")
        write(df, path, version)
    monkeypatch.setattr(silence, "write_snapshot", stop_once)
    with pytest.raises(Exception, match="stopped"):
        _run(spark, scratch)
    assert _read(spark, scratch) == _alerts(files[:2])
    _run(spark, scratch)
    assert _read(spark, scratch) == _alerts(files)


def test_one_landed_file_is_parsed_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(landing, "LINES_AT_ONCE", 2, raising=False)
    classify, parts = silence.classify_sales_records, []

    def counted(lines):
        parts.append(lines.rdd.getNumPartitions())
        return classify(lines)
    monkeypatch.setattr(silence, "classify_sales_records", counted)
    rows = [row for file in _files(7) for row in file]
    land(spark, f"{scratch}/land", [rows])
    _run(spark, scratch)
    assert _read(spark, scratch) == _alerts([rows])
    assert len(parts) == 1 and parts[0] > 1
