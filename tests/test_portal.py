"""The paged portal source, reading stored page files instead of the network."""

from __future__ import annotations

import io
import json
import urllib.error
import urllib.parse

import pytest

from blotter.sources import portal


def write_pages(folder, sizes, page_size=1000):
    # Made-up records; page files are named by the offset they answer.
    offset = 0
    for n in sizes:
        records = [{"dr_no": f"{offset + i}", "extra": {"k": i}} for i in range(n)]
        with open(f"{folder}/page_{offset}.json", "w") as f:
            json.dump(records, f)
        offset += page_size
    with open(f"{folder}/page_{offset}.json", "w") as f:
        f.write("[]")


@pytest.mark.parametrize("parallelism", [1, 4])
def test_reads_until_empty_page(spark, scratch, parallelism):
    write_pages(scratch, [1000, 1000, 500])
    df = portal.read_portal(spark, f"file://{scratch}/page_{{offset}}.json", parallelism=parallelism, pause=0)
    rows = df.collect()
    assert len(rows) == 2500
    assert len({json.loads(r.record)["dr_no"] for r in rows}) == 2500
    assert json.loads(rows[0].record)["extra"] == {"k": rows[0].position}


def test_cap_on_rows(spark, scratch):
    write_pages(scratch, [1000, 1000, 500])
    df = portal.read_portal(spark, f"file://{scratch}/page_{{offset}}.json", parallelism=4, pause=0, max_rows=2000)
    assert df.count() == 2000


def test_unreadable_page_fails_the_job(spark, scratch):
    write_pages(scratch, [1000, 1000, 500])
    with open(f"{scratch}/page_1000.json", "w") as f:
        f.write("[{")
    df = portal.read_portal(spark, f"file://{scratch}/page_{{offset}}.json", parallelism=2, pause=0)
    with pytest.raises(Exception):
        df.collect()


def test_throttled_requests_are_repeated_until_answered(monkeypatch):
    """A stand-in for the network: two records, throttled seven times, with one broken answer between."""
    asked, waits, answers = [], [], [429] * 5 + ["[{"] + [429] * 2 + ['[{"dr_no": "1"}]', '[{"dr_no": "2"}]', "[]"]

    def answer(url, timeout):
        asked.append(dict(urllib.parse.parse_qsl(urllib.parse.urlparse(url).query)))
        now = answers.pop(0)
        if now == 429:
            raise urllib.error.HTTPError(url, 429, "slow down", {"Retry-After": "7"} if len(answers) % 2 else {}, None)
        return io.BytesIO(now.encode())

    monkeypatch.setattr(portal.urllib.request, "urlopen", answer)
    monkeypatch.setattr(portal.time, "sleep", waits.append)
    reader = portal.PortalPagesReader({"url": "https://portal.test/data", "page_size": "1", "parallelism": "1", "where": "x > 1", "retries": "2"})
    rows = list(reader.read(reader.partitions()[0]))
    assert [json.loads(r[2])["dr_no"] for r in rows] == ["1", "2"]
    assert [a["$offset"] for a in asked] == ["0"] * 9 + ["1", "2"]
    assert {(a["$order"], a["$where"], a["$limit"]) for a in asked} == {(":id", "x > 1", "1")}
    assert 7.0 in waits and max(waits) <= portal.LONGEST_WAIT


def test_other_failures_end_a_fetch(monkeypatch):
    def answer(url, timeout):
        raise urllib.error.HTTPError(url, 500, "broken", {}, None)

    monkeypatch.setattr(portal.urllib.request, "urlopen", answer)
    monkeypatch.setattr(portal.time, "sleep", lambda _: None)
    with pytest.raises(urllib.error.HTTPError):
        portal.fetch_page("https://portal.test/data", 10, 0, None, 1, 3)
