from __future__ import annotations

import zlib

from stridelake.llm.warc import digest, read_archives, record, salvage, write_archives


def member(n, payload=b"<p>page</p>"):
    return record(str(n), f"http://example.com/{n}", payload, None, "2020-01-01T00:00:00Z") + b"\0"


def test_archives_give_back_every_page(spark, tmp_path):
    rows = [(1, "http://a b\n", "<p>é</p>"), (2, None, None), (3, "u", ""), (4, "u", "same"), (9, "u", "same"), (9, "u", "same"),
            (None, "u", "same"), (5, "u", "x" * 17_000_000)]
    write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "a"))
    found = read_archives(spark, str(tmp_path / "a")).collect()
    assert all(r.problem is None for r in found)
    page = lambda ref: ref and ref[len("<urn:page:"):-1]
    want = sorted((str(i), len((h or "").encode()), digest((h or "").encode()),
                   {2: "3", 4: "9"}.get(i, ""), "revisit" if i in (2, 4) else "response") for i, _, h in rows)
    assert sorted((page(r.record_id), r.payload_bytes, r.payload_digest, page(r.refers_to) or "", r.record_type) for r in found) == want


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), str(tmp_path / "a"))
    assert read_archives(spark, str(tmp_path / "a")).count() == 0


def test_damage_is_quarantined_and_later_records_recovered():
    """The archives are corrupted on purpose."""
    parts = [member(i, b"<p>%d</p>" % i * 50) for i in range(5)]
    broken = parts[1][:40] + b"\xff\xff\xff" + parts[1][43:]
    data = parts[0] + broken + parts[2] + parts[3][:30] + parts[4]
    found = list(salvage(data))
    assert [f.get("record_id", "gap") for f in found] == ["<urn:page:0>", "gap", "<urn:page:2>", "gap", "<urn:page:4>"]
    assert [(f["offset"], f["length"]) for f in found if "problem" in f] == [
        (len(parts[0]), len(broken)), (len(parts[0] + broken + parts[2]), 30)]


def test_plain_records_and_wrong_lengths():
    """The second record states a wrong length on purpose."""
    plain = [zlib.decompress(member(i), wbits=31) for i in range(3)]
    plain[1] = plain[1].replace(b"\r\nContent-Length: ", b"\r\nContent-Length: 9", 1)
    found = list(salvage(b"".join(plain)))
    assert [f.get("problem") or f["record_id"] for f in found] == ["<urn:page:0>", "wrong length", "<urn:page:2>"]
    assert sum(f["length"] for f in found) == sum(map(len, plain))
    assert [f["problem"] for f in salvage(b"no archive at all")] == ["no record header"]
