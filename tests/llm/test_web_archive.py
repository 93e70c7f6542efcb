import io
import struct
import zipfile

import pytest

from tablewise.llm import web_archive, zip_reader


def test_pages_come_back_from_archives(spark, tmp_path):
    html = ["<p>é</p>", "<p>é</p>", None, "", "<b>\r\n\r\nx</b>", "y" * 300_000]
    pages = spark.createDataFrame([(i, f"http://a/{i} é\n" if i else None, h, 1) for i, h in enumerate(html)], "page_id long, url string, html string, holder int")
    folder = f"file://{tmp_path}"
    packages = web_archive.write_archives(pages.repartition(2), folder, package_bytes=100)
    got = {r.page_id: r for r in web_archive.read_archives(packages, folder).collect()}
    last = {(h or ""): i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        payload, holder = (h or "").encode(), last[h or ""]
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(payload), web_archive.payload_digest(payload))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if holder == i else ("revisit", holder))
        assert got[i].payload is None if holder != i else bytes(got[i].payload) == payload
    assert web_archive.archive_round_trip(pages.where("false"), folder).count() == 0


def reader(data):
    return lambda offset, size: data[offset : offset + size]


def test_members_are_found_with_zip64_records():
    raw = io.BytesIO()
    with zipfile.ZipFile(raw, "w") as package:
        with package.open("a/ü.bin", "w", force_zip64=True) as member:
            member.write(b"12345")
        package.writestr("b.txt", b"hello")
        package.comment = b"a comment"
    data = raw.getvalue()
    at = data.rfind(zip_reader.END)
    count, size, start = struct.unpack("<H2L", data[at + 10 : at + 20])
    # The same directory described by ZIP64 records, as in archives of over 4 GB.
    wide = zip_reader.END64 + struct.pack("<Q2H2L4Q", 44, 45, 45, 0, 0, count, count, size, start)
    locator = zip_reader.LOCATOR64 + struct.pack("<LQL", 0, at, 1)
    end = zip_reader.END + struct.pack("<4H2LH", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    for archive in (data, data[:at] + wide + locator + end):
        members = zip_reader.list_members(reader(archive), len(archive))
        for name, content in (("a/ü.bin", b"12345"), ("b.txt", b"hello")):
            offset, size = zip_reader.stored_range(reader(archive), members[name])
            assert archive[offset : offset + size] == content
    with pytest.raises(zip_reader.BadArchive):
        zip_reader.list_members(reader(b"no archive"), 10)
