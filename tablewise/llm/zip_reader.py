"""Reading members of ZIP archives by byte ranges, without extracting them."""

from __future__ import annotations

import struct
from collections.abc import Callable
from dataclasses import dataclass

END, END64, LOCATOR64, ENTRY, LOCAL = (b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02", b"PK\x03\x04")
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


class BadArchive(ValueError):
    """The bytes do not form a ZIP archive that can be read by ranges."""


@dataclass
class Member:
    name: str
    method: int
    size: int
    header: int


def list_members(read: Callable[[int, int], bytes], length: int) -> dict[str, Member]:
    """Members by name, from the central directory; ``read(offset, size)`` fetches a range.

    Sizes and offsets that do not fit 32 bits come from the ZIP64 records.
    """
    tail_at = max(0, length - FULL16 - 22)
    tail = read(tail_at, length - tail_at)
    at = tail.rfind(END)
    if at < 0:
        raise BadArchive("no end-of-directory record")
    count, size, start = struct.unpack("<H2L", tail[at + 10 : at + 20])
    if count == FULL16 or FULL32 in (size, start):
        locator = read(tail_at + at - 20, 20)
        if locator[:4] != LOCATOR64:
            raise BadArchive("the ZIP64 locator is missing")
        record = read(struct.unpack("<Q", locator[8:16])[0], 56)
        if record[:4] != END64:
            raise BadArchive("the ZIP64 end-of-directory record is missing")
        count, size, start = struct.unpack("<3Q", record[32:56])
    directory, members, at = read(start, size), {}, 0
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise BadArchive("the central directory is damaged")
        flags, method = struct.unpack("<2H", directory[at + 8 : at + 12])
        packed, plain, name_n, extra_n, note_n = struct.unpack("<2L3H", directory[at + 20 : at + 34])
        header = struct.unpack("<L", directory[at + 42 : at + 46])[0]
        name = directory[at + 46 : at + 46 + name_n]
        extra = directory[at + 46 + name_n : at + 46 + name_n + extra_n]
        while len(extra) >= 4:
            kind, n = struct.unpack("<2H", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{n // 8}Q", extra[4 : 4 + n // 8 * 8]))
                plain, packed, header = (next(wide) if x == FULL32 else x for x in (plain, packed, header))
            extra = extra[4 + n :]
        text = name.decode("utf-8" if flags & 0x800 else "cp437")
        members[text] = Member(text, method, packed, header)
        at += 46 + name_n + extra_n + note_n
    return members


def stored_range(read: Callable[[int, int], bytes], member: Member) -> tuple[int, int]:
    """Offset and size of a member's bytes in the archive; it must be stored uncompressed."""
    header = read(member.header, 30)
    if header[:4] != LOCAL:
        raise BadArchive(f"no local header for {member.name}")
    if member.method:
        raise BadArchive(f"{member.name} is compressed and cannot be read by ranges")
    name_n, extra_n = struct.unpack("<2H", header[26:30])
    return member.header + 30 + name_n + extra_n, member.size
