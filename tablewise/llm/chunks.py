"""Cutting long texts into overlapping pieces whose tokens can be joined again."""

from __future__ import annotations

from collections.abc import Callable, Iterator


def settled_pieces(
    text: str, starts: Callable[[str], list[int]], size: int, overlap: int, anchored: bool = True
) -> Iterator[tuple[int, int]]:
    """Cut ``text`` where two overlapping readings agree that a token starts.

    ``starts(chunk)`` lists the token starts of a chunk in ascending order, leaving out
    those that text beyond the chunk could still change.  Each chunk begins at a settled
    start, so its starts are those of the whole text.  The next reading begins
    ``overlap`` characters before the chunk's end, at an arbitrary place; from the first
    start found by both readings on, they are the same.  Where none agrees, the overlap
    doubles, at last to the whole chunk, and then the chunk itself grows.

    ``anchored=False`` is for starts that hold wherever a reading began; then the first
    reading, too, covers only the end of the chunk.
    """
    begin, length = 0, size
    while len(text) - begin > length:
        end = begin + length
        back, first = overlap, end
        while True:
            fresh = max(begin + 1, end - back)
            if fresh <= first:
                first = begin if anchored else max(begin, end - 2 * back)
                known = {first + s for s in starts(text[first:end]) if s}
            common = known.intersection(fresh + s for s in starts(text[fresh : end + overlap]) if s)
            if common or fresh == begin + 1:
                break
            back *= 2
        if common:
            cut = min(common)
            yield begin, cut
            begin, length = cut, size
        else:
            length *= 2
    yield begin, len(text)
