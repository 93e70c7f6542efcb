"""Repeated strings of aligned texts, by building their suffix order one column at a time."""

from __future__ import annotations

import numpy as np


def repeated_starts(group: np.ndarray, begin: np.ndarray, wide: np.ndarray, texts: list[bytes], length: int) -> np.ndarray:
    """Mark where a string of ``length`` bytes starts that another text of the group has at the same column.

    ``texts`` lie in a table of columns: text i starts at column ``begin[i]``, and only its
    first ``wide[i] + 1`` columns are asked for.  ``group`` is ascending.  Columns are
    inserted from the last to the first: each round puts one symbol before every text's
    suffix.  The symbols, taken in the order of the suffixes behind them, are the next
    column of the Burrows-Wheeler transform, and a stable sort by them gives the new
    order.  The common prefix of neighbours grows by one, or is the least one between
    them in the old order.  Returns a boolean table, columns by texts.
    """
    n, size = len(texts), np.fromiter(map(len, texts), np.int64)
    columns, asked = int((begin + size).max()), int((begin + wide).max()) + 1
    table = np.zeros((columns, n), np.uint8)
    for i, text in enumerate(texts):
        table[begin[i] : begin[i] + size[i], i] = np.frombuffer(text, np.uint8)
    order, prefix, base = np.arange(n), np.zeros(n + 1, np.int64), group * 257
    found = np.zeros((asked, n), bool)
    for column in range(columns - 1, -1, -1):
        here = (begin <= column) & (column < begin + size)
        symbol = np.where(here, table[column].astype(np.int64) + 1, 0) + base
        transform = symbol[order]
        moved = np.argsort(transform, kind="stable")
        before, after = moved[:-1], moved[1:]
        least = prefix[after]
        apart = np.flatnonzero((after != before + 1) & (transform[before] == transform[after]))
        if len(apart):
            ranges = np.column_stack([before[apart] + 1, after[apart] + 1]).ravel()
            least[apart] = np.minimum.reduceat(prefix, ranges)[::2]
        order = order[moved]
        same = (transform[before] == transform[after]) & here[order[1:]]
        prefix[1:-1] = np.where(same, least + 1, 0)
        if column < asked:
            found[column, order] = np.maximum(prefix[:-1], prefix[1:]) >= length
    ask = np.arange(asked)[:, None]
    return found & (ask >= begin) & (ask <= begin + wide)
