"""Connected components inside one NumPy block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def block_components(n: int, links_of: Callable[[int, int], np.ndarray], rows: int = 256) -> np.ndarray:
    """Smallest member number reachable from each of ``n`` members.

    ``links_of(a, b)`` returns a boolean matrix: rows are members ``a`` to ``b``,
    columns all members.  Memory stays at ``rows`` x ``n`` however dense the links are.
    """
    label = np.arange(n)
    for start in range(0, n, rows):
        stop = min(n, start + rows)
        linked = links_of(start, stop)
        linked[np.arange(stop - start), np.arange(start, stop)] = True
        for i in np.flatnonzero(linked.sum(axis=1) > 1):
            own = label[linked[i]]
            low = own.min()
            if (own != low).any():
                label[np.isin(label, own)] = low
    return label
