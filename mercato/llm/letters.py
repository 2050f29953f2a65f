"""Questions that blocks of documents ask all other blocks, packed as arrays of hashes.

A block sends each distinct hash once to the group that its leading bits name,
so a hash that very many documents share costs one entry per block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def letters(source: int, values: np.ndarray, targets: int, *more: np.ndarray) -> dict[str, list]:
    """Split ascending hashes among ``targets`` groups by their leading bits."""
    target = ((values >> np.uint64(32)) * np.uint64(targets)) >> np.uint64(32)
    cut = np.searchsorted(target, np.arange(targets + 1, dtype=np.uint64))
    used = [i for i in range(targets) if cut[i] < cut[i + 1]]
    columns = [[column[cut[i]:cut[i + 1]].tobytes() for i in used] for column in (values, *more)]
    return {"target": used, "source": [source] * len(used)} | {f"c{i}": c for i, c in enumerate(columns)}


def column(table: pa.Table, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All values of a column of packed arrays, and how many each row has."""
    rows = table[name].to_pylist()
    return np.frombuffer(b"".join(rows), kind), np.array([len(row) // 8 for row in rows], np.int64)


LETTER = pa.schema([("target", pa.int32()), ("source", pa.int32()), ("c0", pa.binary()), ("c1", pa.binary()),
                    ("c2", pa.binary())])
