"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union many frames with the same columns (matched by name).

    Frames are paired level by level, so the plan is a balanced tree: each
    ``unionByName`` call analyzes its inputs, and a left-deep chain of n unions
    would re-analyze the growing plan n times.
    """
    level = list(frames)
    if not level:
        raise ValueError("union_all needs at least one frame")
    while len(level) > 1:
        paired = [level[i].unionByName(level[i + 1]) for i in range(0, len(level) - 1, 2)]
        if len(level) % 2:
            paired.append(level[-1])
        level = paired
    return level[0]
