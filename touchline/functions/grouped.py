"""Per-group pandas steps that Spark runs on its Python workers.

This module registers itself to be pickled by value, so Spark ships these
functions with each task and workers need not have the package installed.
"""

from __future__ import annotations

import bisect
import sys

import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LATE_COLUMNS = ["file_path", "competition_code", "endpoint", "extraction_date", "landed_at", "newer_landed_before"]


def count_newer_landed_before(group: pd.DataFrame) -> pd.DataFrame:
    """For each file, how many files with a later folder date landed before it.

    Files are visited from the newest folder date down; each visit counts the
    already-seen (strictly newer-dated) landing times that are earlier, using a
    sorted list, so a group of n files costs O(n log n) comparisons rather
    than n^2 pairs.
    """
    g = group.sort_values(["extraction_date", "landed_at"], ascending=[False, True]).reset_index(drop=True)
    seen: list = []
    counts = [0] * len(g)
    i = 0
    dates = g["extraction_date"].tolist()
    landed = g["landed_at"].tolist()
    while i < len(g):
        j = i
        while j < len(g) and dates[j] == dates[i]:
            counts[j] = bisect.bisect_left(seen, landed[j])
            j += 1
        for k in range(i, j):
            bisect.insort(seen, landed[k])
        i = j
    g["newer_landed_before"] = counts
    return g.loc[g["newer_landed_before"] > 0, LATE_COLUMNS]
