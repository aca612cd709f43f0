"""The strongest links that connect many series without a circle.

A link that is the weakest of a circle within some of the links is never part of the whole tree.  Every
pair of blocks therefore keeps only its own tree, fewer links than it has tickers, before anything is
shuffled; what is left is merged in larger and larger groups.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickforge.session import stored

LINK_SCHEMA = "a string, b string, correlation double"


def strongest_links(links: pd.DataFrame) -> pd.DataFrame:
    """The links that a tree keeps: taken by falling correlation, then by names, unless their ends are connected already."""
    ends, names = pd.factorize(np.concatenate([links["a"].to_numpy(object), links["b"].to_numpy(object)]), sort=True)
    a, b = ends[:len(links)], ends[len(links):]
    parent, kept = list(range(len(names))), []

    def top(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    for row in np.lexsort((b, a, -links["correlation"].to_numpy())):
        one, other = top(a[row]), top(b[row])
        if one != other:
            parent[one] = other
            kept.append(row)
            if len(kept) == len(names) - 1:
                break
    return links.iloc[kept]


def spanning_tree(links: DataFrame, group_links: int = 500_000) -> DataFrame:
    """The tree (or separate trees) of ``links`` (``a`` < ``b``, ``correlation``), one row per link.

    Tickers are dealt to groups so that a task merges about ``group_links`` links of two groups.  The last task holds about as
    many links as there are tickers, whose number the comparison of all pairs has bounded before.
    """
    groups = None
    while groups != 1:
        links = stored(links.select("a", "b", "correlation"), "tree-links")
        needed = max(1, math.ceil(math.sqrt(2 * links.count() / group_links)))
        groups = needed if groups is None else min(needed, groups // 2)
        one, other = (F.pmod(F.xxhash64(c), F.lit(groups)) for c in ("a", "b"))
        links = (links.groupBy(F.least(one, other).alias("low"), F.greatest(one, other).alias("high"))
                 .applyInPandas(lambda rows: strongest_links(rows[["a", "b", "correlation"]]), LINK_SCHEMA))
    return links
