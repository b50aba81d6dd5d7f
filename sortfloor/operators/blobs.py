"""Connected blobs of failing cells on each wafer map (eight-neighbour connectivity).

Cells are de-duplicated by a distributed aggregate first, so one wafer's
group holds at most its distinct grid cells (a few hundred), whatever the
number of repeated die rows.  Labelling runs per wafer in an Arrow-batched
pandas function: neighbour pairs are found by a sorted-key search and
labels settle by min-propagation with pointer jumping, all in numpy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOB_SCHEMA = ("wafer_id string, die_x int, die_y int, r_norm double, "
               "blob_x int, blob_y int, blob_size bigint")


def label_cells(xs: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Component label (index of a member cell) of each distinct cell."""
    n = len(xs)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    span = int(ys.max()) - int(ys.min()) + 3
    ybase = int(ys.min()) - 1
    keys = xs.astype(np.int64) * span + (ys.astype(np.int64) - ybase)
    order = np.argsort(keys)
    sorted_keys = keys[order]
    src, dst = [], []
    for dx in (-1, 0, 1):
        for dy in (-1, 0, 1):
            if dx == 0 and dy == 0:
                continue
            probe = keys + dx * span + dy
            pos = np.searchsorted(sorted_keys, probe)
            pos = np.minimum(pos, n - 1)
            hit = sorted_keys[pos] == probe
            src.append(np.nonzero(hit)[0])
            dst.append(order[pos[hit]])
    src_a = np.concatenate(src)
    dst_a = np.concatenate(dst)
    labels = np.arange(n, dtype=np.int64)
    while True:
        before = labels.copy()
        np.minimum.at(labels, src_a, labels[dst_a])
        labels = labels[labels]
        if np.array_equal(before, labels):
            return labels


def _label_wafer(pdf: pd.DataFrame) -> pd.DataFrame:
    xs = pdf["die_x"].to_numpy(dtype=np.int64)
    ys = pdf["die_y"].to_numpy(dtype=np.int64)
    labels = label_cells(xs, ys)
    frame = pd.DataFrame({"label": labels, "x": xs, "y": ys})
    anchor = frame.sort_values(["x", "y"]).drop_duplicates("label").set_index("label")
    sizes = frame.groupby("label").size()
    return pd.DataFrame({
        "wafer_id": pdf["wafer_id"].to_numpy(),
        "die_x": xs.astype(np.int32),
        "die_y": ys.astype(np.int32),
        "r_norm": pdf["r_norm"].to_numpy(dtype=np.float64),
        "blob_x": anchor.loc[labels, "x"].to_numpy().astype(np.int32),
        "blob_y": anchor.loc[labels, "y"].to_numpy().astype(np.int32),
        "blob_size": sizes.loc[labels].to_numpy().astype(np.int64),
    })


def fail_blobs_of(dies_map: DataFrame) -> DataFrame:
    """One row per distinct failing cell with its blob anchor and size (plus r_norm)."""
    cells = (dies_map.filter(~F.col("pass_flag"))
             .groupBy("wafer_id", "die_x", "die_y")
             .agg(F.max("r_norm").alias("r_norm")))
    return cells.groupBy("wafer_id").applyInPandas(_label_wafer, BLOB_SCHEMA)
