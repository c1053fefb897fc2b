"""Deliver a table as a folder of Parquet files in arrival order, for stream tests."""

import os
import shutil
import time


def deliver(df, order_col: str, folder: str, files: int = 6) -> list[str]:
    """Write ``df`` as ``files`` Parquet files ordered by ``order_col``; returns the files, oldest first.

    Rows are range-partitioned on the arrival column, so equal arrival times
    share a file, and the files get increasing modification times, the order
    in which a file stream picks them up.
    """
    df.repartitionByRange(files, order_col).sortWithinPartitions(order_col).write.mode("overwrite").parquet(folder)
    parts = sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))
    base = time.time() - 10 * len(parts)
    out = []
    for i, f in enumerate(parts):
        p = os.path.join(folder, f)
        os.utime(p, (base + 10 * i, base + 10 * i))
        out.append(p)
    return out


def copy_files(paths: list[str], folder: str) -> None:
    """Make ``paths`` arrive in ``folder``, keeping their modification times."""
    os.makedirs(folder, exist_ok=True)
    for p in paths:
        shutil.copy2(p, os.path.join(folder, os.path.basename(p)))
