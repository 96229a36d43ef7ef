"""Spread rows over several Parquet files with rising modification times, so the
file-stream source reads them as successive micro-batches."""

import glob
import os
import time


def land(df, folder, files, order=None):
    out = os.path.join(folder, "landing")
    if order:
        df = df.repartitionByRange(files, *order).sortWithinPartitions(*order)
    else:
        df = df.repartition(files)
    df.write.parquet(out)
    parts = sorted(glob.glob(os.path.join(out, "part-*.parquet")))
    base = time.time() - 10 * len(parts)
    for i, p in enumerate(parts):
        os.utime(p, (base + 5 * i, base + 5 * i))
    return out
