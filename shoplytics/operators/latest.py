"""Keep the latest version of each entity in an append-only export."""

from __future__ import annotations

from pyspark.sql import DataFrame


def latest_version(df: DataFrame, key: str, version: str, row_key: str) -> DataFrame:
    """Rows of each ``key`` whose ``version`` is the key's greatest, each copy once.

    An entity exported again replaces all rows of its earlier exports, also
    rows the newer export no longer has. Within one version, rows sharing
    ``row_key`` are exact copies and are kept once.

    One window, partitioned by ``key`` and ordered by (``version``
    descending, ``row_key``), gives both the newest version (the partition's
    first row) and the previous row, which is a copy exactly when it has the
    same version and row key. The input is shuffled and sorted once, and the
    result keeps that partitioning and order for later windows by ``key``.
    """
    w = f"PARTITION BY `{key}` ORDER BY `{version}` DESC, `{row_key}`"
    marked = df.selectExpr(
        "*",
        f"first(`{version}`) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _newest",
        f"coalesce(lag(`{version}`) OVER ({w}) = `{version}` AND lag(`{row_key}`) OVER ({w}) = `{row_key}`, false)"
        " AS _copy",
    )
    return marked.where(f"`{version}` = _newest AND NOT _copy").drop("_newest", "_copy")
