"""JSON Lines outputs of the export: sync records and verification records.

Both are written with nulls kept, non-ASCII text unescaped and timestamps as
``yyyy-MM-dd HH:mm:ss``; lineage is embedded as a JSON object.  Each output
is a directory of part files named ``sync-<stamp>`` or
``verification-<stamp>``, written by one Spark job each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


def stamp(now: dt.datetime | None = None) -> str:
    """The export's time stamp, yyyyMMddHHmmss in UTC."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%d%H%M%S")


def write_jsonl(df: DataFrame, path: str) -> str:
    df.write.options(**JSON_WRITE_OPTIONS).json(path)
    return path


def sync_path(folder: str, when: str) -> str:
    return f"{folder.rstrip('/')}/sync-{when}"


def verification_path(folder: str, when: str) -> str:
    return f"{folder.rstrip('/')}/verification-{when}"
