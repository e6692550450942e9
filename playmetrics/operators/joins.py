"""Joining play facts to dimension tables.

A dimension is broadcast only after its size has been measured and found
under a limit; beyond the limit the join is left to Spark's shuffle join,
where adaptive execution splits the partitions of hot keys (one track or one
account can hold a large share of all plays).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest measured dimension, in bytes of row text, that is broadcast.
DEFAULT_BROADCAST_LIMIT = 128 * 1024 * 1024
BROADCAST_LIMIT_SETTING = "playmetrics.broadcast.maxBytes"


def broadcast_limit(df: DataFrame) -> int:
    """The broadcast limit, from the session setting when present."""
    value = df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    return int(value) if value else DEFAULT_BROADCAST_LIMIT


# Measured sizes by (plan, state of the input files), so repeated reports over
# an unchanged dimension do not measure it again and a replaced file is measured anew.
_MEASURED: dict[tuple, int] = {}


def _file_states(df: DataFrame) -> tuple[tuple[str, int, int], ...]:
    """Path, length and modification time of every file ``df`` reads."""
    jvm = df.sparkSession.sparkContext._jvm
    conf = df.sparkSession.sparkContext._jsc.hadoopConfiguration()
    states = []
    for name in sorted(df.inputFiles()):
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(name))
        status = path.getFileSystem(conf).getFileStatus(path)
        states.append((name, status.getLen(), status.getModificationTime()))
    return tuple(states)


def measured_bytes(df: DataFrame) -> int:
    """Bytes of the rows' JSON text: a size measure of a dimension, one small job.

    The result is remembered for the same plan over unchanged input files.
    """
    key = (df.semanticHash(), _file_states(df))
    if key not in _MEASURED:
        total = df.select(F.sum(F.length(F.to_json(F.struct(*df.columns)))).alias("n")).first()
        _MEASURED[key] = int(total["n"] or 0)
    return _MEASURED[key]


def sized_broadcast(df: DataFrame, limit: int | None = None) -> DataFrame:
    """``df`` marked for broadcast when its measured size is under ``limit``, else as is."""
    limit = broadcast_limit(df) if limit is None else limit
    return F.broadcast(df) if measured_bytes(df) <= limit else df


def join_dimension(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                   limit: int | None = None) -> DataFrame:
    """Equi-join facts to a dimension on ``key``, broadcasting it only when measured small."""
    return facts.join(sized_broadcast(dim, limit), key, how)
