"""Persistent tables of nodes or ways that take edits without rewriting their rows.

The base rows are written once. Each batch of edits appends its winning edits
as a new folder, and readers merge base and edits by rank. A folder counts only
once a commit row names it, so a job that stops halfway leaves the table as it
was, and applying the same edits again, or in another batch split, ends in the
same elements. Small folders of edits are merged into larger ones as they
gather, so that a state names few of them however many batches came.
``compact_table`` folds the edits into a new base. ``fold_edits`` does so with a
new batch, for jobs that read the whole table after each batch anyway: the rows
are shuffled once, and those that changed are kept beside their new values.

Layout below the table's path: ``base-*``, ``folded-*`` and ``edits-*`` hold rows,
and ``commits`` one row per committed state, in folders of ``COMMITS_PER_FOLDER``.
One job at a time may write. Merged folders stay for readers that still use them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from geowrangle.functions.cleaning import version_number
from geowrangle.operators.edits import edit_rank, utc_text, winning_edits

#: Columns of a table by the kind of its elements. Ways keep their references with them, so that both change together.
COLUMNS = {
    "node": ["id", "lat", "lon", "user", "uid", "version", "changeset", "timestamp", "tags"],
    "way": ["id", "user", "uid", "version", "changeset", "timestamp", "tags", "refs"],
}
#: Columns that an edit sets.
PAYLOAD = {
    "node": ["action", "lat", "lon", "uid", "user", "changeset", "tags"],
    "way": ["action", "uid", "user", "changeset", "tags", "refs"],
}
#: So many folders of edits of one size are merged into one of the next size.
MERGED_FOLDERS = 8
COMMITS_PER_FOLDER = 64
COMMIT_SCHEMA = "number bigint, base string, edits array<string>, feed_seq bigint, former_seq bigint"


def _last_commit(spark: SparkSession, path: str) -> Row | None:
    """The newest committed state, or None where no table was committed.

    Commits are numbered without gaps, so the last folder is found by halving
    and earlier ones are not read.
    """
    last, step = _last_of_folder(spark, path, 0), 1
    if last is None:
        return None
    low, high = 0, None  # folders that have a commit, and that have none
    while high is None or high - low > 1:
        middle = low + step if high is None else (low + high) // 2
        found = _last_of_folder(spark, path, middle)
        if found is None:
            high = middle
        else:
            last, low, step = found, middle, step * 2
    return last


def _last_of_folder(spark: SparkSession, path: str, folder: int) -> Row | None:
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits/{folder}")
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return commits.orderBy(F.col("number").desc()).first()


def _commit(spark: SparkSession, path: str, number: int, base: str, edits: list[str], feed_seq: int | None,
            former_seq: int | None = None) -> None:
    row = spark.createDataFrame([(number, base, edits, feed_seq, former_seq)], COMMIT_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(f"{path}/commits/{number // COMMITS_PER_FOLDER}")


def _committed(spark: SparkSession, path: str) -> Row:
    last = _last_commit(spark, path)
    if last is None:
        raise ValueError(f"no element table at {path}")
    return last


def _new_folder(kind: str) -> str:
    return f"{kind}-{uuid.uuid4().hex}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table was committed at ``path``."""
    return _last_commit(spark, path) is not None


def _unedited(base: DataFrame, kind: str) -> DataFrame:
    return base.select(
        *COLUMNS[kind],
        F.lit(None).cast("struct<version:int,edited_at:timestamp,feed_seq:bigint>").alias("applied"),
        F.lit(False).alias("deleted"),
    )


def create_table(base: DataFrame, path: str, kind: str = "node") -> None:
    """Write the ``COLUMNS`` of base rows as a new table at ``path``."""
    spark = base.sparkSession
    if table_exists(spark, path):
        raise ValueError(f"there is a table at {path} already")
    folder = _new_folder("base")
    _unedited(base, kind).write.parquet(f"{path}/{folder}")
    _commit(spark, path, 0, folder, [], None)


def append_edits(spark: SparkSession, path: str, edits: DataFrame, feed_seq: int | None = None, kind: str = "node") -> None:
    """Add the edits of one kind in a batch of the feed to the table at ``path``.

    Only the batch's winning edits are written. ``feed_seq`` is committed with
    them as the position up to which the feed is applied.
    """
    last = _committed(spark, path)
    folders, size = list(last["edits"]), 0
    while True:
        folders.append(_new_folder(f"edits-{size}"))
        winning_edits(edits.filter(F.col("kind") == kind), PAYLOAD[kind]).write.parquet(f"{path}/{folders[-1]}")
        alike = [f for f in folders if f.startswith(f"edits-{size}-")]
        if len(alike) < MERGED_FOLDERS:
            break
        edits = spark.read.parquet(*[f"{path}/{f}" for f in alike])
        folders, size = [f for f in folders if f not in alike], size + 1
    _commit(spark, path, last["number"] + 1, last["base"], folders, last["feed_seq"] if feed_seq is None else feed_seq)


def fold_edits(spark: SparkSession, path: str, edits: DataFrame, feed_seq: int | None = None, kind: str = "node",
               base: DataFrame | None = None) -> None:
    """Apply a batch of edits to the table at ``path`` and write all its rows as a new base.

    ``base`` holds the first rows where there is no table yet; if it is already
    distributed by id, it is not shuffled again. :func:`read_versions` reads the
    elements without and with this batch.
    """
    last = _last_commit(spark, path)
    if (last is None) == (base is None):
        raise ValueError(f"there is {'no' if last is None else 'a'} table at {path}")
    state = _state(spark, path, last, kind) if base is None else _unedited(base, kind)
    winners = winning_edits(edits.filter(F.col("kind") == kind), PAYLOAD[kind], ("id",))
    folder = _new_folder("folded")
    _merge(state, winners, kind, former=True).write.parquet(f"{path}/{folder}", compression="zstd")
    number, before = (0, None) if last is None else (last["number"] + 1, last["feed_seq"])
    _commit(spark, path, number, folder, [], before if feed_seq is None else feed_seq, before)


def last_fold(spark: SparkSession, path: str) -> tuple[int | None, int | None] | None:
    """The applied ``feed_seq`` before and after the last :func:`fold_edits`, or None if the table was written otherwise since."""
    last = _last_commit(spark, path)
    if last is None or last["edits"] or not last["base"].startswith("folded-"):
        return None
    return last["former_seq"], last["feed_seq"]


def read_versions(spark: SparkSession, path: str, kind: str = "node", changed: bool = False) -> tuple[DataFrame, DataFrame]:
    """The elements before the last :func:`fold_edits` and after it; with ``changed`` only those that it changed."""
    rows = spark.read.parquet(f"{path}/{_committed(spark, path)['base']}")
    if changed:
        rows = rows.filter("changed")
    existed = F.when(F.col("changed"), F.col("former").isNotNull()).otherwise(~F.col("deleted"))
    former = [F.when(F.col("changed"), F.col(f"former.{c}")).otherwise(F.col(c)).alias(c) for c in COLUMNS[kind]]
    return rows.filter(existed).select(*former), rows.filter(~F.col("deleted")).select(*COLUMNS[kind])


def state_number(spark: SparkSession, path: str) -> int:
    """The number of the newest committed state; it grows with every batch."""
    return _committed(spark, path)["number"]


def applied_feed_seq(spark: SparkSession, path: str) -> int | None:
    """The ``feed_seq`` up to which the feed is applied, or None before the first batch."""
    return _committed(spark, path)["feed_seq"]


def _merge(state: DataFrame, winners: DataFrame, kind: str, former: bool = False) -> DataFrame:
    """Rows of the table after its winning edits; deleted elements stay as marked rows.

    With ``former``, also whether a row was ``changed`` and its ``former`` values, null if there was no such element.

    An edit wins over a base row by a higher version (null counts as 0), over a
    row that an earlier edit produced by a higher rank, and where there is no row.
    """
    s, w = state.alias("s"), winners.alias("w")
    joined = s.join(w, F.col("s.id") == F.col("w.id"), "full_outer")
    rank = edit_rank("w.")
    newer = version_number(F.col("w.version").cast("string")) > version_number(F.col("s.version").cast("string"))
    wins = F.col("w.id").isNotNull() & (
        F.col("s.id").isNull()
        | (F.col("s.applied").isNull() & newer)
        | (F.col("s.applied").isNotNull() & (rank > F.col("s.applied")))
    )
    derived = {"version": F.col("w.version").cast(state.schema["version"].dataType), "timestamp": utc_text(F.col("w.edited_at")), "applied": rank, "deleted": F.col("w.action") == "delete"}

    def pick(name: str) -> Column:
        edit = derived[name] if name in derived else F.col(f"w.{name}")
        return F.when(wins, edit).otherwise(F.col(f"s.{name}")).alias(name)

    existed = F.col("s.id").isNotNull() & ~F.col("s.deleted")
    more = [wins.alias("changed"), F.when(wins & existed, F.struct(*[F.col(f"s.{c}") for c in COLUMNS[kind]])).alias("former")]
    return joined.select(*[pick(c) for c in [*COLUMNS[kind], "applied", "deleted"]], *(more if former else []))


def _state(spark: SparkSession, path: str, commit: Row, kind: str) -> DataFrame:
    base = spark.read.parquet(f"{path}/{commit['base']}").select(*COLUMNS[kind], "applied", "deleted")
    if not commit["edits"]:
        return base
    edits = spark.read.parquet(*[f"{path}/{folder}" for folder in commit["edits"]])
    return _merge(base, winning_edits(edits, PAYLOAD[kind], ("id",)), kind)


def read_table(spark: SparkSession, path: str, kind: str = "node") -> DataFrame:
    """The current elements of the table."""
    return _state(spark, path, _committed(spark, path), kind).filter(~F.col("deleted")).select(*COLUMNS[kind])


def compact_table(spark: SparkSession, path: str, kind: str = "node") -> None:
    """Fold the edits into a new base, so that later reads merge less.

    The elements stay the same. Earlier folders are left for readers that still use them.
    """
    last = _committed(spark, path)
    if last["edits"]:
        folder = _new_folder("base")
        _state(spark, path, last, kind).write.parquet(f"{path}/{folder}")
        _commit(spark, path, last["number"] + 1, folder, [], last["feed_seq"])
