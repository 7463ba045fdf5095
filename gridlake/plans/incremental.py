"""Incremental ingestion of new batch folders into a partitioned table.

Only folders not yet ingested are read. Each run

1. consolidates the new folders into a staging folder inside the table
   folder (hidden from readers by its leading underscore);
2. records a *pending* entry in the ingest log naming the run, its folders
   and its staging folder;
3. moves the staged files into the table's partition folders under
   run-specific names;
4. records the run as *committed*.

A run stopped before step 2 leaves only an unused staging folder: its folders
are still new and the next run ingests them. A run stopped after step 2 is
rolled forward by the next run, which finishes the moves (they are
idempotent) and commits it. Either way every folder lands exactly once.

New folders may hold types that the table's columns can't take, such as text where it has numbers.
Such columns become text, as in a consolidation of all folders. Files of one table can't differ in
that, so the table is then written anew, together with its log, and takes the old one's place at once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake import fs
from gridlake.plans.consolidate import PARTITION_COLUMNS, TRACE_TIME, combined_batches
from gridlake.sinks.tables import restore, swap, write_table
from gridlake.sources.batches import union_batches

LOG_DIR = "_ingest_log"
STAGING_DIR = "_staging"
INTEGERS = ("tinyint", "smallint", "int", "bigint")


def _log(target: str) -> str:
    return fs.join(target, LOG_DIR)


def _entry(spark: SparkSession, target: str, run: int, state: str) -> dict:
    return json.loads(fs.read_text(spark, fs.join(_log(target), f"run-{run:06d}.{state}.json")))


def _runs(spark: SparkSession, target: str) -> dict[int, str]:
    """Run number -> 'pending' or 'committed', ascending; only names are read."""
    log = _log(target)
    if not fs.exists(spark, log):
        return {}
    # Of a run's two entries, the committed one comes first.
    names = sorted(path.rsplit("/", 1)[-1] for path in fs.file_sizes(spark, log))
    runs: dict[int, str] = {}
    for run, state, _ in (name.split(".") for name in names if name.endswith(".json")):
        runs.setdefault(int(run.removeprefix("run-")), state)
    return runs


def _history(spark: SparkSession, target: str, runs: dict[int, str]) -> tuple[set[str], dict | None]:
    """All folders ingested so far, and the names and types of the table's columns if they are recorded.

    A committed entry names the folders before its own, so the last one is enough, however many there are.
    """
    folders: set[str] = set()
    columns = None
    for n in sorted((n for n, state in runs.items() if state == "committed"), reverse=True):
        entry = _entry(spark, target, n, "committed")
        folders.update(entry["folders"], entry.get("before", []))
        columns = columns or entry.get("columns")
        if "before" in entry:
            break
    return folders, columns


def ingested_folders(spark: SparkSession, target: str) -> set[str]:
    return _history(spark, target, _runs(spark, target))[0]


def _move_staged(spark: SparkSession, staging: str, target: str, run: int) -> None:
    """Move every staged data file into the table; files already moved are skipped."""
    fsys = fs.filesystem(spark, staging)
    root = fs.hadoop_path(spark, staging)
    if not fsys.exists(root):
        return
    files = fsys.listFiles(root, True)
    pending = []
    while files.hasNext():
        st = files.next()
        path = st.getPath()
        name = path.getName()
        if name.startswith("_") or name.startswith("."):
            continue
        rel = path.toUri().getPath()[len(root.toUri().getPath()):].lstrip("/")
        pending.append((path.toString(), rel.rsplit("/", 1)[0] if "/" in rel else "", name))
    for part_dir in {p for _, p, _ in pending}:
        fs.mkdirs(spark, fs.join(target, part_dir) if part_dir else target)

    def move(item):
        src, part_dir, name = item
        dst_dir = fs.join(target, part_dir) if part_dir else target
        if not fs.rename(spark, src, fs.join(dst_dir, f"run{run:06d}-{name}")):
            raise OSError(f"{src} can't be moved into {dst_dir}; the next run tries again")

    # Renames are metadata calls (copies on object stores); run them side by side.
    with ThreadPoolExecutor(max_workers=16) as pool:
        list(pool.map(move, pending))


def _commit(spark: SparkSession, target: str, run: int, entry: dict) -> None:
    fs.write_text(spark, fs.join(_log(target), f"run-{run:06d}.committed.json"), json.dumps(entry))


def _fits(kind: T.DataType, column: T.DataType) -> bool:
    """Whether every value of type ``kind`` can be stored in a table column without loss."""
    new, old = kind.simpleString(), column.simpleString()
    return new == old or old == "string" or (new in INTEGERS and old in INTEGERS[INTEGERS.index(new):])


def _write_anew(spark: SparkSession, rows: DataFrame, target: str, run: int, entry: dict) -> None:
    """Replace the table and its log by ``rows`` and a log that also holds ``run`` as committed."""
    staging = fs.sibling(target, "staging")
    write_table(rows, staging, partition_by=PARTITION_COLUMNS, staged=False)
    if fs.exists(spark, _log(target)):
        for path in fs.file_sizes(spark, _log(target)):
            name = path.rsplit("/", 1)[-1]
            if name.endswith(".json"):
                fs.write_text(spark, fs.join(_log(staging), name), fs.read_text(spark, fs.join(_log(target), name)))
    _commit(spark, staging, run, entry)
    swap(spark, staging, target)


def ingest_new_folders(
    spark: SparkSession,
    root: str,
    folders: Sequence[str],
    target: str,
    *,
    time_col: str = TRACE_TIME[0],
    unit: str = TRACE_TIME[1],
    tz: str = "UTC",
    on_step: Callable[[str], None] | None = None,
) -> list[str]:
    """Add the listed folders not ingested yet to the table at ``target``; return them.

    ``on_step`` is called with 'staged', 'logged' and each moved partition's
    progress ('moved'); it serves progress reporting.
    """
    step = on_step or (lambda _: None)
    restore(spark, target)
    runs = _runs(spark, target)
    for n in [n for n, state in runs.items() if state == "pending"]:
        entry = _entry(spark, target, n, "pending")
        _move_staged(spark, entry["staging"], target, n)
        _commit(spark, target, n, entry)
        runs[n] = "committed"
    done, columns = _history(spark, target, runs)
    new = [f for f in folders if f not in done]
    if not new:
        return []
    run = max(runs, default=0) + 1
    staging = fs.join(target, STAGING_DIR, f"run-{run:06d}-{uuid.uuid4().hex[:12]}")
    scans, combined = combined_batches(spark, root, new, time_col=time_col, unit=unit, tz=tz)
    # Skipped folders are not logged, so a later run tries them again.
    taken = [s.folder for s in scans if s.status in ("ok", "empty")]
    entry = {"folders": taken, "staging": staging, "before": sorted(done), "columns": columns}
    # Folders taken in so far may all have been empty; then there is no table yet.
    if combined is not None and any("=" in d for d in fs.list_dirs(spark, target)):
        # Later folders follow the table's columns by position, as folders consolidated together do.
        table = T.StructType.fromJson(columns) if columns else spark.read.parquet(target).schema
        known = [f for f in table if f.name not in PARTITION_COLUMNS]
        own = [c for c in combined.columns if c not in PARTITION_COLUMNS]
        if len(own) != len(known):
            raise ValueError(f"the new folders have {len(own)} columns, the table has {len(known)}")
        if not all(_fits(combined.schema[c].dataType, f.dataType) for c, f in zip(own, known)):
            rows = union_batches([spark.read.parquet(target).select(*[f.name for f in known], *PARTITION_COLUMNS), combined])
            _write_anew(spark, rows, target, run, entry | {"columns": rows.schema.jsonValue()})
            return taken
        aligned = [F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(own, known)]
        combined = combined.select(*aligned, *PARTITION_COLUMNS)
    if combined is not None:
        entry["columns"] = combined.schema.jsonValue()
        write_table(combined, staging, partition_by=PARTITION_COLUMNS, staged=False)
    step("staged")
    if not taken:
        return []
    fs.write_text(spark, fs.join(_log(target), f"run-{run:06d}.pending.json"), json.dumps(entry))
    step("logged")
    _move_staged(spark, staging, target, run)
    step("moved")
    _commit(spark, target, run, entry)
    return taken
