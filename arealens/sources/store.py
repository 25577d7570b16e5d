"""Stage tables that are replaced whole and can be resumed after a stop.

Every write goes to a fresh attempt folder and becomes visible only when a commit
record naming that folder is added to the run's log. Readers follow the log, so they
never see a partly written table, and a resumed run skips every stage whose commit
record exists. Nothing is ever deleted: replacing a stage means committing a newer
attempt, and readers take the newest commit. Old attempts can be removed by a
retention job that knows they are no longer read.

A commit record is one small JSON file written under a temporary name and renamed
within the log folder, so a record is either whole or absent.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arealens.sources.files import read_texts, write_text

LOG_FIELDS = ("run_id", "stage", "path", "format", "rows", "committed_at", "inputs")
LOG_SCHEMA = "run_id string, stage string, path string, format string, rows long, committed_at string, inputs string"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in `spark.checkpoint.dir` (or, failing that,
    the folder set with `SparkContext.setCheckpointDir`)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` write under `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(spark))


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def new_run_id() -> str:
    return f"{_now()}-{uuid.uuid4().hex[:8]}"


def _read_records(spark: SparkSession, folder: str) -> list[dict]:
    """Commit records in `folder`, which may be a pattern of folders."""
    return [json.loads(text) for text in read_texts(spark, f"{folder}/*.json")]


def _write_record(spark: SparkSession, folder: str, record: dict) -> None:
    """Add a commit record to `folder`, whole or not at all."""
    write_text(spark, f"{folder}/{record['committed_at']}-{record['stage']}.json", json.dumps(record))


def _read(spark: SparkSession, path: str, fmt: str, schema: T.StructType | None = None) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        from arealens.sources.csv_io import read_csv_typed

        return read_csv_typed(spark, path, schema)
    raise ValueError(fmt)


class StageStore:
    """A folder holding the runs of a pipeline and their committed stage tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def in_checkpoint_dir(cls, spark: SparkSession, name: str = "arealens-stages") -> StageStore:
        return cls(spark, f"{checkpoint_root(spark)}/{name}")

    def run(self, run_id: str | None = None, inputs: str = "") -> StageRun:
        """A new run, or the run with the given id to resume it.

        `inputs` identifies the tables and parameters that the stages are built from. A run
        whose stages were built from others can't be resumed with them."""
        run = StageRun(self, run_id or new_run_id(), inputs)
        if run_id and inputs and any(r.get("inputs") != inputs for r in run.committed().values()):
            raise ValueError(f"run {run_id} was built from other tables or parameters")
        return run

    def built_from(self, inputs: str, stage: str) -> DataFrame | None:
        """The newest version of a stage built from `inputs` in any run, if there is one.

        Reads one small folder, however many runs the store holds."""
        records = _read_records(self.spark, self.by_inputs(inputs, stage))
        if not records:
            return None
        newest = max(records, key=lambda r: (r["committed_at"], r["run_id"]))
        return _read(self.spark, newest["path"], newest["format"])

    def by_inputs(self, inputs: str, stage: str) -> str:
        return f"{self.root}/by-inputs/{inputs}/{stage}"

    def commit_records(self) -> list[dict]:
        """Every commit record of every run."""
        return _read_records(self.spark, f"{self.root}/runs/*/_log")

    def commits(self) -> DataFrame:
        """Every commit record of every run, as a DataFrame."""
        rows = [tuple(r.get(k) for k in LOG_FIELDS) for r in self.commit_records()]
        return self.spark.createDataFrame(rows, LOG_SCHEMA)

    def current(self, stage: str, schema: T.StructType | None = None) -> DataFrame:
        """The newest committed version of a stage table, across runs."""
        recs = [r for r in self.commit_records() if r["stage"] == stage]
        if not recs:
            raise LookupError(f"no committed version of stage {stage!r} in {self.root}")
        rec = max(recs, key=lambda r: (r["committed_at"], r["run_id"]))
        return _read(self.spark, rec["path"], rec["format"], schema)


class StageRun:
    """One refresh run. Stages committed in it are skipped when it is resumed."""

    def __init__(self, store: StageStore, run_id: str, inputs: str = ""):
        self.store = store
        self.inputs = inputs
        self.spark = store.spark
        self.run_id = run_id
        self.root = f"{store.root}/runs/{run_id}"
        self._committed: dict[str, dict] | None = None

    def committed(self) -> dict[str, dict]:
        """Commit records of this run by stage (the newest if a stage was committed twice).

        The log is read once per run object; commits made through it are added as they
        happen, so one process driving a run never re-reads it."""
        if self._committed is None:
            out: dict[str, dict] = {}
            for r in sorted(_read_records(self.spark, f"{self.root}/_log"), key=lambda r: r["committed_at"]):
                out[r["stage"]] = r
            self._committed = out
        return dict(self._committed)

    def _commit(self, stage: str, path: str, fmt: str, rows: int) -> None:
        committed = self.committed()
        record = dict(zip(LOG_FIELDS, (self.run_id, stage, path, fmt, rows, _now(), self.inputs)))
        _write_record(self.spark, f"{self.root}/_log", record)
        if self.inputs and fmt == "parquet":
            _write_record(self.spark, self.store.by_inputs(self.inputs, stage), record)
        committed[stage] = record
        self._committed = committed

    def _attempt(self, stage: str) -> str:
        return f"{self.root}/{stage}/attempt-{uuid.uuid4().hex[:12]}"

    def write(self, stage: str, df: DataFrame) -> DataFrame:
        """Write a stage table into a fresh folder, commit it and return it as stored.

        The row count for the commit record is observed while writing, so the table is
        not read again to count it."""
        path = self._attempt(stage)
        rows = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(rows, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(path)
        self._commit(stage, path, "parquet", int(rows.get["n"]))
        return self.spark.read.parquet(path)

    def write_csv(self, stage: str, df: DataFrame, single_file: bool = False) -> str:
        """Write a headed CSV export into a fresh folder and commit it; returns its folder."""
        from arealens.sources.csv_io import export_csv

        path = self._attempt(stage)
        rows = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        export_csv(df.observe(rows, F.count(F.lit(1)).alias("n")), path, single_file=single_file)
        self._commit(stage, path, "csv", int(rows.get["n"]))
        return path

    def read(self, stage: str, schema: T.StructType | None = None) -> DataFrame:
        rec = self.committed().get(stage)
        if rec is None:
            raise LookupError(f"stage {stage!r} is not committed in run {self.run_id}")
        return _read(self.spark, rec["path"], rec["format"], schema)

    def path(self, stage: str) -> str:
        return self.committed()[stage]["path"]
