"""An hourly lake that is written, maintained and read at the same time.

Each write puts its rows in a new folder ``commit=<name>``, partitioned by the
hour labels.  Numbered manifests, small JSON files, list the live slices: the
hours of each such folder that readers must see.  A change becomes visible when
the next manifest appears, whole or not at all; a writer that finds the number
taken applies its change to the newer manifest.  Readers plan from one manifest,
and the files it names stay until the second maintenance after it.

A stream's micro-batch is written once, however often it is retried, because the
manifest holds the last batch of each stream.  For each slice it also holds the
version at which rows last changed, so a loader can tell which hours to take
again; merging files doesn't count as a change.

A manifest has one entry per hour and commit, and merging brings that down to one
per hour, so it stays small whatever the number of rows.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import calendar
from encore.operators import lake

PCOLS = schemas.PARTITION_COLUMNS
#: Labels of an hour: year, month name, day, hour 1 to 24; all None without a usable time.
Hour = tuple[int | None, str | None, int | None, int | None]


@dataclass(frozen=True)
class Slice:
    """One hour of one commit; ``commit`` is None for an hour emptied by a repair."""

    hour: Hour
    commit: str | None
    rows: int
    files: int
    bytes: int
    changed: int

    @property
    def folder(self) -> str:
        names = (f"{c}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for c, v in zip(PCOLS, self.hour, strict=True))
        return "/".join([f"commit={self.commit}", *names])

    @property
    def date(self) -> dt.date | None:
        year, month, day, _ = self.hour
        return None if None in (year, month, day) else dt.date(year, calendar.MONTH_NAMES.index(month) + 1, day)


@dataclass(frozen=True)
class Manifest:
    version: int = 0
    slices: frozenset[Slice] = frozenset()
    batches: dict[str, int] = field(default_factory=dict)
    loaded: dict[str, int] = field(default_factory=dict)
    #: Dates of commits without live slices since the last maintenance.
    replaced: frozenset[tuple[str, dt.date | None]] = frozenset()

    def to_json(self) -> str:
        return json.dumps(vars(self) | {"slices": [vars(s) for s in self.slices], "replaced": [(c, d and d.isoformat()) for c, d in self.replaced]})

    @classmethod
    def from_json(cls, text: str) -> Manifest:
        parts = json.loads(text)
        slices = frozenset(Slice(**s | {"hour": tuple(s["hour"])}) for s in parts.pop("slices"))
        replaced = frozenset((c, d and dt.date.fromisoformat(d)) for c, d in parts.pop("replaced"))
        return cls(**parts, slices=slices, replaced=replaced)


class SharedLake:
    """The lake below ``path``, with rows of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema=schemas.LAKE_LISTEN_SCHEMA):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._manifests = self._hadoop.Path(f"{self.path}/_manifests")
        self._files = self._manifests.getFileSystem(spark._jsc.hadoopConfiguration())

    # Manifests

    def manifest(self) -> Manifest:
        """The latest manifest; an empty one for a new lake."""
        if not self._files.exists(self._manifests):
            return Manifest()
        names = [f.getPath().getName() for f in self._files.listStatus(self._manifests)]
        latest = max((n for n in names if n.endswith(".json") and n[0].isdigit()), default=None)
        if latest is None:
            return Manifest()
        return Manifest.from_json(self.spark.read.text(f"{self._manifests}/{latest}", wholetext=True).first()[0])

    def _publish(self, manifest: Manifest) -> bool:
        """Make a manifest the latest one; False if its number is taken."""
        draft = self._hadoop.Path(self._manifests, f"draft-{uuid.uuid4().hex}")
        target = self._hadoop.Path(self._manifests, f"{manifest.version:012d}.json")
        out = self._files.create(draft, False)
        out.write(bytearray(manifest.to_json().encode()))
        out.close()
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self.spark._jsc.hadoopConfiguration())
        no_overwrite = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            context.rename(draft, target, no_overwrite)
        except Exception as error:
            if "FileAlreadyExists" in str(error):
                self._files.delete(draft, False)
                return False
            raise
        return True

    def _commit(self, change: Callable[[Manifest], dict]) -> Manifest:
        """Apply ``change``, which returns new values of some fields, to the latest
        manifest.  Without new values there is no new manifest."""
        while True:
            now = self.manifest()
            fields = change(now)
            new = Manifest(**vars(now) | fields | {"version": now.version + 1})
            if not fields or self._publish(new):
                return new if fields else now

    # Reading

    def read(self, hours: Collection[Hour] | None = None, manifest: Manifest | None = None) -> DataFrame:
        """The live rows, of all hours or of some, as of one manifest."""
        manifest = manifest or self.manifest()
        live = [s for s in manifest.slices if s.rows and (hours is None or s.hour in hours)]
        return self._rows(live)

    def _rows(self, slices: Iterable[Slice]) -> DataFrame:
        folders = sorted(f"{self.path}/{s.folder}" for s in slices if s.rows)
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)
        return rows.select(*self.schema.names)

    # Writing

    def _write(self, rows: DataFrame, commit: str) -> list[dict]:
        """Write a commit's folder and return what each of its hours holds."""
        folder = f"{self.path}/commit={commit}"
        # A retried batch replaces what its failed attempt left; no manifest names that.
        rows.select(*self.schema.names).write.mode("overwrite").partitionBy(*PCOLS).parquet(folder)
        found = lake.inventory(self.spark, folder, self.schema).collect()
        return [{"hour": tuple(r[c] for c in PCOLS), "commit": commit, "rows": r["rows"], "files": r["files"], "bytes": r["bytes"]} for r in found]

    def append(self, rows: DataFrame, batch: tuple[str, int] | None = None) -> str | None:
        """Add rows and return the name of their commit.

        ``batch`` names a stream and the number of its micro-batch; a batch that is in
        already changes nothing and returns None.
        """

        def done(now: Manifest) -> bool:
            return batch is not None and now.batches.get(batch[0], -1) >= batch[1]

        if done(self.manifest()):
            return None
        commit = f"{batch[0]}-{batch[1]}" if batch else uuid.uuid4().hex
        written = self._write(rows.hint("rebalance", *PCOLS), commit)

        def add(now: Manifest) -> dict:
            if done(now):
                return {}
            new = frozenset(Slice(**w, changed=now.version + 1) for w in written)
            return {"slices": now.slices | new, "batches": now.batches | (dict([batch]) if batch else {})}

        self._commit(add)
        return commit

    def append_missing(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Add the rows whose keys the lake doesn't hold yet; return those added.

        Only the hours of the new rows are compared, so equal keys must lie in the same
        hour.  Running it again adds nothing.  Rows with equal keys among themselves are
        all added.
        """
        hours = {tuple(r) for r in rows.select(*PCOLS).distinct().collect()}
        there = self.read(hours).select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
        missing = rows.join(there, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")
        commit = self.append(missing)
        return self._rows(s for s in self.manifest().slices if s.commit == commit)

    def _replace(self, old: frozenset[Slice], written: list[dict], rows_changed: bool) -> Manifest:
        """Swap slices for newly written ones, all at once."""
        last = {}
        for s in old:
            last[s.hour] = max(last.get(s.hour, 0), s.changed)

        def swap(now: Manifest) -> dict:
            if not old <= now.slices:
                raise RuntimeError("another maintenance job has replaced these hours; run this one again")
            new = (Slice(**w, changed=now.version + 1 if rows_changed else last[w["hour"]]) for w in written)
            return {"slices": (now.slices - old) | frozenset(new)}

        return self._commit(swap)

    # Maintenance

    def merge_files(self, target_file_mb: int = 128) -> Manifest:
        """Rewrite hours that have more files than their size needs."""
        now = self.manifest()
        by_hour = defaultdict(set)
        for s in now.slices:
            by_hour[s.hour].add(s)

        def scattered(slices: set[Slice]) -> bool:
            needed = max(1, math.ceil(sum(s.bytes for s in slices) / (target_file_mb << 20)))
            return len(slices) > 1 or sum(s.files for s in slices) > needed

        old = frozenset(s for slices in by_hour.values() if scattered(slices) for s in slices)
        if not old:
            return now
        return self._replace(old, self._write(self._rows(old).hint("rebalance", *PCOLS), f"merge-{uuid.uuid4().hex}"), rows_changed=False)

    def expire(self, as_of: str, days: int = 90) -> Manifest:
        """Drop the hours of dates before ``as_of`` minus ``days``; those without labels stay."""
        cutoff = dt.date.fromisoformat(as_of) - dt.timedelta(days=days)

        def keep(now: Manifest) -> dict:
            return {"slices": frozenset(s for s in now.slices if s.date is None or s.date >= cutoff)}

        now = self.manifest()
        return now if keep(now)["slices"] == now.slices else self._commit(keep)

    def repair(self, rows: DataFrame, hours: Collection[Hour]) -> Manifest:
        """Replace the listed hours by those of ``rows``; other rows are ignored.

        ``rows`` must hold all that has been ingested for these hours, and nothing that
        ingest is still to bring.
        """
        hours = {tuple(h) for h in hours}
        old = frozenset(s for s in self.manifest().slices if s.hour in hours)
        wanted = self.spark.createDataFrame(list(hours), schemas.PARTITION_SCHEMA)
        chosen = rows.join(F.broadcast(wanted), [rows[c].eqNullSafe(wanted[c]) for c in PCOLS], "left_semi")
        written = self._write(chosen.hint("rebalance", *PCOLS), f"repair-{uuid.uuid4().hex}")
        emptied = {s.hour for s in old} - {w["hour"] for w in written}
        written += [{"hour": h, "commit": None, "rows": 0, "files": 0, "bytes": 0} for h in emptied]
        return self._replace(old, written, rows_changed=True)

    def clear_replaced(self, before: Manifest) -> None:
        """Empty the folders that lost their last live slice before the last call.

        ``before`` is the manifest at the start of this maintenance.  Readers that
        planned from it keep their files until the next call.
        """
        now = self.manifest()
        live, needed = ({(s.commit, s.date) for s in slices} for slices in (now.slices, now.slices | before.slices))
        commits = {c for c, _ in needed}
        gone = defaultdict(set)
        for commit, date in now.replaced - needed:
            gone[commit].add(date)
        for commit, dates in gone.items():
            folder = f"{self.path}/commit={commit}"
            if commit not in commits:
                self.spark.createDataFrame([], self.schema).write.mode("overwrite").parquet(folder)
            else:
                specs = [{"load_year": d.year, "load_month": calendar.MONTH_NAMES[d.month - 1], "load_day": d.day} for d in dates if d]
                lake.empty_partitions(self.spark, folder, self.schema, specs)
        replaced = frozenset((s.commit, s.date) for s in before.slices if s.commit) - live
        if replaced != now.replaced:
            self._commit(lambda _: {"replaced": replaced})

    # Loading elsewhere

    def changed_hours(self, target: str, manifest: Manifest) -> dict[Hour, int]:
        """Hours whose rows changed since ``target`` was last loaded, with their rows."""
        since, rows = manifest.loaded.get(target, 0), defaultdict(int)
        changed = {s.hour for s in manifest.slices if s.changed > since}
        for s in manifest.slices:
            if s.hour in changed:
                rows[s.hour] += s.rows
        return dict(rows)

    def note_loaded(self, target: str, version: int) -> Manifest:
        """Remember that ``target`` holds all changes up to a version."""
        return self._commit(lambda now: {"loaded": now.loaded | {target: max(version, now.loaded.get(target, 0))}})


def maintain(shared: SharedLake, as_of: str, days: int = 90, target_file_mb: int = 128,
             repair: Collection[Hour] = (), ingested: DataFrame | None = None) -> None:
    """Drop expired hours, repair the listed ones from ``ingested`` rows, merge small
    files, and clear what the maintenance before this one replaced.

    Each step is one new manifest, so readers and a running ingest are never in the way.
    """
    before = shared.manifest()
    if repair:
        shared.repair(ingested, repair)
    shared.expire(as_of, days)
    shared.merge_files(target_file_mb)
    shared.clear_replaced(before)
