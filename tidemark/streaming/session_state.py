"""Daily session hours kept current as events keep arriving.

The store under ``root`` holds versioned folders, one version per update:

* ``events/v=N``: the usable events that update ``N`` brought (with ``_update = N``),
  dealt to folders by a hash of the user;
* ``deltas/v=N``: the recomputed ``(id_user, session_date, total_hours)`` of
  every user-date that update ``N`` touched; ``total_hours`` is NULL where the
  user-date no longer has a session.

An update brings the rows whose id the store lacks, whenever they were received.
So rows may be handed over again, after a stop or as a whole table, and none is
lost or counted twice.

An update recomputes only what its rows can change.  A new event changes the
session of the event just before it (whose next event it becomes) and its own
session, so the touched user-dates are the dates of the new events and of
their predecessors.  Those user-dates are recomputed from all events of the
affected users, of which only the folders that hold them are read, and written as
a delta; the result is the latest delta row per user-date (a partial aggregation
on read).

An open session runs to the clock, and the window ends at it. Each update records
its clock (``progress/v=N``); an update at another clock recomputes every user-date
of the window and takes back the days that have left it.

Each update is committed by its delta snapshot. One that stopped after its events
were stored is finished before the next.

Every ``compact_every`` updates the store is compacted: the events so far
(one row per id) and the current result are written once more as
``events_base/v=N`` and ``results/v=N``, and later reads start from the
newest compacted version instead of every folder since the beginning.
Compaction only adds committed folders, so a stop at any point leaves a
readable store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import temporal as tm
from tidemark.operators import sessions as ss
from tidemark.operators.sequence import PREV
from tidemark.sources import snapshots

UPDATE = "_update"
KEY = ["id_user", "session_date"]
EVENTS = ["id", "id_user", "action", "date_action", UPDATE]
EVENTS_SCHEMA = "id bigint, id_user bigint, action string, date_action timestamp_ntz, _update int, bucket int"
#: folders of each version of the events
BUCKETS = 32
DELTAS_SCHEMA = "id_user bigint, session_date date, total_hours double, _update int"


class SessionHoursStore:
    def __init__(
        self, spark: SparkSession, root: str, as_of, days: int = 10, compact_every: int | None = 20, **split
    ):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self.days = days
        self.compact_every = compact_every
        self.split = split

    @property
    def events_root(self) -> str:
        return f"{self.root}/events"

    @property
    def deltas_root(self) -> str:
        return f"{self.root}/deltas"

    def committed_updates(self) -> list[int]:
        return sorted(snapshots.committed(self.spark, self.deltas_root))

    def clock(self) -> str | None:
        """The clock of the last update; None before."""
        last = snapshots.latest(self.spark, f"{self.root}/progress")
        return self.spark.read.schema("clock string").parquet(last[1]).first()[0] if last else None

    @staticmethod
    def _base(folders: dict[int, str], upto: int) -> tuple[int, list[str]]:
        """The newest compacted version at or below ``upto`` (0 if none)."""
        usable = [v for v in folders if v <= upto]
        if not usable:
            return 0, []
        v = max(usable)
        return v, [folders[v]]

    def _events(self, upto: int) -> DataFrame:
        """All stored events up to an update; a filter on ``bucket`` prunes folders."""
        base, whole = self._base(snapshots.committed(self.spark, f"{self.root}/events_base"), upto)
        later = [p for v, p in sorted(snapshots.committed(self.spark, self.events_root).items()) if base < v <= upto]
        rows = self.spark.createDataFrame([], EVENTS_SCHEMA)
        for root, paths in ((f"{self.root}/events_base", whole), (self.events_root, later)):
            if paths:
                read = self.spark.read.schema(EVENTS_SCHEMA).option("basePath", root).parquet(*paths)
                rows = rows.unionAll(read.select(*EVENTS, "bucket"))
        return rows

    def _publish_events(self, events: DataFrame, root: str, update: int) -> None:
        bucket = F.pmod(F.xxhash64("id_user"), F.lit(BUCKETS)).cast("int")
        dealt = events.select(*EVENTS, bucket.alias("bucket"))
        snapshots.publish(dealt.hint("rebalance", "bucket"), root, update, ["bucket"])

    def compact(self) -> int | None:
        """Write the events and the result as of the last committed update as
        compacted versions; returns that update number."""
        updates = self.committed_updates()
        if not updates:
            return None
        n = updates[-1]
        bases = snapshots.committed(self.spark, f"{self.root}/events_base")
        if n not in bases:
            self._publish_events(self._events(n).dropDuplicates(["id"]), f"{self.root}/events_base", n)
        if n not in snapshots.committed(self.spark, f"{self.root}/results"):
            snapshots.publish(self.result().withColumn(UPDATE, F.lit(n).cast("int")), f"{self.root}/results", n)
        return n

    def apply(self, rows: DataFrame) -> None:
        """Fold in those raw event ``rows`` that the store lacks, at the store's clock."""
        update = max(self.committed_updates(), default=0) + 1
        if update in snapshots.committed(self.spark, self.events_root):
            self._settle(update)  # it stopped after its events were stored
            update += 1
        first, _ = tm.trailing_days(self.as_of, self.days)
        usable = ss.usable_events(rows).where(F.col("date_action") >= F.lit(first))
        fresh = usable.join(self._events(update).select("id"), "id", "left_anti").withColumn(UPDATE, F.lit(update).cast("int"))
        self._publish_events(fresh, self.events_root, update)
        self._settle(update)

    def _settle(self, update: int) -> None:
        """Recompute what the stored events of ``update`` change, and commit it."""
        clock = self.clock()
        moved = clock is not None and clock != str(self.as_of)
        events = ss.in_trailing_days(self._events(update), self.as_of, self.days)
        new = events.where(F.col(UPDATE) == update)
        buckets = [r["bucket"] for r in new.select("bucket").distinct().collect()]  # at most BUCKETS
        affected = new.select("id_user").distinct()
        near = events.where(F.col("bucket").isin(buckets)).join(affected, "id_user", "left_semi")
        seq = ss.sequenced((events if moved else near).drop("bucket"), **self.split)

        mine = seq.where(F.col(UPDATE) == update)
        touched = (
            mine.select("id_user", F.to_date("date_action").alias("session_date"))
            .unionByName(
                mine.where(F.col(PREV).isNotNull()).select(
                    "id_user", F.to_date(F.col(PREV).getField("date_action")).alias("session_date")
                )
            )
            .distinct()
        )
        if moved:
            held = events.select("id_user", F.to_date("date_action").alias("session_date"))
            touched = held.unionByName(self.result().select(*KEY)).distinct()
        pairs = ss.pair_sessions(seq, self.as_of).join(touched, KEY, "left_semi")
        totals = ss.daily_totals(pairs)
        delta = touched.join(totals, KEY, "left").withColumn(UPDATE, F.lit(update).cast("int"))
        snapshots.publish(delta, self.deltas_root, update)
        progress = self.spark.createDataFrame([(str(self.as_of),)], "clock string")
        snapshots.publish(progress, f"{self.root}/progress", update)
        if self.compact_every and update % self.compact_every == 0:
            self.compact()

    def result(self) -> DataFrame:
        """Current daily hours: the latest delta row per user-date."""
        deltas = snapshots.committed(self.spark, self.deltas_root)
        top = max(deltas) if deltas else 0
        base, paths = self._base(snapshots.committed(self.spark, f"{self.root}/results"), top)
        paths += [p for v, p in sorted(deltas.items()) if v > base]
        if not paths:
            return self.spark.createDataFrame([], "id_user bigint, session_date date, total_hours double")
        deltas = self.spark.read.schema(DELTAS_SCHEMA).parquet(*paths)
        latest = deltas.groupBy(*KEY).agg(F.max_by(F.struct("total_hours"), UPDATE).alias("_v"))
        return latest.where(F.col("_v.total_hours").isNotNull()).select(*KEY, F.col("_v.total_hours").alias("total_hours"))
