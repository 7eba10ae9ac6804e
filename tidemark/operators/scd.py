"""Slowly changing dimensions: hybrid type 1 / type 2 merge, lookups, checks.

A dimension row is one *version* of a business key, valid over the half-open
interval ``[_valid_from, _valid_to)``.  The current version has
``_valid_to = OPEN_END``; a NULL ``_valid_to`` is not current.

The merge of a staging batch at load time ``L``:

* staging rows that repeat exactly count once; rows with a NULL key, or whose
  key has two different rows in the batch, are set aside;
* each current row whose key has an accepted staging row is compared with it.
  If a type 2 attribute differs, the row is expired (``_valid_to = L``);
  otherwise, if all type 2 attributes are equal and a type 1 attribute
  differs, the type 1 attributes are overwritten in place (history rows keep
  their old values);
* every accepted staging row whose key has no current row left is inserted,
  valid from ``L`` to ``OPEN_END``, with a new surrogate key;
* all other rows pass through unchanged.

By default comparisons follow SQL: NULL on either side is neither equal nor
different, so changes to or from NULL are not seen.  ``null_safe=True``
treats NULL as a value.

The merge is one pass over the current rows: a left join to the accepted
staging rows on the business key, then an anti join of the staging rows
against the keys that are still current.  Both joins use the same hash
partitioning on the key, and history rows never enter a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import temporal as tm
from tidemark.operators.sequence import PIECE, SPLIT, assign_pieces

KEY = "user_bk"
SK = "user_sk"
FROM = "_valid_from"
TO = "_valid_to"


@dataclass(frozen=True)
class DimensionSpec:
    """Column roles of a versioned dimension."""

    key: str = KEY
    surrogate: str = SK
    type1: tuple[str, ...] = ("name",)
    type2: tuple[str, ...] = ("country", "city")
    valid_from: str = FROM
    valid_to: str = TO

    @property
    def attributes(self) -> list[str]:
        return [*self.type1, *self.type2]

    @property
    def columns(self) -> list[str]:
        return [self.surrogate, self.key, *self.attributes, self.valid_from, self.valid_to]


USER_DIM = DimensionSpec()


def is_current(spec: DimensionSpec = USER_DIM) -> Column:
    """``_valid_to = OPEN_END``; NULL is not current."""
    return F.col(spec.valid_to).eqNullSafe(tm.ntz(tm.OPEN_END))


def current_rows(dim: DataFrame, spec: DimensionSpec = USER_DIM) -> DataFrame:
    return dim.where(is_current(spec))


def as_of(dim: DataFrame, instant, spec: DimensionSpec = USER_DIM) -> DataFrame:
    """Rows valid at ``instant``: ``_valid_from <= instant < _valid_to``."""
    t = tm.ntz(instant)
    return dim.where((F.col(spec.valid_from) <= t) & (F.col(spec.valid_to) > t))


# ------------------------------------------------------------------ comparisons


def differs(a: Column, b: Column, null_safe: bool) -> Column:
    return ~a.eqNullSafe(b) if null_safe else F.coalesce(a != b, F.lit(False))


def equal(a: Column, b: Column, null_safe: bool) -> Column:
    return a.eqNullSafe(b) if null_safe else F.coalesce(a == b, F.lit(False))


def _any(cols: list[Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | c
    return out


def _all(cols: list[Column]) -> Column:
    out = F.lit(True)
    for c in cols:
        out = out & c
    return out


def change_flags(spec: DimensionSpec, null_safe: bool, staged: str = "s_") -> tuple[Column, Column]:
    """``(type2, type1)`` change tests between a dimension row and the staging
    columns prefixed ``staged``.  Type 2 wins; type 1 needs all type 2 equal."""
    t2 = _any([differs(F.col(c), F.col(staged + c), null_safe) for c in spec.type2])
    same2 = _all([equal(F.col(c), F.col(staged + c), null_safe) for c in spec.type2])
    t1 = ~t2 & same2 & _any([differs(F.col(c), F.col(staged + c), null_safe) for c in spec.type1])
    return t2, t1


# ---------------------------------------------------------------- staging batch


@dataclass
class StagingSplit:
    accepted: DataFrame  # one row per key: key + attributes
    rejected: DataFrame  # distinct set-aside rows with a reason


def split_staging(staging: DataFrame, spec: DimensionSpec = USER_DIM) -> StagingSplit:
    """Accept one row per key; set aside NULL keys and keys with two different rows.

    Exact repeats collapse in a partial aggregation; the per-key count is a
    second partial aggregation, so a key repeated many times never gathers its
    rows in one task.
    """
    cols = [spec.key, *spec.attributes]
    distinct = staging.select(*cols).distinct()
    per_key = distinct.groupBy(spec.key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*spec.attributes)).alias("_row")
    )
    accepted = per_key.where(F.col(spec.key).isNotNull() & (F.col("_n") == 1)).select(spec.key, "_row.*")
    bad_keys = per_key.where(F.col(spec.key).isNotNull() & (F.col("_n") > 1)).select(spec.key)
    rejected = (
        distinct.where(F.col(spec.key).isNull())
        .withColumn("reason", F.lit("null_key"))
        .unionByName(
            distinct.join(bad_keys, spec.key, "left_semi").withColumn("reason", F.lit("repeated_key"))
        )
    )
    return StagingSplit(accepted, rejected)


def surrogate_key(key: Column, load_ts: dt.datetime, method: str = "hash", batch: int | None = None) -> Column:
    """A new surrogate key in UUID text form.

    ``method="hash"`` (the default) derives it from the business key, the load
    time and the batch number: deterministic, so a retried task or a rerun of the same batch
    produces the same key, and unique because a key gets at most one new
    version per batch.  ``method="random"`` draws a random UUID; such keys
    differ between reruns, so a job that uses them must write its result once
    and read it back rather than recompute it.
    """
    if method == "random":
        return F.expr("uuid()")
    if method != "hash":
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    stamp = load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")
    h = F.sha2(F.concat_ws("|", key, F.lit(stamp), F.lit(batch).cast("string")), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


# ----------------------------------------------------------------------- merge


@dataclass
class MergeResult:
    dimension: DataFrame
    rejected: DataFrame


def merge(
    dim: DataFrame,
    staging: DataFrame,
    load_ts,
    spec: DimensionSpec = USER_DIM,
    null_safe: bool = False,
    keys: str = "hash",
    batch: int | None = None,
) -> MergeResult:
    """Apply one staging batch at load time ``load_ts``; return the next dimension.

    ``keys`` chooses how new surrogate keys are made (see ``surrogate_key``);
    ``batch`` keeps those of batches with the same load time apart.
    """
    L = tm.as_datetime(load_ts)
    lit_l = tm.ntz(L)
    split = split_staging(staging, spec)
    staged = split.accepted.select(
        F.col(spec.key), *[F.col(c).alias("s_" + c) for c in spec.attributes], F.lit(True).alias("s_present")
    )

    matchable = is_current(spec) & F.col(spec.key).isNotNull()
    current = dim.where(matchable)
    others = dim.where(~matchable)

    t2, t1 = change_flags(spec, null_safe)
    matched = F.coalesce(F.col("s_present"), F.lit(False))
    updated = current.join(staged, spec.key, "left").select(
        F.col(spec.surrogate),
        F.col(spec.key),
        *[F.when(matched & t1, F.col("s_" + c)).otherwise(F.col(c)).alias(c) for c in spec.type1],
        *[F.col(c) for c in spec.type2],
        F.col(spec.valid_from),
        F.when(matched & t2, lit_l).otherwise(F.col(spec.valid_to)).alias(spec.valid_to),
    )

    # One row per key: a key with many current rows must not skew the anti join.
    still_current = updated.where(is_current(spec)).select(spec.key).distinct()
    inserted = split.accepted.join(still_current, spec.key, "left_anti").select(
        surrogate_key(F.col(spec.key), L, keys, batch).alias(spec.surrogate),
        F.col(spec.key),
        *[F.col(c) for c in spec.attributes],
        lit_l.alias(spec.valid_from),
        tm.ntz(tm.OPEN_END).alias(spec.valid_to),
    )
    out = others.select(*spec.columns).unionByName(updated.select(*spec.columns)).unionByName(inserted)
    return MergeResult(out, split.rejected)


def change_report(dim: DataFrame, staging: DataFrame, spec: DimensionSpec = USER_DIM) -> DataFrame:
    """Classify every distinct staging key: ``rejected``, ``new``, ``type2``,
    ``type1`` or ``unchanged`` against the current dimension.  With several
    current rows for a key, the strongest change any of them earns wins."""
    split = split_staging(staging, spec)
    staged = split.accepted.select(F.col(spec.key), *[F.col(c).alias("s_" + c) for c in spec.attributes])
    # Identical current rows of a key collapse first (a partial aggregate), so a
    # key with many current rows does not skew the join.
    current = (
        dim.where(is_current(spec) & F.col(spec.key).isNotNull())
        .select(spec.key, *spec.attributes)
        .distinct()
        .withColumn("_cur", F.lit(True))
    )
    t2, t1 = change_flags(spec, null_safe=False)
    rank = F.when(F.col("_cur").isNull(), 0).when(t2, 3).when(t1, 2).otherwise(1)
    scored = staged.join(current, spec.key, "left").select(spec.key, rank.alias("_r"))
    best = scored.groupBy(spec.key).agg(F.max("_r").alias("_r"))
    names = F.when(F.col("_r") == 3, "type2").when(F.col("_r") == 2, "type1").when(F.col("_r") == 1, "unchanged").otherwise("new")
    accepted = best.select(spec.key, names.alias("change"))
    rejected = split.rejected.select(spec.key).distinct().withColumn("change", F.lit("rejected"))
    return accepted.unionByName(rejected)


# ------------------------------------------------------------------- lookups


def single_current_profile(dim: DataFrame, attrs: Sequence[str], spec: DimensionSpec = USER_DIM) -> DataFrame:
    """Per business key, the attributes of its current row when there is exactly
    one; NULL attributes when there are several."""
    cur = dim.where(is_current(spec) & F.col(spec.key).isNotNull())
    g = cur.groupBy(spec.key).agg(F.count(F.lit(1)).alias("_n"), F.min(F.struct(*attrs)).alias("_row"))
    return g.select(spec.key, *[F.when(F.col("_n") == 1, F.col("_row." + a)).alias(a) for a in attrs])


def point_in_time(
    facts: DataFrame,
    fact_key: Column,
    fact_ts: str,
    dim: DataFrame,
    attrs: Sequence[str],
    spec: DimensionSpec = USER_DIM,
) -> DataFrame:
    """Attach to each fact the attributes of the dimension version valid at
    ``fact_ts`` (``_valid_from <= ts < _valid_to``); NULL attributes when no
    version or more than one version matches.

    ``facts`` must have a unique key among its columns (one row per fact).  An
    equi-join on the business key with the interval as a join condition, then
    one partial aggregation per fact.  Adaptive execution splits a key with
    very many facts across tasks (skew join) and broadcasts the versions when
    they are measured small.  Within a key the join compares each fact with
    the key's versions, whose number grows only with that key's changes.
    """
    versions = dim.where(
        F.col(spec.key).isNotNull() & F.col(spec.valid_from).isNotNull() & F.col(spec.valid_to).isNotNull()
    ).select(F.col(spec.key).alias("_dk"), F.col(spec.valid_from).alias("_vf"), F.col(spec.valid_to).alias("_vt"),
             *[F.col(a).alias("_a_" + a) for a in attrs])
    fact_cols = facts.columns
    f = facts.withColumn("_fk", fact_key)
    cond = (F.col("_fk") == F.col("_dk")) & (F.col("_vf") <= F.col(fact_ts)) & (F.col(fact_ts) < F.col("_vt"))
    j = f.join(versions, cond, "left")
    agg = j.groupBy(*fact_cols).agg(
        F.sum(F.col("_dk").isNotNull().cast("int")).alias("_m"),
        F.min(F.struct(*[F.col("_a_" + a).alias(a) for a in attrs])).alias("_row"),
    )
    return agg.select(*fact_cols, *[F.when(F.col("_m") == 1, F.col("_row." + a)).alias(a) for a in attrs])


INFERRED = "inferred-"


def version_keys(facts: DataFrame, fact_key: Column, fact_ts: str, dim: DataFrame, spec: DimensionSpec = USER_DIM) -> DataFrame:
    """``facts`` with the surrogate key of the version valid at ``fact_ts``.

    Of several valid versions it is the one that started last, then the smallest
    key. A fact without a valid version gets the key of an inferred member,
    ``inferred-`` and its business key. ``facts`` must have a unique key among its
    columns.
    """
    versions = dim.where(F.col(spec.valid_from).isNotNull() & F.col(spec.valid_to).isNotNull()).select(
        F.col(spec.key).alias("_dk"), F.col(spec.valid_from).alias("_vf"), F.col(spec.valid_to).alias("_vt"),
        F.col(spec.surrogate).alias("_sk"),
    )
    keyed = facts.withColumn("_fk", fact_key)
    valid = (F.col("_fk") == F.col("_dk")) & (F.col("_vf") <= F.col(fact_ts)) & (F.col(fact_ts) < F.col("_vt"))
    age = tm.elapsed_micros("_vf", fact_ts)
    found = keyed.join(versions, valid, "left").groupBy(*keyed.columns).agg(F.min(F.when(F.col("_dk").isNotNull(), F.struct(age, "_sk"))).alias("_v"))
    return found.select(
        *facts.columns, F.coalesce(F.col("_v._sk"), F.concat(F.lit(INFERRED), F.col("_fk"))).alias(spec.surrogate)
    )


def with_inferred(dim: DataFrame, facts: DataFrame, spec: DimensionSpec = USER_DIM) -> DataFrame:
    """``dim`` and one row for each inferred member that ``facts`` refer to and it lacks:
    keys alone, without attributes or validity."""
    sk = F.col(spec.surrogate)
    missing = facts.select(spec.surrogate).where(sk.startswith(INFERRED)).distinct().join(dim, spec.surrogate, "left_anti")
    members = missing.select(sk, F.substring(sk, len(INFERRED) + 1, 1 << 30).alias(spec.key))
    return dim.unionByName(members, allowMissingColumns=True)


# -------------------------------------------------------------------- checks


def check_surrogate_keys(dim: DataFrame, spec: DimensionSpec = USER_DIM) -> DataFrame:
    g = dim.groupBy(spec.surrogate).agg(F.count(F.lit(1)).alias("n_rows"))
    return g.where((F.col("n_rows") >= 2) | F.col(spec.surrogate).isNull())


def check_current_unique(dim: DataFrame, spec: DimensionSpec = USER_DIM) -> DataFrame:
    cur = dim.where(is_current(spec) & F.col(spec.key).isNotNull())
    g = cur.groupBy(spec.key).agg(F.count(F.lit(1)).alias("n_current"))
    return g.where(F.col("n_current") >= 2)


def check_intervals(dim: DataFrame, spec: DimensionSpec = USER_DIM, **split) -> DataFrame:
    """Rows with a NULL key, a NULL bound, an empty interval, or an interval that
    intersects another version of the same key: ``user_sk, user_bk, problem``.

    Overlaps are found with a sweep, not by pairing rows: with a key's
    non-empty intervals sorted by start, a row meets a later one exactly when
    the next start is before its end, and an earlier one exactly when the
    largest earlier end is after its start.  A key with very many versions is
    cut into pieces by start (``tidemark.operators.sequence.assign_pieces``);
    the sweep runs per piece and each piece takes the next piece's first start
    and the largest end of all earlier pieces from a small per-piece table.
    """
    f, t = F.col(spec.valid_from), F.col(spec.valid_to)
    sk, key = spec.surrogate, spec.key
    simple = [
        ("null_key", F.col(key).isNull()),
        ("null_bound", f.isNull() | t.isNull()),
        ("empty_interval", F.coalesce(f >= t, F.lit(False))),
    ]
    flagged = dim.select(
        sk, key, F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in simple]), lambda x: x.isNotNull()).alias("_p")
    ).select(sk, key, F.explode("_p").alias("problem"))

    sweepable = dim.where(F.col(key).isNotNull() & f.isNotNull() & t.isNotNull() & (f < t)).select(
        sk, key, spec.valid_from, spec.valid_to
    )
    order = [spec.valid_from, spec.valid_to, sk]
    pieced, was_split = assign_pieces(sweepable, key, order, **split)
    w = Window.partitionBy(key, PIECE).orderBy(*order)
    swept = pieced.select(
        "*",
        F.lead(spec.valid_from).over(w).alias("_next_start"),
        F.max(spec.valid_to).over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev_end"),
    )
    if was_split:
        # From the pieced rows, not the window's output: the sort runs once.
        pieces = pieced.where(F.col(SPLIT)).groupBy(key, PIECE).agg(
            F.min(spec.valid_from).alias("_pmin"), F.max(spec.valid_to).alias("_pmax")
        )
        wk = Window.partitionBy(key).orderBy(PIECE)
        links = pieces.select(
            key,
            PIECE,
            F.lead("_pmin").over(wk).alias("_nmin"),
            F.max("_pmax").over(wk.rowsBetween(Window.unboundedPreceding, -1)).alias("_emax"),
        )
        swept = (
            swept.join(links, [key, PIECE], "left")
            .withColumn("_next_start", F.coalesce("_next_start", "_nmin"))
            .withColumn("_prev_end", F.greatest("_prev_end", "_emax"))
        )
    overlap = F.coalesce(F.col("_next_start") < t, F.lit(False)) | F.coalesce(F.col("_prev_end") > f, F.lit(False))
    overlaps = swept.where(overlap).select(sk, key, F.lit("overlap").alias("problem"))
    return flagged.unionByName(overlaps)


def changes_by_month(dim: DataFrame, spec: DimensionSpec = USER_DIM) -> DataFrame:
    """Versions started and ended per month (``YYYY-MM``), sentinels excluded."""
    f, t = F.col(spec.valid_from), F.col(spec.valid_to)
    starts = dim.where(f.isNotNull() & (f != tm.ntz(tm.BEGINNING))).select(
        F.date_format(f, "yyyy-MM").alias("month"), F.lit(1).alias("_s"), F.lit(0).alias("_e"), F.col(spec.key).alias("_k")
    )
    ends = dim.where(t.isNotNull() & (t != tm.ntz(tm.OPEN_END))).select(
        F.date_format(t, "yyyy-MM").alias("month"), F.lit(0).alias("_s"), F.lit(1).alias("_e"), F.lit(None).cast("string").alias("_k")
    )
    return starts.unionByName(ends).groupBy("month").agg(
        F.sum("_s").cast("bigint").alias("n_started"),
        F.sum("_e").cast("bigint").alias("n_ended"),
        F.countDistinct("_k").alias("n_keys_changed"),
    )


def compact_history(dim: DataFrame, spec: DimensionSpec = USER_DIM, slack_seconds: int = 1) -> DataFrame:
    """Merge adjacent versions whose type 2 attributes are equal.

    A version joins the one before it when it starts at most ``slack_seconds``
    after everything merged so far has ended. The merged row keeps the first
    row's surrogate key and start, the latest end and the last row's type 1
    attributes. Rows without a key or a bound pass unchanged.
    """
    usable = F.col(spec.key).isNotNull() & F.col(spec.valid_from).isNotNull() & F.col(spec.valid_to).isNotNull()
    order = [spec.valid_from, spec.surrogate]
    per_key = Window.partitionBy(spec.key).orderBy(*order)
    state = F.struct(*spec.type2)
    stretches = dim.where(usable).withColumn("_changed", (~state.eqNullSafe(F.lag(state).over(per_key))).cast("int"))
    stretches = stretches.withColumn("_stretch", F.sum("_changed").over(per_key))
    within = Window.partitionBy(spec.key, "_stretch").orderBy(*order)
    ended = F.max(spec.valid_to).over(within.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.col(spec.valid_from) - F.expr(f"INTERVAL {slack_seconds} SECOND") > ended
    runs = stretches.withColumn("_gap", F.coalesce(gap, F.lit(False)).cast("int")).withColumn("_run", F.sum("_gap").over(within))
    place = F.struct(*order)
    merged = runs.groupBy(spec.key, "_stretch", "_run").agg(
        F.min(place).alias("_first"),
        F.max(spec.valid_to).alias(spec.valid_to),
        F.max_by(F.struct(*spec.type1, *spec.type2), place).alias("_last"),
    )
    merged = merged.select(spec.key, spec.valid_to, "_first.*", "_last.*").select(*spec.columns)
    return dim.where(~usable).select(*spec.columns).unionByName(merged)
