"""Exchange-rate ingest: from fetch attempts to a lake of daily rates.

Input is the log of fetch attempts (``rate_responses``): one row per try,
keyed by the request (``logical_date``, ``base_currency``), the run
(``run_no``: the scheduled run and later reruns) and the ``attempt`` within the
run.  A run's *answer* is its highest attempt; the run succeeded when that
answer's status is 2xx.  An accepted body gives one row per quoted currency.

For each logical date and base the lake holds the accepted body of the
highest run that produced one.  The lake is Parquet partitioned by
``base_currency`` and ``date`` (the logical date); the payload's own date is
kept apart as ``rate_date``, since on weekends and holidays the source
returns the previous business day.

Runs are grouped with partial aggregations (``max_by`` of the attempt), so no
request gathers its attempts in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import rates_json as rj
from tidemark.functions import temporal as tm
from tidemark.operators import scd

REQUEST = ["logical_date", "base_currency"]
RUN = [*REQUEST, "run_no"]
LAKE_PARTITIONS = ["base_currency", "date"]
LAKE_COLUMNS = ["base_currency", "date", "currency_code", "rate_date", "rate"]


def run_answers(responses: DataFrame) -> DataFrame:
    """One row per run: its answer (highest attempt) and attempt statistics."""
    answer = F.struct("attempt", "response_id", "status", "fetched_at", "body")
    return responses.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(answer, F.struct("attempt", "response_id")).alias("_a"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    ).select(
        *RUN,
        "attempts",
        F.col("_a.response_id").alias("response_id"),
        F.col("_a.status").alias("final_status"),
        F.col("_a.fetched_at").alias("fetched_at"),
        F.col("_a.body").alias("body"),
        "first_fetched_at",
        "last_fetched_at",
    )


def fetch_outcomes(responses: DataFrame) -> DataFrame:
    """Per run: attempts, final status, success, first and last fetch time."""
    return run_answers(responses).select(
        *RUN,
        "attempts",
        "final_status",
        rj.succeeded(F.col("final_status")).alias("succeeded"),
        "first_fetched_at",
        "last_fetched_at",
    )


def judged_runs(responses: DataFrame) -> DataFrame:
    """Runs with their answer and ``reason`` (NULL when the body is accepted)."""
    a = run_answers(responses)
    return a.withColumn("reason", rj.rejection(F.col("final_status"), F.col("body")))


def rejected_runs(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("reason").isNotNull()).select(*RUN, "reason")


def accepted_runs(judged: DataFrame) -> DataFrame:
    """Accepted runs with ``rate_date`` and the ``rates`` map."""
    return judged.where(F.col("reason").isNull()).select(
        *RUN,
        "response_id",
        "fetched_at",
        rj.rate_date(F.col("body"), F.col("logical_date")).alias("rate_date"),
        rj.rates(F.col("body")).alias("rates"),
    )


def row_counts(accepted: DataFrame) -> DataFrame:
    """Rows each accepted run produces."""
    return accepted.select(*RUN, F.size("rates").cast("bigint").alias("n_rows"))


def normalize(accepted: DataFrame) -> DataFrame:
    """One row per quoted currency of every accepted run."""
    return accepted.select(*RUN, "rate_date", F.explode("rates").alias("currency_code", "rate")).select(
        *RUN, "currency_code", "rate_date", "rate"
    )


def latest_per_request(runs: DataFrame) -> DataFrame:
    """For each request, the run with the highest ``run_no`` (a partial aggregate)."""
    cols = [c for c in runs.columns if c not in REQUEST]
    return runs.groupBy(*REQUEST).agg(F.max_by(F.struct(*cols), "run_no").alias("_r")).select(*REQUEST, "_r.*")


def lake_rows(accepted: DataFrame) -> DataFrame:
    """Rows of the lake: the latest accepted run of each request, flattened."""
    latest = latest_per_request(accepted)
    return latest.select(
        "base_currency",
        F.col("logical_date").alias("date"),
        "rate_date",
        F.explode("rates").alias("currency_code", "rate"),
    ).select(*LAKE_COLUMNS)


def latest_success(responses: DataFrame) -> DataFrame:
    """For each request, the raw answer of the highest run whose fetch succeeded."""
    ok = run_answers(responses).where(rj.succeeded(F.col("final_status")))
    return latest_per_request(ok.select(*RUN, "response_id", "fetched_at", "body")).select(
        *REQUEST, "response_id", "run_no", "fetched_at", "body"
    )


# --------------------------------------------------------------------- planning


def day_spine(bases: DataFrame, start, end) -> DataFrame:
    """Every ``(logical_date, base_currency)`` from ``start`` to ``end`` inclusive.

    Each base row generates its own days, so this is a per-row generator, not
    a cross join.
    """
    s, e = tm.as_date(start), tm.as_date(end)
    if e < s:
        raise ValueError("end is before start")
    days = F.sequence(F.lit(s), F.lit(e), F.expr("INTERVAL 1 DAY"))
    return bases.select(F.explode(days).alias("logical_date"), "base_currency")


def plan_requests(bases: DataFrame, stored: DataFrame | None, start, end) -> DataFrame:
    """Requests still needed: every day and base without a stored partition."""
    spine = day_spine(bases.select("base_currency").distinct(), start, end)
    if stored is None:
        return spine
    done = stored.select(F.col("date").alias("logical_date"), "base_currency").distinct()
    return spine.join(done, REQUEST, "left_anti")


def unfilled(planned: DataFrame, judged: DataFrame) -> DataFrame:
    """Planned requests that no accepted run fills, with the last run's reason
    (``no_response`` when nothing was fetched)."""
    last = latest_per_request(judged.select(*RUN, "reason"))
    accepted = judged.where(F.col("reason").isNull()).select(*REQUEST).distinct()
    return (
        planned.join(accepted, REQUEST, "left_anti")
        .join(last, REQUEST, "left")
        .select(*REQUEST, F.coalesce("reason", F.lit("no_response")).alias("reason"))
    )


# ------------------------------------------------------------------ lake reads


def one_per_publication(stored: DataFrame) -> DataFrame:
    """One value per base, code and ``rate_date``: the one of the earliest logical date."""
    keys = ["base_currency", "currency_code", "rate_date"]
    return stored.groupBy(*keys).agg(F.min_by(F.struct("date", "rate"), "date").alias("_v")).select(
        *keys, F.col("_v.date").alias("date"), F.col("_v.rate").alias("rate")
    )


def stale_partitions(stored: DataFrame) -> DataFrame:
    """Partitions whose rates are from another day than their logical date."""
    return (
        stored.where(F.col("rate_date") != F.col("date"))
        .groupBy("base_currency", "date", "rate_date")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select(
            "base_currency",
            "date",
            "rate_date",
            F.datediff("date", "rate_date").cast("int").alias("lag_days"),
            "n_rows",
        )
    )


def cross_rates(stored: DataFrame) -> DataFrame:
    """Every ordered pair of codes of a partition, the base included at rate 1.

    The result is quadratic in the codes of a partition by definition.  The
    codes of a partition (bounded by the number of currencies) are gathered
    into one array per partition and paired inside that row; no join.
    """
    part = ["base_currency", "date"]
    quotes = stored.select(*part, "rate_date", F.struct(F.col("currency_code").alias("c"), F.col("rate").alias("r")).alias("q"))
    per_part = quotes.groupBy(*part).agg(F.collect_list("q").alias("qs"), F.min("rate_date").alias("rate_date"))
    with_base = per_part.withColumn(
        "qs", F.concat(F.col("qs"), F.array(F.struct(F.col("base_currency").alias("c"), F.lit(1.0).alias("r"))))
    )
    src = with_base.select(*part, "rate_date", "qs", F.explode("qs").alias("f"))
    pairs = src.select(*part, "rate_date", "f", F.explode("qs").alias("t")).where(F.col("f.c") != F.col("t.c"))
    return pairs.select(
        *part,
        F.col("f.c").alias("from_code"),
        F.col("t.c").alias("to_code"),
        "rate_date",
        F.try_divide(F.col("t.r"), F.col("f.r")).alias("rate"),
    )


def calendar_fill(stored: DataFrame, start, end) -> DataFrame:
    """A rate for every calendar day from ``start`` to ``end`` per base and code,
    carried forward from the latest stored logical date.

    Each stored value covers the days up to the next stored date of its series
    (a ``lead`` over one base and code, whose length is bounded by the days in
    the lake) and is expanded with ``sequence``.
    """
    s, e = tm.as_date(start), tm.as_date(end)
    series = ["base_currency", "currency_code"]
    w = Window.partitionBy(*series).orderBy("date")
    nxt = F.lead("date").over(w)
    cover_to = F.least(F.coalesce(F.date_sub(nxt, 1), F.lit(e)), F.lit(e))
    cover_from = F.greatest(F.col("date"), F.lit(s))
    spans = stored.select(*series, "date", "rate", cover_from.alias("_from"), cover_to.alias("_to")).where(
        F.col("_from") <= F.col("_to")
    )
    return spans.select(
        "base_currency",
        F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 DAY"))).alias("date"),
        "currency_code",
        "rate",
        F.col("date").alias("source_date"),
    )


def day_over_day(stored: DataFrame) -> DataFrame:
    """Change of each rate between consecutive publication days."""
    vals = one_per_publication(stored)
    w = Window.partitionBy("base_currency", "currency_code").orderBy("rate_date")
    prev = F.lag(F.struct("rate_date", "rate")).over(w)
    return (
        vals.select("base_currency", "currency_code", "rate_date", "rate", prev.alias("_p"))
        .where(F.col("_p").isNotNull())
        .select(
            "base_currency",
            "currency_code",
            "rate_date",
            "rate",
            F.col("_p.rate_date").alias("prev_rate_date"),
            F.col("_p.rate").alias("prev_rate"),
            (F.try_divide(F.col("rate"), F.col("_p.rate")) - F.lit(1.0)).alias("pct_change"),
        )
    )


def monthly_stats(stored: DataFrame) -> DataFrame:
    """Average, minimum and maximum per base, code and month of publication."""
    vals = one_per_publication(stored)
    return vals.groupBy("base_currency", "currency_code", F.date_format("rate_date", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.avg("rate").alias("avg_rate"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )


def trend(stored: DataFrame, origin) -> DataFrame:
    """Least-squares fit ``ln(rate) = intercept + slope * days since origin``
    per base and code, over series with at least two publication days."""
    vals = one_per_publication(stored)
    x = F.datediff("rate_date", F.lit(tm.as_date(origin))).cast("double")
    y = F.log(F.col("rate"))
    fit = vals.select("base_currency", "currency_code", x.alias("x"), y.alias("y")).groupBy(
        "base_currency", "currency_code"
    ).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
    )
    return fit.where(F.col("n_points") >= 2)


def next_business_day(d) -> F.Column:
    """The next Monday-to-Friday date after ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    dow = F.dayofweek(c)  # 1 = Sunday ... 7 = Saturday
    return F.when(dow == 6, F.date_add(c, 3)).when(dow == 7, F.date_add(c, 2)).otherwise(F.date_add(c, 1))


def forecast_next_day(stored: DataFrame, origin, window_days: int | None = None) -> DataFrame:
    """Forecast each rate for the next publication day.

    A random walk with drift: the last published value moved along the
    log-linear drift fitted over the series (or its last ``window_days``
    publication days), ``rate_last * exp(slope * gap)``.  Exchange rates are
    close to a random walk, so the drift is kept from the whole history by
    default, where it is small and stable; short windows chase noise.  A
    series with a single value is carried forward unchanged.
    """
    vals = one_per_publication(stored)
    series = ["base_currency", "currency_code"]
    if window_days is not None:
        w = Window.partitionBy(*series).orderBy(F.col("rate_date").desc())
        vals = vals.withColumn("_k", F.row_number().over(w)).where(F.col("_k") <= window_days)
    x = F.datediff("rate_date", F.lit(tm.as_date(origin))).cast("double")
    fit = vals.groupBy(*series).agg(
        F.count(F.lit(1)).alias("n_points"),
        F.coalesce(F.regr_slope(F.log("rate"), x), F.lit(0.0)).alias("slope"),
        F.max_by(F.struct("rate_date", "rate"), "rate_date").alias("_last"),
    )
    last_date = F.col("_last.rate_date")
    target = next_business_day(last_date)
    gap = F.datediff(target, last_date).cast("double")
    return fit.select(
        *series,
        last_date.alias("last_rate_date"),
        F.col("_last.rate").alias("last_rate"),
        target.alias("forecast_date"),
        (F.col("_last.rate") * F.exp(F.col("slope") * gap)).alias("forecast_rate"),
        "slope",
        "n_points",
    )


def reconcile(stored: DataFrame, fetched: DataFrame) -> DataFrame:
    """Stored partitions against the latest accepted fetch, where both exist.

    Returns the codes that differ: ``changed``, ``only_stored``, ``only_fetched``.
    """
    part = ["base_currency", "date"]
    both = stored.select(*part).distinct().join(fetched.select(*part).distinct(), part, "inner")
    s = stored.join(both, part, "left_semi").select(*part, "currency_code", F.col("rate").alias("stored_rate"))
    f = fetched.join(both, part, "left_semi").select(*part, "currency_code", F.col("rate").alias("fetched_rate"))
    j = s.join(f, [*part, "currency_code"], "full")
    status = (
        F.when(F.col("stored_rate").isNull(), F.lit("only_fetched"))
        .when(F.col("fetched_rate").isNull(), F.lit("only_stored"))
        .when(F.col("stored_rate") != F.col("fetched_rate"), F.lit("changed"))
    )
    return j.select(*part, "currency_code", "stored_rate", "fetched_rate", status.alias("status")).where(
        F.col("status").isNotNull()
    )


def rates_on(wanted: DataFrame, stored: DataFrame) -> DataFrame:
    """The rate of each wanted ``base_currency, currency_code, day``: that of the latest
    stored date up to the day, as ``rate`` and ``source_date``. Days without one are left out.

    An as-of join: the days asked for and the stored dates of a series are sorted
    together and values carried forward. Each day counts once however many rows ask
    for it, so a series has at most one row per day and stored date, and its cost
    does not depend on how far apart they lie. Rates that are not finite and above 0
    are ignored.
    """
    series, value = ["base_currency", "currency_code"], F.struct("rate", F.col("date").alias("source_date"))
    usable = stored.where((F.col("rate") > 0) & (F.col("rate") < float("inf")))
    known = usable.select(*series, F.col("date").alias("day"), F.lit(False).alias("_asked"), value.alias("_value"))
    asked = wanted.select(*series, "day").distinct().withColumn("_asked", F.lit(True))
    both = known.unionByName(asked, allowMissingColumns=True)
    before = Window.partitionBy(*series).orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    carried = both.withColumn("_value", F.last("_value", ignorenulls=True).over(before))
    return carried.where(F.col("_asked") & F.col("_value").isNotNull()).select(*series, "day", "_value.*")


def convert_amounts(payments: DataFrame, stored: DataFrame) -> DataFrame:
    """Each payment's amount in the currency wanted, by the rates of its date.

    A currency has the rate of the latest stored day up to the payment's, in the
    payment's base; the base itself has rate 1. Rates that are not finite and
    above 0 are ignored. Rates are looked up once per base, code and day.
    """
    out = payments.withColumn("_day", F.to_date("paid_at"))
    codes = [out.select("base_currency", F.col(f"{side}_currency").alias("currency_code"), F.col("_day").alias("day")) for side in ("from", "to")]
    days = rates_on(codes[0].unionAll(codes[1]), stored)
    for side in ("from", "to"):
        code = f"{side}_currency"
        rates = days.select(
            "base_currency",
            F.col("currency_code").alias(code),
            F.col("day").alias("_day"),
            F.col("rate").alias(f"_{side}"),
            F.col("source_date").alias(f"{side}_date"),
        )
        out = out.join(rates, ["base_currency", code, "_day"], "left")
        base = F.coalesce(F.col(code) == F.col("base_currency"), F.lit(False))
        out = out.withColumn(f"_{side}", F.when(base, 1.0).otherwise(F.col(f"_{side}")))
        out = out.withColumn(f"{side}_date", F.when(~base, F.col(f"{side}_date")))
    rate = F.col("_to") / F.col("_from")
    return out.select("payment_id", rate.alias("rate"), (F.col("amount") * rate).alias("converted"), "from_date", "to_date")


def restated(payments: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Payments whose value in the base currency differs between two states of the lake.

    Rates are looked up once per base, code and day, and compared there; payments are
    joined with the days that differ alone. The base itself always has rate 1.
    """
    keyed = payments.withColumn("currency_code", F.col("from_currency")).withColumn("day", F.to_date("paid_at"))
    wanted, keys = keyed.where("currency_code <> base_currency"), ["base_currency", "currency_code", "day"]
    old, new = (rates_on(wanted, lake).select(*keys, F.col("rate").alias(name)) for lake, name in ((before, "old_rate"), (after, "new_rate")))
    changed = old.join(new, keys, "full").where(~F.col("old_rate").eqNullSafe(F.col("new_rate")))
    values = [(F.col("amount") / F.col(f"{state}_rate")).alias(f"{state}_value") for state in ("old", "new")]
    return keyed.join(changed, keys).select("payment_id", "old_rate", "new_rate", *values)


def totals_by_country(payments: DataFrame, stored: DataFrame, users: DataFrame) -> DataFrame:
    """Per base, month and country of the payer at the time: number of payments, of
    those that cannot be converted, and the total of the others in the base.

    Equal rows are counted once before the lookups, with their number, so that
    repeated payments all count.
    """
    facts = payments.groupBy("user_bk", "paid_at", "amount", "base_currency", "from_currency").agg(F.count(F.lit(1)).alias("_n"))
    placed = scd.point_in_time(facts, F.col("user_bk"), "paid_at", users, ["country"])
    wanted = payments.select(
        "base_currency", F.col("from_currency").alias("currency_code"), F.to_date("paid_at").alias("day")
    )
    rates = rates_on(wanted, stored).select(
        "base_currency", F.col("currency_code").alias("from_currency"), F.col("day").alias("_day"), "rate"
    )
    priced = placed.withColumn("_day", F.to_date("paid_at")).join(rates, ["base_currency", "from_currency", "_day"], "left")
    rate = F.when(F.col("from_currency") == F.col("base_currency"), 1.0).otherwise(F.col("rate"))
    value = F.col("amount") / rate
    return (
        priced.withColumn("_value", value)
        .groupBy("base_currency", F.date_format("paid_at", "yyyy-MM").alias("month"), "country")
        .agg(
            F.sum("_n").alias("n_payments"),
            F.sum(F.when(F.col("_value").isNull(), F.col("_n")).otherwise(0)).alias("n_unconverted"),
            F.sum(F.col("_value") * F.col("_n")).alias("total"),
        )
    )
