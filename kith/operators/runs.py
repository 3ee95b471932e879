"""Run-time analysis of a log of timed word-count runs.

The log has one row per record of a run; a record sent twice has the same ``run_id`` and is the
same run. Runs are deduplicated by a shuffle on ``run_id`` and then aggregated per
``(dataset, engine)`` with map-side partial aggregation, so one popular dataset sends at most one
partial row per task to its final aggregate. Means are integer sums divided by counts, so they do
not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ENGINES = ("hadoop", "linux", "spark")


def distinct_runs(run_log: DataFrame) -> DataFrame:
    """Each run once, with all its columns."""
    return run_log.dropDuplicates(["run_id"])


def _measured_runs(run_log: DataFrame) -> DataFrame:
    """The measured columns of each run once. Copies of a run are equal, so a hashed ``distinct`` finds them."""
    return run_log.select("run_id", "dataset", "engine", "iteration", "elapsed_ms", "exit_code").distinct()


def timed_runs(run_log: DataFrame) -> DataFrame:
    """Each run once, without the killed runs that have no elapsed time."""
    return _measured_runs(run_log).where(F.col("elapsed_ms").isNotNull())


def _mean(ms: str = "elapsed_ms") -> Column:
    return F.try_divide(F.sum(ms), F.count(ms)).cast("double")


def mean_run_time(run_log: DataFrame, by: Sequence[str] = ("dataset", "engine")) -> DataFrame:
    """Per group: ``runs`` and ``mean_ms`` over timed runs, failed ones included."""
    return timed_runs(run_log).groupBy(*by).agg(
        F.count(F.lit(1)).alias("runs"), _mean().alias("mean_ms")
    )


def run_time_by_iteration(run_log: DataFrame) -> DataFrame:
    """Mean run time per dataset, engine and repetition number."""
    return mean_run_time(run_log, ("dataset", "engine", "iteration"))


def successful_run_time(run_log: DataFrame) -> DataFrame:
    """Mean run time per dataset and engine over runs that exited with status 0."""
    ok = timed_runs(run_log).where(F.col("exit_code") == 0)
    return ok.groupBy("dataset", "engine").agg(F.count(F.lit(1)).alias("runs"), _mean().alias("mean_ms"))


def run_time_spread(run_log: DataFrame) -> DataFrame:
    """Per dataset and engine: runs, min, max, mean, sample standard deviation and its ratio to the mean."""
    spread = timed_runs(run_log).groupBy("dataset", "engine").agg(
        F.count(F.lit(1)).alias("runs"),
        F.min("elapsed_ms").alias("min_ms"),
        F.max("elapsed_ms").alias("max_ms"),
        _mean().alias("mean_ms"),
        F.stddev_samp("elapsed_ms").alias("stddev_ms"),
    )
    return spread.withColumn("cv", F.try_divide("stddev_ms", "mean_ms"))


def failed_runs_report(run_log: DataFrame) -> DataFrame:
    """Per dataset and engine: all runs, and those failed, of unknown status or killed."""
    return _measured_runs(run_log).groupBy("dataset", "engine").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("exit_code") != 0, 1)).alias("failed"),
        F.count(F.when(F.col("exit_code").isNull(), 1)).alias("unknown_status"),
        F.count(F.when(F.col("elapsed_ms").isNull(), 1)).alias("killed"),
    )


def approx_median_run_time(run_log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per dataset and engine: exact ``runs`` and an approximate median of the elapsed times.

    ``percentile_approx`` keeps a mergeable quantile summary per task, so no group is gathered;
    its rank error is at most ``runs / accuracy``.
    """
    return timed_runs(run_log).groupBy("dataset", "engine").agg(
        F.count(F.lit(1)).alias("runs"),
        F.percentile_approx("elapsed_ms", 0.5, accuracy).cast("double").alias("median_ms"),
    )


def engine_means(run_log: DataFrame, engines: Sequence[str] = ENGINES) -> DataFrame:
    """One row per dataset with a timed run, and the mean time of each engine as ``<engine>_ms``."""
    timed = timed_runs(run_log)
    return timed.groupBy("dataset").agg(
        *[
            F.try_divide(
                F.sum(F.when(F.col("engine") == e, F.col("elapsed_ms"))),
                F.count(F.when(F.col("engine") == e, 1)),
            )
            .cast("double")
            .alias(f"{e}_ms")
            for e in engines
        ]
    )


def compare_engines(run_log: DataFrame, first: str = "hadoop", second: str = "linux") -> DataFrame:
    """Two engines side by side per dataset with the ratio of their means."""
    means = engine_means(run_log, (first, second)).toDF("dataset", "first_ms", "second_ms")
    present = means.where(F.col("first_ms").isNotNull() | F.col("second_ms").isNotNull())
    return present.withColumn("ratio", F.try_divide("first_ms", "second_ms"))


def engine_benchmark_report(run_log: DataFrame) -> DataFrame:
    """Per dataset: the three engines' means, hadoop over linux and spark over hadoop."""
    means = engine_means(run_log, ENGINES)
    return means.select(
        "dataset",
        "hadoop_ms",
        "linux_ms",
        "spark_ms",
        F.try_divide("hadoop_ms", "linux_ms").alias("hadoop_over_linux"),
        F.try_divide("spark_ms", "hadoop_ms").alias("spark_over_hadoop"),
    )


# The engine pairs whose speed ratio the report states, slower engine first.
HEADLINE_PAIRS = (("hadoop", "linux"), ("spark", "hadoop"), ("spark", "linux"))


def headline_speedups(run_log: DataFrame) -> DataFrame:
    """One overall slow-down figure per engine pair over all datasets timed on both engines.

    ``geo_mean_ratio`` is the geometric mean of the per-dataset ratios of mean times, the usual
    summary of speed-ups across benchmarks; ``ratio_of_totals`` divides the summed per-dataset
    means, weighting large datasets more; ``min_ratio`` and ``max_ratio`` give the range.
    """
    means = engine_means(run_log, ENGINES)
    per_pair = means.select(
        "dataset",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(slow).alias("slower"),
                        F.lit(fast).alias("faster"),
                        F.col(f"{slow}_ms").alias("slow_ms"),
                        F.col(f"{fast}_ms").alias("fast_ms"),
                    )
                    for slow, fast in HEADLINE_PAIRS
                ]
            )
        ).alias("_p"),
    ).select("dataset", "_p.*")
    both = per_pair.where(
        F.col("slow_ms").isNotNull() & F.col("fast_ms").isNotNull() & (F.col("fast_ms") > 0)
        & (F.col("slow_ms") > 0)
    ).withColumn("_ratio", F.col("slow_ms") / F.col("fast_ms"))
    return both.groupBy("slower", "faster").agg(
        F.count(F.lit(1)).alias("datasets"),
        F.exp(F.avg(F.log("_ratio"))).alias("geo_mean_ratio"),
        (F.sum("slow_ms") / F.sum("fast_ms")).alias("ratio_of_totals"),
        F.min("_ratio").alias("min_ratio"),
        F.max("_ratio").alias("max_ratio"),
    )


def run_time_by_input_size(run_log: DataFrame, token_totals: DataFrame) -> DataFrame:
    """Mean time per dataset and engine next to the dataset's size, and time per thousand tokens.

    ``token_totals`` is ``(dataset, lines, tokens)``, for example one mode of the corpus totals.
    Datasets of the log without a size keep null sizes.
    """
    means = mean_run_time(run_log)
    sized = means.join(token_totals.select("dataset", "lines", "tokens"), "dataset", "left")
    return sized.select(
        "dataset",
        "engine",
        "runs",
        "lines",
        "tokens",
        "mean_ms",
        F.try_divide(F.col("mean_ms") * 1000, F.col("tokens")).alias("ms_per_1k_tokens"),
    )


def engine_run_outliers(run_log: DataFrame, factor: float = 3.0, accuracy: int = 10000) -> DataFrame:
    """Runs slower than ``factor`` times the median of their dataset and engine.

    The median per group is ``percentile_approx`` (a mergeable summary per task, exact below
    ``accuracy`` runs per group). Groups number datasets times engines, so the join back to the
    runs is left to adaptive execution, which broadcasts the medians once measured.
    """
    timed = timed_runs(run_log)
    medians = timed.groupBy("dataset", "engine").agg(
        F.percentile_approx("elapsed_ms", 0.5, accuracy).cast("double").alias("median_ms")
    )
    slow = timed.join(medians, ["dataset", "engine"]).where(F.col("elapsed_ms") > factor * F.col("median_ms"))
    return slow.select(
        "run_id",
        "dataset",
        "engine",
        "iteration",
        "elapsed_ms",
        "median_ms",
        F.try_divide(F.col("elapsed_ms"), F.col("median_ms")).alias("ratio"),
        "exit_code",
    )


def engine_scaling(run_log: DataFrame, sizes: DataFrame) -> DataFrame:
    """For every two engines, the lines that their run times follow and the input size where these cross.

    ``sizes`` is ``(dataset, tokens)``. A line ``fixed_ms + per_thousand_ms * tokens / 1000`` is fitted by least
    squares to an engine's mean time on each sized dataset; an engine with fewer than two different
    sizes has none. ``break_even_tokens`` is null unless the lines cross above 0, and ``faster_beyond``
    names the engine with the smaller slope, null if the slopes are equal.
    """
    thousands = F.col("tokens") / 1000
    points = mean_run_time(run_log).join(sizes.select("dataset", thousands.alias("size")), "dataset")
    fitted = F.count_distinct("size") > 1
    lines = points.groupBy("engine").agg(
        F.when(fitted, F.regr_intercept("mean_ms", "size")).alias("fixed"),
        F.when(fitted, F.regr_slope("mean_ms", "size")).alias("slope"),
    )
    # One row for all engines, of which there are a handful, gives every pair without a join.
    ordered = lines.agg(F.array_sort(F.collect_list(F.struct("engine", "fixed", "slope"))).alias("lines"))
    first = ordered.select("lines", F.posexplode("lines").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("lines", F.col("at") + 2, F.size("lines"))).alias("b"))
    crossing = F.try_divide(F.col("b.fixed") - F.col("a.fixed"), F.col("a.slope") - F.col("b.slope")) * 1000
    return pairs.select(
        F.col("a.engine").alias("engine_a"),
        F.col("b.engine").alias("engine_b"),
        F.col("a.fixed").alias("a_fixed_ms"),
        F.col("a.slope").alias("a_per_thousand_ms"),
        F.col("b.fixed").alias("b_fixed_ms"),
        F.col("b.slope").alias("b_per_thousand_ms"),
        F.when(crossing > 0, crossing).alias("break_even_tokens"),
        F.when(F.col("a.slope") < F.col("b.slope"), F.col("a.engine"))
        .when(F.col("a.slope") > F.col("b.slope"), F.col("b.engine"))
        .alias("faster_beyond"),
    )


def disturbed_runs(run_log: DataFrame) -> DataFrame:
    """Runs that share time with another run on their host: ``(run_id, host, elapsed_ms, other_runs, shared_ms)``.

    ``shared_ms`` is the part of a run during which at least one other ran. Runs without a positive elapsed
    time take no part, and a run that starts as another ends does not disturb it. No two runs are paired:
    starts and ends are put in order, with running totals of the runs begun, the runs ended and the time
    with two or more at once. What these totals gain from a run's start to its end gives its row. Totals are
    taken per host and day and carried over from the days before, so a host with a long history is
    spread over tasks.
    """
    micros = F.unix_micros("started_at")
    timed = run_log.where("elapsed_ms > 0").select("run_id", "host", "elapsed_ms", micros.alias("start")).distinct()
    ends = F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
        F.struct((F.col("start") + F.col("elapsed_ms") * 1000).alias("at"), F.lit(-1).alias("step")),
    )
    day = F.floor(F.col("at") / 86_400_000_000)
    events = timed.select("run_id", "host", "elapsed_ms", F.inline(ends)).withColumn("day", day)
    zero = F.lit(0).cast("long")

    def earlier_days(per_day: DataFrame, value: Column, name: str) -> DataFrame:
        before = Window.partitionBy("host").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
        return per_day.select("host", "day", value.over(before).alias(name))

    per_day = events.groupBy("host", "day").agg(
        F.count(F.when(F.col("step") == 1, 1)).alias("started"), F.count(F.when(F.col("step") == -1, 1)).alias("ended"), F.max("at").alias("last")
    )
    carried = earlier_days(per_day, F.sum("started"), "started").join(
        earlier_days(per_day, F.sum("ended"), "ended"), ["host", "day"]
    ).join(earlier_days(per_day, F.max("last"), "last"), ["host", "day"])

    # Ends come before starts of the same moment: runs that only touch share no time.
    in_order = Window.partitionBy("host", "day").orderBy("at", "step")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.join(carried, ["host", "day"]).select(
        "run_id", "host", "elapsed_ms", "day", "at", "step",
        (F.coalesce("started", zero) + F.count(F.when(F.col("step") == 1, 1)).over(so_far)).alias("started"),
        (F.coalesce("ended", zero) + F.count(F.when(F.col("step") == -1, 1)).over(so_far)).alias("ended"),
        F.coalesce(F.lag("at").over(in_order), "last", "at").alias("before"),
    )
    at_once = F.col("started") - F.col("ended") - F.col("step")
    gaps = counted.withColumn("gap", F.when(at_once >= 2, F.col("at") - F.col("before")).otherwise(zero))
    shared = earlier_days(gaps.groupBy("host", "day").agg(F.sum("gap").alias("gap")), F.sum("gap"), "shared")
    totals = gaps.join(shared, ["host", "day"]).withColumn("shared", F.coalesce("shared", zero) + F.sum("gap").over(so_far))

    def gain(at_end: str, at_start: str) -> Column:
        return F.sum(F.when(F.col("step") == -1, F.col(at_end)).otherwise(-F.col(at_start)))

    found = totals.groupBy("run_id", "host", "elapsed_ms").agg(
        (gain("started", "ended") - 1).alias("other_runs"), (gain("shared", "shared") / 1000).alias("shared_ms")
    )
    return found.where("other_runs > 0")


def run_time_variance_sources(run_log: DataFrame) -> DataFrame:
    """How much of an engine's run-to-run variance each factor explains: ``(engine, factor, runs, groups, explained)``.

    The factors are the host, the repetition and the hour (UTC) of the start. A run's time is taken relative
    to the mean of its dataset and engine, so the size of the book plays no part. ``explained`` compares the
    variance within the groups of a factor to the whole variance, each by its degrees of freedom: about 0
    for a factor without influence. It is null if every run is a group or all relative times are equal.
    """
    hour = F.pmod(F.floor(F.unix_micros("started_at") / 3_600_000_000), F.lit(24))
    timed = run_log.where("elapsed_ms is not null").select(
        "run_id", "dataset", "engine", "elapsed_ms", "host", "iteration", hour.alias("hour")
    ).distinct()
    means = mean_run_time(run_log).where("mean_ms != 0").select("dataset", "engine", "mean_ms")
    factors = ("host", "iteration", "hour")
    # The whole engine is one more factor, with a single group.
    values = [F.struct(F.lit(f).alias("factor"), F.col(f).cast("string").alias("value")) for f in factors]
    values.append(F.struct(F.lit(None).cast("string").alias("factor"), F.lit(None).cast("string").alias("value")))
    relative = timed.join(means, ["dataset", "engine"]).select(
        "engine", (F.col("elapsed_ms") / F.col("mean_ms")).alias("time"), F.inline(F.array(*values))
    )
    per_group = relative.groupBy("engine", "factor", "value").agg(
        F.count("*").alias("runs"), (F.var_pop("time") * F.count("*")).alias("squares")
    )
    per_factor = per_group.groupBy("engine", "factor").agg(
        F.sum("runs").alias("runs"), F.count("*").alias("groups"), F.sum("squares").alias("within")
    )
    whole = F.max(F.when(F.col("factor").isNull(), F.col("within"))).over(Window.partitionBy("engine"))
    within = F.try_divide("within", F.col("runs") - F.col("groups"))
    explained = 1 - F.try_divide(within, F.try_divide("whole", F.col("runs") - 1))
    return per_factor.withColumn("whole", whole).where("factor is not null").select(
        "engine", "factor", "runs", "groups", F.round(explained, 6).alias("explained")
    )
