"""Operational reports on the log, the fact and the masters.

Where a report joins the log to the vehicle master (which grows with
production), the log side is first aggregated to one row per key, so hot keys
are combined map-side and the join sees each key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inspectra.functions.columns import date_key, half_up_ratio, share
from inspectra.operators.marts import attach_weight, defective_only
from inspectra.operators.quality import inspection_rules
from inspectra.schemas import FAILED_SCAN, NO_DEFECT, UNKNOWN_CODE
from inspectra.session import DEFAULT_BROADCAST_ROWS, bounded_broadcast


def orphan_values(
    df: DataFrame, master: DataFrame, key: str, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Non-NULL values of ``key`` equal to no master key (exact), with their row counts."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
    keys = master.select(F.col(key).alias("_master_key")).where(F.col("_master_key").isNotNull()).distinct()
    keys = bounded_broadcast(keys, max_broadcast_rows, bound=master)
    return counts.join(keys, F.col(key) == F.col("_master_key"), "left_anti")


def defect_rate_by_model(
    fact: DataFrame, vehicle: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per model (NULL a group): fact rows, defective rows and their ratio.

    Every fact row counts once per vehicle row with its vin, as in a left join.
    """
    per_vin = fact.groupBy("vin").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum("is_defective_flag").alias("_defective")
    )
    rows = attach_weight(per_vin, vehicle, "vin", [("model", "model")], "w", max_broadcast_rows)
    agg = rows.groupBy("model").agg(
        F.sum(F.col("_rows") * F.col("w")).cast("long").alias("inspections"),
        F.sum(F.col("_defective") * F.col("w")).cast("long").alias("defective"),
    )
    return agg.select("model", "inspections", "defective", share("defective", "inspections").alias("defect_rate"))


def daily_pass_rate(fact: DataFrame) -> DataFrame:
    """Per date_key (NULL a group): rows, passed rows (flag 0) and the pass share."""
    agg = fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(F.col("is_defective_flag") == 0).cast("long").alias("passed"),
    )
    return agg.select("date_key", "inspections", "passed", share("passed", "inspections").alias("pass_rate"))


def unknown_code_rate_by_station(silver: DataFrame, unknown: str = UNKNOWN_CODE) -> DataFrame:
    """Per log station id (NULL a group): rows, rows with an unknown code and their share."""
    agg = silver.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(F.col("defect_id") == F.lit(unknown)).cast("long").alias("unknown_codes"),
    )
    return agg.select(
        "station_id", "inspections", "unknown_codes", share("unknown_codes", "inspections").alias("unknown_rate")
    )


def negative_duration_rate_by_station(logs: DataFrame) -> DataFrame:
    """Per raw station id (NULL a group): rows, negative and missing durations, negative share."""
    d = F.col("inspection_duration_seconds")
    agg = logs.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.count_if(d < 0).cast("long").alias("negative_durations"),
        F.count_if(d.isNull()).cast("long").alias("missing_durations"),
    )
    return agg.select(
        "station_id", "inspections", "negative_durations", "missing_durations",
        share("negative_durations", "inspections").alias("negative_rate"),
    )


def vehicle_inspection_history(silver: DataFrame, no_defect: str = NO_DEFECT) -> DataFrame:
    """Per non-NULL vin as stored: inspections, defective ones, first/last time, stations visited."""
    ts = F.col("timestamp")
    return (
        silver.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(
            F.count(F.lit(1)).alias("inspections"),
            F.count_if(F.col("defect_id") != F.lit(no_defect)).cast("long").alias("defective"),
            F.min(ts).alias("first_inspected_at"),
            F.max(ts).alias("last_inspected_at"),
            F.countDistinct("station_id").cast("long").alias("stations_visited"),
        )
    )


def first_pass_yield_by_model(fact: DataFrame, vehicle: DataFrame) -> DataFrame:
    """Per model: distinct inspected vins, those never defective, and their share.

    A vin belongs to every distinct model its vehicle rows give (NULL a
    model); log vins with no vehicle row are left out.  Repeated rows on
    either side do not change the result.
    """
    per_vin = (
        fact.where(F.col("vin").isNotNull())
        .groupBy("vin")
        .agg(F.max("is_defective_flag").alias("_any_defect"))
    )
    models = vehicle.select("vin", "model").where(F.col("vin").isNotNull()).distinct()
    joined = per_vin.join(models, "vin", "inner")
    agg = joined.groupBy("model").agg(
        F.count(F.lit(1)).alias("vehicles_inspected"),
        F.count_if(F.coalesce(F.col("_any_defect"), F.lit(0)) == 0).cast("long").alias("vehicles_clean"),
    )
    return agg.select(
        "model", "vehicles_inspected", "vehicles_clean",
        share("vehicles_clean", "vehicles_inspected").alias("first_pass_yield"),
    )


def defect_pareto(fact: DataFrame) -> DataFrame:
    """Defect codes ranked by defective rows, with share and cumulative share.

    The ranking window runs over the per-code counts, one row per code, so
    its single partition holds at most the master's codes plus UNKNOWN.
    """
    counts = defective_only(fact).groupBy("defect_id").agg(F.count(F.lit(1)).alias("defect_count"))
    order = Window.orderBy(F.col("defect_count").desc(), F.col("defect_id").asc_nulls_first())
    whole = Window.partitionBy()
    ranked = counts.withColumn("rank", F.row_number().over(order)).withColumn(
        "_total", F.sum("defect_count").over(whole)
    ).withColumn("_cum", F.sum("defect_count").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return ranked.select(
        "defect_id",
        "defect_count",
        F.col("rank").cast("int").alias("rank"),
        share("defect_count", "_total").alias("share"),
        share("_cum", "_total").alias("cumulative_share"),
    )


def defects_by_zone_and_severity(
    fact: DataFrame, station: DataFrame, defect: DataFrame,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS, unknown: str = UNKNOWN_CODE,
) -> DataFrame:
    """Defective rows per zone and severity (NULL severity shown as UNKNOWN), over all dates."""
    rows = attach_weight(defective_only(fact), station, "station_id", [("zone_name", "zone_name")], "_w1",
                         max_broadcast_rows)
    rows = attach_weight(rows, defect, "defect_id", [("severity_level", "_severity")], "_w2", max_broadcast_rows)
    return rows.groupBy("zone_name", F.coalesce(F.col("_severity"), F.lit(unknown)).alias("severity_level")).agg(
        F.sum(F.col("_w1") * F.col("_w2")).cast("long").alias("defect_count")
    )


def landing_lag_by_day(silver: DataFrame, late_after_seconds: int = 86_400) -> DataFrame:
    """Per event day: rows, rows landing more than ``late_after_seconds`` late, largest lag."""
    ts = F.col("timestamp")
    lag = F.timestamp_diff("SECOND", ts, F.col("landed_at"))
    return (
        silver.where(ts.isNotNull())
        .groupBy(date_key(ts).alias("date_key"))
        .agg(
            F.count(F.lit(1)).alias("inspections"),
            F.count_if(lag > late_after_seconds).cast("long").alias("late_rows"),
            F.max(lag).cast("long").alias("max_lag_seconds"),
        )
    )


def approx_distinct_vehicles_by_shift(fact: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL vins per day and shift (HyperLogLog++ sketches).

    Sketches are merged map-side, so the shuffle carries one small sketch per
    group and partition whatever the data volume.
    """
    return fact.groupBy("date_key", "shift_number").agg(
        F.approx_count_distinct("vin", rsd=relative_error).cast("long").alias("distinct_vehicles")
    )


def station_duration_percentiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of durations per station id as stored.

    Quantile sketches are built per partition and merged, so a hot station
    never gathers its raw durations in one task; the rank error is at most
    ``1 / accuracy`` of the group size.
    """
    d = F.col("inspection_duration_seconds")
    agg = fact.groupBy("station_id").agg(
        F.count(d).alias("durations"),
        F.percentile_approx(d, [0.5, 0.95], accuracy).alias("_q"),
    )
    return agg.where(F.col("durations") > 0).select(
        "station_id",
        "durations",
        F.col("_q")[0].cast("long").alias("p50"),
        F.col("_q")[1].cast("long").alias("p95"),
    )


def mart_reconciliation(
    raw: DataFrame,
    fact: DataFrame,
    shift_performance: DataFrame,
    daily_defects_by_model: DataFrame,
    quality_by_color: DataFrame,
) -> DataFrame:
    """Five checks that totals carry from layer to layer: check_name, expected, actual, ok.

    Each input is reduced once to a few named totals; the totals are stacked,
    folded into one row and paired up.  The fact has one row per Silver row,
    so one pass over it counts both; hand in stored marts, which are small,
    and the log is read once for the raw count and once for the fact.
    """

    def totals(df: DataFrame, **named) -> DataFrame:
        agg = df.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(k) for k, e in named.items()])
        return agg.select(F.inline(F.array(*[
            F.struct(F.lit(k).alias("metric"), F.col(k).alias("value")) for k in named
        ])))

    one = F.lit(1)
    defective_with_id = (F.col("is_defective_flag") == 1) & F.col("inspection_id").isNotNull()
    stacked = (
        totals(raw, raw_rows=F.count(one))
        .unionByName(totals(
            fact,
            silver_rows=F.count(one),
            fact_ids=F.count("inspection_id"),
            fact_flags=F.sum("is_defective_flag"),
            fact_defective_ids=F.count_if(defective_with_id),
        ))
        .unionByName(totals(
            shift_performance,
            shift_ids=F.sum("total_cars_inspected"),
            shift_flags=F.sum("total_defective_cars"),
        ))
        .unionByName(totals(daily_defects_by_model, model_defects=F.sum("total_defects")))
        .unionByName(totals(quality_by_color, color_defects=F.sum("defect_count")))
    )
    metrics = [
        "raw_rows", "silver_rows", "fact_ids", "fact_flags", "fact_defective_ids",
        "shift_ids", "shift_flags", "model_defects", "color_defects",
    ]
    row = stacked.agg(*[F.max(F.when(F.col("metric") == m, F.col("value"))).alias(m) for m in metrics])
    pairs = [
        ("silver_rows", "raw_rows", "silver_rows"),
        ("shift_inspections", "fact_ids", "shift_ids"),
        ("shift_defects", "fact_flags", "shift_flags"),
        ("model_defects", "fact_defective_ids", "model_defects"),
        ("color_defects", "fact_defective_ids", "color_defects"),
    ]
    checks = row.select(F.inline(F.array(*[
        F.struct(F.lit(n).alias("check_name"), F.col(e).alias("expected"), F.col(a).alias("actual"))
        for n, e, a in pairs
    ])))
    return checks.withColumn("ok", F.col("expected") == F.col("actual"))


def source_file_quality(silver: DataFrame, rules=None, late_after_seconds: int = 86_400,
                        unknown: str = UNKNOWN_CODE) -> DataFrame:
    """Per delivered source file: rows, rows failing any rule, unknown codes and late rows.

    A row is late when it landed more than ``late_after_seconds`` after its
    parsed event time.  One pass with map-side partial aggregation per file.
    """
    checks = list(rules or inspection_rules())
    any_fail = F.lit(False)
    for r in checks:
        any_fail = any_fail | r.fails
    lag = F.timestamp_diff("SECOND", F.col("timestamp"), F.col("landed_at"))
    return silver.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(any_fail).cast("long").alias("failing_rows"),
        F.count_if(F.col("defect_id") == F.lit(unknown)).cast("long").alias("unknown_codes"),
        F.count_if(lag > late_after_seconds).cast("long").alias("late_rows"),
    )


def station_hourly_load(silver: DataFrame) -> DataFrame:
    """Per station id as logged (NULL a group) and hour of day: rows and mean duration (2 places).

    Rows without a parsed time are left out, since they have no hour.
    """
    d = F.col("inspection_duration_seconds")
    agg = (
        silver.where(F.col("timestamp").isNotNull())
        .groupBy("station_id", F.hour("timestamp").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("inspections"), F.sum(d).alias("_s"), F.count(d).alias("_n"))
    )
    return agg.select("station_id", "hour", "inspections", half_up_ratio("_s", "_n").alias("avg_duration"))


def known_outcomes(silver: DataFrame, unknown: str = UNKNOWN_CODE) -> DataFrame:
    """Each inspection of a readable vehicle with a known outcome, once however often it was delivered.

    Failed scans name no vehicle, and an unknown code can stand for a pass.
    """
    rows = silver.where((F.col("vin") != FAILED_SCAN) & (F.col("defect_id") != unknown))
    return rows.select(
        "inspection_id", "vin", "station_id", "defect_id", "inspection_duration_seconds", "timestamp"
    ).distinct()


def repeat_defects_by_vehicle(silver: DataFrame, no_defect: str = NO_DEFECT) -> DataFrame:
    """Vehicles on which one real defect code was found in two or more inspections.

    Per (vin, code): occurrences, first and last parsed time, and distinct
    stations that found it.  Passes and unknown codes are not defects of a
    known kind and are left out, as are failed scans; a row delivered again is
    the same inspection.
    """
    ts = F.col("timestamp")
    return (
        known_outcomes(silver.where(F.col("defect_id") != no_defect))
        .groupBy("vin", "defect_id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.min(ts).alias("first_found_at"),
            F.max(ts).alias("last_found_at"),
            F.countDistinct("station_id").cast("long").alias("stations"),
        )
        .where(F.col("occurrences") >= 2)
    )


def defect_rate_by_station_and_shift(fact: DataFrame) -> DataFrame:
    """Per station id as logged (NULL a group) and shift: rows, defective rows and their share.

    Reading a station's rate across its three shifts separates a station
    problem (high in every shift) from a shift problem (high in one).
    """
    agg = fact.groupBy("station_id", "shift_number").agg(
        F.count(F.lit(1)).alias("inspections"),
        F.coalesce(F.sum("is_defective_flag"), F.lit(0)).cast("long").alias("defective"),
    )
    return agg.select("station_id", "shift_number", "inspections", "defective",
                      share("defective", "inspections").alias("defect_rate"))


def rework_time_by_station(silver: DataFrame, no_defect: str = NO_DEFECT) -> DataFrame:
    """Per station: vehicles found defective there, how many later passed there, and how long it took.

    A vehicle's rework at a station runs from its first defective inspection
    there to its first passing inspection there after that.  Only rows with a
    vin, a station and a parsed time can be placed in such a sequence.  Both
    steps are aggregations (combined map-side) and one join of the passing
    rows to one row per (vin, station), so a vehicle or station with a huge
    share of rows never gathers its rows in one task (adaptive execution
    splits a skewed join partition).
    """
    ts = F.col("timestamp")
    events = known_outcomes(silver.where(F.col("station_id").isNotNull() & ts.isNotNull()))
    keys = ["vin", "station_id"]
    first_defect = (
        events.where(F.col("defect_id") != F.lit(no_defect))
        .groupBy(*keys)
        .agg(F.min(ts).alias("first_defect_at"))
    )
    passes = events.where(F.col("defect_id") == F.lit(no_defect)).select(*keys, ts.alias("passed_at"))
    first_pass = (
        passes.join(first_defect, keys, "inner")
        .where(F.col("passed_at") > F.col("first_defect_at"))
        .groupBy(*keys)
        .agg(F.min("passed_at").alias("passed_at"))
    )
    per_vehicle = first_defect.join(first_pass, keys, "left").withColumn(
        "_lag", F.timestamp_diff("SECOND", F.col("first_defect_at"), F.col("passed_at"))
    )
    agg = per_vehicle.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("defective_vehicles"),
        F.count("passed_at").alias("reworked_vehicles"),
        F.sum("_lag").alias("_s"),
        F.count("_lag").alias("_n"),
        F.max("_lag").cast("long").alias("max_rework_seconds"),
    )
    return agg.select(
        "station_id", "defective_vehicles", "reworked_vehicles",
        half_up_ratio("_s", "_n").alias("avg_rework_seconds"), "max_rework_seconds",
    )


def rework_cycle_time(silver: DataFrame, no_defect: str = NO_DEFECT) -> DataFrame:
    """Per station and defect code: defective inspections, how many were followed by a pass, and how fast.

    For every defective row the cycle ends at the first passing inspection of
    the same vehicle at the same station strictly later in time (an as-of
    lookup forward in time).  Rows are first reduced to one row per vehicle,
    station and second (combined map-side), so the ordered scan that finds
    the next pass works on at most one row per second of the period for any
    vehicle and station, however many rows they hold; the scan runs in
    descending time with a growing frame, which Spark evaluates in one pass.
    Defective rows, also reduced per second and code with a repeat count,
    are then joined to that result on their exact key.
    """
    ts = F.col("timestamp")
    keys = ["vin", "station_id"]
    events = known_outcomes(silver.where(F.col("station_id").isNotNull() & ts.isNotNull()))
    is_pass = F.col("defect_id") == F.lit(no_defect)
    seconds = events.groupBy(*keys, "timestamp").agg(F.max(is_pass).alias("_has_pass"))
    later = Window.partitionBy(*keys).orderBy(ts.desc()).rowsBetween(Window.unboundedPreceding, -1)
    seconds = seconds.select(
        *keys, "timestamp", F.min(F.when(F.col("_has_pass"), ts)).over(later).alias("_next_pass_at")
    )
    defects = events.where(~is_pass).groupBy(*keys, "timestamp", "defect_id").agg(F.count(F.lit(1)).alias("_n"))
    joined = defects.join(seconds, [*keys, "timestamp"], "left").withColumn(
        "_lag", F.timestamp_diff("SECOND", ts, F.col("_next_pass_at"))
    )
    n = F.col("_n")
    lag = F.col("_lag")
    agg = joined.groupBy("station_id", "defect_id").agg(
        F.sum(n).cast("long").alias("defects"),
        F.coalesce(F.sum(F.when(lag.isNotNull(), n)), F.lit(0)).cast("long").alias("reworked"),
        F.sum(lag * n).alias("_s"),
        F.sum(F.when(lag.isNotNull(), n)).alias("_c"),
        F.max(lag).cast("long").alias("max_cycle_seconds"),
    )
    return agg.select(
        "station_id", "defect_id", "defects", "reworked",
        half_up_ratio("_s", "_c").alias("avg_cycle_seconds"), "max_cycle_seconds",
    )


def late_file_impact(silver: DataFrame) -> DataFrame:
    """Per landing day: rows landed, event days they touch, and the earliest and latest of those days.

    A refresh that runs after a landing day must rewrite every event day its
    files touch; the earliest one tells how far back it has to reach.  Rows
    without a parsed time are counted but touch no day.
    """
    event_day = date_key("timestamp")
    return silver.groupBy(date_key("landed_at").alias("landing_date_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(event_day).cast("long").alias("event_days"),
        F.min(event_day).alias("earliest_event_date_key"),
        F.max(event_day).alias("latest_event_date_key"),
    )


def model_defect_mix(fact: DataFrame, vehicle: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per vehicle model (NULL a group) and defect code: defective rows and their share of the model's.

    Each defective fact row counts once per vehicle row of its vin, as in a
    left join.  The share is taken over the per-(model, code) counts, so its
    window holds at most one row per code for each model.
    """
    rows = attach_weight(defective_only(fact), vehicle, "vin", [("model", "model")], "w", max_broadcast_rows)
    counts = rows.groupBy("model", "defect_id").agg(F.sum("w").cast("long").alias("defect_count"))
    per_model = Window.partitionBy("model")
    return counts.select(
        "model", "defect_id", "defect_count",
        share("defect_count", F.sum("defect_count").over(per_model)).alias("share_of_model"),
    )


def station_weekly_throughput(silver: DataFrame) -> DataFrame:
    """Per station (NULL a group) and ISO week: rows and mean duration (2 places).

    Days around New Year take the year their week belongs to.  Rows without a
    parsed time form one group per station.
    """
    d = F.col("inspection_duration_seconds")
    agg = silver.groupBy(
        "station_id",
        F.extract(F.lit("YEAROFWEEK"), "timestamp").cast("int").alias("iso_year"),
        F.weekofyear("timestamp").cast("int").alias("iso_week"),
    ).agg(F.count(F.lit(1)).alias("inspections"), F.sum(d).alias("_s"), F.count(d).alias("_n"))
    return agg.select(
        "station_id", "iso_year", "iso_week", "inspections", half_up_ratio("_s", "_n").alias("mean_duration_seconds")
    )


def defect_control_chart(fact: DataFrame) -> DataFrame:
    """Per station and day: the defect rate, its three-sigma limits, and whether it lies outside them.

    The centre is the station's rate over all days.  ``signal`` compares whole
    numbers, so a rate exactly on a limit never counts as outside.  The window
    runs over one row per day of a station.
    """
    daily = fact.where(F.col("date_key").isNotNull()).groupBy("station_id", "date_key").agg(
        F.count(F.lit(1)).alias("inspections"), F.sum("is_defective_flag").cast("long").alias("defective")
    )
    station = Window.partitionBy("station_id")
    rows = daily.withColumn("_all", F.sum("inspections").over(station)).withColumn("_bad", F.sum("defective").over(station))
    n, k, total, bad = (F.col(c).cast("decimal(12,0)") for c in ("inspections", "defective", "_all", "_bad"))
    off = k * total - n * bad
    outside = off * off > n * bad * (total - bad) * F.lit(9)
    centre = share("_bad", "_all")
    reach = 3 * F.sqrt(centre * (1 - centre) / F.col("inspections"))
    return rows.select(
        "station_id", "date_key", "inspections", "defective", share("defective", "inspections").alias("defect_rate"),
        centre.alias("centre"),
        F.greatest(centre - reach, F.lit(0.0)).alias("lower_limit"),
        F.least(centre + reach, F.lit(1.0)).alias("upper_limit"),
        F.when(outside & (off > 0), "high").when(outside, "low").otherwise("none").alias("signal"),
    )


def _of_vehicles(df: DataFrame, vehicles: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """Rows whose vin is in the vehicle master, exactly as written."""
    keys = vehicles.select("vin").where(F.col("vin").isNotNull()).distinct()
    return df.join(bounded_broadcast(keys, max_broadcast_rows, bound=vehicles), "vin", "left_semi")


def defects_found_together(
    silver: DataFrame, vehicles: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Pairs of defect codes found on the same vehicles, with how much more often than chance (``lift``).

    The log is reduced to one set of codes per vehicle, which the defect master
    bounds.  Each set gives its pairs, its single codes as pairs with
    themselves, and one empty pair that counts the vehicle; one count of those
    then holds every figure.
    """
    code = F.when(~F.col("defect_id").isin(NO_DEFECT, UNKNOWN_CODE), F.col("defect_id"))
    sets = silver.groupBy("vin").agg(F.sort_array(F.collect_set(code)).alias("codes"))
    pairs = F.expr(
        "concat(array(named_struct('a', CAST(NULL AS STRING), 'b', CAST(NULL AS STRING))), flatten(transform(codes, "
        "(x, i) -> transform(slice(codes, i + 1, size(codes)), y -> named_struct('a', x, 'b', y)))))"
    )
    counts = _of_vehicles(sets, vehicles, max_broadcast_rows).select(F.inline(pairs)).groupBy("a", "b").count()
    n, single = F.col("count"), F.when(F.col("a") == F.col("b"), F.col("count"))
    figures = counts.select(
        "a", "b", n.alias("both"),
        F.max(single).over(Window.partitionBy("a")).alias("n_a"),
        F.max(single).over(Window.partitionBy("b")).alias("n_b"),
        F.max(F.when(F.col("a").isNull(), n)).over(Window.partitionBy()).alias("n_all"),
    )
    return figures.where("a <> b").select(
        F.col("a").alias("defect_a"), F.col("b").alias("defect_b"), F.col("both").alias("vehicles_both"),
        F.col("n_a").alias("vehicles_a"), F.col("n_b").alias("vehicles_b"),
        share(F.col("both") * F.col("n_all"), F.col("n_a") * F.col("n_b")).alias("lift"),
    )


def waits_between_stations(
    silver: DataFrame, vehicles: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per pair of stations that vehicles visit one after the other: moves, and mean, median and longest wait.

    The median is exact: it is read off the pair's counts per wait, so no task
    holds all waits of its pairs.
    """
    visits = silver.select("vin", "timestamp", "station_id").dropna()
    order = Window.partitionBy("vin").orderBy("timestamp", "station_id")
    # Repeated rows of a visit are neighbours in the order that the moves need anyway.
    visit = F.struct("timestamp", "station_id")
    visits = _of_vehicles(visits, vehicles, max_broadcast_rows).withColumn("_new", ~visit.eqNullSafe(F.lag(visit).over(order)))
    moves = visits.where("_new").select(
        F.col("station_id").alias("from_station_id"),
        F.lead("station_id").over(order).alias("to_station_id"),
        F.timestamp_diff("SECOND", F.col("timestamp"), F.lead("timestamp").over(order)).alias("wait"),
    ).where(F.col("to_station_id").isNotNull())
    stations = ["from_station_id", "to_station_id"]
    counts = moves.groupBy(*stations, "wait").agg(F.count(F.lit(1)).alias("n"))
    placed = counts.withColumn("upto", F.sum("n").over(Window.partitionBy(*stations).orderBy("wait")))
    totals = counts.groupBy(*stations).agg(F.sum("n").alias("moves"), F.sum(F.col("wait") * F.col("n")).alias("_s"))
    agg = placed.join(F.broadcast(totals), stations).groupBy(*stations, "moves", "_s").agg(
        F.min(F.when(F.col("upto") * 2 >= F.col("moves"), F.col("wait"))).alias("median_wait_seconds"),
        F.max("wait").alias("longest_wait_seconds"),
    )
    return agg.select(
        "from_station_id", "to_station_id", "moves", half_up_ratio("_s", "moves").alias("mean_wait_seconds"),
        "median_wait_seconds", "longest_wait_seconds",
    )


def vehicle_release_check(
    silver: DataFrame, vehicles: DataFrame, defects: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Per vehicle: stations whose latest result is a defect, and whether the vehicle may leave the plant.

    A station's latest result is all its rows with the latest time; an unknown
    code is no result.  A vehicle without results is not releasable.
    """
    critical = defects.where("severity_level = 'CRITICAL'").select(F.col("defect_id").alias("_critical")).distinct()
    rows = silver.where(F.col("timestamp").isNotNull() & (F.col("defect_id") != UNKNOWN_CODE))
    rows = rows.join(bounded_broadcast(critical, max_broadcast_rows, bound=defects), F.col("defect_id") == F.col("_critical"), "left")
    ts, is_open = F.col("timestamp"), F.col("defect_id") != NO_DEFECT
    # Plain times are combined by hashing, while a greatest (time, flag) would have the log sorted.
    latest = rows.groupBy("vin", "station_id").agg(
        F.max(ts).alias("_at"),
        F.max(F.when(is_open, ts)).alias("_open_at"),
        F.max(F.when(is_open & F.col("_critical").isNotNull(), ts)).alias("_critical_at"),
    )
    found = latest.groupBy("vin").agg(
        F.count_if(F.col("_open_at") == F.col("_at")).alias("_open"),
        F.count_if(F.col("_critical_at") == F.col("_at")).alias("_severe"),
        F.max("_at").alias("last_inspected_at"),
    )
    return vehicles.select("vin").distinct().join(found, "vin", "left").select(
        "vin",
        F.coalesce("_open", F.lit(0)).cast("long").alias("open_stations"),
        F.coalesce("_severe", F.lit(0)).cast("long").alias("open_critical"),
        "last_inspected_at",
        F.coalesce(F.col("_open") == 0, F.lit(False)).alias("releasable"),
    )


def unusual_durations(silver: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Inspections that took far longer than usual at their station.

    The limit lies three times the distance between a station's quartiles above
    the upper one.  Quartiles are exact: they are read off the station's
    counts per duration, so a busy station is not sorted row by row.  Rows
    without a duration are left out; a NULL station is one of its own.
    """
    duration = F.col("inspection_duration_seconds")
    timed = silver.where(duration.isNotNull())
    counts = timed.groupBy("station_id", duration.alias("seconds")).agg(F.count("*").alias("n"))
    placed = counts.withColumn("upto", F.expr("sum(n) OVER (PARTITION BY station_id ORDER BY seconds)")).withColumn(
        "total", F.expr("sum(n) OVER (PARTITION BY station_id)")
    )

    def quartile(k: int):
        return F.min(F.when(F.col("upto") * 4 >= F.col("total") * k, F.col("seconds")))

    limits = placed.groupBy(F.col("station_id").alias("_station")).agg(
        quartile(1).alias("q1"), quartile(2).alias("usual_seconds"), quartile(3).alias("q3")
    ).select("_station", "usual_seconds", (F.col("q3") * 4 - F.col("q1") * 3).alias("limit_seconds"))
    joined = timed.join(bounded_broadcast(limits, max_broadcast_rows), F.col("station_id").eqNullSafe(F.col("_station")))
    return joined.where(duration > F.col("limit_seconds")).select(
        "inspection_id", "vin", "station_id", "defect_id", "timestamp", "inspection_duration_seconds", "usual_seconds", "limit_seconds"
    )
