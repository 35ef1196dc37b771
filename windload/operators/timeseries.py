"""Regular time series per turbine: bounds, grid, densify, fills and neighbours.

A window partitioned by turbine alone would put a turbine's whole series in
one task, so a turbine holding a large share of the rows would stall a job.
Every ordered computation here runs over (turbine, day chunk) partitions and
carries values across chunk edges from a per-chunk summary, which has one row
per turbine and day whatever the row count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windload.functions.power import is_missing, nan_to_null
from windload.functions.time import epoch_seconds, from_epoch
from windload.operators.quantiles import SORTED_VALUES, lower_quantiles
from windload.session import broadcast_if_small, join_on, stored
from windload.spec import MEASURES, POWER

CHUNK_S = 86400
GUIDE_SHARE = 1 / 16


def neighbor_values(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    exprs: Mapping[str, Column],
    direction: str = "previous",
    inclusive: bool = False,
    chunk_s: int = CHUNK_S,
    after: Mapping[str, Column] | None = None,
) -> DataFrame:
    """For each row, the nearest non-null value of each expression before or after it.

    direction "previous" looks at rows with an earlier ts (or equal, when
    inclusive), "next" at later ones, within the same keys; expressions in
    after are looked up in the other direction in the same pass. Rows are
    ordered by ts, which must be unique per key. Nulls are skipped, so wrapping
    a value in a struct with its time finds the adjacent row whatever its value.
    """
    keys = list(keys)
    other = dict(after or {})
    looks = [(n, e, direction == "previous") for n, e in exprs.items()]
    looks += [(n, e, direction != "previous") for n, e in other.items()]
    rows = df.withColumn("_chunk", F.floor(F.col(ts) / chunk_s))
    looked = {f"_x_{n}": e for n, e, _ in looks}
    # The expressions are made after rows have moved: a value wrapped with its time would move twice.
    base = rows.repartition(*keys, "_chunk").withColumns(looked)
    end = Window.currentRow if inclusive else -1
    windows = {
        fwd: Window.partitionBy(*keys, "_chunk")
        .orderBy(F.col(ts).asc() if fwd else F.col(ts).desc())
        .rowsBetween(Window.unboundedPreceding, end)
        for fwd in (True, False)
    }
    for n, _, fwd in looks:
        base = base.withColumn(f"_l_{n}", F.last(f"_x_{n}", ignorenulls=True).over(windows[fwd]))
    # One row per key and day: the last (or first) known value of each expression.
    summary = rows.withColumns(looked).groupBy(*keys, "_chunk").agg(*[
        (F.max_by if fwd else F.min_by)(f"_x_{n}", F.when(F.col(f"_x_{n}").isNotNull(), F.col(ts))).alias(f"_s_{n}")
        for n, _, fwd in looks
    ])
    carries = {
        fwd: Window.partitionBy(*keys)
        .orderBy(F.col("_chunk").asc() if fwd else F.col("_chunk").desc())
        .rowsBetween(Window.unboundedPreceding, -1)
        for fwd in (True, False)
    }
    carry = summary.select(
        *keys, "_chunk", *[F.last(f"_s_{n}", ignorenulls=True).over(carries[fwd]).alias(f"_c_{n}") for n, _, fwd in looks]
    )
    out = base.join(carry, [*keys, "_chunk"], "left")
    for n, _, _ in looks:
        out = out.withColumn(n, F.coalesce(f"_l_{n}", f"_c_{n}"))
    return out.drop("_chunk", *[f"_{p}_{n}" for n, _, _ in looks for p in ("x", "l", "c")])


def time_bounds(parsed: DataFrame, keys: Sequence[str] = ("turbine_id",), epoch: str = "epoch") -> DataFrame:
    """First and last epoch second and the parsed row count of each series."""
    return parsed.groupBy(*keys).agg(
        F.min(epoch).alias("first_epoch"),
        F.max(epoch).alias("last_epoch"),
        F.count(F.lit(1)).alias("n_parsed"),
    )


def time_grid(
    bounds: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    step_s: int = 600,
    include_end: bool = False,
    chunk_slots: int = 144,
) -> DataFrame:
    """Slots first_epoch + step_s*k below last_epoch (or up to it with include_end).

    The grid is anchored on the first reading, not the clock. Slots are made
    in chunks of chunk_slots, spread over tasks, then exploded, so a series
    stretched by a far-off time never builds one huge array.
    """
    keys = list(keys)
    span = F.col("last_epoch") - F.col("first_epoch")
    n_slots = (F.floor(span / step_s) + 1) if include_end else F.ceil(span / step_s)
    chunks = (
        bounds.select(*keys, "first_epoch", n_slots.cast("long").alias("_n"))
        .where(F.col("_n") > 0)
        .select(*keys, "first_epoch", "_n",
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(chunk_slots).cast("long"))).alias("_c0"))
        .repartition(*keys, "_c0")
    )
    last_k = F.least(F.col("_c0") + (chunk_slots - 1), F.col("_n") - 1)
    return (
        chunks.select(*keys, "first_epoch", F.explode(F.sequence("_c0", last_k)).alias("_k"))
        .select(*keys, (F.col("first_epoch") + F.col("_k") * step_s).alias("timestamp"))
        .withColumn("datetime", from_epoch("timestamp"))
    )


def densify(
    grid: DataFrame,
    current: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Left join of the grid to readings on exact epoch second; empty slots are gaps.

    current holds one reading per key and time with a datetime column.
    Off-grid readings find no slot and vanish.
    """
    keys = list(keys)
    placed = current.select(
        *keys, epoch_seconds("datetime").alias("timestamp"), *measures, F.lit(False).alias("is_gap")
    )
    return (
        grid.join(placed, [*keys, "timestamp"], "left")
        .withColumn("is_gap", F.coalesce("is_gap", F.lit(True)))
        .select(*keys, "timestamp", "datetime", *measures, "is_gap")
    )


def grid_rows(
    current: DataFrame,
    bounds: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    measures: Sequence[str] = MEASURES,
    step_s: int = 600,
    include_end: bool = False,
) -> DataFrame:
    """What `densify` gives for the grid within `bounds`, without moving the readings.

    A reading that fills a slot is that slot's row. Empty slots are found from
    the times alone, gathered per series and day. current holds one reading per
    key and time; it and bounds are read more than once, so pass stored tables.
    """
    keys = list(keys)
    placed = placed_in_grid(current.withColumn("epoch", epoch_seconds("datetime")), bounds, keys, step_s, include_end)
    # Times are counted from the start of the day: they repeat from day to day and so take little room.
    in_day = F.pmod("epoch", F.lit(CHUNK_S)).cast("int")
    taken = placed.groupBy(*keys, F.floor(F.col("epoch") / CHUNK_S).alias("_day")).agg(F.collect_list(in_day).alias("_taken"))
    first, last = F.col("first_epoch"), F.col("last_epoch") - (0 if include_end else 1)
    days = (
        bounds.where(first <= last)
        .select(*keys, first, last.alias("_last"), F.explode(F.sequence(F.floor(first / CHUNK_S), F.floor(last / CHUNK_S))).alias("_day"))
        .repartition(*keys, "_day")
    )
    start = F.col("_day") * CHUNK_S
    low = (F.greatest(first, first + F.ceil((start - first) / step_s) * step_s) - start).cast("int")
    high = (F.least(start + CHUNK_S - 1, F.col("_last")) - start).cast("int")
    slots = F.when(low <= high, F.sequence(low, high, F.lit(step_s)))
    empty = F.when(F.col("_taken").isNull(), slots).otherwise(F.array_except(slots, "_taken"))
    gaps = days.join(taken, [*keys, "_day"], "left").select(*keys, start.alias("_start"), F.explode(empty).alias("_slot"))
    gaps = gaps.select(*keys, (F.col("_start") + F.col("_slot")).alias("timestamp"))
    types = dict(current.dtypes)
    return placed.select(*keys, F.col("epoch").alias("timestamp"), "datetime", *measures, F.lit(False).alias("is_gap")).unionByName(
        gaps.select(
            *keys, "timestamp", from_epoch("timestamp").alias("datetime"),
            *[F.lit(None).cast(types[m]).alias(m) for m in measures], F.lit(True).alias("is_gap"),
        )
    )


def column_medians(df: DataFrame, keys: Sequence[str], measures: Sequence[str] = MEASURES) -> DataFrame:
    """Lower median (the ceil(n/2)-th smallest non-null, non-NaN value) per key and measure, wide.

    A part of the readings tells where a series' medians must lie. Only the values
    there are moved; the smaller ones are counted, so the result is exact. Series
    whose median lies elsewhere, such as short ones, are moved whole and
    each median is picked without sorting. Series of more than SORTED_VALUES
    readings are left to lower_quantiles, which spreads them. df is read more than
    once, so pass a stored table or a plain choice of its rows.
    """
    keys, measures = list(keys), list(measures)
    values = df.select(*keys, *[F.col(m).cast("double").alias(m) for m in measures])
    sizes = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    large = stored(sizes.where(F.col("_n") > SORTED_VALUES).select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_n"), "large-series")
    if large.isEmpty():
        return _close_medians(values, keys, measures)
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys], F.lit(True))
    # Measures go by their number: millions of values are sorted, and a name in each row would double their size.
    numbered = [F.struct(F.lit(i).alias("measure"), F.col(m).alias("value")) for i, m in enumerate(measures)]
    long = values.join(F.broadcast(large), same, "left_semi").select(*keys, F.explode(F.array(*numbered)).alias("_m")).select(*keys, "_m.measure", "_m.value")
    med = lower_quantiles(long, [*keys, "measure"], "value", {"median": 0.5})
    spread = med.groupBy(*keys).agg(*[F.max(F.when(F.col("measure") == i, F.col("median"))).alias(m) for i, m in enumerate(measures)])
    return spread.unionByName(_close_medians(values.join(F.broadcast(large), same, "left_anti"), keys, measures))


def _close_medians(values: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Lower medians of series that each fit in a task, moving only the values near them where that is enough."""
    known = {m: nan_to_null(m) for m in measures}
    near = values.sample(GUIDE_SHARE, seed=1).groupBy(*keys).agg(
        *[F.percentile(known[m], F.array(F.lit(0.4), F.lit(0.6))).alias(f"_near_{m}") for m in measures]
    )
    guided = join_on(values, broadcast_if_small(stored(near, "near-medians")), keys, "left")
    low, high = {m: F.col(f"_near_{m}")[0] for m in measures}, {m: F.col(f"_near_{m}")[1] for m in measures}
    counted = guided.groupBy(*keys).agg(*[
        F.struct(
            F.count(known[m]).alias("n"), F.count_if(known[m] < low[m]).alias("below"),
            F.sort_array(F.collect_list(F.when(known[m].between(low[m], high[m]), known[m]))).alias("close"),
        ).alias(m)
        for m in measures
    ])
    place = {m: F.ceil(F.col(m)["n"] / 2) - F.col(m)["below"] for m in measures}
    found = reduce(lambda a, b: a & b, [(F.col(m)["n"] == 0) | place[m].between(1, F.size(F.col(m)["close"])) for m in measures])
    medians = stored(
        counted.select(*keys, *[F.when(found, F.get(F.col(m)["close"], (place[m] - 1).cast("int"))).alias(m) for m in measures], found.alias("_found")),
        "close-medians",
    )
    done = medians.where("_found").drop("_found")
    exact = done.where(F.coalesce(*measures).isNotNull())
    if medians.where("NOT _found").isEmpty():
        return exact
    rest = values.join(broadcast_if_small(done.select(*keys)), keys, "left_anti") if keys else values.where(F.lit(done.isEmpty()))
    return exact.unionByName(_picked_medians(rest, keys, measures))


def _picked_medians(values: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Lower medians of series that each fit in a task; series without a known value are left out."""

    def pick(series: pa.Table) -> pa.Table:
        medians = {}
        for m in measures:
            known = series[m].drop_null().to_numpy()
            known = known[~np.isnan(known)]
            middle = (len(known) - 1) // 2
            medians[m] = pa.array([np.partition(known, middle)[middle] if len(known) else None], pa.float64())
        return pa.table({**{k: series[k].slice(0, 1) for k in keys}, **medians})

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in values.schema)
    return values.groupBy(*keys).applyInArrow(pick, schema).where(F.coalesce(*measures).isNotNull())


def impute_median(
    df: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    measures: Sequence[str] = MEASURES,
    values: DataFrame | None = None,
) -> DataFrame:
    """Null and NaN measures become the key's lower median of that column.

    Medians are taken over values (default: df itself), which must hold the
    same known values per key as df. Columns are filled independently; a
    column with no value for the key stays null, and known values never change.
    values is read more than once, so pass a stored table or a plain choice of its rows.
    """
    keys = list(keys)
    source = df if values is None else values
    med = column_medians(source, keys, measures).select(*keys, *[F.col(m).alias(f"_med_{m}") for m in measures])
    out = join_on(df, broadcast_if_small(stored(med, "medians")), keys, "left")
    for m in measures:
        out = out.withColumn(m, F.coalesce(nan_to_null(m), F.col(f"_med_{m}")))
    return out.drop(*[f"_med_{m}" for m in measures])


def fill_linear(
    df: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    ts: str = "timestamp",
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Each null or NaN measure on the line between the nearest known values.

    v0 + (v1 - v0)(t - t0)/(t1 - t0), with (t0, v0) the nearest earlier and
    (t1, v1) the nearest later known value of that column. Runs at either end
    of a series stay null; known values never change.
    """
    known = {f"_p_{m}": F.when(~is_missing(m), F.struct(F.col(ts).alias("t"), F.col(m).alias("v"))) for m in measures}
    nxt = {f"_n_{m}": F.when(~is_missing(m), F.struct(F.col(ts).alias("t"), F.col(m).alias("v"))) for m in measures}
    out = neighbor_values(df, keys, ts, known, "previous", inclusive=True, after=nxt)
    for m in measures:
        p, n = F.col(f"_p_{m}"), F.col(f"_n_{m}")
        line = p["v"] + (n["v"] - p["v"]) * F.try_divide(F.col(ts) - p["t"], n["t"] - p["t"])
        out = out.withColumn(m, F.when(~is_missing(m), F.col(m)).otherwise(line))
    return out.drop(*[f"_{x}_{m}" for m in measures for x in ("p", "n")])


def neighbor_readings(
    current: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    column: str = POWER,
) -> DataFrame:
    """Value and epoch time of the previous and next reading of the same series.

    Nulls are not skipped: a neighbour with a null value still counts.
    """
    df = current.select(*keys, epoch_seconds("datetime").alias("epoch"), column)
    row = F.struct(F.col("epoch").alias("t"), F.col(column).alias("v"))
    df = neighbor_values(df, keys, "epoch", {"_prev": row}, "previous", after={"_next": row})
    return df.select(
        *keys, "epoch", column,
        F.col("_prev.v").alias("prev_value"), F.col("_prev.t").alias("prev_time"),
        F.col("_next.v").alias("next_value"), F.col("_next.t").alias("next_time"),
    )


def neighbor_interpolation(neighbors: DataFrame, keys: Sequence[str] = ("turbine_id",), column: str = POWER) -> DataFrame:
    """The value the two neighbours predict at each reading's time, and the deviation from it."""
    v0, v1 = nan_to_null("prev_value"), nan_to_null("next_value")
    frac = F.try_divide(F.col("epoch") - F.col("prev_time"), F.col("next_time") - F.col("prev_time"))
    interp = v0 + (v1 - v0) * frac
    return neighbors.select(
        *keys, "epoch", column, interp.alias("interpolated"),
        (nan_to_null(column) - interp).alias("deviation"),
    )


def gap_runs(current: DataFrame, keys: Sequence[str] = ("turbine_id",), step_s: int = 600) -> DataFrame:
    """Each maximal run of consecutive empty slots of a series: first and last slot and its length.

    Slots are those of time_grid. Only readings that fill a slot are looked at: a
    gap lies between each of them and the next, or the last slot, if these are
    more than a slot apart. current holds one reading per key and time and is
    read more than once, so pass a stored table.
    """
    keys = list(keys)
    readings = current.select(*keys, epoch_seconds("datetime").alias("epoch"))
    placed = placed_in_grid(readings, stored(time_bounds(readings, keys), "series-bounds"), keys, step_s)
    ends = neighbor_values(placed, keys, "epoch", {"_next": F.col("epoch")}, "next")
    last_slot = F.col("first_epoch") + (F.ceil((F.col("last_epoch") - F.col("first_epoch")) / step_s) - 1) * step_s
    return (
        ends.withColumn("gap_start", F.col("epoch") + step_s)
        .withColumn("gap_end", F.coalesce(F.col("_next") - step_s, last_slot))
        .where("gap_start <= gap_end")
        .select(*keys, "gap_start", "gap_end", (F.floor((F.col("gap_end") - F.col("gap_start")) / step_s) + 1).cast("long").alias("n_slots"))
    )


def placed_in_grid(
    readings: DataFrame, bounds: DataFrame, keys: Sequence[str], step_s: int = 600, include_end: bool = False
) -> DataFrame:
    """Readings whose `epoch` is a slot of their series' grid, with first_epoch and last_epoch.

    bounds is a stored table with a row per series.
    """
    before_end = F.col("epoch") <= F.col("last_epoch") if include_end else F.col("epoch") < F.col("last_epoch")
    on_grid = F.pmod(F.col("epoch") - F.col("first_epoch"), F.lit(step_s)) == 0
    ends = broadcast_if_small(bounds.select(*keys, "first_epoch", "last_epoch"))
    return join_on(readings, ends, list(keys)).where(on_grid & before_end)


def first_readings(current: DataFrame, keys: Sequence[str] = ("turbine_id",), ts: str = "datetime", n: int = 10) -> DataFrame:
    """The n earliest rows of each key, ranked from 1; times are unique per key.

    Only the first day chunks of a series holding the n earliest rows are
    ranked, so no series is sorted whole.
    """
    keys = list(keys)
    df = current.withColumn("_chunk", F.floor(epoch_seconds(ts) / CHUNK_S))
    per_chunk = df.groupBy(*keys, "_chunk").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    needed = per_chunk.withColumn("_before", F.coalesce(F.sum("_c").over(w), F.lit(0))).where(
        F.col("_before") < n
    )
    head = df.join(needed.select(*keys, "_chunk"), [*keys, "_chunk"], "left_semi")
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(ts))
    return head.withColumn("rank", rank).where(F.col("rank") <= n).drop("_chunk")


def sort_readings(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Global ascending order by the given columns (a range-partitioned sort)."""
    return df.orderBy(*by)


def stuck_runs(
    current: DataFrame,
    keys: Sequence[str] = ("turbine_id",),
    column: str = "wind_speed_ms",
    step_s: int = 600,
    min_readings: int = 6,
) -> DataFrame:
    """Runs of readings at consecutive slots repeating one value: a stuck sensor.

    A run is a maximal sequence of readings step_s apart holding the same
    non-null, non-NaN value. Runs of at least min_readings are returned with
    their first and last epoch second, length and value.
    """
    keys = list(keys)
    df = current.select(*keys, epoch_seconds("datetime").alias("epoch"), nan_to_null(column).alias("_v"))
    df = df.where(F.col("_v").isNotNull())
    prev = F.struct(F.col("epoch").alias("t"), F.col("_v").alias("v"))
    df = neighbor_values(df, keys, "epoch", {"_prev": prev}, "previous")
    continues = (F.col("_prev.t") == F.col("epoch") - step_s) & (F.col("_prev.v") == F.col("_v"))
    df = df.withColumn("_start", F.when(~F.coalesce(continues, F.lit(False)), F.col("epoch")))
    df = neighbor_values(df, keys, "epoch", {"run_start": F.col("_start")}, "previous", inclusive=True)
    return (
        df.groupBy(*keys, "run_start")
        .agg(F.max("epoch").alias("run_end"), F.count(F.lit(1)).alias("n_readings"), F.first("_v").alias("value"))
        .where(F.col("n_readings") >= min_readings)
        .select(*keys, "run_start", "run_end", "n_readings", F.col("value").alias(column))
    )
