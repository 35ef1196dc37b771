"""What each load of readings did to its turbines' series.

A load is everything ingested on one UTC day. Turbines do not depend on each
other, so one task follows one turbine through its loads. It holds the turbine's
readings, one per minute at most, but never its grid: empty slots are counted,
not built, so a single far-off time costs nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windload.spec import DEFAULT_SPEC, MEASURES, POWER, TurbineSpec

MEDIANS = [f"median_{m}" for m in MEASURES]
EFFECT_SCHEMA = (
    "load_day date, turbine_id long, n_rows long, n_changed_slots long, n_slots long, n_gaps long, energy_kwh double, "
    "first_epoch long, last_epoch long, " + ", ".join(f"{m} double" for m in MEDIANS)
)


def _differ(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a != b) & ~(np.isnan(a) & np.isnan(b))


def exchanged(ordered: np.ndarray, gone: np.ndarray, come: np.ndarray) -> np.ndarray:
    """Sorted values without `gone`, each of which they hold, and with `come`, sorted again."""
    gone, come = np.sort(gone), np.sort(come)
    copy = np.arange(len(gone)) - np.searchsorted(gone, gone)  # equal values go one by one
    kept = np.delete(ordered, np.searchsorted(ordered, gone) + copy)
    return np.insert(kept, np.searchsorted(kept, come), come)


class Series:
    """A turbine's readings at `times`, some yet to come, and the grid from the first to below the last.

    The known values of readings that fill a slot are kept sorted by measure, and
    these readings are counted by which measures they miss. So a load does not sort
    or compare the history again.
    """

    def __init__(self, times: np.ndarray, n_measures: int, step_s: int):
        self.times, self.step_s = times, step_s
        self.values = np.full((len(times), n_measures), np.nan)
        self.present, self.placed = np.zeros(len(times), dtype=bool), np.zeros(len(times), dtype=bool)
        self.first = self.last = None
        self.n_slots = 0
        self.known = [np.empty(0)] * n_measures
        self.missing = np.zeros(2**n_measures, dtype=np.int64)
        self._bits = 2 ** np.arange(n_measures)

    @property
    def medians(self) -> np.ndarray:
        """The ceil(n/2)-th smallest known value of each measure; NaN without any."""
        return np.array([v[(len(v) - 1) // 2] if len(v) else np.nan for v in self.known])

    @property
    def n_placed(self) -> int:
        return int(self.missing.sum())

    def total(self, measure: int) -> float:
        """The sum of a measure over all slots, missing ones filled with the median."""
        values, median = self.values[self.placed, measure], self.medians[measure]
        return np.where(np.isnan(values), median, values).sum() + (self.n_slots - len(values)) * median

    def _fills_slot(self, at: np.ndarray) -> np.ndarray:
        times = self.times[at]
        return self.present[at] & ((times - self.first) % self.step_s == 0) & (times < self.last)

    def _count(self, values: np.ndarray) -> np.ndarray:
        """How many rows miss each combination of measures."""
        return np.bincount(np.isnan(values) @ self._bits, minlength=len(self.missing))

    def put(self, at: np.ndarray, values: np.ndarray) -> int:
        """Set the readings at these distinct places; returns how many slots were added, removed or altered."""
        if not len(at):
            return 0
        slots, first, last, medians = self.n_slots, self.first, self.last, self.medians
        ends = self.times[at] if first is None else np.r_[self.times[at], first, last]
        new_first, new_last = int(ends.min()), int(ends.max())
        moved = first is None or (first - new_first) % self.step_s != 0
        if moved:
            # No slot stays, so all readings are placed anew.
            touched, was = np.arange(len(self.times)), np.zeros(len(self.times), dtype=bool)
            self.known, self.missing = [np.empty(0)] * len(self.known), np.zeros_like(self.missing)
        else:
            touched = np.union1d(at, np.searchsorted(self.times, [last]))  # the last reading fills a slot once later ones come
            was = self._fills_slot(touched)
        old = self.values[touched]
        self.values[at], self.present[at] = values, True
        self.first, self.last, self.n_slots = new_first, new_last, -((new_first - new_last) // self.step_s)
        fills, now = self._fills_slot(touched), self.values[touched]
        self.placed[touched] = fills
        others = self.missing - self._count(old[was])
        self.missing = others + self._count(now[fills])
        self.known = [
            exchanged(known, gone[~np.isnan(gone)], come[~np.isnan(come)]) for known, gone, come in zip(self.known, old[was].T, now[fills].T)
        ]
        if moved:
            return slots + self.n_slots
        refilled = _differ(medians, self.medians)
        times = self.times[touched]
        shared = fills & (times >= first) & (times < last)
        filled = [np.where(np.isnan(v), m, v) for v, m in ((old[shared], medians), (now[shared], self.medians))]
        altered = int((~was[shared] | _differ(*filled).any(axis=1)).sum())
        altered += int(others[np.arange(len(others)) & int(refilled @ self._bits) != 0].sum())
        empty = slots - int(others.sum()) - int(shared.sum()) if refilled.any() else 0
        return self.n_slots - slots + altered + empty


def load_effects(current: DataFrame, loads: DataFrame, spec: TurbineSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per load day and turbine: changed slots, and the state of the series right after the load.

    `current` holds the readings stored before these loads (turbine_id, epoch,
    measures), one per turbine and time. `loads` holds each load's winning reading
    per turbine and time with load_day and n_rows, the rows it stands for; a row
    without an epoch stands for rows whose time does not parse. Measures are
    clamped, and null where missing. A later load replaces an earlier reading.
    """
    hours_per_slot, power = spec.step_s / spec.hour_s, MEASURES.index(POWER)

    def follow(rows: pd.DataFrame) -> pd.DataFrame:
        timed, values, n_rows = rows.epoch.notna().to_numpy(), rows[list(MEASURES)].to_numpy(dtype="float64"), rows.n_rows.to_numpy()
        times, place = np.unique(rows.epoch[timed].to_numpy(dtype="int64"), return_inverse=True)
        at = np.full(len(rows), -1)
        at[timed] = place
        load, days = pd.factorize(rows.load_day, sort=True)  # stored readings have no load day: -1
        order = np.argsort(load, kind="stable")
        parts = np.split(order, np.searchsorted(load[order], np.arange(len(days))))
        series, effects = Series(times, len(MEASURES), spec.step_s), []
        for day, part in zip([None, *days], parts):
            dated = part[timed[part]]
            changed = series.put(at[dated], values[dated])
            if day is None:
                continue
            total = series.total(power)
            effects.append((
                day, rows.turbine_id.iloc[0], int(n_rows[part].sum()), changed,
                series.n_slots, series.n_slots - series.n_placed, None if np.isnan(total) else total * hours_per_slot,
                series.first, series.last, *[None if np.isnan(m) else m for m in series.medians],
            ))
        names = [column.split()[0] for column in EFFECT_SCHEMA.split(", ")]
        return pd.DataFrame(effects, columns=names).astype({"first_epoch": "Int64", "last_epoch": "Int64"})

    touched = current.join(loads.select("turbine_id").distinct(), "turbine_id", "left_semi")
    stored = touched.select(F.lit(None).cast("date").alias("load_day"), "turbine_id", "epoch", *MEASURES, F.lit(0).cast("long").alias("n_rows"))
    return stored.unionByName(loads).groupBy("turbine_id").applyInPandas(follow, EFFECT_SCHEMA)
