"""Samples of one resource, from the arrays of its responses to one value per minute or hour.

This module runs inside Spark's Python workers and imports nothing from the rest of the package, so it
is shipped to them by value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MINUTE_US, HOUR_US, DAY_US = 60_000_000, 3_600_000_000, 86_400_000_000


def _flat(lists: pa.ChunkedArray, kind: pa.DataType) -> tuple[pa.Array, np.ndarray]:
    """All elements of a column of arrays, and how many each row has."""
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    return pc.list_flatten(lists).cast(kind).combine_chunks(), sizes


def _samples(results: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``results``, time and value of each sample that has both; the longer array's tail is none."""
    times, n_times = _flat(results["timestamps"], pa.int64())
    values, n_values = _flat(results["values"], pa.float64())
    row = np.repeat(np.arange(len(n_times)), n_times)
    place = np.arange(len(row)) - np.repeat(np.cumsum(n_times) - n_times, n_times)
    paired = place < n_values[row]
    at = (np.cumsum(n_values) - n_values)[row[paired]] + place[paired]
    unit = values.to_numpy(zero_copy_only=False)[at]
    known = times.is_valid().to_numpy(zero_copy_only=False)[paired] & ~np.isnan(unit)
    return row[paired][known], times.fill_null(0).to_numpy()[paired][known], unit[known]


def by_day(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Results split at UTC midnights: a row for each ``day`` of which a result has samples, with only these."""
    for batch in batches:
        results = pa.Table.from_batches([batch])
        row, time, unit = _samples(results)
        day = time // DAY_US
        order = np.lexsort((day, row))
        row, time, unit, day = row[order], time[order], unit[order], day[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (day[1:] != day[:-1])
        first = np.flatnonzero(new)
        bounds = pa.array(np.r_[first, len(row)], pa.int32())
        found = results.drop_columns(["timestamps", "values"]).take(pa.array(row[first], pa.int64()))
        for name, values in (("timestamps", pa.ListArray.from_arrays(bounds, pa.array(time, pa.int64()))),
                             ("values", pa.ListArray.from_arrays(bounds, pa.array(unit, pa.float64()))),
                             ("day", pa.array(day[first], pa.int32()).cast(pa.date32()))):
            found = found.append_column(name, values)
        yield from found.to_batches()


def on_new_days(results: pa.Table) -> pa.Table:
    """The results of the days of which any row is new."""
    return results.filter(pc.is_in(results["day"], results["day"].filter(results["is_new"]).unique()))


def roll_up(key: tuple, results: pa.Table, summed: Sequence[str]) -> pa.Table:
    """One row per metric with its periods in the window of ``results``, in time order, and their values.

    Of samples with the same metric and time the latest collected counts, then the larger response id.
    Metrics in ``summed`` are summed by minute, others averaged by hour.
    """
    row, time, unit = _samples(results)
    start, end = (results[c][0].as_py() if len(results) else 0 for c in ("window_start", "window_end"))
    kept = (time >= start) & (time < end)
    row, time, unit = row[kept], time[kept], unit[kept]
    names = results["metric_name"].combine_chunks().dictionary_encode()
    metric = names.indices.to_numpy()[row]
    least = np.iinfo(np.int64).min
    collected, response = (results[c].combine_chunks().fill_null(least).to_numpy() for c in ("collected_at", "response_id"))
    _, age = np.unique(np.stack((collected, response)), axis=1, return_inverse=True)
    order = np.lexsort((unit, age.ravel()[row], time, metric))
    metric, time, unit = metric[order], time[order], unit[order]
    last = np.ones(len(time), bool)
    last[:-1] = (time[1:] != time[:-1]) | (metric[1:] != metric[:-1])
    metric, time, unit = metric[last], time[last], unit[last]

    is_sum = np.isin(names.dictionary.to_pylist(), summed)[metric]
    time = time - time % np.where(is_sum, MINUTE_US, HOUR_US)
    new = np.ones(len(time), bool)
    new[1:] = (time[1:] != time[:-1]) | (metric[1:] != metric[:-1])
    period = np.cumsum(new) - 1
    total = np.bincount(period, unit)
    total = np.where(is_sum[new], total, total / np.bincount(period)) if len(total) else total
    found, first = np.unique(metric[new], return_index=True)
    bounds = pa.array(np.r_[first, new.sum()], pa.int32())
    columns = [pa.repeat(k, len(found)) for k in key] + [names.dictionary.take(pa.array(found)),
                                                         pa.ListArray.from_arrays(bounds, pa.array(time[new])), pa.ListArray.from_arrays(bounds, pa.array(total, pa.float64()))]
    return pa.table(columns, ["account_id", "region", "name", "metric_name", "time_us", "unit"])


_RESULT = ["response_id", "collected_at", "metric_name", "timestamps", "values", "window_start", "window_end"]
_RESULT_TYPES = pa.schema(zip(_RESULT, [pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.float64()), pa.int64(), pa.int64()]))


def rolled(results: pd.DataFrame, summed: Sequence[str]) -> pd.DataFrame:
    """``roll_up`` for one resource's results in pandas; their other columns, equal in all rows, are kept."""
    found = roll_up(("", "", ""), pa.Table.from_pandas(results[_RESULT], _RESULT_TYPES, preserve_index=False), summed).to_pandas()
    return found.assign(**{c: results[c].iloc[0] for c in results.columns if c not in _RESULT})
