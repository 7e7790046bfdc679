"""Trips table jobs checked by brute force over the collected input rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tidewater.plans import trips


def _f32(x):
    return None if x is None else float(np.float32(x))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trips_upsert_matches_brute_force(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    out = trips.trips_upsert(spark, root).collect()
    existing = {r["trip_id"]: tuple(r) for r in spark.read.parquet(f"{root}/taxi_trips.parquet").collect()}
    incoming: dict[int, set] = {}
    for r in spark.read.parquet(f"{root}/trip_rows.parquet").collect():
        if r["_2"] is not None:
            incoming.setdefault(r["_2"], set()).add((r["_1"], r["_2"], _f32(r["_3"]), r["_4"], r["_5"]))
    got = {}
    for r in out:
        assert r["trip_id"] not in got
        got[r["trip_id"]] = (r["vendor_id"], r["trip_id"], _f32(r["trip_distance"]), r["fare_amount"], r["store_and_fwd_flag"])
    assert set(got) == set(existing) | set(incoming)
    for k, row in got.items():
        if k in incoming:
            assert row in incoming[k]
        else:
            e = existing[k]
            assert row == (e[0], e[1], _f32(e[2]), e[3], e[4])
