"""Synthetic trips with a known signal: only unsafe trips have an acceleration spike near the end."""

import math

import numpy as np
import pandas as pd

from ridelens.schema import SENSORS
from tests.awkward import HEADER

FIRST_TRIP_ID = 2**40


def generate_synthetic_trips(num_trips, seed=0):
    """Generate readings and labels, including some missing values, a single-reading trip and an unlabelled trip."""
    rng = np.random.default_rng(seed)
    trips, labels = [], []
    for i in range(num_trips):
        num_readings = 1 if i == 0 else int(rng.integers(8, 24))
        trip = pd.DataFrame(
            rng.normal(0, 0.2, (num_readings, len(SENSORS))), columns=SENSORS
        )
        trip["second"] = np.arange(num_readings) * 2.0
        trip[["acceleration_y", "speed"]] += [9.8, 10]
        trip.loc[trip.index[-3:-1], "acceleration_x"] += i % 2 * 6
        trip.loc[rng.random(num_readings) < 0.05, "gyro_x"] = math.nan
        trip.insert(0, "bookingid", FIRST_TRIP_ID + seed * num_trips + i)
        trips.append(trip)
        labels.append((trip.bookingid[0], i % 2))
    return pd.concat(trips, ignore_index=True), pd.DataFrame(
        labels[:-1], columns=["bookingid", "label"]
    )


def write_as_parquet(folder, readings, labels):
    """Write readings and labels as Parquet tables and return the folder path."""
    folder.mkdir(exist_ok=True)
    readings.rename_axis("row_no").reset_index().to_parquet(folder / "readings.parquet")
    labels.to_parquet(folder / "trip_labels.parquet")
    return str(folder)


def write_as_csv(folder, readings, labels):
    """Write the dataset as CSV, splitting each trip across two feature files, and return the folder path."""
    for subfolder in ("features", "labels"):
        (folder / subfolder).mkdir(parents=True)
    for shard in (0, 1):
        readings[shard::2].to_csv(
            folder / "features" / f"shard-{shard}.csv",
            header=HEADER.split(","),
            index=False,
        )
    labels.to_csv(
        folder / "labels" / "all.csv", header=["bookingID", "label"], index=False
    )
    return str(folder)
