"""Small edge-case tables for the tests. All readings, labels and malformed files here are synthetic."""

import math
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

from ridelens.schema import SENSORS

NAN, INF = math.nan, math.inf
SKEWED_TRIP_ID = 2**40 + 1
MODEL_TABLES = ("saved_models", "forest_nodes", "network_weights")
READING_TABLES = ("readings", "late_readings", "second_late_readings")
DATA_TABLES = (
    *READING_TABLES,
    "trip_labels",
    "outside_scores",
    "outside_reading_scores",
    "data_files",
)
HEADER = "bookingID,Accuracy,Bearing,acceleration_x,acceleration_y,acceleration_z,gyro_x,gyro_y,gyro_z,second,Speed"

EDGE_CASE_FILES = {
    "features/plain.csv": f"{HEADER}\n"
    + "1,3,10,0.5,9.5,1,0.1,0,0,0,2\n" * 2
    + "2,4,350,1,9,2,0,0.25,0,5,7",
    "features/Windows.csv": "\r\n".join(
        [
            "\N{BYTE ORDER MARK}",
            HEADER,
            "",
            "1,5,20,1,9,1,0,0,0,0,4",
            HEADER,
            "1,NA,null,NaN,nan,,Null,0,0,1,",
            "",
        ]
    ),
    "features/_reordered.csv": "\n".join(
        [
            'Speed,NÖte,"BOOKINGID", second ',
            '3,"a, ""b""",1,2',
            '" 4 ", größe 再送 ,+2, 6.',
            "1e1,,2,.5E+1",
            "",
        ]
    ),
    "features/a b+c%20d:é.csv": "\n".join(
        [
            "bookingid,speed,speed",
            "3,1,2",
            "3,1,2,3",
            "3",
            ",5",
            "3,fast",
            "3,inf",
            "3,1d",
            "3,0x1p3",
            "   ",
            "3.0,1",
        ]
    ),
    "features/limits.csv": f"bookingid,second\n{2**63 - 1},1\n{2**63},1\n{-(2**63)},1\n{2**40},1\n{2**40 + 1},1\n",
    "features/long.csv": "note,bookingid,second,speed\n"
    + f'"{"x, " * 40_000}",4,1,1\n'
    + 'half"quoted,4,2,1\n',
    "features/many.csv": "\n".join(
        [
            "bookingid,second,speed,gyro_x",
            *(f"5,{i // 3},{i % 7},{i % 4}" for i in range(90)),
        ]
    ),
    "features/no-header.csv": "1,2,3\n4,5,6\n",
    "features/only-header.csv": HEADER,
    "features/0-empty.csv": "",
    "features/null.csv": None,
    "features/.hidden.csv": f"{HEADER}\n9,0,0,0,0,0,0,0,0,0,0\n",
    "features/upper.CSV": f"{HEADER}\n9,0,0,0,0,0,0,0,0,0,0\n",
    "features/plain.csv.tmp": f"{HEADER}\n9,0,0,0,0,0,0,0,0,0,0\n",
    "features/.plain.csv.crc": "crc\0 not a real checksum",
    "features/day=1/nested.csv": f"{HEADER}\n9,0,0,0,0,0,0,0,0,0,0\n",
    "features/../features/escape.csv": f"{HEADER}\n9,0,0,0,0,0,0,0,0,0,0\n",
    "backup/features/plain.csv": f"{HEADER}\n9,0,0,0,0,0,0,0,0,0,0\n",
    ".trash/features/plain.csv": f"{HEADER}\n9,0,0,0,0,0,0,0,0,0,0\n",
    "fresh/shard-000004-a.csv": f"{HEADER}\n8,0,0,0,0,0,0,0,0,0,0\n",
    "fresh/shard-000005-a.csv": f"{HEADER}\n9,0,0,0,0,0,0,0,0,0,0\n",
    "labels/a.csv": "bookingID,label\r\n1,0\r\n1,1\r\n2,0\r\n2,0\r\n3,\r\n3,2\r\n4,unsure\r\n,1\r\n5,1,1\r\n",
    "labels/b.csv": '"label",bookingid\n0,5\n1,77\n',
}


def write_edge_case_tables(folder, models_from):
    """Write all input tables to `folder`. The data is skewed: a third of the readings belong to one trip."""
    rng = random.Random(7)
    readings = _assign_row_numbers(_make_initial_readings(rng), rng)
    late_readings = [
        _make_reading(rng, trip_id, rng.randrange(60))
        for trip_id in [3, 4, 101, 900, 901, 901] + [SKEWED_TRIP_ID] * 40
    ]
    late_readings += [_make_reading(rng, 102, 1)] + [dict(row) for row in readings[:5]]
    trip_ids = sorted({row["bookingid"] for row in readings})
    labels = [
        (trip_id, int(rng.random() < 0.4))
        for trip_id in trip_ids
        if trip_id not in (5, 6)
    ]
    labels += [
        (1, 0),
        (1, 1),
        (2, None),
        (5, None),
        (6, 2),
        (None, 1),
        (None, None),
        (999, 1),
    ] + [(7, 0)] * 40
    trip_scores = [
        (trip_id, rng.choice([0.0, 0.25, 0.5, 1.0, rng.random()]))
        for trip_id in trip_ids[3:]
    ]
    trip_scores += [
        (trip_ids[0], NAN),
        (trip_ids[1], None),
        (trip_ids[4], NAN),
        (trip_ids[5], 0.9),
        (998, 0.3),
        (997, 1e-300),
    ]
    scored_keys = [
        (row["row_no"], row["bookingid"])
        for row in readings
        if row["bookingid"] not in (8, 9)
    ]
    row_scores = [
        (*key, rng.choice([None, NAN, 0.5, 0.5, rng.random()])) for key in scored_keys
    ]

    reading_columns = {"row_no": pa.int64(), "bookingid": pa.int64()} | dict.fromkeys(
        SENSORS, pa.float64()
    )
    late_readings = _assign_row_numbers(late_readings, rng)
    second_late_readings = [
        _make_reading(rng, trip_id, second)
        for trip_id in (3, 9, 900, 902, SKEWED_TRIP_ID)
        for second in (40.0, None)
    ]
    second_late_readings += late_readings[:4]
    for name, rows in zip(
        READING_TABLES,
        (readings, late_readings, _assign_row_numbers(second_late_readings, rng)),
    ):
        write_table(
            folder,
            name,
            [[row[column] for column in reading_columns] for row in rows],
            **reading_columns,
        )
    write_table(folder, "trip_labels", labels, bookingid=pa.int64(), label=pa.int32())
    write_table(
        folder,
        "outside_scores",
        trip_scores,
        bookingid=pa.int64(),
        prediction=pa.float64(),
    )
    row_scores.append((10**9, 998, -0.5))
    score_columns = {
        "row_no": pa.int64(),
        "bookingid": pa.int64(),
        "row_prob": pa.float64(),
    }
    write_table(folder, "outside_reading_scores", row_scores, **score_columns)
    write_table(
        folder,
        "data_files",
        EDGE_CASE_FILES.items(),
        file_path=pa.string(),
        file_text=pa.string(),
    )
    return _copy_model_tables(folder, models_from)


def write_empty_tables(folder, like):
    """Write empty data tables to `folder`, copying the schemas and saved models from the `like` folder."""
    for name in DATA_TABLES:
        pq.write_table(
            pq.read_schema(f"{like}/{name}.parquet").empty_table(),
            folder / f"{name}.parquet",
        )
    return _copy_model_tables(folder, like)


def _make_initial_readings(rng):
    rows = []
    for trip_id in range(1, 31):
        second = 0.0
        for _ in range(rng.randrange(2, 34)):
            rows.append(
                _inject_missing_values(rng, _make_reading(rng, trip_id, second))
            )
            second += rng.choice([0.5, 1, 1, 2, 7, 30, 31, 200])
    # The skewed trip has a run of identical timestamps and a run of missing ones, each longer than a slice.
    seconds = [i * 1.5 for i in range(170)] + [40.0] * 70 + [None, NAN] * 25 + [1.4e9]
    rows += [
        _inject_missing_values(rng, _make_reading(rng, SKEWED_TRIP_ID, second))
        for second in seconds
    ]
    rows.append(_make_reading(rng, 101, 120))
    rows += [
        _make_reading(rng, 102, second, gyro_x=None, gyro_y=NAN)
        for second in (0, 60, 121)
    ]
    rows += [_make_reading(rng, 103, None) for _ in range(3)]
    rows += [dict.fromkeys(SENSORS, 0.0) | {"bookingid": 104} for _ in range(4)]
    rows += [
        _make_reading(rng, 105, second, acceleration_y=0.0, acceleration_z=-0.0)
        for second in (-7, -4, 0, 2400)
    ]
    for second, extreme in enumerate([INF, INF, 1.0, -INF]):
        rows.append(
            _make_reading(
                rng, 106, second, speed=extreme, gyro_z=extreme, accuracy=extreme
            )
        )
    rows += [dict.fromkeys(SENSORS) | {"bookingid": -107} for _ in range(2)]
    return rows + [dict(row) for row in rows[10:14]]


def _make_reading(rng, trip_id, second, **overrides):
    acceleration = {
        f"acceleration_{axis}": rng.randrange(-3000, 3000) / 256 for axis in "xyz"
    }
    gyro = {f"gyro_{axis}": rng.randrange(-50, 50) / 64 for axis in "xyz"}
    gps = {
        "accuracy": rng.randrange(3, 30),
        "bearing": rng.randrange(3600) / 10,
        "speed": rng.uniform(-1, 30),
    }
    return (
        {"bookingid": trip_id, "second": second} | acceleration | gyro | gps | overrides
    )


def _inject_missing_values(rng, row):
    return row | {
        name: rng.choice([None, NAN]) for name in SENSORS if rng.random() < 0.03
    }


def _assign_row_numbers(rows, rng):
    rng.shuffle(rows)
    return [
        row | {"row_no": row_no}
        for row, row_no in zip(rows, rng.sample(range(len(rows) * 2), len(rows)))
    ]


def write_table(folder, name, rows, **columns):
    """Write `rows` as a Parquet table with the given column names and types."""
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    pq.write_table(table, folder / f"{name}.parquet")


def _copy_model_tables(folder, source):
    for name in MODEL_TABLES:
        shutil.copyfile(f"{source}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)
