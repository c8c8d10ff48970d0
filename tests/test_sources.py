"""Test CSV sources, prediction files, versioned outputs and scratch space."""

import gzip
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from ridelens.plans.files import label_folder_scan
from ridelens.schema import SENSORS, MissingColumnsError
from ridelens.sources import storage
from ridelens.sources.archive import unpack_files
from ridelens.sources.csv_files import CsvFiles
from ridelens.sources.delivery import DataFolder, LandingZone, union_shards
from ridelens.sources.predictions import read_predictions, write_predictions
from ridelens.sources.tables import create_literal_table
from ridelens.sources.versions import KeyedTable, publish, get_published_folder
from tests.support import collect_column, get_physical_plan, settings

SCORE_SCHEMA = "bookingid bigint, prediction double"


def test_line_order_is_preserved_across_input_splits(spark, tmp_path):
    for name, start in (("b.csv", 400), ("a b+c.csv", 0)):
        (tmp_path / name).write_text(
            "Speed,bookingID\n" + "".join(f"{i},1\n" for i in range(start, start + 400))
        )
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        df = CsvFiles(spark, str(tmp_path), ["speed"]).read()
        assert df.rdd.getNumPartitions() > 8
        assert collect_column(df, "speed") == list(range(800))


def test_files_past_the_limit_are_not_opened(spark, tmp_path):
    (tmp_path / "1.csv").write_text("bookingID\n1\n")
    # Deliberately invalid gzip data, so opening this file would fail.
    (tmp_path / "2.csv.gz").write_text("bookingID\n2\n")
    files = CsvFiles(spark, str(tmp_path), SENSORS, file_limit=1, pattern="*.csv*")
    assert collect_column(files.files, "file_path", "file_no") == ["1.csv"]
    assert collect_column(files.read(), "bookingid") == [1]


def test_reads_lines_across_chunk_boundaries_and_does_not_split_gzip(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ridelens.sources.listing.CHUNK_BYTES", 16)
    text = "\n\r\nbookingID,Speed\r\n" + "".join(
        f"1,{' ' * (i % 40)}{i}\n" for i in range(100)
    )
    (tmp_path / "a.csv").write_text(text)
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(text.encode()))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "70"}):
        df = CsvFiles(spark, str(tmp_path), ["speed"], pattern="*.csv*").read()
    assert collect_column(df, "speed") == list(range(100)) * 2


def test_csv_parsing_avoids_sort_join_and_shuffle(
    spark, tmp_path, tiny_slices, monkeypatch
):
    monkeypatch.setattr("ridelens.operators.slicing.MAX_BROADCAST_ROWS", 0)
    for i in range(3):
        (tmp_path / f"{i}.csv").write_text("bookingID\n1\n")
    post_read_plan, _ = get_physical_plan(
        CsvFiles(spark, str(tmp_path), SENSORS).scan()
    ).split("MapInArrow")
    assert not [
        node
        for node in ("Sort", "Join", "Exchange", "InMemory")
        if node in post_read_plan
    ]


@pytest.mark.parametrize(
    ("pattern", "found"),
    [
        ("d1/features", [0, 1, 2]),
        ("*/features/?.csv", [4, 1]),
        ("d[0-5]*/*/*/*.csv", [6]),
        ("d1/[x].csv", [7]),
        ("x*/*", []),
    ],
)
def test_paths_and_globs_match_all_non_hidden_files(spark, tmp_path, pattern, found):
    paths = [
        "d1/features/_a.csv",
        "d1/features/b.csv",
        f"d1/features/{'再送' * 30}.csv",
        "d1/features/.c.csv",
    ]
    paths += [
        "d1.b/features/a.csv",
        ".d/features/a.csv",
        "d1/features/e.csv/f.csv",
        "d1/[x].csv",
    ]
    for i, path in enumerate(paths):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(f"bookingID\n{i}\n")
    assert (
        collect_column(
            CsvFiles.at(spark, f"{tmp_path}/{pattern}", SENSORS).read(), "bookingid"
        )
        == found
    )


def test_unpacking_preserves_long_non_ascii_file_names(spark):
    path = f"features/_{'再送' * 30}.csv"
    folder = DataFolder.unpacked(
        create_literal_table(
            spark, [(path, "bookingID\n1")], "file_path string, file_text string"
        )
    )
    assert Path(folder.path, path).exists()
    assert collect_column(folder.feature_files().read(), "file_path") == [path]


def test_missing_folder_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        CsvFiles(spark, str(tmp_path / "absent"), SENSORS).read()


def test_label_scan_is_empty_without_label_column(spark, tmp_path):
    files_df = create_literal_table(
        spark, [("labels/a.csv", "bookingID\n1")], "file_path string, file_text string"
    )
    files_df.write.parquet(str(tmp_path / "data_files.parquet"))
    assert label_folder_scan(spark, str(tmp_path)).isEmpty()


def test_column_missing_from_all_files_raises_error(spark, tmp_path):
    (tmp_path / "features").mkdir()
    (tmp_path / "features" / "a.csv").write_text(
        f"bookingID,{','.join(SENSORS[1:])}\n1\n"
    )
    with pytest.raises(MissingColumnsError, match="accuracy$"):
        DataFolder(spark, str(tmp_path)).readings()


def test_landing_zone_ingestion_is_idempotent(spark, tmp_path):
    (tmp_path / "a.csv").write_text("bookingID,Speed\n1,2\n1,fast\n")
    (tmp_path / "empty.csv").touch()
    zone = LandingZone(spark, str(tmp_path / "zone"))
    assert [
        zone.take_files(CsvFiles(spark, str(tmp_path), SENSORS), "monday")
        for _ in range(2)
    ] == [2, 2]
    assert collect_column(zone.readings(), "speed") == [2]
    assert zone.bad_lines().collect() == [("a.csv", "1,fast")]


def test_unpacking_prevents_path_traversal(spark, tmp_path):
    files_df = create_literal_table(
        spark,
        [("../outside.csv", "x"), ("/root.csv", None)],
        "file_path string, file_text string",
    )
    assert unpack_files(files_df, str(tmp_path / "in side")) == 2
    assert [path.name for path in tmp_path.iterdir()] == ["in side"]
    assert sorted(path.read_text() for path in tmp_path.rglob("*.csv")) == ["", "x"]


def test_shards_are_unioned_by_column_name(spark):
    first_df = create_literal_table(spark, [(1, 2)], "a int, b int")
    second_df = create_literal_table(spark, [(3, 4)], "c int, a int")
    assert union_shards(first_df, second_df, first_df).collect() == [
        (1, 2, None),
        (4, None, 3),
        (1, 2, None),
    ]


def test_predictions_are_sorted_across_files_and_round_trip(
    spark, tmp_path, tiny_slices
):
    scores = [(2**40 + i, i / 97) for i in range(40)] + [
        (9, None),
        (10, 5e-324),
        (-3, math.inf),
    ]
    files = sorted(
        Path(
            write_predictions(
                create_literal_table(spark, scores, SCORE_SCHEMA), str(tmp_path)
            )
        ).glob("*.csv")
    )
    file_lines = [path.read_text().splitlines() for path in files]
    assert [lines[0] for lines in file_lines] == ["bookingID,prediction"] * 3
    assert [
        int(line.split(",")[0]) for lines in file_lines for line in lines[1:]
    ] == sorted(trip_id for trip_id, _ in scores)
    assert sorted(
        read_predictions(spark, str(tmp_path)).drop("row_no").collect()
    ) == sorted(scores)


def test_rerun_replaces_output_only_on_success(spark, tmp_path):
    def write_then_fail(folder):
        create_literal_table(spark, [(3, 0.3)], SCORE_SCHEMA).write.csv(folder)
        raise InterruptedError

    path = str(tmp_path)
    assert get_published_folder(spark, path) is None
    write_predictions(create_literal_table(spark, [(1, 0.1)], SCORE_SCHEMA), path)
    with pytest.raises(InterruptedError):
        publish(spark, path, write_then_fail)
    assert collect_column(read_predictions(spark, path), "bookingid") == [1]
    write_predictions(create_literal_table(spark, [(2, 0.2)], SCORE_SCHEMA), path)
    assert collect_column(read_predictions(spark, path), "bookingid") == [2]


def test_reads_latest_predictions_from_keyed_table(spark, tmp_path):
    for tag, score in (("first", 0.1), ("late", 0.2)):
        KeyedTable(spark, f"{tmp_path}/table", ["bookingid"]).upsert(
            create_literal_table(spark, [(1, score)], SCORE_SCHEMA), tag
        )
    assert read_predictions(spark, str(tmp_path)).collect() == [(1, 0.2)]


def test_upserts_are_keyed_idempotent_and_compacted(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["bookingid"], compact_ratio=0.5)
    for tag, rows in [
        ("a", [(1, 0.1), (2, 0.2)]),
        ("b/c", [(2, 0.3)]),
        ("a", [(1, 0.9)]),
        ("d", [(3, 0.4), (2, 0.5)]),
    ]:
        table.upsert(create_literal_table(spark, rows, SCORE_SCHEMA), tag)
    table.upsert(create_literal_table(spark, [(2, 0.9)], SCORE_SCHEMA), "b/c")
    assert [version.tag for version in table.live()] == ["d"]
    assert sorted(table.read().collect()) == [(1, 0.1), (2, 0.5), (3, 0.4)]
    assert sorted(table.read(as_of=2).collect()) == [(1, 0.1), (2, 0.3)]


def test_small_upserts_are_compacted_without_rewriting_base_version(
    spark, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), ["bookingid"])
    list_calls = []
    list_names = storage.Location.names
    base_version = table.upsert(
        spark.range(20_000).selectExpr("id AS bookingid", "sin(id) AS prediction"),
        "large",
    )
    monkeypatch.setattr(
        storage.Location,
        "names",
        lambda folder: list_calls.append(folder) or list_names(folder),
    )
    for i in range(12):
        table.upsert(
            create_literal_table(spark, [(i % 2, i)], SCORE_SCHEMA), f"small {i}"
        )
    assert len(list_calls) == 12
    assert table.live()[0] == base_version and len(table.live()) <= 6
    assert sorted(
        table.read(
            create_literal_table(spark, zip([1, 0, -1]), "bookingid int")
        ).collect()
    ) == [(0, 10), (1, 11)]
    assert table.read().count() == 20_000


def test_scratch_folder_is_created_in_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(storage.CHECKPOINT_SETTING, str(tmp_path))
    assert Path(storage.create_scratch_folder(session)).parent == tmp_path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.create_scratch_folder(session)
