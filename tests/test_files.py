"""End-to-end tests of the jobs and CLI, from raw input files to reports and tables."""

import gzip

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests import brute_force
from tests.compare import (
    assert_same_rows,
    read_part_files,
    read_report_lines,
    rows_of,
    run_sql,
)
from tests.made_up import backdate, csv_line, make_digit_image, pixel_line
from trendlearn.cli import main, get_table_jobs
from trendlearn.plans import growth, loading, loading_sql, overlap
from trendlearn.sources.digit_files import number_images, number_labels
from trendlearn.sources.text_files import read_lines, read_split_lines
from trendlearn.sources.trending import (
    REJECTED_COLUMNS,
    parse_appearances,
    read_growth_report,
)

pytestmark = pytest.mark.usefixtures("spark")

# Synthetic log in arrival order: video, category, views, country.
SMALL_LOG = [
    ("v1", "Music", "100", "US"),
    ("v1", "Music", "1200", "US"),
    ("v1", "Music", "50", "GB"),
    ("v1", "Music", "500", "GB"),
    ("v1", "Music", "90000", "GB"),
    ("v2", '"Shows, Live"', "10", "US"),
    ("v2", '"Shows, Live"', "1100", "US"),
    ("v2", "Comedy", "7", "GB"),
    ("v3", "Music", "0", "GB"),
    ("v3", "Music", "40", "GB"),
    ("v4", "Gaming", "100000", "CA"),
    ("v4", "Gaming", "1000004", "CA"),
]


def run_cli(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def log_files(tmp_path):
    """Write SMALL_LOG as a gzipped and a plain CSV file, with one video's rows spanning both."""
    header = csv_line("video_id", "category", "views", "country")
    lines = [csv_line(*fields, title='"a ""b"", c\\"') for fields in SMALL_LOG]
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    (log_dir / "1.csv.gz").write_bytes(
        gzip.compress("\n".join([header, *lines[:6]]).encode())
    )
    (log_dir / "2.csv").write_bytes(
        "\r\n".join([header, *lines[6:], "", "cut,short"]).encode()
    )
    return log_dir


@pytest.fixture
def digit_files(tmp_path):
    """Write four synthetic CSVs with one blank line each. An image's last pixel is its line number."""
    rng, paths = np.random.default_rng(0), []
    for split, count in (("train", 250), ("test", 40)):
        line_numbers = range(1, count + 1)
        images = [
            pixel_line([*make_digit_image(number % 10, rng)[:-1], number])
            for number in line_numbers
        ]
        labels = [str(number % 10) for number in line_numbers]
        images[4], labels[7] = "", ""
        for kind, lines in (("images", images), ("labels", labels)):
            paths.append(tmp_path / f"{split}-{kind}.csv")
            paths[-1].write_text("\n".join(lines) + "\n")
    return paths


def write_low_dimensional_files(output_dir, classes):
    """Write train/test image and label CSVs with 64 features and two classes separable by sign."""
    rng, paths = np.random.default_rng(0), []
    for split, count in (("train", 80), ("test", 10)):
        rows = rng.random((count, 64)) + np.resize([3, -3], count)[:, None]
        images = [pixel_line(f"{value:.3f}" for value in row) for row in rows] + [
            "1,2,3"
        ]
        for kind, lines in (
            ("images", images),
            ("labels", np.resize(classes, count + 1)),
        ):
            paths.append(output_dir / f"{split}-{kind}.csv")
            paths[-1].write_text("\n".join(lines))
    return paths


def test_trending_files_are_read_in_line_order(spark, log_files):
    fields = ["video_id", "category", "views", "country"]
    parsed_df = parse_appearances(read_lines(spark, str(log_files)), fields).orderBy(
        "row_id"
    )
    expected = [
        (video, category.strip('"'), int(views), country)
        for video, category, views, country in SMALL_LOG
    ]
    assert rows_of(parsed_df.select(fields)) == expected


def test_image_and_label_files_are_read_with_positions(spark, digit_files):
    paths = list(map(str, digit_files))
    images_df = number_images(read_split_lines(spark, *paths[0::2]))
    labels_df = number_labels(read_split_lines(spark, *paths[1::2]))
    positions = [("test", pos) for pos in range(1, 41)] + [
        ("train", pos) for pos in range(1, 251)
    ]
    last_pixels = sorted(
        rows_of(images_df.selectExpr("split", "position", "features[783]"))
    )
    assert last_pixels == [
        (split, pos, None if pos == 5 else pos) for split, pos in positions
    ]
    digits = sorted(rows_of(labels_df.drop("line_id")))
    assert digits == [
        (split, pos, None if pos == 8 else pos % 10) for split, pos in positions
    ]


def test_knn_infers_feature_count_from_files(tmp_path, capsys):
    run_cli(
        "knn",
        *write_low_dimensional_files(tmp_path, ["12", "-1"]),
        tmp_path / "out",
        "--labels",
        "integers",
    )
    assert capsys.readouterr().out.splitlines() == [
        "The number of training data is 80 and the number of testing data is 10",
        "The dimension is 64 and the k value is 10",
        "The accuracy is 100.00%",
        "the label is -1. Precision is 1.00. Recall is 1.00, f1 score is 1.00",
        "the label is 12. Precision is 1.00. Recall is 1.00, f1 score is 1.00",
    ]


def test_mlp_infers_feature_count_from_files(tmp_path, capsys):
    run_cli(
        "mlp",
        *write_low_dimensional_files(tmp_path, ["3", "8"]),
        tmp_path / "out",
        "--hidden-sizes",
        4,
    )
    assert "Hidden layer size 4: Test accuracy is 100.00%" in capsys.readouterr().out


def test_tree_trains_and_predicts_with_string_labels(spark, tmp_path, capsys):
    files = write_low_dimensional_files(tmp_path, ["cat", "not a cat"])
    run_cli("tree", *files, tmp_path / "out")
    assert "Training accuracy is 100.00%" in capsys.readouterr().out
    run_cli("score", tmp_path / "out/model", files[2], tmp_path / "scored")
    scored = spark.read.parquet(f"{tmp_path}/scored").orderBy("line_id").collect()
    assert [row.prediction for row in scored] == ["cat", "not a cat"] * 5 + [None]


@pytest.mark.parametrize("command", ["knn", "tree", "mlp"])
def test_rejects_files_without_valid_training_pairs(tmp_path, command):
    with pytest.raises(
        ValueError, match="no usable training pair: expected lines of 64"
    ):
        run_cli(
            command, *write_low_dimensional_files(tmp_path, [" ", ""]), tmp_path / "out"
        )


def test_overlap_command(log_files, tmp_path):
    run_cli("overlap", log_files, tmp_path / "out")
    assert len(read_part_files(tmp_path / "out")) == 3
    assert sorted(read_report_lines(tmp_path / "out")) == [
        "Music; total: 2; 150.00% in GB",
        "Shows, Live; total: 2; 0.00% in GB",
    ]
    run_cli("overlap", log_files, tmp_path / "back", "--countries", "GB", "US")
    assert sorted(read_report_lines(tmp_path / "back")) == [
        "Comedy; total: 1; 0.00% in US",
        "Music; total: 5; 40.00% in US",
    ]


def test_growth_command(log_files, tmp_path):
    run_cli("growth", log_files, tmp_path / "out")
    assert read_report_lines(tmp_path / "out") == [
        "US;  v2, 11000.00%",
        "US;  v1, 1200.00%",
    ]
    run_cli(
        "growth", log_files, tmp_path / "text", "--text-order", "--threshold", 999.99
    )
    assert read_report_lines(tmp_path / "text") == [
        "CA;  v4, 1000.00%",
        "GB;  v1, 1000.00%",
        "US;  v1, 1200.00%",
        "US;  v2, 11000.00%",
    ]


def test_existing_output_is_not_overwritten(log_files):
    with pytest.raises(AnalysisException, match="already exists"):
        run_cli("load-trending", log_files, log_files)
    assert len(list(log_files.iterdir())) == 2


@pytest.mark.parametrize(
    "arguments",
    [
        ["overlap", "only-input"],
        ["overlap", "in", "out", "--countries", "US", "US"],
        ["overlap", "in", "out", "--countries", "US", ""],
        ["knn", "a", "b", "c", "d", "out", "-k", "1"],
        ["run", "no_such_job", "data"],
        ["run", "view_growth", "data", "--set", "colour=red"],
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit, match="2"):
        run_cli(*arguments)


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    run_cli("jobs")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_table_jobs()
    )
    options = ["--set", 'pair=["DE","FR"]', "--save", tmp_path / "saved"]
    run_cli("run", "category_overlap", sample_dir, *options)
    expected_df = overlap.category_overlap(spark, sample_dir, ("DE", "FR"))
    assert_same_rows(
        rows_of(spark.read.parquet(f"{tmp_path}/saved")), rows_of(expected_df)
    )


def test_ingest_loads_csv_files_once_in_arrival_order(spark, log_files, tmp_path):
    run_cli("ingest", log_files, tmp_path / "out")
    (log_files / "3.csv").write_text(csv_line(views="77"))
    backdate(log_files / "3.csv", years=1)
    run_cli("ingest", log_files, tmp_path / "out")
    loaded = spark.read.parquet(f"{tmp_path}/out/loaded").orderBy("line_id").collect()
    assert [row.views for row in loaded] == [
        int(views) for _, _, views, _ in SMALL_LOG
    ] + [77]


def test_table_jobs_read_imported_files(spark, log_files, digit_files, tmp_path):
    data_dir = f"{tmp_path}/tables"
    run_cli("import-trending", log_files, data_dir)
    surges = [("US", "v1", 100, 1200, 1200.0), ("US", "v2", 10, 1100, 11000.0)]
    assert_same_rows(rows_of(growth.view_growth(spark, data_dir)), surges)

    run_cli("import-digits", *digit_files, data_dir)
    images = brute_force.read_labelled_images(data_dir)
    assert (len(images.train), len(images.test)) == (248, 38)
    assert images.labels.tolist() == (images.points[:, -1] % 10).tolist()


def test_images_join_to_labels_regardless_of_input_partitioning(
    spark, digit_files, tmp_path, settings
):
    settings({"spark.sql.files.maxPartitionBytes": 40_000})
    run_cli("load-digits", *digit_files, tmp_path / "out")
    for split, count in (("train", 250), ("test", 40)):
        stored_df = spark.read.parquet(f"{tmp_path}/out/images/split={split}")
        expected = [
            (pos, pos % 10, pos) for pos in range(1, count + 1) if pos not in (5, 8)
        ]
        assert (
            sorted(rows_of(stored_df.selectExpr("position", "label", "features[783]")))
            == expected
        )


def test_classifier_commands_print_reports(spark, digit_files, tmp_path, capsys):
    for command, options, line_count in (
        ("knn", ["--dimension", 12, "-k", 3], 13),
        ("tree", ["--dimension", 12], 2),
        ("mlp", ["--hidden-sizes", 4, 6, "--iterations", 2], 4),
    ):
        run_cli(command, *digit_files, tmp_path / command, *options)
        printed = capsys.readouterr().out.splitlines()
        assert (
            printed == read_report_lines(tmp_path / command / "report")
            and len(printed) == line_count
        )

    run_cli("score", tmp_path / "tree/model", digit_files[2], tmp_path / "scored")
    scored = spark.read.parquet(f"{tmp_path}/scored").orderBy("line_id").collect()
    assert [row.prediction is None for row in scored] == [i == 4 for i in range(40)]


def test_overlap_report_writes_three_sorted_part_files(spark, sample_dir, tmp_path):
    report = overlap.category_overlap_job(
        spark, sample_dir, f"{tmp_path}/out"
    ).collect()
    category_by_line = {row.line: row.category for row in report}
    parts = read_part_files(tmp_path / "out")
    assert len(parts) == 3 and sorted(read_report_lines(tmp_path / "out")) == sorted(
        category_by_line
    )
    assert all(part == sorted(part, key=category_by_line.get) for part in parts)


def test_overlap_report_is_partitioned_by_country_pair_and_sorted(
    spark, awkward_dir, tmp_path
):
    report = overlap.category_overlap_all_pairs(
        spark, awkward_dir, f"{tmp_path}/out"
    ).toPandas()
    for (country_a, country_b), group in report.groupby(["country_a", "country_b"]):
        partition_dir = tmp_path / f"out/country_a={country_a}/country_b={country_b}"
        assert (
            read_report_lines(partition_dir)
            == group.sort_values("category").line.tolist()
        )


@pytest.mark.parametrize(
    "job", [growth.view_growth_job, growth.growth_report_text_order]
)
def test_growth_report_files_are_ordered_by_position(
    spark, sample_dir, tmp_path, as_on_a_cluster, job
):
    report = job(spark, sample_dir, f"{tmp_path}/out").orderBy("position").collect()
    assert len(read_part_files(tmp_path / "out")) > 1
    assert read_report_lines(tmp_path / "out") == [row.line for row in report]


def test_growth_reports_load_with_either_line_ending(spark, tmp_path):
    (tmp_path / "part-0").write_bytes(b"US;  a,b%, 1200.50%\r\nGB;  -x, -3.00%\r\n\r\n")
    (tmp_path / "part-1").write_bytes("D,E;  é, 0.00%\n".encode())
    expected = [("US", "a,b%", 1200.5), ("GB", "-x", -3.0), ("D,E", "é", 0.0)]
    assert_same_rows(rows_of(read_growth_report(spark, str(tmp_path))), expected)

    (tmp_path / "part-2").write_text("US;  cut off, 12")
    with pytest.raises(Exception, match="not a growth report line"):
        read_growth_report(spark, str(tmp_path)).collect()


def test_rejected_trending_lines_are_quarantined_raw(spark, awkward_dir, tmp_path):
    loading.trending_csv_load(spark, awkward_dir, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/status=quarantined").select(
        *REJECTED_COLUMNS
    )
    assert_same_rows(
        rows_of(quarantine_df),
        rows_of(run_sql(loading_sql.REJECTED_LINES, awkward_dir)),
    )


def test_malformed_image_lines_are_quarantined_with_positions(
    spark, awkward_dir, tmp_path
):
    loading.pixel_csv_load(spark, awkward_dir, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/status=quarantined")
    malformed_lines_sql = f"""
        SELECT split, row_number() OVER (PARTITION BY split ORDER BY line_id), line FROM pixel_lines
        QUALIFY line_id NOT IN (SELECT line_id FROM ({loading_sql.NUMBERED_IMAGES}))
    """
    actual = rows_of(quarantine_df.select("split", "position", "line"))
    assert_same_rows(actual, rows_of(run_sql(malformed_lines_sql, awkward_dir)))


def test_line_count_mismatches_and_dropped_pairs_are_reported(
    spark, awkward_dir, tmp_path, caplog
):
    loading.labelled_set_by_position(spark, awkward_dir, str(tmp_path))
    assert "train: 220 image lines but 217 label lines" in caplog.messages
    assert any(message.startswith("test: kept") for message in caplog.messages)
    audit = rows_of(spark.read.parquet(f"{tmp_path}/audit"))
    assert_same_rows(audit, rows_of(run_sql(loading_sql.FILE_AUDIT, awkward_dir)))
