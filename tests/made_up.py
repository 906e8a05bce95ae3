"""Test tables. All rows are synthetic, and much of the text is deliberately malformed."""

import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

_LINE_COLUMNS = {"line_id": pa.int64(), "split": pa.string(), "line": pa.string()}
_PIXELS_TYPE = pa.list_(pa.int32())
TABLE_SCHEMAS = {
    "trending_lines": {
        "line_id": pa.int64(),
        "file_name": pa.string(),
        "line": pa.string(),
    },
    "trending_log": {
        "row_id": pa.int64(),
        "video_id": pa.string(),
        "category": pa.string(),
        "country": pa.string(),
        "views": pa.int64(),
        "trending_at": pa.timestamp("us"),
    },
    "pixel_lines": _LINE_COLUMNS,
    "label_lines": _LINE_COLUMNS,
    "digit_images": {
        "image_id": pa.int64(),
        "split": pa.string(),
        "pixels": _PIXELS_TYPE,
    },
    "digit_labels": {"image_id": pa.int64(), "label": pa.int32()},
    "probe_images": {"probe_id": pa.int64(), "pixels": _PIXELS_TYPE},
    "embeddings": {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    },
}


def add_file(data_dir: Path, name: str, rows: list[tuple], years_old: int = 0) -> None:
    """Append ``rows`` to a table as a single Parquet file."""
    columns = TABLE_SCHEMAS[name]
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    name = f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, then rename it, so a running stream cannot read a partial file.
    pq.write_table(table, table_dir / f".{name}")
    backdate(table_dir / f".{name}", years_old)
    (table_dir / f".{name}").rename(table_dir / name)


def backdate(path: Path, years: int) -> None:
    """Backdate a file's atime and mtime to simulate a backfill that preserves timestamps."""
    timestamp = time.time() - years * timedelta(days=365).total_seconds()
    os.utime(path, (timestamp, timestamp))


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as three files and return the data directory. Omitted tables are empty."""
    for name in TABLE_SCHEMAS:
        for part in range(3):
            add_file(data_dir, name, tables.get(name, [])[part::3])
    return str(data_dir)


def csv_line(video="v", category="Music", views="1", country="US", title="t") -> str:
    """Build a trending CSV line from the given raw fields."""
    fields = [""] * 18
    fields[0], fields[2], fields[5], fields[8], fields[17] = (
        video,
        title,
        category,
        views,
        country,
    )
    return ",".join(fields)


def pixel_line(pixels) -> str:
    return ",".join(map(str, pixels))


def make_digit_image(label: int, rng: np.random.Generator) -> list[int]:
    """Generate a noisy image with a faint band whose position encodes the label."""
    pixels = np.zeros(784, dtype=int)
    pixels[100:400] = rng.integers(0, 160, 300)
    pixels[100 + 30 * label : 130 + 30 * label] += 50
    pixels[:3] = rng.choice([0, 7, 200]), rng.choice([3, 9]), rng.integers(0, 21)
    return pixels.tolist()


def make_edge_case_tables() -> dict[str, list[tuple]]:
    return {
        "trending_log": make_edge_case_log(),
        "trending_lines": _make_edge_case_csv(),
        **_make_edge_case_images(),
        **_make_edge_case_digit_files(),
    }


def _generate_ids(rng: random.Random, count: int) -> list[int]:
    """Generate shuffled unique IDs, including dense values, negatives and both int64 bounds."""
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-count, 2 * count), count - 2)]
    rng.shuffle(ids)
    return ids


def make_edge_case_log(count: int = 1500) -> list[tuple]:
    rng = random.Random(1)
    videos = [f"v{number}" for number in range(120)] + ["hot"] * 70
    videos += [
        "V1",
        " v1\t",
        "a,b",
        "a;b",
        "a\nb",
        "-é",
        "\U0001f388",
        "￥",
        "",
        " ",
        None,
    ]
    categories = ["Music", "News, Views", "Café & Co"] * 8 + [
        "MUSIC",
        "\vMusic\f",
        "",
        None,
    ]
    countries = (
        ["US", "GB"] * 10 + ["CA", "DE"] * 3 + ["us", " GB\r", " US", "USA", "", None]
    )
    views = [
        0,
        1,
        3,
        8,
        10,
        100,
        800,
        1001,
        100_000,
        1_000_004,
        1_000_005,
        -5,
        -700,
        10**18,
        None,
    ]
    # Cover the hours around a daylight saving transition and the last microsecond of a month.
    timestamps = [
        datetime(2024, 3, 9, 2, 30) + timedelta(hours=6 * step) for step in range(12)
    ]
    timestamps += [
        datetime(2024, 1, 31, 23, 59, 59, 999_999),
        datetime(2024, 2, 1),
        None,
    ]
    timestamps += [datetime(2024, 2, 2), datetime(2024, 2, 2, 0, 0, 0, 1)]
    choices = (videos, categories, countries, views, timestamps)
    rows = [tuple(map(rng.choice, choices)) for _ in range(count)]
    rows += rows[:60] + [("hot", "Music", "GB", 5, timestamps[0])] * 40
    rows += [("alone", "Only here", "NZ", 4, datetime(1969, 12, 31, 23))]
    return [(row_id, *row) for row_id, row in zip(_generate_ids(rng, len(rows)), rows)]


def _make_edge_case_csv(count: int = 900) -> list[tuple]:
    rng = random.Random(2)
    videos = (
        [f"v{number}" for number in range(60)]
        + ["hot"] * 30
        + ['"v1"', " v1 ", 'v"2', ""]
    )
    categories = [
        "Music",
        '"News, Views"',
        '"The ""Best"""',
        "\tMusic",
        '"Mu"sic',
        '""',
        "Solo\\",
    ]
    views = ["1", "12", "130", "99999", "0", "-4", "9" * 18] * 3
    views += [
        " 12 ",
        "+12",
        "0012",
        '"12"',
        '"1,200"',
        "12.0",
        "12K",
        "views",
        "",
        "1" * 19,
        "١٢",
    ]
    countries = ["US", "GB"] * 6 + ["US,", '"GB', "gb", "CA,extra,fields", "", '"US" ']
    titles = [
        "t",
        '"a,b"',
        '"ends in \\"',
        'say "hi"',
        '"' + 'long, ""x"" ' * 900 + '"',
    ] * 3
    titles += ['"never closed', ' "a,b"']
    choices = (videos, categories, views, countries, titles)
    lines = [csv_line(*map(rng.choice, choices)) for _ in range(count)]
    lines += ["", " \t", ",", "," * 17, '"', csv_line()[:12], *lines[:30]]
    files = ["a.csv", "b.csv"]
    rows = [
        (line_id, rng.choice(files), line)
        for line_id, line in zip(_generate_ids(rng, len(lines)), lines)
    ]
    return [*rows, (10**9, "only_bad.csv", "nothing useful")]


def _make_edge_case_images(count: int = 330) -> dict[str, list[tuple]]:
    rng = random.Random(3)
    pixel_rng = np.random.default_rng(3)
    duplicate_image = make_digit_image(4, pixel_rng)
    splits = ["train"] * 12 + ["test"] * 4 + ["spare", "Train", None]
    edge_cases = [
        None,
        [],
        duplicate_image[:-1],
        duplicate_image + [0],
        [None] + duplicate_image[1:],
        [0] * 784,
        [0] * 784,
    ]
    images, labels = [], []
    for image_id in _generate_ids(rng, count):
        split = rng.choice(splits)
        # Class 9 is absent from the training split, and duplicate images have conflicting labels.
        label = rng.randrange(10 if split == "test" else 9)
        candidates = [
            make_digit_image(label, pixel_rng),
            duplicate_image,
            rng.choice(edge_cases),
        ]
        images.append((image_id, split, rng.choices(candidates, [15, 4, 1])[0]))
        recorded_label = rng.choices([label, None, -1, 10], [40, 1, 1, 1])[0]
        labels += [(image_id, recorded_label)] * rng.choices([1, 0, 3], [20, 1, 2])[0]
    images += [
        (10**9, "test", [255] * 784),
        (10**9 + 1, "train", [-3] + duplicate_image[1:]),
    ]
    labels += [(10**9, 9), (10**9 + 1, 4), (10**9 + 2, 1)]
    probes = list(
        enumerate([duplicate_image, make_digit_image(1, pixel_rng), *edge_cases])
    )
    return {"digit_images": images, "digit_labels": labels, "probe_images": probes}


def _make_edge_case_digit_files() -> dict[str, list[tuple]]:
    rng = random.Random(4)
    pixel_rng = np.random.default_rng(4)
    edge_case_pixels = [
        "",
        "?",
        "NaN",
        "254.0",
        " 7\t",
        "+3",
        "-0.5",
        "1e2",
        ".5",
        "5.",
        "0123456789",
    ]
    edge_case_labels = ["", "?", "-1", "12", " 3\t", "+3", "3.0", "٣"]
    split_sizes = {
        "train": (220, 217),
        "test": (50, 52),
        "spare": (4, 4),
        "a": (3, 0),
        "b": (0, 3),
    }
    tables = {"pixel_lines": [], "label_lines": []}
    for split, (image_count, label_count) in split_sizes.items():
        digits = [rng.randrange(10) for _ in range(max(image_count, label_count))]
        for digit in digits[:image_count]:
            pixels = make_digit_image(digit, pixel_rng)
            if rng.random() < 0.15:
                pixels[rng.choice([0, 500, 783])] = rng.choice(
                    edge_case_pixels[:-1] + edge_case_pixels[:1]
                )
            if split == "a":
                pixels[4], pixels[5] = edge_case_pixels[-1], ""
            pixels = rng.choices(
                [pixels, pixels[:-1], pixels + [0], []], [60, 1, 1, 1]
            )[0]
            tables["pixel_lines"].append((split, pixel_line(pixels)))
        for digit in digits[:label_count]:
            text = rng.choice(edge_case_labels) if rng.random() < 0.08 else str(digit)
            tables["label_lines"].append((split, text))
    for name, rows in tables.items():
        rows_with_ids = [
            (line_id, *row)
            for line_id, row in zip(sorted(_generate_ids(rng, len(rows))), rows)
        ]
        tables[name] = rng.sample(rows_with_ids, len(rows_with_ids))
    return tables
