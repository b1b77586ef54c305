"""Builders for small test inputs: Parquet tables, text files and point DataFrames."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pointlab.sources.tables import SCHEMAS, table_path
from pointlab.workspace import create_small_df

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def write_parquet(path: Path | str, schema: str, rows: Iterable[Sequence]) -> None:
    fields = pa.schema(
        [
            (name, _ARROW_TYPES[dtype])
            for name, dtype in map(str.split, schema.split(","))
        ]
    )
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(fields.names, row, strict=True)) for row in rows], fields
        ),
        path,
    )


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to a folder. Omitted tables are empty, except `cluster_models`, which gets three models."""
    tables.setdefault("cluster_models", make_model_rows())
    for name, schema in SCHEMAS.items():
        write_parquet(table_path(str(folder), name), schema, tables.get(name, []))
    return str(folder)


def write_files(folder: Path, files: dict[str, Sequence[str]]) -> str:
    for name, lines in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(folder)


def make_log_line(
    model: str = "Acme X1",
    latitude: object = 34.5,
    longitude: object = -118.25,
    delimiter: str = ",",
) -> str:
    """Build a synthetic device log line."""
    return delimiter.join(
        [
            "2024-02-05T08:30:00",
            model,
            "device-1",
            *"abcdefghi",
            str(latitude),
            str(longitude),
        ]
    )


def make_points_df(
    spark: SparkSession,
    positions: Iterable[tuple[float, float]],
    file_name: str = "file",
) -> DataFrame:
    """Create a DataFrame from (longitude, latitude) pairs, with sequential point IDs in input order."""
    rows = [
        (point_id, file_name, float(lon), float(lat))
        for point_id, (lon, lat) in enumerate(positions)
    ]
    return create_small_df(
        spark,
        rows,
        "point_id BIGINT, file_name STRING, longitude DOUBLE, latitude DOUBLE",
    )


def make_moments(
    label: int,
    longitude: float,
    latitude: float,
    var_lon: float,
    var_lat: float,
    n: int = 64,
) -> tuple:
    return (
        label,
        n,
        n * longitude,
        n * latitude,
        n * (var_lon + longitude**2),
        n * (var_lat + latitude**2),
    )


def make_model_rows() -> list[tuple]:
    """Build rows for three models. `fine` has two identical clusters, a zero-variance cluster and an outlier."""
    uniform = random.Random(1).uniform
    fine = [
        (uniform(-124, -68), uniform(25, 49), uniform(0.01, 4), uniform(0.01, 4))
        for _ in range(40)
    ]
    models = {
        "coarse": [
            (-75, 34, 25, 7),
            (-120, 41, 11, 5),
            (-92, 44, 26, 4),
            (-105, 32, 14, 7),
        ],
        "fine": [*fine, fine[3], (-100.0, 40.0, 0, 0), (140.0, -35.0, 1, 1)],
        "world": [
            (9, 44, 130, 31),
            (175, -29, 93, 34),
            (-170, 60, 50, 20),
            (-95, 38, 44, 21),
            (20, -85, 900, 9),
        ],
    }
    return [
        (name, *make_moments(label, *params))
        for name, clusters in models.items()
        for label, params in enumerate(clusters)
    ]
