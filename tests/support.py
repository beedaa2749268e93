"""Helpers for building small inputs and for comparing results."""

import csv
import datetime as dt
import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from leadoff.plain_sql import load_statement
from leadoff.sources.schemas import PITCHES, TableSchema

NAN = math.nan
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def parse_date(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def parse_utc_timestamp(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.UTC)


def make_pitch(**overrides) -> dict:
    """Return a default first-inning pitch record with `overrides` applied."""
    return {
        "game_pk": 1,
        "game_date": parse_date("2024-05-04"),
        "pitch_seq": 1,
        "inning": 1,
        "inning_topbot": "Top",
        "home_team": "HOM",
        "away_team": "AWY",
        "pitcher": 10,
        "batter": 20,
        "post_bat_score": 0,
        "runs": 0,
        "landed_at": parse_utc_timestamp("2024-05-05T07:00"),
        **overrides,
    }


def make_arrow_table(table: TableSchema, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def pitches(spark: SparkSession, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(PITCHES, rows))


def append_rows(
    data_dir: Path, table: TableSchema, rows: Iterable[Mapping] | pa.Table
) -> str:
    """Append rows to a table as a new Parquet file and return `data_dir` as a string."""
    table_dir = data_dir / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows)
    pq.write_table(
        arrow_table, table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet"
    )
    return str(data_dir)


def read_arrow_table(data_dir: str, table: TableSchema) -> pa.Table:
    return pq.read_table(f"{data_dir}/{table.name}.parquet")


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            source = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{source}'")
        return pa.table(conn.sql(sql))


def read_csv_rows(csv_dir: Path) -> list[dict[str, str]]:
    """Read the rows of all CSV files in a directory, in filename order."""
    rows = []
    for path in sorted(Path(csv_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples, sorted by those columns."""
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def compute_pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def fit_l2_logistic_regression(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Minimize weighted log loss + 0.5 * ||slopes||^2 by Newton's method; the intercept is last."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    coefs = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-x @ coefs))
        hessian = (x.T * (weights * p * (1 - p))) @ x + penalty
        coefs -= np.linalg.solve(hessian, x.T @ (weights * (p - y)) + penalty @ coefs)
    return coefs


def compute_weighted_logistic_scores(
    half_innings: pd.DataFrame, features: Iterable[str], n_train: int
) -> np.ndarray:
    """Fit class-balanced logistic regression on the first `n_train` rows and score the rest."""
    x = half_innings[list(features)].astype(float).fillna(0)
    y = half_innings.label.to_numpy()[:n_train]
    x = (
        (x - x[:n_train].mean())
        / x[:n_train].std(ddof=0).where(x[:n_train].nunique() > 1, 1)
    ).to_numpy()
    *coefs, intercept = fit_l2_logistic_regression(
        x[:n_train], y, n_train / (2 * np.bincount(y)[y])
    )
    return 1 / (1 + np.exp(-x[n_train:] @ coefs - intercept))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), 1e-9, 1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_matches_sql(
    actual: DataFrame | pa.Table, query_name: str, data_dir: str
) -> None:
    assert_same_rows(actual, run_sql(data_dir, load_statement(query_name)))


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
