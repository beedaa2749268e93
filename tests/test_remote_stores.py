"""Tests for feeds in storage that is accessible only through Spark's readers."""

import pyarrow as pa
import pyarrow.parquet as pq

from leadoff.sources import file_groups
from leadoff.sources.schemas import TableSchema
from leadoff.sources.tables import read_table

PULLS = TableSchema("pulls", {"id": "bigint"})


def test_schema_drift_is_resolved_without_one_job_per_file(
    spark, tmp_path, spark_only_path, monkeypatch
):
    table_dir = tmp_path / "pulls.parquet"
    table_dir.mkdir()
    for i, tag in enumerate([7] * 11 + [0.25] * 11 + ["007"] * 8):
        pq.write_table(
            pa.table({"id": [i], "tag": [tag]}), table_dir / f"{i:02d}.parquet"
        )
    original_stored_columns = file_groups._stored_columns
    schema_reads = []

    def spy_stored_columns(spark, paths, options):
        schema_reads.append(paths)
        return original_stored_columns(spark, paths, options)

    monkeypatch.setattr(file_groups, "_stored_columns", spy_stored_columns)
    df = read_table(spark, f"{spark_only_path}/pulls.parquet", PULLS, extras=True)
    assert sorted(df.collect()) == list(
        enumerate(["7"] * 11 + ["0.25"] * 11 + ["007"] * 8)
    )
    assert 4 < len(schema_reads) < 15
