"""Test helpers for building input tables and comparing results."""

import csv
import math
import time
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import unquote

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from hirewood import limits
from hirewood.schemas import CELLS, TABLES

# Low thresholds that force small tables through the code paths meant for large ones.
LOW_LIMITS_CONF = {
    limits.BROADCAST_BYTES: "0",
    limits.GROUP_ROWS: "50",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "16",
}

# Just before a DST gap: the test session's time zone skips the next hour.
START_TIME = datetime(2025, 3, 9, 1, 59, 30)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}
_DEFAULT_CELLS = "1,<35,No,Master,1,Man,No,Dev,10,5,Norland,50000.0,Ada;Go,2,1".split(
    ","
)


def timestamp_at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def make_applicant_cells(**overrides):
    """Return the 15 cells of a synthetic applicant, with `overrides` applied."""
    return tuple((dict(zip(CELLS, _DEFAULT_CELLS, strict=True)) | overrides).values())


def append_rows(folder, table, rows):
    """Append row tuples to a table as one Parquet file. Streams read the files in append order."""
    columns = [column.split(" ") for column in TABLES[table].split(", ")]
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    path = Path(folder) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    staging_path = path / ".incoming"
    pq.write_table(pa.Table.from_pylist(records, schema), staging_path)
    staging_path.rename(path / f"part-{len(list(path.iterdir())):04d}.parquet")


def write_tables(folder, **rows):
    """Write all input tables, empty where no rows are given, and return the folder."""
    for table in TABLES:
        append_rows(folder, table, rows.get(table, []))
    return str(folder)


def read_rows(folder, table):
    """Read an input table as sorted row tuples."""
    column_names = [column.split(" ")[0] for column in TABLES[table].split(", ")]
    return to_sorted_tuples(
        pq.read_table(Path(folder) / f"{table}.parquet", columns=column_names)
    )


def delete_last_commit(folder):
    """Simulate a crash after the last micro-batch was processed but before it was committed."""
    commits_dir = Path(folder) / "checkpoint" / "commits"
    last_commit = max((path.name for path in commits_dir.glob("[0-9]*")), key=int)
    (commits_dir / last_commit).unlink()
    (commits_dir / f".{last_commit}.crc").unlink(missing_ok=True)


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def run_sql(sql, data_dir):
    """Run a DuckDB query over the input tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table in TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS SELECT * FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def to_sorted_tuples(result):
    """Convert a DataFrame or Arrow table to tuples, sorted ignoring floating-point noise."""
    rows = zip(
        *(column.to_pylist() for column in _to_arrow_table(result).columns), strict=True
    )
    return sorted(rows, key=_sort_key)


def assert_frames_equal(actual, expected):
    """Assert that two DataFrames or Arrow tables have the same columns, types and rows."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _normalize_schema(actual) == _normalize_schema(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected), strict=True
    ):
        assert _approx_equal(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def read_csv_batches(folder):
    """Return the rows of each CSV batch, including the header, keyed by partition values."""
    batches = {}
    for part_file in sorted(Path(folder).rglob("part-*.csv")):
        partition_dirs = part_file.parent.relative_to(folder).parts
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            key = tuple(
                unquote(dir_name.partition("=")[2]) for dir_name in partition_dirs
            )
            batches.setdefault(key, []).extend(csv.reader(csv_file))
    return batches


def read_applicant_ids(folder):
    """Return the applicant IDs (first column) of each CSV batch, keyed by partition values."""
    return {
        key: [row[0] for row in rows[1:]]
        for key, rows in read_csv_batches(folder).items()
    }


def create_isolated_session(spark, conf):
    """Create a separate session so that `conf` does not leak into other tests."""
    session = spark.newSession()
    for key, value in conf.items():
        session.conf.set(key, value)
    return session


def track_rows_read(spark, monkeypatch, target, attr_name):
    """Patch `attr_name` on `target`; return an accumulator of rows read from its DataFrames."""
    counter = spark.sparkContext.accumulator(0)
    original = getattr(target, attr_name)
    count_row = F.udf(lambda: counter.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        target, attr_name, lambda *args: original(*args).filter(count_row())
    )
    return counter


def _to_arrow_table(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def _normalize_schema(table):
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.8g}")
    return (0, 0) if value is None else (1, value)


def _approx_equal(left, right):
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_approx_equal, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
