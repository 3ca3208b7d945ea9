"""The election's tables in Spark's catalogue, in a schema that the caller names.

All tables are partitioned by the run that wrote their rows. A run's rows are written to a
folder of their own first and become visible as one partition afterwards, so a run that breaks
off leaves nothing behind, and one that is repeated adds nothing. The tables are external:
resetting a schema replaces its entries in the catalogue and leaves the files of earlier tables
to whoever keeps the storage. With a metastore the schema outlives the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ballotbox import schemas
from ballotbox.session import new_run_dir

RUN = "run_id"
TABLES = {
    **{name: schemas.TABLES[name] for name in ("parties", "constituencies", "candidates", "voters", "votes")},
    "quarantine": schemas.QUARANTINE,
    "rejected_registrants": schemas.REJECTED_REGISTRANT,
    "vote_messages": schemas.KEYED_MESSAGE,
    "tally_messages": schemas.KEYED_MESSAGE,
}


def new_schema(job: str) -> str:
    """A name for the tables of a run whose caller names none."""
    return f"{job}_{uuid.uuid4().hex}"


def _quoted(schema: str, name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in (schema, name))


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_table(spark: SparkSession, schema: str, name: str, columns: StructType) -> None:
    """Create an empty table, in place of an external one of that name.

    A table that owns its files isn't replaced, since they would be deleted with it.
    """
    table = _quoted(schema, name)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(f"{schema}.{name} isn't an external table; drop it or name another schema")
        spark.sql(f"DROP TABLE {table}")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.fields)
    spark.sql(f"CREATE TABLE {table} ({fields}, {RUN} string) USING parquet PARTITIONED BY ({RUN}) "
              f"LOCATION {_text(new_run_dir(spark, name))}")


def ensure_tables(spark: SparkSession, schema: str) -> None:
    """Create the schema and those of its tables that aren't there yet."""
    if not spark.catalog.databaseExists(schema):
        spark.sql(f"CREATE SCHEMA `{schema}` LOCATION {_text(new_run_dir(spark, schema))}")
    for name, columns in TABLES.items():
        if not spark.catalog.tableExists(_quoted(schema, name)):
            create_table(spark, schema, name, columns)


def reset_tables(spark: SparkSession, schema: str) -> None:
    """Start the schema anew with empty tables; rows of earlier runs are no longer in it."""
    ensure_tables(spark, schema)
    for name, columns in TABLES.items():
        create_table(spark, schema, name, columns)


def has_run(spark: SparkSession, schema: str, name: str, run: str) -> bool:
    found = spark.sql(f"SHOW PARTITIONS {_quoted(schema, name)} PARTITION ({RUN} = {_text(run)})")
    return not found.isEmpty()


def append_run(spark: SparkSession, schema: str, name: str, rows: DataFrame, run: str) -> None:
    """Append the rows of ``run``; if the table has that run already, nothing changes."""
    if has_run(spark, schema, name, run):
        return
    path = new_run_dir(spark, name)
    rows.select(*spark.table(_quoted(schema, name)).drop(RUN).columns).write.parquet(path)
    spark.sql(f"ALTER TABLE {_quoted(schema, name)} ADD IF NOT EXISTS "
              f"PARTITION ({RUN} = {_text(run)}) LOCATION {_text(path)}")


def rows_of(spark: SparkSession, schema: str, name: str, run: str | None = None) -> DataFrame:
    """The table's rows, or those of one run, without the run's name."""
    rows = spark.table(_quoted(schema, name))
    if run is not None:
        rows = rows.where(rows[RUN] == run)
    return rows.drop(RUN)


def run_sizes(spark: SparkSession, schema: str, name: str) -> dict[str, int]:
    """How many rows each run added to a table."""
    return dict(spark.table(_quoted(schema, name)).groupBy(RUN).count().collect())


def store_view(spark: SparkSession, schema: str, name: str, rows: DataFrame, run: str) -> None:
    """Write a result view as a table of its own, in place of an earlier one."""
    create_table(spark, schema, name, rows.schema)
    append_run(spark, schema, name, rows, run)
