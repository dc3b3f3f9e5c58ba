"""Session-catalog tables over files: register by name, read by name."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


DEFAULT_DATABASE = "default"
#: Marks the tables declared here.
OWN_TABLE = "txnguard.registered"


def _qualified(database: str | None, table: str) -> str:
    """Always database-qualified, so a temporary view of the same name is never touched."""
    return f"`{_check(database or DEFAULT_DATABASE)}`.`{_check(table)}`"


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(spark: SparkSession, table: str, path: str, format_: str = "parquet",
                   schema: StructType | None = None, options: dict[str, str] | None = None,
                   database: str | None = None) -> str:
    """Declares an external table over files and returns its qualified name.

    Re-registering a name points it at the new files.  Only tables declared here are
    replaced; a name that any other table has raises an error.
    """
    if database and database != DEFAULT_DATABASE:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{_check(database)}`")
    name = _qualified(database, table)
    if spark.catalog.tableExists(name.replace("`", "")):
        if not any(r.key == OWN_TABLE for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()):
            raise ValueError(f"{name} exists and was not registered by this library")
        spark.sql(f"DROP TABLE {name}")
    columns = ""
    if schema is not None:
        columns = "(" + ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields) + ")"
    opts = dict(options or {})
    opts_sql = ""
    if opts:
        opts_sql = " OPTIONS (" + ", ".join(f"{_quote(k)} {_quote(str(v))}" for k, v in opts.items()) + ")"
    spark.sql(f"CREATE TABLE {name} {columns} USING {_check(format_)}{opts_sql} LOCATION {_quote(path)} "
              f"TBLPROPERTIES ('{OWN_TABLE}' = 'true')")
    return name


def catalog_scan(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """The whole table, read by its catalog name."""
    return spark.table(_qualified(database, table).replace("`", ""))
