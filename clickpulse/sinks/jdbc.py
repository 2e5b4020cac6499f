"""Upsert into a JDBC table: stage the new rows, then one MERGE statement.

The staging write is Spark's parallel JDBC writer; the MERGE runs inside the
database, which updates known keys and inserts missing ones.  Replaying the
same rows leaves the table unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: Columns are quoted as Spark's JDBC writer creates them (case kept).  SQL
#: string equality ignores trailing blanks, so lengths are compared too: keys
#: match exactly, as everywhere else in the library.
MERGE_SQL = """
MERGE INTO {target} t USING {staging} s
ON t."{key}" = s."{key}" AND LENGTH(t."{key}") = LENGTH(s."{key}")
WHEN MATCHED THEN UPDATE SET "{value}" = s."{value}"
WHEN NOT MATCHED THEN INSERT ("{key}", "{value}") VALUES (s."{key}", s."{value}")
"""


def jdbc_upsert(spark: SparkSession, rows: DataFrame, url: str, target: str, key: str, value: str,
                staging: str | None = None, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Upsert ``rows`` (one per ``key``) into ``target`` through a staging table.

    ``column_types`` (for example ``"sensor_id VARCHAR(64)"``) sets the
    staging table's column types, so the key compares with the target's.
    """
    staging = staging or f"{target}_staging"
    props = dict(properties or {})
    writer = rows.select(key, value).write.mode("overwrite")
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, properties=props)
    jvm = spark.sparkContext._jvm
    login = jvm.java.util.Properties()
    for name, setting in props.items():
        login.setProperty(name, setting)
    conn = jvm.java.sql.DriverManager.getConnection(url, login)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(MERGE_SQL.format(target=target, staging=staging, key=key, value=value))
        stmt.close()
    finally:
        conn.close()
