"""Read a hospital's MySQL, MariaDB or PostgreSQL database through Spark's JDBC source."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from itertools import accumulate, pairwise
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from visitflow.sources.schemas import ROW_ID_COLUMNS, conform_to_schema

# Accepted aliases, default port and JDBC driver class for each dialect.
DIALECTS = {
    "mysql": "mysql",
    "mariadb": "mysql",
    "postgres": "postgresql",
    "postgresql": "postgresql",
}
DEFAULT_PORTS = {"mysql": 3306, "postgresql": 5432}
JDBC_DRIVER_CLASSES = {
    "mysql": "com.mysql.cj.jdbc.Driver",
    "postgresql": "org.postgresql.Driver",
}

# Per-dialect SQL expression for a non-negative hash of the visit number.
_VISIT_HASHES = {"mysql": "CRC32(vn)", "postgresql": "(hashtext(vn) & 2147483647)"}
_FETCH_SIZE = 10_000


@dataclass(frozen=True)
class Database:
    """A JDBC source. ``connections`` limits the number of concurrent read tasks per table."""

    url: str
    dialect: str = "ansi"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def server(
        cls,
        kind: str = "mysql",
        *,
        host: str,
        user: str,
        password: str,
        name: str,
        port: int | None = None,
        charset: str = "utf8",
        connections: int = 8,
    ) -> Database:
        """Build a source from connection settings. Requires the PostgreSQL or MySQL JDBC jar."""
        dialect = DIALECTS.get(kind.strip().lower())
        if dialect is None:
            raise ValueError(
                f"{kind!r} is not one of the database types {', '.join(DIALECTS)}"
            )
        required = {"host": host, "user": user, "password": password, "name": name}
        if missing := [setting for setting, value in required.items() if not value]:
            raise ValueError(f"the database settings lack: {', '.join(missing)}")

        options = {
            "user": user,
            "password": password,
            "driver": JDBC_DRIVER_CLASSES[dialect],
        }
        if dialect == "mysql":
            # Without cursor fetch, the connector buffers a task's entire result set in memory.
            options |= {
                "characterEncoding": charset,
                "useCursorFetch": "true",
                "zeroDateTimeBehavior": "CONVERT_TO_NULL",
            }
        url = f"jdbc:{dialect}://{host}:{port or DEFAULT_PORTS[dialect]}/{quote(name, safe='')}"
        return cls(url, dialect, options, connections)

    def read_table(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a full table and conform it to its declared schema.

        Clinical tables are read in parallel. In order of preference, they are partitioned by row
        id range, by date ranges balanced on row count, or by a hash of the visit number. Rows with
        a null partition column are included.
        """
        df = self._reader(spark).option("dbtable", table).load()
        if table in ROW_ID_COLUMNS and self.connections > 1:
            columns = {name.lower(): (name, dtype) for name, dtype in df.dtypes}
            hashable = "vn" in columns and self.dialect in _VISIT_HASHES
            if ROW_ID_COLUMNS[table] in columns:
                df = self._read_ranges(spark, table, columns[ROW_ID_COLUMNS[table]][0])
            elif "vstdate" in columns:
                day = "CAST(vstdate AS DATE)"
                count_sql = f"SELECT {day} AS visit_day, COUNT(*) AS n FROM {table} GROUP BY {day}"
                day_counts = dict(self.read_query(spark, count_sql).collect())
                predicates = self.day_shares(
                    day_counts, columns["vstdate"][1] != "date", hashable
                )
                df = self._reader(spark).jdbc(self.url, table, predicates=predicates)
            elif hashable:
                df = self._reader(spark).jdbc(
                    self.url, table, predicates=self.visit_shares()
                )
        return conform_to_schema(df, table)

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute statements for their side effects on a separate connection."""
        self.read_query(
            spark, "SELECT COUNT(*) AS n FROM opdconfig", statements
        ).collect()

    def read_query(
        self, spark: SparkSession, query: str, setup: Sequence[str] = ()
    ) -> DataFrame:
        """Push a query down to the database, running the ``setup`` statements first.

        Spark resolves the result schema without running ``setup``, so those statements may set
        variables and options but cannot create tables that the query reads.
        """
        reader = self._reader(spark).option(
            "dbtable", f"({query.strip().removesuffix(';')}\n) q"
        )
        if setup:
            script = ";\n".join(
                statement.strip().removesuffix(";") for statement in setup
            )
            reader = reader.option("sessionInitStatement", script)
            if self.dialect == "mysql":
                reader = reader.option("allowMultiQueries", "true")
        return reader.load()

    def visit_shares(self, num_buckets: int | None = None) -> list[str]:
        """Build predicates that hash-partition by visit number, one per connection by default."""
        num_buckets = num_buckets or self.connections
        bucket_expr = f"COALESCE(MOD({_VISIT_HASHES[self.dialect]}, {num_buckets}), 0)"
        return [f"{bucket_expr} = {bucket}" for bucket in range(num_buckets)]

    def day_shares(
        self,
        day_counts: Mapping[date | None, int],
        has_time: bool = False,
        hashable: bool = False,
    ) -> list[str]:
        """Build ``vstdate`` range predicates such that every row matches exactly one.

        Boundaries follow row count quantiles, so mistyped years do not skew the partitions. Null
        dates sort first. If ``hashable``, a day large enough for several partitions is split by
        visit number hash. ``has_time`` indicates that the column has a time component.
        """
        days = sorted(day_counts, key=lambda day: (day is not None, day)) or [None]
        cumsum = list(accumulate(day_counts.get(day, 0) for day in days))
        offsets = (cumsum[-1] * i / self.connections for i in range(self.connections))
        split_counts = Counter(
            days[bisect_right(cumsum, pos, hi=len(days) - 1)] for pos in offsets
        )
        bounds = [
            f"'{day} 00:00:00'" if has_time else f"'{day}'"
            for day in list(split_counts)[1:]
        ]
        predicates = []
        for (low, high), num_splits in zip(
            pairwise([None, *bounds, None]), split_counts.values()
        ):
            if low:
                in_range = f"vstdate >= {low}" + (
                    f" AND vstdate < {high}" if high else ""
                )
            else:
                in_range = f"(vstdate IS NULL OR vstdate < {high})" if high else "1 = 1"
            if hashable and num_splits > 1:
                predicates += [
                    f"{in_range} AND {pred}" for pred in self.visit_shares(num_splits)
                ]
            else:
                predicates.append(in_range)
        return predicates

    def _read_ranges(self, spark: SparkSession, table: str, column: str) -> DataFrame:
        bounds_sql = f"SELECT MIN({column}) AS low, MAX({column}) AS high FROM {table}"
        low, high = self.read_query(spark, bounds_sql).first()
        reader = self._reader(spark).option("dbtable", table)
        if low == high:
            return reader.load()
        return reader.load(
            partitionColumn=column,
            lowerBound=str(low),
            upperBound=str(high),
            numPartitions=self.connections,
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"fetchsize": _FETCH_SIZE, "preferTimestampNTZ": True, **self.options}
        return spark.read.format("jdbc").options(url=self.url, **options)
