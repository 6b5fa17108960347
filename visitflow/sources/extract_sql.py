"""DuckDB reference query used by the tests to verify the column profile job."""

from visitflow.sources.schemas import REPORT_COLUMNS

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count(t.{column}) AS null_count, count(DISTINCT t.{column}) AS distinct_count
    FROM {table} t
    """ for table, columns in REPORT_COLUMNS.items() for column in columns)
