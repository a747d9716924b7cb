"""Reference SQL (DuckDB dialect) for the raw row-count report; see ``bazaar.operators.staging_sql``."""

from bazaar.tables import RAW_TABLES


def row_counts_sql(tables) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*)::BIGINT AS row_count FROM {t}" for t in tables
    )


DQ_ROW_COUNTS = row_counts_sql(RAW_TABLES)
