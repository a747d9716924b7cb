"""Reference SQL (DuckDB dialect) for the reports of the checked runs."""

from bazaar.operators.quality_sql import DQ_MART_RULES, DQ_STAGING_RULES, DQ_SUITE

# A transform run reports the staging rules, and the mart rules only when every
# staging rule passed.
TRANSFORM_WAREHOUSE = f"""
    WITH staging AS ({DQ_STAGING_RULES}),
         mart AS ({DQ_MART_RULES})
    SELECT * FROM staging
    UNION ALL
    SELECT * FROM mart WHERE (SELECT sum(failures) FROM staging) = 0
"""

# A full refresh reports all 81 rules whether or not it published the marts.
WAREHOUSE_REFRESH = DQ_SUITE
