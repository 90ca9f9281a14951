"""The attrition queries that need no p-value or iteration, stated plainly in DuckDB SQL over ``employees``.

The tests compare each query with its statement here.
"""

from tallyworks.plans.attrition.employees import CATEGORICAL, ORDINAL, NUMERIC

_EMPLOYEES = """(SELECT *, CASE attrition WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS label,
    md5('20:' || employee_number) < '4' AS is_test FROM employees)"""


def _unpivot_sql(columns: tuple[str, ...], name: str, data_type: str) -> str:
    values = ", ".join(f"{column}::{data_type}" for column in columns)
    return f"(SELECT *, unnest({list(columns)}) AS feature, unnest([{values}]) AS {name} FROM {_EMPLOYEES})"


_NUMBERS = _unpivot_sql(NUMERIC, "x", "BIGINT")
_LEVELS = _unpivot_sql(CATEGORICAL, "level", "VARCHAR")
_QUARTILES = "quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3"
_INTEGERS = (*NUMERIC, *ORDINAL, "employee_count", "standard_hours")

EMPLOYEE_NUMERIC_SUMMARY = f"""
SELECT feature AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS stddev, min(x) AS min_value,
       {_QUARTILES}, max(x) AS max_value,
       avg(x) FILTER (label = 1) AS mean_left, avg(x) FILTER (label = 0) AS mean_stayed
FROM (SELECT unnest({list(_INTEGERS)}) AS feature) LEFT JOIN {_unpivot_sql(_INTEGERS, "x", "DOUBLE")} USING (feature)
GROUP BY feature
"""

EMPLOYEE_COLUMN_PROFILE = """
SELECT column_name,
       CASE column_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE 'string' END AS data_type,
       (SELECT count(*) FROM employees) - count(level) AS n_null, count(DISTINCT level) AS n_distinct,
       CASE WHEN n_distinct <= 1 THEN 'constant' WHEN n_distinct = (SELECT count(*) FROM employees) THEN 'identifier'
            ELSE 'informative' END AS verdict
FROM (DESCRIBE employees)
LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM employees) ON COLUMNS(*) INTO NAME column_name VALUE level)
USING (column_name)
GROUP BY column_name, column_type
"""

EMPLOYEE_HISTOGRAMS = f"""
WITH ranges AS (
    SELECT feature, min(x) AS low, max(x) - min(x) AS width FROM {_NUMBERS} GROUP BY ALL HAVING count(x) > 0
),
counts AS (
    SELECT feature, if(width = 0, 1, least((x - low) * 10 // width + 1, 10)) AS bin, count(*) AS n
    FROM {_NUMBERS} JOIN ranges USING (feature) WHERE x IS NOT NULL GROUP BY ALL
)
SELECT feature, bin::INT AS bin, low + width * (bin - 1) / 10 AS lower_edge, low + width * bin / 10 AS upper_edge,
       coalesce(n, 0) AS n
FROM (SELECT *, unnest(range(1, 11)) AS bin FROM ranges) LEFT JOIN counts USING (feature, bin)
"""

EMPLOYEE_VALUE_COUNTS = f"""
SELECT feature AS column_name, level, count(*) AS n, n / sum(n) OVER (PARTITION BY feature) AS share
FROM {_unpivot_sql(("attrition", *CATEGORICAL), "level", "VARCHAR")} WHERE level IS NOT NULL GROUP BY feature, level
"""

ATTRITION_GROUP_DENSITY = f"""
WITH shapes AS (
    SELECT gender, attrition, feature, list(x) AS xs, stddev_samp(x) * count(*) ** (-0.2) AS h,
           min(x) - 2 * h AS low, max(x) + 2 * h AS high, {_QUARTILES}
    FROM {_unpivot_sql(("age", "monthly_income", "years_at_company"), "x", "DOUBLE")}
    WHERE gender IS NOT NULL AND label IS NOT NULL AND x IS NOT NULL
    GROUP BY gender, attrition, feature HAVING min(x) < max(x)
), curves AS (
    SELECT *, low + (high - low) * point / 99 AS x,
           list_avg([exp(-(((x - v) / h) ** 2) / 2) FOR v IN xs]) / (h * sqrt(2 * pi())) AS height
    FROM (SELECT *, unnest(range(100))::INT AS point FROM shapes)
)
SELECT gender, attrition, feature, point, x, if(height < 1e-12, 0, height) AS density, q1, median, q3 FROM curves
"""

EMPLOYEE_SCALED_VALUES = f"""
WITH learned AS (
    SELECT *, avg(x) OVER f AS mean, min(x) OVER f AS low, max(x) OVER f - low AS width, coalesce(x, mean) AS filled,
           coalesce(x * count(x) OVER f, sum(x) OVER f) AS numerator, count(x) OVER f AS n
    FROM {_NUMBERS} WINDOW f AS (PARTITION BY feature)
)
SELECT employee_number, feature, filled, (filled - low) / greatest(width, 1) AS minmax,
       (filled - mean) / if(width = 0, 1, stddev_pop(filled) OVER (PARTITION BY feature)) AS z_score,
       if(n = 0, NULL, least((numerator - low * n) * 5 // (greatest(width, 1) * n) + 1, 5))::INT AS bin
FROM learned
"""

ATTRITION_MUTUAL_INFORMATION = f"""
WITH levels AS (
    SELECT feature, level, label FROM {_LEVELS}
    UNION ALL
    SELECT feature, bin::VARCHAR, label FROM ({EMPLOYEE_SCALED_VALUES}) JOIN {_EMPLOYEES} USING (employee_number)
), cells AS (
    SELECT feature, count(*) AS cell, sum(cell) OVER (PARTITION BY feature) AS total,
           sum(cell) OVER (PARTITION BY feature, level) AS of_level,
           sum(cell) OVER (PARTITION BY feature, label) AS of_label
    FROM levels WHERE level IS NOT NULL AND label IS NOT NULL GROUP BY feature, level, label
)
SELECT feature, coalesce(max(total), 0)::BIGINT AS n,
       greatest(sum(cell / total * ln(cell * total / (of_level * of_label))), 0) AS information,
       information >= 0.01 AS keep
FROM (SELECT unnest({[*NUMERIC, *CATEGORICAL]}) AS feature) LEFT JOIN cells USING (feature) GROUP BY feature
"""

ATTRITION_MODEL_INPUT = f"""
WITH numbers AS (SELECT * FROM {_NUMBERS} WHERE label IS NOT NULL),
levels AS (SELECT * FROM {_LEVELS} WHERE label IS NOT NULL),
ranges AS (
    SELECT feature, avg(x) AS mean, min(x) AS low, max(x) - min(x) AS width
    FROM numbers WHERE NOT is_test AND x IS NOT NULL GROUP BY feature
),
known AS (SELECT feature, level, count(*) AS n FROM levels WHERE NOT is_test AND level IS NOT NULL GROUP BY ALL),
modes AS (
    SELECT feature, first(level ORDER BY n DESC, try_cast(level AS INT), level) AS commonest FROM known GROUP BY ALL
)
SELECT employee_number, label, is_test, feature, if(width = 0, 0, (coalesce(x, mean) - low) / width) AS value
FROM numbers JOIN ranges USING (feature)
UNION ALL
SELECT employee_number, label, is_test, feature || '_' || level, 1
FROM (SELECT * REPLACE (coalesce(level, commonest) AS level) FROM levels JOIN modes USING (feature))
JOIN known USING (feature, level)
"""
