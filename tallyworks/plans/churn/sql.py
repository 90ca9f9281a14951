"""The churn queries that need no p-value or fit, stated plainly in DuckDB SQL over a view ``subscribers``.

The tests compare each query with its statement here.
"""

from tallyworks.plans.churn.subscribers import CATEGORICAL_COLUMNS, MEASURE_GROUP_PAIRS

_CATEGORY_CODES_SQL = ", ".join(
    f"if({name} IS NULL, NULL, dense_rank() OVER (ORDER BY {name}) - 1)::INT AS {name}_code"
    for name in CATEGORICAL_COLUMNS
)


def _scaled(column: str) -> str:
    low = f"min({column}) OVER ()"
    high = f"max({column}) OVER ()"
    return f"({column} - {low}) / if({high} > {low}, {high} - {low}, 1)"


CHURN_PREPARE = rf"""
WITH parsed AS (
    SELECT *, if(isfinite(monthly_charges), monthly_charges, NULL) AS monthly,
           if(regexp_full_match(total_charges, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              try_cast(total_charges AS DOUBLE), NULL) AS number,
           if(isfinite(number), number, NULL) AS total
    FROM subscribers
), filled AS (
    SELECT * REPLACE (coalesce(tenure, avg(tenure) OVER ()) AS tenure,
                      coalesce(monthly, favg(monthly) OVER ()) AS monthly,
                      coalesce(total, favg(total) OVER ()) AS total)
    FROM parsed
)
SELECT customer_id, tenure, {_scaled("monthly")} AS monthly_charges, {_scaled("total")} AS total_charges, {_CATEGORY_CODES_SQL},
       CASE churn WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END AS churn_flag
FROM filled
"""

CHURN_HOLDOUT_FOLDS = """
SELECT customer_id, churn_flag, is_test,
       if(is_test, NULL,
          (row_number() OVER (PARTITION BY churn_flag, is_test ORDER BY digest) - 1) % 10 + 1)::INT AS fold
FROM (SELECT *, (churn = 'Yes')::INT AS churn_flag, md5('10:' || customer_id) AS digest, digest < '3333' AS is_test
      FROM subscribers WHERE churn IN ('Yes', 'No'))
"""

CHURN_CROSSTABS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, {name}::VARCHAR AS level,
           count(*) FILTER (churn = 'No') AS n_no, count(*) FILTER (churn = 'Yes') AS n_yes
    FROM subscribers WHERE churn IN ('Yes', 'No') AND {name} IS NOT NULL GROUP BY ALL"""
    for name in ("tenure", *CATEGORICAL_COLUMNS)
)

CHURN_GROUP_INTERVALS = " UNION ALL ".join(
    f"""
    SELECT '{measure}' AS measure, '{group}' AS group_column, {group} AS level, count(*) AS n, avg({measure}) AS mean,
           mean - 1.96 * stddev_samp({measure}) / sqrt(n) AS ci_low,
           mean + 1.96 * stddev_samp({measure}) / sqrt(n) AS ci_high
    FROM subscribers WHERE {group} IS NOT NULL AND isfinite({measure}) GROUP BY {group}"""
    for measure, group in MEASURE_GROUP_PAIRS
)
