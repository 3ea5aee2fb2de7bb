"""DuckDB SQL queries for feature encoding and class weights."""

from staycast.plans.dataset_sql import EMPLOYEES
from staycast.plans.exploration_sql import DATASET_CELLS

_FEATURES_OF_CELLS = """
SELECT column_name, is_number, if(is_number, NULL, cell) AS category,
       if(min(number) < max(number), stddev_pop(number), 1) AS divisor,
       coalesce(avg(number), 0) AS mean,
       row_number() OVER (ORDER BY is_number DESC, position, category NULLS LAST)::INT - 1
           AS feature_index
FROM cells GROUP BY column_name, is_number, position, category
"""

FITTED_FEATURES = f"""
WITH cells AS (SELECT * FROM ({DATASET_CELLS}) WHERE column_name <> 'attrition_label')
SELECT feature_index,
       column_name || if(is_number, '', '_' || coalesce(category, 'None')) AS feature,
       column_name AS input_column, if(is_number, 'numeric', 'indicator') AS kind, category, divisor
FROM ({_FEATURES_OF_CELLS})
"""

FEATURE_VECTORS = f"""
WITH cells AS (
    SELECT * FROM ({DATASET_CELLS})
    WHERE row_key IS NOT NULL AND row_label IS NOT NULL AND column_name NOT IN (
        'employee_number', 'attrition_label', 'employee_count', 'standard_hours', 'over18')),
features AS ({_FEATURES_OF_CELLS})
SELECT row_key AS employee_number, row_label AS attrition_label,
       list(coalesce(number, mean) / divisor ORDER BY feature_index) FILTER (f.is_number)
           AS numeric_values,
       list(feature_index ORDER BY feature_index) FILTER (NOT f.is_number) AS indicator_indexes,
       (SELECT count(*)::INT FROM features) AS width
FROM cells c JOIN features f
  ON c.column_name = f.column_name AND if(c.is_number, NULL, cell) IS NOT DISTINCT FROM category
GROUP BY row_key, row_label
"""

BALANCED_CLASS_WEIGHTS = f"""
SELECT employee_number, attrition_label,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY attrition_label)) AS weight
FROM ({EMPLOYEES}) WHERE attrition_label IS NOT NULL
"""
