"""DuckDB SQL queries for scoring with the saved 'LogReg' model."""


def term_values_sql(input_sql: str, id_col: str) -> str:
    """Build SQL for the feature value ``x`` of each input row (``row_id``) and model term."""
    return f"""
    SELECT row_id, t.*,
           if(category IS NULL, coalesce(try_cast(cell AS DOUBLE), fill_value),
              (cell IS NOT DISTINCT FROM category)::INT) AS x
    FROM (SELECT {id_col} AS row_id, COLUMNS(*)::VARCHAR FROM ({input_sql}))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE row_id)))
    JOIN model_terms t ON input_column = column_name
    WHERE model_name = 'LogReg' AND row_id IS NOT NULL
    """


def probabilities(input_sql: str, id_col: str) -> str:
    """Build SQL for the predicted probability ``proba`` of each input row."""
    return f"""
    SELECT row_id AS {id_col}, 1 / (1 + exp(-intercept - sum(weight * x / divisor))) AS proba
    FROM ({term_values_sql(input_sql, id_col)}) JOIN saved_models USING (model_name)
    GROUP BY row_id, intercept
    """
