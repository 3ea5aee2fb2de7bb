"""DuckDB SQL queries for the metric file reports."""

from staycast.functions.metric_json import ALL_METRICS

_METRICS = ", ".join(ALL_METRICS)
_NEWEST_FIRST = "ORDER BY written_at DESC, file_id DESC"

_NUMERIC_METRICS = ", ".join(
    f"""if(json_type(entry, '$.{name}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
           try_cast(entry ->> '$.{name}' AS DOUBLE), NULL) AS {name}"""
    for name in ALL_METRICS
)

_FILES_AND_ENTRIES = f"""
documents AS (
    SELECT DISTINCT * EXCLUDE body, if(json_valid(body), body, 'null')::JSON AS document
    FROM metric_files),
files AS (
    SELECT *,
           json_type(document) = 'OBJECT'
               AND list_has_all(['OBJECT'], json_type(document, '$.*')) AS readable,
           row_number() OVER (PARTITION BY workspace, file_name {_NEWEST_FIRST}) = 1 AS is_newest
    FROM documents),
entries AS (
    SELECT *, {_NUMERIC_METRICS} FROM (
        SELECT *, unnest(json_keys(document)) AS model_name, unnest(document -> '$.*') AS entry,
               generate_subscripts(json_keys(document), 1) AS position
        FROM files WHERE readable))
"""

CENTRAL_REGISTRY = f"""
WITH {_FILES_AND_ENTRIES}
SELECT model_name, {_METRICS} FROM entries
WHERE is_newest AND workspace = 'corporate' AND file_name = 'model_compare.json'
"""

METRIC_FILE_ENTRIES = f"""
WITH {_FILES_AND_ENTRIES}
SELECT file_id, model_name, f.workspace, f.file_name,
       CASE WHEN NOT f.readable THEN 'unreadable' WHEN model_name IS NULL THEN 'empty'
            ELSE 'ok' END AS status,
       {_METRICS}
FROM files f LEFT JOIN entries USING (file_id)
"""

MODEL_LEADERBOARD = f"""
WITH {_FILES_AND_ENTRIES},
chosen AS (
    SELECT * FROM entries
    WHERE is_newest AND file_name IN ('model_compare.json', 'model_baseline.json')
    QUALIFY rank() OVER (PARTITION BY workspace ORDER BY file_name <> 'model_compare.json') = 1)
SELECT workspace, model_name, file_name, {_METRICS},
       row_number() OVER (
           PARTITION BY workspace ORDER BY roc_auc DESC NULLS LAST, model_name)::INT AS model_rank
FROM chosen
"""

MERGED_REGISTRY = f"""
WITH {_FILES_AND_ENTRIES}
SELECT workspace, model_name, file_id, {_METRICS} FROM entries
WHERE file_name = 'run_result.json' OR (is_newest AND file_name = 'model_compare.json')
QUALIFY row_number() OVER (
    PARTITION BY workspace, model_name
    ORDER BY file_name <> 'run_result.json', written_at DESC, file_id DESC) = 1
"""

SERVED_METRICS = f"""
WITH {_FILES_AND_ENTRIES},
published AS (
    SELECT workspace, first(file_id {_NEWEST_FIRST}) AS file_id FROM files
    WHERE readable AND file_name = 'model_compare.json' GROUP BY workspace)
SELECT p.workspace, model_name, file_id, roc_auc, pr_auc, f1_opt, thr_opt
FROM (SELECT *, unnest(['LogReg', 'RF']) AS model_name FROM published) p
LEFT JOIN entries USING (file_id, model_name)
"""

HOLDOUT_WINNERS = f"""
WITH {_FILES_AND_ENTRIES}
SELECT file_id, workspace, first(model_name ORDER BY roc_auc DESC, position) AS model_name,
       max(roc_auc) AS roc_auc, count(*)::INT AS n_models
FROM entries WHERE file_name = 'model_baseline.json' AND roc_auc IS NOT NULL
GROUP BY file_id, workspace
"""
