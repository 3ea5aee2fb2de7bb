"""Column names and constants shared by all attrition jobs."""

KEY = "employee_number"
TARGET = "attrition"
TARGET_VALUES = ("Yes", "No")
LABEL = "attrition_label"
MODEL = "model_name"

# The five workplace survey questions. Their answer columns are prefixed in the dataset.
SURVEY_QUESTIONS = (
    "engagement",
    "satisfaction",
    "work_life_balance_survey",
    "manager_relationship",
    "remote_work_satisfaction",
)
ANSWER_PREFIX = "survey_"

# Ordering columns for finding the latest row in each feed: timestamp, then ID as the tiebreaker.
RECORD_VERSION = ("exported_at", "record_id")
RESPONSE_VERSION = ("submitted_at", "response_id")
PREDICTION_VERSION = ("scored_at", "prediction_id")
FILE_VERSION = ("written_at", "file_id")
EXIT_VERSION = ("recorded_at", "exit_id")

# Columns excluded from model features: the key, the raw and encoded target, and constants.
NON_FEATURES = (KEY, TARGET, LABEL, "employee_count", "standard_hours", "over18")

# A column fails the quality gate when its fraction of missing values exceeds this threshold.
MAX_MISSING_FRACTION = 0.25

# The dashboard's default model, and the workspace whose registry is its source of truth.
DASHBOARD_MODEL = "LogReg"
CENTRAL_WORKSPACE = "corporate"
