"""Declared schemas of the source tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from staycast.domain import ANSWER_PREFIX, SURVEY_QUESTIONS, RECORD_VERSION, TARGET

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BOOLEAN = BooleanType()
DATE = DateType()
# Feed timestamps are timezone-naive UTC, so weeks and months don't depend on the session time zone.
TIMESTAMP = TimestampNTZType()


def schema_of(*schemas: StructType, **types: DataType) -> StructType:
    """Concatenate the given schemas and append a field for each keyword argument."""
    base_fields = [field for schema in schemas for field in schema]
    return StructType(base_fields + [StructField(name, types[name]) for name in types])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


HR_RECORDS = schema_of(
    record_id=BIGINT,
    exported_at=TIMESTAMP,
    employee_number=BIGINT,
    age=INT,
    attrition=TEXT,
    business_travel=TEXT,
    daily_rate=INT,
    department=TEXT,
    distance_from_home=INT,
    education=INT,
    education_field=TEXT,
    employee_count=INT,
    environment_satisfaction=INT,
    gender=TEXT,
    hourly_rate=INT,
    job_involvement=INT,
    job_level=INT,
    job_role=TEXT,
    job_satisfaction=INT,
    marital_status=TEXT,
    monthly_income=INT,
    monthly_rate=INT,
    num_companies_worked=INT,
    over18=TEXT,
    over_time=TEXT,
    percent_salary_hike=INT,
    performance_rating=INT,
    relationship_satisfaction=INT,
    standard_hours=INT,
    stock_option_level=INT,
    total_working_years=INT,
    training_times_last_year=INT,
    work_life_balance=INT,
    years_at_company=INT,
    years_in_current_role=INT,
    years_since_last_promotion=INT,
    years_with_curr_manager=INT,
)

SURVEY_RESPONSES = schema_of(
    response_id=BIGINT,
    submitted_at=TIMESTAMP,
    employee_number=BIGINT,
    **dict.fromkeys(SURVEY_QUESTIONS, TEXT),
)

# Output schema of the ETL when the input feeds are complete.
DATASET = schema_of(
    drop_fields(HR_RECORDS, *RECORD_VERSION, TARGET),
    **{ANSWER_PREFIX + question: INT for question in SURVEY_QUESTIONS},
    attrition_label=INT,
    overtime_flag=INT,
    income_yearly=DOUBLE,
    tenure_ratio=DOUBLE,
)

TABLES = {
    "hr_records": HR_RECORDS,
    "survey_responses": SURVEY_RESPONSES,
    "file_deliveries": schema_of(
        delivery_id=BIGINT, received_at=TIMESTAMP, hr_csv=TEXT, survey_csv=TEXT
    ),
    "validation_scores": schema_of(
        employee_number=BIGINT, model_name=TEXT, fold=INT, outcome=INT, score=DOUBLE
    ),
    "prediction_log": schema_of(
        prediction_id=BIGINT,
        scored_at=TIMESTAMP,
        employee_number=BIGINT,
        model_name=TEXT,
        proba=DOUBLE,
    ),
    "metric_files": schema_of(
        file_id=BIGINT, written_at=TIMESTAMP, workspace=TEXT, file_name=TEXT, body=TEXT
    ),
    "employee_exits": schema_of(
        exit_id=BIGINT, recorded_at=TIMESTAMP, employee_number=BIGINT, left_on=DATE
    ),
    "saved_models": schema_of(
        model_name=TEXT, kind=TEXT, intercept=DOUBLE, threshold=DOUBLE
    ),
    "model_terms": schema_of(
        term_id=BIGINT,
        model_name=TEXT,
        input_column=TEXT,
        category=TEXT,
        divisor=DOUBLE,
        fill_value=DOUBLE,
        weight=DOUBLE,
    ),
}
