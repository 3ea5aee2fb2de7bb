"""Streaming results match batch results despite late data, duplicates, restarts and replays."""

import pytest

from staycast.streaming import employees, monitors
from staycast.streaming.job import StreamJob
from tests.awkward_tables import write_table

STREAMED_TABLES = {
    employees.stream_latest_survey_answers: ["survey_responses"],
    employees.stream_employee_features: ["hr_records", "survey_responses"],
    employees.stream_score_records: ["hr_records"],
    monitors.stream_department_attrition: ["hr_records"],
    monitors.stream_weekly_survey_quality: ["survey_responses"],
    monitors.stream_weekly_team_alerts: ["prediction_log"],
}


def inject_failure_before_commit(monkeypatch: pytest.MonkeyPatch) -> None:
    """Make streams fail after writing a micro-batch, so that Spark replays it on restart."""
    original_start = StreamJob.start

    def start_with_failure(job: StreamJob, **trigger):
        def store_then_fail(batch_df, batch_id):
            job.store(batch_df, batch_id)
            raise RuntimeError("stopped")

        return original_start(
            StreamJob(job.rows, store_then_fail, job.read, job.folder), **trigger
        )

    monkeypatch.setattr(StreamJob, "start", start_with_failure)


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, small_dir, tmp_path
):
    employees.stream_latest_survey_answers(spark, small_dir, str(tmp_path))
    assert "RocksDB" in (tmp_path / "answers" / "stream" / "offsets" / "0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
