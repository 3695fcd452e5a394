"""Audit log reads, load checks and the health verdict on hand-worked rows."""

import datetime as dt

from tidemart.operators import health

NOON = dt.datetime(2025, 3, 1, 12)


def test_health_verdict(spark):
    def report(*runs, score=99, **options):
        rows = [(f"r{k}", "job", status, None, NOON - dt.timedelta(minutes=since), None, NOON - dt.timedelta(minutes=1))
                for k, (status, since) in enumerate(runs)]
        log = spark.createDataFrame(rows, "run_id string, job_name string, status string, message string, "
                                    "run_start timestamp_ntz, run_end timestamp_ntz, last_updated timestamp_ntz")
        r = health.health_report(log, NOON.isoformat(" "), score, **options).first()
        return r.severity, r.send_report, r.long_running, r.success_rate

    assert report(("Succeeded", 50), ("InProgress", 30)) == ("good", False, 0, 50.0)
    assert report(("Succeeded", 50), ("InProgress", 31)) == ("warning", True, 1, 50.0)
    assert report(("Failed", 5), ("InProgress", 31)) == ("danger", True, 1, 0.0)
    assert report(("Succeeded", 5), score=94)[:2] == ("good", True)
    assert report(("Succeeded", 5), score=95)[:2] == ("good", False)
    assert report(("Succeeded", 5), force=True)[:2] == ("good", True)
    assert report() == ("good", False, 0, None)
