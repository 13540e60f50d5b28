"""Small hand-built platform tables for tests.

``frame(spark, table, rows)`` builds a DataFrame with the table's declared
schema from dicts; columns a row leaves out are NULL.
"""

from __future__ import annotations

from castlytics.sources.schema import SCHEMAS


def frame(spark, table: str, rows: list[dict]):
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def one_experiment(spark, metric: str, control: list[float], treatment: list[float],
                   experiment_id: int = 1):
    """An experiment with one user per value and one event per user carrying that value."""
    import datetime as dt

    exp = frame(spark, "ab_experiments", [{
        "experiment_id": experiment_id, "experiment_name": "test_experiment",
        "primary_metric": metric, "start_date": dt.date(2025, 1, 1), "status": "running",
        "traffic_pct": 50.0}])
    t0 = dt.datetime(2025, 1, 2, 12, 0)
    asg, ev = [], []
    for i, (variant, value) in enumerate([("control", v) for v in control]
                                         + [("treatment", v) for v in treatment], start=1):
        asg.append({"assignment_id": i, "experiment_id": experiment_id, "user_id": i,
                    "variant": variant, "assigned_at": t0})
        ev.append({"event_id": i, "experiment_id": experiment_id, "user_id": i,
                   "event_type": metric, "event_value": float(value), "event_timestamp": t0})
    return exp, frame(spark, "ab_assignments", asg), frame(spark, "ab_events", ev)
