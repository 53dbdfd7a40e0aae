"""A specification alone makes a metric family."""

import pytest

from metricweave.plans.jobs import _utc, metric_family_from_spec_job
from metricweave.plans.point_queries import cpu_points
from metricweave.specs import MetricSpec

CPU_AGAIN = {
    "family": "load", "topic": "cpu_utilization", "message_table": "cpu_messages", "value_columns": ["util"],
    "change_table": "cpu_inventory_changes", "inventory_columns": ["nms_region", "id", "device_id"], "primary_key": ["id"],
    "measurement": "cpu_util", "tags": {"id": "id"}, "fields": {"util": "util"},
}


def test_specification_of_a_known_family_gives_its_points(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    points = metric_family_from_spec_job(spark, folder, CPU_AGAIN).drop("is_gap")
    assert points.columns == cpu_points(spark, folder).columns
    assert sorted(map(str, points.collect())) == sorted(map(str, cpu_points(spark, folder).collect()))


def test_specifications_with_mistakes_are_refused():
    with pytest.raises(ValueError, match="treshold"):
        MetricSpec.from_dict({**CPU_AGAIN, "treshold": 3})
    with pytest.raises(ValueError, match="colour"):
        MetricSpec.from_dict({**CPU_AGAIN, "tags": {"x": "colour"}})


def test_time_offsets_count():
    assert _utc("2026-11-02 01:00+02:00") == _utc("2026-11-01 23:00")
