"""Metric family specifications.

A family names its bus topic, the value columns carried in the comma-separated
payload after ``ts_ms,id``, the inventory columns of its change feed, the
inventory primary key, the join key that samples use to find their row, its
tables, and the tags and fields of its points. Everything downstream (decode,
enrichment, gaps, points, in batch and as a stream) is driven by a spec, so a new
family needs only a specification, which ``MetricSpec.from_dict`` reads as data.
"""

from __future__ import annotations

from dataclasses import dataclass, field, fields

from pyspark.sql import types as T


@dataclass(frozen=True)
class MetricSpec:
    family: str
    topic: str
    value_columns: tuple[str, ...]
    inventory_columns: tuple[str, ...]
    primary_key: tuple[str, ...]
    join_key: str = "id"
    measurement: str = ""
    message_table: str = ""
    change_table: str = ""
    tags: dict[str, str] = field(default_factory=lambda: {"id": "id"})  # tag: a column of the sample or of the row it met
    fields: dict[str, str] = field(default_factory=dict)  # field: a value column, or max_bps, the peak bit rate of in_bytes and out_bytes
    gap_threshold_s: int = 15

    @classmethod
    def from_dict(cls, data: dict) -> MetricSpec:
        """A family from plain data, such as a JSON file holds; names it doesn't know are refused."""
        unknown = set(data) - {f.name for f in fields(cls)}
        if unknown:
            raise ValueError(f"unknown entries in a family's specification: {sorted(unknown)}")
        spec = cls(**{name: tuple(value) if isinstance(value, list) else value for name, value in data.items()})
        known = {spec.join_key, "max_bps", *spec.value_columns, *spec.inventory_columns}
        missing = {*spec.tags.values(), *spec.fields.values()} - known
        if missing:
            raise ValueError(f"tags or fields of columns that family {spec.family!r} lacks: {sorted(missing)}")
        return spec

    @property
    def has_rates(self) -> bool:
        return "max_bps" in self.fields.values()

    @property
    def min_tokens(self) -> int:
        return 2 + len(self.value_columns)

    def inventory_schema(self) -> T.StructType:
        fields = []
        for name in self.inventory_columns:
            dtype = T.ShortType() if name == "nms_region" else T.StringType()
            fields.append(T.StructField(name, dtype, True))
        return T.StructType(fields)

    def changes_schema(self) -> T.StructType:
        head = [
            T.StructField("seq", T.LongType(), True),
            T.StructField("op", T.StringType(), True),
            T.StructField("commit_ts", T.TimestampType(), True),
        ]
        return T.StructType(head + list(self.inventory_schema().fields))


MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("msg_key", T.BinaryType(), True),
        T.StructField("payload", T.BinaryType(), True),
    ]
)

POINT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

MOVES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField("family", T.StringType(), True),
        T.StructField("moved_ts", T.TimestampType(), True),
        T.StructField("id", T.StringType(), True),
        T.StructField("nms_region", T.ShortType(), True),
        T.StructField("device_id", T.StringType(), True),
    ]
)

CPU = MetricSpec(
    family="cpu",
    topic="cpu_utilization",
    value_columns=("util",),
    inventory_columns=(
        "nms_region",
        "id",
        "device_id",
        "nms_device_name",
        "nms_instance_description",
        "nms_ds0_description",
        "inv_acna",
    ),
    primary_key=("id",),
    measurement="cpu_util",
    message_table="cpu_messages",
    change_table="cpu_inventory_changes",
    fields={"util": "util"},
)

INTERFACE = MetricSpec(
    family="interface",
    topic="interface_total_byte",
    value_columns=("in_bytes", "out_bytes"),
    inventory_columns=(
        "nms_region",
        "id",
        "intf_id",
        "device_id",
        "nms_device_name",
        "nms_instance_description",
        "nms_ds0_description",
        "nms_ds1_description",
        "inv_acna",
    ),
    primary_key=("nms_region", "device_id", "intf_id"),
    measurement="interface",
    message_table="interface_messages",
    change_table="interface_inventory_changes",
    fields={"maxBps": "max_bps"},
)

FAMILIES = {CPU.family: CPU, INTERFACE.family: INTERFACE}
TOPICS = {CPU.topic: CPU, INTERFACE.topic: INTERFACE}


def spec_for(family: str) -> MetricSpec:
    """Look a family up by its exact name; unknown names are refused."""
    try:
        return FAMILIES[family]
    except KeyError:
        raise ValueError(
            f"unknown metric family {family!r}; expected one of {sorted(FAMILIES)}"
        ) from None
