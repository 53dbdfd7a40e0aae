"""Line-protocol rendering and parsing."""

from pyspark.sql import functions as F

from metricweave.functions.lineproto import is_skipped_line, parse_lines, render_line
from metricweave.plans.point_queries import upsert_points


def _render(spark, rows):
    df = spark.createDataFrame(rows, "m string, ts bigint, tags map<string,string>, fields map<string,double>")
    return [r[0] for r in df.select(render_line(F.col("m"), F.col("tags"), F.col("fields"), F.col("ts"))).collect()]


def test_render_escapes_and_sorts(spark):
    got = _render(spark, [
        ("cpu_util", 1000, {"id": "a"}, {"util": 42.5}),
        ("cpu_util", 1000, {"id": "a b,c=d"}, {"util": 1.0}),
        ("interface", 2000, {"id": "a"}, {"maxBps": 4000.0}),
        ("interface", 1000, {"id": "a"}, {"maxBps": None}),
        ("m", 5, {"z": "1", "a": "", "b": "2"}, {"y": float("nan"), "x": 1e7}),
    ])
    assert got == [
        "cpu_util,id=a util=42.5 1000",
        "cpu_util,id=a\\ b\\,c\\=d util=1.0 1000",
        "interface,id=a maxBps=4000.0 2000",
        None,
        "m,b=2,z=1 x=1.0E7 5",
    ]


LINES = [
    ("cpu_util,id=a util=42.5 1000", ("cpu_util", {"id": "a"}, {"util": 42.5}, 1000)),
    ("cpu_util,id=a\\ b\\,c\\=d util=1.0 1000", ("cpu_util", {"id": "a b,c=d"}, {"util": 1.0}, 1000)),
    ("cpu_util,id=x util=52.3", ("cpu_util", {"id": "x"}, {"util": 52.3}, None)),
    ("cpu_util,id=x util=5 1000  ", ("cpu_util", {"id": "x"}, {"util": 5.0}, 1000)),
    ('mem,id=a used=42i,pct=1.5,on=T,note="x \\"y\\" z=1,2" -7',
     ("mem", {"id": "a"}, {"used": 42.0, "pct": 1.5}, -7)),
    ("w,city=A,zip=1 temp=30.0 1702310222", ("w", {"city": "A", "zip": "1"}, {"temp": 30.0}, 1702310222)),
    ("cpu_util,id=x 1000", None),
    (",id=x util=1 1000", None),
    ("cpu_util,id=x util=1 1000ms", None),
    ("cpu_util,id=x util= 1000", None),
    ("cpu_util,id= util=1 1000", None),
    ("garbage line", None),
    (" cpu_util,id=x util=1 1000", None),
]


def test_parse_lines(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "i int, line string")
    got = [{"p": r} for r in parse_lines(df).orderBy("i").collect()]
    for (line, expected), row in zip(LINES, got):
        p = row["p"]
        if expected is None:
            assert p["ok"] is False, line
            continue
        assert p["ok"], line
        assert (p["measurement"], p["tags"], p["fields"], p["ts_ms"]) == expected, line


def test_skip_and_precision(spark):
    df = spark.createDataFrame([("",), ("   ",), ("\t",), ("# c",), ("  # c",), ("a x=1 1",)], "line string")
    assert [r[0] for r in df.select(is_skipped_line(F.col("line"))).collect()] == [True] * 5 + [False]
    one = spark.createDataFrame([("a x=1 1702310400216",), ("a x=1 -1500",)], "line string")
    assert [r["ts_ms"] for r in parse_lines(one, "line", "us").collect()] == [1702310400, -2]
    assert [r["ts_ms"] for r in parse_lines(one, "line", "s").collect()][1] == -1500000


def test_upsert_keeps_last_write_per_field(spark):
    parsed = spark.createDataFrame(
        [
            ("f1", 1, True, "m", {"id": "a"}, {"x": 1.0, "y": 1.0}, 10),
            ("f1", 2, True, "m", {"id": "a"}, {"x": 2.0}, 10),
            ("f0", 9, True, "m", {"id": "a"}, {"y": 5.0, "z": 0.0}, 10),
            ("f1", 3, True, "m", {"id": "a"}, {"x": 3.0}, None),
            ("f1", 4, False, None, None, None, None),
        ],
        "file_name string, line_no bigint, ok boolean, measurement string, tags map<string,string>, "
        "fields map<string,double>, ts_ms bigint",
    )
    rows = upsert_points(parsed).collect()
    assert len(rows) == 1
    assert rows[0]["fields"] == {"x": 2.0, "y": 1.0, "z": 0.0}
    assert rows[0]["writes"] == 3


def test_boolean_spellings_are_whole_values(spark):
    lines = ["m,id=a b=true,x=1 5", "m b=True,x=2 5", "m b=f,x=3", "m b=FALSE 5", "m b=tru 5"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "i int, line string")
    got = parse_lines(df).orderBy("i").collect()
    assert [p["ok"] for p in got] == [True, True, True, True, False]
    assert [p["fields"] for p in got[:4]] == [{"x": 1.0}, {"x": 2.0}, {"x": 3.0}, {}]


def test_a_filter_on_parsed_lines_reads_each_line_few_times(spark):
    lines = spark.createDataFrame([("m,id=a x=1 5",), ("no point",)], "line string")
    found = parse_lines(lines).where("ok AND measurement = 'm' AND tags['id'] = 'a' AND fields['x'] = 1 AND ts_ms = 5")
    assert found.count() == 1
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.count("regexp_replace(") < 60
