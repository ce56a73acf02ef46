import datetime as dt

from shoptrail.plans import serving

METRICS = "source string, event_count bigint, total_revenue double"


def test_kpis_of_empty_table_are_zero(spark):
    row = serving.kpi_figures(spark.createDataFrame([], METRICS)).collect()
    assert [tuple(r) for r in row] == [(0, 0.0, "$0.00", 0)]


def test_kpis_treat_null_and_nan_as_zero(spark):
    metrics = spark.createDataFrame(
        [("web", 2, 1234.5), ("Web", None, float("nan")), (None, 3, None), ("x", 1, 0.005)], METRICS
    )
    row = serving.kpi_figures(metrics).first()
    assert (row.total_events, row.revenue_label, row.total_sources) == (6, "$1234.51", 3)


def test_kpis_without_columns(spark):
    row = serving.kpi_figures(spark.createDataFrame([("web",)], "source string")).first()
    assert tuple(row) == (0, 0.0, "$0.00", 1)


def test_source_checks_round_half_away_from_zero(spark):
    expected = spark.createDataFrame(
        [("partner", 1, 2.675), ("web", 2, 39.98), ("mobile", 1, 59.5), ("kiosk", 1, 1.0), ("nan", 1, 1.0)],
        "source string, expected_count bigint, expected_revenue double",
    )
    metrics = spark.createDataFrame(
        [("partner", 1, 2.675), ("web", 2, 39.981), ("mobile", 2, 59.5), ("nan", 1, float("nan")), ("extra", 9, 9.0)],
        METRICS,
    )
    got = {r.source: r.status for r in serving.source_checks(metrics, expected).collect()}
    assert got == {"partner": "match", "web": "match", "mobile": "mismatch", "kiosk": "missing", "nan": "mismatch"}


def test_coercion_of_text_columns(spark):
    events = spark.createDataFrame([("1", " 7.25 ", "2026-03-02T00:00:00Z"), ("2", "$1", "soon")],
                                   "event_id string, price string, event_time string")
    rows = serving.coerce_event_columns(events).orderBy("event_id").collect()
    assert rows[0].price == 7.25 and rows[0].event_time is not None
    assert rows[1].price is None and rows[1].event_time is None
    metrics = spark.createDataFrame([("a", "12", "3.5"), ("b", "1.5", "x")], "source string, event_count string, total_revenue string")
    got = [tuple(r) for r in serving.coerce_metric_columns(metrics).orderBy("source").collect()]
    assert got == [("a", 12, 3.5), ("b", None, None)]


def test_export_text_formats(spark):
    events = spark.createDataFrame(
        [("1", dt.datetime(2026, 3, 2, 0, 10, 39, tzinfo=dt.timezone.utc)),
         ("2", dt.datetime(2026, 3, 2, 0, 10, 39, 120000, tzinfo=dt.timezone.utc)), ("3", None)],
        "event_id string, event_time timestamp",
    ).selectExpr("event_id", "cast(null as string) user_id", "cast(null as string) event_type",
                 "cast(null as string) product_id", "cast(null as double) price", "event_time",
                 "cast(null as string) source")
    out = serving.shape_event_export(events, dt.datetime(2026, 3, 16, 6, 0, 0, 5, tzinfo=dt.timezone.utc))
    got = sorted((r.event_id, r.event_time, r.loaded_at) for r in out.collect())
    assert got == [
        ("1", "2026-03-02T00:10:39", "2026-03-16T06:00:00.000005+00:00"),
        ("2", "2026-03-02T00:10:39.120000", "2026-03-16T06:00:00.000005+00:00"),
        ("3", None, "2026-03-16T06:00:00.000005+00:00"),
    ]


def test_append_export_skips_empty_and_appends(spark, scratch):
    target = f"{scratch}/warehouse"
    assert serving.append_export(spark.createDataFrame([], METRICS), target) == 0
    shaped = serving.shape_metric_export(spark.createDataFrame([("web", None, None), ("x", 1, float("nan"))], METRICS))
    assert serving.append_export(shaped, target) == 2
    assert serving.append_export(shaped, target) == 2
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 4 and {(r.source, r.event_count) for r in rows} == {("web", 0), ("x", 1)}
