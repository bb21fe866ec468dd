"""Report requests: per-request metrics and statuses, and repeated requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from openorders.plans import requests as rq
from openorders.plans.workbook_jobs import scan_exports_lines
from openorders.sources.tables import read_table

REQUESTS = ("request_id bigint, file_id bigint, account string, as_of date, title string, "
            "requested_at timestamp")


def test_request_statuses_and_repeats(spark, sf001):
    lines, skipped = scan_exports_lines(spark, sf001)
    files = read_table(spark, sf001, "export_files")
    csv_file = files.where(F.lower("file_name").endswith(".csv")).agg(F.min("file_id")).first()[0]
    when = dt.datetime(2026, 7, 1, 9, 0)
    # Made-up requests: an unknown account, an unknown file, and one request made twice.
    requests = spark.createDataFrame([
        (1, csv_file, "zzq99", dt.date(2026, 7, 1), "Check", when),
        (2, 99999, None, dt.date(2026, 7, 1), "Check", when),
        (3, csv_file, None, dt.date(2026, 7, 1), "Check", when),
        (4, csv_file, None, dt.date(2026, 7, 1), "Check", when),
    ], REQUESTS)
    report = rq.run_reports(lines, requests)
    metrics = {r.request_id: r for r in rq.request_metrics(requests, report, files, skipped).collect()}
    assert metrics[1].status == "no_lines" and metrics[1].original_lines == 0
    assert metrics[2].status == "unknown_file"
    assert metrics[3].status == "ok" and metrics[3].kept_lines > 0
    assert all(m.original_lines == m.excluded_lines + m.kept_lines for m in metrics.values())
    cells = rq.request_cells(requests, report)
    three = sorted(tuple(r)[1:] for r in cells.where("request_id = 3").collect())
    four = sorted(tuple(r)[1:] for r in cells.where("request_id = 4").collect())
    assert three == four and three
    assert cells.where("request_id IN (1, 2)").count() == 0
