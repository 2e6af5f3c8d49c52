"""Fetching from the API and landing, with responses made up for the tests; no server is involved."""

from __future__ import annotations

import datetime as dt
import json
import sys
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from strata.sources import api, records

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors can't import a test module
DAY, NEXT = dt.date(2024, 3, 27), dt.date(2024, 3, 28)


class Answers:
    """Answers each page from ``total`` made-up records and notes every request in a file of its own."""

    def __init__(self, folder, total: int, bad=()):
        self.folder, self.total, self.bad = str(folder), total, bad

    def get(self, request):
        first, limit = request["page_offset"], request["page_limit"]
        Path(self.folder, f"{first}-{limit}-{json.dumps(request['params'])}-{dt.datetime.now().timestamp()}").touch()
        if first in self.bad:
            return 502, "<html>"
        data = [{"flight_status": f"s{i}"} for i in range(first, min(first + limit, self.total))]
        return 200, json.dumps({"pagination": {"total": self.total}, "data": data})

    def asked(self):
        return sorted(int(p.name.split("-")[0]) for p in Path(self.folder).iterdir())


@pytest.fixture
def requests(spark):
    rows = [(i, DAY if i < 4 else NEXT, i * 10, 10) for i in range(6)]
    return spark.createDataFrame(rows, "request_id long, ingest_date date, page_offset int, page_limit int")


def test_the_endpoint_is_read_in_page_ranges_up_to_its_total(spark, tmp_path):
    answers = Answers(tmp_path, 95)
    spark.dataSource.register(api.api_format(answers))
    pages = spark.read.format("flights_api").option("limit", 10).option("pages", 3).option("param.dep_iata", "ABC").load()
    rows = pages.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(r["page_offset"] for r in rows) == list(range(0, 95, 10)) and len({r["task"] for r in rows}) == 4
    assert all('{"dep_iata": "ABC"}' in p.name for p in tmp_path.iterdir())
    assert sum(len(json.loads(r["body"])["data"]) for r in rows) == 95


def test_the_last_range_follows_a_growing_total(spark, tmp_path):
    reader = api.api_format(Answers(tmp_path, 25))({}).reader(None)
    reader.limit, reader.pages = 10, 1
    parts = reader.partitions()
    later = api.api_format(Answers(tmp_path, 45))({}).reader(None)
    later.limit = 10
    assert [row[0] for part in parts for row in later.read(part)] == [0, 10, 20, 30, 40]


def _pages(spark, *bodies):
    rows = [(i, i, DAY, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_id long, request_id long, ingest_date date, http_status int, body string")
