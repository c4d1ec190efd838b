import json

import pytest

from helpers import assert_same_rows
from tessera.plans import postings as p

CASES = [
    (p.flatten_report, p.FLATTEN_SQL),
    (p.locations_report, p.LOCATIONS_SQL),
    (p.dedup_report, p.DEDUP_SQL),
    (p.company_counts_report, p.COMPANY_COUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_fetch_errors_match_sql(spark, small, odd):
    for root in (small, odd):
        assert_same_rows(p.fetch_errors_report(spark, root), p.FETCH_ERRORS_SQL, root)


def pages(spark, bodies):
    rows = [(i, None, status, body) for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, "page_no long, fetched_at timestamp, http_status int, "
                                       "body string")


def posting(pid, name, locations, company="Acme"):
    item = {"id": pid, "name": name, "type": "Full Time",
            "publication_date": "2024-04-10T18:55:23Z", "locations": locations}
    if company is not None:
        item["company"] = {"name": company}
    return item


def test_location_splits_and_odd_pages(spark):
    # Made-up postings covering zero, one and two commas and missing parts.
    results = [
        posting(1, " Night Stocker", [{"name": "Flexible / Remote"}]),
        posting(2, "Dev", [{"name": "Wesnel, ON"}, {"name": "Zürich, ZH, CH"}]),
        posting(3, "Ingénieur", [], company=None),
        posting(4, "Ops", [{"name": "A,B,C,D"}]),
    ]
    df = pages(spark, [(200, json.dumps({"page": 1, "results": results})),
                       (503, None), (200, None), (200, '{"results": [1,'),
                       (200, '{"page": 2}')])
    flat = {r.position: r for r in p.flatten_postings(df).collect()}
    assert (flat[0].city, flat[0].country, flat[0].job) == ("Flexible / Remote", None, " Night Stocker")
    assert (flat[1].city, flat[1].country) == ("Wesnel", " ON")
    assert (flat[2].city, flat[2].country, flat[2].company) == (None, None, None)
    assert (flat[3].city, flat[3].country) == ("A", "B")
    assert flat[0].publication_date == "2024-04-10"
    locs = {(r.position, r.loc_index): (r.city, r.country) for r in p.posting_locations(df).collect()}
    assert locs[(1, 1)] == ("Zürich", " ZH") and len(locs) == 4
    errors = {r.page_no: r.reason for r in p.fetch_errors(df).collect()}
    assert errors == {1: "http_status", 2: "no_body", 3: "bad_json", 4: "no_results"}


def test_export_keeps_spaces(spark, scratch, small):
    flat = p.flatten_postings(spark.read.parquet(f"{small}/job_pages.parquet"))
    part = p.export_postings(flat, f"{scratch}/jobs.csv", f"{scratch}/bucket/jobs.csv")
    with open(f"{scratch}/bucket/jobs.csv", encoding="utf-8") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ",".join(p.FLAT_COLUMNS)
    assert len(lines) - 1 == flat.count()
    assert part.endswith(".csv")
