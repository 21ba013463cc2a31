import json
import os
import tempfile

import pytest

from tenantlens.plans.crm import land_crm_pages, landing_summary
from tenantlens.sources.paged import page_ranges, read_paged_records
from tenantlens.sources.tables import SCHEMAS

# Made-up CRM customer records for the test; one has only the required fields,
# one has Japanese text, a repeated custom-field name and a zero number.
CUSTOMERS = [
    {"id": 1, "name": "Acme", "createdAt": "2024-01-01T09:00:00+09:00", "updatedAt": "2024-01-02T09:00:00+09:00"},
    {"id": 2, "name": "株式会社テスト ", "address": "東京", "employee": 12, "closingMonth": 3,
     "createdAt": "2024-02-01T09:00:00+09:00", "updatedAt": "2024-02-01T09:00:00+09:00", "capital": 0,
     "ownerRole": "", "customerCustoms": [{"name": "[業種] ", "value": "製造"}, {"name": "[業種] ", "number": 0}]},
    {"id": 3, "name": "Line\r\nBreak", "createdAt": "2024-03-01T00:00:00Z", "updatedAt": "2024-03-01T00:00:00Z",
     "customerCustoms": []},
]


def archive(pages: dict[int, dict]) -> str:
    root = tempfile.mkdtemp(prefix="pages-")
    for page, body in pages.items():
        with open(os.path.join(root, f"page-{page}.json"), "w", encoding="utf-8") as handle:
            json.dump(body, handle, ensure_ascii=False)
    return root


def test_page_ranges_cover_every_page_once():
    assert [(r.first, r.last) for r in page_ranges(0, 100, 4)] == [(1, 1)]
    assert [(r.first, r.last) for r in page_ranges(100, 100, 4)] == [(1, 1)]
    assert [(r.first, r.last) for r in page_ranges(901, 100, 4)] == [(1, 4), (5, 8), (9, 10)]


def test_paged_records_parse_with_declared_schema(spark):
    root = archive({1: {"totalCount": 3, "data": CUSTOMERS[:2]}, 2: {"totalCount": 3, "data": CUSTOMERS[2:]}})
    df = read_paged_records(spark, SCHEMAS["crm_customers"], fetcher="archive",
                            pathTemplate=f"{root}/page-{{page}}.json", pageSize=2, pagesPerTask=1)
    assert df.rdd.getNumPartitions() == 2
    rows = {r.id: r for r in df.collect()}
    assert sorted(rows) == [1, 2, 3]
    assert rows[1].page == 1 and rows[3].page == 2
    assert rows[1].address is None and rows[1].customerCustoms is None
    assert rows[2].name == "株式会社テスト " and rows[2].capital == 0 and rows[2].ownerRole == ""
    assert [c.name for c in rows[2].customerCustoms] == ["[業種] ", "[業種] "]
    assert rows[3].name == "Line\r\nBreak" and rows[3].customerCustoms == []


def test_missing_page_fails_the_read(spark):
    root = archive({1: {"totalCount": 3, "data": CUSTOMERS[:2]}})
    df = read_paged_records(spark, SCHEMAS["crm_customers"], fetcher="archive",
                            pathTemplate=f"{root}/page-{{page}}.json", pageSize=2, pagesPerTask=1)
    with pytest.raises(Exception, match="no archived response"):
        df.collect()


def test_response_without_records_fails(spark):
    root = archive({1: {"totalCount": 1, "items": CUSTOMERS[:1]}})
    df = read_paged_records(spark, SCHEMAS["crm_customers"], fetcher="archive",
                            pathTemplate=f"{root}/page-{{page}}.json", pageSize=2)
    with pytest.raises(Exception, match="no 'data'"):
        df.collect()


def test_empty_service_lands_an_empty_table(spark):
    root = archive({1: {"totalCount": 0, "customers": []}})
    out = os.path.join(tempfile.mkdtemp(prefix="landed-"), "customers")
    landed = land_crm_pages(spark, "customers", out, fetcher="archive", pathTemplate=f"{root}/page-{{page}}.json")
    assert landed.count() == 0
    summary = landing_summary({"customers": landed}).collect()[0]
    assert (summary.records, summary.distinct_ids) == (0, 0)


def test_landing_keeps_repeated_deal_versions(spark):
    deal = {"id": 7, "name": "Deal", "phase": {"id": 1, "name": "Lead"}, "createdAt": "2024-01-01T00:00:00Z",
            "updatedAt": "2024-01-01T00:00:00Z", "amount": 100}
    newer = dict(deal, updatedAt="2024-02-01T00:00:00Z", amount=150,
                 phaseStayDays=[{"name": "Lead", "stayDays": 31}])
    root = archive({1: {"totalCount": 2, "deals": [deal]}, 2: {"totalCount": 2, "deals": [newer]}})
    out = os.path.join(tempfile.mkdtemp(prefix="landed-"), "deals")
    landed = land_crm_pages(spark, "deals", out, fetcher="archive", pathTemplate=f"{root}/page-{{page}}.json",
                            pageSize=1, pagesPerTask=2)
    assert sorted(r.amount for r in landed.collect()) == [100, 150]
    summary = landing_summary({"deals": landed}).collect()[0]
    assert (summary.pages, summary.records, summary.distinct_ids) == (2, 2, 1)


def test_http_fetcher_fails_after_its_retries_without_a_server():
    from tenantlens.sources.paged import HttpPageFetcher, PageFetchError
    # Nothing listens on this made-up local address; the fetch must fail, not hang.
    fetcher = HttpPageFetcher("http://127.0.0.1:9/crm/customers", timeout=1.0, retries=2)
    with pytest.raises(PageFetchError, match="page 1"):
        fetcher.fetch(1, 100)
