"""Files and person records in one import, on rows made up for the tests."""

import datetime
from types import SimpleNamespace
from rostermill.plans.sources import import_sources

FILES = ("upload_id long, file_name string, media_type string, size_bytes long, uploaded_at timestamp, template_name string, content string")
PEOPLE = ("id string, first_name string, last_name string, name string, title string, email string, email_status string, "
          "organization struct<name:string,industry:string,estimated_num_employees:long,website_url:string>, "
          "phone_numbers array<struct<raw_number:string,type:string>>, search_label string, fetched_at timestamp")
PAIRS = ("id string, lead_a_id string, lead_b_id string, decision string, kept_lead_id string, decided_at timestamp, created_at timestamp, "
         "pair_hash string")


def day(n):
    return datetime.datetime(2026, 2, n)


def test_no_source_can_be_read(spark, scratch):
    assert import_sources(spark, {"broken": lambda: 1 / 0}, SimpleNamespace(), scratch).count() == 0
