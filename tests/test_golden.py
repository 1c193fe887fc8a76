"""Hand-written documents through every table, checking each edge the tables define."""

from __future__ import annotations

import datetime as dt

import pytest

from docflat.config import FORMS, SUBMISSIONS
from docflat.operators import forms, submissions, versions
from docflat.sources.exports import with_envelope

from .helpers import collect_sorted, date, lines, oid

# A made-up form exercising every array of the form schema.
FORM = {
    "_id": oid("f1"), "formId": 7, "__v": 0, "isActive": True, "projectOrder": "5",
    "createdAt": date("2024-01-02T03:04:05.678Z"), "modifiedAt": date(1704164645678),
    "expiryDate": date({"$numberLong": "-86400000"}),
    "tags": ["water"], "actions": [], "hooks": [{"on": "save"}],
    "projects": [oid("a1"), oid("a2")], "createDynamicOption": [],
    "getDynamicOption": [
        {"_id": oid("d1"), "dataOrdersMapping": [{"_id": oid("d3"), "fromOrder": "1", "toOrder": "2"}]},
        {"_id": oid("d2"), "dataOrdersMapping": []},
    ],
    "language": [
        {"_id": oid("e1"), "title": "Wells", "question": [
            {"_id": oid("c1"), "order": "1", "min": 0,
             "child": [{"type": "show", "value": "yes", "order": "2.5"}],
             "validation": [{"_id": "required", "error_msg": "Needed"}],
             "answer_option": [{"_id": oid("b1"), "name": "Yes"}, {"_id": "2", "name": "No"}],
             "resource_urls": ["a.png", "b.png"], "weightage": [{"type": "score"}],
             "restrictions": [
                 {"_id": oid("b2"), "type": "sum", "orders": [
                     {"_id": oid("b4"), "order": "2"}, {"_id": oid("b5"), "order": "1.2.3"}]},
                 {"_id": oid("b3"), "orders": []}]},
            {"_id": oid("c2"), "order": "2.5", "child": [],
             "parent": [{"type": "show", "value": "yes", "order": "1"}]}]},
        {"_id": oid("e2"), "title": "Puits", "question": []},
    ],
}

# Two made-up submissions of that form.
SUB_51 = {
    "_id": oid("51"), "formUiniqueId": oid("f1"), "formId": 7,
    "modifiedAt": date("2024-02-01T00:00:00Z"),
    "location": {"accuracy": "4", "lat": 12.5, "lng": "77.25"},
    "references": [{"responseId": oid("52"), "formId": 7}],
    "question": [
        {"_id": oid("61"), "order": "1", "intialAnswer": [{"_id": oid("71"), "value": "no"}],
         "answer": [{"_id": oid("72"), "value": "yes"}, {"_id": oid("73"), "value": "maybe"}]},
        {"_id": oid("62"), "order": "2.5", "answer": [], "nestedAnswer": [{"row": 1}]},
    ],
}
SUB_52 = {"_id": oid("52"), "formUiniqueId": oid("f1"), "formId": 7}


@pytest.fixture(scope="module")
def form_tables(spark):
    current = versions.latest_per_document(with_envelope(lines(spark, [FORM], FORMS.label), FORMS))
    return {k: collect_sorted(v, *[c for c in v.columns if c.endswith("_pos")]) for k, v in forms.form_tables(current).items()}


@pytest.fixture(scope="module")
def submission_tables(spark):
    current = versions.latest_per_document(
        with_envelope(lines(spark, [SUB_51, SUB_52], SUBMISSIONS.label), SUBMISSIONS)
    )
    out = {}
    for k, v in submissions.submission_tables(current).items():
        out[k] = collect_sorted(v, "submission_id", *[c for c in v.columns if c.endswith("_pos")])
    return out


def test_form_row_counts(form_tables):
    counts = {k: len(v) for k, v in form_tables.items()}
    assert counts == {
        "form_meta": 1, "form_language": 2, "form_questions": 2, "form_parent": 2, "form_child": 2,
        "form_validation": 2, "form_answer_option": 3, "form_range_rule": 1, "form_restriction": 3,
        "form_restriction_order": 4, "form_resource_url": 3, "form_weightage": 2,
        "form_get_dynamic_option": 2, "form_get_dynamic_option_mapping": 1, "form_create_dynamic_option": 0,
        "form_projects": 2,
    }


def test_form_header(form_tables):
    meta = form_tables["form_meta"][0]
    assert meta["form_id"] == "f1"
    assert meta["form_version"] == "0"
    assert meta["projectOrder"] is None  # "5" is text where the schema wants an int
    assert meta["createdAt"] == meta["modifiedAt"]
    assert meta["expiryDate"].astimezone(dt.timezone.utc) == dt.datetime(1969, 12, 31, tzinfo=dt.timezone.utc)
    assert meta["actions"] == "[]"
    assert meta["lockConfig"] is None
    assert meta["hooks"] == '["{\\"on\\":\\"save\\"}"]'


def test_question_order_and_placeholders(form_tables):
    qs = form_tables["form_questions"]
    assert [(q["question_id"], q["order"], q["order_raw"]) for q in qs] == [("c1", 1, "1"), ("c2", 2, "2.5")]
    parent = form_tables["form_parent"]
    assert sorted((p["question_id"], p["parent_pos"] is None) for p in parent) == [("c1", True), ("c2", False)]
    options = form_tables["form_answer_option"]
    assert sorted((o["option_id"] or "") for o in options) == ["", "2", "b1"]


def test_restriction_orders_outer_twice(form_tables):
    rows = {(r["restriction_id"], r["order_id"]): r for r in form_tables["form_restriction_order"]}
    assert rows[("b2", "b4")]["order"] == 2
    assert rows[("b2", "b5")]["order"] is None
    assert rows[("b3", None)]["restriction_pos"] == 1 and rows[("b3", None)]["order_pos"] is None
    assert rows[(None, None)]["restriction_pos"] is None


def test_weightage_and_range(form_tables):
    assert sorted(str(w["weightage_json"]) for w in form_tables["form_weightage"]) == ['None', '{"type":"score"}']
    rule = form_tables["form_range_rule"][0]
    assert (rule["question_id"], rule["min"], rule["max"]) == ("c1", 0, None)


def test_dynamic_options(form_tables):
    assert [g["option_id"] for g in form_tables["form_get_dynamic_option"]] == ["d1", "d2"]
    assert [m["mapping_id"] for m in form_tables["form_get_dynamic_option_mapping"]] == ["d3"]
    assert [p["project_id"] for p in form_tables["form_projects"]] == ["a1", "a2"]


def test_submission_row_counts(submission_tables):
    counts = {k: len(v) for k, v in submission_tables.items()}
    assert counts == {
        "submission_meta": 2, "submission_question": 2, "submission_answer": 2,
        "submission_initial_answer": 1, "submission_reference": 1, "submission_location": 2,
    }


def test_submission_values(submission_tables):
    meta = {m["submission_id"]: m for m in submission_tables["submission_meta"]}
    assert meta["51"]["formUniqueId"] == meta["52"]["formUniqueId"] == "f1"
    qs = submission_tables["submission_question"]
    assert [q["order"] for q in qs] == ["1", "2.5"]
    assert qs[1]["nestedAnswer"] == ['{"row":1}']
    loc = {r["submission_id"]: r for r in submission_tables["submission_location"]}
    assert (loc["51"]["accuracy"], loc["51"]["lat"], loc["51"]["lng"]) == ("4", "12.5", "77.25")
    assert loc["52"]["lat"] is None
    assert [a["value"] for a in submission_tables["submission_answer"]] == ["yes", "maybe"]
