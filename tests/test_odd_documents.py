"""Documents with odd elements, text after the object, and odd dates (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from docflat.config import FORMS, SUBMISSIONS
from docflat.functions import columns as C
from docflat.operators import forms, history, submissions
from docflat.operators.exchange import utc_iso
from docflat.operators.versions import latest_per_document
from docflat.sources.documents import parsed_lines
from docflat.sources.exports import with_envelope


def lines(spark, collection, *texts):
    at = dt.datetime(2024, 1, 2)
    rows = [(i, 0, at, collection.label, t if isinstance(t, str) else json.dumps(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_no long, batch_no int, exported_at timestamp, source string, raw_json string")


def current(spark, collection, *texts):
    return latest_per_document(with_envelope(lines(spark, collection, *texts), collection))


ANSWER = {"_id": {"$oid": "a1"}, "value": "yes"}
SUBMISSION = {
    "_id": {"$oid": "s1"}, "createdAt": {"$date": 0}, "timeTaken": 5,
    "question": [{"_id": {"$oid": "q1"}, "answer": [ANSWER, 7, ANSWER]}, "x", None, {"_id": {"$oid": "q2"}, "answer": [ANSWER]}],
    "references": [{"responseId": {"$oid": "r1"}}, []],
}
FORM = {
    "_id": {"$oid": "f1"}, "createdAt": {"$date": 0}, "projects": [{"$oid": "p1"}, 3],
    "language": [{"question": [{"label": "one", "answer_option": [{"_id": "o1"}, "bad", {"_id": {"$oid": 5}}]}, 1]}, "bad"],
}


def test_good_elements_beside_odd_ones_stay(spark):
    docs = current(spark, SUBMISSIONS, SUBMISSION)
    questions = submissions.submission_table(docs, "submission_question").collect()
    assert sorted(r.question_pos for r in questions) == [0, 1, 2, 3]
    answers = submissions.submission_table(docs, "submission_answer").collect()
    assert sorted((r.question_pos, r.answer_pos, r.value) for r in answers if r.value) == [(0, 0, "yes"), (0, 2, "yes"), (3, 0, "yes")]
    assert submissions.submission_table(docs, "submission_reference").count() == 2
    form = current(spark, FORMS, FORM)
    assert forms.form_table(form, "form_projects").count() == 2
    assert forms.form_table(form, "form_language").count() == 2
    options = forms.form_table(form, "form_answer_option").collect()
    assert len(options) == 4


def test_parsed_lines_can_be_written(spark, tmp_path):
    for collection, doc in ((FORMS, FORM), (SUBMISSIONS, SUBMISSION)):
        out = str(tmp_path / collection.code)
        parsed_lines(with_envelope(lines(spark, collection, doc), collection), collection).write.parquet(out)
        assert spark.read.parquet(out).count() == 1


def test_forms_without_a_language_have_no_questions(spark):
    found = with_envelope(lines(spark, FORMS, FORM | {"language": []}), FORMS).where("valid")
    assert [r.questions for r in history.form_version_history(found).collect()] == [0]


def test_dates_need_a_day_and_keep_distant_years(spark):
    values = ["10:00:00", "2024-03-05", "2024-03-05T10:00:00+05:30", 253402300800000]
    rows = spark.createDataFrame([(json.dumps({"d": {"$date": v}}),) for v in values], "t string")
    date = F.unix_millis(C.date_value(F.from_json("t", "d struct<`$date`: variant>")["d"]))
    assert [r[0] for r in rows.select(date).collect()] == [None, 1709596800000, 1709613000000, 253402300800000]


def test_utc_text_through_a_clock_change(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = spark.range(1).select(utc_iso(F.timestamp_millis(F.lit(1730615400000)))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert text == "2024-11-03T06:30:00.000Z"
