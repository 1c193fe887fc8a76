"""Reports on surveyors, skip logic and answer history, and tables for analysts.

Whole tables are recomputed in plain Python from the flat tables.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from docflat.config import SUBMISSIONS
from docflat.operators import forms, history, submissions
from docflat.operators.versions import envelope_lines
from docflat.plans import jobs
from docflat.sources.exports import with_envelope

from .helpers import date, lines, oid


@pytest.fixture(params=["root_tiny", "root_odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_area_coverage(spark, root):
    seen = defaultdict(lambda: (set(), set()))
    for m in jobs.submission_meta(spark, root).collect():
        if m.loginId is not None and m.createdAt is not None:
            day = dt.datetime.fromtimestamp(m.createdAt.timestamp(), dt.timezone.utc).date()
            villages, panchayats = seen[m.loginId, day - dt.timedelta(days=day.weekday())]
            if (m.village or "").strip():
                villages.add((m.gramPanchayat, m.village.strip().lower()))
            if m.gramPanchayat is not None:
                panchayats.add(m.gramPanchayat)
    found = {(r.login_id, r.week): (r.villages, r.gram_panchayats) for r in jobs.surveyor_area_coverage(spark, root).collect()}
    assert found == {k: (len(v), len(p)) for k, (v, p) in seen.items()}


def _distance(a, b):
    la, lb = math.radians(a.lat), math.radians(b.lat)
    turn = math.radians(b.lng - a.lng)
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin(turn / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1.0, h)))


def test_impossible_travel(spark, root):
    meta = {m.submission_id: m for m in jobs.submission_meta(spark, root).collect()}
    places = defaultdict(list)
    for p in jobs.location_quality(spark, root).where("status = 'ok'").collect():
        m = meta[p.submission_id]
        if m.loginId is not None and m.mobileCreatedAt is not None:
            places[m.loginId].append((m.mobileCreatedAt, p.submission_id, p))
    want = {}
    for login, rows in places.items():
        rows.sort(key=lambda r: r[:2])
        for (t0, first, a), (t1, second, b) in zip(rows, rows[1:]):
            km = _distance(a, b)
            if km > 1 and km > 150 * (t1 - t0).total_seconds() / 3600:
                want[second] = (first, login, int((t1 - t0).total_seconds()), pytest.approx(km))
    found = jobs.impossible_travel(spark, root).collect()
    assert {r.submission_id: (r.previous_submission_id, r.login_id, r.seconds, r.distance_km) for r in found} == want
    assert len(found) == len(want)


def _clean(text):
    return None if text is None else text.strip().lower()


def test_skip_logic_violations(spark, root):
    orders, rules = defaultdict(set), defaultdict(list)
    for q in jobs.form_questions(spark, root).where("language_pos = 0 AND question_id IS NOT NULL").collect():
        orders[q.form_id, q.order].add(q.question_id)
    for p in jobs.form_parent(spark, root).where("language_pos = 0 AND question_id IS NOT NULL").collect():
        if _clean(p.type) == "show" and p.value is not None and p.order is not None and orders[p.form_id, p.order]:
            rules[p.form_id, p.question_id].append((orders[p.form_id, p.order], _clean(p.value)))
    given, filled = defaultdict(set), defaultdict(set)
    for a in jobs.submission_answer(spark, root).collect():
        given[a.submission_id] |= {(a.question_id, _clean(t)) for t in (a.value, a.textValue, a.label)}
        if _clean(a.value):
            filled[a.submission_id].add(a.question_id)
    want = set()
    for m in jobs.submission_meta(spark, root).collect():
        for question in filled[m.submission_id]:
            own = rules.get((m.formUniqueId, question))
            if own and not any((c, value) in given[m.submission_id] for controls, value in own for c in controls):
                want.add((m.submission_id, question, m.formUniqueId))
    found = [tuple(r) for r in jobs.skip_logic_violations(spark, root).collect()]
    assert set(found) == want and len(found) == len(want)


def test_answer_changes(spark, root):
    chosen = {}
    for r in envelope_lines(spark, root, SUBMISSIONS).where("valid").collect():
        key, rank = (r.doc_id, r.version), (r.exported_at, r.line_no)
        if key not in chosen or chosen[key][0] < rank:
            chosen[key] = (rank, r.line_no, r.raw_json)
    # Each version's line stands as a submission of its own, so that the answer table reads it.
    rows = [(f"{doc}|{i}", text) for i, ((doc, _), (_, _, text)) in enumerate(chosen.items())]
    texts = defaultdict(lambda: defaultdict(list))
    parsed = submissions.parse_submissions(spark.createDataFrame(rows, "doc_id string, raw_json string"))
    for a in submissions.submission_answer(parsed).collect():
        text = a.textValue if a.value is None else a.value
        if text is not None and a.question_id is not None:
            texts[int(a.submission_id.rsplit("|")[-1])][a.question_id].append(text)
    versions = defaultdict(list)
    for i, (doc, version) in enumerate(chosen):
        versions[doc].append((version is not None, version, i))
    want = {}
    for doc, own in versions.items():
        own.sort(key=lambda v: v[:2] if v[0] else (False,))
        for (_, before, i), (_, after, j) in zip(own, own[1:]):
            for q in texts[i].keys() | texts[j].keys():
                old, new = sorted(texts[i].get(q, [])), sorted(texts[j].get(q, []))
                if old != new:
                    want[doc, after, q] = (before, old, new)
    found = jobs.answer_changes_between_versions(spark, root).collect()
    assert {(r.submission_id, r.to_version, r.question_id): (r.from_version, r.old_values, r.new_values) for r in found} == want
    assert len(found) == len(want)


def test_answer_changes_from_a_version_without_date(spark):
    def doc(value, **dates):
        return {"_id": oid("s"), "question": [{"_id": oid("q"), "answer": [{"value": v} for v in value]}], **dates}

    docs = [doc("ba"), doc("ab", createdAt=date(1000)), doc("a", createdAt=date(2000)), doc("a", createdAt=date(2000))]
    rows = history.answer_changes(with_envelope(lines(spark, docs, SUBMISSIONS.label), SUBMISSIONS).where("valid")).collect()
    assert [(r.old_values, r.new_values) for r in rows] == [(["a", "b"], ["a"])]


def test_deidentified_answers(spark, root):
    encrypted = defaultdict(bool)
    every_version = envelope_lines(spark, root, jobs.FORMS).where("valid")
    for q in forms.form_questions(forms.parse_forms(every_version)).where("question_id IS NOT NULL").collect():
        encrypted[q.form_id, q.question_id] |= bool(q.isEncrypted)
    meta = {m.submission_id: m for m in jobs.submission_meta(spark, root).collect()}
    answers = {(a.submission_id, a.question_pos, a.answer_pos): a for a in jobs.submission_answer(spark, root).collect()}
    found = jobs.deidentified_answers(spark, root, "made up for this test").collect()
    assert len(found) == len(answers)
    names = {}
    for r in found:
        a, m = answers[r.submission_id, r.question_pos, r.answer_pos], meta[r.submission_id]
        assert r.withheld == encrypted.get((m.formUniqueId, a.question_id), True)
        assert (r.label, r.textValue, r.value) == ((None,) * 3 if r.withheld else (a.label, a.textValue, a.value))
        assert names.setdefault(m.loginId, r.surveyor) == r.surveyor and (r.surveyor is None) == (m.loginId is None)
    assert len(set(names.values())) == len(names)
    others = {r.surveyor for r in jobs.deidentified_answers(spark, root, "another secret, also made up").collect()}
    assert others & set(names.values()) <= {None}
