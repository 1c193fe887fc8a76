"""Form checks, version history and incremental state, recomputed in plain Python."""

from __future__ import annotations

import re

import pandas as pd
import pytest

from docflat.config import FORMS
from docflat.operators import forms as form_ops
from docflat.plans import jobs
from docflat.sources.exports import read_export, with_envelope

from .test_reports import nn, rows


@pytest.fixture(scope="module", params=["root_small", "root_odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def t(spark, root):
    names = ["submission_meta", "submission_answer", "submission_question", "submission_reference", "form_questions",
             "form_validation", "form_answer_option", "form_range_rule", "form_language", "form_meta"]
    out = {n: getattr(jobs, n)(spark, root).toPandas() for n in names}
    out["answers"] = out["submission_answer"].merge(
        out["submission_meta"][["submission_id", "formUniqueId"]], on="submission_id", how="left"
    )
    out["form_ids"] = set(out["form_meta"].form_id)
    q0 = out["form_questions"]
    q0 = q0[(q0.language_pos == 0) & q0.question_id.notna()].sort_values("question_pos")
    out["defining"] = q0.drop_duplicates(["form_id", "question_id"])
    return out


def same(got, want):
    assert sorted(map(str, got)) == sorted(map(str, want))


def blank(v):
    return nn(v) is None or v.strip(" ") == ""


def test_orphan_submissions(spark, root, t):
    m = t["submission_meta"]
    want = [(r.submission_id, nn(r.formUniqueId), nn(r.formId)) for r in m.itertuples() if r.formUniqueId not in t["form_ids"]]
    got = jobs.orphan_submissions(spark, root).toPandas()
    same(rows(got, ["submission_id", "form_unique_id", "form_number"]), want)


def test_unknown_questions(spark, root, t):
    defined = set(zip(t["form_questions"].form_id, t["form_questions"].question_id))
    want = [(r.submission_id, r.question_pos, nn(r.question_id), r.formUniqueId)
            for r in t["submission_question"].itertuples()
            if r.formUniqueId in t["form_ids"] and (r.formUniqueId, r.question_id) not in defined]
    got = jobs.unknown_questions(spark, root).toPandas()
    same(rows(got, ["submission_id", "question_pos", "question_id", "form_unique_id"]), want)


def test_required_question_missing(spark, root, t):
    v = t["form_validation"]
    req = v[(v.language_pos == 0) & (v.validation_id == "required") & v.question_id.notna()]
    required = req.groupby("form_id").question_id.apply(set).to_dict()
    a = t["answers"]
    answered = {(r.submission_id, r.question_id) for r in a.itertuples() if not blank(r.value)}
    want = [(s.submission_id, q, s.formUniqueId) for s in t["submission_meta"].itertuples()
            for q in required.get(s.formUniqueId, ()) if (s.submission_id, q) not in answered]
    got = jobs.required_question_missing(spark, root).toPandas()
    same(rows(got, ["submission_id", "question_id", "form_unique_id"]), want)


def test_submission_completeness(spark, root, t):
    base = t["defining"].groupby("form_id").question_id.apply(set).to_dict()
    a = t["answers"]
    answered = a[a.value.apply(lambda v: not blank(v))].groupby("submission_id").question_id.apply(set).to_dict()
    want = []
    for s in t["submission_meta"].itertuples():
        if s.formUniqueId in t["form_ids"]:
            qs = base.get(s.formUniqueId, set())
            n = len(qs & answered.get(s.submission_id, set()))
            want.append((s.submission_id, len(qs), n, n / len(qs) if qs else None))
        else:
            want.append((s.submission_id, None, 0, None))
    got = jobs.submission_completeness(spark, root).toPandas()
    got_rows = [(r.submission_id, nn(r.form_questions), r.answered, None if nn(r.completeness) is None else round(r.completeness, 12))
                for r in got.itertuples()]
    want = [(a, None if b is None else int(b), c, None if d is None else round(d, 12)) for a, b, c, d in want]
    same([(a, None if b is None else int(b), c, d) for a, b, c, d in got_rows], want)


def parses(v):
    return v is not None and re.fullmatch(r"[+-]?\d+(\.\d+)?", v.strip(" ")) is not None


def test_number_range_violations(spark, root, t):
    d = t["defining"]
    rr = t["form_range_rule"]
    rr0 = rr[rr.language_pos == 0].set_index(["form_id", "question_pos"])
    rules = {}
    for r in d[d.input_type == "number"].itertuples():
        lo = hi = None
        if (r.form_id, r.question_pos) in rr0.index:
            b = rr0.loc[(r.form_id, r.question_pos)]
            lo, hi = nn(b["min"]), nn(b["max"])
        rules[(r.form_id, r.question_id)] = (lo, hi)
    want = []
    for r in t["answers"].itertuples():
        if (r.formUniqueId, r.question_id) not in rules or nn(r.value) is None:
            continue
        lo, hi = rules[(r.formUniqueId, r.question_id)]
        if not parses(r.value):
            reason = "not_a_number"
        elif lo is not None and float(r.value.strip(" ")) < lo:
            reason = "below_min"
        elif hi is not None and float(r.value.strip(" ")) > hi:
            reason = "above_max"
        else:
            continue
        want.append((r.submission_id, r.question_pos, r.answer_pos, r.question_id, r.value, reason))
    got = jobs.number_range_violations(spark, root).toPandas()
    same(rows(got, ["submission_id", "question_pos", "answer_pos", "question_id", "value", "reason"]), want)


def test_pattern_violations(spark, root, t):
    d = t["defining"]
    rr = t["form_range_rule"]
    pat = {(r.form_id, r.question_pos): r.pattern for r in rr[(rr.language_pos == 0) & rr.pattern.notna()].itertuples()}
    rules = {(r.form_id, r.question_id): pat[(r.form_id, r.question_pos)] for r in d.itertuples() if (r.form_id, r.question_pos) in pat}
    want = []
    for r in t["answers"].itertuples():
        p = rules.get((r.formUniqueId, r.question_id))
        if p is not None and nn(r.value) is not None and re.fullmatch(p, r.value) is None:
            want.append((r.submission_id, r.question_pos, r.answer_pos, r.question_id, r.value, p))
    got = jobs.pattern_violations(spark, root).toPandas()
    same(rows(got, ["submission_id", "question_pos", "answer_pos", "question_id", "value", "pattern"]), want)


def test_choice_value_violations(spark, root, t):
    d = t["defining"]
    choice = d[d.input_type.isin(["radio", "checkbox", "dropdown"])]
    o = t["form_answer_option"]
    o0 = o[(o.language_pos == 0) & o.shortKey.notna()]
    offered = o0.groupby(["form_id", "question_pos"]).shortKey.apply(set).to_dict()
    rules = {(r.form_id, r.question_id): offered.get((r.form_id, r.question_pos), set()) for r in choice.itertuples()}
    want = []
    for r in t["answers"].itertuples():
        keys = rules.get((r.formUniqueId, r.question_id))
        if keys is None:
            continue
        if nn(r.value) is None or r.value.strip(" ") not in keys:
            want.append((r.submission_id, r.question_pos, r.answer_pos, r.question_id, nn(r.value)))
    got = jobs.choice_value_violations(spark, root).toPandas()
    same(rows(got, ["submission_id", "question_pos", "answer_pos", "question_id", "value"]), want)


def test_translation_coverage(spark, root, t):
    q = t["form_questions"]
    q = q[q.question_id.notna()]
    ids = q.groupby(["form_id", "language_pos"]).question_id.apply(set).to_dict()
    want = []
    for r in t["form_language"].itertuples():
        if r.language_pos == 0:
            continue
        base, present = ids.get((r.form_id, 0), set()), ids.get((r.form_id, r.language_pos), set())
        m = len(base & present)
        want.append((r.form_id, r.language_pos, nn(r.language_title), len(base), m, len(base) - m, len(present) - m))
    got = jobs.translation_coverage(spark, root).toPandas()
    same(rows(got, ["form_id", "language_pos", "language_title", "base", "matched", "missing", "extra"]), want)


def test_orphan_references(spark, root, t):
    lines = jobs.scan_submissions(spark, root).toPandas()
    env = jobs.raw_envelope(spark, root).where("collection = 'clientformdatas'").toPandas()
    env = env.merge(lines[["line_no"]], on="line_no")
    env = env[env.source.str.strip(" ").str.lower() == "fieldsurvey-clientformdatas"]
    valid_ids = {d for d in env.doc_id if nn(d) is not None and d != ""}
    want = [(r.submission_id, r.reference_pos, nn(r.responseId)) for r in t["submission_reference"].itertuples()
            if nn(r.responseId) is None or r.responseId not in valid_ids]
    got = jobs.orphan_references(spark, root).toPandas()
    same(rows(got, ["submission_id", "reference_pos", "response_id"]), want)


def test_version_history_and_asof(spark, root, t):
    hist = jobs.form_version_history(spark, root).toPandas()
    for form, g in hist.groupby("form_id"):
        g = g.sort_values("valid_from")
        assert list(g.valid_to.iloc[:-1]) == list(g.valid_from.iloc[1:])
        assert pd.isna(g.valid_to.iloc[-1])
    asof = jobs.submission_form_version_asof(spark, root).toPandas()
    by_form = {f: g.sort_values("valid_from") for f, g in hist.groupby("form_id")}
    m = t["submission_meta"]
    want = []
    for r in m.itertuples():
        hit = None
        if nn(r.createdAt) is not None and r.formUniqueId in by_form:
            g = by_form[r.formUniqueId]
            g = g[g.valid_from <= r.createdAt]
            if len(g):
                hit = g.iloc[-1]
        want.append((r.submission_id, nn(r.formUniqueId), nn(r.createdAt),
                     None if hit is None else hit.valid_from, None if hit is None else int(hit.line_no)))
    same(rows(asof, ["submission_id", "form_unique_id", "created_at", "form_valid_from", "form_line_no"]), want)


def test_incremental_changes_and_reconcile(spark, root):
    state = jobs.read_load_state(spark, root).toPandas()
    cur = pd.concat([jobs.current_forms(spark, root).toPandas().assign(collection="forms"),
                     jobs.current_submissions(spark, root).toPandas().assign(collection="clientformdatas")])
    loaded = dict(zip(state.doc_id, state.loaded_version))

    def later(a, b):
        return nn(a) is not None and (pd.isna(b) or a > b)

    want = [(r.collection, r.doc_id, r.version, loaded.get(r.doc_id), r.line_no) for r in cur.itertuples()
            if r.doc_id not in loaded or later(r.version, loaded[r.doc_id])]
    got = jobs.incremental_changes(spark, root).toPandas()
    assert len(got) == len(want)
    assert set(got.doc_id) == {w[1] for w in want}
    rec = jobs.reconcile_load_state(spark, root).toPandas().set_index("doc_id")
    cur_by = cur.set_index("doc_id")
    for d in set(cur.doc_id) | set(state.doc_id):
        if d not in loaded:
            expect = "never_loaded"
        elif d not in cur_by.index:
            expect = "gone"
        elif later(cur_by.loc[d, "version"], loaded[d]):
            expect = "behind"
        elif later(loaded[d], cur_by.loc[d, "version"]):
            expect = "ahead"
        else:
            expect = "same"
        assert rec.loc[d, "status"] == expect, d


def test_form_question_changes(spark, root):
    lines = with_envelope(read_export(spark, root, FORMS), FORMS).where("valid AND version IS NOT NULL").toPandas()
    lines = lines.sort_values(["exported_at", "line_no"]).groupby(["doc_id", "version"]).tail(1)
    lines = lines.reset_index(drop=True)
    lines["key"] = [f"v{i}" for i in range(len(lines))]
    key_of = {(r.doc_id, r.version): r.key for r in lines.itertuples()}
    parsed = form_ops.form_questions(form_ops.parse_forms(
        spark.createDataFrame(lines[["key", "raw_json"]].rename(columns={"key": "doc_id"}))))
    q = parsed.where("language_pos = 0 AND question_id IS NOT NULL").toPandas().sort_values("question_pos")
    q = q.drop_duplicates(["form_id", "question_id"])
    labels = {k: dict(zip(g.question_id, g.label)) for k, g in q.groupby("form_id")}
    want = []
    for doc, g in lines.groupby("doc_id"):
        vs = sorted(g.version)
        for prev, cur in zip(vs, vs[1:]):
            a = labels.get(key_of[(doc, prev)], {})
            b = labels.get(key_of[(doc, cur)], {})
            for qid in set(a) | set(b):
                if qid not in a:
                    want.append((doc, cur, prev, "added", qid, None, nn(b[qid])))
                elif qid not in b:
                    want.append((doc, cur, prev, "removed", qid, nn(a[qid]), None))
                elif nn(a[qid]) != nn(b[qid]):
                    want.append((doc, cur, prev, "relabelled", qid, nn(a[qid]), nn(b[qid])))
    got = jobs.form_question_changes(spark, root).toPandas()
    cols = ["form_id", "valid_from", "previous_version", "change", "question_id", "old_label", "new_label"]
    same(rows(got, cols), want)
