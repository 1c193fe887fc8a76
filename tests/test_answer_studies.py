"""Codebook, choice lists, associations, drift, the quality report and erasure against plain Python."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict

import pytest
from docflat.operators.schema_drift import declared_paths
from docflat.functions.schemas import FORM_DDL, SUBMISSION_DDL
from docflat.plans import erasure, jobs, loads
from docflat.sources.exports import envelope_lines

from .helpers import oid


class Tables:
    def __init__(self, spark, root):
        self.spark, self.root, self.found = spark, root, {}

    def __getattr__(self, name):
        if name not in self.found:
            self.found[name] = getattr(jobs, name)(self.spark, self.root).collect()
        return self.found[name]


@pytest.fixture(scope="module", params=["root_tiny", "root_odd"])
def t(request, spark):
    return Tables(spark, request.getfixturevalue(request.param))


def text(value):
    """A value without white space around it; nothing if it is blank."""
    return (value or "").strip(" \t\n\x0b\f\r") or None


def answers(t):
    """(form, question, submission, login, value) of every answer with a value."""
    meta = {r.submission_id: r for r in t.submission_meta}
    for a in t.submission_answer:
        if text(a.value) and a.question_id:
            m = meta[a.submission_id]
            yield m.formUniqueId, a.question_id, a.submission_id, m.loginId, text(a.value)


def input_types(t):
    """The type of every question id: that of its first place in the first language."""
    found = {}
    for q in sorted((q for q in t.form_questions if q.language_pos == 0 and q.question_id), key=lambda q: q.question_pos):
        found.setdefault((q.form_id, q.question_id), q.input_type)
    return found


def close(a, b):
    return a is None and b is None or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_form_codebook(t):
    given, forms = defaultdict(list), Counter(r.formUniqueId for r in t.submission_meta)
    for form, question, submission, _, value in answers(t):
        given[form, question].append((submission, value))
    options = defaultdict(list)
    for o in t.form_answer_option:
        if o.language_pos == 0 and o.option_pos is not None:
            options[o.form_id, o.question_pos].append((o.option_pos, o.shortKey, o["name"]))
    first = {(q.form_id, q.question_pos): q for q in t.form_questions if q.language_pos == 0}
    found = t.form_codebook
    assert len(found) == len(first)
    for r in found:
        q = first[r.form_id, r.question_pos]
        own = given[r.form_id, r.question_id]
        values = Counter(v for _, v in own)
        numbers = sorted(float(v) for _, v in own if re.fullmatch(r"[+-]?\d+(\.\d+)?", v, re.ASCII))
        assert (r.question_id, r.label, r.input_type, r.submissions) == (q.question_id, q.label, q.input_type, forms[r.form_id])
        assert (r.answered, r.distinct_values, r.numbers) == (len({s for s, _ in own}), len(values), len(numbers))
        if numbers:
            expected = numbers[0], numbers[-1], sum(numbers) / len(numbers), numbers[math.ceil(len(numbers) / 2) - 1]
            assert all(map(close, (r.min_number, r.max_number, r.mean_number, r.median_number), expected))
        else:
            assert (r.min_number, r.max_number, r.mean_number, r.median_number) == (None,) * 4
        assert [tuple(c) for c in r.choices] == [(k, n, values[k] if r.question_id else 0) for _, k, n in sorted(options[r.form_id, r.question_pos], key=lambda o: o[0])]


def whole(order):
    found = re.fullmatch(r"\s*([+-]?\d+)(\.\d+)?\s*", order or "", re.ASCII)
    return int(found[1]) if found else None


def test_dynamic_choice_lists(t):
    source = {(s.form_id, s.option_pos): s.formId for s in t.form_get_dynamic_option}
    number = {r.submission_id: r.formId for r in t.submission_meta}
    order = {(q.submission_id, q.question_pos): whole(q.order) for q in t.submission_question}
    given = defaultdict(set)
    for a in t.submission_answer:
        value = text(a.value if a.value is not None else a.textValue)
        if value:
            given[number[a.submission_id], order[a.submission_id, a.question_pos]].add((value, a.submission_id))
    expected = {}
    for m in t.form_get_dynamic_option_mapping:
        form, wanted = source[m.form_id, m.option_pos], whole(m.fromOrder)
        if form is not None and wanted is not None:
            for value, n in Counter(v for v, _ in given[form, wanted]).items():
                expected[m.form_id, m.option_pos, m.mapping_pos, value] = (form, m.toOrder, n)
    found = {(r.form_id, r.option_pos, r.mapping_pos, r.value): (r.source_form, r.to_order, r.submissions) for r in t.dynamic_choice_lists}
    assert found == expected and len(found) == len(t.dynamic_choice_lists)


def test_surveyor_answer_deviation(t):
    types, counts = input_types(t), defaultdict(Counter)
    for form, question, _, login, value in answers(t):
        if types.get((form, question)) in ("radio", "checkbox", "dropdown"):
            counts[form, question][login, value] += 1
    expected = {}
    for (form, question), table in counts.items():
        for login in {login for login, _ in table if login}:
            own, rest = Counter(), Counter()
            for (who, value), n in table.items():
                (own if who == login else rest)[value] += n
            if rest:
                shares = [abs(own[v] / own.total() - rest[v] / rest.total()) for v in own | rest]
                expected[form, question, login] = (own.total(), rest.total(), sum(shares) / 2)
    found = {(r.form_unique_id, r.question_id, r.login_id): (r.answers, r.other_answers, r.distance) for r in t.surveyor_answer_deviation}
    assert found.keys() == expected.keys()
    assert all(f[:2] == expected[k][:2] and close(f[2], expected[k][2]) for k, f in found.items())


def test_question_associations(t):
    single = {(q.form_id, q.question_id) for q in t.form_questions if q.language_pos == 0 and q.question_id and q.input_type in ("radio", "dropdown")}
    given = defaultdict(set)
    for form, question, submission, _, value in answers(t):
        if (form, question) in single:
            given[form, submission, question].add(value)
    choices = defaultdict(dict)
    for (form, submission, question), values in given.items():
        if len(values) == 1:
            choices[form, submission][question] = min(values)
    tables_ = defaultdict(Counter)
    for (form, _), own in choices.items():
        for a in own:
            for b in own:
                if a < b:
                    tables_[form, a, b][own[a], own[b]] += 1
    found = {(r.form_id, r.question_a, r.question_b): r for r in t.question_associations}
    assert found.keys() == tables_.keys()
    for key, cells in tables_.items():
        rows, columns, n = Counter(), Counter(), cells.total()
        for (r, c), count in cells.items():
            rows[r] += count
            columns[c] += count
        chi = sum((cells[r, c] - rows[r] * columns[c] / n) ** 2 / (rows[r] * columns[c] / n) for r in rows for c in columns)
        least = min(len(rows), len(columns))
        assert found[key].submissions == n
        expected = math.sqrt(chi / (n * (least - 1))) if least > 1 else None
        assert close(found[key].association, expected)


def test_schema_drift(t):
    expected = defaultdict(lambda: (set(), []))
    for c in jobs.COLLECTIONS:
        for r in envelope_lines(t.spark, t.root, c).where("valid").collect():

            def walk(path, value):
                kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal"}[type(value)]
                if path:
                    expected[c.name, path, kind][0].add(r.doc_id)
                    expected[c.name, path, kind][1].append(r.exported_at)
                for key, child in value.items() if isinstance(value, dict) else []:
                    walk(f"{path}.{key}" if path else key, child)
                for child in value if isinstance(value, list) else []:
                    walk(f"{path}[]", child)

            walk("", json.loads(r.raw_json, strict=False))
    found = {(r.collection, r.path, r.json_type): (r.documents, r.first_exported_at, r.last_exported_at) for r in t.schema_drift}
    assert found == {k: (len(ids), min(times), max(times)) for k, (ids, times) in expected.items()}
    assert len(found) == len(t.schema_drift)


def test_declared_paths():
    forms, submissions = declared_paths(FORM_DDL), declared_paths(SUBMISSION_DDL)
    assert {"language[].question[].min", "language[].question[].answer_option[]._id.$oid", "createdAt.$date.$numberLong", "_id.$oid"} <= forms
    assert {"_id", "_id.$oid", "question[].intialAnswer[].value", "formUiniqueId.$oid"} <= submissions
    assert "formUniqueId" not in submissions and "language[].question[].min.x" not in forms


def test_submission_quality_report(t):
    form = {r.submission_id: r.formUniqueId for r in t.submission_meta}
    groups, findings = Counter(form.values()), Counter()
    for name in jobs.CHECKS:
        for r in getattr(t, name):
            if name != "location_quality" or r.status != "ok":
                findings[r.submission_id, name] += 1
                findings[r.submission_id, "any"] += 1
    expected = {(g, name): [n, 0, 0] for g, n in groups.items() for name in [*jobs.CHECKS, "any"]}
    for (submission, name), n in findings.items():
        expected[form[submission], name][1] += 1
        expected[form[submission], name][2] += n
    found = {(r.form_unique_id, r.check_name): [r.submissions, r.failing, r.findings] for r in t.submission_quality_report}
    assert found == expected and len(found) == len(t.submission_quality_report)
