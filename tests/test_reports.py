"""Reports checked against straightforward Python over the flat tables.

The flat tables themselves are checked against DuckDB statements elsewhere;
here each report is recomputed the slow, obvious way and compared.
"""

from __future__ import annotations

import collections
import math

import numpy as np
import pandas as pd
import pytest

from docflat.operators import graphs
from docflat.plans import jobs


@pytest.fixture(scope="module", params=["root_small", "root_odd"])
def root(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def meta(spark, root):
    return jobs.submission_meta(spark, root).toPandas()


@pytest.fixture(scope="module")
def answers(spark, root):
    a = jobs.submission_answer(spark, root).toPandas()
    m = jobs.submission_meta(spark, root).select("submission_id", "formUniqueId", "language").toPandas()
    return a.merge(m, on="submission_id", how="left")


@pytest.fixture(scope="module")
def questions(spark, root):
    return jobs.form_questions(spark, root).toPandas()


def nn(v):
    if v is None or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    return int(v) if isinstance(v, float) and v.is_integer() else v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(df, cols):
    return sorted((tuple(nn(x) for x in r) for r in df[cols].itertuples(index=False)), key=_key)


def test_surveyor_sessions(spark, root, meta):
    m = meta.dropna(subset=["loginId", "createdAt"]).sort_values(["loginId", "createdAt", "submission_id"])
    expected = []
    for login, g in m.groupby("loginId"):
        session = []
        for r in g.itertuples():
            if session and (r.createdAt - session[-1].createdAt).total_seconds() > 1800:
                expected.append((login, session))
                session = []
            session.append(r)
        expected.append((login, session))
    want = sorted(
        ((login, s[0].createdAt, s[-1].createdAt, len(s), len({x.formUniqueId for x in s if x.formUniqueId is not None}))
         for login, s in expected),
        key=_key,
    )
    got = jobs.surveyor_sessions(spark, root).toPandas()
    assert rows(got, ["login_id", "session_start", "session_end", "submissions", "forms"]) == want


def test_response_tree_roots(spark, root, meta):
    ids = set(meta.submission_id)
    parent = {r.submission_id: (r.parentResponseId if r.parentResponseId in ids and r.parentResponseId != r.submission_id else None)
              for r in meta.itertuples()}
    want = []
    for s in ids:
        seen, cur, depth = set(), s, 0
        while parent[cur] is not None and cur not in seen:
            seen.add(cur)
            cur, depth = parent[cur], depth + 1
        want.append((s, None, None) if parent[cur] is not None else (s, cur, depth))
    got = jobs.response_tree_roots(spark, root).toPandas()
    assert sorted(map(str, rows(got, ["submission_id", "root_id", "depth"]))) == sorted(map(str, want))


def test_reference_components(spark, root, meta):
    refs = jobs.submission_reference(spark, root).toPandas()
    ids = set(meta.submission_id)
    up = {i: i for i in ids}

    def find(x):
        while up[x] != x:
            up[x] = up[up[x]]
            x = up[x]
        return x

    links = list(zip(refs.submission_id, refs.responseId)) + list(zip(meta.submission_id, meta.parentResponseId))
    for a, b in links:
        if a in ids and b in ids:
            ra, rb = find(a), find(b)
            if ra != rb:
                up[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for i in ids:
        members[find(i)].append(i)
    want = sorted(((i, min(g), len(g)) for g in members.values() for i in g), key=_key)
    got = jobs.reference_components(spark, root).toPandas()
    assert rows(got, ["submission_id", "component_id", "component_size"]) == want


def bfs_pairs(edges):
    adj = collections.defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    out = {}
    for s in list(adj):
        dist, frontier, step = {}, {s}, 0
        while frontier:
            step += 1
            nxt = set()
            for u in frontier:
                for v in adj.get(u, ()):
                    if v not in dist:
                        dist[v] = step
                        nxt.add(v)
            frontier = nxt
        for t, d in dist.items():
            out[(s, t)] = d
    return out


def test_closure_of_a_long_chain_and_a_loop(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MERGE_ROUNDS", 3)
    edges = [("a", i, i + 1) for i in range(7)] + [("b", 1, 2), ("b", 2, 1), (None, 5, 6), ("b", 3, None)]
    found = graphs.transitive_closure(spark.createDataFrame(edges, "form string, x int, y int"), ["form"], "x", "y").collect()
    expected = {("a", i, j, j - i) for i in range(8) for j in range(i + 1, 8)}
    expected |= {("b", 1, 2, 1), ("b", 2, 1, 1), ("b", 1, 1, 2), ("b", 2, 2, 2), (None, 5, 6, 1)}
    assert len(found) == len(expected) and set(map(tuple, found)) == expected


def test_skip_logic_reachability(spark, root):
    edges = jobs.skip_logic_edges(spark, root).toPandas().dropna(subset=["to_question_pos"])
    want = []
    for (form, lang), g in edges.groupby(["form_id", "language_pos"]):
        pairs = bfs_pairs(zip(g.question_pos.astype(int), g.to_question_pos.astype(int)))
        want += [(form, lang, a, b, d) for (a, b), d in pairs.items()]
    got = jobs.skip_logic_reachability(spark, root).toPandas()
    assert rows(got, ["form_id", "language_pos", "from_pos", "to_pos", "steps"]) == sorted(want, key=_key)


def test_dynamic_option_dependencies(spark, root):
    fm = jobs.form_meta(spark, root).select("form_id", "formId").toPandas()
    g = jobs.form_get_dynamic_option(spark, root).select("form_id", "formId").toPandas()
    c = jobs.form_create_dynamic_option(spark, root).select("form_id", "form_ref_id").toPandas()
    num = dict(zip(fm.form_id, fm.formId))
    edges = [(num[f], t) for f, t in list(zip(g.form_id, g.formId)) + list(zip(c.form_id, c.form_ref_id))
             if nn(num.get(f)) is not None and nn(t) is not None]
    known = {nn(x) for x in fm.formId if nn(x) is not None}
    want = sorted(((int(a), int(b), d, int(b) in known) for (a, b), d in bfs_pairs(edges).items()), key=_key)
    got = jobs.dynamic_option_dependencies(spark, root).toPandas()
    assert rows(got, ["form_number", "depends_on", "depth", "depends_on_exists"]) == want


def test_top_answers_and_counts(spark, root, answers):
    a = answers.dropna(subset=["value"]).copy()
    a["norm"] = a.value.str.strip(" ").str.lower()
    counts = a.groupby(["formUniqueId", "question_id", "norm"], dropna=False).size().reset_index(name="n")
    want = []
    for _, g in counts.groupby(["formUniqueId", "question_id"], dropna=False):
        g = sorted(g.itertuples(), key=lambda r: (-r.n, r.norm.encode()))
        want += [(nn(r.formUniqueId), nn(r.question_id), i + 1, r.norm, r.n) for i, r in enumerate(g[:3])]
    got = jobs.top_answers_per_question(spark, root).toPandas()
    assert sorted(map(str, rows(got, ["form_unique_id", "question_id", "rank", "value", "answers"]))) == sorted(map(str, want))


def test_edited_answers(spark, root):
    init = jobs.submission_initial_answer(spark, root).toPandas()
    fin = jobs.submission_answer(spark, root).toPandas()
    finals = fin.dropna(subset=["value"]).groupby(["submission_id", "question_pos"]).value.apply(sorted).to_dict()
    want = []
    for (sid, qpos), g in init.groupby(["submission_id", "question_pos"]):
        first = g.sort_values("answer_pos").iloc[0]
        iv = nn(first.value)
        fv = finals.get((sid, qpos), [])
        if iv is None or iv not in fv:
            want.append((sid, int(qpos), nn(first.question_id), iv, tuple(fv)))
    got = jobs.edited_answers(spark, root).toPandas()
    got_rows = sorted((r.submission_id, r.question_pos, nn(r.question_id), nn(r.initial_value), tuple(r.final_values))
                      for r in got.itertuples())
    assert got_rows == sorted(want, key=lambda r: (r[0], r[1]))


def test_time_taken_outliers(spark, root, meta):
    m = meta.dropna(subset=["formUniqueId", "timeTaken"])
    want = []
    for form, g in m.groupby("formUniqueId"):
        if len(g) < 20:
            continue
        q1, q3 = np.percentile(g.timeTaken, [25, 75], method="linear")
        iqr = q3 - q1
        for r in g.itertuples():
            if r.timeTaken < q1 - 3 * iqr or r.timeTaken > q3 + 3 * iqr:
                want.append((r.submission_id, form, int(r.timeTaken), round(q1, 9), round(q3, 9)))
    got = jobs.time_taken_outliers(spark, root).toPandas()
    got_rows = sorted((r.submission_id, r.form_unique_id, r.time_taken, round(r.q1, 9), round(r.q3, 9)) for r in got.itertuples())
    assert got_rows == sorted(want, key=_key)


def test_approximations_within_bounds(spark, root, meta):
    exact = meta.groupby("formUniqueId", dropna=False).agg(
        devices=("deviceId", "nunique"), logins=("loginId", "nunique")
    ).reset_index()
    est = jobs.approx_distinct_devices_per_form(spark, root).toPandas()
    joined = exact.merge(est, left_on="formUniqueId", right_on="form_unique_id", suffixes=("", "_est"))
    for col in ("devices", "logins"):
        ok = (abs(joined[f"{col}_est"] - joined[col]) <= 0.05 * joined[col]).mean()
        assert ok >= 0.95
    q = jobs.approx_time_taken_quantiles(spark, root).toPandas()
    for r in q.itertuples():
        vals = np.sort(meta[(meta.formUniqueId == r.form_unique_id) if r.form_unique_id is not None
                            else meta.formUniqueId.isna()].timeTaken.dropna().values)
        assert r.n == len(vals)
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if len(vals) == 0:
                assert nn(got) is None
                continue
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def test_sample_per_form(spark, root, meta):
    a = jobs.sample_submissions_per_form(spark, root).toPandas()
    b = jobs.sample_submissions_per_form(spark, root).toPandas()
    assert sorted(a.submission_id) == sorted(b.submission_id)
    assert a.submission_id.is_unique
    sizes = meta.groupby("formUniqueId", dropna=False).size()
    got = a.groupby("form_unique_id", dropna=False).size()
    for form, n in sizes.items():
        assert got.get(form, 0) == min(n, 20)


def test_near_duplicates_against_all_pairs(spark, root, answers):
    a = answers.dropna(subset=["value"]).copy()
    a["tok"] = list(zip(a.question_id, a.value.str.strip(" ").str.lower()))
    sets = a.groupby(["submission_id", "formUniqueId"]).tok.apply(set).reset_index()
    sets = sets[sets.tok.apply(len) >= 5]
    true_pairs = {}
    for form, g in sets.groupby("formUniqueId"):
        items = list(zip(g.submission_id, g.tok))
        for i in range(len(items)):
            for j in range(i + 1, len(items)):
                (x, sx), (y, sy) = items[i], items[j]
                sim = len(sx & sy) / len(sx | sy)
                if sim >= 0.9:
                    true_pairs[tuple(sorted((x, y)))] = sim
    got = jobs.near_duplicate_submissions(spark, root).toPandas()
    found = {(r.submission_a, r.submission_b): r.similarity for r in got.itertuples()}
    assert all(s >= 0.8 for s in found.values())
    if true_pairs:
        assert sum(p in found for p in true_pairs) >= 0.95 * len(true_pairs)
    for p, s in found.items():
        assert abs(true_pairs[p] - s) < 1e-9


def test_answers_with_question_labels(spark, root, answers, questions):
    langs = jobs.form_language(spark, root).toPandas()
    q = questions.merge(langs[["form_id", "language_pos", "language_title"]], on=["form_id", "language_pos"], how="left")
    q = q.sort_values(["language_pos", "question_pos"])
    by_title, first = {}, {}
    for r in q.itertuples():
        if r.question_id is None:
            continue
        by_title.setdefault((r.form_id, r.question_id, r.language_title), r)
        if r.language_pos == 0:
            first.setdefault((r.form_id, r.question_id), r)
    want = []
    for r in answers.itertuples():
        hit = by_title.get((r.formUniqueId, r.question_id, r.language)) or first.get((r.formUniqueId, r.question_id))
        want.append((r.submission_id, r.question_pos, r.answer_pos, nn(r.question_id), nn(r.value),
                     nn(hit.label) if hit else None, nn(hit.input_type) if hit else None))
    got = jobs.answers_with_question_labels(spark, root).toPandas()
    cols = ["submission_id", "question_pos", "answer_pos", "question_id", "value", "question_label", "form_input_type"]
    assert sorted(map(str, rows(got, cols))) == sorted(map(str, want))


def test_location_quality(spark, root):
    loc = jobs.submission_location(spark, root).toPandas()
    import re

    def num(t):
        if t is None:
            return None
        s = t.strip(" ")
        return float(s) if re.fullmatch(r"[+-]?\d+(\.\d+)?", s) else None

    want = []
    for r in loc.itertuples():
        lat, lng, acc = num(nn(r.lat)), num(nn(r.lng)), num(nn(r.accuracy))
        if nn(r.lat) is None and nn(r.lng) is None:
            st = "missing"
        elif lat is None or lng is None:
            st = "unparseable"
        elif lat == 0 and lng == 0:
            st = "zero"
        elif abs(lat) > 90 or abs(lng) > 180:
            st = "out_of_range"
        else:
            st = "ok"
        want.append((r.submission_id, nn(lat), nn(lng), nn(acc), st))
    got = jobs.location_quality(spark, root).toPandas()
    assert sorted(map(str, rows(got, ["submission_id", "lat", "lng", "accuracy", "status"]))) == sorted(map(str, want))
