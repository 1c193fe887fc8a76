-- Questions that reach themselves, with the shortest loop through them.
WITH RECURSIVE checked_f AS (
    SELECT line_no, batch_no, exported_at, source, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM form_exports
), enveloped_f AS (
    SELECT line_no, batch_no, exported_at, source, raw_json, is_obj,
           CASE WHEN is_obj THEN CASE WHEN json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                THEN json_extract_string(raw_json, '$._id."$oid"') END END AS doc_id,
           coalesce(CASE WHEN is_obj THEN CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END,
                    CASE WHEN is_obj THEN CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END) AS version,
           CASE WHEN is_obj THEN coalesce(lower(trim(source)) = 'fieldsurvey-forms', false)
                AND coalesce(json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                             AND length(json_extract_string(raw_json, '$._id."$oid"')) > 0, false)
                ELSE false END AS valid
    FROM checked_f
), ranked_f AS (
    SELECT *, row_number() OVER (
        PARTITION BY doc_id ORDER BY version DESC NULLS LAST, exported_at DESC, line_no DESC) AS rn
    FROM enveloped_f WHERE valid
), current_docs_f AS (
    SELECT doc_id, version, line_no, exported_at, raw_json FROM ranked_f WHERE rn = 1
), langs AS (
    SELECT d.doc_id, l.i AS language_pos, json_extract(d.raw_json, '$.language[' || l.i || ']') AS lang
    FROM current_docs_f d, range((CASE WHEN json_type(d.raw_json, '$.language') = 'ARRAY' THEN json_array_length(d.raw_json, '$.language') ELSE 0 END)::BIGINT) AS l(i)
), fq_raw AS (
    SELECT lg.doc_id, lg.language_pos, lg.lang, q.i AS question_pos, json_extract(lg.lang, '$.question[' || q.i || ']') AS q
    FROM langs lg, range((CASE WHEN json_type(lg.lang, '$.question') = 'ARRAY' THEN json_array_length(lg.lang, '$.question') ELSE 0 END)::BIGINT) AS q(i)
), fq AS (
    SELECT doc_id AS form_id, language_pos::INTEGER AS language_pos, question_pos::INTEGER AS question_pos, q,
           CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(q, '$.label') WHEN 'VARCHAR' THEN json_extract_string(q, '$.label') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$.label')::VARCHAR END AS label, CASE json_type(q, '$.input_type') WHEN 'VARCHAR' THEN json_extract_string(q, '$.input_type') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$.input_type')::VARCHAR END AS input_type,
           try_cast(nullif(regexp_extract(CASE json_type(q, '$.order') WHEN 'VARCHAR' THEN json_extract_string(q, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$.order')::VARCHAR END, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS ord, CASE WHEN json_type(q, '$.min') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(q, '$.min') AS INTEGER) END AS qmin, CASE WHEN json_type(q, '$.max') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(q, '$.max') AS INTEGER) END AS qmax,
           CASE json_type(q, '$.pattern') WHEN 'VARCHAR' THEN json_extract_string(q, '$.pattern') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$.pattern')::VARCHAR END AS pattern, CASE json_type(lang, '$.title') WHEN 'VARCHAR' THEN json_extract_string(lang, '$.title') WHEN 'NULL' THEN NULL ELSE json_extract(lang, '$.title')::VARCHAR END AS language_title
    FROM fq_raw
), defining AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY form_id, question_id ORDER BY question_pos) AS k
        FROM fq WHERE language_pos = 0 AND question_id IS NOT NULL) WHERE k = 1
), children AS (
    SELECT fq.form_id, fq.language_pos, fq.question_pos, fq.question_id, c.i::INTEGER AS child_pos,
           CASE json_type(c.e, '$.type') WHEN 'VARCHAR' THEN json_extract_string(c.e, '$.type') WHEN 'NULL' THEN NULL ELSE json_extract(c.e, '$.type')::VARCHAR END AS type, CASE json_type(c.e, '$.value') WHEN 'VARCHAR' THEN json_extract_string(c.e, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(c.e, '$.value')::VARCHAR END AS value,
           try_cast(nullif(regexp_extract(CASE json_type(c.e, '$.order') WHEN 'VARCHAR' THEN json_extract_string(c.e, '$.order') WHEN 'NULL' THEN NULL ELSE json_extract(c.e, '$.order')::VARCHAR END, '^\s*([+-]?\d+)(\.\d+)?\s*$', 1), '') AS INTEGER) AS ord
    FROM fq, LATERAL (SELECT i, json_extract(fq.q, '$.child[' || i || ']') AS e FROM range((CASE WHEN json_type(fq.q, '$.child') = 'ARRAY' THEN json_array_length(fq.q, '$.child') ELSE 0 END)::BIGINT) AS r(i)) c
), targets AS (
    SELECT form_id, language_pos, ord, arg_min(question_pos, question_pos) AS to_pos, arg_min(question_id, question_pos) AS to_id
    FROM fq WHERE ord IS NOT NULL GROUP BY ALL
), edges AS (
    SELECT c.form_id, c.language_pos, c.question_pos, c.child_pos, c.question_id AS from_question_id,
           t.to_id AS to_question_id, t.to_pos AS to_question_pos, c.type, c.value
    FROM children c LEFT JOIN targets t ON t.form_id = c.form_id AND t.language_pos = c.language_pos AND t.ord = c.ord
), e AS (
    SELECT DISTINCT form_id, language_pos, question_pos AS a, to_question_pos AS b FROM edges WHERE to_question_pos IS NOT NULL
), sizes AS (
    SELECT form_id, language_pos, count(*) AS n FROM fq GROUP BY ALL
), walk AS (
    SELECT form_id, language_pos, a AS src, b AS dst, 1 AS steps FROM e
    UNION
    SELECT w.form_id, w.language_pos, w.src, e.b, w.steps + 1
    FROM walk w JOIN e ON e.form_id = w.form_id AND e.language_pos = w.language_pos AND e.a = w.dst
    JOIN sizes s ON s.form_id = w.form_id AND s.language_pos = w.language_pos
    WHERE w.steps < s.n
), reach AS (
    SELECT form_id, language_pos, src AS from_pos, dst AS to_pos, min(steps)::INTEGER AS steps FROM walk GROUP BY ALL
)
SELECT form_id, language_pos, from_pos AS question_pos, steps AS cycle_length FROM reach WHERE from_pos = to_pos
