-- Each final answer with its question's label and type, in the submission's language if possible.
WITH checked_s AS (
    SELECT line_no, batch_no, exported_at, source, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM submission_exports
), enveloped_s AS (
    SELECT line_no, batch_no, exported_at, source, raw_json, is_obj,
           CASE WHEN is_obj THEN CASE WHEN json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                THEN json_extract_string(raw_json, '$._id."$oid"') END END AS doc_id,
           coalesce(CASE WHEN is_obj THEN CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END,
                    CASE WHEN is_obj THEN CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END) AS version,
           CASE WHEN is_obj THEN coalesce(lower(trim(source)) = 'fieldsurvey-clientformdatas', false)
                AND coalesce(json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                             AND length(json_extract_string(raw_json, '$._id."$oid"')) > 0, false)
                ELSE false END AS valid
    FROM checked_s
), ranked_s AS (
    SELECT *, row_number() OVER (
        PARTITION BY doc_id ORDER BY version DESC NULLS LAST, exported_at DESC, line_no DESC) AS rn
    FROM enveloped_s WHERE valid
), current_docs_s AS (
    SELECT doc_id, version, line_no, exported_at, raw_json FROM ranked_s WHERE rn = 1
), sq AS (
    SELECT d.doc_id, d.raw_json, q.i AS question_pos, json_extract(d.raw_json, '$.question[' || q.i || ']') AS q
    FROM current_docs_s d, range((CASE WHEN json_type(d.raw_json, '$.question') = 'ARRAY' THEN json_array_length(d.raw_json, '$.question') ELSE 0 END)::BIGINT) AS q(i)
), answers AS (
    SELECT CASE json_type(sq.q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(sq.q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(sq.q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(a.e, '$.value') WHEN 'VARCHAR' THEN json_extract_string(a.e, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(a.e, '$.value')::VARCHAR END AS value, sq.doc_id AS submission_id,
           sq.question_pos::INTEGER AS question_pos, a.i::INTEGER AS answer_pos,
           CASE json_type(sq.raw_json, '$.formUiniqueId."$oid"') WHEN 'VARCHAR' THEN json_extract_string(sq.raw_json, '$.formUiniqueId."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(sq.raw_json, '$.formUiniqueId."$oid"')::VARCHAR END AS formUniqueId, CASE json_type(sq.raw_json, '$.language') WHEN 'VARCHAR' THEN json_extract_string(sq.raw_json, '$.language') WHEN 'NULL' THEN NULL ELSE json_extract(sq.raw_json, '$.language')::VARCHAR END AS language,
           CASE json_type(sq.raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(sq.raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(sq.raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(sq.raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(sq.raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END AS createdAt
    FROM sq, LATERAL (SELECT i, json_extract(sq.q, '$.answer[' || i || ']') AS e FROM range((CASE WHEN json_type(sq.q, '$.answer') = 'ARRAY' THEN json_array_length(sq.q, '$.answer') ELSE 0 END)::BIGINT) AS r(i)) a
), checked_f AS (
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
), by_title AS (
    SELECT * FROM (
        SELECT form_id, question_id, language_title, label, input_type,
               row_number() OVER (PARTITION BY form_id, question_id, language_title ORDER BY language_pos, question_pos) AS k
        FROM fq WHERE question_id IS NOT NULL) WHERE k = 1
)
SELECT a.submission_id, a.question_pos, a.answer_pos, a.question_id, a.value,
       coalesce(t.label, CASE WHEN t.form_id IS NULL THEN d.label END) AS question_label,
       coalesce(t.input_type, CASE WHEN t.form_id IS NULL THEN d.input_type END) AS form_input_type
FROM answers a
LEFT JOIN by_title t ON t.form_id = a.formUniqueId AND t.question_id = a.question_id AND t.language_title = a.language
LEFT JOIN defining d ON d.form_id = a.formUniqueId AND d.question_id = a.question_id
