-- One row per question[].intialAnswer[] element of every current submission.
WITH checked AS (
    SELECT line_no, batch_no, exported_at, source, raw_json,
           CASE WHEN json_valid(raw_json) THEN json_type(raw_json) = 'OBJECT' ELSE false END AS is_obj
    FROM submission_exports
), enveloped AS (
    SELECT line_no, batch_no, exported_at, source, raw_json, is_obj,
           CASE WHEN is_obj THEN CASE WHEN json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                THEN json_extract_string(raw_json, '$._id."$oid"') END END AS doc_id,
           coalesce(CASE WHEN is_obj THEN CASE json_type(raw_json, '$.modifiedAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.modifiedAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.modifiedAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.modifiedAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END,
                    CASE WHEN is_obj THEN CASE json_type(raw_json, '$.createdAt."$date"') WHEN 'BIGINT' THEN epoch_ms(json_extract(raw_json, '$.createdAt."$date"')::BIGINT)::TIMESTAMPTZ WHEN 'UBIGINT' THEN epoch_ms(try_cast(json_extract(raw_json, '$.createdAt."$date"') AS BIGINT))::TIMESTAMPTZ WHEN 'VARCHAR' THEN try_cast(json_extract_string(raw_json, '$.createdAt."$date"') AS TIMESTAMPTZ) WHEN 'OBJECT' THEN epoch_ms(try_cast(json_extract_string(raw_json, '$.createdAt."$date"."$numberLong"') AS BIGINT))::TIMESTAMPTZ END END) AS version,
           CASE WHEN is_obj THEN coalesce(lower(trim(source)) = 'fieldsurvey-clientformdatas', false)
                AND coalesce(json_type(raw_json, '$._id."$oid"') = 'VARCHAR'
                             AND length(json_extract_string(raw_json, '$._id."$oid"')) > 0, false)
                ELSE false END AS valid
    FROM checked
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY doc_id ORDER BY version DESC NULLS LAST, exported_at DESC, line_no DESC) AS rn
    FROM enveloped WHERE valid
), current_docs AS (
    SELECT doc_id, version, line_no, exported_at, raw_json FROM ranked WHERE rn = 1
), questions AS (
    SELECT d.doc_id, d.raw_json, q.i AS question_pos, json_extract(d.raw_json, '$.question[' || q.i || ']') AS q
    FROM current_docs d, range((CASE WHEN json_type(d.raw_json, '$.question') = 'ARRAY' THEN json_array_length(d.raw_json, '$.question') ELSE 0 END)::BIGINT) AS q(i)
), answers AS (
    SELECT qs.doc_id, qs.question_pos, qs.q, a.i AS answer_pos, json_extract(qs.q, '$.intialAnswer[' || a.i || ']') AS a
    FROM questions qs, range((CASE WHEN json_type(qs.q, '$.intialAnswer') = 'ARRAY' THEN json_array_length(qs.q, '$.intialAnswer') ELSE 0 END)::BIGINT) AS a(i)
)
SELECT CASE json_type(q, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(q, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(q, '$._id."$oid"')::VARCHAR END AS question_id, CASE json_type(a, '$._id."$oid"') WHEN 'VARCHAR' THEN json_extract_string(a, '$._id."$oid"') WHEN 'NULL' THEN NULL ELSE json_extract(a, '$._id."$oid"')::VARCHAR END AS answer_id, CASE json_type(a, '$.label') WHEN 'VARCHAR' THEN json_extract_string(a, '$.label') WHEN 'NULL' THEN NULL ELSE json_extract(a, '$.label')::VARCHAR END AS label,
       CASE json_type(a, '$.textValue') WHEN 'VARCHAR' THEN json_extract_string(a, '$.textValue') WHEN 'NULL' THEN NULL ELSE json_extract(a, '$.textValue')::VARCHAR END AS textValue, CASE json_type(a, '$.value') WHEN 'VARCHAR' THEN json_extract_string(a, '$.value') WHEN 'NULL' THEN NULL ELSE json_extract(a, '$.value')::VARCHAR END AS value, doc_id AS submission_id,
       question_pos::INTEGER AS question_pos, answer_pos::INTEGER AS answer_pos
FROM answers
